"""Writing ``key<TAB>value`` result lines.

Results are written as plain text, one line per row, ordered by the key *as
text* (``10`` before ``9``). Writing into an
existing folder is refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, path: str) -> str:
    """``path``, if nothing exists there yet; else an error, before a job does any work."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise AnalysisException(f"{path} exists already; results are only written to new folders")
    return path


def write_lines(rendered: DataFrame, path: str, order_by_key: bool = True) -> None:
    """Write the ``line`` column of ``rendered`` (with a ``key`` column) as text into a new folder.

    The global order by key is a range-partitioned sort, so large outputs are
    written in parallel, each part file holding one key range.
    """
    out = rendered.orderBy(F.col("key")) if order_by_key else rendered
    out.select("line").write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines written by :func:`write_lines` back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
