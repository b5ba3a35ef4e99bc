"""Spark session settings for friendgraph jobs and the shared work folder.

Jobs run with adaptive query execution on (runtime re-planning, partition
coalescing and skew-join splitting), ANSI mode on (bad ids fail instead of
turning into nulls) and the session time zone pinned to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "friendgraph",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    **conf: str,
) -> SparkSession:
    """A session with the recommended settings; extra settings as keyword arguments (dots as ``__``).

    ``driver_memory`` only matters in local mode, where the driver JVM runs every task.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.driver.memory"] = driver_memory
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables: ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh folder is made and set;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="friendgraph-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return it read from there.

    Later passes read the compact written table instead of recomputing the
    lineage (one pass, unlike an RDD checkpoint that computes it twice), and
    a lost executor's share is re-read rather than re-derived. The folder
    belongs to this run, is never reused and is deleted when the session ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", compression).parquet(path)
    delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have the file system delete ``path``, a folder this run has made, when the session's process ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
