"""Profile lines: ten comma-separated fields, no header and no quoting.

Only field 1 (id), 2 (name) and 10 (birth date) are used. A line is kept when
it has exactly ten fields after trailing empty fields are dropped, so a line
with an empty birth date (ending in a comma) has nine and is skipped. Name and
birth-date text are returned unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.text import parse_decimal_id, split_fields

FIELD_SEP = ","
PROFILE_FIELDS = 10


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split_fields("line", FIELD_SEP))


def parse_profile_lines(lines: DataFrame, keep_line: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Kept lines as ``(line_id, user_id, name, dob_text)``; with ``keep_line`` the raw line too, and the columns ``keep``."""
    fields = _with_fields(lines).where(F.size("_fields") == PROFILE_FIELDS)
    cols = [
        "line_id",
        parse_decimal_id(F.get(F.col("_fields"), 0), "profile id").alias("user_id"),
        F.get(F.col("_fields"), 1).alias("name"),
        F.get(F.col("_fields"), PROFILE_FIELDS - 1).alias("dob_text"),
    ]
    if keep_line:
        cols.append("line")
    return fields.select(*cols, *keep)


def rejected_profile_lines(lines: DataFrame) -> DataFrame:
    """Skipped lines as ``(line_id, file_name, field_count, line)``: those without exactly ten fields."""
    fields = _with_fields(lines).withColumn("field_count", F.size("_fields"))
    return fields.where(F.col("field_count") != PROFILE_FIELDS).select("line_id", "file_name", "field_count", "line")
