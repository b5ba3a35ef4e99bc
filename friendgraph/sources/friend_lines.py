"""Friend-list lines: ``user<TAB>friend,friend,...``.

A line is kept when it has exactly two tab fields (trailing empty fields
dropped first). Its friend tokens are the comma-separated parts of field two
with empty tokens dropped; ids are decimal integers and a bad id in a kept
line fails the job. Skipped lines are not lost: :func:`rejected_friend_lines`
returns them with their field counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.text import parse_decimal_id, split_fields

FIELD_SEP = "\t"
FRIEND_SEP = ","
# A character no id has, a sign out of place, or so many digits that an id may not fit 64 bits.
_SUSPECT_IDS = r"[^0-9,+-]|[+-](?![0-9])|[0-9][+-]|[0-9]{19}"


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split_fields("line", FIELD_SEP))


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(line_id, user_id, friends array<bigint>)``, friends in written order."""
    fields = _with_fields(lines).where(F.size("_fields") == 2)
    tokens = F.filter(F.split(F.get(F.col("_fields"), 1), FRIEND_SEP), lambda t: t != "")
    return fields.select(
        "line_id",
        parse_decimal_id(F.get(F.col("_fields"), 0), "friend-list user id").alias("user_id"),
        F.transform(tokens, lambda t: parse_decimal_id(t, "friend list")).alias("friends"),
    )


def friend_tokens(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One ``(line_id, user_id, friend_id)`` row per non-empty friend token of every kept line.

    ``keep`` names the columns of ``lines`` that come first.

    The tokens are exploded as text and parsed as plain columns, so the whole
    parse runs in generated code; no per-line array is built.
    """
    fields = _with_fields(lines).where(F.size("_fields") == 2)
    user = F.get(F.col("_fields"), 0)
    # The user id is checked once per kept line, before the explode, so a bad id fails
    # the job even on a line whose list is empty.
    checked = F.when(parse_decimal_id(user, "friend-list user id").isNotNull(), F.split(F.get(F.col("_fields"), 1), FRIEND_SEP))
    tokens = fields.select(*keep, user.alias("_user"), F.explode(checked).alias("_token")).where(F.col("_token") != "")
    return tokens.select(
        *keep,
        parse_decimal_id("_user", "friend-list user id").alias("user_id"),
        parse_decimal_id("_token", "friend list").alias("friend_id"),
    )


def friend_lines_of(lines: DataFrame, users: DataFrame) -> DataFrame:
    """The kept ``lines`` of the users in ``users`` (``user_id``), to be parsed by :func:`friend_tokens`.

    Every kept line's ids are checked on the way, so a bad id in any other user's
    line fails the job as well.
    """
    kept = _with_fields(lines).where(F.size("_fields") == 2)
    user = parse_decimal_id(F.get(F.col("_fields"), 0), "friend-list user id")
    friends = F.get(F.col("_fields"), 1)
    tokens = F.filter(F.split(friends, FRIEND_SEP), lambda t: t != "")
    readable = F.forall(tokens, lambda t: parse_decimal_id(t, "friend list").isNotNull())
    # Tokens are only looked at one by one where the text as a whole may hold a bad one.
    checked = F.when(~friends.rlike(_SUSPECT_IDS), user).when(readable, user)
    wanted = users.select(F.col("user_id").alias("_user")).distinct()
    return kept.withColumn("_user", checked).join(wanted, "_user", "left_semi").select(*lines.columns)


def rejected_friend_lines(lines: DataFrame) -> DataFrame:
    """Skipped lines as ``(line_id, file_name, field_count, line)``: those without exactly two tab fields."""
    fields = _with_fields(lines).withColumn("field_count", F.size("_fields"))
    return fields.where(F.col("field_count") != 2).select("line_id", "file_name", "field_count", "line")
