r"""Render conversations as training text that can be read back exactly.

A conversation is ``<s>`` and then, for each turn, ``[INST]role[/INST]text</s>``. The
reader splits at these control strings and nothing else, and takes none inside a role or
text. Every turn is rendered as it is, read back and compared with its source; if they
differ, the control strings in it are escaped and the turn is rendered anew. Escaping puts one more backslash behind the
bracket (``[INST]`` becomes ``[\INST]`` and ``[\INST]`` becomes ``[\\INST]``), so one
round makes any text identical; a turn that still differed would fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"

_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _header(role: Column) -> Column:
    return F.concat(F.lit(ROLE), role, F.lit(TEXT))


def parse_chat(formatted: Column) -> Column:
    """Turns ``array<struct<role, text>>`` of a rendered conversation.

    A role or text that holds a control string as it is can't be told from a marker and is null.
    """
    strict = lambda part: F.when(~part.rlike(r"</?s>|\[/?INST\]"), unescape(part))
    literal = lambda s: r"\Q" + s + r"\E"
    turns = F.split(F.substring(formatted, len(START) + 1, 2**31 - 1), literal(END))
    read = lambda turn: F.transform(
        F.array(F.split(turn, literal(TEXT), 2)),
        lambda parts: F.struct(
            strict(F.substring(F.get(parts, F.lit(0)), len(ROLE) + 1, 2**31 - 1)).alias("role"),
            strict(F.coalesce(F.get(parts, F.lit(1)), F.lit(""))).alias("text"),
        ),
    )[0]
    # What follows the last end marker is empty.
    return F.transform(F.array(turns), lambda t: F.transform(F.slice(t, 1, F.size(t) - 1), read))[0]


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``segments``.

    ``segments`` (``array<struct<text, learned>>``) cuts ``formatted`` into pieces; the
    pieces marked ``learned`` are the assistant's texts, over which a loss is taken.
    Turns are ordered by number, then role and text, with null numbers first. A null
    role or text counts as empty, repeated rows stay, and rows without a conversation
    id form one conversation.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rendered = lambda r, t: F.concat(F.lit(START), _header(r), t, F.lit(END))
    same = lambda r, t: parse_chat(rendered(r, t)).eqNullSafe(F.array(F.struct(role.alias("role"), text.alias("text"))))
    plain = turns.select(conv_col, F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), same(role, text).alias("plain"))

    role, text = F.col("role"), F.col("text")
    safe_role, safe_text = (F.when(F.col("plain"), c).otherwise(escape(c)) for c in (role, text))
    checked = F.when(F.col("plain") | same(safe_role, safe_text), safe_text).otherwise(
        F.raise_error(F.lit("a turn can't be read back from its rendered text"))
    )
    segment = lambda t, learned: F.struct(t.alias("text"), learned.alias("learned"))
    turn = F.struct("turn", role, text, _header(safe_role).alias("header"), checked.alias("body"))
    grouped = plain.select(conv_col, turn.alias("turn")).groupBy(conv_col).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pieces = F.transform(
        "turns",
        lambda t: F.array(
            segment(t["header"], F.lit(False)), segment(t["body"], t["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False))
        ),
    )
    segments = F.concat(F.array(segment(F.lit(START), F.lit(False))), F.flatten(pieces))
    return grouped.select(conv_col, segments.alias("segments")).select(conv_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What each rendered conversation says when read back: turns, learned text and size, with checksums."""
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"]))
    read = formatted.select(conv_col, "formatted", parse_chat(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv_col,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
