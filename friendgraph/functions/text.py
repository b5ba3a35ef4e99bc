"""Field splitting and id parsing with Java's text rules.

Lines are split the way Java's ``String.split`` splits them: it drops trailing
empty fields but keeps leading and inner ones, and treats an empty line as one
empty field. Spark's ``split`` keeps trailing empty fields, so the trailing
separators are stripped first. Everything here is a JVM-side expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer as Java's Integer/Long.parseInt accepts it: optional sign, digits.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split ``text`` on the single character ``sep``, dropping trailing empty fields.

    ``"u\\tf\\t\\t"`` gives ``["u", "f"]``, ``"u\\t"`` gives ``["u"]``, an empty
    line gives ``[""]`` and a line of separators only gives ``[]``.
    """
    text = _col(text)
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{sep_re})+\\z", "")
    empty = F.array().cast("array<string>")
    return F.when((stripped == "") & (text != ""), empty).otherwise(F.split(stripped, sep_re))


def field_count(text: Column | str, sep: str) -> Column:
    """Number of fields of ``text`` as :func:`split_fields` counts them (int)."""
    return F.size(split_fields(text, sep))


def is_decimal_id(token: Column | str) -> Column:
    """Whether :func:`parse_decimal_id` can read ``token``: a decimal integer of at most 64 bits."""
    token = _col(token)
    return token.rlike(DECIMAL_INTEGER) & token.try_cast("long").isNotNull()


def parse_decimal_id(token: Column | str, what: str) -> Column:
    """Read a decimal integer as bigint, failing the job on anything else.

    Leading zeros do not matter (``0042`` is 42). A token that is not a decimal
    integer raises an error instead of being skipped, so bad input stops the run.
    """
    token = _col(token)
    return F.when(token.rlike(DECIMAL_INTEGER), token.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a decimal integer in {what}: '"), F.coalesce(token, F.lit("<null>")), F.lit("'")))
    )
