"""Lenient birth-date parsing and whole-year ages.

Birth dates are written ``M/d/yyyy``. They are read the way a lenient
``SimpleDateFormat`` reads them: out-of-range parts roll over (``2/30/1990`` is
1990-03-02, ``13/1/1990`` is 1991-01-01), leading zeros are ignored, text
after the third number is ignored and a two-digit year is taken literally.
Ages are whole years computed on ``yyyyMMdd`` numbers, so someone born on
29 February 1980 is 40 on 2021-02-28.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three runs of digits separated by '/', at the start of the text: month, day, year.
MDY_PREFIX = r"^([0-9]+)/([0-9]+)/([0-9]+)"

# Dates are counted in days, as an int, which ends near the year 5,880,000; greater parts read as null.
_MAX_YEAR = 5_000_000
_MAX_MONTH_PART = 1_200_000
_MAX_DAY_PART = 3_650_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_mdy_date(text: Column | str) -> Column:
    """Date of ``text`` read leniently as ``M/d/y``; null when it does not start that way."""
    text = _col(text)
    month = F.regexp_extract(text, MDY_PREFIX, 1).try_cast("int")
    day = F.regexp_extract(text, MDY_PREFIX, 2).try_cast("int")
    year = F.regexp_extract(text, MDY_PREFIX, 3).try_cast("int")
    readable = (
        text.rlike(MDY_PREFIX)
        & year.between(0, _MAX_YEAR)
        & month.between(0, _MAX_MONTH_PART)
        & day.between(0, _MAX_DAY_PART)
    )
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(readable, F.date_add(F.add_months(first_of_year, month - 1), day - 1))


def ymd_number(date: Column | str) -> Column:
    """``year*10000 + month*100 + day`` of a date column, as bigint."""
    date = _col(date)
    return F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The date ages are computed at, as a column: a fixed date, or the run date when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def whole_years_between(dob: Column | str, as_of: Column) -> Column:
    """Whole years from ``dob`` to ``as_of`` on yyyyMMdd numbers, truncated toward zero; 0 when dob is null."""
    dob = _col(dob)
    # Casting the quotient to int truncates toward zero, like Java's int division.
    years = ((ymd_number(as_of) - ymd_number(dob)) / F.lit(10000)).cast("int")
    return F.when(dob.isNull(), F.lit(0)).otherwise(years)
