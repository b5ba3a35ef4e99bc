"""Column expressions shared by the sources and operators."""

from friendgraph.functions.dates import lenient_mdy_date, whole_years_between, ymd_number
from friendgraph.functions.text import field_count, parse_decimal_id, split_fields

__all__ = [
    "field_count",
    "lenient_mdy_date",
    "parse_decimal_id",
    "split_fields",
    "whole_years_between",
    "ymd_number",
]
