"""Scalar column functions: cell parsing, calendar parts and measure formulas."""

from salesmart.functions.calendar import (
    date_parts, format_date, format_time, time_parts, weekday_name,
)
from salesmart.functions.parse import (
    is_missing, measure_compare_key, null_if_token, parse_date, parse_date_flexible,
    parse_plain_decimal, parse_quantity, parse_time, round_to_store, strip_bom,
)

__all__ = [
    "date_parts", "format_date", "format_time", "time_parts", "weekday_name",
    
    "is_missing", "measure_compare_key", "null_if_token", "parse_date",
    "parse_date_flexible", "parse_plain_decimal", "parse_quantity", "parse_time",
    "round_to_store", "strip_bom",
]
