"""Column expressions: every one runs inside the JVM (no Python UDFs)."""

from minutebook.functions.numbers import (
    line_minutes,
    parse_decimal,
    parse_decimal_comma,
    round_half_away,
)
from minutebook.functions.timeparse import (
    day_end,
    day_start,
    month_key,
    parse_iso_date,
    parse_work_timestamp,
    period_file_name,
    period_of_file_name,
    timestamp_text,
    whole_second,
)

__all__ = [
    "day_end", "day_start", "line_minutes", "month_key",
    "parse_decimal", "parse_decimal_comma", "parse_iso_date",
    "parse_work_timestamp", "period_file_name", "period_of_file_name",
     "round_half_away", "timestamp_text",
    "whole_second",
]
