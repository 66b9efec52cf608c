"""Column expressions: cell typing, trade metrics, calendar keys and exact rounding."""

from tradebook.functions.calendar import month_key, weekday_name, weekday_num, year_key
from tradebook.functions.casts import (
    serial_to_date,
    serial_to_timestamp,
    to_decimal,
    to_int,
    to_number,
)
from tradebook.functions.rates import is_win, mean_rounded, round_ratio, rounded_units, win_rate

__all__ = [
    "is_win", "mean_rounded", "month_key", "round_ratio", "rounded_units", "serial_to_date",
    "serial_to_timestamp", "to_decimal", "to_int", "to_number", "weekday_name", "weekday_num",
    "win_rate", "year_key",
]
