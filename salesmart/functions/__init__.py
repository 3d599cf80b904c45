"""Column-level functions: typing raw text and calendar arithmetic."""

from salesmart.functions.convert import (
    exact_mean_2dp,
    is_number,
    midnights_between,
    month_start,
    parse_date,
    parse_timestamp,
    to_money,
    to_whole,
)

__all__ = [
    "exact_mean_2dp",
    "is_number",
    "midnights_between",
    "month_start",
    "parse_date",
    "parse_timestamp",
    "to_money",
    "to_whole",
]
