"""Column expressions shared by the operators."""

from storepace.functions.columns import (
    as_double,
    hour_start,
    is_midnight,
    plain_whole_number,
    safe_ratio,
    standin_prediction,
    weekday_sunday0,
)

__all__ = [
    "as_double",
    "hour_start",
    "is_midnight",
    "plain_whole_number",
    "safe_ratio",
    "standin_prediction",
    "weekday_sunday0",
]
