"""Column expressions shared by the operators."""

from pluvio.functions.clock import (
    date_lit,
    instant_to_utc_wall,
    minute_label,
    minutes_since,
    ntz_lit,
    ntz_micros,
    parse_wall_clock,
    time_label,
    time_of_day_minutes,
    to_wall_clock,
    valid_time,
    wall_as_utc_instant,
)
from pluvio.functions.sums import SUM_TYPE, exact_sum, zero_sum

__all__ = [
    "SUM_TYPE",
    "date_lit",
    "exact_sum",
    "instant_to_utc_wall",
    "minute_label",
    "minutes_since",
    "ntz_lit",
    "ntz_micros",
    "parse_wall_clock",
    "time_label",
    "time_of_day_minutes",
    "to_wall_clock",
    "valid_time",
    "wall_as_utc_instant",
    "zero_sum",
]
