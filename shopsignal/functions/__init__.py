"""Column expressions shared by the jobs; all built from Spark SQL functions."""

from shopsignal.functions.expressions import (
    as_of_date,
    as_of_timestamp,
    calendar_days,
    elapsed_days,
    floor_div,
    format_time,
    format_id,
    indicator,
    line_total,
    map_values,
    parse_time,
    placeholder_email,
    rate,
    round_ratio,
    round_to,
    rounded_mean,
    scaled_long,
    shift_time,
    uniform,
)

__all__ = [
    "as_of_date",
    "as_of_timestamp",
    "calendar_days",
    "elapsed_days",
    "floor_div",
    "format_time",
    "format_id",
    "indicator",
    "line_total",
    "map_values",
    "parse_time",
    "placeholder_email",
    "rate",
    "round_ratio",
    "round_to",
    "rounded_mean",
    "scaled_long",
    "shift_time",
    "uniform",
]
