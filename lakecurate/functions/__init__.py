"""Column expressions used across the operators."""

from lakecurate.functions.columns import (
    DAYS_PER_YEAR,
    PHONE_PATTERN,
    age_in_years,
    has_shape,
    keep_if_shaped,
    name_key,
    seconds_between,
    trimmed_upper,
    utc_date,
    utc_hour_start,
    utc_instant,
    yyyymmdd,
)

__all__ = [
    "DAYS_PER_YEAR",
    "PHONE_PATTERN",
    "age_in_years",
    "has_shape",
    "keep_if_shaped",
    "name_key",
    "seconds_between",
    "trimmed_upper",
    "utc_date",
    "utc_hour_start",
    "utc_instant",
    "yyyymmdd",
]
