"""Column expressions: time conversions, calendar parts, text forms and casts."""

from quaywise.functions.time import (
    calendar_parts,
    date_key,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    is_weekend,
    iso_week,
    iso_weekday,
    timestamp_to_date,
    weekday_sunday_zero,
)
from quaywise.functions.text import array_to_text, trim_trailing_spaces

__all__ = [
    "array_to_text",
    "calendar_parts",
    "date_key",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "is_weekend",
    "iso_week",
    "iso_weekday",
    "timestamp_to_date",
    "trim_trailing_spaces",
    "weekday_sunday_zero",
]
