"""Column-level building blocks: each takes and returns ``Column`` objects and
stays inside Spark's generated code (no Python UDFs)."""

from railstar.functions.calendar import calendar_parts, weekday_parts
from railstar.functions.events import (
    default_flag,
    event_hour,
    natural_key_hash,
    round_half_even_ratio,
    truncate_to_int,
)
from railstar.functions.times import (
    epoch_seconds,
    format_date,
    iso_week,
    iso_week_year,
    minutes_between,
    monday_on_or_before,
    month_start,
    parse_date,
    parse_timestamp,
    seconds_between,
    utc_date,
    utc_hour,
    utc_text,
    utc_wall_clock,
)

__all__ = [
    "calendar_parts", "weekday_parts", "default_flag", "event_hour", "natural_key_hash",
    "round_half_even_ratio", "truncate_to_int", "epoch_seconds", "format_date", "iso_week",
    "iso_week_year", "minutes_between", "monday_on_or_before", "month_start", "parse_date",
    "parse_timestamp", "seconds_between", "utc_date", "utc_hour", "utc_text", "utc_wall_clock",
]
