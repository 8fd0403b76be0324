"""Column expressions that enrich a single timetable event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstar.functions.times import _col, utc_hour, utc_text, utc_wall_clock

# Separator between the parts of the natural event key.
KEY_SEPARATOR = "||"


def natural_key_hash(train_number: str | Column, station: str | Column,
                     event_type: str | Column, scheduled: str | Column) -> Column:
    """Lower-case hex SHA-256 of train number, station, event type and the
    scheduled instant's UTC text, joined by ``||``; NULL parts are skipped."""
    return F.sha2(
        F.concat_ws(
            KEY_SEPARATOR,
            _col(train_number).cast("string"),
            _col(station),
            _col(event_type),
            utc_text(scheduled),
        ),
        256,
    )


def event_hour(actual: str | Column, scheduled: str | Column, tz: str | None = None) -> Column:
    """Hour of the actual time, else of the scheduled time: in UTC, or in the
    time zone ``tz`` (e.g. ``Europe/Helsinki``) for local-time reports."""
    instant = F.coalesce(_col(actual), _col(scheduled))
    if tz is None:
        return utc_hour(instant).cast("int")
    return F.hour(F.from_utc_timestamp(utc_wall_clock(instant), tz)).cast("int")


def default_flag(c: str | Column, default: bool = False) -> Column:
    """A NULL boolean becomes ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def truncate_to_int(c: str | Column) -> Column:
    """Drop the fraction of a number toward zero; NULL stays NULL."""
    return _col(c).cast("int")


def round_half_even_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Exact ``numerator / denominator`` of two integers rounded half to even.

    Works on integers only, so a mean of exactly k + 0.5 is never pushed off
    the half by floating-point error.  The denominator must be positive.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    q = F.floor(n / d).cast("long")
    # Exact floor division: fix the double estimate by at most one step.
    q = F.when(q * d > n, q - 1).when((q + 1) * d <= n, q + 1).otherwise(q)
    twice_rem = (n - q * d) * 2
    return (q + F.when(twice_rem > d, 1).when(twice_rem < d, 0)
            .otherwise(F.when(F.pmod(q, F.lit(2)) == 1, 1).otherwise(0))).cast("int")
