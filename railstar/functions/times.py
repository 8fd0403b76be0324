"""Column expressions for feed dates and times.

Feed times are ISO text with milliseconds and a zone designator
(``2024-01-03T12:30:00.000Z``).  They parse to Spark timestamps, which are
instants, so the result does not depend on the session time zone.  Anything
that reads a wall-clock field (hour, calendar date, text form) goes through
:func:`utc_wall_clock` so it is taken in UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def parse_date(c: str | Column, strict: bool = True) -> Column:
    """``yyyy-MM-dd`` text to a date; malformed text raises unless ``strict`` is off."""
    fn = F.to_date if strict else F.try_to_date
    return fn(_col(c), DATE_FORMAT)


def parse_timestamp(c: str | Column, strict: bool = True) -> Column:
    """ISO-8601 text with an offset or ``Z`` to the instant it names."""
    return _col(c).cast("timestamp") if strict else _col(c).try_cast("timestamp")


def utc_wall_clock(ts: str | Column) -> Column:
    """A timestamp whose session-zone fields equal the UTC fields of ``ts``."""
    zone = _session_zone()
    if zone in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        return _col(ts)
    return F.to_utc_timestamp(_col(ts), zone)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour 0-23 of an instant, in UTC."""
    return F.hour(utc_wall_clock(ts))


def utc_text(ts: str | Column) -> Column:
    """Spark's text form of an instant in UTC: ``yyyy-MM-dd HH:mm:ss`` plus a
    fraction only when it is non-zero, trailing zeros removed."""
    return utc_wall_clock(ts).cast("string")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch; fractions are dropped (floor)."""
    return F.unix_seconds(_col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of whole epoch seconds; NULL when either side is NULL."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds between two instants / 60 rounded half away from zero, as int.

    ``round`` on a double rounds halves away from zero, and every half minute
    (a multiple of 30 seconds over 60) is exact in binary, so 150 s gives 3
    and -150 s gives -3.
    """
    return F.round(seconds_between(later, earlier) / F.lit(60.0), 0).cast("int")


def format_date(c: str | Column, pattern: str = DATE_FORMAT) -> Column:
    """Date to text, e.g. ``yyyy-MM-dd`` or ``dd.MM.yyyy``."""
    return F.date_format(_col(c), pattern)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def monday_on_or_before(d: str | Column) -> Column:
    """The Monday of the ISO week holding ``d``."""
    # weekday(): Monday = 0 ... Sunday = 6.
    return F.date_sub(_col(d), F.weekday(_col(d)))


def iso_week_year(d: str | Column) -> Column:
    """ISO week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO week number 1-53."""
    return F.weekofyear(_col(d)).cast("int")
