"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstar.functions.times import _col, iso_week


def calendar_parts(d: str | Column) -> dict[str, Column]:
    """Year, month, day of month, ISO week and quarter."""
    d = _col(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week_number": iso_week(d),
        "quarter": F.quarter(d).cast("int"),
    }


def weekday_parts(d: str | Column) -> dict[str, Column]:
    """Weekday (Sunday = 1 ... Saturday = 7), English day name, weekend flag."""
    d = _col(d)
    weekday = F.dayofweek(d).cast("int")
    return {
        "weekday": weekday,
        "weekday_name": F.date_format(d, "EEEE"),
        "is_weekend": weekday.isin(1, 7),
    }
