"""Star-schema operators: dimensions with stable ids, calendar, fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar import schemas
from railstar.functions import calendar_parts, utc_date, weekday_parts
from railstar.operators.joins import (
    composite_key_join,
    date_dimension_join,
    dimension_join,
)
from railstar.operators.keys import assign_surrogate_keys, continue_surrogate_keys, key_order


def run_clock(clock: dt.datetime | Column | None = None) -> Column:
    """The run's clock: one value for every row of a job."""
    if clock is None:
        return F.current_timestamp()
    return clock if isinstance(clock, Column) else F.lit(clock).cast("timestamp")


# ---------------------------------------------------------------- dimensions

def station_names(lookup: DataFrame, code_col: str = "stationShortCode",
                  name_col: str = "stationName") -> DataFrame:
    """One name per code: the smallest non-NULL name, text untouched."""
    return (lookup.where(F.col(name_col).isNotNull())
            .groupBy(F.col(code_col).alias("station_short_code"))
            .agg(F.min(name_col).alias("station_name")))


def build_dim_stations(silver: DataFrame, lookup: DataFrame, clock=None) -> DataFrame:
    """Every station code seen in the events, numbered in code order, named
    from the lookup (NULL when the lookup has no name for it)."""
    members = silver.select("station_short_code").distinct()
    numbered = assign_surrogate_keys(members, key_order(schemas.STATION_KEY), "station_id")
    names = station_names(lookup)
    return (numbered.join(names, "station_short_code", "left")
            .select("station_short_code", "station_id",
                    run_clock(clock).alias("updated_at"), "station_name"))


def build_dim_operators(silver: DataFrame, clock=None) -> DataFrame:
    """Every operator code seen (NULL is a member), numbered NULL first."""
    members = silver.select("operator_short_code").distinct()
    numbered = assign_surrogate_keys(members, key_order(schemas.OPERATOR_KEY), "operator_id")
    return numbered.select("operator_short_code", "operator_id",
                           run_clock(clock).alias("updated_at"))


def build_dim_trains(silver: DataFrame, clock=None) -> DataFrame:
    """Every distinct (number, category, type, commuter line), numbered over
    all four columns with NULL before any value."""
    members = silver.select(*schemas.TRAIN_KEY).distinct()
    numbered = assign_surrogate_keys(members, key_order(schemas.TRAIN_KEY), "train_id")
    return numbered.select(*schemas.TRAIN_KEY, "train_id", run_clock(clock).alias("updated_at"))


def extend_dimension(dim: DataFrame, silver: DataFrame, keys: list[str], id_col: str,
                     clock=None, arrival_col: str | None = None) -> DataFrame:
    """New members of ``silver`` numbered from the dimension's greatest id + 1.

    Returns only the new rows, in the dimension's column order, so they can
    be appended without rewriting existing members.  ``arrival_col`` numbers
    them file by file (see :func:`continue_surrogate_keys`).
    """
    fresh = continue_surrogate_keys(silver, dim, keys, id_col, arrival_col)
    return fresh.select(*[run_clock(clock).alias(c) if c == "updated_at" else F.col(c)
                          for c in dim.columns])


def extend_dim_stations(dim: DataFrame, silver: DataFrame, lookup: DataFrame,
                        clock=None, arrival_col: str | None = None) -> DataFrame:
    """New station members with continuing ids and their lookup names."""
    fresh = continue_surrogate_keys(silver, dim, schemas.STATION_KEY, "station_id", arrival_col)
    names = station_names(lookup)
    return (fresh.join(names, "station_short_code", "left")
            .select("station_short_code", "station_id",
                    run_clock(clock).alias("updated_at"), "station_name"))


# ---------------------------------------------------------------- calendar

def calendar_rows(days: DataFrame, date_id: Column, clock=None) -> DataFrame:
    """Calendar columns for a frame of days (column ``date``)."""
    parts = calendar_parts("date")
    wk = weekday_parts("date")
    return days.select(
        "date", parts["year"].alias("year"), parts["month"].alias("month"),
        parts["day"].alias("day"), wk["weekday"].alias("weekday"),
        wk["weekday_name"].alias("weekday_name"), wk["is_weekend"].alias("is_weekend"),
        parts["week_number"].alias("week_number"), parts["quarter"].alias("quarter"),
        run_clock(clock).alias("updated_at"), date_id.cast("int").alias("date_id"),
    )


def _day_range(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    # The span is a few thousand days at most, generated from one bounds row.
    return (bounds.where(F.col(lo) <= F.col(hi))
            .select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("date")))


def build_dim_date(spark, start: dt.date | str, end: dt.date | str, clock=None) -> DataFrame:
    """Full calendar from ``start`` to ``end``; ``date_id`` is 1 on ``start``.

    Ids are arithmetic on the date, so no window or sort is needed.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (spark.range(max((end_d - start_d).days + 1, 0))
            .select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date")))
    return calendar_rows(days, F.datediff("date", F.lit(start_d)) + 1, clock)


def build_dim_date_for(dates: DataFrame, date_col: str, clock=None) -> DataFrame:
    """Calendar from the smallest to the greatest date of ``dates``."""
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = _day_range(bounds, "lo", "hi")
    first = bounds.select("lo").scalar()
    return calendar_rows(days, F.datediff("date", first) + 1, clock)


def extend_dim_date(cal: DataFrame, as_of: dt.date | str | Column | None = None,
                    needed: DataFrame | None = None, needed_col: str = "date",
                    clock=None, arrival_col: str | None = None) -> DataFrame:
    """New calendar days, numbered from the greatest ``date_id`` + 1 in date order.

    Adds every day after the calendar's last date up to ``as_of`` (or up to
    the greatest date of ``needed``), plus any date of ``needed`` the
    calendar lacks, earlier ones included.  An empty calendar starts at the
    first needed date.  Existing rows are never renumbered; returns only the
    new rows, and running again adds nothing.

    With ``arrival_col`` the needed dates come from several files applied
    in that order: file k adds the days from the previous files' greatest
    date up to its own, and ids follow (file, date) as if the files had been
    processed one at a time.
    """
    spark = cal.sparkSession
    last = cal.agg(F.max("date")).scalar()
    if arrival_col and needed is not None:
        per_file = needed.groupBy(F.col(arrival_col).alias("_k")).agg(
            F.min(needed_col).alias("_lo"), F.max(needed_col).alias("_hi"))
        # One row per file of the batch: the running maximum is a tiny window.
        w = Window.orderBy("_k")
        first_lo = F.first("_lo").over(w.rowsBetween(Window.unboundedPreceding, 0))
        start = F.coalesce(last, F.date_sub(first_lo, 1))
        upto = F.greatest(start, F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        spans = per_file.select("_k", start.alias("_start"), upto.alias("_upto"))
        spans = spans.select("_k", F.coalesce(
            F.lag("_upto").over(w), F.col("_start")).alias("_from"), "_upto")
        ranged = spans.where(F.col("_upto") > F.col("_from")).select(
            "_k", F.explode(F.sequence(F.date_add("_from", 1), F.col("_upto"))).alias("date"))
        direct = needed.select(F.col(arrival_col).alias("_k"), F.col(needed_col).alias("date"))
        candidates = (ranged.unionByName(direct).where(F.col("date").isNotNull())
                      .groupBy("date").agg(F.min("_k").alias("_k")))
        missing = candidates.join(cal.select("date"), "date", "left_anti")
        order = [F.col("_k").asc(), F.col("date").asc()]
    else:
        if as_of is None and needed is not None:
            upper = needed.agg(F.max(needed_col)).scalar()
        elif isinstance(as_of, Column):
            upper = as_of
        else:
            upper = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
        first_needed = (needed.agg(F.min(needed_col)).scalar() if needed is not None
                        else F.lit(None).cast("date"))
        bounds = spark.range(1).select(
            F.coalesce(F.date_add(last, 1), first_needed).alias("lo"),
            upper.cast("date").alias("hi"))
        candidates = _day_range(bounds, "lo", "hi")
        if needed is not None:
            candidates = candidates.unionByName(
                needed.select(F.col(needed_col).alias("date")).where(F.col("date").isNotNull()))
        missing = candidates.distinct().join(cal.select("date"), "date", "left_anti")
        order = key_order(["date"])
    base = cal.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    numbered = assign_surrogate_keys(missing.select("date", *(["_k"] if arrival_col else [])),
                                     order, "date_id", start=base)
    return calendar_rows(numbered, F.col("date_id"), clock)


# ---------------------------------------------------------------- fact

# Values of a fact row besides its actual time and delay, in the order in which rows that
# tie on those two are compared.
FACT_VALUE_COLUMNS = [
    "departure_date", "cancelled", "train_stopping", "operator_short_code", "train_category",
    "train_type", "commuter_line_id", "commercial_stop", "event_type", "scheduled_time",
    "station_short_code", "train_number", "actual_hour",
]


def one_row_per_event(silver: DataFrame, arrival_col: str | None = None,
                      fixed_by_key: list[str] = ()) -> DataFrame:
    """One typed row per ``event_nk``: the greatest actual time (NULL lowest),
    then the greatest delay, then the greatest of ``FACT_VALUE_COLUMNS``.
    With ``arrival_col`` the earliest file holding the key comes first.
    Columns ``fixed_by_key`` have one value for each key and are kept.

    An aggregate on the key with map-side partial aggregation, so
    repeated rows collapse before the shuffle and no key's rows are ever
    gathered in one place.
    """
    first = [(-F.col(arrival_col)).alias("_first")] if arrival_col else []
    ranked = F.struct(*first, F.col("actual_time"), F.col("difference_in_minutes"),
                      *[F.col(c) for c in FACT_VALUE_COLUMNS])
    return (silver.groupBy("event_nk", *fixed_by_key).agg(F.max(ranked).alias("_r"))
            .select("event_nk", *fixed_by_key, "_r.*").drop("_first"))


def resolve_fact(events: DataFrame, dim_stations: DataFrame, dim_operators: DataFrame,
                 dim_trains: DataFrame, dim_date: DataFrame, null_safe: bool = True) -> DataFrame:
    """Replace natural values by dimension ids; rows whose ids do not all
    resolve are dropped.  Train attributes match NULL to NULL."""
    j = dimension_join(events, dim_stations, "station_short_code", ["station_id"])
    j = dimension_join(j, dim_operators, "operator_short_code", ["operator_id"])
    j = composite_key_join(j, dim_trains, schemas.TRAIN_KEY, ["train_id"], null_safe=null_safe)
    j = date_dimension_join(j, dim_date, "departure_date", ["date_id"])
    return j.select(
        "event_nk", "cancelled", "event_type", "train_stopping", "commercial_stop",
        utc_date("scheduled_time").alias("scheduled_date"), "scheduled_time", "actual_time",
        F.col("difference_in_minutes").cast("int").alias("difference_in_minutes"),
        F.col("actual_hour").cast("int").alias("actual_hour"),
        "station_id", "operator_id", "train_id", "date_id",
    )


def fact_with_natural_values(fact: DataFrame, dim_stations: DataFrame, dim_operators: DataFrame,
                             dim_trains: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows joined back to their dimensions' natural values."""
    j = fact.join(dim_stations.select("station_id", "station_short_code"),
                  "station_id", "left")
    j = j.join(dim_operators.select("operator_id", "operator_short_code"),
               "operator_id", "left")
    j = j.join(dim_trains.select("train_id", *schemas.TRAIN_KEY),
               "train_id", "left")
    j = j.join(dim_date.select("date_id", "date"), "date_id", "left")
    return j


DESCRIBED_COLUMNS = [
    "event_nk", "departure_date", *schemas.TRAIN_KEY, "station_short_code", "station_name",
    "operator_short_code", "event_type", "cancelled", "scheduled_time", "actual_time",
    "difference_in_minutes",
]


def described_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with each id replaced by the values of its dimension row."""
    return (fact.join(dims["stations"].drop("updated_at"), "station_id")
            .join(dims["operators"].drop("updated_at"), "operator_id")
            .join(dims["trains"].drop("updated_at"), "train_id")
            .join(dims["date"].select("date_id", F.col("date").alias("departure_date")), "date_id")
            .select(*DESCRIBED_COLUMNS))
