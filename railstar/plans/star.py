"""Star-schema jobs: dimensions with stable ids, the calendar, the fact table,
its weekly increments and the first-run-flag entry point.

Store layout (see :class:`railstar.store.Store`): ``dim_stations``,
``dim_operators``, ``dim_trains``, ``dim_date``, ``fact_trains`` (partitioned
by scheduled month) and ``params``.  Dimensions are small and written whole;
the fact only ever receives appends of new keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar import schemas
from railstar.operators.enrich import to_silver
from railstar.operators.incremental import parameter_value
from railstar.functions import parse_date, utc_date
from railstar.operators.star import (
    build_dim_date,
    build_dim_date_for,
    build_dim_operators,
    build_dim_stations,
    build_dim_trains,
    extend_dim_date,
    extend_dim_stations,
    extend_dimension,
    one_row_per_event,
    resolve_fact,
    run_clock,
)
from railstar.operators.upsert import update_where
from railstar.plans import sql_parts as q
from railstar.session import new_work_dir
from railstar.sources.tables import job_parameters, landed_events, station_points
from railstar.store import Store

FACT_PARTITION = "event_month"
FIRST_RUN_FLAG = "is_first_run"
CALENDAR_FIRST_RUN_FLAG = "dim_date_is_first_run"


def _with_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, F.trunc("scheduled_date", "month"))


def _write_first_fact(store: Store, silver: DataFrame, dims: dict[str, DataFrame],
                      arrival_col: str | None = None) -> None:
    """Store one fact row per event key, in place of any fact there is.

    A key fixes its month, so events dealt out by month and key are compared and stored
    by the same tasks, in one shuffle.
    """
    # As bytes, keys take half the space that their hex text does.
    dealt = silver.withColumns({
        FACT_PARTITION: F.trunc(utc_date("scheduled_time"), "month"),
        "event_nk": F.unhex("event_nk")}).repartitionByRange(FACT_PARTITION, "event_nk")
    events = one_row_per_event(dealt, arrival_col, [FACT_PARTITION]).withColumn(
        "event_nk", F.lower(F.hex("event_nk")))
    fact = resolve_fact(events, dims["stations"], dims["operators"], dims["trains"], dims["date"])
    store.overwrite("fact_trains", _with_partition(fact), [FACT_PARTITION], gathered=True)


def read_fact(store: Store) -> DataFrame:
    return store.read("fact_trains", schemas.FACT_SCHEMA)


DIMENSION_TABLES = {
    "stations": ("dim_stations", schemas.DIM_STATIONS_SCHEMA),
    "operators": ("dim_operators", schemas.DIM_OPERATORS_SCHEMA),
    "trains": ("dim_trains", schemas.DIM_TRAINS_SCHEMA),
    "date": ("dim_date", schemas.DIM_DATE_SCHEMA),
}


def read_dims(store: Store) -> dict[str, DataFrame]:
    """The four dimensions; a dimension not written yet reads as empty."""
    return {key: store.read_or_empty(name, schema)
            for key, (name, schema) in DIMENSION_TABLES.items()}


def train_runs_of(store: Store, silver: DataFrame, arrival_col: str | None = None) -> DataFrame:
    """The distinct operators, trains and departure dates of typed events, stored.

    A run has dozens of events that share these values, so the dimensions made from them
    read this small table instead of the events.
    """
    columns = ["operator_short_code", *schemas.TRAIN_KEY, "departure_date",
               *([arrival_col] if arrival_col else [])]
    return store.stage(silver.select(*columns).distinct(), "runs")


def build_star(store: Store, silver: DataFrame, lookup: DataFrame, clock=None) -> DataFrame:
    """First run: dimensions, a calendar spanning the events' departure
    dates, and one fact row per event key; clears the first-run flag.

    A calendar that exists already keeps its ids and gains the missing days.

    ``silver`` should be a stored (or staged) typed table: it is read for its
    train runs, its stations and the fact.
    """
    clock = run_clock(clock) if clock is not None else None
    runs = train_runs_of(store, silver)
    store.overwrite("dim_stations", build_dim_stations(silver, lookup, clock))
    store.overwrite("dim_operators", build_dim_operators(runs, clock))
    store.overwrite("dim_trains", build_dim_trains(runs, clock))
    if store.exists("dim_date"):
        missing = extend_dim_date(store.read("dim_date", schemas.DIM_DATE_SCHEMA), needed=runs,
                                  needed_col="departure_date", clock=clock)
        store.append("dim_date", store.stage(missing, "dim_date"))
    else:
        store.overwrite("dim_date", build_dim_date_for(runs, "departure_date", clock))
    _write_first_fact(store, silver, read_dims(store))
    set_flag(store, FIRST_RUN_FLAG, 0)
    return read_fact(store)


def increment_star(store: Store, silver: DataFrame, lookup: DataFrame, clock=None,
                   arrival_col: str | None = None) -> DataFrame:
    """Later run: extend dimensions and calendar with continuing ids, then
    append one fact row per event key not yet in the fact.

    Existing ids and fact rows never change, and a rerun on the same input
    adds nothing, since every key it brings is then already present.  With
    ``arrival_col`` (each row's file position) the batch holds several files
    and ids, calendar days and kept rows are exactly those of applying the
    files one at a time.  New members are numbered from checkpointed
    frames, so each append reads nothing of the table it extends.
    """
    dims = read_dims(store)
    runs = train_runs_of(store, silver, arrival_col)
    extensions = {
        "dim_stations": extend_dim_stations(dims["stations"], silver, lookup, clock, arrival_col),
        "dim_operators": extend_dimension(dims["operators"], runs, schemas.OPERATOR_KEY,
                                          "operator_id", clock, arrival_col),
        "dim_trains": extend_dimension(dims["trains"], runs, schemas.TRAIN_KEY,
                                       "train_id", clock, arrival_col),
        "dim_date": extend_dim_date(dims["date"], needed=runs, needed_col="departure_date",
                                    clock=clock, arrival_col=arrival_col),
    }
    for name, rows in extensions.items():
        store.append(name, rows)
    dims = read_dims(store)
    if not store.exists("fact_trains"):
        _write_first_fact(store, silver, dims, arrival_col)
        return read_fact(store)
    # An event key fixes its scheduled month, so only the fact partitions of
    # the batch's months can hold its keys: read just those.
    months = silver.select(F.trunc(utc_date("scheduled_time"), "month").alias(FACT_PARTITION))
    existing = store.read_partitions("fact_trains", months)
    batch = one_row_per_event(silver, arrival_col).join(
        existing.select("event_nk"), "event_nk", "left_anti")
    fact = resolve_fact(batch, dims["stations"], dims["operators"], dims["trains"],
                        dims["date"])
    store.append("fact_trains", _with_partition(fact), [FACT_PARTITION])
    return read_fact(store)


# ---------------------------------------------------------------- parameters

def seed_parameters(store: Store, params: DataFrame) -> None:
    store.overwrite("params", params.select(*schemas.PARAMETERS_SCHEMA.fieldNames()))


def read_flag(store: Store, name: str) -> int | None:
    """A first-run flag's value; None when the table or the row is missing."""
    if not store.exists("params"):
        return None
    return parameter_value(store.read("params"), name)


def set_flag(store: Store, name: str, value: int) -> None:
    """Set one parameter in the stored parameter table, adding what is missing."""
    if read_flag(store, name) is not None:
        update_where(store, "params", F.col("param_name") == F.lit(name),
                     {"param_value": F.lit(value)})
        return
    kept = store.read_or_empty("params", schemas.PARAMETERS_SCHEMA).where(
        ~F.col("param_name").eqNullSafe(name))
    row = store.spark.createDataFrame([(name, value)], schemas.PARAMETERS_SCHEMA)
    store.overwrite("params", store.stage(kept.unionByName(row), "params"))


def star_refresh_job(store: Store, silver: DataFrame, lookup: DataFrame, clock=None) -> DataFrame:
    """Weekly entry point: a flag of 1 (or no flag) builds the star, any
    other value extends it; the flag is 0 afterwards."""
    flag = read_flag(store, FIRST_RUN_FLAG)
    if flag is None or flag == 1:
        return build_star(store, silver, lookup, clock)
    return increment_star(store, silver, lookup, clock)


def calendar_job(store: Store, as_of: dt.date | str, start: dt.date | str = "2025-01-01",
                 clock=None) -> DataFrame:
    """Daily calendar job: append every missing day up to ``as_of`` with
    continuing ids; without a calendar, build ``start``..``as_of``.

    An existing calendar is never rebuilt, whatever the run flag says, since
    fact rows refer to its ids.
    """
    if store.exists("dim_date"):
        cal = store.read("dim_date", schemas.DIM_DATE_SCHEMA)
        store.append("dim_date", store.stage(extend_dim_date(cal, as_of=as_of, clock=clock),
                                             "dim_date"))
    else:
        store.overwrite("dim_date", build_dim_date(store.spark, start, as_of, clock))
    set_flag(store, CALENDAR_FIRST_RUN_FLAG, 0)
    return store.read("dim_date", schemas.DIM_DATE_SCHEMA)


# ---------------------------------------------------------------- queries over the tables

def typed_events(spark: SparkSession, tables: str) -> DataFrame:
    """All landed events typed as the silver load types them, as one batch."""
    ev = landed_events(spark, tables).select(*schemas.FEED_COLUMNS)
    return to_silver(ev)


def _star_store(spark: SparkSession, tables: str, label: str) -> tuple[Store, DataFrame]:
    store = Store(spark, new_work_dir(spark, label))
    silver = store.stage(typed_events(spark, tables), "silver")
    seed_parameters(store, job_parameters(spark, tables))
    return store, silver


def station_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Station dimension from all landed events and the station metadata."""
    store = Store(spark, new_work_dir(spark, "dim-stations"))
    silver = typed_events(spark, tables)
    store.overwrite("dim_stations", build_dim_stations(silver, station_points(spark, tables)))
    return store.read("dim_stations", schemas.DIM_STATIONS_SCHEMA)


def operator_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Operator dimension from all landed events."""
    store = Store(spark, new_work_dir(spark, "dim-operators"))
    store.overwrite("dim_operators", build_dim_operators(typed_events(spark, tables)))
    return store.read("dim_operators", schemas.DIM_OPERATORS_SCHEMA)


def train_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Train dimension from all landed events."""
    store = Store(spark, new_work_dir(spark, "dim-trains"))
    store.overwrite("dim_trains", build_dim_trains(typed_events(spark, tables)))
    return store.read("dim_trains", schemas.DIM_TRAINS_SCHEMA)


def calendar_build(spark: SparkSession, tables: str, start: dt.date | str | None = None,
                   end: dt.date | str | None = None) -> DataFrame:
    """Calendar from ``start`` to ``end``, by default over all departure dates."""
    day = parse_date("departureDate")
    first, last = landed_events(spark, tables).agg(F.min(day), F.max(day)).first()
    store = Store(spark, new_work_dir(spark, "calendar"))
    seed_parameters(store, job_parameters(spark, tables))
    return calendar_job(store, end or last, start or first)


CALENDAR_BUILD_SQL = """
WITH span AS (SELECT min(CAST(departureDate AS DATE)) AS lo, max(CAST(departureDate AS DATE)) AS hi
              FROM timetable_events)
SELECT d::DATE AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday,
       dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(week(d) AS INTEGER) AS week_number, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(date_diff('day', lo, d::DATE) + 1 AS INTEGER) AS date_id
FROM span, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) t(d)"""


def fact_build(spark: SparkSession, tables: str) -> DataFrame:
    """First-run fact over all landed events, read back from the store."""
    store, silver = _star_store(spark, tables, "fact")
    return build_star(store, silver, station_points(spark, tables))


def fact_increment(spark: SparkSession, tables: str, split: str = "2025-06-29") -> DataFrame:
    """Fact after a first run over departures up to ``split`` and a later run
    over the rest, each batch typed with its own mean delay."""
    return read_fact(incremental_star_store(spark, tables, split))


def incremental_star_store(spark: SparkSession, tables: str, split: str = "2025-06-29") -> Store:
    """A store after a first run up to ``split`` and a later run after it."""
    store = Store(spark, new_work_dir(spark, "increment"))
    seed_parameters(store, job_parameters(spark, tables))
    ev = landed_events(spark, tables).select(*schemas.FEED_COLUMNS)
    d = F.to_date("departureDate")
    lookup = station_points(spark, tables)
    first = store.stage(to_silver(ev.where(d <= F.lit(split))), "silver-1")
    build_star(store, first, lookup)
    second = store.stage(to_silver(ev.where(~(d <= F.lit(split)) | d.isNull())), "silver-2")
    increment_star(store, second, lookup)
    return store


def star_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The weekly entry point run once with the tables' run flags."""
    store, silver = _star_store(spark, tables, "refresh")
    return star_refresh_job(store, silver, station_points(spark, tables))


def parameter_after_update(spark: SparkSession, tables: str) -> DataFrame:
    """The parameter table after clearing the first-run flag in a stored copy."""
    store = Store(spark, new_work_dir(spark, "params"))
    seed_parameters(store, job_parameters(spark, tables))
    update_where(store, "params", F.col("param_name") == F.lit(FIRST_RUN_FLAG),
                 {"param_value": F.lit(0)})
    return store.read("params", schemas.PARAMETERS_SCHEMA)


UPDATED_PARAMETERS_SQL = """
SELECT param_name, CASE WHEN param_name = 'is_first_run' THEN 0 ELSE param_value END AS param_value
FROM job_parameters
"""

FIRST_RUN_FLAG_SQL = "SELECT param_value FROM job_parameters WHERE param_name = 'is_first_run'"


def first_run_flag(spark: SparkSession, tables: str, name: str = FIRST_RUN_FLAG) -> DataFrame:
    """Value of one named run parameter."""
    from railstar.operators.incremental import lookup_parameter
    return lookup_parameter(job_parameters(spark, tables), name)


# Expected-result SQL: the fact of a first run over all landed events.
TYPED_ALL_SQL = f"""
typed AS (SELECT {q.silver_select()} FROM timetable_events,
          {q.batch_mean('timetable_events')} mean_delay)"""

DIMENSIONS_SQL = """
stations AS (SELECT station_short_code,
                    CAST(row_number() OVER (ORDER BY station_short_code NULLS FIRST) AS INTEGER) AS station_id
             FROM (SELECT DISTINCT station_short_code FROM typed)),
operators AS (SELECT operator_short_code,
                     CAST(row_number() OVER (ORDER BY operator_short_code NULLS FIRST) AS INTEGER) AS operator_id
              FROM (SELECT DISTINCT operator_short_code FROM typed)),
trains AS (SELECT train_number, train_category, train_type, commuter_line_id,
                  CAST(row_number() OVER (ORDER BY train_number NULLS FIRST, train_category NULLS FIRST,
                       train_type NULLS FIRST, commuter_line_id NULLS FIRST) AS INTEGER) AS train_id
           FROM (SELECT DISTINCT train_number, train_category, train_type, commuter_line_id FROM typed)),
calendar AS (SELECT d::DATE AS date,
                    CAST(date_diff('day', (SELECT min(departure_date) FROM typed), d::DATE) + 1 AS INTEGER) AS date_id
             FROM range((SELECT min(departure_date) FROM typed),
                        (SELECT max(departure_date) FROM typed) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))"""

FACT_ORDER_SQL = """actual_time DESC NULLS LAST, difference_in_minutes DESC NULLS LAST,
                      departure_date DESC NULLS LAST, cancelled DESC NULLS LAST,
                      train_stopping DESC NULLS LAST, operator_short_code DESC NULLS LAST,
                      train_category DESC NULLS LAST, train_type DESC NULLS LAST,
                      commuter_line_id DESC NULLS LAST"""

FACT_ROWS_SQL = f"""
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_nk
             ORDER BY {FACT_ORDER_SQL}) AS rn
             FROM typed) WHERE rn = 1),
fact AS (
SELECT b.event_nk, b.cancelled, b.event_type, b.train_stopping, b.commercial_stop,
       CAST(b.scheduled_time AS DATE) AS scheduled_date, b.scheduled_time, b.actual_time,
       b.difference_in_minutes, b.actual_hour, s.station_id, o.operator_id, t.train_id, c.date_id
FROM best b
JOIN stations s ON b.station_short_code = s.station_short_code
JOIN operators o ON b.operator_short_code = o.operator_short_code
JOIN trains t ON b.train_number IS NOT DISTINCT FROM t.train_number
             AND b.train_category IS NOT DISTINCT FROM t.train_category
             AND b.train_type IS NOT DISTINCT FROM t.train_type
             AND b.commuter_line_id IS NOT DISTINCT FROM t.commuter_line_id
JOIN calendar c ON b.departure_date = c.date)"""

FACT_BUILD_SQL = f"WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL},{FACT_ROWS_SQL} SELECT * FROM fact"

STATION_DIMENSION_SQL = f"""WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL}
SELECT s.station_short_code, s.station_id, n.station_name FROM stations s
LEFT JOIN (SELECT stationShortCode, min(stationName) AS station_name FROM station_points
           WHERE stationName IS NOT NULL GROUP BY 1) n ON n.stationShortCode = s.station_short_code"""

OPERATOR_DIMENSION_SQL = f"WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL} SELECT * FROM operators"

TRAIN_DIMENSION_SQL = f"WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL} SELECT * FROM trains"
