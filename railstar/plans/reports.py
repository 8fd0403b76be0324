"""Report queries over landed events and the star schema.

Per-key reports are hash aggregates (partial aggregation before the
shuffle, so the hub station or the dominant operator never lands whole in
one task); per-run orderings use windows partitioned by run, which stay
small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar import schemas
from railstar.functions import (
    iso_week,
    iso_week_year,
    month_start,
    natural_key_hash,
    parse_date,
    parse_timestamp,
    seconds_between,
    utc_date,
)
from railstar.operators.enrich import to_silver
from railstar.operators.keys import null_safe_condition
from railstar.operators.network import bfs_hops, connected_components, event_order, station_edges
from railstar.operators.star import FACT_VALUE_COLUMNS, fact_with_natural_values, station_names
from railstar.operators.upsert import latest_per_key, merge_upsert
from railstar.plans import sql_parts as q
from railstar.plans.raw_layer import load_id_of
from railstar.plans.star import (
    TYPED_ALL_SQL,
    DIMENSIONS_SQL,
    FACT_ROWS_SQL,
    build_star,
    incremental_star_store,
    read_dims,
    read_fact,
    _star_store,
)
from railstar.session import new_work_dir
from railstar.sources.tables import landed_events, station_points
from railstar.store import Store

# Event key of a landed row for upserts: run, station, event type, scheduled time.
EVENT_KEY = ["departureDate", "trainNumber", "stationShortCode", "type", "scheduledTime"]
RUN_KEY = ["departureDate", "trainNumber"]
FILE_ORDER = ["file_modified_at", "source_file"]


# Which of a file's rows for one event key counts: the greatest by these columns, then by the
# others in feed order.
VERSION_ORDER = ["actualTime", "differenceInMinutes"]


def current_events(landed: DataFrame) -> DataFrame:
    """One row per event key: the row of the last landed file holding it
    (files ordered by modification time, then path).

    Comparing rows sorts them.  Landed files compress well, so one split of them can hold
    millions of rows; they are dealt out by key first, and each task sorts a small share.
    """
    return latest_per_key(landed.repartition(*EVENT_KEY), EVENT_KEY, FILE_ORDER + VERSION_ORDER)


CURRENT_EVENTS_SQL = """
current AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY departureDate, trainNumber, stationShortCode, "type",
                               scheduledTime ORDER BY file_modified_at DESC, source_file DESC,
                               actualTime DESC NULLS LAST, differenceInMinutes DESC NULLS LAST,
                               trainCategory DESC NULLS LAST, trainType DESC NULLS LAST,
                               commuterLineID DESC NULLS LAST, trainStopping DESC NULLS LAST,
                               commercialStop DESC NULLS LAST, operatorUICCode DESC NULLS LAST,
                               operatorShortCode DESC NULLS LAST, cancelled DESC NULLS LAST) AS rn
  FROM timetable_events) WHERE rn = 1)"""

# ---------------------------------------------------------------- upsert of landed files

MERGED_EVENTS_SQL = f"""WITH {CURRENT_EVENTS_SQL}
SELECT departureDate, trainNumber, trainCategory, trainType, commuterLineID, stationShortCode,
       "type", trainStopping, commercialStop, scheduledTime, actualTime, differenceInMinutes,
       operatorUICCode, operatorShortCode, cancelled, source_file,
       timezone('UTC', file_modified_at) AS file_modified_at
FROM current"""


def upsert_landed_files(store: Store, name: str, landed: DataFrame) -> None:
    """Apply a set of landed files to a stored event table as upserts.

    Within a file exact repeats count once.  Of different rows for one key the greatest
    (see ``VERSION_ORDER``) is applied, and the others go to the table ``<name>_conflicts``,
    in the partition of their file.  Across files the last one (by modification
    time, then path) wins, which is what applying them one by one gives;
    the winners then replace their keys in the table, month by month.

    One aggregate per (key, file) yields the least and greatest row, which
    differ exactly when the file conflicts on that key; a second aggregate
    per key keeps the last file's row and whether any file conflicted.
    Both combine map-side, so neither repeats nor a hot file gather in one
    task.  Rejected rows are looked up for the keys in conflict only.
    """
    row = F.struct(*VERSION_ORDER, *[c for c in landed.columns
                                     if c not in EVENT_KEY + FILE_ORDER + VERSION_ORDER])
    per_file = landed.groupBy(*EVENT_KEY, *FILE_ORDER).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    winners = per_file.groupBy(*EVENT_KEY).agg(
        F.max(F.struct(*FILE_ORDER, "_hi")).alias("_best"),
        F.max(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"))
    staged = store.stage(winners.select(
        *EVENT_KEY, *[f"_best.{c}" for c in FILE_ORDER], "_best._hi.*", "_conflict"), "upsert")
    in_conflict = staged.where("_conflict").select(*EVENT_KEY)
    if not in_conflict.isEmpty():
        versions = landed.join(in_conflict, null_safe_condition(landed, in_conflict, EVENT_KEY),
                               "left_semi").distinct()
        greatest = F.max(row).over(Window.partitionBy(*EVENT_KEY, *FILE_ORDER))
        rejected = versions.withColumn("_rejected", row < greatest).where("_rejected")
        store.replace_partitions(f"{name}_conflicts", rejected.drop("_rejected").withColumn(
            "load_id", load_id_of()), ["load_id"])
    rows = staged.select(*landed.columns).withColumn(
        "departure_month", F.trunc(parse_date("departureDate"), "month"))
    merge_upsert(store, name, rows, EVENT_KEY, ["departure_month"], check=False)


def merged_events(spark: SparkSession, tables: str, cutoff: str = "2025-07-01") -> DataFrame:
    """Landed files applied as upserts in two runs (files modified before
    ``cutoff``, then the rest), read back from the event table."""
    store = Store(spark, new_work_dir(spark, "upsert"))
    landed = landed_events(spark, tables)
    early = F.col("file_modified_at") < F.lit(cutoff).cast("timestamp")
    upsert_landed_files(store, "events", landed.where(early))
    upsert_landed_files(store, "events", landed.where(~early))
    return store.read("events", schemas.LANDED_SCHEMA)


# ---------------------------------------------------------------- event reports

CANCELLATION_RATES_SQL = f"""WITH {CURRENT_EVENTS_SQL}
SELECT operatorShortCode AS operator_short_code,
       CAST(date_trunc('month', CAST(departureDate AS DATE)) AS DATE) AS month,
       count(*) AS events, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS rate
FROM current GROUP BY ALL"""


def cancellation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Share of cancelled events per operator and departure month."""
    ev = current_events(landed_events(spark, tables))
    agg = ev.groupBy(F.col("operatorShortCode").alias("operator_short_code"),
                     month_start(parse_date("departureDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"))
    return agg.withColumn("rate", F.col("cancelled") / F.col("events"))


BUSIEST_STATIONS_SQL = f"""WITH {CURRENT_EVENTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, stationShortCode) AS INTEGER) AS rank,
       stationShortCode AS station_short_code, count(*) AS events
FROM current GROUP BY stationShortCode ORDER BY rank LIMIT 10"""


def busiest_stations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most distinct events, ranked from 1."""
    counts = (current_events(landed_events(spark, tables))
              .groupBy(F.col("stationShortCode").alias("station_short_code"))
              .agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("station_short_code").asc()).limit(k)
    # At most k rows remain, so ranking them in one window is free.
    w = Window.orderBy(F.col("events").desc(), F.col("station_short_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "station_short_code", "events")


OVERNIGHT_EVENTS_SQL = f"""
SELECT CAST(departureDate AS DATE) AS departure_date, count(*) AS overnight_rows,
       count(DISTINCT trainNumber) AS runs,
       CAST(max(date_diff('day', CAST(departureDate AS DATE), CAST({q.ts('scheduledTime')} AS DATE))) AS INTEGER) AS max_days_after
FROM timetable_events
WHERE CAST({q.ts('scheduledTime')} AS DATE) <> CAST(departureDate AS DATE)
GROUP BY 1"""


def overnight_events(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose scheduled UTC day differs from the departure date, per departure date."""
    ev = landed_events(spark, tables)
    dep = parse_date("departureDate")
    sched_day = utc_date(parse_timestamp("scheduledTime"))
    rows = ev.where(sched_day != dep).select(dep.alias("departure_date"), "trainNumber",
                                             F.datediff(sched_day, dep).alias("days_after"))
    return rows.groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("overnight_rows"),
        F.count_distinct("trainNumber").alias("runs"),
        F.max("days_after").cast("int").alias("max_days_after"))


DUPLICATE_EVENT_KEYS_SQL = f"""
WITH k AS (SELECT *, {q.EVENT_NK} AS event_nk FROM timetable_events)
SELECT event_nk, count(*) AS copies,
       count(DISTINCT (departureDate, trainNumber, trainCategory, trainType, commuterLineID,
             stationShortCode, "type", trainStopping, commercialStop, scheduledTime, actualTime,
             differenceInMinutes, operatorUICCode, operatorShortCode, cancelled)) AS distinct_versions,
       count(DISTINCT source_file) AS files
FROM k GROUP BY event_nk HAVING count(*) > 1"""


def duplicate_event_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Event keys landed more than once: copies, distinct versions, files."""
    key = natural_key_hash("trainNumber", "stationShortCode", "type",
                           parse_timestamp("scheduledTime"))
    # Rows are dealt out by key once, as bytes, and leave their task only where a key repeats.
    dealt = landed_events(spark, tables).select(
        F.unhex(key).alias("event_nk"), *schemas.FEED_COLUMNS, "source_file").repartition("event_nk")
    repeated = dealt.withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("event_nk"))).where("n > 1")
    return repeated.groupBy(F.lower(F.hex("event_nk")).alias("event_nk")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*schemas.FEED_COLUMNS)).alias("distinct_versions"),
        F.count_distinct("source_file").alias("files"))


UNNAMED_STATIONS_SQL = """
SELECT stationShortCode AS station_short_code, count(*) AS events,
       stationShortCode IN (SELECT stationShortCode FROM station_points) AS listed
FROM timetable_events
WHERE stationShortCode NOT IN (SELECT stationShortCode FROM station_points WHERE stationName IS NOT NULL)
GROUP BY stationShortCode"""


def unnamed_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Event station codes the lookup cannot name, with event counts."""
    points = station_points(spark, tables)
    named = station_names(points).select("station_short_code")
    listed = (points.select(F.col("stationShortCode").alias("station_short_code")).distinct()
              .withColumn("listed", F.lit(True)))
    counts = (landed_events(spark, tables)
              .groupBy(F.col("stationShortCode").alias("station_short_code"))
              .agg(F.count(F.lit(1)).alias("events")))
    return (counts.join(named, "station_short_code", "left_anti")
            .join(listed, "station_short_code", "left")
            .select("station_short_code", "events",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


TRAIN_NUMBER_CONFLICTS_SQL = """
WITH m AS (SELECT DISTINCT CAST(trainNumber AS INTEGER) AS train_number, trainCategory, trainType,
                  commuterLineID FROM timetable_events),
c AS (SELECT train_number, count(*) AS members FROM m GROUP BY 1 HAVING count(*) > 1)
SELECT c.train_number, c.members,
       (SELECT count(DISTINCT departureDate) FROM timetable_events e
        WHERE CAST(e.trainNumber AS INTEGER) = c.train_number) AS runs,
       (SELECT list(DISTINCT trainType ORDER BY trainType) FROM timetable_events e
        WHERE CAST(e.trainNumber AS INTEGER) = c.train_number AND trainType IS NOT NULL) AS types
FROM c"""


def train_number_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Train numbers with more than one train member, their runs and types."""
    ev = landed_events(spark, tables).select(
        F.col("trainNumber").cast("int").alias("train_number"), "trainCategory", "trainType",
        "commuterLineID", "departureDate").distinct()
    # Only now, with one row for each run, do the distinct counts multiply the rows.
    per_number = ev.groupBy("train_number").agg(
        F.count_distinct(F.struct("trainCategory", "trainType", "commuterLineID"))
        .alias("members"),
        F.count_distinct("departureDate").alias("runs"),
        F.array_sort(F.collect_set("trainType")).alias("types"))
    return per_number.where(F.col("members") > 1)


def run_summaries(events: DataFrame) -> DataFrame:
    """One row per run from its events: ends, counts, delays, schedule span.

    ``min_by``/``max_by`` over the event order replace a sort: one hash
    aggregate per run with partial aggregation.
    """
    sched = parse_timestamp("scheduledTime")
    order = F.struct(sched.alias("t"),
                     F.when(F.col("type") == "ARRIVAL", 0).otherwise(1).alias("r"),
                     F.col("stationShortCode").alias("c"))
    return events.groupBy(*RUN_KEY).agg(
        F.min_by("stationShortCode", order).alias("first_station"),
        F.max_by("stationShortCode", order).alias("last_station"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("trainStopping") & (F.col("type") == "ARRIVAL"), 1)).alias("stops"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_events"),
        F.max("differenceInMinutes").cast("int").alias("max_delay"),
        F.max_by("differenceInMinutes", order).cast("int").alias("final_delay"),
        F.min(sched).alias("first_scheduled"),
        F.max(sched).alias("last_scheduled"),
    ).select(parse_date("departureDate").alias("departure_date"),
             F.col("trainNumber").alias("train_number"), "first_station", "last_station",
             "events", "stops", "cancelled_events", "max_delay", "final_delay",
             "first_scheduled", "last_scheduled")


TRAIN_RUN_SUMMARY_SQL = f"""WITH {CURRENT_EVENTS_SQL},
o AS (SELECT *, {q.ts('scheduledTime')} AS t, CASE WHEN "type" = 'ARRIVAL' THEN 0 ELSE 1 END AS r FROM current)
SELECT CAST(departureDate AS DATE) AS departure_date, trainNumber AS train_number,
       arg_min(stationShortCode, (t, r, stationShortCode)) AS first_station,
       arg_max(stationShortCode, (t, r, stationShortCode)) AS last_station,
       count(*) AS events, count(*) FILTER (WHERE trainStopping AND "type" = 'ARRIVAL') AS stops,
       count(*) FILTER (WHERE cancelled) AS cancelled_events,
       CAST(max(differenceInMinutes) AS INTEGER) AS max_delay,
       CAST(arg_max_null(differenceInMinutes, (t, r, stationShortCode)) AS INTEGER) AS final_delay,
       min(t) AS first_scheduled, max(t) AS last_scheduled
FROM o GROUP BY departureDate, trainNumber"""


def train_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One summary row per train run over the current version of each event."""
    return run_summaries(current_events(landed_events(spark, tables)))


def delay_gains(events: DataFrame) -> DataFrame:
    """Delay gained between consecutive events of each run (window by run)."""
    w = Window.partitionBy(*RUN_KEY).orderBy(*event_order())
    sched = parse_timestamp("scheduledTime")
    prev = F.lag(F.struct(F.col("stationShortCode").alias("station"), sched.alias("t"),
                          F.col("differenceInMinutes").alias("delay"))).over(w)
    steps = events.select(*RUN_KEY, "stationShortCode", "type", "differenceInMinutes",
                          sched.alias("scheduled_time"), prev.alias("p"))
    return steps.where(F.col("p").isNotNull()).select(
        parse_date("departureDate").alias("departure_date"),
        F.col("trainNumber").alias("train_number"),
        F.col("p.station").alias("from_station"),
        F.col("stationShortCode").alias("to_station"),
        "scheduled_time", F.col("type").alias("event_type"),
        F.floor(seconds_between("scheduled_time", "p.t") / 60).cast("int")
        .alias("scheduled_minutes"),
        (F.col("differenceInMinutes") - F.col("p.delay")).cast("int").alias("delay_gain"))


DELAY_GAIN_SQL = f"""WITH {CURRENT_EVENTS_SQL},
o AS (SELECT *, {q.ts('scheduledTime')} AS t,
             CASE WHEN "type" = 'ARRIVAL' THEN 0 ELSE 1 END AS r FROM current),
l AS (SELECT *, lag(stationShortCode) OVER w AS ps, lag(t) OVER w AS pt,
             lag(differenceInMinutes) OVER w AS pd, row_number() OVER w AS rn
      FROM o WINDOW w AS (PARTITION BY departureDate, trainNumber ORDER BY t, r, stationShortCode))
SELECT CAST(departureDate AS DATE) AS departure_date, trainNumber AS train_number,
       ps AS from_station, stationShortCode AS to_station, t AS scheduled_time,
       "type" AS event_type, CAST(floor(date_diff('second', pt, t) / 60) AS INTEGER) AS scheduled_minutes,
       CAST(differenceInMinutes - pd AS INTEGER) AS delay_gain
FROM l WHERE rn > 1"""


def delay_gain_between_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Delay gained or recovered between consecutive events of each run."""
    return delay_gains(current_events(landed_events(spark, tables)))


def segment_times(events: DataFrame) -> DataFrame:
    """Scheduled and actual running times of DEPARTURE -> next ARRIVAL segments,
    averaged per station pair."""
    w = Window.partitionBy(*RUN_KEY).orderBy(*event_order())
    sched, actual = parse_timestamp("scheduledTime"), parse_timestamp("actualTime")
    nxt = F.lead(F.struct(F.col("type").alias("type"), F.col("stationShortCode").alias("station"),
                          sched.alias("t"), actual.alias("a"))).over(w)
    steps = events.select("type", "stationShortCode", sched.alias("t"), actual.alias("a"),
                          nxt.alias("n"))
    seg = steps.where((F.col("type") == "DEPARTURE") & (F.col("n.type") == "ARRIVAL")).select(
        F.col("stationShortCode").alias("from_station"), F.col("n.station").alias("to_station"),
        seconds_between("n.t", "t").alias("sched_s"), seconds_between("n.a", "a").alias("act_s"))
    return seg.groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("segments"),
        (F.avg("sched_s") / 60).alias("mean_scheduled_minutes"),
        (F.avg("act_s") / 60).alias("mean_actual_minutes"),
        F.count("act_s").alias("measured"))


SEGMENT_TIMES_SQL = f"""WITH {CURRENT_EVENTS_SQL},
o AS (SELECT *, {q.ts('scheduledTime')} AS t, {q.ts('actualTime')} AS a,
             CASE WHEN "type" = 'ARRIVAL' THEN 0 ELSE 1 END AS r FROM current),
l AS (SELECT *, lead("type") OVER w AS nt, lead(stationShortCode) OVER w AS ns,
             lead(t) OVER w AS ntt, lead(a) OVER w AS na
      FROM o WINDOW w AS (PARTITION BY departureDate, trainNumber ORDER BY t, r, stationShortCode)),
s AS (SELECT stationShortCode AS from_station, ns AS to_station,
             date_diff('second', t, ntt) AS sched_s, date_diff('second', a, na) AS act_s
      FROM l WHERE "type" = 'DEPARTURE' AND nt = 'ARRIVAL')
SELECT from_station, to_station, count(*) AS segments, avg(sched_s) / 60 AS mean_scheduled_minutes,
       avg(act_s) / 60 AS mean_actual_minutes, count(act_s) AS measured
FROM s GROUP BY ALL"""


def segment_running_times(spark: SparkSession, tables: str) -> DataFrame:
    """Scheduled versus actual running time per station pair."""
    return segment_times(current_events(landed_events(spark, tables)))


# ---------------------------------------------------------------- approximate reports

def approx_distinct_trains(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Distinct train numbers per station and month, by HyperLogLog++.

    ``rsd`` = 0.01 keeps the estimates well inside 5%; the sketch is merged
    map-side, so no per-key set of train numbers is ever built.
    """
    ev = landed_events(spark, tables)
    return ev.groupBy(F.col("stationShortCode").alias("station_short_code"),
                      month_start(parse_date("departureDate")).alias("month")).agg(
        F.approx_count_distinct("trainNumber", rsd).alias("trains"))


def approx_delay_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000
                           ) -> DataFrame:
    """Median and 90th percentile of reported delay per station (GK sketch).

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of n, far inside
    the 1% allowed; each sketch is merged map-side.
    """
    ev = landed_events(spark, tables).where(F.col("differenceInMinutes").isNotNull())
    return ev.groupBy(F.col("stationShortCode").alias("station_short_code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("differenceInMinutes", 0.5, accuracy).alias("p50"),
        F.percentile_approx("differenceInMinutes", 0.9, accuracy).alias("p90"))


# ---------------------------------------------------------------- network

def station_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected parts of the network formed by consecutive stops of runs."""
    ev = landed_events(spark, tables)
    vertices = ev.select(F.col("stationShortCode").alias("v")).distinct()
    comps = connected_components(vertices, station_edges(ev))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("v").alias("station_short_code"), "component", "size")


def hops_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Fewest hops from the busiest station (most rows) to each reachable one."""
    ev = landed_events(spark, tables)
    counts = ev.groupBy("stationShortCode").agg(F.count(F.lit(1)).alias("n"))
    # Ties on the count go to the smaller code; the sort keeps one row per task.
    hub = counts.orderBy(F.col("n").desc(), F.col("stationShortCode").asc()).limit(1)
    hops = bfs_hops(station_edges(ev), hub.select("stationShortCode").scalar())
    return hops.select(F.col("v").alias("station_short_code"), F.col("hops").cast("int"))


# ---------------------------------------------------------------- star reports

def station_hour_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Event count and mean delay per station and hour over all typed events."""
    from railstar.plans.star import typed_events
    typed = typed_events(spark, tables)
    agg = typed.groupBy("station_short_code", "actual_hour").agg(
        F.count(F.lit(1)).alias("events"), F.avg("difference_in_minutes").alias("mean_delay"))
    names = station_names(station_points(spark, tables))
    return agg.join(names, "station_short_code", "left").select(
        "station_short_code", "station_name", "actual_hour", "events", "mean_delay")


STATION_HOUR_DELAY_SQL = f"""WITH {TYPED_ALL_SQL}
SELECT station_short_code, n.station_name, actual_hour, count(*) AS events,
       avg(difference_in_minutes) AS mean_delay
FROM typed LEFT JOIN (SELECT stationShortCode, min(stationName) AS station_name FROM station_points
                      WHERE stationName IS NOT NULL GROUP BY 1) n
     ON n.stationShortCode = typed.station_short_code
GROUP BY station_short_code, n.station_name, actual_hour"""


def daily_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Additive counts and delay sums by date, station, operator and hour."""
    j = fact.join(dim_date.select("date_id", "date"), "date_id")
    return j.groupBy("date", "station_id", "operator_id", "actual_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_events"),
        F.sum("difference_in_minutes").cast("long").alias("delay_sum"),
        F.count("difference_in_minutes").alias("delay_rows"))


def gold_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Build the star, then the additive daily report aggregate, stored by month."""
    store, silver = _star_store(spark, tables, "gold")
    fact = build_star(store, silver, station_points(spark, tables))
    summary = daily_summary(fact, read_dims(store)["date"])
    store.overwrite("gold_daily", summary.withColumn("month", F.trunc("date", "month")),
                    ["month"])
    return store.read("gold_daily").select(
        "date", "station_id", "operator_id", "actual_hour", "events", "cancelled_events",
        "delay_sum", "delay_rows")


GOLD_DAILY_SQL = f"""WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL},{FACT_ROWS_SQL}
SELECT c.date, station_id, operator_id, actual_hour, count(*) AS events,
       count(*) FILTER (WHERE cancelled) AS cancelled_events,
       CAST(sum(difference_in_minutes) AS BIGINT) AS delay_sum,
       count(difference_in_minutes) AS delay_rows
FROM fact JOIN calendar c USING (date_id) GROUP BY ALL"""


def weekday_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean delay and event count per weekday and hour through the calendar."""
    store, silver = _star_store(spark, tables, "weekday")
    fact = build_star(store, silver, station_points(spark, tables))
    cal = read_dims(store)["date"].select("date_id", "weekday", "weekday_name", "is_weekend")
    j = fact.join(cal, "date_id")
    return j.groupBy("weekday", "weekday_name", F.col("is_weekend").alias("weekend"),
                     "actual_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("difference_in_minutes").alias("mean_delay")).select(
        "weekday", "weekday_name", "weekend", "actual_hour", "events", "mean_delay")


WEEKDAY_PROFILE_SQL = f"""WITH {TYPED_ALL_SQL},{DIMENSIONS_SQL},{FACT_ROWS_SQL}
SELECT CAST(dayofweek(c.date) + 1 AS INTEGER) AS weekday, dayname(c.date) AS weekday_name,
       dayofweek(c.date) IN (0, 6) AS weekend, actual_hour, count(*) AS events,
       avg(difference_in_minutes) AS mean_delay
FROM fact JOIN calendar c USING (date_id) GROUP BY ALL"""


def key_checks(fact: DataFrame, typed: DataFrame) -> DataFrame:
    """Fact rows, event keys that repeat in the fact, and keys of typed events that it lacks.

    One aggregate over the keys of both tables answers all three.
    """
    both = fact.select("event_nk", F.lit(1).alias("n")).unionByName(
        typed.select("event_nk", F.lit(0).alias("n")))
    # As bytes, keys take half the space.  A text that is no hash is compared as it is.
    key = F.unhex("event_nk")
    other = F.when(~F.lower(F.hex(key)).eqNullSafe(F.col("event_nk")), F.col("event_nk"))
    per_key = both.groupBy(key.alias("key"), other.alias("other")).agg(F.sum("n").alias("n"))
    found = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_event_nk"),
        F.count(F.when(F.col("n") == 0, 1)).alias("dropped_events"))
    return found.unpivot([], found.columns, "check", "value")


def integrity_checks(fact: DataFrame, dims: dict[str, DataFrame], typed: DataFrame) -> DataFrame:
    """Key uniqueness, foreign-key resolution and dropped events of a star."""
    def orphans(id_col: str, dim: DataFrame) -> DataFrame:
        return fact.join(dim.select(id_col), id_col, "left_anti").agg(F.count(F.lit(1)))

    def repeated(df: DataFrame, id_col: str) -> DataFrame:
        return (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.count(F.lit(1))))

    dup_dims = (repeated(dims["stations"], "station_id").unionByName(
        repeated(dims["operators"], "operator_id"), allowMissingColumns=True)
        .unionByName(repeated(dims["trains"], "train_id"), allowMissingColumns=True)
        .unionByName(repeated(dims["date"], "date_id"), allowMissingColumns=True))
    checks = [
        ("orphan_station_id", orphans("station_id", dims["stations"])),
        ("orphan_operator_id", orphans("operator_id", dims["operators"])),
        ("orphan_train_id", orphans("train_id", dims["trains"])),
        ("orphan_date_id", orphans("date_id", dims["date"])),
        ("duplicate_dimension_ids", dup_dims.agg(F.sum(F.col(dup_dims.columns[0])))),
    ]
    rows = key_checks(fact, typed)
    for name, df in checks:
        one = df.select(F.lit(name).alias("check"),
                        F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias("value"))
        rows = rows.unionByName(one)
    return rows.select("check", "value",
                       F.when(F.col("check") == "fact_rows", F.col("value") > 0)
                       .otherwise(F.col("value") == 0).alias("ok"))


def fact_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Build the star and check it: unique keys, resolving ids, no dropped events."""
    store, silver = _star_store(spark, tables, "integrity")
    fact = build_star(store, silver, station_points(spark, tables))
    return integrity_checks(fact, read_dims(store), silver)


def incremental_matches_full(spark: SparkSession, tables: str, split: str = "2025-06-29"
                             ) -> DataFrame:
    """Compare an incremental load (split at ``split``) with a full rebuild,
    per event key, on every non-imputed value and the natural values behind
    the ids."""
    full_store, silver = _star_store(spark, tables, "full")
    full = build_star(full_store, silver, station_points(spark, tables))
    full_nat = fact_with_natural_values(full, **_dim_args(read_dims(full_store)))
    inc_store = incremental_star_store(spark, tables, split)
    inc = read_fact(inc_store)
    inc_nat = fact_with_natural_values(inc, **_dim_args(read_dims(inc_store)))
    compared = ["cancelled", "event_type", "train_stopping", "commercial_stop", "scheduled_date",
                "scheduled_time", "actual_time", "actual_hour", "station_short_code",
                "operator_short_code", *schemas.TRAIN_KEY, "date"]
    a = full_nat.select("event_nk", F.struct(*compared).alias("f"))
    b = inc_nat.select("event_nk", F.struct(*compared).alias("i"))
    j = a.join(b, "event_nk", "full_outer")
    return j.select("event_nk", F.col("f").isNotNull().alias("in_full"),
                    F.col("i").isNotNull().alias("in_incremental"),
                    (F.col("f").isNotNull() & F.col("i").isNotNull()
                     & F.col("f").eqNullSafe(F.col("i"))).alias("same_values"))


def _dim_args(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"dim_stations": dims["stations"], "dim_operators": dims["operators"],
            "dim_trains": dims["trains"], "dim_date": dims["date"]}


# ---------------------------------------------------------------- dwell times and punctuality

def dwell_times(events: DataFrame) -> DataFrame:
    """Scheduled and actual dwell time per station: an ARRIVAL followed, in
    the same run, by a DEPARTURE at the same station."""
    w = Window.partitionBy(*RUN_KEY).orderBy(*event_order())
    sched, actual = parse_timestamp("scheduledTime"), parse_timestamp("actualTime")
    nxt = F.lead(F.struct(F.col("type").alias("type"), F.col("stationShortCode").alias("station"),
                          sched.alias("t"), actual.alias("a"))).over(w)
    steps = events.select("type", "stationShortCode", sched.alias("t"), actual.alias("a"),
                          nxt.alias("n"))
    stops = steps.where((F.col("type") == "ARRIVAL") & (F.col("n.type") == "DEPARTURE")
                        & (F.col("n.station") == F.col("stationShortCode"))).select(
        F.col("stationShortCode").alias("station_short_code"),
        seconds_between("n.t", "t").alias("sched_s"), seconds_between("n.a", "a").alias("act_s"))
    return stops.groupBy("station_short_code").agg(
        F.count(F.lit(1)).alias("stops"),
        (F.avg("sched_s") / 60).alias("mean_scheduled_dwell_minutes"),
        (F.avg("act_s") / 60).alias("mean_actual_dwell_minutes"),
        F.count("act_s").alias("measured"))


STATION_DWELL_SQL = f"""WITH {CURRENT_EVENTS_SQL},
o AS (SELECT *, {q.ts('scheduledTime')} AS t, {q.ts('actualTime')} AS a,
             CASE WHEN "type" = 'ARRIVAL' THEN 0 ELSE 1 END AS r FROM current),
l AS (SELECT *, lead("type") OVER w AS nt, lead(stationShortCode) OVER w AS ns,
             lead(t) OVER w AS ntt, lead(a) OVER w AS na
      FROM o WINDOW w AS (PARTITION BY departureDate, trainNumber ORDER BY t, r, stationShortCode)),
s AS (SELECT stationShortCode AS station_short_code, date_diff('second', t, ntt) AS sched_s,
             date_diff('second', a, na) AS act_s
      FROM l WHERE "type" = 'ARRIVAL' AND nt = 'DEPARTURE' AND ns = stationShortCode)
SELECT station_short_code, count(*) AS stops, avg(sched_s) / 60 AS mean_scheduled_dwell_minutes,
       avg(act_s) / 60 AS mean_actual_dwell_minutes, count(act_s) AS measured
FROM s GROUP BY ALL"""


def station_dwell_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long trains stand at each station, scheduled versus actual."""
    return dwell_times(current_events(landed_events(spark, tables)))


# Reported delay at or above this many minutes makes an arrival late.
LATE_MINUTES = 3


def punctuality(events: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Arrivals, late arrivals and mean reported delay per operator and ISO week."""
    arrivals = events.where(F.col("type") == "ARRIVAL")
    dep = parse_date("departureDate")
    return arrivals.groupBy(F.col("operatorShortCode").alias("operator_short_code"),
                            iso_week_year(dep).alias("week_year"),
                            iso_week(dep).alias("week")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("differenceInMinutes").alias("reported"),
        F.count(F.when(F.col("differenceInMinutes") >= late_minutes, 1)).alias("late"),
        F.avg("differenceInMinutes").alias("mean_delay"))


OPERATOR_PUNCTUALITY_SQL = f"""WITH {CURRENT_EVENTS_SQL}
SELECT operatorShortCode AS operator_short_code,
       CAST(isoyear(CAST(departureDate AS DATE)) AS INTEGER) AS week_year,
       CAST(week(CAST(departureDate AS DATE)) AS INTEGER) AS week,
       count(*) AS arrivals, count(differenceInMinutes) AS reported,
       count(*) FILTER (WHERE differenceInMinutes >= {LATE_MINUTES}) AS late,
       avg(differenceInMinutes) AS mean_delay
FROM current WHERE "type" = 'ARRIVAL' GROUP BY ALL"""


def operator_punctuality(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly punctuality per operator over the latest version of each event."""
    return punctuality(current_events(landed_events(spark, tables)))


# ---------------------------------------------------------------- late corrections

def late_corrections(landed: DataFrame) -> DataFrame:
    """Per landed file: rows that change an event already landed in an earlier file.

    Copies of a row inside one file collapse first (one aggregate per key and
    file), so the window per event key only sees one version per file.  A
    version is a correction when an earlier file held the key with another
    actual time or reported delay.
    """
    version = landed.groupBy(*EVENT_KEY, "source_file", "file_modified_at").agg(
        F.max(F.struct("actualTime", "differenceInMinutes")).alias("v"))
    w = Window.partitionBy(*EVENT_KEY).orderBy("file_modified_at", "source_file")
    prev = F.lag("v").over(w)
    steps = version.select("source_file", F.col("v.actualTime").alias("actual"),
                           F.col("v.differenceInMinutes").alias("delay"), prev.alias("p"))
    changed_actual = ~F.col("actual").eqNullSafe(F.col("p.actualTime"))
    changed_delay = ~F.col("delay").eqNullSafe(F.col("p.differenceInMinutes"))
    corrections = steps.where(F.col("p").isNotNull() & (changed_actual | changed_delay))
    return corrections.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count(F.when(changed_actual, 1)).alias("changed_actual"),
        F.count(F.when(changed_delay, 1)).alias("changed_delay"),
        F.sum(F.abs(F.col("delay") - F.col("p.differenceInMinutes"))).cast("long")
        .alias("delay_shift_minutes"))


LATE_CORRECTIONS_SQL = """
WITH v AS (SELECT departureDate, trainNumber, stationShortCode, "type", scheduledTime, source_file,
                  file_modified_at,
                  arg_max_null(actualTime, (actualTime, differenceInMinutes)) AS actual,
                  arg_max_null(differenceInMinutes, (actualTime, differenceInMinutes)) AS delay
           FROM timetable_events GROUP BY ALL),
l AS (SELECT *, lag(actual) OVER w AS pa, lag(delay) OVER w AS pd, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY departureDate, trainNumber, stationShortCode, "type",
                          scheduledTime ORDER BY file_modified_at, source_file))
SELECT source_file, count(*) AS corrections,
       count(*) FILTER (WHERE actual IS DISTINCT FROM pa) AS changed_actual,
       count(*) FILTER (WHERE delay IS DISTINCT FROM pd) AS changed_delay,
       CAST(sum(abs(delay - pd)) AS BIGINT) AS delay_shift_minutes
FROM l WHERE rn > 1 AND (actual IS DISTINCT FROM pa OR delay IS DISTINCT FROM pd)
GROUP BY source_file"""


def late_correction_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many rows of each landed file correct events landed earlier."""
    return late_corrections(landed_events(spark, tables))


# ---------------------------------------------------------------- corrections the fact lacks

def correction_drift(landed: DataFrame) -> DataFrame:
    """Per month of departure: fact rows, and those that a later file corrected.

    The fact keeps the version of an event from the first file that holds it.
    A row of a later file corrects it if its actual time or its reported delay
    differs; filled-in delays and exact repeats don't count.
    """
    typed = to_silver(landed, batch_cols=["source_file"],
                      keep=[*FILE_ORDER, "differenceInMinutes"])
    reading = F.struct("actual_time", F.col("differenceInMinutes").alias("reported"))
    version = F.struct("actual_time", "difference_in_minutes", *FACT_VALUE_COLUMNS,
                       F.col("differenceInMinutes").alias("reported"))
    by_file = typed.groupBy("event_nk", *FILE_ORDER).agg(
        F.max(version).alias("version"), F.min(reading).alias("least"),
        F.max(reading).alias("greatest"))
    # The fact has no rows without a station, an operator or a departure date.
    in_fact = F.expr("version.station_short_code IS NOT NULL AND version.operator_short_code "
                     "IS NOT NULL AND version.departure_date IS NOT NULL")
    # One row per file that holds the event, so these windows are small.
    files = Window.partitionBy("event_nk").orderBy(*FILE_ORDER)
    placed = by_file.select(
        "event_nk", *FILE_ORDER, "least", "greatest", in_fact.alias("in_fact"),
        F.trunc("version.departure_date", "month").alias("month"),
        F.struct("version.actual_time", "version.reported").alias("reading")).select(
        "event_nk", "least", "greatest", F.row_number().over(files).alias("place"),
        *[F.first(c).over(files).alias(c) for c in ("in_fact", "month", "reading")])
    # All readings of a file equal the kept one exactly when its least and greatest do.
    corrects = (F.col("place") > 1) & ~(F.col("least").eqNullSafe(F.col("reading"))
                                        & F.col("greatest").eqNullSafe(F.col("reading")))
    events = placed.where("in_fact").groupBy("event_nk", "month").agg(
        F.max(corrects).alias("corrected"))
    return events.groupBy("month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(F.col("corrected"), 1)).alias("corrected_rows"))


def fact_correction_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How many fact rows per month keep a version that a later file corrected."""
    return correction_drift(landed_events(spark, tables))


# ---------------------------------------------------------------- connections

def connection_counts(events: DataFrame, least: int = 5, most: int = 60) -> DataFrame:
    """Changes between two trains at a station, and how many were kept or missed.

    A change is an arrival and a departure of another run, planned ``least`` to ``most``
    minutes later.  Events of one station with the same times are counted first, and only
    those counts are paired, within the spans of time that can match; so the work is
    bounded by the minutes of the timetable, not by pairs of trains.  Pairs within one run
    are taken off again.
    """
    stops = events.where("commercialStop").select(
        *RUN_KEY, "stationShortCode", "type", parse_timestamp("scheduledTime").alias("planned"),
        parse_timestamp("actualTime").alias("actual"),
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"))

    def side(rows: DataFrame, kind: str, name: str) -> DataFrame:
        return rows.where(F.col("type") == kind).drop("type").withColumnsRenamed(
            {c: f"{name}_{c}" for c in ("planned", "actual", "cancelled", "n")})

    def span(minutes: int, planned: str) -> Column:
        return F.floor((F.unix_seconds(planned) + 60 * minutes) / (60 * most))

    wait = F.unix_millis("dep_planned") - F.unix_millis("arr_planned")
    in_time = wait.between(60_000 * least, 60_000 * most)
    moments = stops.groupBy("stationShortCode", "type", "planned", "actual", "cancelled").agg(
        F.count(F.lit(1)).alias("n"))
    arrivals = side(moments, "ARRIVAL", "arr").withColumn(
        "span", F.explode(F.sequence(span(least, "arr_planned"), span(most, "arr_planned"))))
    departures = side(moments, "DEPARTURE", "dep").withColumn("span", span(0, "dep_planned"))
    pairs = (arrivals.join(departures, ["stationShortCode", "span"]).where(in_time)
             .withColumn("n", F.col("arr_n") * F.col("dep_n")))
    one_run = stops.withColumn("n", F.lit(1))
    same_run = (side(one_run, "ARRIVAL", "arr").join(
        side(one_run, "DEPARTURE", "dep"), [*RUN_KEY, "stationShortCode"]).where(in_time)
        .withColumn("n", F.lit(-1).cast("long")))
    cancelled = F.col("arr_cancelled") | F.col("dep_cancelled")
    outcome = (F.when(cancelled | (F.col("dep_actual") < F.col("arr_actual")), "missed")
               .when(F.col("dep_actual").isNull() | F.col("arr_actual").isNull(), "unknown")
               .otherwise("kept"))
    counted = pairs.select("stationShortCode", outcome.alias("outcome"), "n").unionByName(
        same_run.select("stationShortCode", outcome.alias("outcome"), "n"))

    def total(name: str) -> Column:
        return F.sum(F.when(F.col("outcome") == name, F.col("n")).otherwise(0)).alias(name)

    return (counted.groupBy(F.col("stationShortCode").alias("station_short_code"))
            .agg(F.sum("n").alias("connections"), total("kept"), total("missed"), total("unknown"))
            .where("connections > 0"))


MISSED_CONNECTIONS_SQL = f"""WITH {CURRENT_EVENTS_SQL},
s AS (SELECT *, {q.ts('scheduledTime')} AS t, {q.ts('actualTime')} AS at FROM current WHERE commercialStop),
p AS (SELECT a.stationShortCode AS station_short_code,
             CASE WHEN a.cancelled OR d.cancelled OR coalesce(d.at < a.at, false) THEN 'missed'
                  WHEN a.at IS NULL OR d.at IS NULL THEN 'unknown' ELSE 'kept' END AS outcome
      FROM s a JOIN s d ON a.stationShortCode = d.stationShortCode AND a."type" = 'ARRIVAL'
       AND d."type" = 'DEPARTURE' AND d.t BETWEEN a.t + INTERVAL 5 MINUTE AND a.t + INTERVAL 60 MINUTE
       AND (a.departureDate, a.trainNumber) IS DISTINCT FROM (d.departureDate, d.trainNumber))
SELECT station_short_code, count(*) AS connections, count(*) FILTER (WHERE outcome = 'kept') AS kept,
       count(*) FILTER (WHERE outcome = 'missed') AS missed,
       count(*) FILTER (WHERE outcome = 'unknown') AS unknown
FROM p GROUP BY 1"""


def missed_connections(spark: SparkSession, tables: str) -> DataFrame:
    """Changes between passenger trains that each station offers, kept and missed."""
    return connection_counts(current_events(landed_events(spark, tables)))
