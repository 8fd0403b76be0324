"""Streams that follow train runs: running times between stations, and overdue events.

Each micro-batch adds the landed rows to stored events of their runs, then works out anew
only the runs it touched.  Results don't depend on how files are grouped into micro-batches,
and a repeated batch leaves the tables unchanged, so a restart from the checkpoint neither
loses nor repeats anything.  All tables are kept by month of departure; a batch reads and
writes the months it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar import schemas
from railstar.functions import parse_date, parse_timestamp, seconds_between
from railstar.operators.network import event_order
from railstar.operators.upsert import merge_upsert, replace_keys
from railstar.plans.raw_layer import load_id_of
from railstar.plans.reports import EVENT_KEY, FILE_ORDER, RUN_KEY, VERSION_ORDER, upsert_landed_files
from railstar.store import Store
from railstar.streaming.ingest import landing_stream

_MONTH = "departure_month"


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_MONTH, F.trunc(parse_date("departureDate"), "month"))


def _follow(spark: SparkSession, landing: str, checkpoint: str, recorded: bool,
            apply: Callable[[DataFrame], None]) -> None:
    """Hand every file landed so far to ``apply``, in micro-batches, then stop."""
    query = (landing_stream(spark, landing, recorded=recorded).writeStream
             .foreachBatch(lambda rows, batch_id: apply(rows))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- running times

def segments_of_runs(events: DataFrame) -> DataFrame:
    """Each DEPARTURE with the first ARRIVAL after it in its run, and the minutes between them."""
    along = Window.partitionBy(*RUN_KEY).orderBy(*event_order())
    times = F.struct(F.col("stationShortCode").alias("station"),
                     parse_timestamp("scheduledTime").alias("planned"),
                     parse_timestamp("actualTime").alias("actual"))
    following = F.first(F.when(F.col("type") == "ARRIVAL", times), ignorenulls=True).over(
        along.rowsBetween(1, Window.unboundedFollowing))
    pairs = events.select(*RUN_KEY, "type", times.alias("a"), following.alias("b")).where(
        (F.col("type") == "DEPARTURE") & F.col("b").isNotNull())
    return pairs.select(
        parse_date("departureDate").alias("departure_date"), F.col("trainNumber").alias("train_number"),
        F.col("a.station").alias("from_station"), F.col("a.planned").alias("scheduled_departure"),
        F.col("b.station").alias("to_station"),
        (seconds_between("b.planned", "a.planned") / 60).alias("scheduled_minutes"),
        (seconds_between("b.actual", "a.actual") / 60).alias("actual_minutes"))


def update_segments(store: Store, batch: DataFrame, open_days: int = 10) -> None:
    """Take one micro-batch of landed rows into the stored running times.

    A run stays open for ``open_days`` after the first file with a row of it.  Rows that land
    later change nothing: they go to ``late_rows``, and ``late_counts`` has their number per
    file.  Of the rows in time, later files correct earlier ones.
    """
    rows = store.stage(_with_month(batch), "arrived")
    if rows.isEmpty():
        return
    first = rows.groupBy(*RUN_KEY, _MONTH).agg(F.min("file_modified_at").alias("opened"))
    if store.exists("open_runs"):
        first = first.unionByName(store.read_partitions("open_runs", rows.select(_MONTH))).groupBy(
            *RUN_KEY, _MONTH).agg(F.min("opened").alias("opened"))
    first = store.stage(first, "open-runs")
    store.replace_partitions("open_runs", first, [_MONTH])
    timed = rows.join(first.drop(_MONTH), RUN_KEY)
    late = F.col("file_modified_at") > F.col("opened") + F.make_dt_interval(F.lit(open_days))
    timed = store.stage(timed.withColumn("late", late).withColumn("load_id", load_id_of()), "timed")
    late_rows = timed.where("late").select(*schemas.LANDED_COLUMNS, "load_id")
    store.replace_partitions("late_rows", late_rows, ["load_id"])
    store.replace_partitions("late_counts", late_rows.groupBy("source_file", "load_id").agg(
        F.count(F.lit(1)).alias("late_rows")), ["load_id"])

    in_time = timed.where("NOT late").select(*schemas.LANDED_COLUMNS)
    if in_time.isEmpty():
        return
    upsert_landed_files(store, "run_events", in_time)
    touched = _with_month(in_time.select(*RUN_KEY)).distinct()
    events = store.read_partitions("run_events", touched.select(_MONTH)).join(
        touched.drop(_MONTH), RUN_KEY, "left_semi")
    segments = store.stage(segments_of_runs(events).withColumn(
        _MONTH, F.trunc("departure_date", "month")), "segments")
    # A departure never loses its arrival again, so the new rows replace all old ones.
    merge_upsert(store, "segments", segments, [
        "departure_date", "train_number", "from_station", "scheduled_departure"], [_MONTH], check=False)


def stream_segment_times(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                         open_days: int = 10, recorded: bool = False) -> DataFrame:
    """Bring the running times of all trains up to date with the files landed so far."""
    _follow(spark, landing, checkpoint, recorded, lambda rows: update_segments(store, rows, open_days))
    return store.read("segments").drop(_MONTH)


# ---------------------------------------------------------------- overdue trains

def overdue_events(events: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Events whose deadline passed without a sign of the train: one alert for each.

    An event's deadline is its scheduled time and ``grace_minutes``.  The train gives a sign
    when this or a later event of its run is reported, at the event's actual time.
    ``last_station`` is where the train was last reported up to the deadline.
    """
    planned, actual = F.col("planned"), F.col("actual")
    timed = events.select(*RUN_KEY, "stationShortCode", "type", "cancelled",
                          parse_timestamp("scheduledTime").alias("planned"),
                          parse_timestamp("actualTime").alias("actual"))
    later = Window.partitionBy(*RUN_KEY).orderBy(F.unix_micros("planned")).rangeBetween(
        1, Window.unboundedFollowing)
    deadline = planned + F.make_dt_interval(mins=F.lit(grace_minutes))
    signs = timed.withColumn("sign", F.least(actual, F.min("actual").over(later))).withColumn(
        "deadline", deadline)
    overdue = signs.where(~F.coalesce("cancelled", F.lit(False))
                          & (F.col("sign").isNull() | (F.col("sign") > F.col("deadline"))))
    # A run has a few dozen events, and only overdue ones meet them.
    reports = timed.where("actual IS NOT NULL").select(
        *RUN_KEY, F.struct("actual", "planned", F.col("stationShortCode").alias("station")).alias("r"))
    seen = overdue.join(reports, RUN_KEY).where(F.col("r.actual") <= F.col("deadline")).groupBy(
        *RUN_KEY, "stationShortCode", "type", "planned").agg(F.max("r").alias("last"))
    return overdue.join(seen, [*RUN_KEY, "stationShortCode", "type", "planned"], "left").select(
        parse_date("departureDate").alias("departure_date"), F.col("trainNumber").alias("train_number"),
        F.col("stationShortCode").alias("station_short_code"), F.col("type").alias("event_type"),
        planned.alias("scheduled_time"), F.col("deadline").alias("alert_time"),
        F.col("last.station").alias("last_station"))


def update_alerts(store: Store, batch: DataFrame, grace_minutes: int = 15) -> None:
    """Take one micro-batch of landed rows into the stored alerts.

    An event counts with the row of the first file that holds it, so a later correction
    changes no alert.  New events of a run can still show that the train had moved on; the
    alerts of the touched runs are therefore worked out anew.
    """
    rows = store.stage(_with_month(batch), "arrived")
    if rows.isEmpty():
        return
    others = [c for c in schemas.FEED_COLUMNS if c not in EVENT_KEY + VERSION_ORDER]
    by_file = rows.groupBy(*EVENT_KEY, _MONTH, *FILE_ORDER).agg(
        F.max(F.struct(*VERSION_ORDER, *others)).alias("row"))
    first = by_file.groupBy(*EVENT_KEY, _MONTH).agg(F.min(F.struct(*FILE_ORDER, "row")).alias("v"))
    fresh = first.select(*EVENT_KEY, _MONTH, *[f"v.{c}" for c in FILE_ORDER], "v.row.*")
    if store.exists("first_events"):
        known = store.read_partitions("first_events", rows.select(_MONTH))
        fresh = fresh.join(known.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    store.append("first_events", store.stage(fresh, "first-events"), [_MONTH])
    touched = rows.select(*RUN_KEY, _MONTH).distinct()
    events = store.read_partitions("first_events", touched.select(_MONTH)).join(
        touched.drop(_MONTH), RUN_KEY, "left_semi")
    alerts = overdue_events(events, grace_minutes).withColumn(
        _MONTH, F.trunc("departure_date", "month"))
    runs = touched.select(parse_date("departureDate").alias("departure_date"),
                          F.col("trainNumber").alias("train_number"), _MONTH)
    replace_keys(store, "alerts", runs, store.stage(alerts, "alerts"),
                 ["departure_date", "train_number"], _MONTH)


def stream_overdue_trains(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                          grace_minutes: int = 15, recorded: bool = False) -> DataFrame:
    """Bring the alerts on overdue trains up to date with the files landed so far."""
    _follow(spark, landing, checkpoint, recorded, lambda rows: update_alerts(store, rows, grace_minutes))
    return store.read("alerts").drop(_MONTH)
