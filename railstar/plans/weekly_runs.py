"""Catching up on weekly runs, and recovering rows that came too late for them.

The weekly job types the raw rows dated after everything typed before and adds new
events to the fact.  When several weeks of landed files are waiting, ``catch_up`` takes
them through in one pass, with the result of one run after the other: the watermark of
each run follows from the newest dates of the weeks before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import monday_on_or_before, parse_date, utc_date
from railstar.operators.enrich import to_silver
from railstar.operators.star import described_fact, run_clock
from railstar.plans.raw_layer import RAW_SCHEMA, landed_files, load_bronze
from railstar.plans.star import (
    FIRST_RUN_FLAG,
    calendar_job,
    increment_star,
    read_dims,
    read_fact,
    seed_parameters,
    set_flag,
)
from railstar.session import new_work_dir
from railstar.sources.tables import job_parameters, landed_events, station_points
from railstar.store import Store

# The typed table here also says which file a row came in.
_TYPED_SCHEMA = T.StructType(schemas.SILVER_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()), T.StructField("load_id", T.StringType())])
_FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                              T.StructField("week", T.DateType())])
_LOG_SCHEMA = T.StructType(schemas.SILVER_LOG_SCHEMA.fields + [
    T.StructField("load_id", T.StringType())])


def _run_id(week: str) -> Column:
    return F.concat(F.lit("week-"), F.col(week).cast("string"))


def _log_batches(store: Store, typed: DataFrame, clock=None) -> None:
    rows = typed.groupBy("load_id").agg(
        F.max("departure_date").alias("latest_data_date"), F.count(F.lit(1)).alias("new_rows"))
    store.replace_partitions("silver_log", rows.select(
        run_clock(clock).alias("processed_at"), "latest_data_date", "new_rows", "load_id"),
        ["load_id"])


def catch_up(store: Store, landed: DataFrame, lookup: DataFrame, clock=None) -> DataFrame:
    """Do the weekly run of every ISO week (UTC) in which files landed that no run typed yet.

    A run appends its files to the raw table, types the raw rows dated after the newest
    date of the weeks before (with the run's own mean delay), and adds the event keys that the
    fact lacks.  A week that gets another file after its run is run again with all its files.
    Rows dated earlier stay in the raw table only; ``recover_dropped`` brings
    them in.  Typed files are recorded last, so a stopped call is safe to repeat.
    """
    load_bronze(store, landed, clock)
    typed_files = store.read_or_empty("typed_files", _FILES_SCHEMA)
    fresh = store.stage(landed_files(landed).select(
        F.col("file_path").alias("source_file"),
        monday_on_or_before(utc_date("modified_at")).alias("week")).join(
            typed_files.select("source_file"), "source_file", "left_anti"), "new-files")
    files = store.stage(typed_files.unionByName(fresh).join(
        fresh.select("week").distinct(), "week", "left_semi"), "weeks")
    raw = store.read_or_empty("raw", RAW_SCHEMA).drop("load_id").join(files, "source_file")
    day = parse_date("departureDate")
    due = raw.groupBy("week").agg(F.min(day).alias("oldest"), F.max(day).alias("newest")).withColumn(
        "load_id", _run_id("week"))
    # Recovered rows are dated before the watermark of their time and never move it.
    done = store.read_or_empty("silver_log", _LOG_SCHEMA).where("load_id NOT LIKE 'recovered-%'").join(
        due.select("load_id"), "load_id", "left_anti").select(
            "load_id", F.col("latest_data_date").alias("newest"))
    # One row per run, so the window over all of them is small.
    before = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    weeks = store.stage(due.unionByName(done, allowMissingColumns=True).withColumn(
        "watermark", F.max("newest").over(before)).where("week IS NOT NULL"), "watermarks")
    start, last_week = weeks.agg(F.min("oldest"), F.date_add(F.max("week"), 6)).first()
    if start is None:
        return read_fact(store)
    due = (raw.join(weeks.select("week", "watermark"), "week")
           .where(F.col("watermark").isNull() | (day > F.col("watermark"))))
    typed = to_silver(due, batch_cols=["week"], keep=["source_file", "week"])
    # The raw table is stored by file, and a file belongs to one week.
    store.replace_partitions("silver", typed.withColumn("load_id", _run_id("week")).drop("week"),
                             ["load_id"], gathered=True)
    runs = weeks.select(_run_id("week").alias("load_id"))
    typed = store.read_partitions("silver", runs).withColumn(
        "_run", F.unix_date(F.substring("load_id", 6, 10).cast("date")))
    calendar_job(store, last_week, start, clock)
    increment_star(store, typed, lookup, clock, arrival_col="_run")
    set_flag(store, FIRST_RUN_FLAG, 0)
    _log_batches(store, typed, clock)
    store.append("typed_files", fresh)
    return read_fact(store)


def recover_dropped(store: Store, lookup: DataFrame, clock=None) -> DataFrame:
    """Type the raw rows that no run typed, and add the event keys that the fact lacks.

    Whether a run typed a row depends only on its file and departure date, so the dropped
    rows are those whose pair of both the typed table lacks.  They form one batch with its
    own mean delay.  Fact rows that exist already stay as they are.  Returns the added
    fact rows; a second call adds and returns nothing.
    """
    known = store.read_or_empty("silver", _TYPED_SCHEMA).select(
        F.col("source_file").alias("known_file"), F.col("departure_date").alias("known_date")
    ).distinct()
    dropped = store.read("raw", RAW_SCHEMA).join(
        known, (F.col("source_file") == F.col("known_file"))
        & parse_date("departureDate").eqNullSafe(F.col("known_date")), "left_anti")
    typed = store.stage(to_silver(dropped, keep=["source_file"]).withColumn(
        "load_id", F.lit(f"recovered-{uuid.uuid4().hex[:12]}")), "recovered")
    missing = store.stage(typed.select("event_nk").distinct().join(
        read_fact(store).select("event_nk"), "event_nk", "left_anti"), "missing-keys")
    if not typed.isEmpty():
        # The typed rows come last: until then, a repeated call finds them again.
        increment_star(store, typed, lookup, clock)
        _log_batches(store, typed, clock)
        store.append("silver", typed, ["load_id"])
    return read_fact(store).join(missing, "event_nk", "left_semi")


def _caught_up_store(spark: SparkSession, tables: str) -> Store:
    store = Store(spark, new_work_dir(spark, "weekly-runs"))
    seed_parameters(store, job_parameters(spark, tables))
    catch_up(store, landed_events(spark, tables), station_points(spark, tables))
    return store


def fact_after_weekly_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The fact after the weekly runs of all landed files, with its dimensions' values."""
    store = _caught_up_store(spark, tables)
    return described_fact(read_fact(store), read_dims(store))


def recovered_fact_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The fact rows that weekly runs missed because their dates came too late."""
    store = _caught_up_store(spark, tables)
    added = recover_dropped(store, station_points(spark, tables))
    return described_fact(added, read_dims(store))
