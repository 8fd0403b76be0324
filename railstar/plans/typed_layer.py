"""Typed-layer jobs over landed events: typing, delay imputation, event keys,
watermark filtering, batch logging and the silver load itself.

Every ``*(spark, tables)`` function reads the named Parquet tables of the
folder ``tables`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import event_hour, natural_key_hash, parse_timestamp
from railstar.operators.enrich import imputed_delay, batch_mean_delay, mean_delay_stats, to_silver
from railstar.operators.incremental import (
    batch_log_row,
    previous_week_filter,
    watermark_filter,
    watermark_value,
)
from railstar.operators.quality import (
    file_column_report,
    require_columns,
    require_file_columns,
    require_non_empty,
)
from railstar.operators.shape import rename_and_cast
from railstar.operators.star import run_clock
from railstar.plans import sql_parts as q
from railstar.sources.tables import landed_columns, landed_events, silver_load_log
from railstar.store import Store

# ---------------------------------------------------------------- typing

RENAMED_TYPED_EVENTS_SQL = f"""
SELECT cancelled, CAST(departureDate AS DATE) AS departure_date,
       CAST(trainNumber AS INTEGER) AS train_number, trainCategory AS train_category,
       trainType AS train_type, commuterLineID AS commuter_line_id,
       stationShortCode AS station_short_code, trainStopping AS train_stopping,
       commercialStop AS commercial_stop, "type" AS event_type,
       {q.ts('scheduledTime')} AS scheduled_time, {q.ts('actualTime')} AS actual_time,
       CAST(trunc(differenceInMinutes) AS INTEGER) AS difference_in_minutes,
       CAST(operatorUICCode AS INTEGER) AS operator_uic_code,
       operatorShortCode AS operator_short_code
FROM timetable_events
"""


def renamed_typed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Feed columns renamed to snake case and typed, one row per landed row."""
    return rename_and_cast(landed_events(spark, tables))


IMPUTED_DELAYS_SQL = f"""
SELECT departureDate, trainNumber, stationShortCode, "type", scheduledTime, actualTime,
       differenceInMinutes, {q.IMPUTED} AS difference_in_minutes
FROM timetable_events, {q.batch_mean('timetable_events')} mean_delay
"""


def imputed_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Every event's delay: reported, else from its two times, else the mean of
    the whole table taken as one batch."""
    ev = landed_events(spark, tables)
    return ev.select("departureDate", "trainNumber", "stationShortCode", "type",
                     "scheduledTime", "actualTime", "differenceInMinutes",
                     imputed_delay(batch_mean_delay(ev)).alias("difference_in_minutes"))


HASHED_EVENT_KEYS_SQL = f"""
SELECT trainNumber, stationShortCode, "type", scheduledTime, {q.EVENT_NK} AS event_nk
FROM timetable_events
"""


def hashed_event_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The hashed natural key of every landed event."""
    ev = landed_events(spark, tables)
    return ev.select("trainNumber", "stationShortCode", "type", "scheduledTime",
                     natural_key_hash("trainNumber", "stationShortCode", "type",
                                      parse_timestamp("scheduledTime")).alias("event_nk"))


EVENT_HOURS_SQL = f"""
SELECT scheduledTime, actualTime, {q.ACTUAL_HOUR} AS actual_hour FROM timetable_events
"""


def event_hours(spark: SparkSession, tables: str) -> DataFrame:
    """UTC hour of each event's actual time, else of its scheduled time."""
    ev = landed_events(spark, tables)
    return ev.select("scheduledTime", "actualTime",
                     event_hour(parse_timestamp("actualTime"),
                                parse_timestamp("scheduledTime")).alias("actual_hour"))


MEAN_DELAY_SQL = f"""
SELECT count(s) AS rows_used,
       CASE WHEN count(s) > 0 THEN CAST(sum(s) AS DOUBLE) / (count(s) * 60) END AS mean_minutes,
       CASE WHEN count(s) = 0 THEN 0
            ELSE CAST({q.half_even_ratio('sum(s)', 'count(s) * 60')} AS INTEGER) END AS mean_delay
FROM (SELECT {q.SECONDS} AS s FROM timetable_events) x
"""


def mean_delay(spark: SparkSession, tables: str) -> DataFrame:
    """The batch mean delay of all landed events (rows used, exact mean, rounded)."""
    return mean_delay_stats(landed_events(spark, tables))


# ---------------------------------------------------------------- guards and filters

WATERMARK_FILTER_SQL = """
SELECT * FROM timetable_events
WHERE (SELECT max(latest_data_date) FROM silver_load_log) IS NULL
   OR CAST(departureDate AS DATE) > (SELECT max(latest_data_date) FROM silver_load_log)
"""


def rows_after_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows dated after the typed layer's load-log watermark."""
    return watermark_filter(landed_events(spark, tables), silver_load_log(spark, tables))


def feed_column_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which feed columns the files of landed events hold, lack, or add."""
    report = file_column_report(landed_columns(spark, tables))
    return spark.createDataFrame(report, "column_name string, status string")


PREVIOUS_WEEK_SQL = """
SELECT * FROM timetable_events
WHERE CAST(departureDate AS DATE) BETWEEN DATE '2025-05-26' AND DATE '2025-06-01'
"""


def previous_week_events(spark: SparkSession, tables: str,
                         as_of: dt.date | str = "2025-06-04") -> DataFrame:
    """Landed rows of the last complete Monday-Sunday week before ``as_of``."""
    return previous_week_filter(landed_events(spark, tables), as_of)


# ---------------------------------------------------------------- silver load

SILVER_BATCH_SQL = f"""
WITH batch AS (
  SELECT * FROM timetable_events
  WHERE (SELECT max(latest_data_date) FROM silver_load_log) IS NULL
     OR CAST(departureDate AS DATE) > (SELECT max(latest_data_date) FROM silver_load_log))
SELECT {q.silver_select()} FROM batch, {q.batch_mean('batch')} mean_delay
"""


def silver_batch(feed: DataFrame, log: DataFrame,
                 stop_flag_source: str = "train_stopping") -> DataFrame:
    """Validated, typed and enriched rows after the watermark (not yet written)."""
    require_columns(feed, schemas.FEED_COLUMNS, allowed_extra=[f.name for f in schemas.LANDING_FIELDS])
    batch = watermark_filter(feed.select(*schemas.FEED_COLUMNS), log)
    return to_silver(batch, stop_flag_source=stop_flag_source)


def load_silver(store: Store, feed: DataFrame, clock=None,
                stop_flag_source: str = "train_stopping") -> DataFrame:
    """Append the batch after the watermark to the typed table and log it.

    The batch gets a deterministic id (the watermark it was cut at), and both
    the rows and the log row go to that id's partition with dynamic
    overwrite: a retry after a failure between the two writes leaves one copy
    and one log row.  The row count and newest date logged, and the batch
    returned, are read back from that partition.
    """
    log = store.read_or_empty("silver_log", schemas.SILVER_LOG_SCHEMA)
    w = watermark_value(log)
    load_id = f"after-{w.isoformat() if w else 'none'}"
    tagged = silver_batch(feed, log, stop_flag_source).withColumn(
        "load_id", F.lit(load_id)).withColumn("departure_month", F.trunc("departure_date", "month"))
    store.replace_partitions("silver", tagged, ["load_id", "departure_month"])
    stored = T.StructType(schemas.SILVER_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
    batch = (store.read_or_empty("silver", stored).where(F.col("load_id") == load_id)
             .drop("load_id"))
    require_non_empty(batch, "typed batch")
    log_row = batch_log_row(batch, "departure_date", run_clock(clock))
    store.replace_partitions("silver_log", log_row.withColumn("load_id", F.lit(load_id)),
                             ["load_id"])
    return batch


def _silver_replay(spark: SparkSession, tables: str, clock=None) -> tuple[Store, DataFrame]:
    """Run the silver load once in a fresh store whose typed log holds the
    given load history; returns the store and the rows appended."""
    from railstar.session import new_work_dir
    store = Store(spark, new_work_dir(spark, "silver"))
    history = silver_load_log(spark, tables).withColumn("load_id", F.lit("history"))
    store.replace_partitions("silver_log", history, ["load_id"])
    require_file_columns(landed_columns(spark, tables),
                         allowed_extra=[f.name for f in schemas.LANDING_FIELDS])
    batch = load_silver(store, landed_events(spark, tables), clock)
    return store, batch


def silver_load(spark: SparkSession, tables: str) -> DataFrame:
    """Run the silver load against the logged history and return the typed
    rows it appended (read back from the typed table)."""
    store, _ = _silver_replay(spark, tables)
    written = store.read("silver").where(F.col("load_id") != "history")
    return written.select(*schemas.SILVER_COLUMNS)


def silver_load_log_row(spark: SparkSession, tables: str) -> DataFrame:
    """Run the silver load and return the log row it appended: run time,
    newest departure date and row count of exactly the rows written."""
    store, _ = _silver_replay(spark, tables)
    log = store.read("silver_log")
    return log.where(F.col("load_id") != "history").select(
        *schemas.SILVER_LOG_SCHEMA.fieldNames())


SILVER_LOG_ROW_SQL = """
SELECT max(CAST(departureDate AS DATE)) AS latest_data_date, count(*) AS new_rows
FROM timetable_events
WHERE (SELECT max(latest_data_date) FROM silver_load_log) IS NULL
   OR CAST(departureDate AS DATE) > (SELECT max(latest_data_date) FROM silver_load_log)
"""


def typed_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the silver load would append now, without writing them: after the
    logged watermark, typed and enriched, with the batch's own mean delay."""
    return silver_batch(landed_events(spark, tables), silver_load_log(spark, tables))
