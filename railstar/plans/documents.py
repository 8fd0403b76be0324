"""Jobs over nested train documents: scanning with a declared schema,
flattening into 15-column event rows, the weekly extract, the archive
backfill, the station lookup file, missing-day and delay-cause reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import iso_week, iso_week_year, month_start, parse_date
from railstar.operators.enrich import to_silver
from railstar.operators.incremental import previous_week_bounds
from railstar.operators.shape import conform_schema, flatten_records, flatten_records_outer
from railstar.operators.star import described_fact
from railstar.plans.star import build_star, read_dims
from railstar.session import new_work_dir
from railstar.sources.files import date_spine, scan_csv
from railstar.sources.tables import station_points, train_documents
from railstar.store import Store, rebalanced

# ---------------------------------------------------------------- scanning and flattening

SCANNED_DOCUMENTS_SQL = """
SELECT trainNumber, departureDate, operatorUICCode, operatorShortCode, trainType, trainCategory,
       commuterLineID, cancelled,
       CASE WHEN timeTableRows IS NULL THEN NULL ELSE
         list_transform(timeTableRows, lambda e: {'stationShortCode': e.stationShortCode, 'type': e.type,
           'trainStopping': e.trainStopping, 'commercialStop': e.commercialStop,
           'scheduledTime': e.scheduledTime, 'actualTime': e.actualTime,
           'differenceInMinutes': e.differenceInMinutes, 'cancelled': e.cancelled}) END AS timeTableRows
FROM train_runs
"""


def scanned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Train documents read with the declared nested schema: only the fields
    the jobs use, element order kept, nothing inferred."""
    return train_documents(spark, tables)


FLAT_COLUMNS_SQL = """
departureDate, trainNumber, trainCategory, trainType, commuterLineID,
e.stationShortCode AS stationShortCode, e."type" AS "type", e.trainStopping AS trainStopping,
e.commercialStop AS commercialStop, e.scheduledTime AS scheduledTime, e.actualTime AS actualTime,
CAST(e.differenceInMinutes AS DOUBLE) AS differenceInMinutes, operatorUICCode, operatorShortCode,
e.cancelled AS cancelled"""

FLATTENED_EVENTS_SQL = f"""
SELECT {FLAT_COLUMNS_SQL}
FROM (SELECT *, unnest(timeTableRows) AS e FROM train_runs)
"""


def flattened_events(spark: SparkSession, tables: str) -> DataFrame:
    """One event row per timetable element; childless documents give nothing."""
    return flatten_records(train_documents(spark, tables))


CONFORMED_DOCUMENTS_SQL = """
SELECT departureDate, trainNumber, trainCategory, trainType, commuterLineID,
       CAST(NULL AS VARCHAR) AS stationShortCode, CAST(NULL AS VARCHAR) AS "type",
       CAST(NULL AS BOOLEAN) AS trainStopping, CAST(NULL AS BOOLEAN) AS commercialStop,
       CAST(NULL AS VARCHAR) AS scheduledTime, CAST(NULL AS VARCHAR) AS actualTime,
       CAST(NULL AS DOUBLE) AS differenceInMinutes, operatorUICCode, operatorShortCode, cancelled
FROM train_runs
"""


def conformed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Document top level aligned to the 15 feed columns."""
    return conform_schema(train_documents(spark, tables), schemas.FEED_SCHEMA)


# ---------------------------------------------------------------- weekly extract

def missing_days(docs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days from ``start`` to ``end`` on which no document departs, with ISO
    week-year and week.  Documents with empty arrays count as present."""
    spark = docs.sparkSession
    present = docs.select(parse_date("departureDate").alias("date")).distinct()
    days = date_spine(spark, start, end).join(present, "date", "left_anti")
    return days.select("date", iso_week_year("date").alias("week_year"),
                       iso_week("date").alias("week"))


def weekly_extract(docs: DataFrame, as_of: dt.date | str, output: str | None = None,
                   missing_report: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Flatten the documents of the last complete week before ``as_of``.

    Returns (rows labelled with ISO week-year and week, days of that week
    without any document).  With ``output`` the rows are written as Parquet
    partitioned by ``week_year`` and ``week``; rerunning a week replaces
    that week's partition only.  With ``missing_report`` the days without
    documents are written there too (at most seven rows), so a partial week
    is never taken for a whole one.
    """
    lo, hi = previous_week_bounds(as_of)
    week = docs.where(F.col("departureDate").between(lo.isoformat(), hi.isoformat())
                      & parse_date("departureDate").between(F.lit(lo), F.lit(hi)))
    rows = flatten_records(week).select(
        "*", iso_week_year(F.lit(lo)).alias("week_year"), iso_week(F.lit(lo)).alias("week"))
    gaps = missing_days(week, lo, hi)
    if output is not None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_year", "week").parquet(output))
    if missing_report is not None:
        gaps.coalesce(1).write.mode("overwrite").parquet(missing_report)
    return rows, gaps


WEEKLY_EXTRACT_SQL = f"""
SELECT {FLAT_COLUMNS_SQL}, 2025 AS week_year, 22 AS week
FROM (SELECT *, unnest(timeTableRows) AS e FROM train_runs
      WHERE CAST(departureDate AS DATE) BETWEEN DATE '2025-05-26' AND DATE '2025-06-01')
"""


def weekly_extract_rows(spark: SparkSession, tables: str,
                        as_of: dt.date | str = "2025-06-04") -> DataFrame:
    """The weekly extract written as week-labelled Parquet and read back; the
    week's days without documents are written as a report beside it."""
    work = new_work_dir(spark, "weekly")
    weekly_extract(train_documents(spark, tables), as_of, f"{work}/rows",
                   f"{work}/missing_days")
    labelled = T.StructType(schemas.FEED_SCHEMA.fields + [
        T.StructField("week_year", T.IntegerType()), T.StructField("week", T.IntegerType())])
    return spark.read.schema(labelled).parquet(f"{work}/rows")


MISSING_DAYS_SQL = """
SELECT d::DATE AS date, CAST(isoyear(d) AS INTEGER) AS week_year, CAST(week(d) AS INTEGER) AS week
FROM range(DATE '2024-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE d::DATE NOT IN (SELECT DISTINCT CAST(departureDate AS DATE) FROM train_runs)
"""


def missing_days_report(spark: SparkSession, tables: str, start: str = "2024-01-01",
                        end: str = "2025-12-31") -> DataFrame:
    """Days in a range without any train document."""
    return missing_days(train_documents(spark, tables), dt.date.fromisoformat(start),
                        dt.date.fromisoformat(end))


# ---------------------------------------------------------------- archive backfill

def archive_backfill(docs: DataFrame, output: str) -> None:
    """Write every document's events as Snappy Parquet partitioned by day.

    Childless documents keep one row of NULL stop fields.  Rows are brought
    together by day in one pass: a normal day is written as one file, and
    adaptive execution splits a hot day over as many tasks as its size needs.
    The output is written only from the inputs: days already in the folder
    are replaced, other days are left alone.
    """
    (rebalanced(flatten_records_outer(docs), ["departureDate"])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("departureDate").parquet(output))


ARCHIVE_ROWS_SQL = f"""
SELECT {FLAT_COLUMNS_SQL}
FROM (SELECT *, unnest(CASE WHEN timeTableRows IS NULL OR len(timeTableRows) = 0
                            THEN [NULL] ELSE timeTableRows END) AS e FROM train_runs)
"""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The event rows that ``archive_backfill`` wrote to ``path``."""
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*[F.col(c).cast(schemas.FEED_SCHEMA[c].dataType).alias(c)
                         for c in schemas.FEED_COLUMNS])


def archived_events(spark: SparkSession, tables: str) -> DataFrame:
    """The archive backfill of all documents, read back from its store."""
    out = new_work_dir(spark, "archive")
    archive_backfill(train_documents(spark, tables), out)
    return read_archive(spark, out)


# ---------------------------------------------------------------- station lookup file

def write_station_lookup(points: DataFrame, output: str) -> None:
    """Write (stationName, stationShortCode) as one UTF-8 CSV with a header.

    Nothing is cleaned: spaces, case and letters such as ä, ö, å stay, and
    NULL and empty names stay distinct (NULL as an empty field, the empty
    string quoted).  The lookup is small, so one file is written by one task.
    """
    (points.select("stationName", "stationShortCode").coalesce(1)
     .write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", None)
     .csv(output))


STATION_LOOKUP_SQL = "SELECT stationName, stationShortCode FROM station_points"


def station_lookup_file(spark: SparkSession, tables: str) -> DataFrame:
    """The station lookup CSV written from station metadata and read back."""
    out = new_work_dir(spark, "stations")
    write_station_lookup(station_points(spark, tables), out)
    return scan_csv(spark, out)


# ---------------------------------------------------------------- delay causes

def latest_revisions(docs: DataFrame) -> DataFrame:
    """One document per run (departureDate, trainNumber): the greatest version.

    Copies of a revision are identical, so any one of them stands for all.
    ``max_by`` in a hash aggregate keeps one candidate per run per task.
    """
    return (docs.groupBy("departureDate", "trainNumber")
            .agg(F.max_by("timeTableRows", "version").alias("timeTableRows")))


def delay_causes(docs: DataFrame) -> DataFrame:
    """Cause entries and delay minutes per cause code and departure month."""
    stops = latest_revisions(docs).select(
        "departureDate", F.explode("timeTableRows").alias("s"))
    causes = stops.select("departureDate", F.col("s.differenceInMinutes").alias("delay"),
                          F.explode("s.causes").alias("c"))
    return (causes.groupBy(F.col("c.categoryCode").alias("category_code"),
                           F.col("c.detailedCategoryCode").alias("detailed_category_code"),
                           month_start(parse_date("departureDate")).alias("month"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("delay").cast("long").alias("delay_minutes")))


DELAY_CAUSES_SQL = """
WITH ranked AS (
  SELECT departureDate, timeTableRows,
         row_number() OVER (PARTITION BY departureDate, trainNumber ORDER BY version DESC) AS rn
  FROM train_runs),
stops AS (SELECT departureDate, unnest(timeTableRows) AS s FROM ranked WHERE rn = 1),
causes AS (SELECT departureDate, s.differenceInMinutes AS delay, unnest(s.causes) AS c FROM stops)
SELECT c.categoryCode AS category_code, c.detailedCategoryCode AS detailed_category_code,
       CAST(date_trunc('month', CAST(departureDate AS DATE)) AS DATE) AS month,
       count(*) AS events, CAST(sum(delay) AS BIGINT) AS delay_minutes
FROM causes GROUP BY ALL
"""


def delay_cause_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Delay causes reported in the documents per cause code and month."""
    return delay_causes(train_documents(spark, tables, schemas.TRAIN_DOC_WITH_CAUSES_SCHEMA))


# ---------------------------------------------------------------- documents to star

def star_from_documents(store: Store, docs: DataFrame, points: DataFrame, clock=None) -> DataFrame:
    """Build the star from train documents and station metadata alone.

    The events are archived by departure day and the station names written as the lookup
    CSV, both below the store; the typed rows, the dimensions and the fact then come
    from those files.  Returns the fact with the values of its dimension rows.
    """
    events, stations = store.path("events"), store.path("station_lookup")
    archive_backfill(docs, events)
    write_station_lookup(points, stations)
    typed = store.stage(to_silver(read_archive(store.spark, events)), "typed")
    fact = build_star(store, typed, scan_csv(store.spark, stations), clock)
    return described_fact(fact, read_dims(store))
