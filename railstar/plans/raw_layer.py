"""Raw-layer jobs: which landed files are new, loading them unchanged into the
raw table with a per-file load log, and checks of the log against the files.

A landed file is the set of rows sharing ``source_file``; a landing folder
read with :func:`railstar.sources.files.read_landing` has that column too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import parse_date
from railstar.operators.incremental import (
    landed_file_counts,
    log_file_load,
    skip_loaded_files,
    watermark_value,
)
from railstar.operators.quality import EmptyBatchError, profile_batch, require_file_columns
from railstar.operators.star import run_clock
from railstar.session import new_work_dir
from railstar.sources.files import columns_by_file
from railstar.sources.tables import bronze_load_log, landed_events, silver_load_log
from railstar.store import Store, gathered_by


# The raw table: feed rows, the file each came in, and that file's partition.
RAW_SCHEMA = T.StructType(schemas.FEED_FIELDS + [T.StructField("source_file", T.StringType()),
                                                 T.StructField("load_id", T.StringType())])


def load_id_of(path_col: str = "source_file"):
    """Deterministic partition id of a landed file (a retry reuses it)."""
    return F.substring(F.sha2(F.col(path_col), 256), 1, 20)


def landed_files(landed: DataFrame) -> DataFrame:
    """Distinct (file_path, modified_at) of landed rows."""
    return landed.select(F.col("source_file").alias("file_path"),
                         F.col("file_modified_at").alias("modified_at")).distinct()


def load_bronze(store: Store, landed: DataFrame, clock=None, latest_only: bool = False,
                listing: DataFrame | None = None, check_files: bool = False) -> DataFrame:
    """Append every landed file not yet logged to the raw table, unchanged,
    and log each one with its path, the run clock and its row count.

    ``latest_only`` restricts the run to the newest unlogged file.  With a
    ``listing`` of the landing folder (``file_path``), a new file without
    rows fails the load before anything is written; with ``check_files``, so does
    one with missing or extra columns.  Each file's rows go to
    its own ``load_id`` partition with dynamic overwrite, and its log row
    likewise, so a retry after a failure between the two writes leaves one
    copy and one log row.  Counts are taken from the rows as written.
    """
    log = store.read_or_empty("bronze_log", schemas.BRONZE_LOG_SCHEMA)
    new = skip_loaded_files(landed_files(landed), log)
    if latest_only:
        new = new.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1)
    new = store.stage(new, "bronze-files")
    if listing is not None:
        with_rows = landed_files(landed).select("file_path")
        empty = (skip_loaded_files(listing.select("file_path"), log)
                 .join(with_rows, "file_path", "left_anti").limit(5).collect())
        if empty:
            raise EmptyBatchError(f"landed files without rows: {[r.file_path for r in empty]}")
    if check_files:
        # One small footer read for each new file.
        paths = [r.file_path for r in new.select("file_path").collect()]
        require_file_columns(columns_by_file(store.spark, paths))
    rows = landed.join(new.select(F.col("file_path").alias("source_file")),
                       "source_file", "left_semi")
    tagged = rows.select(*schemas.FEED_COLUMNS, "source_file", load_id_of().alias("load_id"))
    store.replace_partitions("raw", gathered_by(tagged, "load_id"), ["load_id"], gathered=True)
    ids = new.select(load_id_of("file_path").alias("load_id"))
    written = store.read_or_empty("raw", RAW_SCHEMA).join(ids, "load_id", "left_semi")
    counts = landed_file_counts(written)
    log_rows = counts.select("file_path", run_clock(clock).alias("processed_at"),
                             F.col("new_rows").cast("long"),
                             load_id_of("file_path").alias("load_id"))
    store.replace_partitions("bronze_log", log_rows, ["load_id"])
    return written.select(*schemas.FEED_COLUMNS)


def _bronze_replay(spark: SparkSession, tables: str) -> Store:
    store = Store(spark, new_work_dir(spark, "bronze"))
    history = bronze_load_log(spark, tables).withColumn("load_id", F.lit("history"))
    store.replace_partitions("bronze_log", history, ["load_id"])
    return store


NEW_FILE_ROWS_SQL = """
SELECT departureDate, trainNumber, trainCategory, trainType, commuterLineID, stationShortCode,
       "type", trainStopping, commercialStop, scheduledTime, actualTime, differenceInMinutes,
       operatorUICCode, operatorShortCode, cancelled
FROM timetable_events WHERE source_file NOT IN (SELECT file_path FROM bronze_load_log)
"""


def bronze_load(spark: SparkSession, tables: str) -> DataFrame:
    """Run the raw load against the logged history; return the rows appended."""
    store = _bronze_replay(spark, tables)
    return load_bronze(store, landed_events(spark, tables))


UNLOGGED_FILES_SQL = """
SELECT DISTINCT source_file AS file_path FROM timetable_events
WHERE source_file NOT IN (SELECT file_path FROM bronze_load_log)
"""


def unlogged_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files whose exact path the raw load log has not recorded."""
    files = landed_events(spark, tables).select(F.col("source_file").alias("file_path")).distinct()
    return skip_loaded_files(files, bronze_load_log(spark, tables))


UNLOGGED_FILE_COUNTS_SQL = """
SELECT source_file AS file_path, count(*) AS new_rows FROM timetable_events
WHERE source_file NOT IN (SELECT file_path FROM bronze_load_log) GROUP BY 1
"""


def file_load_log_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows for the files not logged yet, appended to a copy of the raw
    load log and read back from it."""
    store = _bronze_replay(spark, tables)
    rows = log_file_load(landed_events(spark, tables), store.read("bronze_log"),
                         F.current_timestamp())
    rows = store.stage(rows, "bronze-log")
    store.append("bronze_log", rows.withColumn("load_id", load_id_of("file_path")),
                 ["load_id"])
    return (store.read("bronze_log").where(F.col("load_id") != "history")
            .select(*schemas.BRONZE_LOG_SCHEMA.fieldNames()))


LATEST_FILE_SQL = """
SELECT source_file AS file_path, timezone('UTC', file_modified_at) AS modified_at
FROM timetable_events GROUP BY ALL
ORDER BY modified_at DESC, file_path DESC LIMIT 1
"""


def latest_file(spark: SparkSession, tables: str) -> DataFrame:
    """The landed file with the newest modification time (ties: greatest path)."""
    files = landed_files(landed_events(spark, tables))
    return files.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1)


PROFILE_BATCH_SQL = """
SELECT source_file, count(*) AS n_rows, 15 AS n_columns,
       min(CAST(departureDate AS DATE)) AS first_date, max(CAST(departureDate AS DATE)) AS last_date
FROM timetable_events GROUP BY source_file
"""


def file_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: rows, feed column count, first and last departure date."""
    return profile_batch(landed_events(spark, tables))


def compact_parquet(df: DataFrame, destination: str, n_files: int) -> None:
    """Rewrite rows as at most ``n_files`` Parquet files, rows unchanged.

    Each of ``n_files`` tasks reads its share of the source's splits and writes one file, so
    the rows are not shuffled first; the source is only read.
    """
    df.coalesce(n_files).write.mode("errorifexists").parquet(destination)


COMPACTED_ROWS_SQL = "SELECT * FROM timetable_events"


def compacted_events(spark: SparkSession, tables: str, n_files: int = 4) -> DataFrame:
    """All landed rows rewritten as ``n_files`` large files and read back."""
    destination = new_work_dir(spark, "compact")
    compact_parquet(landed_events(spark, tables), destination, n_files)
    return spark.read.schema(schemas.LANDED_SCHEMA).parquet(destination)


LOAD_RECONCILIATION_SQL = """
WITH lg AS (SELECT file_path, count(*) AS log_entries, sum(new_rows) AS logged_rows
            FROM bronze_load_log GROUP BY 1),
     ld AS (SELECT source_file AS file_path, count(*) AS landed_rows FROM timetable_events GROUP BY 1),
     paths AS (SELECT file_path FROM lg UNION SELECT file_path FROM ld)
SELECT p.file_path, coalesce(lg.log_entries, 0) AS log_entries,
       CAST(lg.logged_rows AS BIGINT) AS logged_rows, coalesce(ld.landed_rows, 0) AS landed_rows,
       CASE WHEN coalesce(lg.log_entries, 0) = 0 THEN 'not_logged'
            WHEN coalesce(ld.landed_rows, 0) = 0 THEN 'not_landed'
            WHEN lg.log_entries > 1 THEN 'logged_twice'
            WHEN lg.logged_rows <> coalesce(ld.landed_rows, 0) THEN 'count_differs'
            ELSE 'ok' END AS status
FROM paths p LEFT JOIN lg USING (file_path) LEFT JOIN ld USING (file_path)
"""


def reconcile_loads(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Per path in the log or the landing: log entries, logged and landed rows, status.

    Both sides are aggregated per path before the full outer join, so the
    join sees one row per path and per side.
    """
    lg = log.groupBy("file_path").agg(F.count(F.lit(1)).alias("log_entries"),
                                      F.sum("new_rows").alias("logged_rows"))
    ld = landed_file_counts(landed).withColumnRenamed("new_rows", "landed_rows")
    j = lg.join(ld, "file_path", "full_outer")
    entries = F.coalesce("log_entries", F.lit(0)).cast("long")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    status = (F.when(entries == 0, "not_logged")
              .when(landed_rows == 0, "not_landed")
              .when(entries > 1, "logged_twice")
              .when(F.col("logged_rows") != landed_rows, "count_differs")
              .otherwise("ok"))
    return j.select("file_path", entries.alias("log_entries"),
                    F.col("logged_rows").cast("long"), landed_rows.alias("landed_rows"),
                    status.alias("status"))


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the raw load log with the landed files."""
    return reconcile_loads(landed_events(spark, tables), bronze_load_log(spark, tables))


LATE_ROWS_SQL = """
SELECT source_file, count(*) AS late_rows, min(CAST(departureDate AS DATE)) AS earliest_date
FROM timetable_events
WHERE source_file NOT IN (SELECT file_path FROM bronze_load_log)
  AND CAST(departureDate AS DATE) <= (SELECT max(latest_data_date) FROM silver_load_log)
GROUP BY source_file
"""


def late_rows(landed: DataFrame, bronze_log: DataFrame, silver_log: DataFrame) -> DataFrame:
    """Rows of unlogged files that the date watermark would drop, per file."""
    unlogged = landed.join(bronze_log.select(F.col("file_path").alias("source_file")).distinct(),
                           "source_file", "left_anti")
    d = parse_date("departureDate")
    late = unlogged.where(d <= F.lit(watermark_value(silver_log)).cast("date"))
    return late.groupBy("source_file").agg(F.count(F.lit(1)).alias("late_rows"),
                                           F.min(d).alias("earliest_date"))


def late_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that landed after their departure date was already loaded."""
    return late_rows(landed_events(spark, tables), bronze_load_log(spark, tables),
                     silver_load_log(spark, tables))
