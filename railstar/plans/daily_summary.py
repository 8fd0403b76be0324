"""The report's daily summary, kept current as files land.

Three tables work together.  ``summary_versions`` has the version of each event that counts
now.  ``summary_changes`` has, for each landed file, what it added to and took out of each
group: a new event adds one, and a correction also takes the replaced version out of its old
group.  ``daily_summary`` is the sum of the changes, so it never needs the events again, and
the changes up to a moment give the summary as it stood then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import utc_date
from railstar.operators.enrich import to_silver
from railstar.plans.corrections import FILE_ORDER, LAST_VERSIONS_SQL, version_per_file
from railstar.plans.raw_layer import load_id_of
from railstar.session import new_work_dir
from railstar.sources.tables import landed_events
from railstar.store import Store

GROUP = ["date", "station_short_code", "operator_short_code", "actual_hour"]
SUMS = ["events", "cancelled_events", "delay_sum", "delay_rows"]
# What a version of an event adds to the summary, and where.
_COUNTED = ["departure_date", "station_short_code", "operator_short_code", "actual_hour",
            "cancelled", "difference_in_minutes"]
_PATH_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])
_VERSION_SCHEMA = T.StructType(
    [schemas.SILVER_SCHEMA["event_nk"], *schemas.LANDING_FIELDS,
     *[schemas.SILVER_SCHEMA[c] for c in _COUNTED], T.StructField("scheduled_month", T.DateType())])


def _versions(landed: DataFrame) -> DataFrame:
    """The version of each event in each file, typed with the file's own mean delay."""
    typed = to_silver(landed, batch_cols=["source_file"], keep=FILE_ORDER)
    # As bytes, keys take half the space that their hex text does.
    return version_per_file(typed.withColumn("event_nk", F.unhex("event_nk"))).select(
        "event_nk", *FILE_ORDER, *_COUNTED,
        F.trunc(utc_date("scheduled_time"), "month").alias("scheduled_month"))


def _steps(versions: DataFrame) -> DataFrame:
    """The versions of each event in the order of their files, each with the one it ``replaced``.

    ``versions`` are the new ones and, marked ``stored``, those that count so far.  A new
    version from an older file than the stored one's never counts and is left out.  The last
    version of an event is marked ``counts``.
    """
    # A key fixes its month, so the tasks that compare an event's versions also hold its month.
    dealt = versions.repartitionByRange("scheduled_month", "event_nk")
    by_file = Window.partitionBy("scheduled_month", "event_nk").orderBy(*FILE_ORDER, "stored")
    onwards = by_file.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counting = dealt.withColumn(
        "outdated", ~F.col("stored") & F.max("stored").over(onwards)).where("NOT outdated")
    return counting.drop("outdated").select(
        "*", F.lag(F.struct(*_COUNTED)).over(by_file).alias("replaced"),
        F.lead("stored").over(by_file).isNull().alias("counts"))


def _changes(steps: DataFrame) -> DataFrame:
    """What each new version adds to its group, and takes out of that of the one it replaces."""
    signed = steps.where("NOT stored").select(*FILE_ORDER, F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.struct(*_COUNTED).alias("v")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("v")))).alias("x")).where(
            "x.v IS NOT NULL").select(*FILE_ORDER, "x.sign", "x.v.*")
    sign, delay = F.col("sign").cast("long"), F.col("difference_in_minutes")
    sums = signed.groupBy(*FILE_ORDER, F.col("departure_date").alias("date"), *GROUP[1:]).agg(
        F.sum(sign).alias("events"),
        F.sum(F.when(F.col("cancelled"), sign).otherwise(0)).alias("cancelled_events"),
        F.sum(F.coalesce(delay * sign, F.lit(0))).alias("delay_sum"),
        F.sum(F.when(delay.isNotNull(), sign).otherwise(0)).alias("delay_rows"))
    return sums.where(" OR ".join(f"{c} <> 0" for c in SUMS)).withColumn(
        "month", F.trunc("date", "month"))


def _summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy("month", *GROUP).agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.where("events > 0")


def update_daily_summary(store: Store, landed: DataFrame) -> None:
    """Bring the stored summary up to date with newly landed files.

    Every event counts once, with the row of the last file that holds it.  Files may come one
    by one or several at once; each gets its own changes, as if it had come alone.  A path that
    was counted before is skipped.  A stopped call is safe to repeat: a file's changes are
    written once, versions and sums follow from what is stored, and the file is logged last.
    """
    counted = store.read_or_empty("summary_files", _PATH_SCHEMA)
    new = store.stage(_versions(landed.join(counted, "source_file", "left_anti")), "versions")
    if new.isEmpty():
        return
    if store.exists("summary_versions"):
        # An event key fixes its scheduled month, so other months cannot hold it.
        current = store.read_partitions("summary_versions", new.select("scheduled_month"))
    else:
        current = store.spark.createDataFrame([], _VERSION_SCHEMA)
    steps = store.stage(_steps(new.withColumn("stored", F.lit(False)).unionByName(
        current.withColumns({"event_nk": F.unhex("event_nk"), "stored": F.lit(True)}))), "steps")
    written = store.read_or_empty("summary_changes", _PATH_SCHEMA).distinct()
    changes = _changes(steps).join(written, "source_file", "left_anti")
    store.replace_partitions("summary_changes", store.stage(
        changes.withColumn("load_id", load_id_of()), "changes"), ["load_id"])

    # The touched months were read whole, so their last versions replace them whole.
    latest = steps.where("counts").withColumn("event_nk", F.lower(F.hex("event_nk")))
    store.replace_partitions("summary_versions", latest.select(*_VERSION_SCHEMA.names),
                             ["scheduled_month"], gathered=True)

    files = new.select("source_file").distinct()
    changes = store.read("summary_changes")
    # A few months at most, so they can be a literal filter that skips the other months' rows.
    months = [r.month for r in changes.join(files, "source_file", "left_semi")
              .select("month").distinct().collect()]
    sums = store.stage(_summed(changes.where(F.col("month").isin(months))), "sums")
    store.replace_partitions("daily_summary", sums, ["month"])
    for month in set(months) - {r.month for r in sums.select("month").distinct().collect()}:
        store.empty_partition("daily_summary", "month", month)
    store.append("summary_files", files)


def read_daily_summary(store: Store, as_of: dt.datetime | None = None) -> DataFrame:
    """The summary after all files, or as it stood after the files modified up to ``as_of``."""
    if as_of is None:
        return store.read("daily_summary").select(*GROUP, *SUMS)
    changes = store.read("summary_changes").where(F.col("file_modified_at") <= F.lit(as_of))
    return _summed(changes).select(*GROUP, *SUMS)


def maintained_daily_summary(spark: SparkSession, tables: str, cutoff: str = "2025-07-01"
                             ) -> DataFrame:
    """The daily summary after two updates: files modified before ``cutoff``, then the rest."""
    store = Store(spark, new_work_dir(spark, "daily-summary"))
    landed = landed_events(spark, tables)
    early = F.col("file_modified_at") < F.lit(cutoff).cast("timestamp")
    update_daily_summary(store, landed.where(early))
    update_daily_summary(store, landed.where(~early))
    return read_daily_summary(store)


MAINTAINED_SUMMARY_SQL = f"""WITH {LAST_VERSIONS_SQL}
SELECT departure_date AS date, station_short_code, operator_short_code, actual_hour,
       count(*) AS events, count(*) FILTER (WHERE cancelled) AS cancelled_events,
       CAST(sum(difference_in_minutes) AS BIGINT) AS delay_sum, count(difference_in_minutes) AS delay_rows
FROM kept GROUP BY ALL"""
