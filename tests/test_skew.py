"""Skewed inputs built here: one hot event key holding a third of all rows,
one hot departure day.  Rows are made up for the test."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from railstar import schemas
from railstar.plans.documents import archive_backfill
from railstar.plans.raw_layer import load_bronze
from railstar.plans.reports import current_events, late_corrections
from railstar.session import new_work_dir
from railstar.store import Store


def _landed(spark, n_hot=3000, n_other=6000):
    base = spark.range(n_hot + n_other)
    hot = F.col("id") < n_hot
    return base.select(
        F.lit("2025-03-03").alias("departureDate"),
        F.when(hot, F.lit(42)).otherwise(F.col("id")).cast("long").alias("trainNumber"),
        F.lit("Commuter").alias("trainCategory"), F.lit("T").alias("trainType"),
        F.lit("A").alias("commuterLineID"), F.lit("HUB").alias("stationShortCode"),
        F.lit("ARRIVAL").alias("type"), F.lit(True).alias("trainStopping"),
        F.lit(True).alias("commercialStop"),
        F.lit("2025-03-03T10:00:00.000Z").alias("scheduledTime"),
        F.when(hot & (F.col("id") % 2 == 0), F.lit("2025-03-03T10:01:00.000Z"))
        .otherwise(F.lit("2025-03-03T10:02:00.000Z")).alias("actualTime"),
        F.lit(1.0).alias("differenceInMinutes"), F.lit(10).cast("long").alias("operatorUICCode"),
        F.lit("op").alias("operatorShortCode"), F.lit(False).alias("cancelled"),
        F.when(hot, F.concat(F.lit("f"), (F.col("id") % 3).cast("string")))
        .otherwise(F.lit("f9")).alias("source_file"),
        F.when(hot, F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3))
        .otherwise(F.timestamp_seconds(F.lit(1_700_000_100))).alias("file_modified_at"),
    ).repartition(8)


def test_hot_key_gives_one_current_row(spark):
    landed = _landed(spark)
    current = current_events(landed)
    assert current.count() == 6001
    hot = current.where("trainNumber = 42").collect()
    assert len(hot) == 1 and hot[0].source_file == "f2"


def test_rows_are_dealt_out_before_they_are_sorted(spark, capsys):
    current_events(_landed(spark).localCheckpoint()).explain()
    plan = capsys.readouterr().out
    # The plan reads from the last step up to the first.
    assert plan.count("hashpartitioning") == 1
    assert plan.rindex("Sort") < plan.index("hashpartitioning")


def test_hot_key_corrections_counted_per_file(spark):
    report = {r.source_file: r.corrections for r in late_corrections(_landed(spark)).collect()}
    # f0 holds both actual times (max kept), f1 and f2 likewise: no change after f0.
    assert report == {}


def test_hot_file_is_loaded_by_several_tasks(spark):
    # One task reads all rows, as it does where a source file compresses well.
    landed = _landed(spark).where("source_file = 'f9'").coalesce(1)
    store = Store(spark, new_work_dir(spark, "hot-file"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        load_bronze(store, landed)
    finally:
        spark.conf.unset(key)
    parts = [r["count"] for r in store.read("raw").groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) == 6000 and max(parts) < 2000


def test_hot_day_is_split_over_several_files(spark, tmp_path):
    docs = spark.range(2000).select(
        F.col("id").alias("trainNumber"),
        F.when(F.col("id") < 1500, F.lit("2025-03-03")).otherwise(F.lit("2025-03-04"))
        .alias("departureDate"),
        F.lit(10).cast("long").alias("operatorUICCode"), F.lit("op").alias("operatorShortCode"),
        F.lit("T").alias("trainType"), F.lit("C").alias("trainCategory"),
        F.lit("").alias("commuterLineID"), F.lit(False).alias("cancelled"),
        F.array(F.struct(F.lit("AAA").alias("stationShortCode"), F.lit("ARRIVAL").alias("type"),
                         F.lit(True).alias("trainStopping"), F.lit(True).alias("commercialStop"),
                         F.lit("2025-03-03T10:00:00.000Z").alias("scheduledTime"),
                         F.lit(None).cast("string").alias("actualTime"),
                         F.lit(1).cast("long").alias("differenceInMinutes"),
                         F.lit(False).alias("cancelled"))).alias("timeTableRows"),
    ).select(*schemas.TRAIN_DOC_SCHEMA.fieldNames())
    out = str(tmp_path / "archive")
    # A day is split beyond the advisory size; lower it so that these few rows exceed it.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "4k")
    try:
        archive_backfill(docs, out)
    finally:
        spark.conf.unset(key)
    hot_files = glob.glob(f"{out}/departureDate=2025-03-03/*.parquet")
    cold_files = glob.glob(f"{out}/departureDate=2025-03-04/*.parquet")
    assert 2 <= len(hot_files) <= 5 and 1 <= len(cold_files) <= 2
    assert spark.read.parquet(out).count() == 2000
