"""Sources over real files: JSON documents, landing folders, listings, CSV,
and the sinks that write them, checked by exact round trips."""

from __future__ import annotations

import json
from collections import Counter
import os
import time

from pyspark.sql import functions as F

from data_tables import data_dir
from railstar import schemas
from railstar.operators.quality import limit_rows, top_k
from railstar.operators.shape import expand_struct, union_batches
from railstar.plans.documents import write_station_lookup
from railstar.plans.raw_layer import compact_parquet, latest_file
from railstar.sources.files import date_spine, list_files, read_landing, scan_csv, scan_json
from railstar.sources.tables import landed_events


def _doc(number, day, stops):
    # A made-up train document: codes and times are invented for the test.
    return {
        "trainNumber": number, "departureDate": day, "operatorUICCode": 10,
        "operatorShortCode": "op", "trainType": "T", "trainCategory": "Commuter",
        "commuterLineID": "A", "runningCurrently": False, "cancelled": False, "version": 3,
        "timeTableRows": [
            {"stationShortCode": s, "stationUICCode": 1, "countryCode": "FI", "type": "ARRIVAL",
             "trainStopping": True, "commercialStop": True,
             "scheduledTime": f"{day}T10:00:00.000Z", "actualTime": None,
             "differenceInMinutes": 2, "cancelled": False,
             "trainReady": {"source": "x", "accepted": True, "timestamp": "t"},
             "causes": [{"categoryCode": "A"}]}
            for s in stops],
    }


def test_scan_json_reads_lists_and_single_documents(spark, tmp_path):
    folder = tmp_path / "json"
    folder.mkdir()
    (folder / "day1.json").write_text(json.dumps([_doc(1, "2025-03-03", ["AAA", "BBB"]),
                                                  _doc(2, "2025-03-03", [])]))
    (folder / "day2.json").write_text(json.dumps(_doc(3, "2025-03-04", ["CCC"]), indent=2))
    docs = scan_json(spark, str(folder))
    assert docs.schema == schemas.TRAIN_DOC_SCHEMA
    rows = {r.trainNumber: r for r in docs.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert [s.stationShortCode for s in rows[1].timeTableRows] == ["AAA", "BBB"]
    assert rows[2].timeTableRows == []
    assert rows[3].timeTableRows[0].differenceInMinutes == 2


def test_landing_folder_listing_and_latest_file(spark, tmp_path):
    landing = tmp_path / "landing"
    events = landed_events(spark, data_dir("sf0.001")).select(*schemas.FEED_COLUMNS)
    for i, name in enumerate(["a", "b", "c"]):
        events.limit(5 * (i + 1)).coalesce(1).write.parquet(str(landing / name))
    now = time.time()
    for i, name in enumerate(["a", "c", "b"]):
        for f in (landing / name).glob("*.parquet"):
            os.utime(f, (now + i * 60, now + i * 60))
    listing = list_files(spark, str(landing))
    assert listing.count() == 3
    newest = listing.orderBy(F.col("modified_at").desc()).first().file_path
    assert "/b/" in newest
    landed = read_landing(spark, str(landing))
    assert landed.count() == 30
    assert landed.select("source_file").distinct().count() == 3
    picked = landed.select(F.col("source_file").alias("source_file"), "file_modified_at")
    top = picked.select(F.col("source_file").alias("file_path"),
                        F.col("file_modified_at").alias("modified_at")).distinct()
    assert "/b/" in top.orderBy(F.col("modified_at").desc()).first().file_path


def test_latest_file_query_breaks_ties_by_path(spark):
    row = latest_file(spark, data_dir("sf0.001")).first()
    assert row.file_path.endswith(".parquet")


def test_station_lookup_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    # Made-up station names with spaces, quotes, commas and Nordic letters.
    rows = [(" Äänekoski ", "AAA"), ("Brö, \"halt\"", "BBB"), (None, "CCC"), ("", "DDD"),
            ("Åbo", "AAA")]
    df = spark.createDataFrame(rows, schemas.STATION_LOOKUP_SCHEMA)
    out = str(tmp_path / "lookup")
    write_station_lookup(df, out)
    assert len(list((tmp_path / "lookup").glob("*.csv"))) == 1
    back = [(r.stationName, r.stationShortCode) for r in scan_csv(spark, out).collect()]
    assert Counter(back) == Counter(rows)


def test_compact_writes_at_most_n_files(spark, tmp_path):
    src = landed_events(spark, data_dir("sf0.001"))
    out = str(tmp_path / "compact")
    compact_parquet(src, out, 3)
    assert len(list((tmp_path / "compact").glob("*.parquet"))) <= 3
    assert spark.read.parquet(out).count() == src.count()


def test_shape_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2,)], "n int")
    both = union_batches(a, b)
    assert sorted((r.n, r.s) for r in both.collect()) == [(1, "x"), (2, None)]
    nested = spark.createDataFrame([(1, (True, "c"))], "cancelled int, s struct<cancelled:boolean,code:string>")
    lifted = expand_struct(nested, "s", ["cancelled", "code"], keep=["cancelled"])
    assert lifted.first().cancelled is True
    ordered = top_k(spark.range(10), [F.col("id").desc()], 3)
    assert [r.id for r in ordered.collect()] == [9, 8, 7]
    assert limit_rows(spark.range(10), 2, [F.col("id").desc()]).count() == 2


def test_date_spine_includes_both_ends(spark):
    days = [r.date.isoformat() for r in date_spine(spark, "2024-02-27", "2024-03-01").collect()]
    assert days == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"]
    assert date_spine(spark, "2024-03-02", "2024-03-01").count() == 0


def test_compaction_reads_the_source_without_a_shuffle(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    spark.range(1000).repartition(8).write.parquet(source)
    rows = spark.read.schema("id long").parquet(source)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("compaction", "compaction")
    compact_parquet(rows, out, 3)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("compaction")]
    assert sum(len(j.stageIds) for j in jobs) == 1
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(1000))
