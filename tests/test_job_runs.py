"""Scheduled jobs in different orders, and valid but unusual inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F


from railstar import schemas
from railstar.__main__ import main
from railstar.operators.network import bfs_hops, connected_components
from railstar.functions.times import format_date
from railstar.operators.quality import (
    ColumnMismatchError,
    distinct_members,
    high_water_mark,
)
from railstar.operators.shape import drop_columns, project_columns
from railstar.plans import documents, raw_layer, reports, star, typed_layer
from railstar.session import new_work_dir
from railstar.sources.files import (
    date_spine_between,
    list_files,
    read_landing,
    scan_csv,
    scan_table,
)
from railstar.sources.tables import landed_events, station_points, table_path
from railstar.store import Store


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    return Store(spark, new_work_dir(spark, "typed")).stage(
        star.typed_events(spark, small_dir), "silver")


def wrong_dates(store: Store, silver) -> int:
    fact = star.read_fact(store).join(star.read_dims(store)["date"], "date_id", "left")
    departed = silver.select("event_nk", "departure_date").distinct()
    matches = fact.join(departed, (fact["event_nk"] == departed["event_nk"])
                        & (fact["date"] == departed["departure_date"]), "left_anti")
    return matches.count()


@pytest.mark.parametrize("with_parameters", [True, False])
@pytest.mark.parametrize("calendar_first", [True, False])
def test_calendar_and_refresh_agree_in_any_order(spark, small_dir, silver, with_parameters,
                                                 calendar_first):
    store = Store(spark, new_work_dir(spark, "orders"))
    if with_parameters:
        star.seed_parameters(store, star.job_parameters(spark, small_dir))
    lookup = station_points(spark, small_dir)
    if calendar_first:
        star.calendar_job(store, "2025-01-05")
    n = star.star_refresh_job(store, silver, lookup).count()
    star.calendar_job(store, "2026-01-31")
    assert wrong_dates(store, silver) == 0
    assert star.read_flag(store, star.FIRST_RUN_FLAG) == 0
    assert star.read_flag(store, star.CALENDAR_FIRST_RUN_FLAG) == 0
    assert star.star_refresh_job(store, silver, lookup).count() == n
    assert wrong_dates(store, silver) == 0
    days = star.read_dims(store)["date"]
    assert days.count() == days.select("date").distinct().count() == \
        days.select("date_id").distinct().count()


def test_increment_adds_each_key_once(spark, small_dir):
    full = star.fact_build(spark, small_dir)
    store = star.incremental_star_store(spark, small_dir)
    before = star.read_fact(store)
    keys = {r[0] for r in before.select("event_nk").collect()}
    assert keys == {r[0] for r in full.select("event_nk").collect()} and len(keys) == before.count()
    again = star.increment_star(store, star.typed_events(spark, small_dir),
                                station_points(spark, small_dir))
    assert again.count() == len(keys)


def test_fact_files_follow_the_data(spark, small_dir, silver):
    store = Store(spark, new_work_dir(spark, "files"))
    star.build_star(store, silver, station_points(spark, small_dir))
    months = star.read_fact(store).select(F.trunc("scheduled_date", "month")).distinct().count()
    assert list_files(spark, store.path("fact_trains")).count() <= months + 1


def test_checks_of_the_star_pass(spark, small_dir):
    for check in (reports.fact_integrity_check, reports.incremental_matches_full):
        assert check(spark, small_dir).count() > 0


def test_keys_of_the_fact_are_checked_in_one_pass(spark):
    def keys(*names):
        return spark.createDataFrame([(n,) for n in names], "event_nk string")

    # "7a7a" is the hex text of "zz", and yet another key.
    found = reports.key_checks(keys("0a", "0a", "7a7a", "FF"), keys("0a", "zz", "7a7a", "ff", "ff"))
    assert {r.check: r.value for r in found.collect()} == {
        "fact_rows": 4, "duplicate_event_nk": 1, "dropped_events": 2}
    none = reports.key_checks(keys(), keys())
    assert [r.value for r in none.collect()] == [0, 0, 0]


def landed_files(spark, small_dir, root: str) -> None:
    rows = landed_events(spark, small_dir).select(*schemas.FEED_COLUMNS).limit(40).coalesce(1)
    rows.write.parquet(f"{root}/timetable_events.parquet")
    (rows.drop("cancelled").withColumn("bogus", F.lit(1)).write.mode("append")
     .parquet(f"{root}/timetable_events.parquet"))
    spark.read.parquet(table_path(small_dir, "silver_load_log")).write.parquet(
        f"{root}/silver_load_log.parquet")


def test_one_file_with_other_columns_is_found(spark, small_dir, tmp_path):
    root = str(tmp_path)
    landed_files(spark, small_dir, root)
    report = dict(tuple(r) for r in typed_layer.feed_column_report(spark, root).collect())
    assert report == dict.fromkeys(schemas.FEED_COLUMNS, "ok") | {
        "cancelled": "missing", "bogus": "extra"}
    with pytest.raises(ColumnMismatchError, match="missing=.'cancelled'.*extra=.'bogus'"):
        typed_layer.silver_load(spark, root)
    landing = f"{root}/timetable_events.parquet"
    with pytest.raises(ColumnMismatchError, match="missing=.'cancelled'.*extra=.'bogus'"):
        raw_layer.load_bronze(Store(spark, f"{root}/store"), read_landing(spark, landing),
                              listing=list_files(spark, landing), check_files=True)


def test_landing_path_with_spaces_and_nothing_new(spark, small_dir, tmp_path):
    landing = str(tmp_path / "week 5 ä+b %20")
    landed_events(spark, small_dir).select(*schemas.FEED_COLUMNS).limit(30).write.parquet(landing)
    store = Store(spark, str(tmp_path / "store"))

    def load():
        return raw_layer.load_bronze(store, read_landing(spark, landing),
                                     listing=list_files(spark, landing),
                                     check_files=True).count()

    assert load() == 30
    assert load() == 0
    everything_logged = Store(spark, str(tmp_path / "new"))
    everything_logged.replace_partitions("bronze_log", store.read("bronze_log"), ["load_id"])
    assert raw_layer.load_bronze(everything_logged, read_landing(spark, landing)).count() == 0


def test_watermark_reaches_the_scan(spark, small_dir):
    plan = typed_layer.rows_after_watermark(spark, small_dir)._jdf.queryExecution().toString()
    assert "GreaterThan(departureDate,2025-06-29)" in plan


def test_week_without_documents(spark, small_dir):
    assert documents.weekly_extract_rows(spark, small_dir, "2031-06-04").count() == 0


def test_station_name_with_a_line_break(spark, tmp_path):
    names = [("Two\nlines, \"quoted\"", "AB"), (None, "CD"), ("", "EF"), (" ä ", "GH")]
    out = str(tmp_path / "lookup")
    documents.write_station_lookup(
        spark.createDataFrame(names, "stationName string, stationShortCode string"), out)
    assert sorted(map(tuple, scan_csv(spark, out).collect()), key=lambda r: r[1]) == names


def test_graph_searches_reach_the_end_of_a_long_path(spark):
    n = 60
    edges = spark.range(n - 1).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = connected_components(spark.range(n).withColumnRenamed("id", "v"), edges).collect()
    assert len(parts) == n and {r.component for r in parts} == {0}
    line = edges.where("b < 25")
    assert {r.v: r.hops for r in bfs_hops(line, F.lit(0).cast("long")).collect()} == {
        i: i for i in range(25)}


def test_from_documents_to_the_star_by_command(spark, small_dir, tmp_path):
    runs = (spark.read.parquet(table_path(small_dir, "train_runs"))
            .where("departureDate BETWEEN '2025-05-26' AND '2025-06-01'"))
    runs.coalesce(1).write.json(str(tmp_path / "documents-lines"))
    rows = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "documents-lines")).collect()]
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents" / "week.json").write_text(json.dumps(rows))
    points = station_points(spark, small_dir).toJSON().collect()
    (tmp_path / "stations.json").write_text("[" + ",".join(points) + "]")
    at = lambda name: str(tmp_path / name)
    assert main(["weekly-extract", "--documents", at("documents"), "--out", at("week"),
                 "--as-of", "2025-06-04"]) == 0
    assert main(["archive", "--documents", at("documents"), "--out", at("archive")]) == 0
    assert main(["station-lookup", "--metadata", at("stations.json"), "--out", at("lookup")]) == 0
    assert main(["load-bronze", "--landing", at("week/rows"), "--store", at("store")]) == 0
    assert main(["load-silver", "--store", at("store")]) == 0
    assert main(["star-refresh", "--store", at("store"), "--stations", at("lookup")]) == 0
    events = spark.read.parquet(at("week/rows")).count()
    store = Store(spark, at("store"))
    assert store.read("silver").count() == events > 0
    assert star.read_dims(store)["stations"].where("station_name IS NOT NULL").count() > 0


def test_small_column_and_table_operators(spark):
    rows = spark.createDataFrame([(1, "x", dt.date(2025, 3, 9)), (1, "x", dt.date(2025, 3, 9)),
                                  (None, "y", None)], "a int, b string, d date")
    assert project_columns(rows, ["b", "a"]).columns == ["b", "a"]
    assert drop_columns(rows, ["a", "absent"]).columns == ["b", "d"]
    assert distinct_members(rows, ["a", "b"]).count() == 2
    assert rows.agg(high_water_mark(rows, "d")).first()[0] == dt.date(2025, 3, 9)
    assert rows.limit(0).agg(high_water_mark(rows, "d")).first()[0] is None
    assert rows.select(format_date("d", "dd.MM.yyyy")).first()[0] == "09.03.2025"
    rows.createOrReplaceTempView("small_rows")
    assert scan_table(spark, "small_rows").count() == 3
    bounds = spark.createDataFrame([(dt.date(2025, 3, 1), dt.date(2025, 3, 3))], "a date, b date")
    assert date_spine_between(spark, bounds, "a", "b").count() == 3
    assert date_spine_between(spark, bounds, "b", "a").count() == 0
