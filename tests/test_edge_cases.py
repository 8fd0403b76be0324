"""Hand-derived edge cases on small frames built here.

Every feed row below is made up for the test; codes such as AAA are not real
stations.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from railstar import schemas
from railstar.operators.enrich import impute_delay, mean_delay_stats, to_silver
from railstar.operators.incremental import (
    previous_week_filter,
    skip_loaded_files,
    watermark_filter,
)
from railstar.operators.keys import assign_surrogate_keys, key_order
from railstar.operators.quality import (
    ColumnMismatchError,
    EmptyBatchError,
    column_report,
    require_columns,
)
from railstar.operators.shape import flatten_records, flatten_records_outer
from railstar.operators.star import (
    build_dim_date,
    build_dim_stations,
    build_dim_trains,
    extend_dim_date,
    extend_dim_stations,
    resolve_fact,
    one_row_per_event,
    build_dim_operators,
)
from railstar.operators.upsert import DuplicateSourceKeyError, merge_upsert, update_where
from railstar.functions import iso_week, iso_week_year
from railstar.plans.raw_layer import load_bronze
from railstar.plans.star import calendar_job, seed_parameters, star_refresh_job
from railstar.plans.typed_layer import load_silver
from railstar.store import Store


def feed_row(**kw):
    """A feed row with defaults; keyword arguments override columns."""
    row = {
        "departureDate": "2025-03-03", "trainNumber": 42, "trainCategory": "Commuter",
        "trainType": "T1", "commuterLineID": "A", "stationShortCode": "AAA",
        "type": "DEPARTURE", "trainStopping": True, "commercialStop": True,
        "scheduledTime": "2025-03-03T10:00:00.000Z", "actualTime": None,
        "differenceInMinutes": None, "operatorUICCode": 10, "operatorShortCode": "op",
        "cancelled": False,
    }
    row.update(kw)
    return row


def feed(spark, rows, schema=schemas.FEED_SCHEMA):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows],
                                 schema)


def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="railstar-store-") + "/s")


# ---------------------------------------------------------------- delays

def test_reported_delay_wins(spark):
    df = feed(spark, [feed_row(differenceInMinutes=7.0, actualTime="2025-03-03T10:02:00.000Z")])
    assert impute_delay(df).first().difference_in_minutes == 7


def test_row_rounding_half_away_from_zero(spark):
    df = feed(spark, [feed_row(actualTime="2025-03-03T10:02:30.000Z"),
                      feed_row(stationShortCode="BBB", actualTime="2025-03-03T09:57:30.000Z")])
    got = {r.stationShortCode: r.difference_in_minutes for r in impute_delay(df).collect()}
    assert got == {"AAA": 3, "BBB": -3}


def test_mean_rounds_half_to_even(spark):
    df = feed(spark, [feed_row(actualTime="2025-03-03T10:02:00.000Z"),
                      feed_row(stationShortCode="BBB", actualTime="2025-03-03T10:03:00.000Z"),
                      feed_row(stationShortCode="CCC")])
    got = {r.stationShortCode: r.difference_in_minutes for r in impute_delay(df).collect()}
    assert got["CCC"] == 2
    stats = mean_delay_stats(df).first()
    assert stats.rows_used == 2 and stats.mean_minutes == 2.5 and stats.mean_delay == 2


def test_no_mean_gives_zero(spark):
    df = feed(spark, [feed_row(), feed_row(stationShortCode="BBB", cancelled=True)])
    assert [r.difference_in_minutes for r in impute_delay(df).collect()] == [0, 0]
    assert mean_delay_stats(df).first().mean_minutes is None


def test_per_file_means(spark):
    rows = [feed_row(actualTime="2025-03-03T10:04:00.000Z"), feed_row(stationShortCode="B"),
            feed_row(stationShortCode="C", actualTime="2025-03-03T10:10:00.000Z"),
            feed_row(stationShortCode="D")]
    df = feed(spark, rows).withColumn(
        "f", F.when(F.col("stationShortCode").isin("AAA", "B"), "f1").otherwise("f2"))
    got = {r.stationShortCode: r.difference_in_minutes
           for r in impute_delay(df, ["f"]).collect()}
    assert got == {"AAA": 4, "B": 4, "C": 10, "D": 10}


# ---------------------------------------------------------------- keys and hours

def test_event_key_example(spark):
    df = feed(spark, [feed_row(scheduledTime="2025-03-03T23:50:00.000Z")])
    assert to_silver(df).first().event_nk == (
        "dca50c632452be3e51dfac942dd53b6f099468f08e94e1e9d93e7d0bc3eb87e7")


def test_event_key_fraction_and_nulls(spark):
    # A fraction is written without trailing zeros; NULL parts are skipped.
    import hashlib
    df = feed(spark, [feed_row(scheduledTime="2025-03-03T23:50:00.120Z", stationShortCode=None)])
    expected = hashlib.sha256("42||DEPARTURE||2025-03-03 23:50:00.12".encode()).hexdigest()
    assert to_silver(df).first().event_nk == expected


def test_hour_fallback(spark):
    df = feed(spark, [feed_row(scheduledTime="2025-03-03T23:50:00.000Z"),
                      feed_row(stationShortCode="B", scheduledTime="2025-03-03T23:50:00.000Z",
                               actualTime="2025-03-04T00:05:00.000Z")])
    got = {r.station_short_code: r.actual_hour for r in to_silver(df).collect()}
    assert got == {"AAA": 23, "B": 0}


def test_time_zone_independent(spark):
    df = feed(spark, [feed_row(scheduledTime="2025-03-03T23:50:00.000Z")])
    utc = to_silver(df).first()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        hel = to_silver(df).first()
        assert hel.event_nk == utc.event_nk and hel.actual_hour == 23
        assert hel.scheduled_time == utc.scheduled_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stop_flag_switch(spark):
    df = feed(spark, [feed_row(trainStopping=True, commercialStop=False),
                      feed_row(stationShortCode="B", trainStopping=None, commercialStop=True)])
    default = {r.station_short_code: r.commercial_stop for r in to_silver(df).collect()}
    switched = {r.station_short_code: r.commercial_stop
                for r in to_silver(df, stop_flag_source="commercial_stop").collect()}
    assert default == {"AAA": True, "B": False}
    assert switched == {"AAA": False, "B": True}


# ---------------------------------------------------------------- documents

def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.TRAIN_DOC_SCHEMA)


def stop(station, cancelled=False):
    return (station, "ARRIVAL", True, True, "2025-03-03T10:00:00.000Z", None, 1, cancelled)


def test_flatten_name_clash_and_childless(spark):
    d = docs(spark, [
        (1, "2025-03-03", 10, "op", "T", "C", "", True, [stop("AAA", False)]),
        (2, "2025-03-03", 10, "op", "T", "C", "", False, []),
        (3, "2025-03-03", 10, "op", "T", "C", "", False, None),
    ])
    inner = flatten_records(d).collect()
    assert len(inner) == 1 and inner[0].cancelled is False
    outer = flatten_records_outer(d).collect()
    assert sorted(r.trainNumber for r in outer) == [1, 2, 3]
    childless = [r for r in outer if r.trainNumber == 2][0]
    assert childless.stationShortCode is None and childless.cancelled is None
    assert flatten_records(d).columns == schemas.FEED_COLUMNS


def test_week_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    got = [(r.y, r.w) for r in df.select(iso_week_year("d").alias("y"),
                                         iso_week("d").alias("w")).collect()]
    assert got == [(2024, 1), (2025, 1)]


def test_previous_week(spark):
    rows = [feed_row(departureDate=d) for d in
            ["2025-05-25", "2025-05-26", "2025-06-01", "2025-06-02"]]
    kept = previous_week_filter(feed(spark, rows), "2025-06-04").collect()
    assert sorted(r.departureDate for r in kept) == ["2025-05-26", "2025-06-01"]


# ---------------------------------------------------------------- incremental guards

def test_watermark(spark):
    rows = [feed_row(departureDate=d) for d in ["2025-03-02", "2025-03-03", "2025-03-04"]]
    log = spark.createDataFrame([(dt.datetime(2025, 3, 4), dt.date(2025, 3, 3), 5),
                                 (dt.datetime(2025, 3, 5), None, 0)], schemas.SILVER_LOG_SCHEMA)
    kept = watermark_filter(feed(spark, rows), log).collect()
    assert [r.departureDate for r in kept] == ["2025-03-04"]
    empty = spark.createDataFrame([], schemas.SILVER_LOG_SCHEMA)
    assert watermark_filter(feed(spark, rows), empty).count() == 3


def test_skip_loaded_files(spark):
    files = spark.createDataFrame([("A",), ("B",), ("C",)], "file_path string")
    log = spark.createDataFrame([("A", dt.datetime(2025, 1, 1), 3), ("A", dt.datetime(2025, 1, 2), 3),
                                 ("Z", dt.datetime(2025, 1, 1), 1)], schemas.BRONZE_LOG_SCHEMA)
    assert sorted(r.file_path for r in skip_loaded_files(files, log).collect()) == ["B", "C"]


def test_column_report():
    feed_cols = list(schemas.FEED_COLUMNS)
    assert all(s == "ok" for _, s in column_report(list(reversed(feed_cols))))
    report = dict(column_report(feed_cols[1:] + ["extra"]))
    assert report["departureDate"] == "missing" and report["extra"] == "extra"


def test_require_columns_names_them(spark):
    df = feed(spark, [feed_row()]).drop("cancelled").withColumn("bogus", F.lit(1))
    with pytest.raises(ColumnMismatchError, match="cancelled.*bogus"):
        require_columns(df)


# ---------------------------------------------------------------- loads

def landed(spark, rows):
    return feed(spark, rows, schemas.LANDED_SCHEMA)


def test_bronze_loads_every_new_file_and_rerun_adds_nothing(spark):
    st = store(spark)
    t0 = dt.datetime(2025, 1, 1)
    rows = [feed_row(source_file="A", file_modified_at=t0),
            feed_row(source_file="B", file_modified_at=t0 + dt.timedelta(days=1)),
            feed_row(source_file="B", file_modified_at=t0 + dt.timedelta(days=1)),
            feed_row(source_file="C", file_modified_at=t0 + dt.timedelta(days=2))]
    log = spark.createDataFrame([("A", t0, 1)], schemas.BRONZE_LOG_SCHEMA)
    st.replace_partitions("bronze_log", log.withColumn("load_id", F.lit("history")), ["load_id"])
    out = load_bronze(st, landed(spark, rows))
    assert out.count() == 3
    logged = {r.file_path: r.new_rows for r in st.read("bronze_log").collect()}
    assert logged == {"A": 1, "B": 2, "C": 1}
    assert load_bronze(st, landed(spark, rows)).count() == 0
    assert st.read("bronze_log").count() == 3


def test_bronze_latest_only(spark):
    st = store(spark)
    t0 = dt.datetime(2025, 1, 1)
    rows = [feed_row(source_file=f, file_modified_at=t0 + dt.timedelta(days=i))
            for i, f in enumerate(["A", "B", "C"])]
    load_bronze(st, landed(spark, rows), latest_only=True)
    assert [r.file_path for r in st.read("bronze_log").collect()] == ["C"]


def test_bronze_retry_leaves_one_copy(spark):
    import glob
    import shutil
    st = store(spark)
    rows = [feed_row(source_file="A", file_modified_at=dt.datetime(2025, 1, 1)),
            feed_row(source_file="A", file_modified_at=dt.datetime(2025, 1, 1))]
    load_bronze(st, landed(spark, rows))
    # Simulate a crash after the data write: the file's log partition is gone.
    for part in glob.glob(f"{st.root}/bronze_log/load_id=*"):
        shutil.rmtree(part)
    load_bronze(st, landed(spark, rows))
    assert st.read("raw").count() == 2
    assert [(r.file_path, r.new_rows) for r in st.read("bronze_log").collect()] == [("A", 2)]


def test_bronze_empty_file_raises(spark):
    st = store(spark)
    rows = [feed_row(source_file="A", file_modified_at=dt.datetime(2025, 1, 1))]
    listing = spark.createDataFrame([("A",), ("EMPTY",)], "file_path string")
    with pytest.raises(EmptyBatchError, match="EMPTY"):
        load_bronze(st, landed(spark, rows), listing=listing)
    assert not st.exists("bronze_log")


def test_silver_empty_batch_raises_and_logs_nothing(spark):
    st = store(spark)
    log = spark.createDataFrame([(dt.datetime(2025, 3, 4), dt.date(2025, 3, 9), 5)],
                                schemas.SILVER_LOG_SCHEMA)
    st.replace_partitions("silver_log", log.withColumn("load_id", F.lit("history")), ["load_id"])
    with pytest.raises(EmptyBatchError):
        load_silver(st, landed(spark, [feed_row(source_file="A",
                                                file_modified_at=dt.datetime(2025, 1, 1))]))
    assert st.read("silver_log").count() == 1


def test_silver_load_logs_written_rows(spark):
    st = store(spark)
    rows = [feed_row(departureDate=d, source_file="A", file_modified_at=dt.datetime(2025, 1, 1))
            for d in ["2025-03-02", "2025-03-04", "2025-03-04"]]
    load_silver(st, landed(spark, rows))
    log = st.read("silver_log").first()
    assert log.new_rows == 3 and log.latest_data_date == dt.date(2025, 3, 4)
    assert st.read("silver").count() == 3


# ---------------------------------------------------------------- surrogate keys and dims

def typed(spark, rows):
    return to_silver(feed(spark, rows))


def test_stable_station_ids(spark):
    lookup = spark.createDataFrame([("Bee", "BBB"), ("Cee", "CCC"), ("Aaa", "AAA"),
                                    ("Aa2", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    first = build_dim_stations(typed(spark, [feed_row(stationShortCode="BBB"),
                                             feed_row(stationShortCode="CCC")]), lookup)
    ids = {r.station_short_code: r.station_id for r in first.collect()}
    assert ids == {"BBB": 1, "CCC": 2}
    new = extend_dim_stations(first, typed(spark, [feed_row(stationShortCode="AAA"),
                                                   feed_row(stationShortCode="BBB")]), lookup)
    got = [(r.station_short_code, r.station_id, r.station_name) for r in new.collect()]
    assert got == [("AAA", 3, "Aa2")]


def test_tied_train_numbers_and_null_members(spark):
    silver = typed(spark, [feed_row(trainType="T1"), feed_row(trainType="T0"),
                           feed_row(trainType="T0", commuterLineID=None)])
    dim = {(r.train_type, r.commuter_line_id): r.train_id
           for r in build_dim_trains(silver).collect()}
    assert dim == {("T0", None): 1, ("T0", "A"): 2, ("T1", "A"): 3}


def test_null_key_kept_by_null_safe_join(spark):
    silver = typed(spark, [feed_row(commuterLineID=None)])
    lookup = spark.createDataFrame([("Aaa", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    cal = build_dim_date(spark, "2025-03-01", "2025-03-10")
    args = (build_dim_stations(silver, lookup), build_dim_operators(silver),
            build_dim_trains(silver), cal)
    assert resolve_fact(one_row_per_event(silver), *args).count() == 1
    assert resolve_fact(one_row_per_event(silver), *args, null_safe=False).count() == 0


def test_short_calendar_drops_event(spark):
    silver = typed(spark, [feed_row(departureDate="2024-12-31")])
    lookup = spark.createDataFrame([("Aaa", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    cal = build_dim_date(spark, "2025-01-01", "2025-01-10")
    args = (build_dim_stations(silver, lookup), build_dim_operators(silver),
            build_dim_trains(silver), cal)
    assert resolve_fact(one_row_per_event(silver), *args).count() == 0


def test_calendar_rows(spark):
    cal = {r.date: r for r in build_dim_date(spark, "2025-01-01", "2025-12-31").collect()}
    for d, expected in [(dt.date(2025, 1, 4), (4, 7, True, 1)), (dt.date(2025, 1, 5), (5, 1, True, 1)),
                        (dt.date(2025, 12, 29), (363, 2, False, 1))]:
        r = cal[d]
        assert (r.date_id, r.weekday, r.is_weekend, r.week_number) == expected
    assert cal[dt.date(2025, 1, 4)].weekday_name == "Saturday"


def test_calendar_gap_extension_is_idempotent(spark):
    st = store(spark)
    st.overwrite("dim_date", build_dim_date(spark, "2025-01-01", "2025-01-05"))
    seed_parameters(st, spark.createDataFrame([("dim_date_is_first_run", 0)],
                                              schemas.PARAMETERS_SCHEMA))
    cal = calendar_job(st, "2025-01-08")
    assert sorted(r.date_id for r in cal.collect()) == list(range(1, 9))
    again = calendar_job(st, "2025-01-08")
    assert again.count() == 8


def test_calendar_adds_earlier_needed_days(spark):
    cal = build_dim_date(spark, "2025-01-01", "2025-01-05")
    needed = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 7),)], "date date")
    new = {r.date: r.date_id for r in extend_dim_date(cal, needed=needed).collect()}
    assert new == {dt.date(2024, 12, 30): 6, dt.date(2025, 1, 6): 7, dt.date(2025, 1, 7): 8}


def test_distributed_numbering_matches_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1000).alias("a"),
        F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 17).alias("b")).distinct()
    got = assign_surrogate_keys(df, key_order(["a", "b"]), "k", start=10)
    expected = df.select("a", "b", (F.row_number().over(
        Window.orderBy(*key_order(["a", "b"]))) + 10).alias("k"))
    as_set = lambda df: {(r.a, r.b, r.k) for r in df.collect()}
    assert as_set(got) == as_set(expected)


# ---------------------------------------------------------------- upserts and flags

def test_upsert_replaces_and_inserts(spark):
    st = store(spark)
    schema = "k string, v int, p string"
    merge_upsert(st, "t", spark.createDataFrame([("a", 1, "x"), ("b", 2, "x")], schema), ["k"], ["p"])
    merge_upsert(st, "t", spark.createDataFrame([("b", 9, "x"), ("c", 3, "x")], schema), ["k"], ["p"])
    assert sorted((r.k, r.v) for r in st.read("t").collect()) == [("a", 1), ("b", 9), ("c", 3)]


def test_upsert_rejects_conflicting_source_rows(spark):
    st = store(spark)
    schema = "k string, v int, p string"
    src = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 1, "x")], schema)
    with pytest.raises(DuplicateSourceKeyError):
        merge_upsert(st, "t", src, ["k"], ["p"])


def test_upsert_touches_only_affected_partitions(spark):
    st = store(spark)
    schema = "k string, v int, p string"
    merge_upsert(st, "t", spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], schema), ["k"], ["p"])
    import glob
    y_files = sorted(glob.glob(f"{st.root}/t/p=y/*.parquet"))
    x_files = sorted(glob.glob(f"{st.root}/t/p=x/*.parquet"))
    merge_upsert(st, "t", spark.createDataFrame([("a", 5, "x")], schema), ["k"], ["p"])
    assert sorted(glob.glob(f"{st.root}/t/p=y/*.parquet")) == y_files
    assert sorted(glob.glob(f"{st.root}/t/p=x/*.parquet")) != x_files


def test_update_where_is_idempotent(spark):
    st = store(spark)
    seed_parameters(st, spark.createDataFrame([("is_first_run", 1), ("dim_date_is_first_run", 1)],
                                              schemas.PARAMETERS_SCHEMA))
    for _ in range(2):
        update_where(st, "params", F.col("param_name") == "is_first_run",
                     {"param_value": F.lit(0)})
    assert dict(st.read("params").collect()) == {"is_first_run": 0, "dim_date_is_first_run": 1}


def test_star_refresh_second_run_changes_nothing(spark):
    st = store(spark)
    lookup = spark.createDataFrame([("Aaa", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    silver = typed(spark, [feed_row(), feed_row(stationShortCode="BBB", type="ARRIVAL"),
                           feed_row(departureDate="2025-03-05")])
    first = sorted(star_refresh_job(st, silver, lookup).collect())
    second = sorted(star_refresh_job(st, silver, lookup).collect())
    assert first == second and len(first) == 2  # two distinct event keys


def test_first_run_without_parameter_table(spark):
    st = store(spark)
    lookup = spark.createDataFrame([("Aaa", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    fact = star_refresh_job(st, typed(spark, [feed_row()]), lookup)
    assert fact.count() == 1


def test_fact_keeps_one_row_per_key(spark):
    silver = typed(spark, [feed_row(actualTime="2025-03-03T10:01:00.000Z"),
                           feed_row(actualTime="2025-03-03T10:03:00.000Z"),
                           feed_row(actualTime=None)])
    rows = one_row_per_event(silver).collect()
    assert len(rows) == 1 and rows[0].actual_time == dt.datetime(2025, 3, 3, 10, 3)


def test_weekly_extract_reports_missing_days(spark, tmp_path):
    from railstar.plans.documents import weekly_extract
    d = docs(spark, [(1, day, 10, "op", "T", "C", "", False, [stop("AAA")])
                     for day in ["2025-05-26", "2025-05-27", "2025-05-29", "2025-05-30",
                                 "2025-05-31", "2025-06-01"]])
    rows, _ = weekly_extract(d, "2025-06-04", str(tmp_path / "rows"), str(tmp_path / "gaps"))
    assert rows.count() == 6
    gaps = spark.read.parquet(str(tmp_path / "gaps")).collect()
    assert [(g.date, g.week_year, g.week) for g in gaps] == [(dt.date(2025, 5, 28), 2025, 22)]


def test_event_hour_in_a_local_zone(spark):
    from railstar.functions import event_hour, parse_timestamp
    df = feed(spark, [feed_row(scheduledTime="2025-03-03T23:50:00.000Z"),
                      feed_row(scheduledTime="2025-07-03T23:50:00.000Z")])
    hours = [r.h for r in df.select(event_hour(parse_timestamp("actualTime"),
                                               parse_timestamp("scheduledTime"),
                                               "Europe/Helsinki").alias("h")).collect()]
    assert hours == [1, 2]  # UTC+2 in winter, UTC+3 in summer


def test_bronze_latest_only_with_listing(spark):
    st = store(spark)
    t0 = dt.datetime(2025, 1, 1)
    rows = [feed_row(source_file=f, file_modified_at=t0 + dt.timedelta(days=i))
            for i, f in enumerate(["A", "B", "C"])]
    listing = spark.createDataFrame([("A",), ("B",), ("C",)], "file_path string")
    load_bronze(st, landed(spark, rows), latest_only=True, listing=listing)
    assert [r.file_path for r in st.read("bronze_log").collect()] == ["C"]


def test_corrections_that_the_fact_lacks(spark):
    from railstar.plans.reports import correction_drift
    t0 = dt.datetime(2025, 1, 1)

    def row(train, file, day, **values):
        return feed_row(trainNumber=train, source_file=file,
                        file_modified_at=t0 + dt.timedelta(days=day), **values)

    rows = [row(1, "A", 0, differenceInMinutes=2.0), row(1, "B", 1, differenceInMinutes=5.0),
            row(1, "C", 2, differenceInMinutes=6.0),  # corrected twice, counted once
            row(2, "B", 1, differenceInMinutes=3.0), row(2, "C", 2, differenceInMinutes=3.0),
            row(3, "C", 2, differenceInMinutes=None), row(3, "B", 1, differenceInMinutes=1.0)]
    got = correction_drift(landed(spark, rows)).collect()
    assert [(r.fact_rows, r.corrected_rows) for r in got] == [(3, 2)]
