"""Weekly runs done at once, recovery of dropped rows, and connections between trains."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from test_edge_cases import feed, feed_row
from railstar import schemas
from railstar.operators.quality import EmptyBatchError
from railstar.operators.star import described_fact
from railstar.plans.raw_layer import load_bronze
from railstar.plans.reports import connection_counts
from railstar.plans.star import build_star, increment_star, read_dims, read_fact
from railstar.plans.typed_layer import load_silver
from railstar.plans.weekly_runs import catch_up, recover_dropped
from railstar.session import new_work_dir
from railstar.sources.tables import landed_events, station_points
from railstar.store import Store


def test_waiting_weeks_at_once_equal_one_run_after_the_other(spark, small_dir):
    landed = landed_events(spark, small_dir).withColumn(
        "week", F.date_trunc("week", "file_modified_at"))
    lookup = station_points(spark, small_dir)
    weeks = [r.week for r in landed.select("week").distinct().orderBy("week").limit(4).collect()]
    single = Store(spark, new_work_dir(spark, "single-runs"))
    for week in weeks:
        load_bronze(single, landed.where(F.col("week") == week))
        try:
            typed = load_silver(single, single.read("raw", schemas.FEED_SCHEMA))
        except EmptyBatchError:
            continue
        run = increment_star if single.exists("fact_trains") else build_star
        run(single, single.stage(typed, "batch"), lookup)
    expected = rows_of_spark(described_fact(read_fact(single), read_dims(single)))

    store = Store(spark, new_work_dir(spark, "at-once"))
    waiting = landed.where(F.col("week") <= weeks[-1])
    catch_up(store, waiting, lookup)
    assert_same_rows(rows_of_spark(described_fact(read_fact(store), read_dims(store))), expected)
    assert catch_up(store, waiting, lookup).count() == len(expected)

    added = recover_dropped(store, lookup).count()
    assert store.read("silver").count() == store.read("raw").count() == waiting.count()
    keys = [r.event_nk for r in read_fact(store).select("event_nk").collect()]
    assert len(keys) == len(set(keys)) == len(expected) + added
    assert {r.event_nk for r in store.read("silver").select("event_nk").collect()} == set(keys)
    assert recover_dropped(store, lookup).count() == 0


def test_connections_agree_with_all_pairs(spark):
    # Invented trains that meet at two stations, some cancelled and some unreported.
    rng = random.Random(4)
    noon = dt.datetime(2025, 3, 1, 12)
    text = lambda t: t and t.strftime("%Y-%m-%dT%H:%M:%S.000Z")
    rows = []
    for train in range(60):
        for station in ("AAA", "BBB"):
            at = noon + dt.timedelta(minutes=rng.randrange(0, 240, 5))
            for kind, planned in (("ARRIVAL", at), ("DEPARTURE", at + dt.timedelta(minutes=5))):
                actual = planned + dt.timedelta(minutes=rng.randrange(0, 40, 5))
                rows.append(("2025-03-01", train, station, kind, planned,
                             None if rng.random() < 0.2 else actual, rng.random() < 0.1))
    expected = Counter()
    for _, train, station, kind, planned, actual, cancelled in rows:
        for _, other, there, then, leaves, left, stopped in rows:
            wait = (leaves - planned).total_seconds() / 60
            if (kind, then, station) == ("ARRIVAL", "DEPARTURE", there) and train != other and (
                    5 <= wait <= 60):
                unreported = actual is None or left is None
                missed = cancelled or stopped or (not unreported and left < actual)
                expected[station, "missed" if missed else "unknown" if unreported else "kept"] += 1
    events = spark.createDataFrame(
        [(d, t, s, k, text(p), text(a), c, True) for d, t, s, k, p, a, c in rows],
        "departureDate string, trainNumber long, stationShortCode string, type string, "
        "scheduledTime string, actualTime string, cancelled boolean, commercialStop boolean")
    found = connection_counts(events).collect()
    assert {(r.station_short_code, k): r[k] for r in found for k in ("kept", "missed", "unknown")
            } == dict(expected)
    assert all(r.connections == r.kept + r.missed + r.unknown for r in found)


def test_a_second_file_in_a_week_is_typed_too(spark):
    # Made-up files of one week: one lands on Tuesday, one on Thursday, with a run after each.
    st = Store(spark, new_work_dir(spark, "two-files"))
    lookup = spark.createDataFrame([("Alpha", "AAA")], schemas.STATION_LOOKUP_SCHEMA)
    rows = [feed_row(source_file=f"f{file}", file_modified_at=dt.datetime(2025, 3, 11 + 2 * file),
                     departureDate=f"2025-03-0{day}", trainNumber=10 * file + day,
                     scheduledTime=f"2025-03-0{day}T10:00:00.000Z")
            for file in (0, 1) for day in range(3, 10)]
    for upto in (1, 2, 2):
        landed = feed(spark, rows[:7 * upto], schemas.LANDED_SCHEMA)
        assert catch_up(st, landed, lookup).count() == 7 * upto
        assert st.read("silver").count() == 7 * upto
