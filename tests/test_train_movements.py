"""Jobs that follow trains, against plain Python versions on small timetables.

All timetables, files and delays are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from compare import rows_of_spark
from data_tables import data_dir
from test_edge_cases import feed, feed_row, store

from railstar import schemas
from railstar.operators.enrich import to_silver
from railstar.operators.star import one_row_per_event
from railstar.plans import clustering, daily_summary, traffic, trains
from railstar.plans.reports import EVENT_KEY, current_events, upsert_landed_files
from railstar.sources.tables import landed_events
from railstar.streaming import runs

START = dt.datetime(2025, 3, 3, 5)


def text(moment: dt.datetime | None) -> str | None:
    return moment and moment.isoformat() + ".000Z"


def landed_row(file: int = 0, **values):
    return feed_row(source_file=f"f{file}", file_modified_at=dt.datetime(2025, 3, 4) +
                    dt.timedelta(days=4 * file), **values)


def landed(spark, rows):
    return feed(spark, rows, schemas.LANDED_SCHEMA)


def timetable(seed: int, n_runs: int = 40, n_files: int = 5) -> list[dict]:
    """Runs over eight stations, with late, missing and corrected reports and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for train in range(n_runs):
        at = START + dt.timedelta(minutes=rng.randrange(0, 600, 5))
        day, delay = at.date().isoformat(), rng.choice([0, 2, 30])
        stops = rng.sample("ABCDEFGH", 4)
        for i, station in enumerate(stops):
            for kind in ("ARRIVAL", "DEPARTURE")[i == 0:2 - (i == 3)]:
                at += dt.timedelta(minutes=rng.choice([0, 5, 10]))
                for file in sorted(rng.sample(range(n_files), min(n_files, rng.choice([1, 1, 2])))):
                    actual = None if rng.random() < 0.2 else at + dt.timedelta(
                        minutes=delay + rng.choice([0, 5]))
                    row = landed_row(
                        file, departureDate=day, trainNumber=train % 30, stationShortCode=station,
                        type=kind, scheduledTime=text(at), actualTime=text(actual),
                        differenceInMinutes=actual and (actual - at).total_seconds() / 60,
                        cancelled=rng.random() < 0.1)
                    rows += [row] * rng.choice([1, 1, 2])
    return rows


def version(row: dict) -> tuple:
    """How a file's rows for one event compare."""
    others = [c for c in schemas.FEED_COLUMNS if c not in ("actualTime", "differenceInMinutes")]
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0)
                 for c in ["actualTime", "differenceInMinutes", *others])


def key(row: dict) -> tuple:
    return tuple(row[c] for c in EVENT_KEY)


def moment(value: str | None) -> dt.datetime | None:
    return value and dt.datetime.fromisoformat(value).replace(tzinfo=None)


def run_of(row: dict) -> tuple:
    return row["departureDate"], row["trainNumber"]


# ---------------------------------------------------------------- ties and conflicts

def test_conflicting_rows_of_a_file_are_stored(spark):
    early, late = "2025-03-03T10:01:00.000Z", "2025-03-03T10:03:00.000Z"
    rows = [landed_row(actualTime=early, trainCategory="Z"), landed_row(actualTime=late),
            landed_row(actualTime=late), landed_row(stationShortCode="BBB")]
    st = store(spark)
    for _ in range(2):
        upsert_landed_files(st, "events", landed(spark, rows))
        kept = {r.stationShortCode: r.actualTime for r in st.read("events").collect()}
        assert kept == {"AAA": late, "BBB": None}
        assert [(r.source_file, r.actualTime, r.trainCategory) for r in
                st.read("events_conflicts").collect()] == [("f0", early, "Z")]


def test_fact_ties_go_to_the_later_departure_date(spark):
    rows = [feed_row(departureDate="2025-03-02", cancelled=True), feed_row()]
    assert one_row_per_event(to_silver(feed(spark, rows))).first().departure_date == dt.date(2025, 3, 3)


# ---------------------------------------------------------------- withdrawn files, corrections


def test_summary_is_right_after_every_file(spark):
    rows = timetable(2, n_files=4)
    one_by_one, at_once = store(spark), store(spark)
    daily_summary.update_daily_summary(at_once, landed(spark, rows))
    for file in range(4):
        name = f"f{file}"
        part = landed(spark, [r for r in rows if r["source_file"] == name])
        daily_summary.update_daily_summary(one_by_one, part)
        now = sorted(rows_of_spark(daily_summary.read_daily_summary(one_by_one)))
        anew = store(spark)
        so_far = [r for r in rows if r["source_file"] <= name]
        daily_summary.update_daily_summary(anew, landed(spark, so_far))
        assert now == sorted(rows_of_spark(daily_summary.read_daily_summary(anew)))
        assert now == sorted(rows_of_spark(daily_summary.read_daily_summary(
            at_once, so_far[0]["file_modified_at"] if file == 0 else dt.datetime(2025, 3, 4)
            + dt.timedelta(days=4 * file))))
        assert sum(r[4] for r in now) == len({key(r)[1:] for r in so_far})
    daily_summary.update_daily_summary(one_by_one, part)
    assert now == sorted(rows_of_spark(daily_summary.read_daily_summary(one_by_one)))


def test_summary_stores_versions_without_copying_them_again(spark):
    st = store(spark)
    for file in range(2):
        daily_summary.update_daily_summary(st, landed(spark, [landed_row(file)]))
    staged = {name.rsplit("-", 1)[0] for name in os.listdir(f"{st.root}/_staging")}
    assert staged == {"versions", "steps", "changes", "sums"}
    assert st.read("summary_versions").select("source_file").collect() == [("f1",)]


def test_an_emptied_month_leaves_the_summary(spark):
    # The correction moves the only event of February to a departure in March.
    late = landed_row(0, departureDate="2025-02-28", scheduledTime="2025-03-01T00:10:00.000Z")
    st = store(spark)
    daily_summary.update_daily_summary(st, landed(spark, [late]))
    daily_summary.update_daily_summary(st, landed(spark, [
        landed_row(1, departureDate="2025-03-01", scheduledTime="2025-03-01T00:10:00.000Z")]))
    assert [r.date for r in daily_summary.read_daily_summary(st).collect()] == [dt.date(2025, 3, 1)]


# ---------------------------------------------------------------- trains ahead, journeys

@pytest.mark.parametrize("span_minutes", [7, 60, 100_000])
def test_train_ahead_equals_search(spark, span_minutes):
    rng = random.Random(3)
    rows = [(dt.date(2025, 3, 3), rng.randrange(6), rng.choice("XXXY"), START + dt.timedelta(minutes=i),
             START + dt.timedelta(minutes=rng.randrange(0, 200, 4)), rng.choice([None, 1.0, 5.0]))
            for i in range(150)]
    departures = spark.createDataFrame(rows, (
        "departure_date date, train_number long, station_short_code string, "
        "scheduled_time timestamp, actual_time timestamp, delay double"))
    got = {r.scheduled_time: r.ahead and tuple(r.ahead)
           for r in traffic.trains_ahead(departures, span_minutes).collect()}
    for day, train, station, planned, actual, _ in rows:
        earlier = [(o[4], o[3], o[1], o[0], o[5]) for o in rows
                   if o[2] == station and o[4] < actual and o[1] != train]
        assert got[planned] == (max(earlier, key=lambda o: o[:4]) if earlier else None)


def test_earliest_arrivals_equal_search(spark):
    rows = [r for r in timetable(4, n_files=1) if not r["cancelled"]]
    stops = traffic.current_events(landed(spark, rows)).selectExpr(
        "struct(departureDate, trainNumber) AS run", "stationShortCode AS station",
        "CAST(scheduledTime AS timestamp) AS time", "type = 'DEPARTURE' AS boards")
    got = {r.station: r.arrival for r in traffic.reachable_stations(
        stops, traffic.F.lit("A"), traffic.F.lit(START)).collect()}
    best = {"A": START}
    for _ in range(len(rows)):
        for board in rows:
            since = moment(board["scheduledTime"])
            if board["type"] == "DEPARTURE" and best.get(board["stationShortCode"], dt.datetime.max) <= since:
                for r in rows:
                    at = moment(r["scheduledTime"])
                    if r["type"] == "ARRIVAL" and run_of(r) == run_of(board) and at > since:
                        best[r["stationShortCode"]] = min(at, best.get(r["stationShortCode"], at))
        if _ and best == before:
            break
        before = dict(best)
    assert got == best and len(best) > 3


# ---------------------------------------------------------------- streams

def _land(spark, rows, folder, name):
    landed(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part={name}"))


def _streamed(spark, tmp_path, rows, stream):
    """The result of a stream stopped after the first two files and started again."""
    st, landing = store(spark), str(tmp_path / "landing")
    for name, part in (("a", [r for r in rows if r["source_file"] < "f2"]),
                       ("b", [r for r in rows if r["source_file"] >= "f2"])):
        _land(spark, part, landing, name)
        found = stream(spark, landing, st, str(tmp_path / "checkpoint"), recorded=True)
    return st, sorted(rows_of_spark(found))


def test_segment_times_leave_late_rows_out(spark, tmp_path):
    rows = timetable(5)
    st, got = _streamed(spark, tmp_path, rows, runs.stream_segment_times)
    opened = {}
    for r in rows:
        opened[run_of(r)] = min(r["file_modified_at"], opened.get(run_of(r), r["file_modified_at"]))
    late = [r for r in rows if r["file_modified_at"] > opened[run_of(r)] + dt.timedelta(days=10)]
    current = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], version(r))):
        if r not in late:
            current[key(r)] = r
    by_run = {}
    for r in current.values():
        by_run.setdefault(run_of(r), []).append(r)
    want = []
    for events in by_run.values():
        events.sort(key=lambda r: (r["scheduledTime"], r["type"], r["stationShortCode"]))
        for i, a in enumerate(events):
            b = next((e for e in events[i + 1:] if e["type"] == "ARRIVAL"), None)
            if a["type"] == "DEPARTURE" and b:
                minutes = [x and y and (x - y).total_seconds() / 60 for x, y in (
                    (moment(b[c]), moment(a[c])) for c in ("scheduledTime", "actualTime"))]
                want.append((a["departureDate"], a["trainNumber"], a["stationShortCode"],
                             a["scheduledTime"][:19], b["stationShortCode"], *minutes))
    assert late and sorted(want, key=str) == sorted(got, key=str)
    assert st.read("late_rows").count() == len(late)
    assert {(r.source_file, r.late_rows) for r in st.read("late_counts").collect()} == {
        (f, sum(r["source_file"] == f for r in late)) for f in {r["source_file"] for r in late}}


def test_overdue_alerts_equal_search(spark, tmp_path):
    rows = timetable(6)
    _, got = _streamed(spark, tmp_path, rows, runs.stream_overdue_trains)
    first = {}
    for r in sorted(rows, key=version, reverse=True):
        if key(r) not in first or r["source_file"] < first[key(r)]["source_file"]:
            first[key(r)] = r
    want = []
    for r in first.values():
        deadline = moment(r["scheduledTime"]) + dt.timedelta(minutes=15)
        run = [e for e in first.values() if run_of(e) == run_of(r)
               and e["actualTime"] and moment(e["actualTime"]) <= deadline]
        signs = [e for e in run if e is r or e["scheduledTime"] > r["scheduledTime"]]
        if not r["cancelled"] and not signs:
            last = max(run, key=lambda e: (e["actualTime"], e["scheduledTime"], e["stationShortCode"]),
                       default={"stationShortCode": None})
            want.append((r["departureDate"], r["trainNumber"], r["stationShortCode"], r["type"],
                         r["scheduledTime"][:19], deadline.isoformat(), last["stationShortCode"]))
    assert want and sorted(want, key=str) == sorted(got, key=str)


# ---------------------------------------------------------------- train history, sketches, storage

def test_each_event_has_one_attribute_period(spark):
    events = landed_events(spark, data_dir("odd"))
    periods = trains.attribute_periods(events).cache()
    assert trains.with_attributes_of_day(events, periods).count() == events.count()
    assert periods.agg({"events": "sum"}).first()[0] == events.count()


@pytest.mark.parametrize("first,last", [("2024-01-01", "2025-12-31"), ("2025-03-03", "2025-03-03"),
                                        ("2024-05-20", "2024-07-02"), ("2025-03-04", "2025-03-03")])
def test_stored_sketches_answer_any_period(spark, small_dir, duck_small, first, last):
    st = store(spark)
    trains.store_train_sketches(st, landed_events(spark, small_dir))
    got = dict(tuple(r) for r in trains.distinct_trains(st, first, last).collect())
    want = dict(duck_small.sql(f"""
        SELECT stationShortCode, count(DISTINCT trainNumber) FROM timetable_events
        WHERE departureDate BETWEEN '{first}' AND '{last}' GROUP BY 1""").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[s] - n) <= max(1, 0.05 * n) for s, n in want.items())


def test_clustered_storage_keeps_rows_and_skips_files(spark, tmp_path):
    events = landed_events(spark, data_dir("odd"))
    path = str(tmp_path / "clustered")
    clustering.write_clustered(events, path)
    stored = spark.read.schema(schemas.LANDED_SCHEMA).parquet(path)
    assert stored.exceptAll(events).isEmpty() and events.exceptAll(stored).isEmpty()
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 64
    n = events.count()
    found = clustering.rows_to_read(stored).toPandas().groupby("column_name")
    assert (found["rows_read"].mean() < n / 3).all() and (found["matching_rows"].sum() == n).all()


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(256).selectExpr("CAST(id % 16 AS int) AS x", "CAST(id / 16 AS int) AS y")
    walk = cells.select("x", "y", clustering.hilbert_index(
        traffic.F.col("x"), traffic.F.col("y"), 4).alias("i")).orderBy("i").collect()
    assert [r.i for r in walk] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(walk, walk[1:]))


def test_current_event_of_tied_files(spark):
    rows = [landed_row(0, trainCategory="A", actualTime="2025-03-03T10:05:00.000Z"),
            landed_row(0, trainCategory="B", actualTime="2025-03-03T10:01:00.000Z")]
    assert current_events(landed(spark, rows)).first().trainCategory == "A"
