"""Queries without expected-result SQL, checked against brute force, exact values
or held-out accuracy."""

from __future__ import annotations

import collections

import pytest

from data_tables import data_dir, duck_views
from railstar.plans import learning, reports

SCALES = ["sf0.001", "odd"]


def brute_force_graph(folder):
    """Edges and per-station row counts computed with DuckDB and plain Python."""
    con = duck_views(folder)
    ordered = con.sql("""
        SELECT DISTINCT departureDate, trainNumber, CAST(scheduledTime AS TIMESTAMPTZ) AS t,
               CASE WHEN "type" = 'ARRIVAL' THEN 0 ELSE 1 END AS r, stationShortCode AS c
        FROM timetable_events ORDER BY departureDate, trainNumber, t, r, c""").fetchall()
    edges = set()
    prev = None
    for dep, num, _, _, code in ordered:
        if prev is not None and prev[0] == (dep, num) and prev[1] != code:
            edges.add(tuple(sorted((prev[1], code))))
        prev = ((dep, num), code)
    counts = dict(con.sql("SELECT stationShortCode, count(*) FROM timetable_events GROUP BY 1")
                  .fetchall())
    return edges, counts


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    folder = data_dir(scale)
    edges, counts = brute_force_graph(folder)
    parent = {v: v for v in counts}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in counts:
        members[find(v)].append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.station_short_code: (r.component, r.size)
           for r in reports.station_network_components(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_hops_match_breadth_first_search(spark, scale):
    folder = data_dir(scale)
    edges, counts = brute_force_graph(folder)
    hub = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.station_short_code: r.hops for r in reports.hops_from_hub(spark, folder).collect()}
    assert got == dist


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_trains_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = dict(((c, m), n) for c, m, n in duck_views(folder).sql("""
        SELECT stationShortCode, CAST(date_trunc('month', CAST(departureDate AS DATE)) AS DATE),
               count(DISTINCT trainNumber) FROM timetable_events GROUP BY 1, 2""").fetchall())
    got = {(r.station_short_code, r.month): r.trains
           for r in reports.approx_distinct_trains(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, n, got[key])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_delay_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    con = duck_views(folder)
    values = collections.defaultdict(list)
    for code, v in con.sql("SELECT stationShortCode, differenceInMinutes FROM timetable_events "
                           "WHERE differenceInMinutes IS NOT NULL").fetchall():
        values[code].append(v)
    got = reports.approx_delay_quantiles(spark, folder).collect()
    assert {r.station_short_code for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.station_short_code])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            # Some rank held by the value lies within 1% of n of the exact rank.
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q)


def test_delay_model_beats_the_mean(spark):
    row = learning.delay_model_accuracy(spark, data_dir("sf0.01")).first()
    assert row.held_out_rows > 1000
    assert row.rmse < row.baseline_rmse


def test_cancellation_model_beats_the_base_rate(spark):
    row = learning.cancellation_model_accuracy(spark, data_dir("sf0.01")).first()
    assert row.held_out_rows > 1000
    assert row.log_loss < row.baseline_log_loss


def test_delay_prediction_covers_unreported_arrivals(spark):
    folder = data_dir("sf0.001")
    n = duck_views(folder).sql("""
        SELECT count(*) FROM (SELECT DISTINCT ON (departureDate, trainNumber, stationShortCode,
               "type", scheduledTime) * FROM timetable_events
               ORDER BY departureDate, trainNumber, stationShortCode, "type", scheduledTime,
                        file_modified_at DESC, source_file DESC)
        WHERE "type" = 'ARRIVAL' AND differenceInMinutes IS NULL""").fetchall()[0][0]
    preds = learning.delay_prediction(spark, folder)
    assert preds.count() == n
    assert preds.where("predicted_delay IS NULL").count() == 0


def test_cancellation_risk_is_a_probability(spark):
    risk = learning.cancellation_risk(spark, data_dir("sf0.001"))
    assert risk.where("cancel_probability < 0 OR cancel_probability > 1 "
                      "OR cancel_probability IS NULL").count() == 0
