"""Command line for the scheduled jobs and the reports.

    python -m railstar load-bronze --landing PATH --store PATH
    python -m railstar load-silver --store PATH
    python -m railstar weekly-extract --documents PATH --out PATH --as-of 2025-06-04
    python -m railstar archive --documents PATH --out PATH
    python -m railstar station-lookup --metadata PATH --out PATH
    python -m railstar star-refresh --store PATH --stations PATH
    python -m railstar catch-up --landing PATH --store PATH --stations PATH
    python -m railstar recover-dropped --store PATH --stations PATH
    python -m railstar calendar --store PATH --as-of 2025-03-31
    python -m railstar ingest --landing PATH --store PATH --stations PATH --checkpoint PATH
    python -m railstar report NAME --tables PATH --out PATH

Paths may be any Hadoop-compatible location.  On a cluster set
``spark.checkpoint.dir`` (for example with ``--conf`` of spark-submit).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from railstar import schemas
from railstar.plans import (
    documents,
    learning,
    raw_layer,
    reports,
    star,
    typed_layer,
    weekly_runs,
)
from railstar.session import build_session
from railstar.sources.files import (
    list_files,
    read_landing,
    scan_csv,
    scan_json,
    scan_parquet,
)
from railstar.store import Store

# Reports over a folder of input tables, by name.
REPORTS = {
    "station_hour_delay": reports.station_hour_delay,
    "gold_daily_summary": reports.gold_daily_summary,
    "weekday_delay_profile": reports.weekday_delay_profile,
    "cancellation_rates": reports.cancellation_rates,
    "busiest_stations": reports.busiest_stations,
    "train_run_summary": reports.train_run_summary,
    "delay_gain_between_stops": reports.delay_gain_between_stops,
    "segment_running_times": reports.segment_running_times,
    "station_dwell_times": reports.station_dwell_times,
    "operator_punctuality": reports.operator_punctuality,
    "missed_connections": reports.missed_connections,
    "overnight_events": reports.overnight_events,
    "duplicate_event_keys": reports.duplicate_event_keys,
    "late_correction_report": reports.late_correction_report,
    "train_number_conflicts": reports.train_number_conflicts,
    "unnamed_stations": reports.unnamed_stations,
    "fact_integrity_check": reports.fact_integrity_check,
    "incremental_matches_full": reports.incremental_matches_full,
    "approx_distinct_trains": reports.approx_distinct_trains,
    "approx_delay_quantiles": reports.approx_delay_quantiles,
    "station_network_components": reports.station_network_components,
    "hops_from_hub": reports.hops_from_hub,
    "load_reconciliation": raw_layer.load_reconciliation,
    "late_rows_report": raw_layer.late_rows_report,
    "file_profiles": raw_layer.file_profiles,
    "missing_days_report": documents.missing_days_report,
    "delay_cause_breakdown": documents.delay_cause_breakdown,
    "delay_prediction": learning.delay_prediction,
    "cancellation_risk": learning.cancellation_risk,
}


def _stations(spark: SparkSession, path: str) -> DataFrame:
    """Station names and codes from a lookup file or from Parquet metadata."""
    csv = not list_files(spark, path, "*.csv").isEmpty()
    return scan_csv(spark, path) if csv else scan_parquet(spark, path)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="railstar", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("load-bronze", help="append new landed files to the raw layer")
    b.add_argument("--landing", required=True)
    b.add_argument("--store", required=True)
    b.add_argument("--latest-only", action="store_true")
    s = sub.add_parser("load-silver", help="type and append raw rows after the watermark")
    s.add_argument("--store", required=True)
    r = sub.add_parser("star-refresh", help="build or extend dimensions and the fact")
    r.add_argument("--store", required=True)
    r.add_argument("--stations", required=True,
                   help="folder that station-lookup wrote, or station metadata (Parquet)")
    u = sub.add_parser("catch-up", help="do all weekly runs that landed files wait for")
    u.add_argument("--landing", required=True)
    u.add_argument("--store", required=True)
    u.add_argument("--stations", required=True)
    d = sub.add_parser("recover-dropped", help="bring in rows that came too late for a weekly run")
    d.add_argument("--store", required=True)
    d.add_argument("--stations", required=True)
    w = sub.add_parser("weekly-extract", help="write last week's events from train documents")
    w.add_argument("--documents", required=True, help="train documents (JSON)")
    w.add_argument("--out", required=True)
    w.add_argument("--as-of", default=dt.date.today().isoformat())
    a = sub.add_parser("archive", help="write the events of all train documents by day")
    a.add_argument("--documents", required=True, help="train documents (JSON)")
    a.add_argument("--out", required=True)
    m = sub.add_parser("station-lookup", help="write station names and codes as CSV")
    m.add_argument("--metadata", required=True, help="station metadata (JSON)")
    m.add_argument("--out", required=True)
    c = sub.add_parser("calendar", help="add missing days to the calendar")
    c.add_argument("--store", required=True)
    c.add_argument("--as-of", default=dt.date.today().isoformat())
    c.add_argument("--start", default="2025-01-01")
    i = sub.add_parser("ingest", help="stream newly landed files through all layers")
    i.add_argument("--landing", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--stations", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--max-files-per-trigger", type=int, default=64)
    q = sub.add_parser("report", help="run a report over a folder of input tables")
    q.add_argument("name", choices=sorted(REPORTS))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "weekly-extract":
        documents.weekly_extract(scan_json(spark, args.documents), args.as_of,
                                 f"{args.out}/rows", f"{args.out}/missing_days")
        return 0
    if args.command == "archive":
        documents.archive_backfill(scan_json(spark, args.documents), args.out)
        return 0
    if args.command == "station-lookup":
        documents.write_station_lookup(
            scan_json(spark, args.metadata, schemas.STATION_POINTS_SCHEMA), args.out)
        return 0
    store = Store(spark, args.store)
    if args.command == "load-bronze":
        # The listing lets a newly landed file without rows fail the load.
        raw_layer.load_bronze(store, read_landing(spark, args.landing),
                              latest_only=args.latest_only,
                              listing=list_files(spark, args.landing), check_files=True)
    elif args.command == "load-silver":
        typed_layer.load_silver(store, store.read("raw", schemas.FEED_SCHEMA))
    elif args.command == "star-refresh":
        silver = store.read("silver", schemas.SILVER_SCHEMA)
        star.star_refresh_job(store, silver, _stations(spark, args.stations))
    elif args.command == "catch-up":
        weekly_runs.catch_up(store, read_landing(spark, args.landing),
                             _stations(spark, args.stations))
    elif args.command == "recover-dropped":
        weekly_runs.recover_dropped(store, _stations(spark, args.stations))
    elif args.command == "calendar":
        star.calendar_job(store, args.as_of, args.start)
    elif args.command == "ingest":
        from railstar.streaming.ingest import ingest_on_arrival
        ingest_on_arrival(spark, args.landing, store, args.checkpoint,
                          _stations(spark, args.stations), args.max_files_per_trigger)
    return 0


if __name__ == "__main__":
    sys.exit(main())
