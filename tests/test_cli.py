"""The command line runs the scheduled jobs end to end on a landing folder
written here from the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from data_tables import data_dir
from railstar import schemas
from railstar.__main__ import main
from railstar.sources.tables import landed_events, table_path
from railstar.store import Store


def test_jobs_from_the_command_line(spark, tmp_path):
    folder = data_dir("sf0.001")
    landing, store_root = str(tmp_path / "landing"), str(tmp_path / "store")
    events = landed_events(spark, folder)
    name = F.regexp_extract("source_file", r"([^/]+)\.parquet$", 1)
    (events.withColumn("landed_file", name).select(*schemas.FEED_COLUMNS, "landed_file")
     .write.partitionBy("landed_file").parquet(landing))
    stations = table_path(folder, "station_points")
    assert main(["load-bronze", "--landing", landing, "--store", store_root]) == 0
    assert main(["load-silver", "--store", store_root]) == 0
    assert main(["calendar", "--store", store_root, "--as-of", "2025-01-10"]) == 0
    assert main(["star-refresh", "--store", store_root, "--stations", stations]) == 0
    store = Store(spark, store_root)
    n = events.count()
    assert store.read("raw").count() == n
    assert store.read("silver").count() == n
    assert store.read("fact_trains").count() > 0
    # A second refresh takes the later-run path and adds nothing.
    before = store.read("fact_trains").count()
    assert main(["star-refresh", "--store", store_root, "--stations", stations]) == 0
    assert store.read("fact_trains").count() == before
    out = str(tmp_path / "report")
    assert main(["report", "busiest_stations", "--tables", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
