"""Physical-plan checks: pruning and pushdown reach the scan, dimension joins
broadcast, no Python UDF appears, and skewed keys are pre-aggregated."""

from __future__ import annotations

from data_tables import data_dir
from railstar import schemas, store
from railstar.operators.star import one_row_per_event, resolve_fact
from railstar.plans import reports, star, typed_layer
from railstar.sources.tables import station_points
from railstar.store import Store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_layer_is_one_projection_without_python(spark):
    plan = plan_of(typed_layer.typed_batch(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_previous_week_filter_reaches_the_scan(spark):
    df = typed_layer.previous_week_events(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(departureDate), GreaterThanOrEqual(departureDate,2025-05-26)" \
        in plan


def test_projection_prunes_columns(spark):
    df = reports.overnight_events(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<departureDate:string,trainNumber:bigint,scheduledTime:string>" in plan


def test_dimension_joins_broadcast(spark, tmp_path):
    folder = data_dir("sf0.001")
    st = Store(spark, str(tmp_path / "store"))
    silver = st.stage(star.typed_events(spark, folder), "silver")
    star.build_star(st, silver, station_points(spark, folder))
    dims = star.read_dims(st)
    fact = resolve_fact(one_row_per_event(silver), dims["stations"], dims["operators"],
                        dims["trains"], dims["date"])
    plan = plan_of(fact)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_repeated_keys_are_found_in_one_pass(spark):
    plan = plan_of(reports.duplicate_event_keys(spark, data_dir("sf0.001")))
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1


def test_per_key_aggregates_combine_map_side(spark):
    df = reports.cancellation_rates(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan


def test_fact_schema(spark):
    fact = star.fact_build(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType) for f in fact.schema] == \
        [(f.name, f.dataType) for f in schemas.FACT_SCHEMA]


def test_latest_row_per_key_combines_map_side(spark):
    from railstar.plans.reports import current_events
    from railstar.sources.tables import landed_events
    plan = current_events(landed_events(spark, data_dir("sf0.001")))._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "partial_max" in plan


def test_run_windows_are_partitioned_by_run(spark):
    df = reports.delay_gain_between_stops(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "Window [" in plan
    assert "hashpartitioning(departureDate" in plan


def test_fact_increment_prunes_fact_partitions(spark, tmp_path):
    from pyspark.sql import functions as F
    st = Store(spark, str(tmp_path / "store"))
    st.replace_partitions("t", spark.range(40).select(
        "id", (F.col("id") % 4).alias("event_month")), ["event_month"])
    pruned = st.read_partitions("t", spark.range(1).select(F.lit(2).alias("event_month")))
    assert "PartitionFilters: [isnotnull(event_month" in plan_of(pruned)
    assert pruned.count() == 10


def test_corrections_are_found_without_broadcasting_events(spark):
    # Small files of events unpack to far more memory than their size on disk suggests.
    plan = plan_of(reports.fact_correction_drift(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastExchange") == 1  # the mean delay of each file


def test_filling_delays_by_file_does_not_shuffle_the_events(spark):
    from railstar.operators.enrich import to_silver
    from railstar.sources.tables import landed_events
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_of(to_silver(landed_events(spark, data_dir("sf0.001")), ["source_file"]))
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan


def _written_plans(monkeypatch) -> dict[str, str]:
    """Plans of the rows that stores write from now on, by table."""
    plans = {}
    for method in ("overwrite", "replace_partitions"):
        def write(self, name, df, *args, _write=getattr(Store, method), **options):
            writer = store._writer(df, args[0] if args else None, options.get("gathered", False))
            plans[name] = writer._df._jdf.queryExecution().executedPlan().toString()
            _write(self, name, df, *args, **options)
        monkeypatch.setattr(Store, method, write)
    return plans


def test_first_fact_is_compared_and_stored_in_one_shuffle(spark, monkeypatch):
    plans = _written_plans(monkeypatch)
    star.fact_build(spark, data_dir("sf0.001"))
    assert "Exchange rangepartitioning(event_month" in plans["fact_trains"]
    assert "Exchange hashpartitioning" not in plans["fact_trains"]
