"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from campusflow.plans import bikes, devices, fire, flights
from campusflow.sources.tables import load_table


def plan_of(df) -> str:
    # Scan details (pushed filters, read schema) are cut at 100 characters
    # unless the limit is raised.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_filter_reaches_the_parquet_scan(spark, sf_dir):
    plan = plan_of(flights.long_delays(flights.load_flights(spark, sf_dir)))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(destination)" in plan
    assert "EqualTo(origin,KVR)" in plan and "GreaterThan(delay,120)" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(bikes.busiest_routes(spark, sf_dir))
    assert "ReadSchema: struct<from_station_id:bigint,to_station_id:bigint>" in plan


def test_top_k_is_a_per_partition_top_k(spark, sf_dir):
    assert "TakeOrderedAndProject(limit=20" in plan_of(bikes.busiest_routes(spark, sf_dir))
    ranked = flights.top_delayed_routes(spark, sf_dir)
    assert "TakeOrderedAndProject(limit=10" in plan_of(ranked)


def test_aggregations_are_partial_then_final(spark, sf_dir):
    plan = plan_of(flights.delay_stats_by_route(spark, sf_dir))
    assert "partial_count" in plan and "partial_avg" in plan
    sketch = plan_of(devices.approx_devices_by_country(spark, sf_dir))
    assert "partial_hll_sketch_agg" in sketch


def test_dispatch_dedup_is_a_hash_aggregate_on_narrow_rows(spark, sf_dir):
    plan = plan_of(fire.delay_stats_by_call_type(spark, sf_dir))
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<IncidentNumber:bigint,CallType:string,RowID:string,Delay:float>" in plan


def test_latest_reading_avoids_window_sorts(spark, sf_dir):
    plan = plan_of(devices.latest_reading_per_device(spark, sf_dir))
    assert "Window" not in plan and "partial_min" in plan


def test_one_year_folder_is_read_alone(spark, sf_dir):
    df = fire.calls_partitioned_export(spark, sf_dir, year=2018)
    files = df.inputFiles()
    assert files and all("/CallYear=2018/" in f for f in files)
    assert df.count() == load_table(spark, sf_dir, "fire_calls").where(
        "try_to_date(CallDate, 'MM/dd/yyyy') >= DATE'2018-01-01' AND "
        "try_to_date(CallDate, 'MM/dd/yyyy') < DATE'2019-01-01'").count()


def test_year_without_calls_gives_empty_result(spark, sf_dir):
    df = fire.calls_partitioned_export(spark, sf_dir, year=1990)
    assert df.count() == 0
    assert df.columns[-1] == "CallYear" and len(df.columns) == 10
