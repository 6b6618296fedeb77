"""Jobs over tables that have their schemas but no rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from campusflow.plans import bikes, call_patterns, devices, employees, fire, flights
from campusflow.sources.schemas import DATASET_DDL
from campusflow.streaming import device_watch
from campusflow.streaming import jobs as streams


@pytest.fixture(scope="module")
def empty_dir(spark) -> str:
    folder = tempfile.mkdtemp(prefix="campusflow-empty-")
    for name, ddl in DATASET_DDL.items():
        staging = tempfile.mkdtemp(prefix="campusflow-stage-")
        spark.createDataFrame([], ddl).coalesce(1).write.mode("overwrite").parquet(staging)
        part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
        os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))
    return folder


JOBS = [bikes.bike_relocations, bikes.peak_trips_under_way, devices.device_silences,
        employees.pay_history_with_titles, employees.pay_at_promotion,
        call_patterns.calls_city_cleanup, call_patterns.repeat_calls_nearby, call_patterns.units_sent_together,
        call_patterns.yearly_station_report, device_watch.device_offline_alerts, device_watch.device_sessions_stream,
        bikes.usertype_classifier, bikes.station_pagerank, bikes.trips_ingest_validated,
        bikes.busiest_routes, fire.call_priority_classifier, fire.calls_partitioned_export,
        fire.top_neighborhoods_from_table, devices.device_location_clusters,
        devices.latest_reading_per_device, flights.flight_delay_regression,
        flights.route_hops_from_hub, flights.origin_extract, employees.salary_quantiles,
        streams.calls_stream_weekly_counts, streams.low_battery_alert_stream]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_over_empty_tables(spark, empty_dir, job):
    df = job(spark, empty_dir)
    rows = df.collect()
    # Whole-table summaries give one row of NULLs; everything else no rows.
    if job is employees.salary_quantiles:
        assert len(rows) == 1 and all(v is None for v in rows[0])
    else:
        assert rows == []
