"""Each analysis against SQL stating its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from campusflow.plans import bikes, call_patterns, devices, employees, fire, flights
from campusflow.sources.tables import load_table
from campusflow.streaming import jobs as streams
from tests.conftest import as_bag, duck

CASES = [
    (bikes.trips_by_destination, bikes.TRIPS_BY_DESTINATION_SQL),
    (bikes.trips_ingest_validated, bikes.TRIPS_INGEST_VALIDATED_SQL),
    (bikes.trips_by_hour, bikes.TRIPS_BY_HOUR_SQL),
    (bikes.busiest_routes, bikes.BUSIEST_ROUTES_SQL),
    (bikes.trip_duration_by_usertype, bikes.TRIP_DURATION_BY_USERTYPE_SQL),
    (bikes.rider_age_bands, bikes.RIDER_AGE_BANDS_SQL),
    (bikes.station_net_flow, bikes.STATION_NET_FLOW_SQL),
    (bikes.bike_relocations, bikes.BIKE_RELOCATIONS_SQL),
    (bikes.peak_trips_under_way, bikes.PEAK_TRIPS_UNDER_WAY_SQL),
    (fire.call_types_in_year, fire.CALL_TYPES_IN_YEAR_SQL),
    (fire.calls_by_month, fire.CALLS_BY_MONTH_SQL),
    (fire.calls_by_neighborhood, fire.CALLS_BY_NEIGHBORHOOD_SQL),
    (fire.response_time_by_neighborhood, fire.RESPONSE_TIME_BY_NEIGHBORHOOD_SQL),
    (fire.calls_by_week, fire.CALLS_BY_WEEK_SQL),
    (fire.calls_by_neighborhood_zip, fire.CALLS_BY_NEIGHBORHOOD_ZIP_SQL),
    (fire.calls_parquet_roundtrip, fire.CALLS_PARQUET_ROUNDTRIP_SQL),
    (fire.top_neighborhoods_from_table, fire.TOP_NEIGHBORHOODS_FROM_TABLE_SQL),
    (fire.delay_stats_by_call_type, fire.DELAY_STATS_BY_CALL_TYPE_SQL),
    (fire.incidents_per_battalion_year, fire.INCIDENTS_PER_BATTALION_YEAR_SQL),
    (fire.dispatches_by_unit_type_year, fire.DISPATCHES_BY_UNIT_TYPE_YEAR_SQL),
    (fire.dispatches_by_hour, fire.DISPATCHES_BY_HOUR_SQL),
    (fire.calls_partitioned_export, fire.CALLS_PARTITIONED_EXPORT_SQL),
    (call_patterns.calls_city_cleanup, call_patterns.CALLS_CITY_CLEANUP_SQL),
    (call_patterns.repeat_calls_nearby, call_patterns.REPEAT_CALLS_NEARBY_SQL),
    (call_patterns.yearly_station_report, call_patterns.YEARLY_STATION_REPORT_SQL),
    (devices.low_battery_devices, devices.LOW_BATTERY_DEVICES_SQL),
    (devices.co2_by_country, devices.CO2_BY_COUNTRY_SQL),
    (devices.sensor_ranges, devices.SENSOR_RANGES_SQL),
    (devices.sensor_averages_by_country, devices.SENSOR_AVERAGES_BY_COUNTRY_SQL),
    (devices.latest_reading_per_device, devices.LATEST_READING_PER_DEVICE_SQL),
    (devices.hourly_country_averages, devices.HOURLY_COUNTRY_AVERAGES_SQL),
    (devices.co2_offending_countries, devices.CO2_OFFENDING_COUNTRIES_SQL),
    (devices.device_silences, devices.DEVICE_SILENCES_SQL),
    (devices.feed_reconciliation, devices.FEED_RECONCILIATION_SQL),
    (flights.long_delays_on_route, flights.LONG_DELAYS_ON_ROUTE_SQL),
    (flights.delay_bands, flights.DELAY_BANDS_SQL),
    (flights.origin_date_window, flights.ORIGIN_DATE_WINDOW_SQL),
    (flights.saved_table_columns, flights.SAVED_TABLE_COLUMNS_SQL),
    (flights.flights_export_formats, flights.FLIGHTS_EXPORT_FORMATS_SQL),
    (flights.origin_extract, flights.ORIGIN_EXTRACT_SQL),
    (flights.delay_stats_by_route, flights.DELAY_STATS_BY_ROUTE_SQL),
    (flights.top_delayed_routes, flights.TOP_DELAYED_ROUTES_SQL),
    (flights.flights_matching_condition, flights.FLIGHTS_MATCHING_CONDITION_SQL),
    (flights.flights_by_month, flights.FLIGHTS_BY_MONTH_SQL),
    (flights.on_time_performance_by_origin, flights.ON_TIME_PERFORMANCE_BY_ORIGIN_SQL),
    (employees.current_salaries, employees.CURRENT_SALARIES_SQL),
    (employees.salary_stats_by_year, employees.SALARY_STATS_BY_YEAR_SQL),
    (employees.current_title_counts, employees.CURRENT_TITLE_COUNTS_SQL),
    (employees.hires_by_year_gender, employees.HIRES_BY_YEAR_GENDER_SQL),
    (employees.latest_salary_per_employee, employees.LATEST_SALARY_PER_EMPLOYEE_SQL),
    (employees.salary_band_counts, employees.SALARY_BAND_COUNTS_SQL),
    (employees.pay_history_with_titles, employees.PAY_HISTORY_WITH_TITLES_SQL),
    (employees.pay_at_promotion, employees.PAY_AT_PROMOTION_SQL),
    (streams.co2_stream_by_country, streams.CO2_STREAM_BY_COUNTRY_SQL),
    (streams.calls_stream_weekly_counts, streams.CALLS_STREAM_WEEKLY_COUNTS_SQL),
    (streams.delay_band_stream_counts, streams.DELAY_BAND_STREAM_COUNTS_SQL),
    (streams.low_battery_alert_stream, streams.LOW_BATTERY_ALERT_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    got = job(spark, sf_dir).collect()
    expected = duck(sf_dir).execute(sql).fetchall()
    assert as_bag(got) == as_bag(expected)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "feed_reconciliation", "calls_city_cleanup", "repeat_calls_nearby", "yearly_station_report", "pay_at_promotion",
    "trips_by_destination", "trips_ingest_validated", "rider_age_bands", "calls_by_week",
    "bike_relocations", "peak_trips_under_way", "device_silences", "pay_history_with_titles",
    "station_net_flow", "dispatches_by_hour", "on_time_performance_by_origin",
    "delay_stats_by_call_type", "dispatches_by_unit_type_year", "latest_reading_per_device",
    "sensor_averages_by_country", "delay_bands", "flights_by_month", "origin_date_window",
    "latest_salary_per_employee", "current_title_counts", "calls_stream_weekly_counts"}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    got = job(spark, odd_dir).collect()
    expected = duck(odd_dir).execute(sql).fetchall()
    assert as_bag(got) == as_bag(expected)


def test_sorted_outputs_keep_their_order(spark, sf_dir):
    rows = fire.calls_by_month(spark, sf_dir).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    bands = flights.delay_bands(spark, sf_dir).collect()
    keys = [(r["origin"], -(r["delay"] if r["delay"] is not None else -10**9)) for r in bands]
    assert keys == sorted(keys)


def test_profile_counts_every_column(spark, odd_dir):
    calls = load_table(spark, odd_dir, "fire_calls")
    con = duck(odd_dir)
    rows = fire.calls_quality_profile(spark, odd_dir).collect()
    assert [r.column_name for r in rows] == calls.columns
    for r in rows:
        total, values, exact = con.execute(
            f'SELECT COUNT(*), COUNT("{r.column_name}"), COUNT(DISTINCT "{r.column_name}") FROM fire_calls').fetchone()
        assert (r.row_count, r.nulls) == (total, total - values)
        assert abs(r.distinct_values - exact) <= (0 if exact < 20 else 0.05 * exact)


def test_profile_of_blanks_and_of_no_rows(spark):
    table = spark.createDataFrame([("",), (" \t\n",), ("a ",), ("a",), (None,)], "word STRING")
    row = fire.column_profile(table).first()
    assert (row.nulls, row.blanks, row.distinct_values) == (1, 2, 4)
    assert fire.column_profile(table.limit(0)).first().row_count == 0
