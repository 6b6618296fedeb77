"""Output columns and types of every job, in order."""

from __future__ import annotations

import pytest

from campusflow.plans import bike_planning, bikes, call_patterns, devices, employees, fire, flights
from campusflow.streaming import device_watch, jobs as streams

# Job, then its output as a DDL string.
SCHEMAS = [
    (bikes.bike_relocations,
     'moved_from bigint, moved_to bigint, moves bigint, bikes bigint'),
    (bikes.peak_trips_under_way,
     'day date, peak_trips bigint, peak_at timestamp_ntz'),
    (devices.device_silences,
     'device_id bigint, silent_from timestamp, silent_until timestamp, silent_hours double'),
    (fire.calls_quality_profile,
     ('position int, column_name string, data_type string, row_count bigint, nulls bigint, '
      'blanks bigint, distinct_values bigint')),
    (flights.flights_matching_condition,
     ('date string, delay int, distance int, origin string, destination string, '
      'Flight_Delays string')),
    (employees.pay_history_with_titles,
     ('emp_no bigint, salary_from date, title string, title_from date, salary int, '
      'valid_from date, valid_to date')),
    (flights.on_time_performance_by_origin,
     'origin string, flights bigint, on_time bigint, on_time_share double'),
    (bikes.trips_by_destination,
     'to_station_name string, count bigint'),
    (bikes.trips_ingest_validated,
     ('trip_id bigint, start_ts timestamp_ntz, stop_ts timestamp_ntz, bikeid bigint, '
      'tripduration int, from_station_id bigint, from_station_name string, '
      'to_station_id bigint, to_station_name string, usertype string, gender string, '
      'birthyear int')),
    (bikes.trips_by_hour,
     'hour int, usertype string, trips bigint, avg_duration double'),
    (bikes.busiest_routes,
     'from_station_id bigint, to_station_id bigint, trips bigint'),
    (bikes.trip_duration_by_usertype,
     'usertype string, trips bigint, avg_duration double, min_duration int, max_duration int'),
    (bikes.trip_duration_quantiles,
     'usertype string, p50 int, p90 int, p99 int'),
    (bikes.rider_age_bands,
     'age_band string, trips bigint'),
    (bikes.station_pagerank,
     'station_id bigint, rank double'),
    (bikes.station_net_flow,
     'station_id bigint, departures bigint, arrivals bigint, net_gain bigint'),
    (bikes.usertype_classifier,
     'trip_id bigint, predicted_usertype string, probability double'),
    (fire.call_types_in_year,
     'CallType string'),
    (fire.calls_by_month,
     'CallMonth int, count bigint'),
    (fire.calls_by_neighborhood,
     'Neighborhood string, count bigint'),
    (fire.response_time_by_neighborhood,
     'Neighborhood string, response_time double'),
    (fire.calls_by_week,
     'CallWeekInTheYear int, count bigint'),
    (fire.calls_by_neighborhood_zip,
     'Neighborhood string, Zipcode int, count bigint'),
    (fire.calls_parquet_roundtrip,
     ('CallNumber bigint, UnitID string, IncidentNumber bigint, CallType string, '
      'CallDate string, WatchDate string, CallFinalDisposition string, '
      'AvailableDtTm string, Address string, City string, Zipcode int, Battalion string, '
      'StationArea string, Box string, OriginalPriority string, Priority string, '
      'FinalPriority int, ALSUnit boolean, CallTypeGroup string, NumAlarms int, '
      'UnitType string, UnitSequenceInCallDispatch int, FirePreventionDistrict string, '
      'SupervisorDistrict string, Neighborhood string, Location string, RowID string, '
      'Delay float')),
    (fire.top_neighborhoods_from_table,
     'Neighborhood string, NumberOfCalls bigint'),
    (fire.delay_stats_by_call_type,
     'CallType string, calls bigint, dispatches bigint, avg_delay double, max_delay float'),
    (fire.incidents_per_battalion_year,
     'Battalion string, CallYear int, incidents bigint'),
    (fire.approx_incidents_by_neighborhood,
     'Neighborhood string, approx_incidents bigint'),
    (fire.response_time_percentiles,
     'Neighborhood string, p50 float, p90 float'),
    (fire.dispatches_by_unit_type_year,
     'UnitType string, CallYear int, dispatches bigint, later_units bigint, avg_delay double'),
    (fire.dispatches_by_hour,
     'hour int, dispatches bigint, avg_delay double'),
    (fire.calls_partitioned_export,
     ('CallNumber bigint, UnitID string, IncidentNumber bigint, CallType string, '
      'CallDate string, Neighborhood string, Zipcode int, RowID string, Delay float, '
      'CallYear int')),
    (streams.calls_stream_weekly_counts,
     'CallYear int, CallWeekInTheYear int, count bigint'),
    (fire.call_priority_classifier,
     'IncidentNumber bigint, predicted_priority int, probability_3 double'),
    (devices.low_battery_devices,
     'device_name string, battery_level bigint'),
    (devices.co2_by_country,
     'cn string, total_c02_level bigint'),
    (devices.sensor_ranges,
     ('min_temp bigint, max_temp bigint, min_battery_level bigint, '
      'max_battery_level bigint, min_c02_level bigint, max_c02_level bigint, '
      'min_humidity bigint, max_humidity bigint')),
    (devices.sensor_averages_by_country,
     'cn string, avg_temp double, avg_c02_level double, avg_humidity double'),
    (devices.latest_reading_per_device,
     ('device_id bigint, timestamp bigint, event_time timestamp, cn string, '
      'battery_level bigint, c02_level bigint, temp bigint, humidity bigint')),
    (devices.hourly_country_averages,
     ('cn string, window_start timestamp, readings bigint, avg_temp double, '
      'avg_c02_level double')),
    (devices.approx_devices_by_country,
     'cn string, approx_devices bigint'),
    (devices.co2_offending_countries,
     'cn string, readings bigint, avg_c02_level double'),
    (streams.co2_stream_by_country,
     'cn string, total_c02_level bigint'),
    (streams.low_battery_alert_stream,
     'device_id bigint, first_low_ts bigint, low_readings bigint'),
    (devices.device_location_clusters,
     ('device_id bigint, latitude double, longitude double, cluster int, '
      'centre_latitude double, centre_longitude double')),
    (flights.long_delays_on_route,
     'date string, delay int, origin string, destination string'),
    (flights.delay_bands,
     'delay int, origin string, destination string, Flight_Delays string'),
    (flights.origin_date_window,
     'date string, delay int, distance int, origin string, destination string'),
    (flights.saved_table_columns,
     'position int, name string, data_type string, nullable boolean'),
    (flights.flights_export_formats,
     'date date, delay int, distance int, origin string, destination string'),
    (flights.origin_extract,
     'date date, delay int, distance int, origin string, destination string'),
    (flights.delay_stats_by_route,
     ('origin string, destination string, flights bigint, avg_delay double, '
      'max_delay int, distance int')),
    (flights.top_delayed_routes,
     'origin string, destination string, flights bigint, avg_delay double'),
    (flights.flights_by_month,
     'month int, flights bigint, avg_delay double'),
    (flights.delay_quantiles_by_origin,
     'origin string, p50 int, p95 int'),
    (streams.delay_band_stream_counts,
     'origin string, Flight_Delays string, count bigint'),
    (flights.flight_delay_regression,
     'date string, origin string, destination string, delay int, predicted_delay double'),
    (flights.route_hops_from_hub,
     'airport string, hops int'),
    (employees.current_salaries,
     'emp_no bigint, salary int, from_date date'),
    (employees.salary_stats_by_year,
     'year int, rows bigint, avg_salary double, min_salary int, max_salary int'),
    (employees.current_title_counts,
     'title string, holders bigint'),
    (employees.hires_by_year_gender,
     'hire_year int, gender string, hires bigint'),
    (employees.salary_quantiles,
     'p25 int, p50 int, p75 int'),
    (employees.latest_salary_per_employee,
     'emp_no bigint, salary int, from_date date, to_date date, still_paid boolean'),
    (employees.salary_band_counts,
     'band string, rows bigint, avg_salary double'),
    (employees.pay_at_promotion,
     'emp_no bigint, title string, from_date date, salary int, paid_since date, next_salary int'),
    (call_patterns.calls_city_cleanup,
     'City string, city_name string, dispatches bigint'),
    (call_patterns.repeat_calls_nearby,
     'CallNumber bigint, CallType string, call_date date, neighbours bigint, since date'),
    (call_patterns.units_sent_together,
     'units string, unit_count int, calls bigint'),
    (call_patterns.yearly_station_report,
     ('level string, call_year int, Battalion string, StationArea string, '
      'dispatches bigint, calls bigint, mean_delay double')),
    (call_patterns.call_records,
     ('CallNumber bigint, IncidentNumber bigint, CallType string, call_date date, City string, '
      'Neighborhood string, units array<struct<UnitID:string,UnitType:string,Delay:float>>')),
    (devices.feed_reconciliation,
     'day date, archived bigint, received bigint, missing bigint, unknown bigint, late bigint'),
    (bike_planning.bikes_needed_by_station,
     'station_id bigint, day date, taken bigint, brought bigint, bikes_needed bigint'),
    (bike_planning.daily_trips_forecast,
     'day date, trips bigint, predicted_trips double'),
    (device_watch.device_offline_alerts,
     'device_id bigint, reported_at timestamp, event string'),
    (device_watch.device_sessions_stream,
     ('device_id bigint, session_start timestamp, session_end timestamp, readings bigint, '
      'max_temp bigint, max_c02_level bigint')),
]


@pytest.mark.parametrize("job,ddl", SCHEMAS, ids=[s[0].__name__ for s in SCHEMAS])
def test_output_schema(spark, odd_dir, job, ddl):
    df = job(spark, odd_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == ddl
