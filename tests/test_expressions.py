"""Hand-built edge cases for the column expressions and small analyses."""

from __future__ import annotations

import datetime

from campusflow.functions.expressions import (delay_band, digits_to_int, iso_week_of,
                                              parse_date, parse_local_minute,
                                              parse_yearless_date, trim_whitespace)
from campusflow.plans import devices, employees, fire


def test_strict_bounds_make_edges_early(spark):
    df = spark.createDataFrame([(-1,), (60,), (120,), (360,), (None,), (0,), (1,), (59,),
                                (61,), (119,), (121,), (359,), (361,)], "delay INT")
    got = dict((r[0], r[1]) for r in df.select("delay", delay_band("delay")).collect())
    assert [got[d] for d in (-1, 60, 120, 360, None)] == ["Early"] * 5
    assert got[0] == "No Delays"
    assert got[1] == got[59] == "Tolerable Delays"
    assert got[61] == got[119] == "Short Delays"
    assert got[121] == got[359] == "Long Delays"
    assert got[361] == "Very Long Delays"


def test_gap_free_bands_close_upper_bounds(spark):
    df = spark.createDataFrame([(60,), (120,), (360,), (-5,)], "delay INT")
    got = [r[0] for r in df.select(delay_band("delay", gap_free=True)).collect()]
    assert got == ["Tolerable Delays", "Short Delays", "Long Delays", "Early"]


def test_yearless_dates_land_in_1970(spark):
    df = spark.createDataFrame([("01011245",), ("02291200",)], "d STRING")
    got = [r[0] for r in df.select(parse_yearless_date("d")).collect()]
    assert got == [datetime.date(1970, 1, 1), None]


def test_strict_dates_reject_unpadded_empty_and_null(spark):
    df = spark.createDataFrame([("1/5/2018",), ("",), (None,), ("02/30/2018",),
                                ("01/05/2018",)], "d STRING")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert got == [None, None, None, None, datetime.date(2018, 1, 5)]


def test_iso_week_of_year_edges(spark):
    df = spark.createDataFrame([("01/01/2018",), ("12/31/2018",)], "d STRING")
    assert [r[0] for r in df.select(iso_week_of(parse_date("d"))).collect()] == [1, 1]


def test_local_minute_parsing(spark):
    df = spark.createDataFrame([("4/10/2015 14:14",), ("12/1/2015 0:05",),
                                ("2/30/2015 1:00",), ("bad",), (None,)], "s STRING")
    got = [r[0] for r in df.select(parse_local_minute("s")).collect()]
    assert got[:2] == [datetime.datetime(2015, 4, 10, 14, 14),
                       datetime.datetime(2015, 12, 1, 0, 5)]
    assert got[2:] == [None, None, None]


def test_twelve_hour_clock(spark):
    from campusflow.functions.expressions import hour_of_twelve_hour_clock
    df = spark.createDataFrame([("07/22/2016 12:05:00 AM",), ("07/22/2016 12:05:00 PM",),
                                ("07/22/2016 09:17:00 PM",), ("02/30/2016 09:17:00 PM",),
                                ("07/22/2016 13:00:00 PM",), ("7/22/2016 09:17:00 PM",),
                                (None,)], "t STRING")
    got = [r[0] for r in df.select(hour_of_twelve_hour_clock("t")).collect()]
    assert got == [0, 12, 21, None, None, None, None]


def test_digits_and_trim(spark):
    df = spark.createDataFrame([("03011200", " a\t"), ("ab011200", "b")], "d STRING, s STRING")
    rows = df.select(digits_to_int("d", 1, 4), trim_whitespace("s")).collect()
    assert [tuple(r) for r in rows] == [(301, "a"), (None, "b")]


def test_year_filter_keeps_every_city_for_response_time(spark):
    rows = [("01/02/2018", "SF", "N1", 2.0), ("01/02/2018", "Larkport", "N1", 4.0),
            ("01/02/2018", None, "N2", None), ("1/2/2018", "Larkport", "N1", 100.0)]
    calls = spark.createDataFrame(rows, "CallDate STRING, City STRING, Neighborhood STRING, "
                                        "Delay FLOAT")
    got = {r[0]: r[1] for r in fire.neighborhood_response_times(calls, 2018).collect()}
    assert got == {"N1": 3.0, "N2": None}
    only = fire.neighborhood_counts(calls, 2018, "Larkport").collect()
    assert [tuple(r) for r in only] == [("N1", 1)]


def test_latest_reading_tie_break(spark):
    # Made-up readings: two devices, ties on the newest timestamp.
    rows = [(1, 100, "A", 5, 900, 20, 50), (1, 100, "A", 3, 950, 20, 50),
            (1, 100, "A", None, 800, 20, 50), (1, 90, "A", 0, 800, 20, 50),
            (2, 10, None, 1, 800, 20, None), (2, 10, None, 1, 800, 20, None)]
    df = spark.createDataFrame(rows, "device_id BIGINT, timestamp BIGINT, cn STRING, "
                                     "battery_level BIGINT, c02_level BIGINT, temp BIGINT, "
                                     "humidity BIGINT")
    got = {r["device_id"]: r for r in devices.latest_per_device(df).collect()}
    assert (got[1]["timestamp"], got[1]["battery_level"], got[1]["c02_level"]) == (100, 3, 950)
    assert got[2]["event_time"] == datetime.datetime(1970, 1, 1, 0, 0, 0, 10000,
                                                     tzinfo=got[2]["event_time"].tzinfo)


def test_status_labels_treat_null_and_future_as_left(spark):
    rows = [(1, "E", datetime.date(2000, 1, 1), datetime.date(9999, 1, 1)),
            (2, "E", datetime.date(2000, 1, 1), datetime.date(2001, 1, 1)),
            (3, "E", datetime.date(2000, 1, 1), datetime.date(2031, 1, 1)),
            (4, "E", datetime.date(2000, 1, 1), None)]
    df = spark.createDataFrame(rows, "emp_no BIGINT, title STRING, from_date DATE, to_date DATE")
    got = [r["status"] for r in employees.label_status(df).orderBy("emp_no").collect()]
    assert got == ["current", "left", "left", "left"]


def test_quantiles_are_exact_for_small_groups(spark):
    from campusflow.plans.bikes import duration_quantiles
    rows = [("S", d) for d in range(1, 101)] + [(None, 7)]
    df = spark.createDataFrame(rows, "usertype STRING, tripduration INT")
    got = {r["usertype"]: (r["p50"], r["p90"], r["p99"]) for r in
           duration_quantiles(df).collect()}
    assert got["S"] == (50, 90, 99)
    assert got[None] == (7, 7, 7)


def test_delay_percentiles_keep_groups_without_delays(spark):
    rows = [("N1", float(d)) for d in range(1, 11)] + [("N2", None), (None, 5.0)]
    calls = spark.createDataFrame(rows, "Neighborhood STRING, Delay FLOAT")
    got = {r[0]: (r[1], r[2]) for r in fire.neighborhood_delay_percentiles(calls).collect()}
    assert got == {"N1": (5.0, 9.0), "N2": (None, None), None: (5.0, 5.0)}


def test_sketch_counts_small_groups_exactly(spark):
    rows = [("A", i) for i in range(100)] * 3 + [("B", 1), (None, 2)]
    df = spark.createDataFrame(rows, "cn STRING, device_id BIGINT")
    got = {r[0]: r[1] for r in devices.distinct_devices_estimate(df).collect()}
    assert got == {"A": 100, "B": 1, None: 1}


def test_sensor_ranges_of_empty_input_is_one_null_row(spark):
    df = spark.createDataFrame([], "temp BIGINT, battery_level BIGINT, c02_level BIGINT, "
                                   "humidity BIGINT")
    rows = devices.ranges(df).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_top_k_breaks_ties_deterministically(spark):
    rows = [(i, 100, datetime.date(2000, 1, 1 + i % 3), datetime.date(2001, 1, 1))
            for i in range(10)] + [(99, 50, datetime.date(2000, 1, 1), datetime.date(2001, 1, 1))]
    df = spark.createDataFrame(rows, "emp_no BIGINT, salary INT, from_date DATE, to_date DATE")
    got = [r["emp_no"] for r in employees.highest_salaries(df, 4).collect()]
    assert got == [0, 1, 2, 3]


def test_record_binding_widens_and_names_the_narrowing_field(spark):
    from campusflow.sources.schemas import RecordBindingError, bind_record, struct_of
    df = spark.createDataFrame([(1, "a", 2.5)], "ID INT, name STRING, score FLOAT")
    bound = bind_record(df, struct_of("id BIGINT, name STRING, score DOUBLE"))
    assert bound.schema.simpleString() == "struct<id:bigint,name:string,score:double>"
    try:
        bind_record(df, struct_of("id BIGINT, name BIGINT"))
    except RecordBindingError as err:
        assert err.field == "name"
    else:
        raise AssertionError("narrowing a string to bigint must fail")


def test_object_store_options_for_each_identity():
    from campusflow.sources.files import ObjectStoreAuth
    anon = ObjectStoreAuth.anonymous(endpoint="http://store.example:9000", path_style=True)
    assert anon.options()["fs.s3a.aws.credentials.provider"].endswith(
        "AnonymousAWSCredentialsProvider")
    assert anon.options()["fs.s3a.path.style.access"] == "true"
    assert "fs.s3a.access.key" not in anon.options()
    # Made-up key pair for the test.
    keyed = ObjectStoreAuth.keys("AKIAEXAMPLE", "example-secret").options()
    assert keyed["fs.s3a.aws.credentials.provider"].endswith("SimpleAWSCredentialsProvider")
    assert keyed["fs.s3a.secret.key"] == "example-secret"


def test_command_line_lists_and_runs_jobs(spark, sf_dir, capsys):
    from campusflow.__main__ import data_folder_jobs, main
    jobs = data_folder_jobs()
    assert {"calls_by_week", "delay_bands", "station_pagerank"} <= set(jobs)
    assert main(["calls_by_month", sf_dir, "year=2017", "--show", "3"]) == 0
    assert "CallMonth" in capsys.readouterr().out


def test_zip_counts_span_years(spark):
    rows = [("01/02/2016", "N1", 94100), ("05/06/2018", "N1", 94100), (None, "N1", 94100)]
    calls = spark.createDataFrame(rows, "CallDate STRING, Neighborhood STRING, Zipcode INT")
    assert [tuple(r) for r in fire.neighborhood_zip_counts(calls).collect()] == [
        ("N1", 94100, 3)]


def test_month_day_window_includes_both_ends(spark):
    from campusflow.plans.flights import WINDOW_VIEW_SQL
    rows = [(d, 10, 100, "KVR", "BLM") for d in
            ("02282359", "03010000", "03152359", "03160000", "ab011200")]
    spark.createDataFrame(rows, "date STRING, delay INT, distance INT, origin STRING, "
                                "destination STRING").createOrReplaceTempView("window_rows")
    got = spark.sql(WINDOW_VIEW_SQL, args={"table": "window_rows", "origin": "KVR",
                                           "lo": 301, "hi": 315}).collect()
    assert sorted(r["date"] for r in got) == ["03010000", "03152359"]


def test_thresholds_are_strict(spark):
    from campusflow.plans.flights import long_delays
    readings = spark.createDataFrame([("a", 2), ("b", 3), ("c", None)],
                                     "device_name STRING, battery_level BIGINT")
    assert [r[0] for r in devices.low_battery(readings).collect()] == ["a"]
    flights_df = spark.createDataFrame(
        [("01010000", 121, "KVR", "BLM"), ("01010000", 120, "KVR", "BLM"),
         ("01010000", None, "KVR", "BLM"), ("01010000", 500, "KVR", "XXX")],
        "date STRING, delay INT, origin STRING, destination STRING")
    assert [r["delay"] for r in long_delays(flights_df).collect()] == [121]


def test_grouping_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "to_station_name STRING, gender STRING")
    from campusflow.plans.bikes import destination_counts
    assert destination_counts(empty).collect() == []
