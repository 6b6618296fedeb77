"""Real reads and writes: files, record binding, catalog tables and a database."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from campusflow.plans import bikes, candy, devices, fire, flights
from campusflow.sources.files import (ObjectStoreAuth, read_csv, read_object_store,
                                      write_csv, write_json)
from campusflow.sources.schemas import RecordBindingError, TRIPS_DDL
from campusflow.sources.tables import load_table
from tests.conftest import as_bag, duck


def scratch() -> str:
    return tempfile.mkdtemp(prefix="campusflow-test-")


def test_csv_round_trip_keeps_empty_strings_spaces_and_nulls(spark):
    df = spark.createDataFrame([("", 1, " a "), (None, None, "b"), ("x", 3, "")],
                               "s STRING, i INT, t STRING")
    path = os.path.join(scratch(), "csv")
    write_csv(df, path, compression="snappy")
    assert any(name.endswith(".snappy") for name in os.listdir(path))
    back = read_csv(spark, path, "s STRING, i INT, t STRING")
    assert as_bag(back.collect()) == as_bag(df.collect())


def test_csv_bad_field_becomes_null_and_columns_bind_by_position(spark):
    path = os.path.join(scratch(), "raw.csv")
    with open(path, "w") as f:
        f.write("a,b\nx,1\ny,z\n")
    rows = read_csv(spark, path, "name STRING, n INT").collect()
    assert [tuple(r) for r in rows] == [("x", 1), ("y", None)]


def test_tally_report_counts_groups(spark, sf_dir):
    path = os.path.join(scratch(), "tallies")
    write_csv(load_table(spark, sf_dir, "candy_tallies"), path)
    report = candy.tally_report(candy.read_csv_inferred(spark, path))
    rows = report.totals.collect()
    assert report.groups == len(rows)
    assert report.totals.columns == ["State", "Color", "total"]
    expected = duck(sf_dir).execute(candy.TALLY_BY_STATE_COLOR_SQL).fetchall()
    assert as_bag(rows) == as_bag(expected)
    totals = [r["total"] for r in rows if r["total"] is not None]
    assert totals == sorted(totals, reverse=True)


def test_three_schema_modes_agree_on_rows(spark, sf_dir):
    path = os.path.join(scratch(), "trips")
    write_csv(load_table(spark, sf_dir, "bike_trips"), path)
    report = bikes.schema_mode_report(spark, path).collect()
    n = load_table(spark, sf_dir, "bike_trips").count()
    assert {r["row_count"] for r in report} == {n}
    declared = [t.split()[1].lower() for t in TRIPS_DDL.split(", ")]
    for mode in ("struct", "ddl"):
        types = [r["data_type"] for r in sorted(report, key=lambda r: r["position"])
                 if r["mode"] == mode]
        assert types == declared
    assert all(r["nullable"] for r in report)


def test_json_ingest_binds_and_names_missing_field(spark, sf_dir):
    path = os.path.join(scratch(), "json")
    readings = load_table(spark, sf_dir, "device_readings")
    write_json(readings, path)
    bound = devices.ingest_json_readings(spark, path)
    assert bound.schema == readings.schema
    assert as_bag(bound.collect()) == as_bag(readings.collect())
    broken = os.path.join(scratch(), "json")
    write_json(readings.drop("humidity"), broken)
    with pytest.raises(RecordBindingError) as err:
        devices.ingest_json_readings(spark, broken)
    assert err.value.field == "humidity"


def test_object_store_reader_takes_caller_credentials(spark, sf_dir):
    path = os.path.join(scratch(), "flights")
    flights_df = load_table(spark, sf_dir, "flight_delays")
    write_csv(flights_df, path)
    # Made-up key pair for the test; nothing is contacted for a file:// URI.
    auth = ObjectStoreAuth.keys("test-access-key", "test-secret-key")
    assert auth.options()["fs.s3a.access.key"] == "test-access-key"
    got = flights.object_store_scan(spark, f"file://{path}", ObjectStoreAuth.anonymous())
    assert as_bag(got.collect()) == as_bag(flights_df.collect())
    assert read_object_store(spark, f"file://{path}", "csv", auth,
                             "date STRING, delay INT, distance INT, origin STRING, "
                             "destination STRING").count() == flights_df.count()


def test_calls_ingest_collapses_copies_and_reruns_replace(spark, sf_dir):
    src = os.path.join(scratch(), "calls")
    write_csv(load_table(spark, sf_dir, "fire_calls"), src)
    out = os.path.join(scratch(), "ingested")
    fire.ingest_calls(spark, src, out)
    again = fire.ingest_calls(spark, src, out).collect()
    expected = duck(sf_dir).execute(fire.FIRE_CALLS_INGEST_SQL).fetchall()
    assert as_bag(again) == as_bag(expected)


def test_trips_quarantine_holds_every_invalid_row(spark, odd_dir):
    out = os.path.join(scratch(), "trips")
    result = bikes.ingest_trips(spark, load_table(spark, odd_dir, "bike_trips"), out)
    raw = load_table(spark, odd_dir, "bike_trips")
    invalid = bikes.classify_trips(raw).where(F.col("reason").isNotNull()).count()
    assert result.quarantine.count() == invalid
    assert result.quarantine.where(F.col("reason").isNull()).count() == 0
    valid_rows = result.valid.count()
    rerun = bikes.ingest_trips(spark, raw, out)
    assert rerun.valid.count() == valid_rows


def test_managed_table_rerun_in_same_session(spark, sf_dir):
    first = fire.top_neighborhoods_from_table(spark, sf_dir, table="calls_rerun").collect()
    second = fire.top_neighborhoods_from_table(spark, sf_dir, table="calls_rerun").collect()
    assert first == second and len(first) == 10


def test_flight_exports_are_readable_in_every_format(spark, sf_dir):
    out = os.path.join(scratch(), "export")
    paths = flights.export_flights(spark, load_table(spark, sf_dir, "flight_delays"), out)
    parquet = spark.read.parquet(paths["parquet"])
    for fmt in ("json", "json_lz4"):
        back = spark.read.schema(flights.EXPORT_DDL).json(paths[fmt])
        assert as_bag(back.collect()) == as_bag(parquet.collect())
    assert any(".lz4" in name for name in os.listdir(paths["json_lz4"]))
    leap = parquet.where(F.col("date").isNull()).count()
    expected = duck(sf_dir).execute(
        "SELECT COUNT(*) FROM flight_delays WHERE substr(date, 1, 4) = '0229'").fetchone()[0]
    assert leap >= expected


def test_ingests_of_empty_inputs_return_empty_tables(spark, sf_dir):
    from campusflow.streaming import jobs
    src = os.path.join(scratch(), "calls")
    write_csv(load_table(spark, sf_dir, "fire_calls").limit(0), src)
    assert fire.ingest_calls(spark, src, os.path.join(scratch(), "out")).count() == 0
    landing = scratch()
    load_table(spark, sf_dir, "device_readings").limit(0).write.mode("append").json(landing)
    table = jobs.ingest_readings(spark, landing, scratch())
    assert table.count() == 0 and table.columns[-1] == "event_time"


def test_jobs_run_on_raw_csv_and_json_tables(spark, sf_dir):
    raw = scratch()
    write_csv(load_table(spark, sf_dir, "flight_delays"), os.path.join(raw, "flight_delays.csv"))
    write_json(load_table(spark, sf_dir, "device_readings"),
               os.path.join(raw, "device_readings.json"))
    assert (as_bag(flights.delay_bands(spark, raw).collect())
            == as_bag(flights.delay_bands(spark, sf_dir).collect()))
    assert (as_bag(devices.co2_by_country(spark, raw).collect())
            == as_bag(devices.co2_by_country(spark, sf_dir).collect()))
    with pytest.raises(Exception):
        load_table(spark, raw, "fire_calls")


def test_a_table_without_a_declared_column_is_an_error(spark, sf_dir, tmp_path):
    load_table(spark, sf_dir, "flight_delays").drop("delay").write.parquet(f"{tmp_path}/flight_delays.parquet")
    with pytest.raises(ValueError, match="flight_delays has no column delay"):
        load_table(spark, str(tmp_path), "flight_delays")
