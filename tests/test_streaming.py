"""Streams resumed after a stop: no lost rows, no double counting, one alert each."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from campusflow.sources.schemas import FEED_DDL
from campusflow.streaming import jobs
from campusflow.sources.tables import load_table
from tests.conftest import as_bag, duck


def _land(df, folder: str, name: str) -> None:
    """Drop one file of rows into a landing folder, as an arriving file."""
    tmp = tempfile.mkdtemp(prefix="campusflow-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _split(df, parts: int):
    keyed = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % parts)
    return [keyed.where(F.col("_p") == i).drop("_p") for i in range(parts)]


def test_co2_totals_survive_restart(spark, sf_dir):
    readings = load_table(spark, sf_dir, "device_readings")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    pieces = _split(readings, 3)
    _land(pieces[0], landing, "a")
    jobs.co2_running_totals(spark, landing, work)
    _land(pieces[1], landing, "b")
    _land(pieces[2], landing, "c")
    final = jobs.co2_running_totals(spark, landing, work, max_files_per_trigger=1)
    again = jobs.co2_running_totals(spark, landing, work)
    expected = duck(sf_dir).execute(jobs.CO2_STREAM_BY_COUNTRY_SQL).fetchall()
    assert as_bag(final.collect()) == as_bag(expected)
    assert as_bag(again.collect()) == as_bag(expected)


def test_compacted_totals_equal_uncompacted(spark, sf_dir):
    flights_df = load_table(spark, sf_dir, "flight_delays")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    pieces = _split(flights_df, 4)
    for i, piece in enumerate(pieces[:2]):
        _land(piece, landing, f"p{i}")
    jobs.band_counts(spark, landing, work, max_files_per_trigger=1, compact_every=1)
    for i, piece in enumerate(pieces[2:], start=2):
        _land(piece, landing, f"p{i}")
    final = jobs.band_counts(spark, landing, work, max_files_per_trigger=1, compact_every=1)
    assert os.path.isdir(os.path.join(work, "result", "snapshots"))
    expected = duck(sf_dir).execute(jobs.DELAY_BAND_STREAM_COUNTS_SQL).fetchall()
    assert as_bag(final.collect()) == as_bag(expected)


def test_weekly_counts_ignore_copies_arriving_later(spark, sf_dir):
    calls = load_table(spark, sf_dir, "fire_calls")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(calls, landing, "first")
    jobs.weekly_dispatch_counts(spark, landing, work)
    _land(calls.limit(500), landing, "copies")
    final = jobs.weekly_dispatch_counts(spark, landing, work)
    expected = duck(sf_dir).execute(jobs.CALLS_STREAM_WEEKLY_COUNTS_SQL).fetchall()
    assert as_bag(final.collect()) == as_bag(expected)


def test_low_battery_alerts_once_per_device(spark, sf_dir):
    readings = load_table(spark, sf_dir, "device_readings")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, piece in enumerate(_split(readings, 3)):
        _land(piece, landing, f"part{i}")
        state = jobs.low_battery_alerts(spark, landing, work)
    expected = duck(sf_dir).execute(jobs.LOW_BATTERY_ALERT_STREAM_SQL).fetchall()
    assert as_bag(state.collect()) == as_bag(expected)
    alerts = jobs.read_alerts(spark, work)
    assert alerts.count() == alerts.select("device_id").distinct().count() == len(expected)


def test_file_ingest_appends_each_file_once(spark, sf_dir):
    readings = load_table(spark, sf_dir, "device_readings")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    first, second = _split(readings, 2)
    first.write.mode("append").json(landing)
    jobs.ingest_readings(spark, landing, work)
    second.write.mode("append").json(landing)
    table = jobs.ingest_readings(spark, landing, work, pattern="*.json")
    expected = duck(sf_dir).execute(jobs.DEVICE_READINGS_STREAM_INGEST_SQL).fetchall()
    assert as_bag(table.collect()) == as_bag(expected)


def test_watermark_drops_readings_behind_closed_windows(spark):
    hour = 3_600_000
    base = 1_456_790_400_000
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()

    def land(name, *readings):
        rows = [(arrived, 1, measured, "Land", temp, 1000) for arrived, measured, temp in readings]
        _land(spark.createDataFrame(rows, FEED_DDL), landing, name)
        return jobs.finalized_hourly_averages(spark, landing, work, lateness_hours=2)

    # The second reading's clock is three days ahead; it counts on arrival.
    land("a", (base, base, 10), (base + 60_000, base + 72 * hour, 30), (base + 10 * hour, base + 10 * hour, 20))
    # A reading for the first hour arriving after its window closed.
    out = land("b", (base + 11 * hour, base + 60_000, 99), (base + 20 * hour, base + 20 * hour, 40))
    assert sorted((r.readings, r.avg_temp) for r in out.collect()) == [(1, 20.0), (2, 20.0)]
    late = spark.read.parquet(f"{work}/late").collect()
    assert [r.temp for r in late] == [99]


def test_every_feed_reading_is_final_late_or_still_open(spark, sf_dir):
    feed = load_table(spark, sf_dir, "reading_feed")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    middle = int(feed.approxQuantile("arrived", [0.5], 0.01)[0])
    for name, part in (("a", feed.where(F.col("arrived") < middle)), ("b", feed.where(F.col("arrived") >= middle))):
        _land(part, landing, name)
        windows = jobs.finalized_hourly_averages(spark, landing, work)
    con = duck(sf_dir)
    assert as_bag(windows.collect()) == as_bag(con.execute(jobs.LATE_READING_WATERMARK_STREAM_SQL).fetchall())
    still_open = con.execute("""
        WITH feed AS (SELECT arrived, least(timestamp, arrived) AS t FROM reading_feed),
             hours AS (SELECT *, t - t % 3600000 + 3600000 AS hour_end FROM feed)
        SELECT COUNT(*) FROM hours WHERE arrived < hour_end + 7200000
          AND hour_end > (SELECT MAX(t) FROM feed) - 7200000""").fetchone()[0]
    final = windows.agg(F.sum("readings")).first()[0]
    assert final + spark.read.parquet(f"{work}/late").count() + still_open == feed.count()


def test_counts_are_recorded_after_each_run(spark):
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(spark.createDataFrame([(1, 1, 1, "A", 1, 1), (2, 1, 2, None, 1, 1)], FEED_DDL), landing, "a")
    jobs.counts_per_run(spark, landing, work)
    _land(spark.createDataFrame([(3, 1, 3, "A", 1, 1)], FEED_DDL), landing, "b")
    counts = jobs.counts_per_run(spark, landing, work)
    assert as_bag(counts.collect()) == as_bag([(1, "A", 1), (1, None, 1), (2, "A", 2), (2, None, 1)])


def test_table_stored_as_folder_streams_whole(spark, sf_dir):
    data_dir = tempfile.mkdtemp()
    flights_df = load_table(spark, sf_dir, "flight_delays")
    flights_df.repartition(3).write.parquet(os.path.join(data_dir, "flight_delays.parquet"))
    folder, pattern = jobs.table_landing(spark, data_dir, "flight_delays")
    assert pattern is None and folder.endswith("flight_delays.parquet")
    got = jobs.delay_band_stream_counts(spark, data_dir)
    expected = duck(sf_dir).execute(jobs.DELAY_BAND_STREAM_COUNTS_SQL).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)
    single = jobs.table_landing(spark, sf_dir, "flight_delays")
    assert single == (sf_dir, "flight_delays.parquet")


def test_bounded_dedup_matches_exact_when_copies_arrive_in_time(spark, sf_dir):
    calls = load_table(spark, sf_dir, "fire_calls")
    landing, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(calls, landing, "all")
    got = jobs.weekly_dispatch_counts(spark, landing, work, dedup_horizon="3650 days")
    expected = duck(sf_dir).execute(jobs.CALLS_STREAM_WEEKLY_COUNTS_SQL).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)
