"""The streaming jobs.

Each job reads a landing folder (``folder`` plus an optional file-name
``pattern``), keeps its progress and state under ``work_dir/checkpoint``,
and returns the current result once all available input is processed.
Calling a job again with the same ``work_dir`` resumes it: files already
processed are not read again and no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.expressions import (delay_band, epoch_millis_to_instant,
                                              iso_week_of, parse_date, year_of)
from campusflow.session import run_dir
from campusflow.sources.schemas import CALLS_DDL, FEED_DDL, FLIGHTS_DDL, READINGS_DDL
from campusflow.sources.tables import table_path
from campusflow.streaming.runner import (BATCH_COLUMN, arriving_files, read_batches,
                                         run_running_aggregate, run_until_caught_up)


def ingest_readings(spark: SparkSession, folder: str, work_dir: str,
                    pattern: str | None = None, fmt: str = "json",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving reading files to a Parquet table, exactly once.

    The file sink records each committed batch in its own log, so a restart
    neither loses nor repeats a file's rows; reading the table back goes
    through that log.
    """
    readings = arriving_files(spark, folder, fmt, READINGS_DDL, pattern,
                              max_files_per_trigger)
    out = readings.withColumn("event_time", epoch_millis_to_instant("timestamp"))
    table = f"{work_dir}/table"
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    run_until_caught_up(writer)
    return spark.read.schema(out.schema).parquet(table)


def co2_running_totals(spark: SparkSession, folder: str, work_dir: str,
                       pattern: str | None = None, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 50,
                       state_partitions: int | None = None) -> DataFrame:
    """Running total CO2 per country."""
    readings = arriving_files(spark, folder, fmt, READINGS_DDL, pattern,
                              max_files_per_trigger)
    agg = readings.groupBy("cn").agg(F.sum("c02_level").alias("total_c02_level"))
    return run_running_aggregate(agg, ["cn"], f"{work_dir}/result",
                                 f"{work_dir}/checkpoint", compact_every=compact_every,
                                 state_partitions=state_partitions)


def weekly_dispatch_counts(spark: SparkSession, folder: str, work_dir: str,
                           pattern: str | None = None, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None,
                           compact_every: int = 50,
                           dedup_horizon: str | None = None,
                           state_partitions: int | None = None) -> DataFrame:
    """Running count of distinct dispatches per year and ISO week.

    A ``RowID`` seen before -- in this batch or any earlier one -- is not
    counted again; the set of seen ids is operator state in the checkpoint.
    That state grows with the number of dispatches.  With ``dedup_horizon``
    (e.g. ``"30 days"``) an id is remembered only until the call date
    watermark -- the latest call date seen minus the horizon -- passes it,
    which bounds the state; a copy arriving later than that counts again.
    """
    calls = arriving_files(spark, folder, fmt, CALLS_DDL, pattern, max_files_per_trigger)
    parsed = parse_date("CallDate")
    dated = calls.select("RowID", parsed.alias("d")).where(F.col("d").isNotNull())
    if dedup_horizon:
        dated = (dated.withColumn("call_time", F.col("d").cast("timestamp"))
                 .withWatermark("call_time", dedup_horizon)
                 .dropDuplicatesWithinWatermark(["RowID"]))
    else:
        dated = dated.dropDuplicates(["RowID"])
    agg = (dated.groupBy(year_of("d").alias("CallYear"),
                         iso_week_of("d").alias("CallWeekInTheYear"))
           .agg(F.count(F.lit(1)).alias("count")))
    return run_running_aggregate(agg, ["CallYear", "CallWeekInTheYear"],
                                 f"{work_dir}/result", f"{work_dir}/checkpoint",
                                 compact_every=compact_every,
                                 state_partitions=state_partitions)


def band_counts(spark: SparkSession, folder: str, work_dir: str,
                pattern: str | None = None, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                compact_every: int = 50,
                state_partitions: int | None = None) -> DataFrame:
    """Running count of flights per origin and delay band."""
    flights = arriving_files(spark, folder, fmt, FLIGHTS_DDL, pattern,
                             max_files_per_trigger)
    agg = (flights.groupBy("origin", delay_band("delay").alias("Flight_Delays"))
           .agg(F.count(F.lit(1)).alias("count")))
    return run_running_aggregate(agg, ["origin", "Flight_Delays"],
                                 f"{work_dir}/result", f"{work_dir}/checkpoint",
                                 compact_every=compact_every,
                                 state_partitions=state_partitions)


def low_battery_alerts(spark: SparkSession, folder: str, work_dir: str,
                       threshold: int = 3, pattern: str | None = None,
                       fmt: str = "parquet",
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 50,
                       state_partitions: int | None = None) -> DataFrame:
    """Per device with a low reading: first low event time and number of low readings.

    Besides the running state, each device raises one alert, written to
    ``work_dir/alerts`` in the batch where it first reports low.  The state
    notes the time of a device's first and latest batch; they are equal in the
    first one only, so earlier alerts are never read again.  A replayed batch has
    its old time and rewrites its own alert folder.
    """
    readings = arriving_files(spark, folder, fmt, READINGS_DDL, pattern,
                              max_files_per_trigger)
    low = readings.where(F.col("battery_level") < F.lit(threshold)).withColumn("batch_time", F.current_timestamp())
    agg = (low.groupBy("device_id")
           .agg(F.min("timestamp").alias("first_low_ts"),
                F.count(F.lit(1)).alias("low_readings"),
                F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("latest_batch")))
    alerts_dir = f"{work_dir}/alerts"

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("first_batch = latest_batch").select("device_id", "first_low_ts")
        fresh.write.mode("overwrite").parquet(f"{alerts_dir}/{BATCH_COLUMN}={batch_id}")

    return run_running_aggregate(agg, ["device_id"], f"{work_dir}/result",
                                 f"{work_dir}/checkpoint", extra=raise_alerts,
                                 compact_every=compact_every,
                                 state_partitions=state_partitions).drop("first_batch", "latest_batch")


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Alerts raised so far by ``low_battery_alerts``, one per device."""
    return read_batches(spark, f"{work_dir}/alerts")


def finalized_hourly_averages(spark: SparkSession, folder: str, work_dir: str,
                              lateness_hours: int = 2, pattern: str | None = None,
                              fmt: str = "parquet", state_partitions: int | None = None) -> DataFrame:
    """Hourly country averages, each final once its hour and the allowance are over.

    A reading counts if it arrived less than ``lateness_hours`` after the end
    of its hour; later ones are stored in ``work_dir/late``.  That depends on
    the reading alone, not on how the feed is cut into files.  A device whose
    clock runs ahead reports a time after the arrival; its reading counts in
    the hour in which it arrived, so one such clock can't close hours that
    others still report for.  Hours still open when the feed breaks off stay in
    the stream's state.  Files must come in order of arrival.
    """
    feed = arriving_files(spark, folder, fmt, FEED_DDL, pattern)
    timed = feed.withColumn("event_time", epoch_millis_to_instant(F.least("timestamp", "arrived")))
    hour_end = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    in_time = (epoch_millis_to_instant("arrived")
               < hour_end + F.expr(f"INTERVAL {int(lateness_hours)} HOURS"))
    late = (timed.where(~in_time)
            .writeStream.format("parquet").outputMode("append")
            .option("path", f"{work_dir}/late").option("checkpointLocation", f"{work_dir}/late-checkpoint"))
    run_until_caught_up(late)

    agg = (timed.withWatermark("event_time", f"{int(lateness_hours)} hours")
           .where(in_time)
           .groupBy("cn", F.window("event_time", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                F.avg("c02_level").alias("avg_c02_level"))
           .select("cn", F.col("w.start").alias("window_start"), "readings",
                   "avg_temp", "avg_c02_level"))
    table = f"{work_dir}/table"
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("path", table)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    run_until_caught_up(writer, spark=spark, state_partitions=state_partitions)
    return spark.read.schema(agg.schema).parquet(table)


def counts_per_run(spark: SparkSession, folder: str, work_dir: str, pattern: str | None = None,
                   fmt: str = "parquet", state_partitions: int | None = None) -> DataFrame:
    """Running count of readings per country, recorded after every run.

    Each call is one run: it goes on from the stored progress, reads the files
    that have come since, and stops.  Returns ``run, cn, readings`` for this
    run and all before it.
    """
    counts = (arriving_files(spark, folder, fmt, FEED_DDL, pattern)
              .groupBy("cn").agg(F.count(F.lit(1)).alias("readings")))
    current = run_running_aggregate(counts, ["cn"], f"{work_dir}/result", f"{work_dir}/checkpoint",
                                    state_partitions=state_partitions)
    history = f"{work_dir}/runs"
    earlier = read_batches(spark, history)
    run = 1 if earlier is None else earlier.agg(F.max("run")).first()[0] + 1
    current.write.parquet(f"{history}/run={run}")
    return (spark.read.schema("run INT, cn STRING, readings BIGINT").parquet(history)
            .select("run", "cn", "readings"))


# ---- jobs over a data folder -------------------------------------------------------

def table_landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream dataset ``name`` from: (folder, file-name pattern).

    A table stored as a folder of part files is streamed as that folder; a
    table stored as a single ``<name>.parquet`` file is streamed from the
    data folder, narrowed to that file name.
    """
    path = table_path(data_dir, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return data_dir, f"{name}.parquet"
    return path, None


def co2_stream_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total CO2 per country over the readings read as a stream."""
    folder, pattern = table_landing(spark, data_dir, "device_readings")
    return co2_running_totals(spark, folder, run_dir(spark, "co2-stream"), pattern=pattern)


def calls_stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-dispatch counts per year and ISO week over the calls stream."""
    folder, pattern = table_landing(spark, data_dir, "fire_calls")
    return weekly_dispatch_counts(spark, folder, run_dir(spark, "calls-stream"),
                                  pattern=pattern)


def delay_band_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running flight counts per origin and delay band over the flights stream."""
    folder, pattern = table_landing(spark, data_dir, "flight_delays")
    return band_counts(spark, folder, run_dir(spark, "bands-stream"), pattern=pattern)


def low_battery_alert_stream(spark: SparkSession, data_dir: str,
                             threshold: int = 3) -> DataFrame:
    """Low-battery state per device over the readings stream."""
    folder, pattern = table_landing(spark, data_dir, "device_readings")
    return low_battery_alerts(spark, folder, run_dir(spark, "battery-stream"),
                              threshold, pattern=pattern)


# ---- expected final results as SQL (views named after the tables) -----------

CO2_STREAM_BY_COUNTRY_SQL = """
SELECT cn, CAST(SUM(c02_level) AS BIGINT) AS total_c02_level FROM device_readings GROUP BY cn
"""

CALLS_STREAM_WEEKLY_COUNTS_SQL = """
WITH d AS (SELECT RowID, CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                             THEN try_strptime(CallDate, '%m/%d/%Y')::DATE END AS d
           FROM fire_calls)
SELECT CAST(year(d) AS INTEGER) AS CallYear, CAST(weekofyear(d) AS INTEGER) AS CallWeekInTheYear,
       COUNT(DISTINCT RowID) AS count
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""

DELAY_BAND_STREAM_COUNTS_SQL = """
SELECT origin,
       CASE WHEN delay > 360 THEN 'Very Long Delays'
            WHEN delay > 120 AND delay < 360 THEN 'Long Delays'
            WHEN delay > 60 AND delay < 120 THEN 'Short Delays'
            WHEN delay > 0 AND delay < 60 THEN 'Tolerable Delays'
            WHEN delay = 0 THEN 'No Delays'
            ELSE 'Early' END AS Flight_Delays,
       COUNT(*) AS count
FROM flight_delays GROUP BY 1, 2
"""

LOW_BATTERY_ALERT_STREAM_SQL = """
SELECT device_id, MIN(timestamp) AS first_low_ts, COUNT(*) AS low_readings
FROM device_readings WHERE battery_level < 3 GROUP BY device_id
"""

LATE_READING_WATERMARK_STREAM_SQL = """
WITH feed AS (SELECT *, least(timestamp, arrived) AS t FROM reading_feed),
     hours AS (SELECT *, t - t % 3600000 + 3600000 AS hour_end FROM feed)
SELECT cn, make_timestamp((hour_end - 3600000) * 1000) AS window_start, COUNT(*) AS readings,
       AVG(temp) AS avg_temp, AVG(c02_level) AS avg_c02_level
FROM hours
WHERE arrived < hour_end + 2 * 3600000 AND hour_end <= (SELECT MAX(t) FROM feed) - 2 * 3600000
GROUP BY cn, hour_end
"""

STREAM_RESTART_COUNTS_SQL = """
SELECT 1 AS run, cn, COUNT(*) AS readings FROM reading_feed WHERE arrived < 1458086400000 GROUP BY cn
UNION ALL
SELECT 2, cn, COUNT(*) FROM reading_feed GROUP BY cn
"""

DEVICE_READINGS_STREAM_INGEST_SQL = """
SELECT *, make_timestamp(timestamp * 1000) AS event_time FROM device_readings
"""
