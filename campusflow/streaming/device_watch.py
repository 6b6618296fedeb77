"""Streams that follow single devices over the live feed: when they fall silent, and their sessions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campusflow.functions.expressions import epoch_millis_to_instant
from campusflow.session import run_dir
from campusflow.sources.schemas import FEED_DDL
from campusflow.streaming.jobs import table_landing
from campusflow.streaming.runner import arriving_files, run_running_aggregate, run_until_caught_up

HOUR_MS = 3_600_000
REPORTS = "device_id BIGINT, at BIGINT, event STRING"


def reports_of_device(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, quiet_ms: int) -> Iterator[pd.DataFrame]:
    """Reports of one device from its new rows, or from its timer.

    The state holds the latest arrival and whether the device is reported
    offline.  The timer is set a millisecond early, as the stream's clock runs a
    millisecond behind the feed.
    """
    latest, offline = state.get if state.exists else (None, False)
    reports = []
    if state.hasTimedOut:
        reports.append((latest + quiet_ms, "offline"))
        state.update((latest, True))
    else:
        # Only the gaps matter, so each part of a large batch is reduced to its different times.
        times = np.unique(np.concatenate([batch["arrived"].unique() for batch in batches])).tolist()
        for at in times:
            if latest is not None and at > latest + quiet_ms:
                reports += [] if offline else [(latest + quiet_ms, "offline")]
                reports.append((at, "online"))
                offline = False
            latest = at if latest is None else max(latest, at)
        state.update((latest, offline))
        if not offline:
            state.setTimeoutTimestamp(max(latest + quiet_ms - 1, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"device_id": key[0], "at": [r[0] for r in reports], "event": [r[1] for r in reports]})


def offline_alerts(spark: SparkSession, folder: str, work_dir: str, max_hours: float = 120, pattern: str | None = None,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Report each device that sent nothing for more than ``max_hours``, and its return.

    The feed's own times of arrival are the clock: a quiet device is reported
    as soon as any device sends something later than its time limit.  Files must
    come in order of arrival; within a batch the order of rows makes no
    difference, nor do repeated rows.  Reports are appended to a table that
    records its batches, so a restart neither repeats nor loses any.  Returns
    ``device_id``, ``reported_at`` and ``event``.
    """
    quiet_ms = int(max_hours * HOUR_MS)
    feed = (arriving_files(spark, folder, fmt, FEED_DDL, pattern, max_files_per_trigger)
            .select("device_id", "arrived", epoch_millis_to_instant("arrived").alias("clock"))
            .withWatermark("clock", "1 millisecond"))
    reports = feed.groupBy("device_id").applyInPandasWithState(
        lambda key, batches, state: reports_of_device(key, batches, state, quiet_ms), REPORTS,
        "latest BIGINT, offline BOOLEAN", "append", GroupStateTimeout.EventTimeTimeout)
    out = reports.select("device_id", epoch_millis_to_instant("at").alias("reported_at"), "event")
    writer = (out.writeStream.format("parquet").outputMode("append").option("path", f"{work_dir}/reports")
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    run_until_caught_up(writer, spark=spark, state_partitions=state_partitions)
    return spark.read.schema(out.schema).parquet(f"{work_dir}/reports")


def device_sessions(spark: SparkSession, folder: str, work_dir: str, gap_hours: float = 24, pattern: str | None = None,
                    fmt: str = "parquet", max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Sessions of each device: readings less than ``gap_hours`` apart.

    The stream keeps one part of a session per device and hour, or per gap if
    that is shorter: readings in it always belong together.  A late reading
    changes only its own part, whatever sessions it joins, and no state spans
    more than an hour.  Parts are joined into sessions when the result is read.
    """
    gap_ms = int(gap_hours * HOUR_MS)
    part = F.floor(F.col("timestamp") / min(gap_ms, HOUR_MS)).alias("part")
    parts = (arriving_files(spark, folder, fmt, FEED_DDL, pattern, max_files_per_trigger).groupBy("device_id", part)
             .agg(F.collect_set("timestamp").alias("times"), F.max("temp").alias("temp"), F.max("c02_level").alias("c02_level"))
             .select("device_id", "part", F.array_min("times").alias("first"), F.array_max("times").alias("last"),
                     F.size("times").alias("readings"), "temp", "c02_level"))
    found = run_running_aggregate(parts, ["device_id", "part"], f"{work_dir}/result", f"{work_dir}/checkpoint",
                                  state_partitions=state_partitions)
    in_time = Window.partitionBy("device_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) >= gap_ms, F.lit(True))
    return (found.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_time))
            .groupBy("device_id", "session").agg(
                epoch_millis_to_instant(F.min("first")).alias("session_start"), epoch_millis_to_instant(F.max("last")).alias("session_end"),
                F.sum("readings").alias("readings"), F.max("temp").alias("max_temp"), F.max("c02_level").alias("max_c02_level"))
            .drop("session"))


# ---- jobs over a data folder -------------------------------------------------------

def device_offline_alerts(spark: SparkSession, data_dir: str, max_hours: float = 120) -> DataFrame:
    """When each device went quiet and when it was back, from the feed read as a stream."""
    folder, pattern = table_landing(spark, data_dir, "reading_feed")
    return offline_alerts(spark, folder, run_dir(spark, "offline-alerts"), max_hours, pattern)


def device_sessions_stream(spark: SparkSession, data_dir: str, gap_hours: float = 24) -> DataFrame:
    """Each device's sessions of activity, from the feed read as a stream."""
    folder, pattern = table_landing(spark, data_dir, "reading_feed")
    return device_sessions(spark, folder, run_dir(spark, "device-sessions"), gap_hours, pattern)


# ---- expected final results as SQL, over view reading_feed ------------------------------------

DEVICE_OFFLINE_ALERTS_SQL = """
WITH gaps AS (
    SELECT device_id, arrived, lead(arrived) OVER (PARTITION BY device_id ORDER BY arrived) AS next, MAX(arrived) OVER () AS ends
    FROM (SELECT DISTINCT device_id, arrived FROM reading_feed)),
quiet AS (SELECT * FROM gaps WHERE coalesce(next, ends) > arrived + 120 * 3600000)
SELECT device_id, make_timestamp((arrived + 120 * 3600000) * 1000) AS reported_at, 'offline' AS event FROM quiet
UNION ALL SELECT device_id, make_timestamp(next * 1000), 'online' FROM quiet WHERE next IS NOT NULL
"""

DEVICE_SESSIONS_STREAM_SQL = """
WITH steps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS gap FROM reading_feed),
numbered AS (
    SELECT *, SUM(CASE WHEN gap IS NULL OR gap >= 24 * 3600000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session
    FROM steps)
SELECT device_id, make_timestamp(MIN(timestamp) * 1000) AS session_start, make_timestamp(MAX(timestamp) * 1000) AS session_end,
       COUNT(DISTINCT timestamp) AS readings, MAX(temp) AS max_temp, MAX(c02_level) AS max_c02_level
FROM numbered GROUP BY device_id, session
"""
