"""Device alerts and sessions over feeds cut into files in different ways."""

import pytest
from pyspark.sql import functions as F

from campusflow.sources.tables import load_table
from campusflow.streaming import device_watch
from tests.conftest import as_bag, duck

HOUR = 3_600_000


def land(feed, folder, start, end):
    part = feed.where((F.col("arrived") >= start) & (F.col("arrived") < end))
    part.repartition(2).write.mode("append").parquet(folder)


def test_alerts_survive_stops_between_any_rows(spark, tmp_path):
    """Times are made up: exactly at the limit, just beyond it, and repeated rows."""
    sent = {1: [0, 5, 10, 20 * HOUR + 10, 50 * HOUR], 2: [0, 10 * HOUR, 20 * HOUR, 30 * HOUR + 1, 30 * HOUR + 1, 70 * HOUR],
            3: [60 * HOUR + 1], 4: [60 * HOUR], 5: [60 * HOUR - 1, 70 * HOUR]}
    feed = spark.createDataFrame([(at, d, 0, "x", 1, 1) for d, times in sent.items() for at in times],
                                 "arrived BIGINT, device_id BIGINT, timestamp BIGINT, cn STRING, temp BIGINT, c02_level BIGINT")
    expected = [(1, 10 * HOUR + 10, "offline"), (1, 20 * HOUR + 10, "online"), (1, 30 * HOUR + 10, "offline"), (1, 50 * HOUR, "online"),
                (1, 60 * HOUR, "offline"), (2, 30 * HOUR, "offline"), (2, 30 * HOUR + 1, "online"), (2, 40 * HOUR + 1, "offline"),
                (2, 70 * HOUR, "online"), (5, 70 * HOUR - 1, "offline"), (5, 70 * HOUR, "online")]
    for name, cuts in (("whole", [0, 99 * HOUR]), ("cut", [0, 6, 20 * HOUR, 30 * HOUR + 1, 45 * HOUR, 60 * HOUR, 60 * HOUR + 1, 99 * HOUR])):
        for start, end in zip(cuts, cuts[1:]):
            land(feed, f"{tmp_path}/{name}", start, end)
            found = device_watch.offline_alerts(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-work", max_hours=10,
                                                pattern="*.parquet", state_partitions=2)
        rows = found.select("device_id", F.unix_millis("reported_at"), "event").collect()
        # Devices 3 and 4 were last heard of less than the limit before the feed ends.
        assert as_bag(rows) == as_bag(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_feed(spark, sf_dir, name):
    folder = sf_dir.replace("sf0.01", name)
    for job, sql in ((device_watch.device_offline_alerts, device_watch.DEVICE_OFFLINE_ALERTS_SQL),
                     (device_watch.device_sessions_stream, device_watch.DEVICE_SESSIONS_STREAM_SQL)):
        rows = job(spark, folder).collect()
        assert rows and as_bag(rows) == as_bag(duck(folder).execute(sql).fetchall())


def test_sessions_do_not_depend_on_the_order_of_files(spark, sf_dir, tmp_path):
    feed = load_table(spark, sf_dir, "reading_feed")
    parts = feed.withColumn("part", F.pmod(F.xxhash64("timestamp", "device_id"), F.lit(3)))
    for part in (2, 0, 1):  # neither by time nor by arrival
        parts.where(F.col("part") == part).drop("part").write.mode("append").parquet(f"{tmp_path}/feed")
        found = device_watch.device_sessions(spark, f"{tmp_path}/feed", f"{tmp_path}/work", pattern="*.parquet", state_partitions=2)
    assert as_bag(found.collect()) == as_bag(duck(sf_dir).execute(device_watch.DEVICE_SESSIONS_STREAM_SQL).fetchall())
