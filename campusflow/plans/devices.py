"""IoT sensor readings: thresholds, country aggregates and event-time windows.

Readings arrive roughly in time order, but some are hours late; every
event-time computation here uses the reading's own ``timestamp`` (epoch
milliseconds), never its position in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.expressions import epoch_millis_to_instant
from campusflow.operators.relational import min_row_by
from campusflow.operators.sketches import approx_distinct
from campusflow.session import run_dir
from campusflow.sources.files import read_json
from campusflow.sources.schemas import bind_record, struct_of, READINGS_DDL
from campusflow.sources.tables import load_table


# ---- DataFrame-level analyses ------------------------------------------------

def low_battery(readings: DataFrame, threshold: int = 3) -> DataFrame:
    return (readings.where(F.col("battery_level") < F.lit(threshold))
            .select("device_name", "battery_level"))


def co2_totals(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("cn")
            .agg(F.sum("c02_level").alias("total_c02_level"))
            .orderBy(F.desc("total_c02_level")))


def ranges(readings: DataFrame) -> DataFrame:
    aggs = []
    for c in ("temp", "battery_level", "c02_level", "humidity"):
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return readings.agg(*aggs)


def country_averages(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("cn")
            .agg(F.avg("temp").alias("avg_temp"),
                 F.avg("c02_level").alias("avg_c02_level"),
                 F.avg("humidity").alias("avg_humidity"))
            .orderBy(F.asc_nulls_first("avg_temp"), F.asc_nulls_first("avg_c02_level"),
                     F.asc_nulls_first("avg_humidity"), F.asc_nulls_first("cn")))


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Each device's reading with the greatest timestamp.

    Ties on the timestamp go to the smallest battery level, then CO2,
    temperature and humidity, NULLs last.  Exact copies are one reading.
    Computed as a mergeable arg-min, so a very chatty device does not
    concentrate its rows in one task.
    """
    order = [F.negative(F.col("timestamp"))]
    for c in ("battery_level", "c02_level", "temp", "humidity"):
        order += [F.col(c).isNull(), F.col(c)]
    order += [F.col("cn").isNull(), F.col("cn")]
    payload = ["timestamp", "cn", "battery_level", "c02_level", "temp", "humidity"]
    best = min_row_by(["device_id"], order, payload, readings)
    return best.select("device_id", "timestamp",
                       epoch_millis_to_instant("timestamp").alias("event_time"),
                       "cn", "battery_level", "c02_level", "temp", "humidity")


def hourly_averages(readings: DataFrame) -> DataFrame:
    """Readings, mean temperature and CO2 per country and UTC hour of event time."""
    window = F.window(epoch_millis_to_instant("timestamp"), "1 hour")
    return (readings.groupBy("cn", window.alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("temp").alias("avg_temp"),
                 F.avg("c02_level").alias("avg_c02_level"))
            .select("cn", F.col("w.start").alias("window_start"), "readings",
                    "avg_temp", "avg_c02_level"))


def distinct_devices_estimate(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("cn")
            .agg(approx_distinct("device_id").alias("approx_devices")))


def offending_countries(readings: DataFrame, threshold: float = 1200) -> DataFrame:
    return (readings.where(F.col("c02_level").isNotNull()).groupBy("cn")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("c02_level").alias("avg_c02_level"))
            .where(F.col("avg_c02_level") > F.lit(threshold))
            .orderBy(F.desc("avg_c02_level")))


# ---- jobs over a data folder ---------------------------------------------------

HOUR_MS = 3_600_000


def silences(readings: DataFrame, min_hours: float = 120) -> DataFrame:
    """Stretches longer than ``min_hours`` in which a device sent nothing.

    Time is cut into slots of ``min_hours``.  No silence fits between two
    readings of one slot, so the first and last reading per device and slot
    are enough; a device with very many readings is reduced before the shuffle.
    The stretch after a device's last reading runs to the latest reading of all.
    """
    slot_ms = max(1, int(min_hours * HOUR_MS))
    slots = (readings.groupBy("device_id", F.floor(F.col("timestamp") / slot_ms).alias("slot"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    in_order = Window.partitionBy("device_id").orderBy("slot")
    until = F.coalesce("next", readings.agg(F.max("timestamp")).scalar())
    hours = (until - F.col("last")) / F.lit(float(HOUR_MS))
    return (slots.select("device_id", "last", F.lead("first").over(in_order).alias("next"))
            .select("device_id", epoch_millis_to_instant("last").alias("silent_from"),
                    epoch_millis_to_instant("next").alias("silent_until"),
                    hours.alias("silent_hours"))
            .where(F.col("silent_hours") > F.lit(float(min_hours))))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "device_readings")


def low_battery_devices(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Readings with a battery level strictly below ``threshold``."""
    return low_battery(load_readings(spark, data_dir), threshold)


def co2_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 per country, highest first."""
    return co2_totals(load_readings(spark, data_dir))


def sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the minimum and maximum of four sensor columns."""
    return ranges(load_readings(spark, data_dir))


def sensor_averages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, CO2 and humidity per country, ascending."""
    return country_averages(load_readings(spark, data_dir))


def latest_reading_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent reading by event time."""
    return latest_per_device(load_readings(spark, data_dir))


def hourly_country_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time windows per country, late readings included."""
    return hourly_averages(load_readings(spark, data_dir))


def approx_devices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per country."""
    return distinct_devices_estimate(load_readings(spark, data_dir))


def co2_offending_countries(spark: SparkSession, data_dir: str,
                            threshold: float = 1200) -> DataFrame:
    """Countries whose mean CO2 exceeds ``threshold``, with their reading counts."""
    return offending_countries(load_readings(spark, data_dir), threshold)


def device_silences(spark: SparkSession, data_dir: str, min_hours: float = 120) -> DataFrame:
    """Long silences per device, to spot failing devices and lost connections."""
    return silences(load_readings(spark, data_dir), min_hours)


def ingest_json_readings(spark: SparkSession, json_path: str) -> DataFrame:
    """Read readings from JSON Lines with inferred types, bound to the record.

    Raises ``RecordBindingError`` naming the field when a record field is
    absent from the whole input or cannot widen to its declared type.
    """
    return bind_record(read_json(spark, json_path), struct_of(READINGS_DDL))


# ---- expected results as SQL, over a view named device_readings ---------------------------

DEVICE_SILENCES_SQL = """
WITH steps AS (SELECT device_id, timestamp AS t,
                      lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS next
               FROM (SELECT DISTINCT device_id, timestamp FROM device_readings)),
     gaps AS (SELECT *, (coalesce(next, (SELECT MAX(timestamp) FROM device_readings)) - t) / 3600000.0 AS hours
              FROM steps)
SELECT device_id, make_timestamp(t * 1000) AS silent_from, make_timestamp(next * 1000) AS silent_until,
       CAST(hours AS DOUBLE) AS silent_hours
FROM gaps WHERE hours > 120
"""

LOW_BATTERY_DEVICES_SQL = """
SELECT device_name, battery_level FROM device_readings WHERE battery_level < 3
"""

CO2_BY_COUNTRY_SQL = """
SELECT cn, CAST(SUM(c02_level) AS BIGINT) AS total_c02_level FROM device_readings
GROUP BY cn ORDER BY total_c02_level DESC
"""

SENSOR_RANGES_SQL = """
SELECT MIN(temp) AS min_temp, MAX(temp) AS max_temp,
       MIN(battery_level) AS min_battery_level, MAX(battery_level) AS max_battery_level,
       MIN(c02_level) AS min_c02_level, MAX(c02_level) AS max_c02_level,
       MIN(humidity) AS min_humidity, MAX(humidity) AS max_humidity
FROM device_readings
"""

SENSOR_AVERAGES_BY_COUNTRY_SQL = """
SELECT cn, AVG(temp) AS avg_temp, AVG(c02_level) AS avg_c02_level,
       AVG(humidity) AS avg_humidity
FROM device_readings GROUP BY cn
ORDER BY avg_temp NULLS FIRST, avg_c02_level NULLS FIRST, avg_humidity NULLS FIRST,
         cn NULLS FIRST
"""

LATEST_READING_PER_DEVICE_SQL = """
SELECT device_id, timestamp, make_timestamp(timestamp * 1000) AS event_time, cn,
       battery_level, c02_level, temp, humidity
FROM (SELECT *, row_number() OVER (
        PARTITION BY device_id
        ORDER BY timestamp DESC, battery_level ASC NULLS LAST, c02_level ASC NULLS LAST,
                 temp ASC NULLS LAST, humidity ASC NULLS LAST, cn ASC NULLS LAST) AS rn
      FROM device_readings)
WHERE rn = 1
"""

HOURLY_COUNTRY_AVERAGES_SQL = """
SELECT cn, make_timestamp((timestamp // 3600000) * 3600000000) AS window_start,
       COUNT(*) AS readings, AVG(temp) AS avg_temp, AVG(c02_level) AS avg_c02_level
FROM device_readings GROUP BY 1, 2
"""

FEED_RECONCILIATION_SQL = """
WITH archive AS (SELECT DISTINCT device_id, timestamp, temp, c02_level FROM device_readings),
feed AS (SELECT device_id, timestamp, temp, c02_level, MIN(arrived) AS arrived FROM reading_feed GROUP BY ALL),
readings AS (
    SELECT coalesce(a.timestamp, f.timestamp) AS t, a.timestamp IS NOT NULL AS kept, f.timestamp IS NOT NULL AS came, f.arrived
    FROM archive a FULL JOIN feed f USING (device_id, timestamp, temp, c02_level))
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, COUNT(*) FILTER (kept) AS archived, COUNT(*) FILTER (kept AND came) AS received,
       COUNT(*) FILTER (kept AND NOT came) AS missing, COUNT(*) FILTER (NOT kept) AS "unknown",
       COUNT(*) FILTER (kept AND came AND arrived > t + 3600000) AS late
FROM readings GROUP BY 1
"""

# Exact distinct devices per country; the estimate must stay within 5% of it.
DEVICES_BY_COUNTRY_EXACT_SQL = """
SELECT cn, COUNT(DISTINCT device_id) AS exact_devices FROM device_readings GROUP BY cn
"""

CO2_OFFENDING_COUNTRIES_SQL = """
SELECT cn, COUNT(*) AS readings, AVG(c02_level) AS avg_c02_level
FROM device_readings WHERE c02_level IS NOT NULL GROUP BY cn
HAVING AVG(c02_level) > 1200 ORDER BY avg_c02_level DESC
"""

DEVICE_JSON_INGEST_SQL = "SELECT * FROM device_readings"


def reconcile(archive: DataFrame, feed: DataFrame, missing_path: str, late_hours: float = 1) -> DataFrame:
    """Compare two copies of the readings day by day; write what the feed lacks.

    Equal readings of both are brought together by one grouping, which also
    drops repeated rows before they are shuffled.  The missing readings replace
    earlier ones under ``missing_path``.
    """
    reading = ["device_id", "timestamp", "temp", "c02_level"]
    both = (archive.select(*reading, F.lit(True).alias("kept"), F.lit(None).cast("long").alias("arrived"))
            .unionByName(feed.select(*reading, F.lit(False).alias("kept"), "arrived"))
            .groupBy(*reading).agg(F.max("kept").alias("kept"), F.min("arrived").alias("arrived")).checkpoint())
    came = F.col("arrived").isNotNull()
    both.where(F.col("kept") & ~came).select(*reading).write.mode("overwrite").parquet(missing_path)
    late = F.col("arrived") > F.col("timestamp") + int(late_hours * 3_600_000)
    return both.groupBy(F.to_date(epoch_millis_to_instant("timestamp")).alias("day")).agg(
        F.count_if("kept").alias("archived"), F.count_if(F.col("kept") & came).alias("received"), F.count_if(F.col("kept") & ~came).alias("missing"),
        F.count_if(~F.col("kept")).alias("unknown"), F.count_if(F.col("kept") & late).alias("late"))


def feed_reconciliation(spark: SparkSession, data_dir: str, late_hours: float = 1) -> DataFrame:
    """Readings per day that the feed lost, changed or brought late, against the archive."""
    return reconcile(load_table(spark, data_dir, "device_readings"), load_table(spark, data_dir, "reading_feed"),
                     run_dir(spark, "missing-readings"), late_hours)


def device_location_clusters(spark: SparkSession, data_dir: str, k: int = 5,
                             seed: int = 7) -> DataFrame:
    """Group devices into ``k`` regions by where they report from.

    Each device is placed at the mean of its readings' positions; positions
    are clustered as points on the unit sphere (k-means on x, y, z), so
    longitudes near +-180 degrees are neighbours.  Returns each device's
    position and cluster, with the cluster centre's latitude and longitude.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    readings = load_readings(spark, data_dir)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = (readings.groupBy("device_id")
              .agg(F.avg(F.cos(lat) * F.cos(lon)).alias("x"),
                   F.avg(F.cos(lat) * F.sin(lon)).alias("y"),
                   F.avg(F.sin(lat)).alias("z")))
    if points.isEmpty():
        return spark.createDataFrame(
            [], "device_id BIGINT, latitude DOUBLE, longitude DOUBLE, cluster INT, "
                "centre_latitude DOUBLE, centre_longitude DOUBLE")
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, cx DOUBLE, cy DOUBLE, cz DOUBLE")
    placed = model.transform(vectors).select("device_id", "x", "y", "z",
                                             F.col("cluster").cast("int"))
    to_lat = lambda x, y, z: F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    to_lon = lambda x, y: F.degrees(F.atan2(y, x))
    return (placed.join(F.broadcast(centres), "cluster")
            .select("device_id",
                    to_lat(F.col("x"), F.col("y"), F.col("z")).alias("latitude"),
                    to_lon(F.col("x"), F.col("y")).alias("longitude"),
                    "cluster",
                    to_lat(F.col("cx"), F.col("cy"), F.col("cz")).alias("centre_latitude"),
                    to_lon(F.col("cx"), F.col("cy")).alias("centre_longitude")))
