"""Planning a bike fleet: bikes a station needs over the day, and trips to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.expressions import parse_local_minute
from campusflow.sources.tables import load_table


def needed_at_midnight(trips: DataFrame) -> DataFrame:
    """Per station and day, the bikes that must stand there at midnight.

    A bike is taken when a trip starts and brought when it ends; within a
    minute, bikes are taken first.  Moves are summed up per minute before they
    are put in order, so a day of one station never has more than 1440 rows.
    """
    moves = trips.select("trip_id", F.inline(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), parse_local_minute("starttime").alias("minute"), F.lit(1).alias("taken")),
        F.struct(F.col("to_station_id").alias("station_id"), parse_local_minute("stoptime").alias("minute"), F.lit(0).alias("taken")))))
    minutes = (moves.groupBy("station_id", F.to_date("minute").alias("day"), "minute")
               .agg(F.sum("taken").alias("taken"), F.sum(1 - F.col("taken")).alias("brought")))
    day = Window.partitionBy("station_id", "day").orderBy("minute")
    gone = F.sum(F.col("taken") - F.col("brought")).over(day) + F.col("brought")
    return (minutes.withColumn("gone", F.when(F.col("taken") > 0, gone)).groupBy("station_id", "day")
            .agg(F.sum("taken").alias("taken"), F.sum("brought").alias("brought"),
                 F.greatest(F.coalesce(F.max("gone"), F.lit(0)), F.lit(0)).cast("long").alias("bikes_needed")))


def forecast_days(counts: DataFrame, days: int, weeks: int) -> DataFrame:
    """Forecast the last ``days`` days of ``day``, ``trips`` rows from the days before.

    A day is expected to be like the same weekday of the last ``weeks`` weeks;
    days without trips count as zero.
    """
    last = counts.agg(F.max("day").alias("last"), F.min("day").alias("first")).where("last is not null")
    held = last.select(F.explode(F.sequence(F.date_sub("last", days - 1), F.col("last"))).alias("day"), F.date_sub("last", days).alias("known"), "first")
    past = held.withColumn("past", F.explode(F.expr(f"""
        filter(transform(sequence(0, {weeks - 1}), w -> date_sub(known, int(pmod(datediff(known, day), 7)) + 7 * w)), d -> d >= first)""")))
    earlier = counts.select(F.col("day").alias("past"), F.col("trips").alias("then"))
    expected = past.join(earlier, "past", "left").groupBy("day").agg(F.avg(F.coalesce("then", F.lit(0))).alias("predicted_trips"))
    return (held.select("day").join(counts, "day", "left").join(expected, "day", "left")
            .select("day", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips")))


# ---- jobs over a data folder ---------------------------------------------------

def bikes_needed_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes each station needs at midnight so that no rider finds it empty."""
    trips = load_table(spark, data_dir, "bike_trips").select("trip_id", "starttime", "stoptime", "from_station_id", "to_station_id").distinct()
    return needed_at_midnight(trips.where(parse_local_minute("starttime").isNotNull() & parse_local_minute("stoptime").isNotNull()))


def daily_trips_forecast(spark: SparkSession, data_dir: str, days: int = 28, weeks: int = 4) -> DataFrame:
    """The last 28 days' trips next to what the days before let expect."""
    trips = load_table(spark, data_dir, "bike_trips").select("trip_id", F.to_date(parse_local_minute("starttime")).alias("day")).distinct()
    return forecast_days(trips.where("day is not null").groupBy("day").agg(F.count("*").alias("trips")).checkpoint(), days, weeks)


# ---- expected results as SQL, over view bike_trips ------------------------------------------

BIKES_NEEDED_BY_STATION_SQL = """
WITH trips AS (
    SELECT DISTINCT trip_id, from_station_id, to_station_id, try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS s,
           try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') AS e
    FROM bike_trips),
moves AS (
    SELECT from_station_id AS station_id, s AS t, 1 AS taken FROM trips WHERE s IS NOT NULL AND e IS NOT NULL
    UNION ALL SELECT to_station_id, e, 0 FROM trips WHERE s IS NOT NULL AND e IS NOT NULL),
steps AS (
    SELECT *, SUM(CASE taken WHEN 1 THEN 1 ELSE -1 END)
              OVER (PARTITION BY station_id, CAST(t AS DATE) ORDER BY t, taken DESC ROWS UNBOUNDED PRECEDING) AS gone
    FROM moves)
SELECT station_id, CAST(t AS DATE) AS day, CAST(SUM(taken) AS BIGINT) AS taken, CAST(SUM(1 - taken) AS BIGINT) AS brought,
       CAST(greatest(MAX(gone), 0) AS BIGINT) AS bikes_needed
FROM steps GROUP BY ALL
"""
