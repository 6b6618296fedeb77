"""Flight departures: route filters, delay bands, saved tables and exports.

The flights are always read with their declared schema so ``date``
(``MMddHHmm``, no year) stays text.  Delay bands use strict bounds, so
delays of exactly 60, 120 or 360 minutes, negative delays and NULL are all
labelled Early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.expressions import (delay_band, delay_band_sql, digits_to_int,
                                              parse_yearless_date)
from campusflow.operators.relational import preview, top_k
from campusflow.operators.sketches import approx_quantiles
from campusflow.session import run_dir, unique_name
from campusflow.sources.catalog import (list_columns, save_managed_table, sql_query,
                                        sql_temp_view, temp_view)
from campusflow.sources.files import (ObjectStoreAuth, read_object_store, read_parquet,
                                      write_json, write_parquet)
from campusflow.sources.schemas import FLIGHTS_DDL
from campusflow.sources.tables import load_table

EXPORT_DDL = "date DATE, delay INT, distance INT, origin STRING, destination STRING"


# ---- DataFrame-level analyses ------------------------------------------------

def long_delays(flights: DataFrame, origin: str = "KVR", destination: str = "BLM",
                minutes: int = 120) -> DataFrame:
    """Flights on a route delayed strictly more than ``minutes``, worst first."""
    return (flights.where((F.col("origin") == F.lit(origin))
                          & (F.col("destination") == F.lit(destination))
                          & (F.col("delay") > F.lit(minutes)))
            .select("date", "delay", "origin", "destination")
            .orderBy(F.desc("delay")))


LONG_DELAYS_SQL = """
SELECT date, delay, origin, destination
FROM IDENTIFIER(:view)
WHERE origin = :origin AND destination = :destination AND delay > :minutes
ORDER BY delay DESC
"""


def long_delays_sql(spark: SparkSession, view: str, origin: str = "KVR",
                    destination: str = "BLM", minutes: int = 120) -> DataFrame:
    """The same question as ``long_delays``, in SQL over a view."""
    return sql_query(spark, LONG_DELAYS_SQL, {"view": view, "origin": origin,
                                              "destination": destination,
                                              "minutes": minutes})


def banded(flights: DataFrame, gap_free: bool = False) -> DataFrame:
    """Every flight with its delay band, by origin then delay descending.

    Further sort keys let a very common origin and delay spread over tasks.
    """
    return (flights.orderBy(F.asc("origin"), F.desc("delay"), "destination", "date")
            .select("delay", "origin", "destination",
                    delay_band("delay", gap_free=gap_free).alias("Flight_Delays")))


def route_stats(flights: DataFrame) -> DataFrame:
    return (flights.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("delay").alias("avg_delay"),
                 F.max("delay").alias("max_delay"),
                 F.max("distance").alias("distance")))


def most_delayed_routes(flights: DataFrame, k: int = 10,
                        min_flights: int = 100) -> DataFrame:
    stats = (flights.where(F.col("delay").isNotNull())
             .groupBy("origin", "destination")
             .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay"))
             .where(F.col("flights") >= F.lit(min_flights)))
    return top_k(stats, k, [F.desc("avg_delay"), F.asc("origin"), F.asc("destination")])


def monthly_delays(flights: DataFrame) -> DataFrame:
    month = digits_to_int("date", 1, 2)
    month = F.when(month.between(1, 12), month)
    return (flights.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay")))


def origin_delay_quantiles(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("delay").isNotNull()).groupBy("origin")
            .agg(approx_quantiles("delay", [0.5, 0.95]).alias("_q"))
            .select("origin", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def on_time_share(flights: DataFrame, tolerance: int = 15) -> DataFrame:
    """Per origin: flights with a known delay, those within ``tolerance``
    minutes (early departures count as on time), and their share."""
    known = flights.where(F.col("delay").isNotNull())
    return (known.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.when(F.col("delay") <= F.lit(tolerance), 1)).alias("on_time"))
            .withColumn("on_time_share", F.col("on_time") / F.col("flights")))


def with_parsed_date(flights: DataFrame, year: int = 1970) -> DataFrame:
    """Replace the ``MMddHHmm`` text by a date in ``year`` (NULL if invalid).

    Month and day come from the first four characters; the time is dropped.
    """
    return flights.withColumn(
        "date", parse_yearless_date(F.substring("date", 1, 4), year, "MMdd"))


# ---- jobs over a data folder ---------------------------------------------------

def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flight_delays")


def long_delays_on_route(spark: SparkSession, data_dir: str, origin: str = "KVR",
                         destination: str = "BLM", minutes: int = 120) -> DataFrame:
    """Long delays on one route, answered in SQL over a temporary view.

    ``long_delays`` is the column-expression form of the same question.
    """
    view = temp_view(load_flights(spark, data_dir), unique_name("flights"))
    return long_delays_sql(spark, view, origin, destination, minutes)


def delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight labelled with one of six delay bands."""
    return banded(load_flights(spark, data_dir))


def flights_matching_condition(
        spark: SparkSession, data_dir: str,
        condition: str = "Flight_Delays = 'Long Delays' AND distance < 1000",
        n: int = 10) -> DataFrame:
    """Preview of the worst delayed flights for which a condition given as text is true.

    The condition may use the flight columns and the label ``Flight_Delays``,
    which an SQL statement adds over a temporary view.
    """
    view = temp_view(load_flights(spark, data_dir), unique_name("flights"))
    labelled = sql_query(spark, f"SELECT date, delay, distance, origin, destination, "
                                f"{delay_band_sql()} AS Flight_Delays FROM IDENTIFIER(:view)",
                         {"view": view})
    return preview(labelled.where(condition), n,
                   [F.desc_nulls_last("delay"), "origin", "destination", "date", "distance"])


def delay_stats_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean and worst delay and distance per route in one pass."""
    return route_stats(load_flights(spark, data_dir))


def top_delayed_routes(spark: SparkSession, data_dir: str, k: int = 10,
                       min_flights: int = 100) -> DataFrame:
    """The k routes with the highest mean delay among routes with enough flights."""
    return most_delayed_routes(load_flights(spark, data_dir), k, min_flights)


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean delay per calendar month of departure."""
    return monthly_delays(load_flights(spark, data_dir))


def on_time_performance_by_origin(spark: SparkSession, data_dir: str,
                                  tolerance: int = 15) -> DataFrame:
    """Share of each origin's departures leaving at most ``tolerance`` minutes late."""
    return on_time_share(load_flights(spark, data_dir), tolerance)


def delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of delay per origin."""
    return origin_delay_quantiles(load_flights(spark, data_dir))


WINDOW_VIEW_SQL = """
SELECT * FROM IDENTIFIER(:table)
WHERE origin = :origin
  AND CASE WHEN substring(date, 1, 4) RLIKE '^[0-9]{4}$'
           THEN CAST(substring(date, 1, 4) AS INT) END BETWEEN :lo AND :hi
"""


def save_flights_table(spark: SparkSession, data_dir: str,
                       table: str = "flights_saved",
                       database: str = "campusflow") -> str:
    """Drop and re-save the flights as a managed table; returns its name."""
    return save_managed_table(load_flights(spark, data_dir), table, database)


def origin_date_window(spark: SparkSession, data_dir: str, origin: str = "KVR",
                       lo: int = 301, hi: int = 315, table: str = "flights_saved",
                       database: str = "campusflow") -> DataFrame:
    """Save the flights as a table, then a view of one origin's month-day range.

    The first four characters of ``date`` (MMdd) are compared as an integer,
    both ends included; rows where they are not digits are left out.
    """
    qualified = save_flights_table(spark, data_dir, table, database)
    list_columns(spark, qualified)
    return sql_temp_view(spark, unique_name("origin_window"), WINDOW_VIEW_SQL,
                         {"table": qualified, "origin": origin, "lo": lo, "hi": hi})


def saved_table_columns(spark: SparkSession, data_dir: str,
                        table: str = "flights_columns",
                        database: str = "campusflow") -> DataFrame:
    """The columns of the saved flights table, as rows in schema order."""
    return list_columns(spark, save_flights_table(spark, data_dir, table, database))


def export_flights(spark: SparkSession, flights: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the flights with a parsed date as JSON, LZ4 JSON and Parquet.

    Each format gets its own folder under ``out_dir``, replacing earlier
    contents.  The parsed rows are written once to Parquet first and the two
    JSON exports read from there, so the source is parsed a single time.
    """
    paths = {"parquet": f"{out_dir}/parquet", "json": f"{out_dir}/json",
             "json_lz4": f"{out_dir}/json_lz4"}
    write_parquet(with_parsed_date(flights), paths["parquet"])
    parsed = read_parquet(spark, paths["parquet"])
    write_json(parsed, paths["json"])
    write_json(parsed, paths["json_lz4"], compression="lz4")
    return paths


def flights_export_formats(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Export the flights in three formats; return the Parquet copy."""
    out = out_dir or run_dir(spark, "flights-export")
    paths = export_flights(spark, load_flights(spark, data_dir), out)
    return read_parquet(spark, paths["parquet"], EXPORT_DDL)


def extract_origin(spark: SparkSession, src: str, dst: str, origin: str = "KVR") -> DataFrame:
    """Keep one origin from an exported Parquet folder and write it as Parquet."""
    kept = read_parquet(spark, src, EXPORT_DDL).where(F.col("origin") == F.lit(origin))
    write_parquet(kept, dst)
    return read_parquet(spark, dst, EXPORT_DDL)


def origin_extract(spark: SparkSession, data_dir: str, origin: str = "KVR",
                   out_dir: str | None = None) -> DataFrame:
    """Export the flights, then extract one origin from the Parquet export."""
    out = out_dir or run_dir(spark, "flights-extract")
    paths = export_flights(spark, load_flights(spark, data_dir), f"{out}/export")
    return extract_origin(spark, paths["parquet"], f"{out}/{origin}", origin)


def object_store_scan(spark: SparkSession, uri: str, auth: ObjectStoreAuth) -> DataFrame:
    """Read headed flights CSV from an object-store URI with the caller's credentials."""
    return read_object_store(spark, uri, "csv", auth, FLIGHTS_DDL)


# ---- expected results as SQL, over a view named flight_delays (default parameters) ---------

LONG_DELAYS_ON_ROUTE_SQL = """
SELECT date, delay, origin, destination FROM flight_delays
WHERE origin = 'KVR' AND destination = 'BLM' AND delay > 120 ORDER BY delay DESC
"""

FLIGHTS_MATCHING_CONDITION_SQL = """
SELECT date, delay, distance, origin, destination, 'Long Delays' AS Flight_Delays
FROM flight_delays WHERE delay > 120 AND delay < 360 AND distance < 1000
ORDER BY delay DESC, origin, destination, date, distance LIMIT 10
"""

DELAY_BANDS_SQL = """
SELECT delay, origin, destination,
       CASE WHEN delay > 360 THEN 'Very Long Delays'
            WHEN delay > 120 AND delay < 360 THEN 'Long Delays'
            WHEN delay > 60 AND delay < 120 THEN 'Short Delays'
            WHEN delay > 0 AND delay < 60 THEN 'Tolerable Delays'
            WHEN delay = 0 THEN 'No Delays'
            ELSE 'Early' END AS Flight_Delays
FROM flight_delays ORDER BY origin, delay DESC
"""

DELAY_STATS_BY_ROUTE_SQL = """
SELECT origin, destination, COUNT(*) AS flights, AVG(delay) AS avg_delay,
       MAX(delay) AS max_delay, MAX(distance) AS distance
FROM flight_delays GROUP BY origin, destination
"""

TOP_DELAYED_ROUTES_SQL = """
SELECT origin, destination, COUNT(*) AS flights, AVG(delay) AS avg_delay
FROM flight_delays WHERE delay IS NOT NULL GROUP BY origin, destination
HAVING COUNT(*) >= 100
ORDER BY avg_delay DESC, origin, destination LIMIT 10
"""

FLIGHTS_BY_MONTH_SQL = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{2}')
             AND CAST(substr(date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
            THEN CAST(substr(date, 1, 2) AS INTEGER) END AS month,
       COUNT(*) AS flights, AVG(delay) AS avg_delay
FROM flight_delays GROUP BY 1
"""

ORIGIN_DATE_WINDOW_SQL = """
SELECT * FROM flight_delays
WHERE origin = 'KVR' AND regexp_matches(substr(date, 1, 4), '^[0-9]{4}$')
  AND CAST(substr(date, 1, 4) AS INTEGER) BETWEEN 301 AND 315
"""

SAVED_TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'date', 'string', true), (2, 'delay', 'int', true),
                      (3, 'distance', 'int', true), (4, 'origin', 'string', true),
                      (5, 'destination', 'string', true))
       AS t(position, name, data_type, nullable)
"""

FLIGHTS_EXPORT_FORMATS_SQL = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}')
            THEN try_strptime('1970' || substr(date, 1, 4), '%Y%m%d')::DATE END AS date,
       delay, distance, origin, destination
FROM flight_delays
"""

ORIGIN_EXTRACT_SQL = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}')
            THEN try_strptime('1970' || substr(date, 1, 4), '%Y%m%d')::DATE END AS date,
       delay, distance, origin, destination
FROM flight_delays WHERE origin = 'KVR'
"""

OBJECT_STORE_SCAN_SQL = "SELECT * FROM flight_delays"

ON_TIME_PERFORMANCE_BY_ORIGIN_SQL = """
SELECT origin, COUNT(*) AS flights, COUNT(*) FILTER (WHERE delay <= 15) AS on_time,
       COUNT(*) FILTER (WHERE delay <= 15) / COUNT(*) AS on_time_share
FROM flight_delays WHERE delay IS NOT NULL GROUP BY origin
"""


# ---- model and graph ---------------------------------------------------------------

def flight_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn departure delay from route and schedule; predict held-out flights.

    Flights departing on day 25 or later of a month are held out and
    scored, the rest train.  A regularised linear model over one-hot
    origin, destination, month and hour plus distance predicts the delay.
    """
    from pyspark.ml.regression import LinearRegression

    from campusflow.operators.learn import feature_pipeline, nothing_to_score

    flights = load_flights(spark, data_dir).where(F.col("delay").isNotNull()).distinct()
    feats = flights.select(
        "date", "origin", "destination", "delay",
        F.col("delay").cast("double").alias("label"),
        F.col("distance").cast("double").alias("distance_d"),
        F.coalesce(F.substring("date", 1, 2), F.lit("")).alias("month"),
        F.coalesce(F.substring("date", 5, 2), F.lit("")).alias("hour"),
        digits_to_int("date", 3, 2).alias("day"))
    # Saved once: vocabularies, fit and scoring all read these rows, and each
    # recomputation would repeat the de-duplicating shuffle.
    saved = run_dir(spark, "delay-features")
    write_parquet(feats, saved)
    feats = read_parquet(spark, saved)
    held_out = F.coalesce(F.col("day") >= 25, F.lit(False))
    train, test = feats.where(~held_out).persist(), feats.where(held_out)
    if nothing_to_score(train, test):
        train.unpersist()
        return spark.createDataFrame(
            [], "date STRING, origin STRING, destination STRING, delay INT, "
                "predicted_delay DOUBLE")
    model = feature_pipeline(["origin", "destination", "month", "hour"], ["distance_d"],
                             LinearRegression(regParam=0.01, elasticNetParam=0.0,
                                              solver="auto")
                             ).fit(train)
    train.unpersist()
    return model.transform(test).select(
        "date", "origin", "destination", "delay",
        F.col("prediction").alias("predicted_delay"))


def route_hops_from_hub(spark: SparkSession, data_dir: str, hub: str = "KVR") -> DataFrame:
    """Fewest flight legs from ``hub`` to each reachable airport."""
    from campusflow.operators.graph import shortest_hops

    legs = load_flights(spark, data_dir).select(F.col("origin").alias("src"),
                                                F.col("destination").alias("dst"))
    return shortest_hops(legs, hub).select(F.col("node").alias("airport"),
                                           F.col("hops").cast("int").alias("hops"))
