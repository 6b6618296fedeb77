"""Bike-share trips: destinations, schema modes, validation and rider mix.

Start and stop times are local ``M/d/yyyy H:mm`` text.  About one trip in
250 appears twice as an exact copy; jobs that count trips say whether
copies count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.expressions import first_match, parse_local_minute, trim_whitespace
from campusflow.operators.relational import top_k
from campusflow.operators.sketches import approx_quantiles
from campusflow.session import run_dir
from campusflow.sources.files import read_csv, read_csv_inferred, read_parquet, write_parquet
from campusflow.sources.schemas import TRIPS_DDL, describe_schema, trips_struct
from campusflow.sources.tables import load_table


# ---- DataFrame-level analyses ------------------------------------------------

def destination_counts(trips: DataFrame, gender: str = "Female") -> DataFrame:
    return (trips.where(F.col("gender") == F.lit(gender))
            .groupBy("to_station_name").count())


def hourly_trips(trips: DataFrame) -> DataFrame:
    hour = F.hour(parse_local_minute("starttime"))
    return (trips.groupBy(hour.alias("hour"), "usertype")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("tripduration").alias("avg_duration")))


def route_counts(trips: DataFrame, k: int = 20) -> DataFrame:
    counts = (trips.groupBy("from_station_id", "to_station_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    return top_k(counts, k, [F.desc("trips"), F.asc("from_station_id"),
                             F.asc("to_station_id")])


def duration_stats(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("usertype")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("tripduration").alias("avg_duration"),
                 F.min("tripduration").alias("min_duration"),
                 F.max("tripduration").alias("max_duration")))


def duration_quantiles(trips: DataFrame) -> DataFrame:
    q = approx_quantiles("tripduration", [0.5, 0.9, 0.99])
    return (trips.groupBy("usertype").agg(q.alias("_q"))
            .select("usertype", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Rider age bands, in the order they are tried.
AGE_BANDS = ("Under 25", "25-44", "45-64", "65 and over")


def age_band_counts(trips: DataFrame) -> DataFrame:
    start = parse_local_minute("starttime")
    age = F.year(start) - F.col("birthyear")
    band = first_match([
        (F.col("birthyear").isNull() | start.isNull(), "Unknown"),
        (age < 25, AGE_BANDS[0]),
        (age < 45, AGE_BANDS[1]),
        (age < 65, AGE_BANDS[2]),
        (age <= 110, AGE_BANDS[3]),
    ], "Implausible")
    return trips.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("trips"))


# ---- validation ----------------------------------------------------------------

INVALID_REASONS = ("unparsable starttime", "unparsable stoptime",
                   "stoptime before starttime", "non-positive tripduration",
                   "implausible birthyear")


def classify_trips(trips: DataFrame) -> DataFrame:
    """Add parsed times and ``reason``: NULL for a valid trip, else the first failure."""
    parsed = trips.withColumns({"start_ts": parse_local_minute("starttime"),
                                "stop_ts": parse_local_minute("stoptime")})
    s, e = F.col("start_ts"), F.col("stop_ts")
    by = F.col("birthyear")
    reason = (F.when(s.isNull(), INVALID_REASONS[0])
              .when(e.isNull(), INVALID_REASONS[1])
              .when(e < s, INVALID_REASONS[2])
              .when(F.col("tripduration").isNull() | (F.col("tripduration") <= 0),
                    INVALID_REASONS[3])
              .when(by.isNotNull() & ((by < 1900) | (by > F.year(s))), INVALID_REASONS[4]))
    return parsed.withColumn("reason", reason)


VALID_COLUMNS = ("trip_id", "start_ts", "stop_ts", "bikeid", "tripduration",
                 "from_station_id", "from_station_name", "to_station_id",
                 "to_station_name", "usertype", "gender", "birthyear")


@dataclass
class IngestResult:
    valid: DataFrame
    quarantine: DataFrame


def ingest_trips(spark: SparkSession, trips: DataFrame, out_dir: str) -> IngestResult:
    """Validate raw trips, write valid rows and quarantined rows as tables.

    Valid rows get trimmed station names and collapse exact copies; invalid
    rows keep their raw fields plus a ``reason``.  Both folders are
    replaced, so a rerun does not append.  The classified rows are saved
    once so the two outputs share one scan of the source.
    """
    classified_path = f"{out_dir}/_classified"
    write_parquet(classify_trips(trips), classified_path)
    classified = read_parquet(spark, classified_path)
    valid = (classified.where(F.col("reason").isNull())
             .withColumns({"from_station_name": trim_whitespace("from_station_name"),
                           "to_station_name": trim_whitespace("to_station_name")})
             .select(*VALID_COLUMNS).distinct())
    quarantine = classified.where(F.col("reason").isNotNull()).drop("start_ts", "stop_ts")
    write_parquet(valid, f"{out_dir}/valid")
    write_parquet(quarantine, f"{out_dir}/quarantine")
    return IngestResult(read_parquet(spark, f"{out_dir}/valid"),
                        read_parquet(spark, f"{out_dir}/quarantine"))


# ---- schema modes --------------------------------------------------------------

def schema_mode_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read one trips CSV with inferred, programmatic and DDL schemas.

    One row per (mode, column) with the column's position, name, type and
    nullability, and the number of rows read in that mode.
    """
    reads = {
        "inferred": read_csv_inferred(spark, csv_path),
        "struct": read_csv(spark, csv_path, trips_struct()),
        "ddl": read_csv(spark, csv_path, TRIPS_DDL),
    }
    reports = []
    for mode, df in reads.items():
        rows = df.count()
        reports.append(describe_schema(spark, df.schema)
                       .select(F.lit(mode).alias("mode"), "*",
                               F.lit(rows).cast("bigint").alias("row_count")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def net_flows(trips: DataFrame) -> DataFrame:
    """Per station: trips leaving, trips arriving and the net gain of bikes.

    Each trip is one departure at its start and one arrival at its end (a
    round trip is both at one station).  Both sides are tallied with partial
    aggregation before the union is reduced, so a very busy station costs
    no more than any other.
    """
    out = (trips.groupBy(F.col("from_station_id").alias("station_id"))
           .agg(F.count(F.lit(1)).alias("departures"))
           .withColumn("arrivals", F.lit(0).cast("bigint")))
    arrive = (trips.groupBy(F.col("to_station_id").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("arrivals"))
              .withColumn("departures", F.lit(0).cast("bigint")))
    both = out.unionByName(arrive).groupBy("station_id").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return both.withColumn("net_gain", F.col("arrivals") - F.col("departures"))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips whose start and stop times parse, copies once: bike, stations and times.

    The rows are dealt by bike before copies collapse, so that work per bike
    needs no further shuffle.
    """
    return (trips.select("bikeid", "trip_id", "from_station_id", "to_station_id",
                         parse_local_minute("starttime").alias("start_ts"),
                         parse_local_minute("stoptime").alias("stop_ts"))
            .where(F.col("start_ts").isNotNull() & F.col("stop_ts").isNotNull())
            .repartition("bikeid").distinct())


def relocations(trips: DataFrame) -> DataFrame:
    """Station pairs between which bikes were moved without being ridden.

    A bike makes one trip at a time, so a bike's share of the window sort is
    bounded by the time it has been in service.
    """
    in_order = Window.partitionBy("bikeid").orderBy("start_ts", "stop_ts", "trip_id")
    moved = (timed_trips(trips)
             .select("bikeid", F.lag("to_station_id").over(in_order).alias("moved_from"),
                     F.col("from_station_id").alias("moved_to"))
             .where(F.col("moved_from") != F.col("moved_to")))
    per_bike = moved.groupBy("moved_from", "moved_to", "bikeid").agg(F.count(F.lit(1)).alias("n"))
    return (per_bike.groupBy("moved_from", "moved_to")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("bikes")))


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per day, the most trips under way in one minute, and the first such minute.

    Each trip adds one at its first minute of a day and takes one off at the
    minute it ends.  These changes are summed per minute first, so the running
    total of a day sorts at most 1440 rows, however many trips there are.
    """
    ridden = (trips.select("trip_id", parse_local_minute("starttime").alias("start_ts"),
                           parse_local_minute("stoptime").alias("stop_ts"))
              .where(F.col("stop_ts") > F.col("start_ts")).distinct())
    last_day = F.to_date(F.col("stop_ts") - F.expr("INTERVAL 1 MINUTE"))
    per_day = ridden.select(
        "start_ts", "stop_ts",
        F.explode(F.sequence(F.to_date("start_ts"), last_day)).alias("day"))
    begins = F.struct(F.greatest("start_ts", F.col("day").cast("timestamp_ntz")).alias("minute"),
                      F.lit(1).alias("change"))
    ends = F.struct(F.col("stop_ts").alias("minute"), F.lit(-1).alias("change"))
    changes = (per_day.select("day", F.explode(F.array(begins, ends)).alias("c"))
               .where(F.to_date("c.minute") == F.col("day"))
               .groupBy("day", F.col("c.minute").alias("minute"))
               .agg(F.sum("c.change").alias("change")))
    so_far = Window.partitionBy("day").orderBy("minute")
    under_way = changes.select("day", "minute", F.sum("change").over(so_far).alias("trips"))
    return (under_way.groupBy("day")
            .agg(F.min(F.struct((-F.col("trips")).alias("less"), "minute")).alias("peak"))
            .select("day", (-F.col("peak.less")).alias("peak_trips"),
                    F.col("peak.minute").alias("peak_at")))


# ---- jobs over a data folder ---------------------------------------------------

def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bike_trips")


def trips_by_destination(spark: SparkSession, data_dir: str,
                         gender: str = "Female") -> DataFrame:
    """Trips ending at each station for riders of one gender."""
    return destination_counts(load_trips(spark, data_dir), gender)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per hour of day and rider type."""
    return hourly_trips(load_trips(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k station pairs with the most trips."""
    return route_counts(load_trips(spark, data_dir), k)


def trip_duration_by_usertype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum duration per rider type."""
    return duration_stats(load_trips(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per rider type."""
    return duration_quantiles(load_trips(spark, data_dir))


def rider_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per rider age band."""
    return age_band_counts(load_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net gain of bikes per station (for rebalancing)."""
    return net_flows(load_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where bikes were moved between trips, for the crews that rebalance stations."""
    return relocations(load_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest number of trips under way at once per day, to size the fleet."""
    return daily_peaks(load_trips(spark, data_dir))


def trips_ingest_validated(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Validate and load the trips; return the valid table."""
    out = out_dir or run_dir(spark, "trips-ingest")
    return ingest_trips(spark, load_trips(spark, data_dir), out).valid


# ---- expected results as SQL, over a view named bike_trips ---------------------------------

TRIPS_BY_DESTINATION_SQL = """
SELECT to_station_name, COUNT(*) AS count FROM bike_trips WHERE gender = 'Female'
GROUP BY to_station_name
"""

_START_TS = "try_strptime(starttime, '%-m/%-d/%Y %-H:%M')"

_STOP_TS = "try_strptime(stoptime, '%-m/%-d/%Y %-H:%M')"

BIKE_RELOCATIONS_SQL = f"""
WITH trips AS (SELECT DISTINCT trip_id, bikeid, from_station_id, to_station_id,
                      {_START_TS} AS s, {_STOP_TS} AS e
               FROM bike_trips WHERE {_START_TS} IS NOT NULL AND {_STOP_TS} IS NOT NULL),
     steps AS (SELECT bikeid, from_station_id AS moved_to,
                      lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY s, e, trip_id) AS moved_from
               FROM trips)
SELECT moved_from, moved_to, COUNT(*) AS moves, COUNT(DISTINCT bikeid) AS bikes
FROM steps WHERE moved_from <> moved_to GROUP BY moved_from, moved_to
"""

# Counts every minute of every trip, where the job only looks at changes.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT DISTINCT trip_id, {_START_TS} AS s, {_STOP_TS} AS e FROM bike_trips),
     minutes AS (SELECT unnest(generate_series(s, e - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m
                 FROM trips WHERE e > s),
     loads AS (SELECT CAST(m AS DATE) AS day, m, COUNT(*) AS n FROM minutes GROUP BY m),
     peaks AS (SELECT day, MAX(n) AS n FROM loads GROUP BY day)
SELECT day, n AS peak_trips, MIN(m) AS peak_at FROM loads JOIN peaks USING (day, n) GROUP BY day, n
"""

TRIPS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_START_TS}) AS INTEGER) AS hour, usertype, COUNT(*) AS trips,
       AVG(tripduration) AS avg_duration
FROM bike_trips GROUP BY 1, 2
"""

BUSIEST_ROUTES_SQL = """
SELECT from_station_id, to_station_id, COUNT(*) AS trips FROM bike_trips
GROUP BY 1, 2 ORDER BY trips DESC, from_station_id, to_station_id LIMIT 20
"""

TRIP_DURATION_BY_USERTYPE_SQL = """
SELECT usertype, COUNT(*) AS trips, AVG(tripduration) AS avg_duration,
       MIN(tripduration) AS min_duration, MAX(tripduration) AS max_duration
FROM bike_trips GROUP BY usertype
"""

RIDER_AGE_BANDS_SQL = f"""
SELECT CASE WHEN birthyear IS NULL OR {_START_TS} IS NULL THEN 'Unknown'
            WHEN year({_START_TS}) - birthyear < 25 THEN 'Under 25'
            WHEN year({_START_TS}) - birthyear < 45 THEN '25-44'
            WHEN year({_START_TS}) - birthyear < 65 THEN '45-64'
            WHEN year({_START_TS}) - birthyear <= 110 THEN '65 and over'
            ELSE 'Implausible' END AS age_band,
       COUNT(*) AS trips
FROM bike_trips GROUP BY 1
"""

STATION_NET_FLOW_SQL = """
WITH legs AS (SELECT from_station_id AS station_id, 1 AS dep, 0 AS arr FROM bike_trips
              UNION ALL
              SELECT to_station_id, 0, 1 FROM bike_trips)
SELECT station_id, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(arr) AS BIGINT) AS arrivals,
       CAST(SUM(arr) - SUM(dep) AS BIGINT) AS net_gain
FROM legs GROUP BY station_id
"""

TRIPS_INGEST_VALIDATED_SQL = f"""
SELECT DISTINCT trip_id, {_START_TS} AS start_ts,
       try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') AS stop_ts, bikeid, tripduration,
       from_station_id, trim(from_station_name, ' \t\n\r') AS from_station_name,
       to_station_id, trim(to_station_name, ' \t\n\r') AS to_station_name,
       usertype, gender, birthyear
FROM bike_trips
WHERE {_START_TS} IS NOT NULL
  AND try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') IS NOT NULL
  AND try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') >= {_START_TS}
  AND tripduration > 0
  AND (birthyear IS NULL OR (birthyear >= 1900 AND birthyear <= year({_START_TS})))
"""


# ---- models and graphs -----------------------------------------------------------

def usertype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell subscribers from casual customers; score the held-out trips.

    Trips with ``trip_id % 5 == 0`` are held out and scored, the rest train.
    Features: duration, hour and weekday of the start, whether the trip
    returns to its start, and the share of casual riders among training
    trips starting or ending at the start and end stations.  A random forest
    makes the prediction; ``probability`` is the predicted chance of
    ``Customer``.
    """
    from pyspark.ml.classification import RandomForestClassifier

    from campusflow.operators.learn import (feature_pipeline, nothing_to_score,
                                            positive_probability, smoothed_rate, with_rate)

    trips = (load_trips(spark, data_dir)
             .where(F.col("usertype").isin("Subscriber", "Customer")).distinct())
    start = parse_local_minute("starttime")
    feats = trips.select(
        "trip_id", "from_station_id", "to_station_id",
        (F.col("usertype") == "Customer").cast("double").alias("label"),
        F.log1p(F.greatest(F.col("tripduration"), F.lit(0))).alias("log_duration"),
        (F.col("from_station_id") == F.col("to_station_id")).cast("double").alias("round_trip"),
        F.coalesce(F.hour(start) + F.minute(start) / 60.0, F.lit(-1.0)).alias("hour"),
        F.coalesce(F.dayofweek(start), F.lit(-1)).alias("weekday"))
    # Saved once: the rates, the fit and the scoring all read these rows,
    # and each recomputation would repeat the de-duplicating shuffle.
    saved = run_dir(spark, "usertype-features")
    write_parquet(feats, saved)
    feats = read_parquet(spark, saved)
    held_out = (F.col("trip_id") % 5) == 0
    train, test = feats.where(~held_out), feats.where(held_out)
    if nothing_to_score(train, test):
        return spark.createDataFrame(
            [], "trip_id BIGINT, predicted_usertype STRING, probability DOUBLE")
    # A station's casual share pools the trips that start or end there.
    visits = (train.select(F.col("from_station_id").alias("station_id"), "label")
              .unionByName(train.select(F.col("to_station_id").alias("station_id"), "label")))
    rates, overall = smoothed_rate(visits, "station_id", F.col("label"), prior_weight=5.0)
    for key in ("from_station_id", "to_station_id"):
        keyed = rates.withColumnRenamed("station_id", key)
        train = with_rate(train, keyed, key, overall, "station_id__rate").withColumnRenamed(
            "station_id__rate", f"{key}__rate")
        test = with_rate(test, keyed, key, overall, "station_id__rate").withColumnRenamed(
            "station_id__rate", f"{key}__rate")
    numeric = ["log_duration", "round_trip", "hour", "weekday", "from_station_id__rate",
               "to_station_id__rate"]
    # The forest grows all trees level by level, one pass per level over
    # the cached training rows.
    train = train.persist()
    model = feature_pipeline([], numeric, RandomForestClassifier(
        numTrees=40, maxDepth=6, seed=7)).fit(train)
    train.unpersist()
    scored = model.transform(test)
    return scored.select(
        "trip_id",
        F.when(F.col("prediction") == 1.0, "Customer").otherwise("Subscriber")
        .alias("predicted_usertype"),
        positive_probability(scored).alias("probability"))


def station_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Importance of each station as the stationary rank of a random rider.

    Every trip adds weight 1 to the edge from its start to its end station.
    """
    from campusflow.operators.graph import pagerank

    edges = load_trips(spark, data_dir).select(
        F.col("from_station_id").alias("src"), F.col("to_station_id").alias("dst"),
        F.lit(1.0).alias("weight"))
    return pagerank(edges, damping).select(F.col("node").alias("station_id"), "rank")
