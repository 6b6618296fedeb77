"""Patterns across dispatches: city names, hot spots, units that go out together, and the yearly report."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.expressions import parse_date, year_of
from campusflow.operators.nearby import nearby_before
from campusflow.operators.spelling import group_spellings
from campusflow.plans.fire import distinct_dispatches
from campusflow.session import run_dir
from campusflow.sources.files import read_json, write_json
from campusflow.sources.tables import load_table

CITY_ALIASES = {"LP": "Larkport"}
PLACE = r"^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)$"
LEVELS = {0: "station", 1: "battalion", 3: "year", 7: "all"}


def name_cities(dispatches: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Each ``City`` as stored with the ``city_name`` that most dispatches give it.

    NULL and blank values are left out; ``dispatches`` counts different ``RowID``.
    """
    named = dispatches.where(F.col("City").rlike(r"(?U)\S"))
    counts = named.select("City", "RowID").distinct().groupBy("City").agg(F.count("*").alias("dispatches")).checkpoint()
    groups = group_spellings(counts.select(F.col("City").alias("value")), aliases)
    cities = counts.join(groups, counts["City"] == groups["value"])
    names = cities.groupBy("meaning").agg(F.min(F.struct(-F.col("dispatches"), "City")).alias("first")).select(
        "meaning", F.regexp_replace("first.City", r"(?U)^\s+|\s+$", "").alias("city_name"))
    return cities.join(names, "meaning").select("City", "city_name", "dispatches")


def clean_cities(dispatches: DataFrame, path: str, aliases: dict[str, str]) -> DataFrame:
    """Write each dispatch once, with ``city_name``, to ``path``, in place of earlier
    output; return the names given."""
    spark, cities = dispatches.sparkSession, name_cities(dispatches, aliases).checkpoint()
    names = cities.select(F.col("City").alias("stored"), "city_name")
    once = distinct_dispatches(dispatches)
    once.join(names, once["City"] == names["stored"], "left").drop("stored").write.mode("overwrite").parquet(path)
    return cities


def located_calls(dispatches: DataFrame) -> DataFrame:
    """One row per call with a date and a place: those of its first such dispatch."""
    part = lambda i: F.regexp_extract("Location", PLACE, i).try_cast("double")
    placed = dispatches.where(F.col("Location").rlike(PLACE)).select(
        "CallNumber", "RowID", "CallType", parse_date("CallDate").alias("day"), part(1).alias("lat"), part(2).alias("lon"))
    first = F.min_by(F.struct("CallType", "day", "lat", "lon"), "RowID").alias("first")
    return (placed.where("CallNumber is not null and day is not null and abs(lat) <= 90 and abs(lon) <= 180")
            .groupBy("CallNumber").agg(first).select("CallNumber", "first.*"))


RECORD_DDL = ("CallNumber BIGINT, IncidentNumber BIGINT, CallType STRING, call_date DATE, City STRING, Neighborhood STRING, "
              "units ARRAY<STRUCT<UnitID: STRING, UnitType: STRING, Delay: FLOAT>>")


def records_of_calls(dispatches: DataFrame) -> DataFrame:
    """One record per call, with its ``units`` in the order in which they were sent.

    Other columns have the first value that any dispatch of the call knows.
    """
    place = [F.col("UnitSequenceInCallDispatch").alias("place"), F.col("RowID").alias("id")]
    once = distinct_dispatches(dispatches, "CallNumber", "IncidentNumber", "CallType", "CallDate", "City", "Neighborhood", "UnitID", "UnitType",
                               "Delay", "UnitSequenceInCallDispatch").withColumn("call_date", parse_date("CallDate"))
    names = ["IncidentNumber", "CallType", "call_date", "City", "Neighborhood"]
    first = [F.min(F.when(F.col(n).isNotNull(), F.struct(*place, F.col(n).alias("value")))).alias(n) for n in names]
    units = F.array_sort(F.collect_list(F.struct(*place, "UnitID", "UnitType", "Delay"))).alias("units")
    return once.groupBy("CallNumber").agg(*first, units).select("CallNumber", *(F.col(n)["value"].alias(n) for n in names), F.transform(
        "units", lambda u: F.struct(u.UnitID.alias("UnitID"), u.UnitType.alias("UnitType"), u.Delay.alias("Delay"))).alias("units"))


# ---- jobs over a data folder ---------------------------------------------------

def call_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One record per call with its units nested inside, written as JSON for other systems."""
    path = path or run_dir(spark, "call-records")
    write_json(records_of_calls(load_table(spark, data_dir, "fire_calls")), path)
    return read_json(spark, path, RECORD_DDL)



def calls_city_cleanup(spark: SparkSession, data_dir: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Which city spellings mean the same city; the dispatches are stored with one name per city."""
    return clean_cities(load_table(spark, data_dir, "fire_calls"), run_dir(spark, "named-cities"),
                        CITY_ALIASES if aliases is None else aliases)


def repeat_calls_nearby(spark: SparkSession, data_dir: str, radius_m: float = 500, days: int = 30) -> DataFrame:
    """Calls that had others of the same type close by in the days before."""
    calls = located_calls(load_table(spark, data_dir, "fire_calls")).checkpoint()
    near = nearby_before(calls.where("CallType is not null"), "CallType", radius_m, days)
    return calls.join(near, ["CallType", "lat", "lon", "day"]).select(
        "CallNumber", "CallType", F.col("day").alias("call_date"), "neighbours", "since")


def units_sent_together(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Groups of units that were sent to the same call at least twice, and to at least ``min_share`` of all calls.

    A tree of frequent patterns is built for each unit, so no pairs are listed
    that turn out to be rare.
    """
    from pyspark.ml.fpm import FPGrowth

    sent = load_table(spark, data_dir, "fire_calls").select("CallNumber", "UnitID").dropna().distinct()
    calls = sent.groupBy("CallNumber").agg(F.collect_list("UnitID").alias("items")).checkpoint()
    total = calls.count()
    if not total:
        return spark.createDataFrame([], "units STRING, unit_count INT, calls BIGINT")
    least = max(2, math.ceil(Decimal(str(min_share)) * total))
    # The model rounds the share up to whole calls; half a call less is safe from rounding errors.
    groups = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / total)).fit(calls).freqItemsets
    return groups.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_join(F.array_sort("items"), "+").alias("units"), F.size("items").alias("unit_count"), F.col("freq").alias("calls"))


def yearly_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per year, battalion and station area, with subtotals per battalion and year and a total.

    ``level`` tells a subtotal from a group whose year or station is unknown.
    """
    dispatches = distinct_dispatches(load_table(spark, data_dir, "fire_calls"), "CallNumber", "CallDate", "Battalion", "StationArea", "Delay")
    dated = dispatches.withColumn("call_year", year_of(parse_date("CallDate")))
    keys = [F.col("call_year"), F.col("Battalion"), F.col("StationArea")]
    level = F.element_at(F.create_map(*(F.lit(x) for pair in LEVELS.items() for x in pair)), F.grouping_id().cast("int"))
    return dated.rollup(*keys).agg(
        level.alias("level"), F.count("*").alias("dispatches"), F.countDistinct("CallNumber").alias("calls"),
        F.avg(F.col("Delay").cast("double")).alias("mean_delay")).select(
        "level", "call_year", "Battalion", "StationArea", "dispatches", "calls", "mean_delay")


# ---- expected results as SQL, over view fire_calls ------------------------------------------

# The units are given as JSON text here.
CALL_RECORDS_SQL = """
WITH d AS (
    SELECT DISTINCT ON (RowID) *, CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                                       THEN try_strptime(CallDate, '%m/%d/%Y')::DATE END AS call_date
    FROM fire_calls)
SELECT CallNumber, first(IncidentNumber ORDER BY UnitSequenceInCallDispatch, RowID) FILTER (IncidentNumber IS NOT NULL) AS IncidentNumber,
       first(CallType ORDER BY UnitSequenceInCallDispatch, RowID) FILTER (CallType IS NOT NULL) AS CallType,
       first(call_date ORDER BY UnitSequenceInCallDispatch, RowID) FILTER (call_date IS NOT NULL) AS call_date,
       first(City ORDER BY UnitSequenceInCallDispatch, RowID) FILTER (City IS NOT NULL) AS City,
       first(Neighborhood ORDER BY UnitSequenceInCallDispatch, RowID) FILTER (Neighborhood IS NOT NULL) AS Neighborhood,
       to_json(list({'UnitID': UnitID, 'UnitType': UnitType, 'Delay': Delay} ORDER BY UnitSequenceInCallDispatch, RowID)) AS units
FROM d GROUP BY CallNumber
"""

CALLS_CITY_CLEANUP_SQL = r"""
WITH RECURSIVE counts AS (
    SELECT City, COUNT(DISTINCT RowID) AS dispatches FROM fire_calls WHERE regexp_matches(City, '\S') GROUP BY City),
forms AS (SELECT *, trim(regexp_replace(lower(strip_accents(City)), '\s+', ' ', 'g')) AS form FROM counts),
links AS (
    SELECT a.City AS a, b.City AS b FROM forms a, forms b
    WHERE a.form = b.form OR (a.form = 'lp' AND b.form = 'larkport') OR (a.form = 'larkport' AND b.form = 'lp')
       OR (length(a.form) >= 5 AND length(b.form) >= 5 AND levenshtein(a.form, b.form) = 1)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT f.City, trim((SELECT c.City FROM reach r JOIN counts c ON c.City = r.b WHERE r.a = f.City
                     ORDER BY c.dispatches DESC, c.City LIMIT 1)) AS city_name, f.dispatches
FROM forms f
"""

REPEAT_CALLS_NEARBY_SQL = r"""
WITH placed AS (
    SELECT CallNumber, RowID, CallType,
           CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(CallDate, '%m/%d/%Y')::DATE END AS day,
           TRY_CAST(regexp_extract(Location, '^\((-?[0-9.]+), (-?[0-9.]+)\)$', 1) AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(Location, '^\((-?[0-9.]+), (-?[0-9.]+)\)$', 2) AS DOUBLE) AS lon
    FROM fire_calls),
calls AS (
    SELECT DISTINCT ON (CallNumber) * FROM placed WHERE day IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    ORDER BY CallNumber, RowID)
SELECT a.CallNumber, a.CallType, a.day AS call_date, COUNT(*) AS neighbours, MIN(b.day) AS since
FROM calls a JOIN calls b ON a.CallType = b.CallType AND a.CallNumber <> b.CallNumber AND b.day BETWEEN a.day - 30 AND a.day
 AND 6371000 * acos(least(1, sin(radians(a.lat)) * sin(radians(b.lat))
                             + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))) <= 500
GROUP BY ALL
"""

YEARLY_STATION_REPORT_SQL = """
WITH d AS (
    SELECT DISTINCT RowID, CallNumber, Battalion, StationArea, Delay,
           CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN CAST(year(try_strptime(CallDate, '%m/%d/%Y')) AS INTEGER) END AS call_year
    FROM fire_calls)
SELECT 'station' AS level, call_year, Battalion, StationArea, COUNT(*) AS dispatches, COUNT(DISTINCT CallNumber) AS calls, AVG(Delay) AS mean_delay
FROM d GROUP BY ALL
UNION ALL SELECT 'battalion', call_year, Battalion, NULL, COUNT(*), COUNT(DISTINCT CallNumber), AVG(Delay) FROM d GROUP BY call_year, Battalion
UNION ALL SELECT 'year', call_year, NULL, NULL, COUNT(*), COUNT(DISTINCT CallNumber), AVG(Delay) FROM d GROUP BY call_year
UNION ALL SELECT 'all', NULL, NULL, NULL, COUNT(*), COUNT(DISTINCT CallNumber), AVG(Delay) FROM d
"""
