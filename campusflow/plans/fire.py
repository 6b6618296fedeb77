"""Emergency dispatches: one row per unit sent to a call.

``CallDate`` is ``MM/dd/yyyy`` text, parsed strictly: unpadded, empty or
NULL text gives no date and such rows drop out of any year filter without
an error.  Year filters use the calendar year; week keys use the ISO week,
so 31 December can count in week 1.  A dispatch is a distinct ``RowID``:
jobs that count dispatches or incidents drop exact copies first, jobs that
count rows keep them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.expressions import (hour_of_twelve_hour_clock, in_year,
                                              iso_week_of, month_of, parse_date, year_of)
from campusflow.operators.relational import top_k
from campusflow.operators.sketches import approx_distinct, approx_quantiles
from campusflow.session import run_dir
from campusflow.sources.catalog import save_managed_table, sql_query
from campusflow.sources.files import read_csv, read_parquet, write_parquet
from campusflow.sources.schemas import CALLS_DDL
from campusflow.sources.tables import load_table


def with_call_date(calls: DataFrame) -> DataFrame:
    """Add ``CallDateParsed`` (strict ``MM/dd/yyyy``) and its ``CallYear``."""
    parsed = parse_date("CallDate")
    return calls.withColumns({"CallDateParsed": parsed,
                              "CallYear": year_of(parsed)})


def calls_in_year(calls: DataFrame, year: int) -> DataFrame:
    return calls.where(in_year(parse_date("CallDate"), year))


def distinct_dispatches(calls: DataFrame, *columns: str) -> DataFrame:
    """One row per ``RowID``: exact copies collapse.

    With ``columns``, only those (and ``RowID``) are kept.  Rows sharing a
    ``RowID`` are exact copies, so a plain ``distinct`` over the kept columns
    collapses them; it runs as a hash aggregate, where keeping one
    arbitrary row per id would sort every column.
    """
    if columns:
        calls = calls.select("RowID", *columns)
    return calls.distinct()


# ---- DataFrame-level analyses ------------------------------------------------

def call_types_of_year(calls: DataFrame, year: int = 2018) -> DataFrame:
    return calls_in_year(calls, year).select("CallType").distinct()


def monthly_counts(calls: DataFrame, year: int = 2018) -> DataFrame:
    return (calls_in_year(calls, year)
            .groupBy(month_of(parse_date("CallDate")).alias("CallMonth"))
            .count().orderBy(F.desc("count")))


def neighborhood_counts(calls: DataFrame, year: int = 2018,
                        city: str = "Larkport") -> DataFrame:
    return (calls_in_year(calls, year).where(F.col("City") == F.lit(city))
            .groupBy("Neighborhood").count().orderBy(F.desc("count")))


def neighborhood_response_times(calls: DataFrame, year: int = 2018) -> DataFrame:
    return (calls_in_year(calls, year).groupBy("Neighborhood")
            .agg(F.avg(F.col("Delay").cast("double")).alias("response_time"))
            .orderBy(F.desc("response_time")))


def weekly_counts(calls: DataFrame, year: int = 2018) -> DataFrame:
    return (calls_in_year(calls, year)
            .groupBy(iso_week_of(parse_date("CallDate")).alias("CallWeekInTheYear"))
            .count().orderBy(F.desc("count")))


def neighborhood_zip_counts(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("Neighborhood", "Zipcode").count()
            .orderBy(F.desc("count")))


def call_type_delay_stats(calls: DataFrame) -> DataFrame:
    return (distinct_dispatches(calls, "CallType", "IncidentNumber", "Delay")
            .groupBy("CallType")
            .agg(F.countDistinct("IncidentNumber").alias("calls"),
                 F.count(F.lit(1)).alias("dispatches"),
                 F.avg(F.col("Delay").cast("double")).alias("avg_delay"),
                 F.max("Delay").alias("max_delay")))


def battalion_year_incidents(calls: DataFrame) -> DataFrame:
    return (with_call_date(calls).groupBy("Battalion", "CallYear")
            .agg(F.countDistinct("IncidentNumber").alias("incidents")))


def neighborhood_incident_estimates(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("Neighborhood")
            .agg(approx_distinct("IncidentNumber").alias("approx_incidents")))


def neighborhood_delay_percentiles(calls: DataFrame) -> DataFrame:
    """Median and 90th percentile of ``Delay`` per neighbourhood.

    The sketch skips NULL delays, so a neighbourhood whose delays are all
    NULL still appears, with NULL percentiles.
    """
    q = approx_quantiles("Delay", [0.5, 0.9])
    return (calls.groupBy("Neighborhood")
            .agg(q.alias("_q"))
            .select("Neighborhood", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def unit_type_year_stats(calls: DataFrame) -> DataFrame:
    dispatches = distinct_dispatches(calls, "UnitType", "CallDate",
                                     "UnitSequenceInCallDispatch", "Delay")
    return (with_call_date(dispatches)
            .groupBy("UnitType", "CallYear")
            .agg(F.count(F.lit(1)).alias("dispatches"),
                 F.count(F.when(F.col("UnitSequenceInCallDispatch") > 1, 1))
                 .alias("later_units"),
                 F.avg(F.col("Delay").cast("double")).alias("avg_delay")))


def hourly_dispatch_load(calls: DataFrame) -> DataFrame:
    """Distinct dispatches and mean delay per hour of the unit's availability time."""
    dispatches = distinct_dispatches(calls, "AvailableDtTm", "Delay")
    return (dispatches.groupBy(hour_of_twelve_hour_clock("AvailableDtTm").alias("hour"))
            .agg(F.count(F.lit(1)).alias("dispatches"),
                 F.avg(F.col("Delay").cast("double")).alias("avg_delay")))


# ---- jobs over a data folder ---------------------------------------------------

def call_types_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Distinct call types recorded in one calendar year."""
    return call_types_of_year(load_table(spark, data_dir, "fire_calls"), year)


def calls_by_month(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Dispatch rows per month of one year, busiest first."""
    return monthly_counts(load_table(spark, data_dir, "fire_calls"), year)


def calls_by_neighborhood(spark: SparkSession, data_dir: str, year: int = 2018,
                          city: str = "Larkport") -> DataFrame:
    """Dispatch rows per neighbourhood for one year and one exact city name."""
    return neighborhood_counts(load_table(spark, data_dir, "fire_calls"), year, city)


def response_time_by_neighborhood(spark: SparkSession, data_dir: str,
                                  year: int = 2018) -> DataFrame:
    """Mean response delay per neighbourhood in one year (all cities), worst first."""
    return neighborhood_response_times(load_table(spark, data_dir, "fire_calls"), year)


def calls_by_week(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Dispatch rows per ISO week of the calls in one calendar year."""
    return weekly_counts(load_table(spark, data_dir, "fire_calls"), year)


def calls_by_neighborhood_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch rows per neighbourhood and ZIP code over all years."""
    return neighborhood_zip_counts(load_table(spark, data_dir, "fire_calls"))


def delay_stats_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, dispatches, mean and worst delay per call type in one pass."""
    return call_type_delay_stats(load_table(spark, data_dir, "fire_calls"))


def incidents_per_battalion_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incidents per battalion and call year."""
    return battalion_year_incidents(load_table(spark, data_dir, "fire_calls"))


def approx_incidents_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct incidents per neighbourhood over all years."""
    return neighborhood_incident_estimates(load_table(spark, data_dir, "fire_calls"))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of response delay per neighbourhood."""
    return neighborhood_delay_percentiles(load_table(spark, data_dir, "fire_calls"))


def dispatches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatches and mean delay per hour of day, for staffing by shift.

    The hour comes from ``AvailableDtTm`` (12-hour clock); rows without a
    valid time form the NULL hour.  Exact copies count once.
    """
    return hourly_dispatch_load(load_table(spark, data_dir, "fire_calls"))


def dispatches_by_unit_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatches, later units and mean delay per unit type and call year."""
    return unit_type_year_stats(load_table(spark, data_dir, "fire_calls"))


def calls_parquet_roundtrip(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Store the calls as Parquet (replacing the folder) and read them back."""
    out = out_dir or run_dir(spark, "calls-parquet")
    write_parquet(load_table(spark, data_dir, "fire_calls"), out)
    return read_parquet(spark, out)


def calls_partitioned_export(spark: SparkSession, data_dir: str, year: int = 2018,
                             out_dir: str | None = None) -> DataFrame:
    """Write the calls as Parquet, one folder per call year; read one year back.

    Reading a single ``CallYear=`` folder touches only that year's files.
    """
    out = out_dir or run_dir(spark, "calls-by-year")
    calls = load_table(spark, data_dir, "fire_calls").withColumn(
        "CallYear", year_of(parse_date("CallDate")))
    # No shuffle by year: a single year may hold a large share of all rows,
    # and a year-keyed shuffle would hand it to one writer task.  Each input
    # task writes its own file into every year folder it touches.
    write_parquet(calls, out, partition_by=["CallYear"])
    columns = ["CallNumber", "UnitID", "IncidentNumber", "CallType", "CallDate",
               "Neighborhood", "Zipcode", "RowID", "Delay"]
    try:
        back = (spark.read.option("basePath", out)
                .parquet(f"{out}/CallYear={year}"))
    except AnalysisException:
        # No call fell in that year, so it has no folder: an empty result.
        back = (spark.read.schema(CALLS_DDL).parquet(out).limit(0)
                .withColumn("CallYear", F.lit(year)))
    return back.select(*columns, F.col("CallYear").cast("int").alias("CallYear"))


NEIGHBORHOOD_RANKING_SQL = """
SELECT Neighborhood, COUNT(1) AS NumberOfCalls
FROM IDENTIFIER(:table)
GROUP BY Neighborhood
ORDER BY NumberOfCalls DESC, Neighborhood ASC NULLS FIRST
LIMIT :k
"""


def top_neighborhoods_from_table(spark: SparkSession, data_dir: str,
                                 table: str = "fire_calls_saved", k: int = 10,
                                 database: str = "campusflow") -> DataFrame:
    """Re-save the calls as a managed table, then rank neighbourhoods in SQL."""
    qualified = save_managed_table(load_table(spark, data_dir, "fire_calls"),
                                   table, database)
    return sql_query(spark, NEIGHBORHOOD_RANKING_SQL,
                     {"table": qualified, "k": k})


def ingest_calls(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load raw dispatch CSV with the declared schema into a Parquet table.

    Fields that do not fit their type become NULL; exact copies collapse to
    one row per ``RowID``; ``CallDateParsed`` and ``CallYear`` are added.
    The table is partitioned by ``CallYear``; the folder is replaced, so a
    rerun does not append.
    """
    raw = read_csv(spark, csv_path, CALLS_DDL)
    clean = with_call_date(distinct_dispatches(raw))
    # One folder per call year, so later year filters read only that year.
    # No shuffle by year: each task writes its own file into each year it holds.
    write_parquet(clean, out_dir, partition_by=["CallYear"])
    # The schema is given so that an input without rows reads back empty.
    back = read_parquet(spark, out_dir, clean.schema)
    return back.select(*[c for c in back.columns if c != "CallYear"],
                       F.col("CallYear").cast("int").alias("CallYear"))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank texts and different values, in one scan.

    Different values are estimated with mergeable sketches: exact for small
    numbers, else within about 1%.
    """
    profiles = []
    for i, field in enumerate(table.schema.fields):
        c = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        blank = c.rlike(r"^[ \t\r\n]*$") if kind == "string" else F.lit(False)
        # Sketches skip empty text, hence the leading mark.
        values = F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), 14)
        profiles.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(kind).alias("data_type"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(c.isNull()).alias("nulls"), F.count_if(blank).alias("blanks"),
            F.hll_sketch_estimate(values).alias("distinct_values")))
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def calls_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, blanks and number of spellings per column of the raw dispatches."""
    return column_profile(load_table(spark, data_dir, "fire_calls"))


# ---- expected results as SQL, over a view named fire_calls (default parameters) ------------

_STRICT_DATE = ("CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
                "THEN try_strptime(CallDate, '%m/%d/%Y')::DATE END")

CALL_TYPES_IN_YEAR_SQL = f"""
SELECT DISTINCT CallType FROM fire_calls WHERE year({_STRICT_DATE}) = 2018
"""

CALLS_BY_MONTH_SQL = f"""
SELECT CAST(month({_STRICT_DATE}) AS INTEGER) AS CallMonth, COUNT(*) AS count
FROM fire_calls WHERE year({_STRICT_DATE}) = 2018
GROUP BY 1 ORDER BY count DESC
"""

CALLS_BY_NEIGHBORHOOD_SQL = f"""
SELECT Neighborhood, COUNT(*) AS count FROM fire_calls
WHERE year({_STRICT_DATE}) = 2018 AND City = 'Larkport'
GROUP BY Neighborhood ORDER BY count DESC
"""

RESPONSE_TIME_BY_NEIGHBORHOOD_SQL = f"""
SELECT Neighborhood, AVG(CAST(Delay AS DOUBLE)) AS response_time FROM fire_calls
WHERE year({_STRICT_DATE}) = 2018
GROUP BY Neighborhood ORDER BY response_time DESC
"""

CALLS_BY_WEEK_SQL = f"""
SELECT CAST(weekofyear({_STRICT_DATE}) AS INTEGER) AS CallWeekInTheYear, COUNT(*) AS count
FROM fire_calls WHERE year({_STRICT_DATE}) = 2018
GROUP BY 1 ORDER BY count DESC
"""

CALLS_BY_NEIGHBORHOOD_ZIP_SQL = """
SELECT Neighborhood, Zipcode, COUNT(*) AS count FROM fire_calls
GROUP BY Neighborhood, Zipcode ORDER BY count DESC
"""

DELAY_STATS_BY_CALL_TYPE_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY RowID) AS rn
                          FROM fire_calls) WHERE rn = 1)
SELECT CallType, COUNT(DISTINCT IncidentNumber) AS calls, COUNT(*) AS dispatches,
       AVG(CAST(Delay AS DOUBLE)) AS avg_delay, MAX(Delay) AS max_delay
FROM d GROUP BY CallType
"""

INCIDENTS_PER_BATTALION_YEAR_SQL = f"""
SELECT Battalion, CAST(year({_STRICT_DATE}) AS INTEGER) AS CallYear,
       COUNT(DISTINCT IncidentNumber) AS incidents
FROM fire_calls GROUP BY 1, 2
"""

DISPATCHES_BY_UNIT_TYPE_YEAR_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY RowID) AS rn
                          FROM fire_calls) WHERE rn = 1)
SELECT UnitType, CAST(year({_STRICT_DATE}) AS INTEGER) AS CallYear,
       COUNT(*) AS dispatches,
       COUNT(*) FILTER (WHERE UnitSequenceInCallDispatch > 1) AS later_units,
       AVG(CAST(Delay AS DOUBLE)) AS avg_delay
FROM d GROUP BY 1, 2
"""

DISPATCHES_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT RowID, AvailableDtTm, Delay FROM fire_calls)
SELECT CASE WHEN regexp_matches(AvailableDtTm,
                 '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$')
            THEN CAST(hour(try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER)
       END AS hour,
       COUNT(*) AS dispatches, AVG(CAST(Delay AS DOUBLE)) AS avg_delay
FROM d GROUP BY 1
"""

CALLS_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM fire_calls"

CALLS_PARTITIONED_EXPORT_SQL = f"""
SELECT CallNumber, UnitID, IncidentNumber, CallType, CallDate, Neighborhood,
       Zipcode, RowID, Delay, CAST(year({_STRICT_DATE}) AS INTEGER) AS CallYear
FROM fire_calls WHERE year({_STRICT_DATE}) = 2018
"""

TOP_NEIGHBORHOODS_FROM_TABLE_SQL = """
SELECT Neighborhood, COUNT(*) AS NumberOfCalls FROM fire_calls
GROUP BY Neighborhood ORDER BY NumberOfCalls DESC, Neighborhood ASC NULLS FIRST
LIMIT 10
"""

FIRE_CALLS_INGEST_SQL = f"""
SELECT * EXCLUDE (rn), {_STRICT_DATE} AS CallDateParsed,
       CAST(year({_STRICT_DATE}) AS INTEGER) AS CallYear
FROM (SELECT *, row_number() OVER (PARTITION BY RowID) AS rn FROM fire_calls)
WHERE rn = 1
"""


# ---- model ---------------------------------------------------------------------

PRIORITY_FEATURES = ("CallType", "Neighborhood", "Battalion", "UnitType", "CallMonth")


def call_priority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each call's final priority (2 or 3) from what is known at dispatch.

    One example per incident, from its dispatch with the smallest ``RowID``
    (a mergeable arg-min, so incidents with many units cost nothing extra).
    Incidents with ``IncidentNumber % 5 == 0`` are held out and scored.
    A multinomial naive Bayes model over one-hot encoded call type,
    neighbourhood, battalion, unit type and call month gives
    ``probability_3``; it is fitted in a single pass over the examples.
    """
    from pyspark.ml.classification import NaiveBayes

    from campusflow.operators.learn import (feature_pipeline, nothing_to_score,
                                            positive_probability)
    from campusflow.operators.relational import min_row_by

    calls = load_table(spark, data_dir, "fire_calls")
    payload = ["CallType", "Neighborhood", "Battalion", "UnitType", "CallDate",
               "FinalPriority"]
    first = min_row_by(["IncidentNumber"], [F.col("RowID")], payload, calls)
    examples = first.select(
        "IncidentNumber",
        (F.col("FinalPriority") == 3).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in PRIORITY_FEATURES[:4]],
        F.coalesce(month_of(parse_date("CallDate")).cast("string"), F.lit("(none)"))
        .alias("CallMonth"))
    held_out = (F.col("IncidentNumber") % 5) == 0
    train = examples.where(~held_out & F.col("label").isNotNull()).persist()
    test = examples.where(held_out)
    if nothing_to_score(train, test):
        train.unpersist()
        return spark.createDataFrame(
            [], "IncidentNumber BIGINT, predicted_priority INT, probability_3 DOUBLE")
    model = feature_pipeline(list(PRIORITY_FEATURES), [], NaiveBayes(
        modelType="multinomial", smoothing=1.0)).fit(train)
    train.unpersist()
    scored = model.transform(test)
    return scored.select(
        "IncidentNumber",
        F.when(F.col("prediction") == 1.0, 3).otherwise(2).cast("int")
        .alias("predicted_priority"),
        positive_probability(scored).alias("probability_3"))
