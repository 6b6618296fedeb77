"""Declared schemas of the six datasets, record binding and schema reports.

Each dataset has one declared layout, kept here as a DDL string (the form a
user passes to ``DataFrameReader.schema``) and exposed as a ``StructType``.
Text fields keep their raw layout: dates stay text where the source stores
text, and the flight ``date`` must never be inferred, because inference
would turn ``01011245`` into the number 1011245.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Candy counts by state and colour.
TALLIES_DDL = "State STRING, Color STRING, Count INT"

# Bike-share trips, one row per trip.
TRIPS_DDL = (
    "trip_id BIGINT, starttime STRING, stoptime STRING, bikeid BIGINT, "
    "tripduration INT, from_station_id BIGINT, from_station_name STRING, "
    "to_station_id BIGINT, to_station_name STRING, usertype STRING, "
    "gender STRING, birthyear INT"
)

# Emergency dispatches, one row per unit sent to a call (28 columns).
CALLS_DDL = (
    "CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, "
    "CallDate STRING, WatchDate STRING, CallFinalDisposition STRING, "
    "AvailableDtTm STRING, Address STRING, City STRING, Zipcode INT, "
    "Battalion STRING, StationArea STRING, Box STRING, OriginalPriority STRING, "
    "Priority STRING, FinalPriority INT, ALSUnit BOOLEAN, CallTypeGroup STRING, "
    "NumAlarms INT, UnitType STRING, UnitSequenceInCallDispatch INT, "
    "FirePreventionDistrict STRING, SupervisorDistrict STRING, "
    "Neighborhood STRING, Location STRING, RowID STRING, Delay FLOAT"
)

# IoT sensor readings; the CO2 column is spelled with a zero.
READINGS_DDL = (
    "battery_level BIGINT, c02_level BIGINT, cca2 STRING, cca3 STRING, "
    "cn STRING, device_id BIGINT, device_name STRING, humidity BIGINT, "
    "ip STRING, latitude DOUBLE, lcd STRING, longitude DOUBLE, scale STRING, "
    "temp BIGINT, timestamp BIGINT"
)

# Device readings with the epoch milliseconds at which they came in.
FEED_DDL = ("arrived BIGINT, device_id BIGINT, timestamp BIGINT, cn STRING, "
            "temp BIGINT, c02_level BIGINT")

# Flight departures; date is MMddHHmm text with no year.
FLIGHTS_DDL = ("date STRING, delay INT, distance INT, origin STRING, "
               "destination STRING")

# Employee database tables.
EMPLOYEES_DDL = ("emp_no BIGINT, birth_date DATE, first_name STRING, "
                 "last_name STRING, gender STRING, hire_date DATE")
SALARIES_DDL = "emp_no BIGINT, salary INT, from_date DATE, to_date DATE"
TITLES_DDL = "emp_no BIGINT, title STRING, from_date DATE, to_date DATE"

DATASET_DDL = {
    "candy_tallies": TALLIES_DDL,
    "bike_trips": TRIPS_DDL,
    "fire_calls": CALLS_DDL,
    "device_readings": READINGS_DDL,
    "reading_feed": FEED_DDL,
    "flight_delays": FLIGHTS_DDL,
    "employees": EMPLOYEES_DDL,
    "salaries": SALARIES_DDL,
    "titles": TITLES_DDL,
}


def struct_of(ddl: str) -> T.StructType:
    """The programmatic ``StructType`` for a DDL string (all fields nullable)."""
    return T.StructType.fromDDL(ddl)


def trips_struct() -> T.StructType:
    """The trips layout written out field by field, as a programmatic schema."""
    return T.StructType([
        T.StructField("trip_id", T.LongType(), True),
        T.StructField("starttime", T.StringType(), True),
        T.StructField("stoptime", T.StringType(), True),
        T.StructField("bikeid", T.LongType(), True),
        T.StructField("tripduration", T.IntegerType(), True),
        T.StructField("from_station_id", T.LongType(), True),
        T.StructField("from_station_name", T.StringType(), True),
        T.StructField("to_station_id", T.LongType(), True),
        T.StructField("to_station_name", T.StringType(), True),
        T.StructField("usertype", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("birthyear", T.IntegerType(), True),
    ])


class RecordBindingError(ValueError):
    """A table does not fit a record type; ``field`` names the culprit."""

    def __init__(self, field: str, reason: str):
        super().__init__(f"field '{field}': {reason}")
        self.field = field


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _can_widen(source: T.DataType, target: T.DataType) -> bool:
    """Whether values of ``source`` fit ``target`` without loss (an up-cast)."""
    if source == target or isinstance(source, T.NullType):
        return True
    s_rank = _INTEGRAL_RANK.get(type(source))
    t_rank = _INTEGRAL_RANK.get(type(target))
    if s_rank and t_rank:
        return s_rank <= t_rank
    if isinstance(target, T.DoubleType):
        return s_rank is not None or isinstance(source, T.FloatType)
    if isinstance(target, T.FloatType):
        return s_rank is not None and s_rank <= 2
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType))
    return False


def bind_record(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind a table to a record type by name, case-insensitively.

    Every record field must be present and its type must widen to the
    record's type; otherwise ``RecordBindingError`` names the field.  The
    result has exactly the record's columns, in record order and types.
    This check is on metadata only and runs before any data is read.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in record.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise RecordBindingError(field.name, "missing from the input")
        if not _can_widen(found.dataType, field.dataType):
            raise RecordBindingError(
                field.name,
                f"type {found.dataType.simpleString()} cannot widen to "
                f"{field.dataType.simpleString()}")
        columns.append(df[found.name].cast(field.dataType).alias(field.name))
    return df.select(*columns)


SCHEMA_REPORT_DDL = ("position INT, column_name STRING, data_type STRING, "
                     "nullable BOOLEAN")


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: 1-based position, name, type name, nullability.

    Built from the schema (metadata), never from the table's rows.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT_DDL)
