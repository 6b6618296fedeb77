"""Loading the datasets from a data folder.

A data folder holds one table per dataset, as ``<name>.parquet`` or, in the
raw layout the datasets arrive in, as headed ``<name>.csv`` or JSON Lines
``<name>.json`` (each a file or a folder of parts).  Tables are always read
with their declared schema, so a source whose stored types drift from the
declared layout is caught at read time instead of changing query results,
and text fields such as the flight ``date`` stay text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.files import read_csv
from campusflow.sources.schemas import DATASET_DDL, struct_of


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` from ``data_dir`` with its declared schema.

    Parquet is preferred; a raw CSV or JSON Lines table is used when no
    Parquet table is present.  Raises ``ValueError`` if a Parquet table lacks
    declared columns, which would else be read as NULL.
    """
    ddl = DATASET_DDL[name]
    try:
        stored = {c.lower() for c in spark.read.parquet(table_path(data_dir, name)).columns}
        missing = [c for c in struct_of(ddl).names if c.lower() not in stored]
        if missing:
            raise ValueError(f"table {name} has no column {', '.join(missing)}")
        return spark.read.schema(ddl).parquet(table_path(data_dir, name))
    except AnalysisException as missing:
        for fmt in ("csv", "json"):
            try:
                if fmt == "csv":
                    return read_csv(spark, table_path(data_dir, name, fmt), ddl)
                return spark.read.schema(ddl).json(table_path(data_dir, name, fmt))
            except AnalysisException:
                continue
        raise missing
