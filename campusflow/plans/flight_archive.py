"""Flights stored by month, of which single months are delivered anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.schemas import FLIGHTS_DDL


def store_months(flights: DataFrame, path: str) -> None:
    """Write the flights to ``path`` with a folder per month of ``date``, in place of
    what is stored for these months; other months' files stay as they are."""
    (flights.withColumn("month", F.substring("date", 1, 2)).write.partitionBy("month").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def redeliver_month(delivery: DataFrame, month: str, path: str) -> None:
    """Replace one month by a corrected delivery of it.

    An empty delivery replaces nothing.  Raises ``ValueError`` if it has rows of
    another month.
    """
    if not delivery.where(~F.col("date").startswith(month)).isEmpty():
        raise ValueError(f"the delivery of month {month} has flights of other months")
    store_months(delivery, path)


def rows_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Number of rows stored for each ``month``."""
    return (spark.read.schema(f"{FLIGHTS_DDL}, month STRING").parquet(path)
            .groupBy("month").agg(F.count("*").alias("rows")))
