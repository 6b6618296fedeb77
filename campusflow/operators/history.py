"""Rows in time: nearest earlier and later rows, and a stored history of extracts."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def add_nearest(rows: DataFrame, events: DataFrame, key: str, time: str,
                before: dict[str, Column], after: dict[str, Column]) -> DataFrame:
    """Add values of the events nearest in time to every row.

    ``before`` names columns taken from the latest event of the same ``key`` at
    or before the row's ``time``, ``after`` those from the earliest event later
    than it; both are NULL without such an event.  All rows stay, also equal
    ones.  Rows and events are sorted together once per key, instead of being
    compared pair by pair.
    """
    named = lambda columns: F.struct(*(c.alias(n) for n, c in columns.items()))
    both = (rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
            .unionByName(events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), named(before).alias("_before"),
                                       named(after).alias("_after")), allowMissingColumns=True))
    # At the same time, events come first.
    order = Window.partitionBy("_key").orderBy("_time", F.col("_row").isNotNull())
    earlier = F.last("_before", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("_after", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (both.withColumns({"_before": earlier, "_after": later}).where("_row is not null")
            .select("_row.*", *(F.col(f"_before.{n}") for n in before), *(F.col(f"_after.{n}") for n in after)))


class StoredHistory:
    """Which keys were seen in a source of which only daily extracts are known.

    An entry is open while every extract has its key.  Under ``path``,
    ``closed`` has a folder for each day's closed entries, ``open`` one for the
    entries open after each day, and ``days`` the days that are merged.  A merge
    starts from the day before its own and notes its day last.  So a merge that
    is repeated or was broken off leaves the same history as a single one, and
    closed entries of earlier days are never written again.
    """

    def __init__(self, path: str, keys: dict[str, str]):
        self.path, self.keys = path, keys
        self.ddl = ", ".join(f"`{name}` {kind}" for name, kind in keys.items()) + ", seen_from DATE"

    def read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{part}")
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def open_after(self, spark: SparkSession, day: datetime.date | None) -> DataFrame:
        return self.read(spark, "open", f"{self.ddl}, as_of DATE").where(F.col("as_of") == F.lit(day)).drop("as_of")

    def merge(self, extract: DataFrame, day: datetime.date) -> None:
        """Merge the extract of ``day``; its repeated rows count once.

        Raises ``ValueError`` if a later day has been merged already.
        """
        spark = extract.sparkSession
        days = self.read(spark, "days", "day DATE, as_of DATE")
        before, newest = days.agg(F.max(F.when(F.col("day") < F.lit(day), F.col("day"))), F.max("day")).first()
        if newest and newest > day:
            raise ValueError(f"the extract of {newest} was merged before that of {day}")
        known = self.open_after(spark, before).alias("known")
        present = extract.select(*self.keys).distinct().withColumn("here", F.lit(True)).alias("present")
        same = [F.col(f"known.{k}").eqNullSafe(F.col(f"present.{k}")) for k in self.keys]
        merged = known.join(present, same, "full").select(
            *(F.coalesce(f"known.{k}", f"present.{k}").alias(k) for k in self.keys),
            F.coalesce("seen_from", F.lit(day)).alias("seen_from"), F.coalesce("here", F.lit(False)).alias("here"))
        for part, rows in ((f"closed/seen_until={day}", merged.where("not here").drop("here")),
                           (f"open/as_of={day}", merged.where("here").drop("here")),
                           (f"days/as_of={day}", spark.range(1).select(F.lit(day).alias("day")))):
            rows.write.mode("overwrite").parquet(f"{self.path}/{part}")

    def entries(self, spark: SparkSession) -> DataFrame:
        """All entries: the keys, ``seen_from`` and ``seen_until``, NULL if open."""
        newest = self.read(spark, "days", "day DATE, as_of DATE").agg(F.max("day")).first()[0]
        closed = self.read(spark, "closed", f"{self.ddl}, seen_until DATE").where(F.col("seen_until") <= F.lit(newest))
        return closed.unionByName(self.open_after(spark, newest).withColumn("seen_until", F.lit(None).cast("date")))
