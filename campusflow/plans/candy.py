"""Candy tallies: total count per state and colour.

The source is a headed CSV read with inferred types.  Values are taken as
stored -- ``CA``, ``ca`` and ``CA `` are three states -- and a NULL state or
colour forms its own group.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import run_dir
from campusflow.sources.files import read_csv_inferred, read_parquet, write_parquet

log = logging.getLogger(__name__)


@dataclass
class TallyReport:
    """Totals sorted largest first, and how many (state, colour) groups there are."""

    totals: DataFrame
    groups: int


def state_color_totals(tallies: DataFrame) -> DataFrame:
    """Sum of ``Count`` per (State, Color); NULL counts are skipped."""
    return (tallies.groupBy("State", "Color")
            .agg(F.sum("Count").cast("bigint").alias("total")))


def _report(totals: DataFrame) -> TallyReport:
    # Save the grouped result once to the shared folder, so the group count
    # and the returned rows share one scan of the source.
    spark = totals.sparkSession
    path = run_dir(spark, "tallies")
    write_parquet(totals, path)
    saved = read_parquet(spark, path)
    groups = saved.count()
    log.info("state/colour groups: %d", groups)
    return TallyReport(saved.orderBy(F.desc_nulls_last("total")), groups)


def tally_report(tallies: DataFrame, state: str | None = None) -> TallyReport:
    """Totals per state and colour, optionally for one exact state."""
    if state is not None:
        tallies = tallies.where(F.col("State") == F.lit(state))
    return _report(state_color_totals(tallies))


def tally_by_state_color(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the tallies CSV (types inferred) and total them per state and colour."""
    return tally_report(read_csv_inferred(spark, csv_path)).totals


def tally_for_state(spark: SparkSession, csv_path: str, state: str = "CA") -> DataFrame:
    """``tally_by_state_color`` for one state, matched exactly."""
    return tally_report(read_csv_inferred(spark, csv_path), state).totals


# What tally_by_state_color computes, over a view named candy_tallies.
TALLY_BY_STATE_COLOR_SQL = """
SELECT State, Color, CAST(SUM(Count) AS BIGINT) AS total
FROM candy_tallies GROUP BY State, Color
ORDER BY total DESC NULLS LAST
"""

# What tally_for_state computes for the default state 'CA'.
TALLY_FOR_STATE_SQL = """
SELECT State, Color, CAST(SUM(Count) AS BIGINT) AS total
FROM candy_tallies WHERE State = 'CA' GROUP BY State, Color
ORDER BY total DESC NULLS LAST
"""
