"""Nearest rows in time and the stored history; staff rows are made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from campusflow.operators.history import StoredHistory, add_nearest
from campusflow.plans import employees
from tests.conftest import as_bag

DAY = datetime.date(2000, 1, 1)


def day(n):
    return DAY + datetime.timedelta(n)


def test_nearest_rows_with_ties_gaps_and_repeats(spark):
    rows = spark.createDataFrame([(1, day(5), "a"), (1, day(5), "a"), (1, day(0), "b"), (1, day(9), "c"), (2, day(5), "d"), (None, day(5), "e"),
                                  (1, None, "f")], "id INT, at DATE, name STRING")
    events = spark.createDataFrame([(1, day(5), 50), (1, day(7), 70), (1, day(2), 20), (3, day(5), 99)], "id INT, at DATE, pay INT")
    found = add_nearest(rows, events, "id", "at", {"pay": F.col("pay"), "since": F.col("at")}, {"next": F.col("pay")})
    assert found.columns == ["id", "at", "name", "pay", "since", "next"]
    assert as_bag(found.select("name", "pay", "since", "next").collect()) == as_bag([
        ("a", 50, day(5), 70), ("a", 50, day(5), 70), ("b", None, None, 20), ("c", 70, day(7), None), ("d", None, None, None),
        ("e", None, None, None), ("f", None, None, 20)])


def test_pay_at_promotion_of_odd_tables(spark, odd_dir):
    titles = spark.read.parquet(f"{odd_dir}/titles.parquet")
    assert employees.pay_at_promotion(spark, odd_dir).count() == titles.count()


def test_history_of_changing_extracts(spark, tmp_path):
    history = StoredHistory(f"{tmp_path}/titles", {"emp_no": "BIGINT", "title": "STRING"})
    extracts = [[(1, "a"), (1, "a"), (2, None)], [(1, "a"), (3, "c")], [(2, None), (3, "C")], []]
    expected = [(1, "a", day(0), day(2)), (2, None, day(0), day(1)), (2, None, day(2), day(3)), (3, "c", day(1), day(2)), (3, "C", day(2), day(3))]
    for n, extract in enumerate(extracts):
        for _ in range(2):  # the second merge of a day changes nothing
            history.merge(spark.createDataFrame(extract, "emp_no BIGINT, title STRING"), day(n))
            closed = [e for e in expected if e[3] <= day(n)]
            still = [(*e[:3], None) for e in expected if e[2] <= day(n) < e[3]]
            assert as_bag(history.entries(spark).collect()) == as_bag(closed + still)
    with pytest.raises(ValueError, match="was merged before"):
        history.merge(spark.createDataFrame([], "emp_no BIGINT, title STRING"), day(1))


def test_merge_goes_on_after_being_broken_off(spark, tmp_path):
    history = StoredHistory(f"{tmp_path}/titles", {"id": "INT"})
    history.merge(spark.createDataFrame([(1,), (2,)], "id INT"), day(0))
    # Only the first half of the next merge was written.
    spark.createDataFrame([(7, day(0))], "id INT, seen_from DATE").write.parquet(f"{tmp_path}/titles/closed/seen_until={day(1)}")
    assert as_bag(history.entries(spark).collect()) == as_bag([(1, day(0), None), (2, day(0), None)])
    history.merge(spark.createDataFrame([(2,)], "id INT"), day(1))
    assert as_bag(history.entries(spark).collect()) == as_bag([(1, day(0), day(1)), (2, day(0), None)])
