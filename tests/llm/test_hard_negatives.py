"""Hard negatives against scoring all pairs; vectors are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from campusflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def plain_negatives(rows, is_anchor):
    usable = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(row, usable.get(i, row))
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, of == label) for i, (of, v) in usable.items() if i != anchor)
        for positive in [r for r in ranked if r[2]][:5]:
            within = [r for r in ranked if not r[2] and 30 * -positive[0] <= 100 * -r[0] <= 90 * -positive[0]]
            for rank, negative in enumerate(within[:10], 1):
                yield anchor, positive[1], rank, negative[1], -positive[0], -negative[0]


def check(spark, rows):
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, lambda i: i % 10 == 0))
    return found.count()


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_TOGETHER", 20)
    pick = random.Random(2)
    rows = [(i, [round(pick.gauss(0, 1), 1) for _ in range(4)], pick.randrange(4), "x") for i in range(-50, 350)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], 1 + i % 2, "x") for i in range(400, 900)]
    rows += [(i, [0.0] * 4, i % 3, None) for i in range(900, 930)]
    rows += [(1000, None, 1, "x"), (1010, [1.0, None], 1, "x"), (1020, [math.inf, 1.0], 1, "x"), (1030, [math.nan], 1, "x"),
             (1040, [1.0, 1.0], None, "x"), (None, [1.0, 1.0], 1, "x"), (1050, [], 2, "x"), (1060, [2.0], 2, "x"), rows[0], (10, [9.0] * 4, 0, "y")]
    assert check(spark, rows) > 1000


def test_large_components_few_rows_and_none(spark):
    rows = [(i, [3e5 * i, 1e6 - i * 9e4, 7e5], i % 2, None) for i in range(12)]
    check(spark, rows)
    assert check(spark, rows[:1]) == check(spark, []) == 0


def test_embeddings(spark, sf_dir):
    rows = [(*r, None) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert check(spark, rows) > 1000
