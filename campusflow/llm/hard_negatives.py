"""Hard negatives for contrastive training: rows of other labels that are like
an anchor, but clearly less so than its positives.

Anchors are scored against all rows block by block.  Of each block only pairs
that can count go on: first the likest rows of the anchor's label, then, with
the positives known, the likest rows of other labels in each positive's window
of scores.  Each pair's (anchor, descending score, id) is its key in a shuffle
that also sorts, so that a task reads the pairs of an anchor in order, opens a
window at each positive and emits the negatives as they pass by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import new_folder, save_step, spread

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LOW, HIGH = 30, 90
#: Anchors that all tasks hold at once, and those scored in one step.
ANCHORS_TOGETHER, ANCHORS_AT_ONCE = 16384, 256
POSITIVE, NEGATIVE = 0, 1
PAIR = "anchor long, score long, kind int, id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and finite numbers only, in whole steps of 1/256."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    rows = vectors.where("vec_id is not null and label is not null").where(finite).select(
        F.col("vec_id").alias("id"), F.struct("label", steps.alias("vector")).alias("row"))
    return spread(rows, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with those of ``b``."""
    largest = [float(np.abs(m).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def first_by_score(scores: np.ndarray, ids: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Those ``count`` of the places ``at`` with the highest scores; ties by id."""
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


class Scorer:
    """Picks the pairs of a block of anchors that can count, batch by batch."""

    def __init__(self, anchors: pa.Table, width: int, positives: dict[int, list[int]] | None = None):
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors, self.width = as_matrix(anchors["vector"].combine_chunks(), width), width
        self.positives = positives

    def chosen(self, anchor: int, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> np.ndarray:
        if self.positives is None:
            return first_by_score(scores, ids, np.flatnonzero(same & (ids != anchor)), POSITIVES)
        windows = [first_by_score(scores, ids, np.flatnonzero(~same & (scores >= -(-LOW * p // 100)) & (scores <= HIGH * p // 100)), NEGATIVES)
                   for p in self.positives.get(anchor, ())]
        return np.unique(np.concatenate(windows)) if windows else np.zeros(0, np.int64)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = POSITIVE if self.positives is None else NEGATIVE
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = as_matrix(batch["vector"], self.width)
            pairs = [np.zeros((0, 4), np.int64)]
            for start in range(0, len(self.ids), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                for anchor, label, scores in zip(self.ids[part].tolist(), self.labels[part], products(self.vectors[part], vectors)):
                    at = self.chosen(anchor, scores, ids, labels == label)
                    pairs.append(np.column_stack((np.full(len(at), anchor), scores[at], np.full(len(at), kind), ids[at])))
            anchor, score, kinds, found = np.concatenate(pairs).T
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(score), pa.array(kinds.astype(np.int32)), pa.array(found)],
                                             ["anchor", "score", "kind", "id"])


def sort_pairs(pairs: RDD, tasks: int) -> RDD:
    """Pairs of an anchor in one task, by descending score, positives first, then by id."""
    keys = pairs.map(lambda p: ((p[0], -p[1], p[2], p[3]), None))
    return keys.repartitionAndSortWithinPartitions(tasks, lambda key: key[0] * 0x9E3779B97F4A7C15 >> 32 & 0xFFFFFFFF).keys()


def open_windows(keys: Iterator[tuple], low: int = LOW, high: int = HIGH) -> Iterator[tuple]:
    """Negatives of each positive, from sorted pairs.  Only the open windows are held."""
    anchor, windows = None, []
    for now, score, kind, row in keys:
        if now != anchor:
            anchor, windows = now, []
        if kind == POSITIVE and len(windows) < POSITIVES:
            windows.append([row, -score, 0])
        for window in windows if kind == NEGATIVE else ():
            if window[2] < NEGATIVES and low * window[1] <= -100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], -score


def first_positives(keys: Iterator[tuple]) -> Iterator[tuple]:
    anchor, count = None, 0
    for now, score, kind, row in keys:
        anchor, count = now, count + 1 if now == anchor else 1
        if count <= POSITIVES:
            yield now, -score, kind, row


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``id``.  Scores are inner products of components in whole steps of
    1/256.  An anchor's positives are the 5 likest other rows of its label; the
    negatives of a positive are the 10 likest rows of other labels with 30% to
    90% of its score.  Equal scores go by smaller id.

    Rows with NULL anywhere or components that aren't finite take no part.  Of
    rows with the same id, the one with the least label and vector counts.
    Shorter vectors end in zeros.  An anchor without positives, or a positive
    without negatives, gives no rows.
    """
    spark = vectors.sparkSession
    rows = save_step(usable_rows(vectors))
    anchors = rows.where(is_anchor)
    count, width = anchors.agg(F.count("*")).first()[0], rows.agg(F.max(F.size("vector"))).first()[0] or 0
    tasks, blocks, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), count // ANCHORS_TOGETHER + 1, new_folder(spark)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        positives = sort_pairs(rows.mapInArrow(Scorer(held, width), PAIR).rdd, tasks).mapPartitions(first_positives).collect()
        scores: dict[int, list[int]] = {}
        for anchor, score, *_ in positives:
            scores.setdefault(anchor, []).append(score)
        pairs = rows.mapInArrow(Scorer(held, width, scores), PAIR).rdd.union(spark.sparkContext.parallelize(positives))
        spark.createDataFrame(sort_pairs(pairs, tasks).mapPartitions(open_windows), FOUND, verifySchema=False).write.mode("append").parquet(folder)
    return spark.read.schema(FOUND).parquet(folder)
