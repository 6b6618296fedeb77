"""Text quality scores from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse vector of +1 and -1, and adds
up those of its neighbours over the whole corpus: words used alike get alike
vectors, in one pass and with no word-by-word matrix.  Words share a bounded
number of slots, so that the table of vectors has the same size for any
corpus.  A text is the mean of its words' vectors; a network of two layers
turns it into a probability, whose temperature is set on labelled rows that
the training did not see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import BYTE_HASHES, Stretches
from campusflow.llm.tables import read_corpus_table

#: Words are hashed into so many slots, each with a vector of so many numbers.
SLOTS = 4096
DIMENSIONS = 64
REPEATED, NUMBER, CAPITALS = range(3)
#: +1 and -1 entries of a slot's own vector.
NONZERO = 4
#: Neighbours on each side that count towards a word's vector.
NEIGHBOURS = 2
#: The most labelled rows that are fetched to train the network on.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
#: What each byte is; characters beyond ASCII count as letters.
SPACE, LETTER, DIGIT, SIGN = range(4)
KINDS = np.array([LETTER if b > 127 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else
                  SPACE if chr(b).isspace() else SIGN for b in range(256)], np.int8)
IS_UPPER = np.array([b < 128 and chr(b).isupper() for b in range(256)], np.uint8)


def slots_of(text: str | None) -> np.ndarray:
    """The slots of a text's words: runs of letters, of digits or of other signs.

    Case makes no difference, but words in capitals share a slot, and so do
    numbers and words that repeat the one before.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    kinds = KINDS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=np.int8(-1)))
    ends = np.append(starts[1:], len(data))[: len(starts)]
    found = kinds[starts] != SPACE
    starts, ends = starts[found], ends[found]
    slots = (Stretches(BYTE_HASHES[data | IS_UPPER[data] << 5]).hash(starts, ends) % np.uint64(SLOTS)).astype(np.int64)
    slots[kinds[starts] == DIGIT] = NUMBER
    slots[1:][slots[1:] == slots[:-1]] = REPEATED
    upper = np.concatenate(([0], np.cumsum(IS_UPPER[data], dtype=np.int64)))
    slots[(upper[ends] - upper[starts] > 1) & (2 * (upper[ends] - upper[starts]) >= ends - starts)] = CAPITALS
    return slots


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The fixed sparse vector of every slot: places and signs of its entries.
    One more slot, which parts texts, has only zeros."""
    pick = np.random.default_rng(0)
    places = pick.permuted(np.tile(np.arange(DIMENSIONS), (SLOTS + 1, 1)), axis=1)[:, :NONZERO]
    signs = pick.choice((-1.0, 1.0), places.shape)
    signs[SLOTS] = 0
    return places, signs


def add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of neighbours' vectors in one partition, a row per slot."""
    places, signs = index_vectors()
    sums = np.zeros((SLOTS + 1) * DIMENSIONS)
    gap = np.full(NEIGHBOURS, SLOTS)

    def add(words: np.ndarray) -> None:
        for step in range(1, NEIGHBOURS + 1):
            for word, other in ((words[:-step], words[step:]), (words[step:], words[:-step])):
                for i in range(NONZERO):
                    sums[:] += np.bincount(word * DIMENSIONS + places[other, i], signs[other, i], len(sums))

    held, size = [gap], 0
    for batch in batches:
        for text in batch.column(0):
            held += [slots_of(text.as_py()), gap]
            size += len(held[-2])
            if size > 1 << 20:
                add(np.concatenate(held))
                held, size = [gap], 0
    add(np.concatenate(held))
    table = sums.reshape(-1, DIMENSIONS)[:SLOTS].astype(np.int64)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, d]) for d in range(DIMENSIONS))],
                                     ["slot", *(f"v{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all slots, learned from every text."""
    names = [f"v{d}" for d in range(DIMENSIONS)]
    rows = (docs.select(text).mapInArrow(add_neighbours, ", ".join(f"{n} long" for n in ["slot", *names]))
            .groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).collect())
    vectors = np.zeros((SLOTS, DIMENSIONS))
    for row in rows:
        vectors[row[0]] = row[1:]
    # Every word has frequent neighbours in common; without their share the rest shows.
    common = vectors.sum(axis=0) / max(1.0, np.abs(vectors).sum())
    vectors -= np.abs(vectors).sum(axis=1, keepdims=True) * common
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros without words."""
    means = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        words = slots_of(text.as_py())
        if len(words):
            found, times = np.unique(words, return_counts=True)
            means[i] = times.astype(np.float32) @ vectors[found] / len(words)
    return means


@dataclass
class Network:
    """Two layers over standardised inputs, and a temperature for the output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 1500, rate: float = 0.01) -> Network:
    """Fit the network with Adam on four fifths of the rows and its
    temperature on the rest.  Without rows every score is one half."""
    pick = np.random.default_rng(1)
    if not len(y):
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS, units)), np.zeros(units),
                       np.zeros(units), 0.0)
    order = pick.permutation(len(y))
    fit, rest = order[len(y) // 5:], order[: len(y) // 5]
    net = Network(x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3, pick.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, units)),
                  np.zeros(units), np.zeros(units), 0.0)
    weights = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = pick.choice(fit, min(256, len(fit)), replace=False)
        inputs = (x[rows] - net.mean) / net.scale
        inner = np.tanh(inputs @ weights[0] + weights[1])
        error = (sigmoid(inner @ weights[2] + weights[3]) - y[rows]) / len(rows)
        back = error[:, None] * weights[2] * (1 - inner ** 2)
        slopes = [inputs.T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2],
                  error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.out_bias = float(weights[3][0])
    if len(rest):
        logits, truth = net.logits(x[rest]), y[rest]
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fifth of all ids that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_scorer(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn word vectors from ``docs`` and the network from ``labels``
    (``doc_id``, ``quality``); return a function from a text column to scores.

    At most ``training_rows`` labelled rows are used, those with the smallest
    hash of their id.  NULL ids and labels are left out.
    """
    vectors = word_vectors(docs)

    @F.arrow_udf("array<float>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(texts, vectors)), pa.list_(pa.float32()))

    known = (labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    rows = (docs.select("doc_id", "text").join(known, "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("place"), "quality", pooled("text").alias("x"))
            .orderBy("place", "quality").limit(training_rows).collect())
    net = train(np.array([r.x for r in rows]).reshape(-1, DIMENSIONS), np.array([r.quality for r in rows], float))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.score(pool(texts, vectors)), pa.float64())

    return score


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores at least ``threshold``; columns as before.

    NULL texts are scored like empty ones, and repeated rows alike.
    """
    return docs.where(fit_scorer(docs, labels)(F.col("text")) >= threshold)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document.

    Columns: ``doc_id``, ``held_out`` (no label of this row was learned from),
    ``score`` (0 to 1) and ``predicted`` (1 from the threshold on).
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    score = fit_scorer(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
