"""Repeated passages of words across documents, by difference-cover anchors.

Anchors are hashed only at positions whose remainder by a period lies in a
difference cover.  For any two positions some common shift below the period
takes both to such a remainder, so two equal windows always hold an equal
anchor at the same distance from their starts.  Only windows around anchors
that occur twice are then extended to their whole length and compared, by hashes
of 96 bits.

Hashes are compared in buckets.  A task sends each of its hashes to its bucket
once, packed with the others, and settles by itself what it has seen twice.  So
a passage that a third of all documents quote adds no more to a bucket than one
entry per batch of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import BYTE_HASHES, Stretches
from campusflow.llm.tables import number_rows, read_corpus_table, text_digest

WINDOW_WORDS = 35
#: Every remainder by the period is a difference of two members of the cover.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Bytes of text whose hashes a bucket takes.
BUCKET_BYTES = 1 << 28
IN_WORDS = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)], np.int8)


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(IN_WORDS[np.frombuffer(text, np.uint8)], prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def hash_stretches(text: bytes, length: int, places: Callable[[int], np.ndarray], hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """The chosen places among all stretches of ``length`` words, and so many hashes of each."""
    starts, ends = word_edges(text)
    words = Stretches(BYTE_HASHES[np.frombuffer(text, np.uint8)]).hash(starts, ends)
    at = places(max(0, len(words) - length + 1))
    mixed = (words, (words ^ words >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9))
    return at, np.array([Stretches(w).hash(at, at + length) for w in mixed[:hashes]])


def as_bytes(hashes: np.ndarray) -> bytes:
    """Of a second hash, half is enough."""
    return b"".join(h.astype(kind).tobytes() for h, kind in zip(hashes, (np.uint64, np.uint32)))


def from_bytes(data: bytes, hashes: int) -> np.ndarray:
    count = len(data) // (8 if hashes == 1 else 12)
    kinds = ((np.uint64, 0), (np.uint32, 8 * count))[:hashes]
    return np.array([np.frombuffer(data, kind, count, start) for kind, start in kinds]).astype(np.uint64)


def pack(bucket: np.ndarray, hashes: np.ndarray, rows: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
    """One row per bucket, which holds its hashes and where they stand as bytes."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for part in (order[a:b] for a, b in zip(edges, edges[1:])):
        yield int(bucket[part[0]]), as_bytes(hashes[:, part]), rows[part].tobytes(), places[part].tobytes()


def send_hashes(batches: Iterator[pa.RecordBatch], length: int, buckets: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each batch of texts, by bucket.  With a third column, these are
    the windows around the anchors listed there, else the anchors themselves."""
    for batch in batches:
        texts = batch.column(1).field("text") if pa.types.is_struct(batch.column(1).type) else batch.column(1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((hashes, 0), np.uint64))]
        for i, row in enumerate(batch.column(0).to_pylist()):
            choose = at_cover
            if batch.num_columns > 2:
                if not batch.column(2)[i].is_valid:
                    continue
                choose = around_anchors(batch.column(2)[i].values.to_numpy())
            at, hashed = hash_stretches((texts[i].as_py() or "").encode(), length, choose, hashes)
            found.append((np.full(len(at), row), at.astype(np.int32), hashed))
        rows, places, hashed = (np.concatenate(c, axis=-1) for c in zip(*found))
        order = np.lexsort(hashed)
        new = np.ones(len(order), bool)
        new[1:] = (hashed[:, order[1:]] != hashed[:, order[:-1]]).any(axis=0)
        again = ~new | np.append(~new[1:], False)[: len(new)]
        once, twice = np.sort(order[new]), np.sort(order[again])
        packed = [*pack((hashed[0, once] % np.uint64(buckets)).astype(np.int64), hashed[:, once], rows[once], places[once]),
                  *pack(rows[twice] % buckets, hashed[:0, twice], rows[twice], places[twice])]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in packed], kind) for i, kind in enumerate((pa.int64(), *[pa.binary()] * 3))],
                                         ["bucket", "hashes", "rows", "places"])


def meet_in_buckets(batches: Iterator[pa.RecordBatch], hashes: int) -> Iterator[pa.RecordBatch]:
    """Where the hashes stand that came more than once; rows come sorted by bucket."""
    def search(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        known, sent = [p for p in held if not p[1]], [p for p in held if p[1]]
        where = [[np.frombuffer(b"".join(p[i] for p in part), kind) for i, kind in ((2, np.int64), (3, np.int32))] for part in (known, sent)]
        values = np.concatenate([np.zeros((hashes, 0), np.uint64), *(from_bytes(p[1], hashes) for p in sent)], axis=1)
        order = np.lexsort(values)
        same = np.append((values[:, order[1:]] == values[:, order[:-1]]).all(axis=0), False)[: len(order)]
        same[1:] |= same[:-1].copy()
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((k, s[order[same]]))) for k, s in zip(*where)], ["row", "place"])

    held: list[tuple] = []
    for batch in batches:
        for part in zip(*(c.to_pylist() for c in batch.columns)):
            if held and part[0] != held[-1][0]:
                yield from search(held)
                held = []
            held.append(part)
    yield from search(held)


def at_cover(count: int) -> np.ndarray:
    return np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(count) % PERIOD])


def around_anchors(anchors: np.ndarray) -> Callable[[int], np.ndarray]:
    """Windows that hold one of the anchors within the first ``PERIOD`` words."""
    def places(count: int) -> np.ndarray:
        change = np.zeros(count + PERIOD + 1, np.int64)
        np.add.at(change, np.maximum(anchors - PERIOD + 1, 0), 1)
        np.add.at(change, np.minimum(anchors + 1, count + PERIOD), -1)
        return np.flatnonzero(np.cumsum(change)[:count])
    return places


def repeated_places(texts: DataFrame, length: int, buckets: int, hashes: int) -> DataFrame:
    """Places of stretches that occur more than once, a list per row."""
    sent = texts.mapInArrow(lambda b: send_hashes(b, length, buckets, hashes), "bucket long, hashes binary, rows binary, places binary")
    met = (sent.repartition(buckets, "bucket").sortWithinPartitions("bucket")
           .mapInArrow(lambda b: meet_in_buckets(b, hashes), "row long, place int"))
    return met.groupBy("row").agg(F.collect_list("place").alias("places"))


def kept_words(text: bytes, windows: np.ndarray, length: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the others joined by one space."""
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts
    anywhere else.

    Returns each row as ``doc``, with ``n_words``, ``n_removed`` and ``kept``,
    the words left joined by one space.  Words are runs without ASCII white
    space; all copies of a window go.  NULL texts have no words; a repeated
    row is a copy like any other.
    """
    if length < PERIOD:
        raise ValueError(f"windows have at least {PERIOD} words")
    numbered = number_rows(docs)
    size = numbered.agg(F.sum(F.octet_length("doc.text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    anchors = repeated_places(numbered.select("row", "doc.text"), length - PERIOD + 1, buckets, 1)
    # Joined like the result below, so that Spark shuffles the documents once for both.
    windows = repeated_places(numbered.join(anchors, "row", "left").select("row", "doc", "places"), length, buckets, 2)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(column: pa.Array, places: pa.Array) -> pa.Array:
        found = [kept_words((t.as_py() or "").encode(), np.array(p.as_py() or [], np.int64), length)
                 for t, p in zip(column, places)]
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["n_words", "n_removed", "kept"])

    return numbered.join(windows, "row", "left").withColumn("cut", cut("doc.text", "places")).select("doc", "cut.*")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of words from the documents.

    Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc.doc_id", "n_words", "n_removed", text_digest(F.col("kept")).alias("kept_sha256"))
