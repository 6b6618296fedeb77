"""Near-duplicate texts by SimHash fingerprints of word shingles.

Two fingerprints are linked if few bits differ.  With at most ``d``
differing bits over ``s`` segments, some segment differs in at most ``d //
s`` bits, so fingerprints are looked up by segment: each enters the tables
under its own segment values, and under those that lie in the small Hamming
ball around them.  Everything that meets in a table entry is verified by its
complete distance.

Equal fingerprints are merged before the search.  A table entry holds a
group's distinct fingerprints, eight bytes each, and passes on only as many
links as connect them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.tables import number_rows, read_corpus_table, save_step

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Segments of a fingerprint, as (lowest bit, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Table entries up to this size are compared together, larger ones one by one.
SMALL_ENTRY = 24
BLOCK = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text; 0 without words.

    A-Z are lower-cased, words are runs without ASCII white space, and
    shingles count as often as they occur.  A text with fewer words is one
    shingle.  A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at: at + BLOCK]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    return F.arrow_udf(lambda texts: pa.array([fingerprint_text(t.as_py(), shingle_words) for t in texts],
                                              pa.int64()), "long")(text)


def segment_keys(print_: Column) -> Column:
    """Table entries of a fingerprint: each segment, as it is and with any one
    of its set bits cleared.  Of two segments that differ in one bit, one has
    the bit set, so these half balls meet wherever whole ones would."""
    def keys(index: int, low: int, width: int) -> Column:
        segment = F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << width) - 1))
        tag = F.lit(index << 32).cast("long")
        flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b).cast("long") for b in range(width)))
        ball = F.filter(flips, lambda bit: segment.bitwiseAND(bit) == bit)
        return F.transform(ball, lambda bit: segment.bitwiseXOR(bit).bitwiseOR(tag))
    return F.concat(*(keys(i, low, width) for i, (low, width) in enumerate(SEGMENTS)))


def links_in_entry(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Connect what is close among distinct fingerprints: members and their root."""
    rest = prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                frontier.extend(found)
                yield found, root


def links_of_entries(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each entry; rows come sorted by entry."""
    def search(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.concatenate((starts, [len(keys)])))
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        small = np.repeat(sizes <= SMALL_ENTRY, sizes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(keys))  # rows from here to the entry's end
        rows = np.flatnonzero(small & (left > 1))
        for step in range(1, SMALL_ENTRY):
            rows = rows[left[rows] > step]
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
            a.append(prints[near])
            b.append(prints[near + step])
        for i in np.flatnonzero(sizes > SMALL_ENTRY):
            for members, root in links_in_entry(prints[starts[i]: starts[i] + sizes[i]], max_bits):
                a.append(members)
                b.append(np.full(len(members), root))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
        prints = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last entry may go on
        yield search(keys[:whole], prints[:whole])
        held_keys, held = keys[whole:], prints[whole:]
    yield search(held_keys, held)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row: ``doc_id``, ``fingerprint``
    (a long) and ``component_id``, the smallest id that links lead to.

    NULL texts count as empty; texts without words have fingerprint 0 and are
    linked like any other.  Repeated rows stay.  Rows with a NULL id take part
    too; a component of only such rows has a NULL id.
    """
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError(f"segments differ in at most one bit only if max_bits is below {2 * len(SEGMENTS)}")
    signed = save_step(docs.select(F.col(doc_id).alias("doc_id"),
                                   fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    entries = prints.select(F.explode(segment_keys(F.col("fingerprint"))).alias("entry"), "fingerprint")
    links = (entries.repartition("entry").sortWithinPartitions("entry")
             .mapInArrow(lambda batches: links_of_entries(batches, max_bits), "a long, b long"))
    tops = connected_components(links).toDF("fingerprint", "top")
    rooted = prints.join(tops, "fingerprint", "left").withColumn("top", F.coalesce("top", "fingerprint"))
    names = rooted.groupBy("top").agg(F.min("least").alias("component_id"))
    return (signed.join(rooted.join(names, "top").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Drop all rows but one of each group of near duplicates: one with the
    smallest ``doc_id``, or any if none has an id."""
    rows = number_rows(docs)
    groups = near_duplicates(rows.select("row", F.col("doc")[text].alias("text")), doc_id="row", **options)
    order = F.struct(F.col("doc")[doc_id].isNull(), F.col("doc")[doc_id], "row")
    kept = (groups.selectExpr("doc_id row", "component_id").join(rows.select("row", order.alias("order")), "row")
            .groupBy("component_id").agg(F.min("order").alias("least")).select("least.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate documents.

    Columns: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
