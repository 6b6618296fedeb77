"""Repeated stretches of bytes across documents, by suffix arrays.

A window of the minimum length counts as repeated if its bytes also start
anywhere else.  Suffix arrays find such windows, but one over a whole corpus
fits no machine, so texts are first dealt out by content.  Each window belongs
to the stretch of 64 bytes in it with the least hash, its anchor.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
text falls into pieces, one per anchor.  Equal pieces that are read together are
repeated for certain, wherever else they stand.  Of equal pieces one goes to the
task of its anchor, with a mark that it occurs more than once.  The task builds a suffix
array over its pieces in bounded blocks, and the ranges of windows found in a
piece hold for all places where it stands.  A piece whose anchor stands in no
other piece has nothing to be sorted with: it is repeated as a whole or not at all.

An anchor may have more different pieces than fit a block, such as the rim of a
passage that a third of all documents quote.  Their windows are then dealt out
by where in them the anchor stands, and by all the bytes around it that such
windows have in common.  What differs in those bytes parts, and the rest is dealt
out again, until the groups fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import BYTE_HASHES, Stretches
from campusflow.llm.suffixes import repeated_starts
from campusflow.llm.tables import number_rows, read_corpus_table, save_step

MIN_BYTES = 400
ANCHOR_BYTES = 64
#: Different pieces of one anchor that go to one task, and the cells by which more are dealt out.
PIECES_TOGETHER, CELLS = 1000, 8
BLOCK_BYTES = 1 << 19


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:])


def pieces_of(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of a text: first and last window start, place of the anchor, hashes of anchor and piece."""
    hashes = Stretches(BYTE_HASHES[np.frombuffer(text, np.uint8)])
    at = np.arange(len(text) - ANCHOR_BYTES + 1)
    anchors = hashes.hash(at, at + ANCHOR_BYTES)
    # Hash and position in one number: of equal hashes, the first is the least.
    ranked = anchors >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    chosen = (least_in_windows(ranked, length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    return first, last, chosen[first], anchors[chosen[first]], hashes.hash(first, last + length)


def find_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The different pieces of each batch of texts.  Those that stand ``again`` in
    the batch are repeated for certain, and all their windows follow as ranges
    without a key."""
    names = ["row", "first", "last", "at", "key", "piece", "again"]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (text.as_py() or "").encode()
            if len(text) >= length:
                found = pieces_of(text, length)
                for column, values in zip(columns, (np.full(len(found[0]), row), *found)):
                    column.append(values.view(np.int64))
        row, first, last, at, key, piece = found = [np.concatenate(c) for c in columns]
        order = np.lexsort((piece, key))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(piece[order]) != 0)
        again = np.zeros(len(order), bool)
        again[order] = ~new | np.append(~new[1:], False)[: len(new)]
        once, twice = np.sort(order[new]), np.flatnonzero(again)
        yield pa.RecordBatch.from_arrays([*(pa.array(c[once]) for c in found), pa.array(again[once])], names)
        apart = (np.diff(row[twice]) != 0) | (first[twice[1:]] != last[twice[:-1]] + 1)
        begins, ends = (twice[np.append(*edge)[: len(twice)].astype(bool)] for edge in ((True, apart), (apart, True)))
        none = pa.nulls(len(begins), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(row[begins]), pa.array(first[begins]), pa.array(last[ends]), none, none, none,
                                          pa.nulls(len(begins), pa.bool_())], names)


def search_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of pieces that come sorted by key, as ranges of starts."""
    def search(held: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(p[3]) for p in held], np.int64)
        text, ends = np.frombuffer(b"".join(p[3] for p in held), np.uint8), np.cumsum(sizes)
        inside = np.arange(len(text)) < np.repeat(ends - length + 1, sizes)
        found = repeated_starts(text, inside, np.repeat(np.array([p[2] for p in held], bool), sizes), length)
        edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
        of = np.searchsorted(ends, edges[::2], "right")
        begins = (ends - sizes)[of]
        keys, pieces = (np.array([p[i] for p in held], np.int64)[of] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, pieces, edges[::2] - begins, edges[1::2] - 1 - begins)],
                                          ["key", "piece", "from", "to"])

    held, size = [], 0
    for batch in batches:
        for piece in zip(*(batch[c].to_pylist() for c in ("key", "piece", "repeated", "text"))):
            if size > BLOCK_BYTES and piece[0] != held[-1][0]:
                yield search(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece[3])
    if held:
        yield search(held)
    pa.default_memory_pool().release_unused()  # blocks are large, and idle workers would keep them


def deal_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut pieces by the place of the anchor in their windows.

    ``low`` to ``high`` are the places that occur; each of their cells gives a
    smaller piece, whose key is the hash of what all such windows have in common.
    """
    names = ["of_key", "of_piece", "shift", "key", "piece", "repeated", "at", "low", "high", "text"]
    for batch in batches:
        rows = []
        for key, piece, repeated, at, low, high, text in zip(*(batch[c].to_pylist() for c in (
                "key", "piece", "repeated", "at", "low", "high", "text"))):
            step = -(-(high - low + 1) // CELLS)
            for least in range(low, high + 1, step):
                most = min(least + step - 1, high)
                first, last = max(0, at - most), min(len(text) - length, at - least)
                if first <= last:
                    common, part = text[at - least: at - most + length], text[first: last + length]
                    rows.append((key, piece, first, xxhash.xxh64_intdigest(common) - (1 << 63), xxhash.xxh64_intdigest(part) - (1 << 63),
                                 repeated, at - first, least, most, part))
        kinds = [pa.int64()] * 5 + [pa.bool_()] + [pa.int64()] * 3 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def with_company(pieces: DataFrame) -> DataFrame:
    """The pieces that may hold repeats, with the number of ``pieces`` of their key."""
    keys = pieces.groupBy("key").agg(F.count("*").alias("pieces"), F.max("repeated").alias("any"))
    return pieces.join(keys.where("pieces > 1 or any").drop("any"), "key")


def repeats_in_pieces(sized: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated windows, ``from`` and ``to``, in different pieces, each
    known by ``key`` and ``piece``; equal windows have equal keys."""
    sized = save_step(sized)
    found = (sized.where(F.col("pieces") <= PIECES_TOGETHER).select("key", "piece", "repeated", "text")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda b: search_pieces(b, length), "key long, piece long, from long, to long"))
    many = sized.where(F.col("pieces") > PIECES_TOGETHER)
    if many.isEmpty():
        return found
    dealt = save_step(many.drop("pieces").mapInArrow(lambda b: deal_windows(b, length), (
        "of_key long, of_piece long, shift long, key long, piece long, repeated boolean, at long, low long, high long, text binary")))
    parts = dealt.groupBy("key", "piece").agg((F.max("repeated") | (F.count("*") > 1)).alias("repeated"),
                                              F.min(F.struct("at", "low", "high", "text")).alias("one"))
    inner = repeats_in_pieces(with_company(parts.select("key", "piece", "repeated", "one.*")), length)
    return found.unionByName(dealt.drop("text").join(inner, ["key", "piece"]).select(
        F.col("of_key").alias("key"), F.col("of_piece").alias("piece"), (F.col("shift") + F.col("from")).alias("from"),
        (F.col("shift") + F.col("to")).alias("to")))


def repeated_windows(numbered: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated windows in each row: ``row``, ``first`` and ``last`` start."""
    texts = numbered.select("row", "doc.text")
    pieces = save_step(texts.mapInArrow(lambda b: find_pieces(b, length), (
        "row long, first long, last long, at long, key long, piece long, again boolean")))
    # Most anchors stand only once, and their pieces go no further.
    keys = pieces.where("key is not null").groupBy("key").agg(((F.count("*") > 1) | F.max("again")).alias("any"))
    shared = save_step(pieces.join(keys.where("any").select("key"), "key"))
    different = save_step(shared.groupBy("key", "piece").agg(
        ((F.count("*") > 1) | F.max("again")).alias("repeated"), F.min(F.struct("row", "first", "last", "at")).alias("one")))
    grouped = save_step(with_company(different))
    alone = grouped.where("pieces = 1").selectExpr("key", "piece", "0L from", "one.last - one.first to")
    wanted = (grouped.where("pieces > 1").select("one.*", "key", "piece", "repeated", "pieces").groupBy("row")
              .agg(F.collect_list(F.struct("first", "last", "at", "key", "piece", "repeated", "pieces")).alias("cuts")))
    cut = (texts.join(wanted, "row").select(F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("cut"))
           .selectExpr("cut.key", "cut.piece", "cut.repeated", "cut.pieces", "cut.at - cut.first at", "0L low", f"{length - ANCHOR_BYTES}L high",
                       f"substring(text, int(cut.first + 1), int(cut.last - cut.first + {length})) text"))
    found = shared.where("not again").join(repeats_in_pieces(cut, length).unionByName(alone), ["key", "piece"])
    return found.selectExpr("row", "first + from first", "first + to last").unionByName(
        pieces.where("key is null").select("row", "first", "last"))


def cut_ranges(text: bytes, ranges: list, length: int) -> tuple[bytes, list[dict]]:
    """What is left of a text without the windows, and the stretches removed."""
    spans: list[dict] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], last + length)
        else:
            spans.append({"start": first, "end": last + length})
    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Cut every repeated window of ``length`` bytes out of all texts.

    Returns each row as ``doc``, with ``kept`` (the bytes left; they may start
    or end inside a character) and ``removed``, the stretches cut out as
    ``start`` and ``end`` byte.  Matches never cross texts, and all copies go,
    the first one too.  NULL and short texts lose nothing; a repeated row is
    a copy like any other.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"repeats have at least {2 * ANCHOR_BYTES} bytes")
    numbered = number_rows(docs)
    ranges = repeated_windows(numbered, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.arrow_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        parts = [cut_ranges((t.as_py() or "").encode(), r.as_py() or [], length) for t, r in zip(texts, found)]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array([p[0] for p in parts], pa.binary()),
                                           pa.array([p[1] for p in parts], spans)], ["kept", "removed"])

    return (numbered.join(ranges, "row", "left").withColumn("cut", cut("doc.text", "ranges"))
            .select("doc", "cut.kept", "cut.removed"))


def without_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """The documents with repeated windows cut out of ``text``; other columns
    stay, but for the length ``n_chars``, which is counted anew where text went.

    Bytes of a character that was cut through go with it.
    """
    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return remove_repeats(docs, length).withColumn("left", readable("kept")).select(*(
        (F.when(F.size("removed") > 0, changed[c]).otherwise(F.col("doc")[c]) if c in changed else F.col("doc")[c])
        .alias(c) for c in docs.columns))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated stretches of bytes from the documents.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the bytes left.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
