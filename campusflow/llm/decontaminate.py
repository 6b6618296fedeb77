"""Benchmark items inside long documents, by size-partitioned MinHash.

A short item resembles no long document as a whole, so items are put in
classes by size, and for each class a document is cut into blocks as large as
the class's largest item.  An item that stands in a document fills a good part
of some block.  Both have MinHash signatures over the same hash ranges, and a
document whose block has a minimum in common with an item is a candidate.
Candidates are verified exactly: the share of the item's distinct shingles
that the document has must reach the threshold.

Items of few shingles could lose all of their minima to a block's other
shingles, so each of their shingles makes a candidate.  Items shorter than a
shingle are looked up among a document's runs of as many words.

Items are the query set.  They are held by every task in blocks of a fixed
number of shingles, however many there are, and each block is searched for in
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.rolling import BYTE_HASHES, Stretches
from campusflow.llm.tables import number_rows, read_corpus_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Hash ranges of a signature per shingle of a block; with several, nearly
#: every shingle of an item is the least of some range.
RANGES = 8
#: Items with up to so many shingles are found by any of them.
FEW_SHINGLES = 8
#: The most characters of items that are searched for at a time.
ITEM_CHARACTERS = 8_000_000
#: Leading bits of a hash by which most shingles that no item has are told.
LEADING_BITS = 20
#: Spaces, punctuation and other signs beyond ASCII, which part words as well.
SIGNS = regex.compile(r"[^\x00-\x7F\w]+")
#: 1 for bytes of words: letters and digits, and what is left beyond ASCII.
IN_WORDS = np.array([b > 127 or chr(b).isalnum() for b in range(256)], np.int8)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's lower-cased word shingles in order; whatever is no
    letter or digit parts words.  A text with fewer words is one shingle, and
    one without words has none."""
    text = (text or "").lower()
    data = np.frombuffer((text if text.isascii() else SIGNS.sub(" ", text)).encode(), np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORDS[data], prepend=np.int8(0), append=np.int8(0)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    found = Stretches(BYTE_HASHES[data]).hash(edges[::2], edges[1::2])
    size = min(words, len(found))
    mixed = np.zeros(len(found) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ found[i: i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def size_class(shingles: int) -> int:
    """The largest size of an item's class, a power of two."""
    return max(FEW_SHINGLES, 1 << (shingles - 1).bit_length())


def minima(hashes: np.ndarray, block: int) -> np.ndarray:
    """The signature of one block: the least hash in each range, without gaps."""
    falling = np.sort(hashes)[::-1]
    least = np.zeros(block * RANGES, np.uint64)
    least[falling % np.uint64(len(least))] = falling  # of several, the last and smallest stays
    return least[least > 0]


def among(some: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, some), len(ordered) - 1)] == some


class Items:
    """The signatures and shingles of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.shingles = [(i, np.unique(shingle_hashes(text))) for i, text in items]
        by_class: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        #: Items shorter than a shingle, by their number of words and their hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for at, (_, hashes) in enumerate(self.shingles):
            words = len(shingle_hashes(items[at][1], 1)) if len(hashes) == 1 else SHINGLE_WORDS
            if words < SHINGLE_WORDS:
                self.short.setdefault(words, {}).setdefault(int(hashes[0]), []).append(at)
            elif len(hashes):
                block = size_class(len(hashes))
                signature = hashes if block == FEW_SHINGLES else minima(hashes, block)
                by_class.setdefault(block, []).append((signature, np.full(len(signature), at)))
        self.classes = {}
        for block, found in by_class.items():
            values, owners = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(values, kind="stable")
            leading = np.zeros(1 << LEADING_BITS, bool)
            leading[values >> np.uint64(64 - LEADING_BITS)] = True
            self.classes[block] = values[order], owners[order], leading

    def inside(self, text: str | None, share: float) -> Iterator[tuple[int, float]]:
        """Items of which ``text`` has at least ``share`` of the shingles."""
        for words, owners in self.short.items():
            for found in owners.keys() & set(shingle_hashes(text, words).tolist()):
                yield from ((self.shingles[at][0], 1.0) for at in owners[found])
        hashes = shingle_hashes(text)
        leads = (hashes >> np.uint64(64 - LEADING_BITS)).astype(np.int64)
        candidates: set[int] = set()
        for block, (values, owners, leading) in self.classes.items():
            # Signatures are made only of blocks that have some hash of an item's signature.
            at = np.flatnonzero(leading[leads])
            at = at[among(hashes[at], values)]
            if not len(at):
                continue
            if block == FEW_SHINGLES:
                met = np.unique(hashes[at])
            else:
                least = np.concatenate([minima(hashes[b * block: (b + 1) * block], block) for b in np.unique(at // block)])
                met = np.unique(least[among(least, values)])
            for a, b in zip(np.searchsorted(values, met), np.searchsorted(values, met, "right")):
                candidates.update(owners[a:b].tolist())
        if candidates:
            own = np.sort(hashes)
            for at in sorted(candidates):
                item, wanted = self.shingles[at]
                there = among(wanted, own).mean()
                if there >= share:
                    yield item, float(there)


def item_blocks(items: DataFrame, characters: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that hold so many characters at most, or one item."""
    block, held = [], 0
    for row in items.toLocalIterator():
        if block and held + len(row.text) > characters:
            yield block
            block, held = [], 0
        block.append((row.item_id, row.text))
        held += len(row.text)
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, share: float = CONTAINMENT,
                    item_characters: int = ITEM_CHARACTERS) -> DataFrame:
    """Benchmark items found in each document: ``doc_id``, ``item_id`` and
    ``containment``, the share of the item's distinct shingles that it has.

    Items and documents without words match nothing.  A repeated row or item
    gives repeated matches, and NULL ids are carried along.
    """
    matches = docs.select("doc_id").withColumns({"item_id": F.lit(0).cast("long"), "containment": F.lit(0.0)}).limit(0)
    schema = "matches array<struct<item_id: long, containment: double>>"
    for block in item_blocks(items.select("item_id", "text").where("text is not null"), item_characters):
        held = docs.sparkSession.sparkContext.broadcast(block)
        matches = matches.unionByName(find_block(docs, held, share, schema))
    return matches


def find_block(docs: DataFrame, held, share: float, schema: str) -> DataFrame:
    prepared: list[Items] = []

    @F.arrow_udf(schema.removeprefix("matches "))
    def search(texts: pa.Array) -> pa.Array:
        if not prepared:
            prepared.append(Items(held.value))
        found = [[{"item_id": i, "containment": c} for i, c in prepared[0].inside(t.as_py(), share)] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return docs.select("doc_id", F.inline(search("text")))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = CONTAINMENT) -> DataFrame:
    """The rows whose text holds no benchmark item; columns as before."""
    rows = number_rows(docs)
    found = contained_items(rows.selectExpr("row doc_id", "doc.text text"), items, share).selectExpr("doc_id row").distinct()
    return rows.join(found, "row", "left_anti").select("doc.*")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its containment."""
    return contained_items(read_corpus_table(spark, data_dir, "documents"),
                           read_corpus_table(spark, data_dir, "benchmark"))
