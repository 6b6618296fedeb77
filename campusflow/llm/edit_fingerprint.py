"""Document fingerprints whose likeness follows edit distance.

A text is read by a random walk that all texts share: at every step it notes
the current character, and a random bit that depends on step and character
says whether to go on to the next one.  After an insertion or deletion two
walks soon fall into step again, so texts a few edits apart note the same
characters at nearly all steps: edit distance has become Hamming distance.
The fingerprint samples the noted steps in a fixed number of bands.

Near copies anywhere in a corpus are found by keys of a few sampled bands
each.  Fingerprints with a key in common meet in an entry, and are verified by
all their bands: first against the entry's first fingerprint, which settles
nearly all entries.  Where some stay apart, they are compared with all others
of the entry, in cells of bounded size that separate tasks can take.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.tables import read_corpus_table, save_step

BANDS = 128
#: Characters are told apart by so many classes, and the walk's bits repeat after so many steps.
CLASSES, PERIOD_BITS = 256, 10
#: Likeness from which texts are near copies.
NEAR = 0.7
#: Keys of four bands each: two prints of likeness 0.7 have none in common once in 6000 times.
KEYS = 32
#: For each band, the order in which it borrows from others if it is empty; itself first.
LENDERS = np.random.default_rng(12).permuted(np.tile(np.arange(1, BANDS + 1, dtype=np.uint8), (BANDS, 1)), axis=1)
np.fill_diagonal(LENDERS, 0)
#: An entry's fingerprints are compared in cells of about so many on each side.
CELL = 1024


def waiting_steps() -> list[int]:
    """For each class and step, how many steps the walk stays at a character."""
    period = 1 << PERIOD_BITS
    goes_on = np.random.default_rng(11).integers(0, 2, (CLASSES, period), np.int8)
    waits = np.zeros((CLASSES, 2 * period), np.int64)
    for step in reversed(range(2 * period - 1)):
        waits[:, step] = np.where(goes_on[:, step % period] == 1, 1, waits[:, step + 1] + 1)
    return waits[:, :period].ravel().tolist()


WAITS = waiting_steps()


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def walk(text: np.ndarray, start: int = 0) -> np.ndarray:
    """The step at which the walk comes to each character, and that after the last."""
    classes = (text % CLASSES << PERIOD_BITS).tolist()
    waits, mask, step = WAITS, (1 << PERIOD_BITS) - 1, start
    return np.array([start, *[step := step + waits[c | step & mask] for c in classes]], np.int64)


def sample_bands(steps: np.ndarray, text: np.ndarray) -> bytes:
    """A byte of the noted step with the least hash in each band; 0 for none."""
    mixed = (steps.astype(np.uint64) << np.uint64(21) | text.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    least = np.full(BANDS, ~np.uint64(0))
    np.minimum.at(least, (mixed % np.uint64(BANDS)).astype(np.int64), mixed)
    sampled = (least >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return np.where(least == ~np.uint64(0), 0, sampled).astype(np.uint8).tobytes()


def fingerprint(text: str | None) -> bytes:
    """One byte per band; all zero for an empty text."""
    codes = characters(text or "")
    return sample_bands(walk(codes)[:-1], codes)


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bands, of those that either text has; 1 for two empty texts."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    used = (x | y) > 0
    return float((x == y)[used].mean()) if used.any() else 1.0


def compare(text: str, following: str) -> tuple:
    """A text against an edited version, whose last third is replaced by as much
    of the start of the ``following`` text, and against that text."""
    codes = characters(text)
    steps = walk(codes)
    stay = len(codes) - len(codes) // 3
    edited = text[:stay] + following[: len(codes) // 3]
    new = characters(edited[stay:])
    own = sample_bands(steps[:-1], codes)
    changed = sample_bands(np.concatenate((steps[:stay], walk(new, int(steps[stay]))[:-1])), np.concatenate((codes[:stay], new)))
    return (len(codes), hashlib.sha256(edited.encode()).hexdigest(), own.hex(), changed.hex(), likeness(own, changed), own)


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it.  The first and last rows of a
    partition also leave their texts, to be joined with those of its neighbours."""
    part, held = TaskContext.get().partitionId(), None
    names = [*(c.split()[0] for c in RESULT.split(", ")), "part", "first_text", "last_text"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.string()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        found = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            if held is None:
                found.append((*[None] * 7, part, text, None))
            else:
                *result, own = compare(held[1], text)
                found.append((held[0], *result, likeness(own, fingerprint(text)), None, None, None))
            held = doc_id, text
        yield rows(found)
    if held is not None:
        yield rows([(held[0], *[None] * 6, part, None, held[1])])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with the next one by descending
    ``doc_id`` and with a version of itself edited with that one's start.

    The last text is followed by the first.  NULL texts count as empty; rows
    with the same id follow each other in the order of their texts' hashes,
    and those without one come last.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    compared = save_step(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
                         .mapInArrow(compare_in_order, f"{RESULT}, part int, first_text string, last_text string"))
    parts = sorted(r.part for r in compared.where("first_text is not null").select("part").collect())
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")

    @F.arrow_udf(RESULT.removeprefix("doc_id long, "))
    def across(texts: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for text, other in zip(texts, others):
            *result, own = compare(text.as_py(), other.as_py())
            found.append((*result, likeness(own, fingerprint(other.as_py()))))
        names = [c.split()[0] for c in RESULT.split(", ")][1:]
        types = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    firsts = compared.where("first_text is not null").select(F.col("part").alias("next"), "first_text")
    lasts = compared.where("last_text is not null").select("doc_id", "part", "last_text")
    borders = (lasts.join(following, "part").join(firsts, "next")
               .withColumn("found", across("last_text", "first_text")).select("doc_id", "found.*"))
    return compared.where("part is null").drop("part", "first_text", "last_text").unionByName(borders)


def bands_of(prints: pa.Array) -> np.ndarray:
    """Fingerprints as rows of bands."""
    return np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(-1, BANDS)


def likenesses(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``likeness`` of rows of bands."""
    used = (x | y) > 0
    return ((x == y) & used).sum(1) / np.maximum(used.sum(1), 1)


def band_keys(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint.  Empty bands of short texts borrow from
    others, so that texts do not meet for what they lack."""
    filled = prints.copy()
    for i in np.flatnonzero((prints == 0).any(1)):
        filled[i] = prints[i, np.where(prints[i] > 0, LENDERS, BANDS + 1).argmin(1)]
    sampled = np.ascontiguousarray(filled.reshape(-1, BANDS // KEYS, KEYS).transpose(0, 2, 1))
    return sampled.view(np.uint32)[:, :, 0].astype(np.int64) | np.arange(KEYS) << 32


def link_cell(cell: pa.Table) -> pa.Table:
    """Links between the groups of a cell's fingerprints: each that is ``apart``
    is compared with all that no link connects to it yet."""
    prints, tops = bands_of(cell["print"]), cell["top"].to_numpy().copy()
    links = []
    for i in np.flatnonzero(cell["apart"].to_numpy()):
        others = np.flatnonzero(tops != tops[i])
        near = np.unique(tops[others[likenesses(prints[others], prints[i]) >= NEAR]])
        links.extend((top, tops[i]) for top in near)
        tops[np.isin(tops, near)] = tops[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_copies(prints: DataFrame) -> DataFrame:
    """Groups of near copies among distinct fingerprints, given as ``id`` and
    ``print``: each ``id`` and ``top``, an id that names its group."""
    @F.arrow_udf("array<long>")
    def keys(column: pa.Array) -> pa.Array:
        found = band_keys(bands_of(column))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * KEYS, found.ravel())

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likenesses(bands_of(a), bands_of(b)) >= NEAR)

    entries = prints.select("id", F.explode(keys("print")).alias("entry"))
    met = save_step(entries.withColumn("first", F.first("id").over(Window.partitionBy("entry").orderBy("id")))
                    .where("id <> first"))
    pairs = (met.select("id", "first").distinct().join(prints.select("id", "print"), "id")
             .join(prints.selectExpr("id first", "print first_print"), "first"))
    tops = connected_components(pairs.where(near("print", "first_print")).selectExpr("id a", "first b"))
    grouped = (met.join(tops.toDF("id", "top"), "id", "left").join(tops.toDF("first", "first_top"), "first", "left")
               .selectExpr("entry", "id", "coalesce(top, id) top", "coalesce(top, id) <> coalesce(first_top, first) apart"))
    sizes = (grouped.groupBy("entry").agg(F.count("*").alias("all"), F.count_if("apart").alias("some"))
             .where("all > 1 and some > 0")
             .selectExpr("entry", f"ceil(all / {CELL}) columns", f"ceil(some / {CELL}) rows"))
    # Each cell has one share of those apart and one of all; who is in both shares stands there once.
    cells = (grouped.join(sizes, "entry").join(prints.select("id", "print"), "id")
             .withColumn("cell", F.explode(F.expr("""array_union(
                 transform(sequence(1, rows), r -> struct(r as row, pmod(xxhash64(id), columns) + 1 as column)),
                 if(apart, transform(sequence(1, columns), c -> struct(pmod(xxhash64(id, 1), rows) + 1 as row, c as column)),
                    array()))"""))))
    further = connected_components(cells.select("entry", "cell", "top", "apart", "print").groupBy("entry", "cell")
                                   .applyInArrow(link_cell, "a long, b long"))
    return (prints.select("id").join(tops.toDF("id", "top"), "id", "left").withColumn("top", F.coalesce("top", "id"))
            .join(further.toDF("top", "last"), "top", "left").select("id", F.coalesce("last", "top").alias("top")))


def with_classes(compared: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` of all texts that near copies lead to.

    A text without near copies has its own id, and a class of only rows
    without an id has none.
    """
    equal = compared.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("texts"))
    prints = save_step(equal.select(F.monotonically_increasing_id().alias("id"), F.unhex("fingerprint").alias("print"),
                                    "least", "texts"))
    rooted = prints.join(near_copies(prints), "id")
    shared = rooted.groupBy("top").agg(F.min("least").alias("class_id"), F.sum("texts").alias("all")).where("all > 1")
    classes = rooted.join(shared, "top").select(F.lower(F.hex("print")).alias("fingerprint"), "class_id")
    return (compared.join(classes, "fingerprint", "left")
            .select(*compared.columns, F.coalesce("class_id", "doc_id").alias("class_id")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to
    the edited version and to the next document, and ``class_id``, the smallest
    ``doc_id`` among a document's near copies.
    """
    return with_classes(compare_neighbours(read_corpus_table(spark, data_dir, "documents")))
