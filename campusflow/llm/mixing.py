"""A training mix of all sources by weight, as blocks of a fixed number of words.

1. Every source's texts are laid end to end, in an order that their hashes
   give, and cut into blocks.  Its target is its share by weight of as many
   words as all texts have.  No source may be repeated more than a few times;
   what is cut off there goes to the others.
2. Each source has as many slots as its target takes, and every slot draws its
   output shard.  So the sources' counts in a shard are multinomial, while all
   shards together meet the targets.
3. Each pass over a source maps its slots to its blocks by another pseudorandom
   permutation.
4. Slots and blocks are joined by source and block number.

Every random choice is a hash of a number, so that a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import number_rows, read_corpus_table, save_step, spread

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
#: How often the words of one source may be taken at most.
MAX_PASSES = 3
#: Texts of one source whose places are summed up in one task.
TEXTS_TOGETHER = 50_000
SLOTS_TOGETHER = 10_000
SWAPS = 16


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(number: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 takes ``number``.

    Each step pairs all numbers up and swaps a pair or not, by its hash.
    """
    def swap(at: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seed, step), size) - at, size)
        return F.when(F.xxhash64(*seed, step, F.greatest(at, other)) % 2 == 0, at).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), number, swap)


def repeating(*weights: float) -> Column:
    """Weights by the order of the sources' names, over and over."""
    return F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1)


def set_targets(texts: DataFrame, weight: Column, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its ``number`` by name, NULL last, its ``texts``,
    its ``source_size`` and its ``target``, both in words.

    ``weight`` is above zero and may use these columns.  Sources that reach
    their limit at the lowest common factor are settled first; the factor for
    the rest follows from the words and the weights that are left.
    """
    sources = texts.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("texts"))
    sources = (sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", weight.cast("double")).withColumn("limit", max_passes * F.col("source_size")))
    settled = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = settled.rowsBetween(Window.unboundedPreceding, -1), settled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (sources.withColumn("factor", left / F.sum("weight").over(after))
            .withColumn("target", F.least("limit", F.col("weight") * F.max("factor").over(everything)))
            .select("source", "number", "texts", "source_size", "target"))


def draw_slots(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The slots of all shards: ``shard``, ``place`` (which orders the slots of a
    shard), ``number`` of the source, ``block``, and how many ``words`` to take."""
    every = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sources.where("source_size > 0").withColumn("wanted", F.round("target").cast("long"))
               .withColumn("whole", F.floor(F.col("source_size") / block_words)).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", F.expr("wanted div source_size") * F.col("blocks") + F.ceil(F.expr("wanted % source_size") / block_words))
               .where("slots > 0").withColumn("shards", F.ceil(F.sum("slots").over(every) / shard_blocks)))
    parts = sources.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_TOGETHER).cast("long"))))
    slots = (spread(parts, "number", "from").withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + SLOTS_TOGETHER, "slots") - 1)))
             .withColumn("pass", F.expr("slot div blocks")).withColumn("at", F.expr("slot % blocks")))
    # The last block of a source may be shorter, and so comes last in each pass.
    block = F.when(F.col("at") < F.col("whole"), permuted(F.col("at"), F.col("whole"), F.lit(seed), F.col("number"), F.col("pass"))).otherwise(F.col("at"))
    return slots.select(F.pmod(F.xxhash64(F.lit(seed), "slot", "number"), "shards").alias("shard"),
                        F.xxhash64(F.lit(seed), "number", "slot").alias("place"), "number", block.alias("block"),
                        F.least(F.lit(block_words), F.col("wanted") - F.col("pass") * F.col("source_size") - F.col("at") * block_words).alias("words"))


def pack_blocks(texts: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The stretches of texts in each source's blocks: ``number``, ``block``, the
    stretch's place ``at`` in the block, ``row``, ``first`` word and ``words``."""
    texts = texts.where("size > 0").join(sources, F.expr("texts.source <=> sources.source")).select(
        "row", "size", "order", "number", F.pmod("order", F.floor(F.col("texts") / TEXTS_TOGETHER) + 1).alias("part"))
    parts = texts.groupBy("number", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("number", "part", (F.sum("words").over(Window.partitionBy("number").orderBy("part")) - F.col("words"))
                         .alias("start"))
    end = F.sum("size").over(Window.partitionBy("number", "part").orderBy("order", "size", "row")
                             .rowsBetween(Window.unboundedPreceding, 0))
    placed = texts.withColumn("end", end).join(parts, ["number", "part"]).selectExpr(
        "number", "row", "start + end - size start", "start + end end")
    low, high = F.col("block") * block_words, (F.col("block") + 1) * block_words
    return placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                           F.floor((F.col("end") - 1) / block_words)))).select(
        "number", "block", F.greatest(F.col("start") - low, F.lit(0)).alias("at"), "row",
        F.greatest(low - F.col("start"), F.lit(0)).alias("first"),
        (F.least("end", high) - F.greatest("start", low)).alias("words"))


def plan_mix(texts: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
             seed: int = 1) -> DataFrame:
    """The stretches of texts that a mix consists of.

    ``texts`` has ``row`` (its number), ``source``, ``size`` in words, and
    ``order``, a hash that differs between texts; ``sources`` comes from
    ``set_targets``.  Returns ``shard`` and ``place`` of a block, the place
    ``at`` in it, and ``row``, ``first`` word and ``words`` of the stretch.
    """
    slots = draw_slots(sources, block_words, shard_blocks, seed).withColumnRenamed("words", "room")
    blocks = pack_blocks(texts.alias("texts"), sources.alias("sources"), block_words)
    # Slots come from few rows but grow with the words, too many to broadcast.
    return blocks.join(slots.hint("merge"), ["number", "block"]).where("at < room").select(
        "shard", "place", "at", "row", "first", F.least("words", F.col("room") - F.col("at")).alias("words"))


def mix_texts(docs: DataFrame, weight: Column, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
              seed: int = 1) -> DataFrame:
    """Mix the ``text`` of all documents by the weight of their ``source``.

    Returns a row per block, with its ``shard``, its ``place`` in it and its
    ``text``, words joined by one space.  NULL is a source like any other;
    NULL texts and texts without words add nothing; a repeated row counts
    again.  No documents give no blocks.
    """
    numbered = number_rows(docs.select("source", "text"))
    texts = save_step(numbered.select("row", "doc.source", count_words(F.col("doc.text")).alias("size"),
                                      F.xxhash64("doc.text").alias("order")))
    spans = plan_mix(texts, set_targets(texts, weight), block_words, shard_blocks, seed)
    wanted = spans.groupBy("row").agg(F.collect_list(F.struct("shard", "place", "at", "first", "words")).alias("spans"))
    # The words are handed on as an array's only member, so that each text is split once.
    cut = F.flatten(F.transform(F.array(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0))), lambda words: F.transform(
        "spans", lambda s: F.struct(s.shard.alias("shard"), s.place.alias("place"), s["at"].alias("at"), F.array_join(
            F.slice(words, s.first.cast("int") + 1, s.words.cast("int")), " ").alias("text")))))
    return (numbered.join(wanted, "row").select(F.inline(cut)).groupBy("shard", "place")
            .agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
            .select("shard", "place", F.array_join("parts.text", " ").alias("text")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of all sources.

    Columns: ``doc_id``, its ``size`` in words, ``source_size`` and ``target``
    of its source, and ``taken``, the words taken, repeats counted.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    texts = save_step(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                  count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order")))
    sources = save_step(set_targets(texts, repeating(5, 2, 1)))
    taken = plan_mix(texts, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    return (texts.alias("texts").join(sources.alias("sources"), F.expr("texts.source <=> sources.source"))
            .join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
