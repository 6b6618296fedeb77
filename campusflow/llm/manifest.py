"""A dataset manifest as a tree of hashes, and proofs of single rows against it.

Every row's digest is a leaf.  In each group the leaves stand in order, and
runs of 16 neighbours become the digest of their concatenation, level by level
until one is left.  The groups' roots, in order, form one more such tree, whose
root stands for the whole dataset.  A row's proof is its siblings on the way
up: whoever has them and the root can check the row without the others.

Windows over a run supply siblings by lag and lead at fixed offsets, and the
first row of a run hashes the parent.  A window never holds more than a run, so
a group of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import save_step

RUN = 16
#: Spark numbers rows within a partition by the lower bits of its increasing ids.
ROW_BITS = 33


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values; each has its length before it, and NULL is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def number_leaves(nodes: DataFrame, group: str, order: str) -> DataFrame:
    """Save the nodes with their ``tree``, its ``size`` and their place ``at`` in it.

    Rows are sorted by ranges, so that each task only counts its own; what lies
    before them follows from the counts of all tasks.
    """
    by = [F.asc_nulls_first(group), F.asc_nulls_first(order), F.col("hash"), F.col("any")]
    rows = save_step(nodes.withColumn("any", F.monotonically_increasing_id()))
    rows = save_step(rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("any").withColumn(
        "id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", ROW_BITS)))
    whole = Window.partitionBy(group)
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("count"), F.min("id").alias("first")).select(
        F.col(group).alias("of"), F.col("part").alias("in"), F.min("first").over(whole).alias("tree"), F.sum("count").over(whole).alias("size"),
        (F.sum("count").over(whole.orderBy("part")) - F.col("count") - F.col("first")).alias("shift"))
    return save_step(rows.join(parts, F.col("part").eqNullSafe(F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
                     .withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "of", "in", "shift"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """The nodes with their ``run`` and the hashes ``left`` and ``right`` of them in it."""
    run = Window.partitionBy("tree", "run").orderBy("at")
    return (nodes.where("size > 1").withColumn("run", F.floor(F.col("at") / RUN))
            .withColumn("left", F.concat_ws("", *(F.lag("hash", k).over(run) for k in range(RUN - 1, 0, -1))))
            .withColumn("right", F.concat_ws("", *(F.lead("hash", k).over(run) for k in range(1, RUN)))))


def prove(nodes: DataFrame, group: str, order: str) -> DataFrame:
    """Build a tree over the ``hash`` of each group's nodes.

    Returns the nodes with their ``tree``, its ``root``, and their ``path`` to
    it: the siblings on both sides, ``left`` and ``right``, of every level.
    """
    levels = [number_leaves(nodes, group, order)]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        largest = -(-largest // RUN)
        levels.append(save_step(with_siblings(levels[-1]).where(F.col("at") % RUN == 0).select(
            "tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("at"), digest(F.col("hash"), F.col("right")).alias("hash"))))
    none = F.array().cast("array<struct<left: string, right: string>>")
    above = None
    for nodes in reversed(levels):
        found = nodes.where("size = 1").withColumn("root", F.col("hash")).withColumn("path", none)
        if above is not None:
            parents = above.select("tree", F.col("at").alias("run"), "root", F.col("path").alias("rest"))
            path = F.concat(F.array(F.struct("left", "right")), "rest")
            found = found.unionByName(with_siblings(nodes).join(parents, ["tree", "run"]).withColumn("path", path)
                                      .drop("run", "left", "right", "rest"))
        above = found if nodes is levels[0] else save_step(found)
    return above.drop("size", "at")


def seal(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest of rows whose digests are in column ``leaf``.

    Returns all columns, with ``subroot`` (the root of the row's group),
    ``root`` (that of the whole dataset) and ``path``, the siblings from leaf to
    root.  NULL is a group of its own, and comes first, as do NULLs in
    ``order``; ties go by digest.  A repeated row is a leaf of its own.  No rows
    have no root, and give no rows.
    """
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("hash"))
    found = prove(rows, "group", "order").withColumnRenamed("root", "subroot").withColumnRenamed("path", "below")
    subroots = save_step(found.groupBy("tree").agg(F.first("group").alias("order"), F.first("subroot").alias("hash")))
    tops = prove(subroots.select(F.lit(0).alias("group"), "order", "hash", F.col("tree").alias("under")), "group", "order")
    return (found.join(tops.select(F.col("under").alias("tree"), "root", "path"), "tree")
            .select("row.*", "subroot", "root", F.concat("below", "path").alias("path")))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from leaf to root."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda s: F.array(s.left, s.right))), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; any change of the row changes it."""
    return F.aggregate(path, leaf, lambda below, s: digest(s.left, below, s.right))
