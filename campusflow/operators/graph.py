"""Iterative graph computations as DataFrame joins.

Each iteration is one join of the current values with the edge list and
one aggregation by destination.  New values are checkpointed to the shared
checkpoint folder, which cuts the lineage (plans do not grow with the
number of iterations) and lets the computation survive the loss of an
executor.  Only per-iteration scalars (a convergence measure, a
dangling mass, a frontier size) reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import run_dir

log = logging.getLogger(__name__)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_iter: int = 1000, block: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)`` rows.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
                             + dangling mass / N),
    where the dangling mass is the total rank of nodes without out-edges.
    Parallel edges add their weights; self-loops count.

    Because dangling nodes jump uniformly, exactly like the teleport, the
    ranks are the normalised solution of the leaky iteration
    ``x = (1-d)/N + d * P^T x`` (dangling mass simply leaves).  That
    iteration needs no global value per step, so ``block`` steps are chained
    inside one Spark job, each a join with the edge list and one
    aggregation; the block's result is checkpointed to the shared folder
    (bounding the lineage and surviving executor loss).  Iteration stops
    when no node's rank changes by more than the share ``tol`` in one step; the
    remaining relative error is then about ``tol * d / (1 - d)`` at most.
    Raises ``RuntimeError`` if ``max_iter`` steps do not get there.  Returns
    ``node, rank`` summing to 1.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # Every node also sends a zero share to itself, so that nodes without
    # in-edges keep a row through the aggregation.
    links = (weights.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
             .unionByName(nodes.select(F.col("node").alias("src"),
                                       F.col("node").alias("dst"),
                                       F.lit(0.0).alias("share"))))
    # Read back from files, whose size lets Spark decide whether every task may hold the links.
    path = run_dir(edges.sparkSession, "links")
    links.write.parquet(path)
    links = edges.sparkSession.read.schema(links.schema).parquet(path)
    teleport = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        return (x.join(links, x["node"] == links["src"])
                .select(F.col("dst").alias("node"), (F.col("x") * F.col("share")).alias("c"))
                .groupBy("node")
                .agg((F.lit(teleport) + F.lit(damping) * F.sum("c")).alias("x")))

    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    done, change = 0, float("inf")
    while change > tol:
        if done >= max_iter:
            raise RuntimeError(f"ranks still change by {change:.3g} after {done} steps")
        prev = x
        for _ in range(block - 1):
            prev = step(prev)
        prev = prev.persist()
        x = step(prev).checkpoint()
        done += block
        change = (x.alias("c").join(prev.alias("p"), "node")
                  .agg(F.max(F.abs(F.col("c.x") - F.col("p.x")) / F.col("c.x"))).first()[0])
        prev.unpersist()
        log.info("pagerank after %d steps: largest relative change %.3g", done, change)
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def shortest_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest edges from ``source`` to every reachable node (breadth-first).

    ``edges`` has ``src`` and ``dst``.  Each round extends the frontier by
    one edge and keeps only nodes not reached before, so every node is
    expanded once.  The source is included with 0 hops when it appears in
    the graph.  Returns ``node, hops``.
    """
    legs = edges.select("src", "dst").distinct().checkpoint()
    start = (legs.select(F.col("src").alias("node"))
             .union(legs.select(F.col("dst").alias("node")))
             .where(F.col("node") == F.lit(source)).distinct()
             .withColumn("hops", F.lit(0)))
    reached = start.checkpoint()
    frontier = reached
    hop = 0
    while True:
        hop += 1
        step = (frontier.join(legs, frontier["node"] == legs["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(reached.select("node"), "node", "left_anti")
                .withColumn("hops", F.lit(hop))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The connected group of every node, named by its smallest node.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b``, in either direction.
    Edges of nodes that aren't listed are left out.  Each round takes the
    least name among a node's neighbours, then the name of that name, so long
    chains shrink fast.  Returns ``node, group``.
    """
    listed = nodes.select(F.col("node").alias("a"))
    edges = edges.join(listed, "a", "left_semi").join(listed.withColumnRenamed("a", "b"), "b", "left_semi").select("a", "b")
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = nodes.select("node", F.col("node").alias("group"))
    while True:
        least = edges.join(groups, edges["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("least"))
        nearer = groups.join(least, groups["node"] == least["a"], "left").select(
            "node", F.col("group").alias("before"), F.least("group", "least").alias("group")).checkpoint()
        names = nearer.select(F.col("node").alias("name"), F.col("group").alias("further"))
        found = nearer.join(names, F.col("group") == F.col("name")).select("node", "before", F.col("further").alias("group")).checkpoint()
        groups = found.select("node", "group")
        if found.where("group <> before").isEmpty():
            return groups
