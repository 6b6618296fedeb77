"""The tree of hashes against a plain version; rows are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes):
    """Root, and per leaf its siblings level by level."""
    places, proofs, level = list(range(len(hashes))), [[] for _ in hashes], hashes
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for leaf, at in enumerate(places):
            run = runs[at // 16]
            proofs[leaf] += run[:at % 16] + run[at % 16 + 1:]
            places[leaf] = at // 16
        level = [sha(*run) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    """(id, leaf, subroot, root, digest of proof) of (id, source, text) rows."""
    groups = defaultdict(list)
    for i, source, text in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)]
        groups[source].append((i is not None, i, sha(*fields)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in order]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    for source, (subroot, proofs), top in zip(order, trees, tops):
        for (_, i, leaf), proof in zip(sorted(groups[source]), proofs):
            yield i, leaf, subroot, root, sha(*proof, *top)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*map(F.col, docs.columns))).withColumn("root_", F.lit("kept"))
    sealed = manifest.seal(leaves).withColumn("proof", manifest.proof_digest(F.col("path"))).withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("path"))).withColumn(
        "forged", manifest.folded_root(F.sha2("leaf", 256), F.col("path"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in sealed) == Counter(plain_manifest(rows))
    assert all(r.folded == r.root != r.forged and r.root_ == "kept" for r in sealed)


@pytest.mark.parametrize("sizes", [[1], [2], [16, 1], [17, 1, 256], [257, 33, 16, 4100] + [1] * 20])
def test_trees_of_many_sizes(spark, sizes):
    check(spark, [(i * 37 % 5003, f"É{s}" if s else None, f"text {i}") for s, size in enumerate(sizes) for i in range(size)])


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, None, None), (None, None, None), (None, "", "-"), (3, "", None), (3, "", None), (3, "", "a"), (-3, "", "b"), (1, "x", "")]
    check(spark, rows)
    assert manifest.seal(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []
