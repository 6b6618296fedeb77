"""The mix of sources against targets worked out plainly; texts are made up for the test."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1)):
    """Shares by weight; whoever is above three times its size stops there."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    words, targets, free = sum(sizes.values()), {}, set(order)
    while free:
        left = words - sum(targets.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} if full else share
        free -= full or free
    return targets


def check(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
    size = Counter()
    for r in docs:
        size[r.source] += len(re.findall(mixing.WORD, r.text or ""))
    targets = plain_targets(size)
    rows = mixing.mix_documents(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_documents(spark, folder).collect()))
    assert Counter((r.doc_id, len(re.findall(mixing.WORD, r.text or "")), size[r.source], round(targets[r.source], 5)) for r in docs) \
        == Counter((r.doc_id, r.size, r.source_size, round(r.target, 5)) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    source, taken = {r.doc_id: r.source for r in docs}, Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in size)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents(spark, sf_dir, name):
    check(spark, sf_dir.replace("sf0.01", name))


def test_small_sources_one_large_and_none(spark, tmp_path):
    rows = [(1, "b", "x " * 5000), (2, "b", "y"), (3, None, " \n"), (4, None, "é\x0bü"), (5, "a", "one two three"),
            (6, "c", None), (7, "", "z\xa0z " * 200), (8, "d", "w " * 300)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    check(spark, f"{tmp_path}/a")
    for folder, text in (("b", "text"), ("c", "cast(null as string) text")):
        spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("doc_id", "source", text).where(
            "text is null").write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        check(spark, f"{tmp_path}/{folder}")


def test_permutation_reaches_every_number_once(spark):
    sizes = spark.range(1, 60).selectExpr("id size", "explode(sequence(0L, id - 1)) number")
    found = defaultdict(list)
    for r in sizes.select("size", mixing.permuted(F.col("number"), F.col("size"), F.lit(3)).alias("to")).collect():
        found[r.size].append(r.to)
    assert all(sorted(to) == list(range(size)) for size, to in found.items())
    assert sum(to == sorted(to) for to in found.values()) < 5


def test_slots_are_not_broadcast(spark, capsys):
    texts = spark.range(300).selectExpr("id row", "cast(id % 2 as string) source", "900L size", "xxhash64(id) `order`")
    mixing.plan_mix(texts, mixing.set_targets(texts, F.lit(1))).explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join [number#" in line and ", block#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_blocks_hold_the_texts_words(spark):
    texts = [("a", " ".join(f"a{i}-{k}" for k in range(i))) for i in range(40)]
    texts += [(None, " ".join(f"n{i}" for i in range(700))), ("b", None), ("b", "")]
    docs = spark.createDataFrame([(*t, 1, "c") for t in texts], "source string, text string, row int, shard string")
    blocks = mixing.mix_texts(docs, F.lit(1), block_words=16, shard_blocks=20).collect()
    words = Counter(w for b in blocks for w in b.text.split(" "))
    assert sum(words.values()) == 780 + 700 and set(words) <= {w for _, t in texts for w in (t or "").split()}
    assert max(words.values()) == 1 + (780 + 700) // 2 // 700
    following = {(a, b) for _, t in texts for a, b in zip((t or "").split(), (t or "").split()[1:])}
    inside = [(a, b) for block in blocks for a, b in zip(block.text.split(" "), block.text.split(" ")[1:]) if a[:3] == b[:3]]
    assert len(inside) > 500 and len(set(inside) - following) < 60
    per_shard = Counter(b.shard for b in blocks)
    assert set(per_shard) == set(range(-(-len(blocks) // 20))) and max(per_shard.values()) < 40
    assert mixing.mix_texts(docs.limit(0), F.lit(1)).collect() == []
