"""SimHash groups against a brute-force version; texts are made up for the test."""

import random
import re

import numpy as np
import xxhash

from campusflow.llm import simhash
from campusflow.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits=4):
    """Smallest reachable id by row, over all pairs."""
    prints = {f for _, f in rows}
    top = {f: f for f in prints}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    ordered = sorted(prints)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= max_bits:
                top[find(a)] = find(b)
    least = {}
    for i, f in rows:
        least[find(f)] = min(least.get(find(f), i), i)
    return {i: least[find(f)] for i, f in rows}


def check(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == expected
    assert {i: r.component_id for i, r in found.items()} == plain_components(expected.items())


def test_groups_with_many_copies(spark):
    pick = random.Random(3)
    words = [f"w{i}É" for i in range(500)]
    texts = dict(enumerate([None, "", " \t\n", "one", "One\x0btwo", "x" * 50_000, "é\x85é \xa0"]))
    for size in (1, 2, 5, 60, 300):
        base = pick.choices(words, k=400)
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(400)] = pick.choice(words)
            texts[len(texts)] = " ".join(copy)
    check(spark, texts)


def test_documents(spark, sf_dir):
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    check(spark, texts)
    rows = simhash.group_documents(spark, sf_dir).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}


def test_every_close_pair_shares_an_entry_and_chains_are_followed():
    pick = random.Random(1)
    chain = [pick.getrandbits(64)]
    for _ in range(100):
        chain.append(chain[-1] ^ sum({1 << pick.randrange(64) for _ in range(4)}))
    prints = np.unique(np.array(chain + [pick.getrandbits(64) for _ in range(200)], np.uint64))
    linked = {int(root) for members, root in simhash.links_in_entry(prints, 4)}
    total = sum(len(members) for members, _ in simhash.links_in_entry(prints, 4))
    assert len(linked) == 1 and total == len(set(chain)) - 1


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d e", "x"), (3, "a b c d e", "y"), (3, "a b c d e", "y"), (None, "q", "z"),
                                  (None, "q", "z"), (None, "a b c d e", "z"), (9, None, None), (8, "", None)], "doc_id long, text string, component_id string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [(3, "a b c d e", "y"), (None, "q", "z"), (8, "", None)], key=str)
    assert simhash.keep_one_of_each_group(docs.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 50)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 50)}}
