"""Repeated words against counting every window; texts are made up for the test."""

import hashlib
import random
import re
from collections import Counter

from campusflow.llm import repeated_words


def plain_removal(texts, length=35):
    found = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + length]) for w in found for i in range(len(w) - length + 1))
    for words in found:
        gone = {k for i in range(len(words) - length + 1) if times[tuple(words[i:i + length])] > 1 for k in range(i, i + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def check(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *found) for r, found in zip(docs, plain_removal([r.text for r in docs])))
    assert Counter(map(tuple, repeated_words.clean_documents(spark, folder).collect())) == expected


def test_passages_copies_and_runs(spark, tmp_path):
    pick = random.Random(8)

    def prose(size):
        return pick.choices(["a", "É", "b\x85", "cd"], k=size)
    passage, page = prose(90), " ".join(prose(300))
    texts = [None, "", " \n", "x " * 34, "x " * 80, "a b " * 60, page, page, page[:200] + " ! " + page[200:]]
    texts += ["\t".join(prose(pick.randrange(60)) + passage[pick.randrange(60):] + prose(pick.randrange(60))) for _ in range(30)]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, str(tmp_path))


def test_documents(spark, sf_dir):
    check(spark, sf_dir)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_words.remove_repeats(docs).collect() == []
