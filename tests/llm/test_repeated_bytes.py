"""Repeated bytes against counting every window; texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from campusflow.llm import repeated_bytes


def plain_removal(texts, length=400):
    """Bytes, removed bytes, removed runs and digest of what is left, for each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(hash(d[i:i + length]) for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[hash(d[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()


def check(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *found) for r, found in zip(docs, plain_removal([r.text for r in docs])))
    assert Counter(map(tuple, repeated_bytes.clean_documents(spark, folder).collect())) == expected


@pytest.mark.parametrize("together", [1000, 2])
def test_passages_copies_and_runs(spark, tmp_path, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "PIECES_TOGETHER", together)
    pick = random.Random(2)

    def prose(size):
        return "".join(pick.choices("abcdé \n", k=size))
    passage, page = prose(900), prose(3000)
    texts = [None, "", "short", "x" * 399, "x" * 1500, "ab" * 700, page, page, page[:1500] + "!" + page[1500:]]
    texts += [prose(500) + passage[:450] + prose(500) for _ in range(9)]
    texts += [prose(pick.randrange(600)) + passage[pick.randrange(90):] + prose(pick.randrange(600)) for _ in range(12)]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, str(tmp_path))


def test_pieces_read_together_are_settled_at_once():
    pick = random.Random(4)
    passage, others = "".join(pick.choices("abcd ", k=2000)), ["".join(pick.choices("abcd ", k=600)) for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"row": range(50), "text": [o + passage for o in others]})
    pieces, ranges = (b.to_pylist() for b in repeated_bytes.find_pieces(iter([batch]), 400))
    assert len({(p["key"], p["piece"]) for p in pieces}) == len(pieces)
    assert sorted(r["row"] for r in ranges) == list(range(50))
    assert all(590 < r["first"] < 1000 and r["last"] == 2200 and r["key"] is None for r in ranges)


def test_documents(spark, sf_dir):
    check(spark, sf_dir)


def test_no_documents(spark):
    assert repeated_bytes.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
