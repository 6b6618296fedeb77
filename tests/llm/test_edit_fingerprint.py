"""Edit fingerprints: likeness after edits, and neighbours over partitions; texts are made up for the test."""

import hashlib
import random

import pytest

from campusflow.llm import edit_fingerprint
from campusflow.llm.edit_fingerprint import compare_neighbours, fingerprint, fingerprint_documents, likeness, with_classes


def test_few_edits_change_few_bands():
    pick = random.Random(9)
    for size in (300, 3000):
        text = "".join(pick.choices("abcdefgh é😀", k=size))
        edited = list(text)
        for _ in range(size // 300):
            edited.insert(pick.randrange(len(edited)), "X")
            del edited[pick.randrange(len(edited))]
        other = "".join(pick.choices("abcdefgh é😀", k=size))
        own = fingerprint(text)
        assert likeness(own, own) == 1 and likeness(own, fingerprint("".join(edited))) > 0.6
        assert likeness(own, fingerprint(other)) < 0.2
    assert likeness(fingerprint(None), fingerprint("")) == 1 and likeness(own, fingerprint("")) == 0


def check(rows, docs):
    ordered = sorted(((i, t or "") for i, t in docs), reverse=True)
    following = {i: ordered[(k + 1) % len(ordered)][1] for k, (i, _) in enumerate(ordered)}
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in docs)
    texts = dict(ordered)
    for r in rows:
        text, other = texts[r.doc_id], following[r.doc_id]
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed = fingerprint(text), fingerprint(edited)
        assert (r.fingerprint, r.edited_fingerprint) == (own.hex(), changed.hex())
        assert (r.near_edited, r.near_next) == (likeness(own, changed), likeness(own, fingerprint(other)))


def test_neighbours(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    check(fingerprint_documents(spark, sf_dir).collect(), docs)
    for some in ([(4, None)], [(1, "abc"), (2, ""), (3, None), (9, "é" * 10_000)]):
        check(compare_neighbours(spark.createDataFrame(some, "doc_id long, text string")).collect(), some)
    assert compare_neighbours(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert compare_neighbours(repeated).count() == 3


def classes_by_all_pairs(prints):
    """The smallest id of each text's class, from comparing every pair."""
    tops = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if i < j and tops[i] != tops[j] and likeness(prints[i], prints[j]) >= edit_fingerprint.NEAR:
                low, high = sorted((tops[i], tops[j]))
                tops = {k: low if top == high else top for k, top in tops.items()}
    return tops


@pytest.mark.parametrize("cell", [edit_fingerprint.CELL, 5])
def test_near_copies_far_apart_share_a_class(spark, monkeypatch, cell):
    monkeypatch.setattr(edit_fingerprint, "CELL", cell)
    pick = random.Random(4)
    texts = ["", "", "a", "b"]
    for _ in range(12):
        text = pick.choices("abcdefgh é", k=900)
        for _ in range(12):  # every copy has further edits, so that the last is unlike the first
            texts.append("".join(text))
            for _ in range(8):
                text[pick.randrange(len(text))] = "X"
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in with_classes(compare_neighbours(docs)).collect()}
    assert found == classes_by_all_pairs({i: fingerprint(t) for i, t in enumerate(texts)})
    assert len(set(found.values())) < len(texts) / 2
