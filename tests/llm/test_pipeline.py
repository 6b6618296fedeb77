"""The chain of corpus stages over a few odd rows; texts are made up for the test."""

import random

import corpus_pipeline
from campusflow.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, doc string"


def write_tables(spark, folder, docs, labels, items):
    rows = [(i, t, "en", None, len(t or ""), "own", None, "own") for i, t in docs]
    for name, table, schema in (("documents", rows, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                                ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")


def test_odd_rows_pass_all_stages(spark, tmp_path):
    pick = random.Random(3)

    def prose(size):
        return " ".join(pick.choices([f"word{i}" for i in range(900)], k=size))
    page, passage, item = prose(300), prose(80), prose(30)
    docs = [(1, page), (2, page), (None, page), (3, prose(200) + " " + passage), (4, prose(200) + " " + passage), (5, prose(90) + " " + item),
            (6, None), (7, ""), (7, ""), (8, prose(120)), (8, prose(120)), (9, prose(40_000))]
    write_tables(spark, str(tmp_path), docs, [], [(1, item), (2, None)])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Without labels every score is one half, so no text is rejected.
    assert sorted(r.doc_id for r in rows) == [1, 3, 4, 6, 8, 8, 9]
    encoder = bpe.WordEncoder(bpe.read_vocabulary())
    for row in rows:
        assert (row.row, row.score, row.doc, row.source) == ("own", None, "own", None)
        assert row.n_tokens == len(row.token_ids) == len(encoder.encode(row.text or "")) // 4
        assert passage not in (row.text or "") and row.n_chars == len(row.text or "")


def test_passages_of_over_fifty_words_are_cut(spark):
    pick = random.Random(5)

    def prose(size):
        return " ".join("".join(pick.choices("abcdefghij", k=pick.randrange(2, 8))) for _ in range(size))
    passage, short = prose(52), prose(12)
    texts = [f"{prose(90)} {part} {prose(90)}" for part in (passage, passage, short, short)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [kept[2], kept[3]] == texts[2:]
    assert all(passage[1:-1] not in kept[i] and len(kept[i].split()) <= 182 for i in (0, 1))


def test_no_documents(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
