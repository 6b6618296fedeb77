"""Quality scores: held-out accuracy on the documents, and odd rows made up for the test."""

import numpy as np

from campusflow.llm import quality


def test_ranks_documents_that_it_never_saw(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    rows = quality.score_documents(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    poor = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > poor).mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "plain words", 0.1), (2, "É" * 90_000, None)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        kept = quality.keep_good_documents(docs, some, threshold=0.0)
        assert kept.columns == docs.columns and kept.count() == 4
    assert quality.keep_good_documents(docs.limit(0), labels).collect() == []
