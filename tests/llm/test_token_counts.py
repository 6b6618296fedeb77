"""Token counts against plain greedy matching; vocabularies are made up for the test."""

import random

from campusflow.llm.token_counts import TokenCounter, count_document_tokens


def greedy(word, vocabulary):
    data, count = word.encode(), 0
    while data:
        size = next(n for n in range(len(data), 0, -1) if n == 1 or data[:n] in vocabulary)
        data, count = data[size:], count + 1
    return count


def test_counts_are_those_of_greedy_matching():
    pick = random.Random(6)
    for _ in range(40):
        vocabulary = {"".join(pick.choices("abé", k=pick.randint(1, 7))).encode() for _ in range(25)}
        counter = TokenCounter(vocabulary)
        for _ in range(60):
            word = "".join(pick.choices("abéc", [5, 5, 3, 1], k=pick.randint(0, 30)))
            assert counter[word] == greedy(word, vocabulary)


def test_documents(spark, sf_dir):
    rows = dict(count_document_tokens(spark, sf_dir).collect())
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    assert rows.keys() == texts.keys()
    assert all((rows[i] == 0) == (not t) and rows[i] <= len((t or "").encode()) for i, t in texts.items())
