"""Byte-pair encoding against the tokenizers library, on made-up odd texts and real ones."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from campusflow.llm import bpe

PIECES = ["a", "b", "th", "he", "ing", "in", "é", "é", "Σ", "ς", "İ", "ß", "Ⅳ", "²", "٣", "あ", "一",
          "🙂", "‍", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "!!", "$", "|", "7", "42",
          "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def made_up_texts():
    pick = random.Random(5)
    return [None, "", " ", "x" * 20_000, "the " * 5_000] + [
        "".join(pick.choices(PIECES, k=pick.randint(1, 30))) for _ in range(3_000)]


def test_ids_and_decoded_text_match_the_library(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rows = [(i, t, "kept") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = {r.doc_id: r for r in bpe.tokenize(docs, vocabulary).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(found[i].token_ids) == ids, text
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_digests_of_documents(spark, sf_dir, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = bpe.encode_documents(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark, vocabulary):
    assert bpe.tokenize(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []


def test_encode_and_decode_as_separate_columns(spark, vocabulary):
    docs = spark.createDataFrame([("Hello, hello world!",), (None,)], "text string")
    ids = docs.select(bpe.encode("text", vocabulary).alias("ids"))
    assert [r[0] for r in ids.select(bpe.decode("ids", vocabulary)).collect()] == [
        "hello</w> ,</w> hello</w> world</w> !</w>", ""]
