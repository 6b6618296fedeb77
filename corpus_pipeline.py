"""From raw documents to token ids for training: a chain of corpus stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last adds token ids.  Its result is written
as Parquet under the shared checkpoint folder, and the next stage reads it.

NULL texts count as empty in every stage, and empty texts are near duplicates
of each other.  Repeated rows, also those without an id, are copies like any
others.  Other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import bpe, decontaminate, quality, repeated_bytes, simhash
from campusflow.llm.tables import read_corpus_table, save_step

#: Over 50 words have as many bytes at least, unless nearly all are shorter than four letters.
PASSAGE_BYTES = 200


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs, read_corpus_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that also stand elsewhere out of the texts."""
    return repeated_bytes.without_repeats(docs, PASSAGE_BYTES)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, the text decoded from them, and their number."""
    return bpe.tokenize(docs, bpe.read_vocabulary(), keep_words=False).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, data_dir))
    return docs
