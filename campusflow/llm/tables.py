"""Reading corpus tables, and small helpers that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import shared_dir
from campusflow.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a corpus folder."""
    return spark.read.parquet(table_path(data_dir, name))


def new_folder(spark: SparkSession) -> str:
    """A folder of its own under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/steps/{uuid.uuid4().hex}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out to all tasks, however small they are, as each makes much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def save_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back, so that later steps neither recompute it nor depend on executors
    that may be lost."""
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame) -> DataFrame:
    """Save every row as ``doc``, with its text and a number of its own, ``row``."""
    return save_step(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)
