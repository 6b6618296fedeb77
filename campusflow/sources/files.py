"""File and object-store readers and writers.

Every reader takes the location from the caller.  Declared schemas are the
default; inference is offered because some sources are explored that way,
but it costs an extra pass over the data, so production jobs should pass a
schema.  Writers replace the target folder unless told otherwise, and each
format goes to its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Schema = T.StructType | str


def read_csv_inferred(spark: SparkSession, path: str,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """Headed CSV with column types deduced from the text.

    Inference is an extra pass over the data; ``sampling_ratio`` below 1
    bases it on a sample of the rows, at the risk of missing a rare value
    that would widen a type.
    """
    return spark.read.csv(path, header=True, inferSchema=True,
                          samplingRatio=sampling_ratio)


# A null marker that never occurs in text, so that only unquoted empty fields
# read as NULL while a quoted empty field ("") stays an empty string.
_UNQUOTED_EMPTY_ONLY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: Schema,
             mode: str = "PERMISSIVE", keep_empty_strings: bool = True,
             **options) -> DataFrame:
    """Headed CSV bound to a declared schema.

    Columns bind by position, so a header with other names still loads.  In
    the default ``PERMISSIVE`` mode a field that does not fit its type
    becomes NULL instead of failing the load; ``FAILFAST`` and
    ``DROPMALFORMED`` are passed through.  With ``keep_empty_strings`` an
    unquoted empty field is NULL and a quoted one (``""``) an empty string,
    which is how ``write_csv`` stores them.  Records are split at line
    breaks so that one file can be read by many tasks; pass
    ``multiLine=True`` for sources whose quoted fields contain line breaks
    (each file is then read by a single task).
    """
    reader = spark.read.schema(schema).options(header=True, mode=mode, enforceSchema=True)
    if keep_empty_strings:
        reader = reader.option("nullValue", _UNQUOTED_EMPTY_ONLY)
    return reader.options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """JSON Lines, with a declared schema or with inferred types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """A Parquet file or folder; the schema is stored in the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Replace a folder with Parquet, optionally one sub-folder per key value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "overwrite") -> None:
    """Replace a folder with JSON Lines; ``compression`` e.g. ``lz4``."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, compression: str | None = None,
              mode: str = "overwrite", header: bool = True) -> None:
    """Replace a folder with headed CSV; ``compression`` e.g. ``snappy``.

    Empty strings are quoted so that a round trip keeps them distinct from
    NULL, and leading or trailing spaces are kept.
    """
    writer = (df.write.mode(mode)
              .option("header", header)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


@dataclass(frozen=True)
class ObjectStoreAuth:
    """Credentials for an S3-compatible store, supplied by the caller.

    ``anonymous()`` reads public buckets; ``keys(...)`` uses an access key
    pair.  Nothing here is stored in code or in the session's global
    configuration: the settings travel with one read as data-source options.
    """

    access_key: str | None = None
    secret_key: str | None = None
    endpoint: str | None = None
    path_style: bool = False

    @staticmethod
    def anonymous(endpoint: str | None = None, path_style: bool = False) -> "ObjectStoreAuth":
        return ObjectStoreAuth(endpoint=endpoint, path_style=path_style)

    @staticmethod
    def keys(access_key: str, secret_key: str, endpoint: str | None = None,
             path_style: bool = False) -> "ObjectStoreAuth":
        return ObjectStoreAuth(access_key, secret_key, endpoint, path_style)

    def options(self) -> dict[str, str]:
        """The Hadoop S3A settings for this identity, as read options."""
        opts: dict[str, str] = {}
        if self.access_key:
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
            opts["fs.s3a.access.key"] = self.access_key
            opts["fs.s3a.secret.key"] = self.secret_key or ""
        else:
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider")
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.path_style:
            opts["fs.s3a.path.style.access"] = "true"
        return opts


def read_object_store(spark: SparkSession, uri: str, fmt: str,
                      auth: ObjectStoreAuth, schema: Schema | None = None,
                      **options) -> DataFrame:
    """Read ``csv``, ``json`` or ``parquet`` from an object-store URI.

    The credentials are passed as per-read Hadoop options, so two reads in
    one session can use different identities.  Any Hadoop-compatible URI
    works (``s3a://``, ``file://``); S3 needs the ``hadoop-aws`` connector on
    the class path.
    """
    reader = spark.read.format(fmt).options(**auth.options()).options(**options)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)
