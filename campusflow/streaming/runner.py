"""Sources, sinks and the exactly-once pattern shared by the streaming jobs.

Input is a landing folder of arriving files, optionally narrowed by a file
name pattern.  Progress and operator state live in a checkpoint folder, so
a stopped job resumes where it left off.

Running aggregates use ``update`` output: each micro-batch emits only the
groups it changed, and ``foreachBatch`` writes them to a folder named after
the batch id.  A batch replayed after a failure rewrites the same folder
with the same rows, so output is exactly-once; the current result is, per
key, the row from the latest batch.  That read is a mergeable arg-max, so
it neither collects a group into one task nor rewrites the whole result
on every batch.

So that reads do not grow with the life of the stream, every
``compact_every`` batches the current result is also written as a snapshot
named after the batch id; reads take the newest snapshot plus the batches
after it (partition pruning skips the rest).  A replayed batch rewrites
its snapshot with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def arriving_files(spark: SparkSession, folder: str, fmt: str, schema: str,
                   pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows in files arriving in ``folder``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def write_batch_updates(out_dir: str,
                        extra: Callable[[DataFrame, int], None] | None = None,
                        keys: Sequence[str] | None = None, compact_every: int = 0):
    """A ``foreachBatch`` function writing each batch's rows to its own folder.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch
    also writes a snapshot of the current result (see ``current_result``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if extra is None:
            store(batch, batch_id)
            return
        batch.persist()  # written here and used again by ``extra``
        try:
            store(batch, batch_id)
            extra(batch, batch_id)
        finally:
            batch.unpersist()

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{out_dir}/updates/{BATCH_COLUMN}={batch_id}")
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            state = current_result(batch.sparkSession, out_dir, keys, upto=batch_id)
            if state is not None:
                # The folder name carries the batch id.
                state.drop(BATCH_COLUMN).write.mode("overwrite").parquet(
                    f"{out_dir}/snapshots/{BATCH_COLUMN}={batch_id}")
    return handle


def state_partitions_for(spark: SparkSession, requested: int | None = None) -> int:
    """Partitions for a stream's operator state: the caller's, else those set
    for the session, else twice the default parallelism (Spark's own default
    would give a small cluster hundreds of near-empty state stores)."""
    chosen = spark.conf.getAll.get(SHUFFLE_PARTITIONS)
    return requested or int(chosen or 2 * spark.sparkContext.defaultParallelism)


def run_until_caught_up(stream_writer, timeout_s: float | None = None,
                        spark: SparkSession | None = None,
                        state_partitions: int | None = None):
    """Start a query that processes everything available, then stops.

    A stateful query's state partitioning is fixed when it first starts (a
    restart reuses the checkpointed value); with ``spark`` given, it is set
    from ``state_partitions_for`` for the start, then the session setting
    is restored.
    """
    if spark is None:
        query = stream_writer.trigger(availableNow=True).start()
    else:
        previous = spark.conf.getAll.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions_for(spark, state_partitions)))
        try:
            query = stream_writer.trigger(availableNow=True).start()
        finally:
            if previous is None:
                spark.conf.unset(SHUFFLE_PARTITIONS)
            else:
                spark.conf.set(SHUFFLE_PARTITIONS, previous)
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All rows written under ``out_dir`` by batch id; None before the first batch."""
    try:
        return spark.read.parquet(out_dir)
    except AnalysisException:
        return None


def current_result(spark: SparkSession, out_dir: str, keys: Sequence[str],
                   upto: int | None = None) -> DataFrame | None:
    """The running result: newest snapshot plus the update batches after it.

    ``upto`` ignores batches after that id (used while writing a snapshot).
    None before the first batch.
    """
    updates = read_batches(spark, f"{out_dir}/updates")
    if updates is None:
        return None
    if upto is not None:
        updates = updates.where(F.col(BATCH_COLUMN) <= upto)
    snapshots = read_batches(spark, f"{out_dir}/snapshots")
    if snapshots is not None:
        if upto is not None:
            snapshots = snapshots.where(F.col(BATCH_COLUMN) < upto)
        last = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is not None:
            base = snapshots.where(F.col(BATCH_COLUMN) == last)
            updates = base.unionByName(updates.where(F.col(BATCH_COLUMN) > last))
    return latest_per_key(updates, keys).withColumn(
        BATCH_COLUMN, F.lit(upto if upto is not None else 0))


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the latest batch (the current value of a running total)."""
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = (updates.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_running_aggregate(aggregated: DataFrame, keys: Sequence[str], out_dir: str,
                          checkpoint_dir: str,
                          extra: Callable[[DataFrame, int], None] | None = None,
                          compact_every: int = 50,
                          state_partitions: int | None = None) -> DataFrame:
    """Run a streaming aggregate to the end of its input; return the current totals."""
    spark = aggregated.sparkSession
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch_updates(out_dir, extra, keys, compact_every)))
    run_until_caught_up(writer, spark=spark, state_partitions=state_partitions)
    result = current_result(spark, out_dir, keys)
    if result is None:
        return spark.createDataFrame([], aggregated.schema)
    return result.drop(BATCH_COLUMN)
