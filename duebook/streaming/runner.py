"""Helpers for reading tables as file streams and processing all available input."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from duebook.operators.bounded import create_small_dataframe
from duebook.schema import Table
from duebook.sources import filesystem
from duebook.sources.versioned import VersionedTable
from duebook.sources.workspace import scratch_scope

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# Deduplication state never expires, so store it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which may be a landing directory or a single file."""
    if not filesystem.exists(spark, f"{data_dir}/{table.name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {table.name}.parquet to stream")
    return (
        spark.readStream.schema(table.source_schema).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        )
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        # Use a glob to support a single file; a plain path must be a directory.
        .parquet(f"{data_dir}/{{{table.name}.parquet}}")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` within and across micro-batches.

    Streaming deduplication shuffles all rows with the same key to one task. A salted first pass
    keeps one row per key and input partition, so a producer stuck in a loop cannot overload it.
    """
    partially_deduplicated = stream.withColumn(
        "_salt", spark_partition_id()
    ).dropDuplicates([key, "_salt"])
    return partially_deduplicated.drop("_salt").dropDuplicates([key])


def process_available(
    spark: SparkSession, writer: DataStreamWriter, progress_dir: str
) -> None:
    """Process all available input, resuming from the checkpoint in ``progress_dir``."""
    with _state_store_settings(spark):
        query = (
            writer.option("checkpointLocation", progress_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    with _settings_lock:
        unset_keys = [key for key in _STATE_SETTINGS if not spark.conf.get(key, None)]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    progress_dir: str,
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each micro-batch. It must be idempotent, as restarts can replay a batch."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_fn(batch)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    process_available(stream.sparkSession, writer, progress_dir)


def maintain_summary_table(
    aggregate: DataFrame,
    path: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``finish`` to a small streaming aggregate and rewrite the table at ``path`` each batch."""
    spark = aggregate.sparkSession
    table = VersionedTable(spark, path)
    progress_dir = f"{path}_progress"
    for_each_batch(
        aggregate, lambda batch: table.write(finish(batch)), progress_dir, "complete"
    )
    return table.read(table.head() or table.write(finish(empty_batch_like(aggregate))))


def empty_batch_like(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, to initialise tables before any file arrives."""
    return create_small_dataframe(stream.sparkSession, [], stream.schema)
