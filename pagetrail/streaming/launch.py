"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pagetrail.session import temporary_settings
from pagetrail.sources.filesystem import exists
from pagetrail.sources.scratch import scratch_scope
from pagetrail.sources.tables import empty_dataframe

_STATE_STORE_SETTINGS = {
    # Keep state in RocksDB on executor disks instead of on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on a watermark, so no-data micro-batches would only write empty tables.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader, optionally limited to ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subdirectories as a stream."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. If it is None, process the available input and stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that caches each micro-batch and passes it to ``process_batch``."""
    spark = stream_df.sparkSession

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is only committed when a batch is fully consumed, so read it even if it was already applied.
            batch_df.write.format("noop").mode("append").save()
            with scratch_scope(spark), temporary_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    missing_settings = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, missing_settings):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(cache_and_process),
            output_path,
            interval,
        )


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table idempotently: a replay overwrites the batch's own partition."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def read_appended(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`, or return an empty DataFrame before the first batch."""
    if not exists(spark, table_path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(table_path, recursiveFileLookup=True)
