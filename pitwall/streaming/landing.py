"""Helpers for reading a landing directory as a stream and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# Rows may arrive arbitrarily late, so state is never evicted and must be stored off-heap. These are
# defaults; existing session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def run(writer: DataStreamWriter, job_dir: str, interval: str | None) -> None:
    """Run the query until all available files are processed or, with an ``interval``, until stopped."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    triggered_writer.option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    ).start().awaitTermination()


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    job_dir: str,
    interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch's ID and its new or updated rows.

    After a failure, the same batch is replayed with the same ID.
    """
    conf = stream_df.sparkSession.conf
    for key, value in STATE_STORE_CONFIG.items():
        conf.set(key, conf.get(key, value))
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    )
    run(writer, job_dir, interval)
