"""Running a streaming query over the files that have arrived, then stopping."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Let the stateful queries that start from now on keep their state on the executors' disks. A query that
    has a checkpoint goes on with the store it began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Upload what changed instead of whole state files after every micro-batch.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting the stored keys would cost another lookup for every key that is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_seconds: float | None = None) -> None:
    """Start ``writer`` with ``trigger(availableNow=True)``: process every file that arrived
    since the last run recorded in ``checkpoint`` (respecting any per-batch file limit), then
    stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
