"""Runs a stream over all files that have arrived, with state that suits the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: State on disk, which may outgrow the memory of the executors.  Counting its rows would cost one more lookup for each change.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: State in memory, several times faster, for streams whose watermark keeps it small.
STATE_IN_MEMORY = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
}


def state_settings(spark: SparkSession, store: dict[str, str] = STATE_STORE) -> dict[str, str]:
    """Settings of a new stream's state, which has at most one partition for each core.

    Every micro-batch opens and commits every partition of the state, however
    few rows it has, so more partitions than cores only cost time.
    """
    partitions = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return {"spark.sql.shuffle.partitions": str(partitions), **store}


def run_available(writer: DataStreamWriter, spark: SparkSession, store: dict[str, str] = STATE_STORE) -> StreamingQuery:
    """Process everything that has arrived, then stop.

    A stream takes its settings when it starts, so those of the session are put
    back at once.  One that goes on from a checkpoint keeps the state settings
    it began with.
    """
    settings = state_settings(spark, store)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    return query
