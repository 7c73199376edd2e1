"""Helpers to start streams, write micro-batches idempotently and replay a table as a stream."""

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowferry.sources.files import Folder
from rowferry.sources.tables import Facts, TargetTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SETTINGS_LOCK = threading.Lock()


def foreach_batch_idempotent(
    stream: DataFrame,
    table: TargetTable,
    write_batch: Callable[[DataFrame, Facts], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` for each batch not yet committed to `table`.

    `write_batch(batch_df, batch_metadata)` must commit the metadata atomically with the rows.
    Spark replays a batch after a failure, and the committed batch ID is used to detect the replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch_of_{query_id}"
        if batch_id > table.facts.get(last_batch_key, -1):
            write_batch(batch_df, {last_batch_key: batch_id})
        else:
            # Streaming state only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start or resume a streaming query. Explicit session config overrides the defaults set here.

    State is stored off-heap in RocksDB, in `state_partitions` partitions. Neither setting can be
    changed after the first start.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": state_partitions,
    }
    # A streaming query copies the session config when it starts.
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in defaults if defaults[key] and not spark.conf.get(key, None)
        ]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def replay_as_stream(
    df: DataFrame,
    work_dir: str,
    consumer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
    stop_after: int = 2,
) -> None:
    """Replay a table to a consumer as a batched file stream, stopping and restarting once.

    Rows are assigned round-robin, so every batch contains late rows and duplicates are spread
    across batches.
    """
    spark = df.sparkSession
    root = Folder(df.sparkSession, work_dir)
    batched_df = df.withColumn("__batch", monotonically_increasing_id() % num_batches)
    batched_df.write.partitionBy("__batch").parquet(f"{root.uri}/outbox")
    batch_dirs = [name for name in root.names("outbox") if name.startswith("__batch=")]
    files_per_batch = max(
        (len(root.names(f"outbox/{name}")) for name in batch_dirs), default=1
    )
    state_partitions = max(files_per_batch, spark.sparkContext.defaultParallelism)
    for dirs_to_publish in (batch_dirs[:stop_after], batch_dirs[stop_after:]):
        for name in dirs_to_publish:
            root.publish(f"outbox/{name}", f"inbox/{name.removeprefix('__batch=')}")
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = consumer(reader.parquet(f"{root.uri}/inbox/*"))
        start(
            spark, writer, f"{root.uri}/checkpoint", state_partitions, availableNow=True
        ).awaitTermination()
