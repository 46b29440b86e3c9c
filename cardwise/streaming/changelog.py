"""Keyed upserts from a streaming aggregation into a change log, and its compaction.

A streaming ``groupBy(key).agg(...)`` in update mode keeps the per-key state in
Spark's checkpointed state store; each micro-batch emits only the keys whose
aggregate changed. ``foreachBatch`` writes those rows to
``<out>/changes/batch_id=<n>`` with an overwrite, so a micro-batch replayed
after a failure rewrites the same folder and nothing is counted twice.
``latest`` compacts the log into one row per key (the row of the greatest batch
id), which is the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwise.sources import fs


def write_batch(df: DataFrame, out_dir: str, sink: str, batch_id: int) -> None:
    """Overwrite one micro-batch's folder of a log; replays rewrite the same folder."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{out_dir}/{sink}/batch_id={batch_id}"
    )


#: Keeps the state of streaming aggregations on the executors' disks, with changes saved to the checkpoint.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A batch saves what it changed in the state, not the files of the store, and old versions are deleted soon.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
}


def start(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query whose progress and state are checkpointed.

    With ``every``, say "1 minute", it goes on for as long as the session lasts and takes
    what has arrived by then. Without, it takes all that is there now and ends. Started
    again on its checkpoint, it goes on after the last committed micro-batch.
    """
    for name, value in STATE_SETTINGS.items():
        stream.sparkSession.conf.set(name, value)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_append(stream: DataFrame, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that appends its rows to Parquet files, each once, with triggers as in ``start``."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def finish(queries: list[StreamingQuery], every: str | None) -> list[StreamingQuery]:
    """Wait for queries that end by themselves; ones that go on are left running for the caller to stop."""
    if not every:
        for query in queries:
            query.awaitTermination()
    return queries


def read_log(spark: SparkSession, out_dir: str, sink: str, schema) -> DataFrame:
    """All batches of a log (empty when nothing was written yet)."""
    path = f"{out_dir}/{sink}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(path)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row written by the greatest batch id (keys may be NULL)."""
    row = F.struct(*[F.col(c) for c in log.columns if c not in keys])
    return log.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("r")).select(*keys, "r.*").drop("batch_id")
