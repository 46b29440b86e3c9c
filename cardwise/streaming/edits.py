"""Continuous application of customer edits.

Edits are normalized as they arrive (a stream-static join with the loaded
customers). Rejected edits go to an append-only Parquet sink with their
reason; accepted ones feed a streaming aggregation by customer that keeps, per
field, the value of the greatest edit_seq and the greatest edited_at, so the
result does not depend on arrival order, lateness or repeats. The customer
snapshot is the loaded customers with the latest aggregates applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwise.operators.edits import apply_edits, latest_accepted, normalize_edits
from cardwise.streaming.changelog import finish, latest, read_log, start, start_append, write_batch


def normalize_stream(edit_stream: DataFrame, customers: DataFrame) -> DataFrame:
    """Streaming form of normalize_edits (copies of an edit_seq are identical, so no dedup state)."""
    known = customers.select(F.col("ssn").cast("long").alias("_known_ssn"))
    return normalize_edits(edit_stream, known.withColumnRenamed("_known_ssn", "ssn"), dedupe=False)


def run_edit_stream(
    edit_stream: DataFrame, customers: DataFrame, out_dir: str, checkpoint: str, every: str | None = None
) -> list[StreamingQuery]:
    """Apply a stream of edits, and keep the rejected ones, each once, in ``rejected``; see ``changelog.start`` for ``every``."""
    normalized = normalize_stream(edit_stream, customers)

    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, out_dir, "latest", batch_id)

    # Copies of an edit are equal, so a state of its number tells whether it came before.
    rejected = normalized.where(~F.col("accepted")).dropDuplicates(["edit_seq"])
    return finish([
        start_append(rejected, f"{out_dir}/rejected", f"{checkpoint}/rejected", every),
        start(latest_accepted(normalized), handle, f"{checkpoint}/latest", every=every),
    ], every)


def edited_customers(spark: SparkSession, customers: DataFrame, out_dir: str, schema) -> DataFrame:
    """The loaded customers with every accepted edit seen so far applied."""
    log = read_log(spark, out_dir, "latest", schema)
    current = latest(log, ["ssn"])
    return apply_edits(customers, None, latest=current)


def latest_schema(spark: SparkSession, customers: DataFrame, edits_schema) -> object:
    empty = spark.createDataFrame([], edits_schema)
    return latest_accepted(normalize_edits(empty, customers)).schema.add("batch_id", "long")

