"""Continuous ingestion of loan feed responses into the loan table.

Responses are classified as they arrive; those not loaded go to a quarantine
sink with the reason and never stop the stream. Objects of loaded responses
feed a streaming aggregation by application id that keeps the winner by
(fetched_at, fetch_id, position), so the result does not depend on arrival
order. The loan table is the original rows of ids the feed never sent plus the
current winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwise.operators.loan_feed import latest_versions, quarantined_responses
from cardwise.operators.loans import LOAN_COLUMNS
from cardwise.streaming.changelog import finish, latest, read_log, start, start_append, write_batch


def run_feed_stream(feed_stream: DataFrame, out_dir: str, checkpoint: str, every: str | None = None) -> list[StreamingQuery]:
    """Merge a stream of responses into the winners per application; see ``changelog.start`` for ``every``."""
    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, out_dir, "winners", batch_id)

    return finish([
        start_append(quarantined_responses(feed_stream), f"{out_dir}/quarantine", f"{checkpoint}/quarantine", every),
        start(latest_versions(feed_stream), handle, f"{checkpoint}/winners", every=every),
    ], every)


def merged_loans(spark: SparkSession, loans: DataFrame, out_dir: str, schema) -> DataFrame:
    winners = latest(read_log(spark, out_dir, "winners", schema), ["Application_ID"])
    kept = loans.join(winners.select("Application_ID"), "Application_ID", "left_anti")
    return kept.select(*LOAN_COLUMNS).unionByName(winners.select(*LOAN_COLUMNS))

