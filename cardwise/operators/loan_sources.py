"""Fetching loan feed addresses on the executors and replacing each source's applications."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.loan_feed import FEED_COLUMNS, flatten_feed, with_outcome
from cardwise.sources.http_feed import fetch

SOURCES_SCHEMA = "url string, fetched_at timestamp, fetch_id bigint"


def fetch_addresses(fetches: DataFrame, timeout: float = 30.0) -> DataFrame:
    """Get the address of every row of (fetch_id, url, fetched_at, address): adds status_code and body.

    Tasks fetch their rows one after another. An address that cannot be reached gives
    status 0 and no body, and does not stop the others. Every run of a plan over the
    result fetches again, so write it down before using it twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, address in enumerate(batch.column("address").to_pylist()):
                status, body = fetch(address, timeout) if address else (0, None)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(n, 1).columns, pa.array([status], pa.int64()), pa.array([body], pa.string())],
                    [*batch.schema.names, "status_code", "body"],
                )

    n = int(fetches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = fetches.select("fetch_id", "url", "fetched_at", "address").repartition(n, "fetch_id", "address")
    return rows.mapInArrow(
        run, "fetch_id bigint, url string, fetched_at timestamp, address string, status_code bigint, body string"
    )


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Fetches that replace nothing: unreachable or refused (http_error), or not an array of objects (malformed)."""
    return with_outcome(responses).where("outcome != 'loaded'").select(
        "fetch_id", "url", "fetched_at", "address", "status_code", F.col("outcome").alias("reason"), "body"
    )


def newest_good_fetches(responses: DataFrame, known: DataFrame) -> DataFrame:
    """Per url its latest good fetch, by fetched_at and then fetch_id, among ``responses`` and those ``known``: adds ``is_new``."""
    good = with_outcome(responses).where("outcome = 'loaded'").select("url", "fetched_at", "fetch_id", F.lit(True).alias("is_new"))
    return (
        good.unionByName(known.withColumn("is_new", F.lit(False))).groupBy("url")
        # Of one fetch that is known and done again, the known one stays.
        .agg(F.max(F.struct("fetched_at", "fetch_id", (~F.col("is_new")).alias("known"))).alias("last"))
        .select("url", "last.fetched_at", "last.fetch_id", (~F.col("last.known")).alias("is_new"))
    )


def replace_sources(applications: DataFrame, responses: DataFrame, newest: DataFrame) -> DataFrame:
    """The loan table after all rows of each source with a newer good fetch gave way to that fetch's objects.

    Columns are url, fetch_id and the object's fields; repeated objects stay, and an
    empty array leaves its source without rows.
    """
    changed = newest.where("is_new").select("url", "fetched_at", "fetch_id")
    chosen = responses.join(changed, ["url", "fetched_at", "fetch_id"], "left_semi").dropDuplicates(["url", "fetched_at", "fetch_id"])
    return applications.join(changed, "url", "left_anti").unionByName(
        flatten_feed(chosen, pass_through=False, carried=("url",)).select("url", *FEED_COLUMNS)
    )
