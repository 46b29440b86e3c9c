"""The loan table kept by source: fetched addresses replace the rows of the sources that answered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardwise.operators.loan_feed import FEED_COLUMNS, FEED_INTEGER_FIELDS
from cardwise.operators.loan_sources import (
    SOURCES_SCHEMA, failed_fetches, fetch_addresses, newest_good_fetches, replace_sources,
)
from cardwise.plans.catalog import current_version, publish_tables
from cardwise.session import use_utc

_INTEGERS = {"fetch_id", *(f.lower() for f in FEED_INTEGER_FIELDS)}
APPLICATIONS_SCHEMA = "url string, " + ", ".join(f"{c} {'bigint' if c in _INTEGERS else 'string'}" for c in FEED_COLUMNS)


def fetch_loan_sources(fetches: DataFrame, root: str) -> DataFrame:
    """Fetch every address of (fetch_id, url, fetched_at, address) and bring the loan table at ``root`` up to date.

    Each good answer replaces its url's applications, unless the table has a later one
    already, so neither the order of fetches nor a second run matters. Other answers
    leave the table alone and are kept in ``failed``, with the reason. Answers, table,
    failures and the fetch that each source stands at are one version, which readers see
    as a whole. Returns the loan table.
    """
    spark = fetches.sparkSession
    use_utc(spark)
    before = current_version(spark, root)
    name = uuid.uuid4().hex

    def kept(table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{before}/{table}") if before else spark.createDataFrame([], schema)

    answers = f"{root}/versions/{name}/answers"
    fetch_addresses(fetches).write.parquet(answers)
    responses = spark.read.parquet(answers)
    newest = newest_good_fetches(responses, kept("sources", SOURCES_SCHEMA))
    target = publish_tables(spark, root, name, lambda: {
        "applications": replace_sources(kept("applications", APPLICATIONS_SCHEMA), responses, newest),
        "sources": newest.drop("is_new"),
        "failed": failed_fetches(responses),
    })
    return spark.read.schema(APPLICATIONS_SCHEMA).parquet(f"{target}/applications")
