"""HTTP JSON feed source: fetch URLs on the executors, one partition per URL.

Registered as the Python data source ``http_json``. Each row is one response in
the shape of the captured loan feed (fetch_id, url, status_code, fetched_at,
body), so the feed operators classify and flatten live and captured responses
alike. Requests have a timeout; a transport failure becomes a row with status
code 0 and a NULL body instead of failing the job, and a status other than 200
is kept as it is, for the quarantine.
"""

from __future__ import annotations

import datetime
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "fetch_id bigint, url string, status_code bigint, fetched_at timestamp, body string"


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """GET one URL; returns (status code, body text). file:// URLs count as 200 when readable."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8")
            code = resp.getcode()
            return (200 if code is None else int(code)), body
    except urllib.error.HTTPError as err:
        text = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        return int(err.code), text
    except (urllib.error.URLError, OSError, ValueError):
        return 0, None


class _UrlPartition(InputPartition):
    def __init__(self, fetch_id: int, url: str):
        super().__init__(fetch_id)
        self.fetch_id = fetch_id
        self.url = url


class _HttpJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.first_id = int(options.get("first_fetch_id", "1"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [_UrlPartition(self.first_id + i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        status, body = fetch(partition.url, self.timeout)
        fetched_at = datetime.datetime.now(datetime.timezone.utc)
        yield (partition.fetch_id, partition.url, status, fetched_at, body)


class HttpJsonSource(DataSource):
    """``spark.read.format("http_json").option("urls", json.dumps([...])).load()``."""

    @classmethod
    def name(cls):
        return "http_json"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return _HttpJsonReader(self.options)


def http_json_scan(spark: SparkSession, urls: list[str], timeout: float = 30.0, first_fetch_id: int = 1) -> DataFrame:
    """Fetch every URL (one task each) and return one response row per URL."""
    spark.dataSource.register(HttpJsonSource)
    return (
        spark.read.format("http_json")
        .option("urls", json.dumps(list(urls)))
        .option("timeout", str(timeout))
        .option("first_fetch_id", str(first_fetch_id))
        .load()
    )
