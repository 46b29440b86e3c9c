"""JSON file ingest for the raw record files.

Multi-line JSON (one array or object per file) cannot be split, so large inputs
should come as many files or as JSON Lines (``multiline=False``), which Spark
splits across tasks. A schema is always given, so no pass over the data is
spent on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwise.sources.raw import RAW_SCHEMAS, conform_to_schema


def json_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read JSON records; with ``schema`` the columns are read and cast by it."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_raw_json(spark: SparkSession, path: str | list[str], name: str, multiline: bool = True) -> DataFrame:
    """A raw table of the card workload from JSON files, in its canonical schema."""
    schema = RAW_SCHEMAS[name]
    return conform_to_schema(json_scan(spark, path, schema, multiline), schema)
