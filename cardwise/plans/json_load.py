"""Loading the card warehouse from JSON files, as the source systems deliver it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.plans.catalog import load_records, read_tables, rules_digest
from cardwise.session import use_utc
from cardwise.sources import fs
from cardwise.sources.raw import RAW_SCHEMAS


class UnreadableFiles(ValueError):
    """JSON files that are cut off, or hold values that the table's types cannot."""


def _land(spark: SparkSession, name: str, path: str | list[str], target: str) -> DataFrame:
    """Write the records of JSON files as a table, once, and check that every object could be read whole."""
    broken = "_unreadable"
    schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField(broken, T.StringType())])
    if not fs.exists(spark, f"{target}/_SUCCESS"):
        reader = spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", broken)
        reader.json(path).withColumn("_file", F.input_file_name()).write.mode("overwrite").parquet(target)
    landed = spark.read.parquet(target)
    bad = landed.where(F.col(broken).isNotNull()).groupBy("_file").count().orderBy("_file").limit(5).collect()
    if bad:
        raise UnreadableFiles(f"{name}: " + ", ".join(f"{r['count']} records of {r['_file']}" for r in bad))
    return landed.select(*RAW_SCHEMAS[name].names)


def load_card_json_files(spark: SparkSession, paths: dict[str, str | list[str]], root: str) -> DataFrame:
    """Load customers, branches and transactions from JSON files into the warehouse at ``root``.

    ``paths`` gives the files or folders of customer_records, branch_records and
    credit_records. Each file holds one array of objects, which may span many lines; a
    field that objects lack is NULL, and text, 64-bit numbers and doubles arrive
    unchanged. One task reads a whole file, so large deliveries should come as many.

    All three sets are read and checked before any table is replaced: with a broken file
    the load stops with ``UnreadableFiles`` and readers keep the warehouse as it was.
    Loading the same files again changes nothing. Returns the load's summary per table.
    """
    use_utc(spark)
    listed = [p for _, path in sorted(paths.items()) for p in ([path] if isinstance(path, str) else sorted(path))]
    version = f"{fs.fingerprint(spark, *listed)}-{rules_digest()}"
    landed = f"{root}/versions/{version}/_records"
    target = load_records(
        spark, lambda: {name: _land(spark, name, path, f"{landed}/{name}") for name, path in paths.items()}, root, version
    )
    return read_tables(spark, target).summary
