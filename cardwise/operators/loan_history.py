"""Every version of each loan application with the time in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.operators.loan_feed import application_versions
from cardwise.operators.loans import LOAN_COLUMNS
from cardwise.session import shared_dir

_FIELDS = LOAN_COLUMNS[1:]


def _distinct_rows(loans: DataFrame) -> DataFrame:
    row = F.struct(*_FIELDS)
    return loans.groupBy("Application_ID").agg(F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("rows"))


def contradictory_ids(loans: DataFrame) -> DataFrame:
    """Application ids with several different rows in the loan table: there is no telling which came last."""
    return _distinct_rows(loans).where(~F.col("lo").eqNullSafe(F.col("hi"))).select("Application_ID", "rows")


def application_history(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """The versions of every application id, numbered from 1, with valid_from and valid_to.

    The loan table's row comes first, without a time, unless the id has several different
    ones; then its objects in the feed by fetch time, fetch and position. A version equal
    to the one before it is dropped. Versions are sorted into ranges, so an id with very
    many is spread over tasks; what a range needs from its neighbours is kept for the ids
    at its two ends only.
    """
    spark = feed.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = _distinct_rows(loans).where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        F.col("Application_ID").alias("id"), F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("int").alias("position"), F.col("lo").alias("r"),
    )
    later = application_versions(feed).select(F.col("Application_ID").alias("id"), F.col("o.fetched_at").alias("at"), "o.fetch_id", "o.position", "r")
    order = ["at", "fetch_id", "position"]
    ranged = first.where("id is not null").unionByName(later).repartitionByRange(n, "id", *order).withColumn(
        "piece", F.spark_partition_id()
    ).checkpoint()
    in_piece = Window.partitionBy("piece", "id").orderBy(*order)
    pieces = Window.partitionBy("id").orderBy("piece")

    def at_ends(rows: DataFrame, **values: Column) -> DataFrame:
        """Values per range of the ids that go on into another one: two for each range at most."""
        ends = rows.groupBy("piece").agg(F.min("id").alias("low"), F.max("id").alias("high")).select(
            "piece", F.explode(F.array_distinct(F.array("low", "high"))).alias("id")
        )
        return rows.join(F.broadcast(ends), ["piece", "id"]).groupBy("piece", "id").agg(*[v.alias(k) for k, v in values.items()])

    place = F.struct(*order)
    carried = at_ends(ranged, last=F.max_by(F.struct("r"), place)).select("piece", "id", F.lag("last").over(pieces).alias("carried"))
    before = F.coalesce(F.lag(F.struct("r")).over(in_piece), F.col("carried"))
    changes = ranged.join(F.broadcast(carried), ["piece", "id"], "left").withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("r").eqNullSafe(F.col("before.r"))
    ).select("piece", "id", *order, "r").checkpoint()
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    around = at_ends(changes, size=F.count(F.lit(1)), start=F.min("at")).select(
        "piece", "id", F.sum("size").over(earlier).alias("offset"), F.lead("start").over(pieces).alias("next_start")
    )
    return changes.join(F.broadcast(around), ["piece", "id"], "left").select(
        F.col("id").alias("application_id"),
        (F.row_number().over(in_piece) + F.coalesce("offset", F.lit(0))).cast("long").alias("version_no"),
        F.col("at").alias("valid_from"), F.coalesce(F.lead("at").over(in_piece), "next_start").alias("valid_to"),
        *[F.col(f"r.{c}").alias(c.lower()) for c in _FIELDS],
    )
