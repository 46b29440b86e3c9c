"""Running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.session import shared_dir


def running_total(rows: DataFrame, order: list[str], value: str, before: str = "before") -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows earlier in ``order``.

    The table is cut into ranges of the order, so one key that holds most rows
    still spreads over many tasks; the checkpoint fixes which range a row is in.
    Each row is summed within its range and shifted by the total of the earlier
    ranges, a table of one row per partition. NULL values count as 0; rows that
    are equal in ``order`` are summed in some order. ``order`` should be few and
    small columns, and the table slim: its rows are shuffled twice.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier_rows = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)).alias("_shift")
    )
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
        .join(F.broadcast(shifts), "_range")
        .withColumn(before, F.col("_within") + F.col("_shift"))
        .drop("_range", "_within", "_shift")
    )
