"""Approximate, bounded-memory summaries of the transaction table.

Each runs as an ordinary aggregation whose per-group state is a sketch of fixed
size (quantile summaries, HyperLogLog++ registers, frequent-item counters), so
memory does not grow with the number of rows in a group, and partial sketches
merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/accuracy for percentile_approx; 1/2000 is well inside a 1% bound.
QUANTILE_ACCURACY = 2000
# log2 of the HyperLogLog buckets: 2^14 gives about 0.8% relative standard error on
# large counts, so a 5% bound holds at six sigma; small counts stay in the sketch's
# exact list and set modes instead of colliding in registers.
DISTINCT_LG_K = 14


def approx_value_quantiles_by_type(t: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of value per type."""
    valued = t.where(F.col("transaction_type").isNotNull() & F.col("transaction_value").isNotNull())
    q = F.percentile_approx("transaction_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return valued.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), q.alias("q")
    ).select(
        "transaction_type", "transaction_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_cards_per_branch(t: DataFrame) -> DataFrame:
    """Exact transaction count and HyperLogLog (DataSketches) estimate of distinct cards per branch."""
    return t.where(F.col("branch_code").isNotNull()).groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cust_cc_no", DISTINCT_LG_K)).cast("double").alias("card_count_estimate"),
    )


def approx_frequent_cards(t: DataFrame, min_share: float = 0.01, support: float = 0.009) -> DataFrame:
    """Cards holding at least ``min_share`` of all transactions with a card.

    A frequent-items pass (bounded counters, at most about 1/support candidates)
    finds every card above ``support``; the candidates, a set of proven bounded
    size, are then broadcast and counted exactly in a second pass.
    """
    carded = t.where(F.col("cust_cc_no").isNotNull()).select("cust_cc_no")
    candidates = carded.stat.freqItems(["cust_cc_no"], support).select(
        F.explode("cust_cc_no_freqItems").alias("cust_cc_no")
    )
    total = carded.agg(F.count(F.lit(1))).scalar()
    counts = carded.join(F.broadcast(candidates), "cust_cc_no").groupBy("cust_cc_no").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return (
        counts.select("cust_cc_no", (F.col("hits") * 100.0 / total).alias("share_pct_estimate"))
        .where(F.col("share_pct_estimate") >= (min_share + support) * 50.0)
    )
