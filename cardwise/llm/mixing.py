"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.running import running_total
from cardwise.session import shared_dir

#: A word is a run of characters other than the space and the five ASCII controls from tab on.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, by code point with NULL last, the weights in turn, over and over."""
    placed = running_total(
        sources.withColumn("_unnamed", F.col("source").isNull()).withColumn("_one", F.lit(1)),
        ["_unnamed", "source"], "_one", "_place",
    )
    turn = F.col("_place") % len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int"))
    return placed.withColumn("weight", weight).drop("_unnamed", "_one", "_place")


def capped_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): its share of ``budget`` words.

    Shares follow the weights. A source whose share is over ``max_epochs`` times
    its size is clamped there and the excess goes to the open sources by weight,
    until no share is above its cap. Every pass is one aggregation over the
    sources and clamps at least one more of them. A source with a NULL, zero or
    negative weight gets 0; when all are clamped the budget stays unfilled.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("decimal(20,6)")
    cap = F.col("source_size") * max_epochs
    clamped, level = 0, 0.0
    while True:
        full = (weight > 0) & (cap <= weight.cast("double") * level)
        now = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0)).alias("weight"),
        ).first()
        if level and (now.clamped == clamped or not now.weight):
            break
        if not now.weight:
            break
        clamped, level = now.clamped, (budget - now.words) / float(now.weight)
        if level <= 0:
            break
    share = F.least(cap.cast("double"), weight.cast("double") * F.lit(float(level)))
    return sources.withColumn("target", F.when(full, cap.cast("double")).otherwise(share))


def mix(sizes: DataFrame, weights: DataFrame, budget: int | None = None, max_epochs: int = 3,
        seed: int = 17) -> DataFrame:
    """Say how often a mix with the wanted source weights takes each document.

    ``sizes`` has (doc_id, source, size), ``weights`` has (source, weight);
    ``budget`` is the size of the mix, by default that of all documents. Returns
    doc_id, source, size, source_size, target and copies. A source with a target
    of 2.3 times its size gives two copies of every document and a third of those
    that come first in a seeded order, up to the target; the document on the edge
    is taken if that brings the source nearer to it. Reruns give the same mix.

    Other columns of ``sizes`` are carried along, as a key for rows that share a doc_id.
    A NULL source is a source of its own. NULL sizes count as 0, empty documents
    are taken with their source. Repeated rows are separate documents. A source
    without a weight gets none. An empty table gives an empty result.
    """
    spark = sizes.sparkSession
    shared_dir(spark)
    carried = [c for c in sizes.columns if c not in ("doc_id", "source", "size")]
    rows = sizes.select(
        "doc_id", "source", *carried, F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_ticket"),
    ).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    asked = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(asked, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint()
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    placed = running_total(rows, ["source", "_ticket", "doc_id", "size", *carried], "size")
    first = placed.groupBy("source").agg(F.min("before").alias("_start"))
    targets = capped_targets(sources, budget, max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target"
    )
    # A written table, so that the join below deals both sides anew and a hot source can be split.
    targets = targets.join(first, F.col("_source").eqNullSafe(F.col("source"))).drop("source").checkpoint()
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    middle = F.col("before") - F.col("_start") + F.col("size") / 2
    extra = middle < F.col("target") - whole * F.col("source_size")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (whole + F.when(extra, 1).otherwise(0)).cast("long").alias("copies"), *carried,
    )
