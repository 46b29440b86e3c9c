"""Approximate nearest neighbours by shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.running import running_total
from cardwise.session import shared_dir

#: Curves, projected dimensions of each, and bits for a dimension.
CURVES, DIMENSIONS, BITS = 24, 10, 6
#: A query meets at least one vector in so many before it and after it on every curve.
SHARE = 100
#: Least and most vectors in a stretch of a curve; the most still fit a task.
STRETCH, LONGEST = 1024, 1 << 16


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below 2 ** bits."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            mirrored = axes[axis] & bit > 0
            swap = np.where(mirrored, 0, (axes[0] ^ axes[axis]) & lower)
            axes[0] ^= np.where(mirrored, lower, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & 1 << level > 0, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int, seed: int) -> np.ndarray:
    """Keys along one curve: turned and projected at random, and shifted against the grid."""
    random = np.random.default_rng([seed, curve])
    wanted = min(DIMENSIONS, vectors.shape[1])
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], wanted)))[0]
    # Within five spreads of a coordinate of a vector of length 1; further ones lie on the edge.
    spread = 2.5 / np.sqrt(vectors.shape[1])
    cells = ((vectors @ axes) / spread + 1) * 0.375 + random.random(wanted) * 0.25
    return hilbert_keys(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def stretches(count: int) -> tuple[int, int]:
    """For so many vectors, the length of a stretch, and how many stretches to either side a query meets.

    Both follow the count: without clusters, the true neighbours of a vector lie
    ever further from it along a curve, nearly in proportion to the table.
    """
    wanted = max(STRETCH, -(-count // SHARE))
    beside = -(-wanted // LONGEST)
    return -(-wanted // beside), beside


def closest(data: np.ndarray, names: np.ndarray, asked: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names and distances of the ``most`` nearest rows of ``data`` for each asked vector, ties to the smaller name.

    A matrix product finds the few that can be among them; only their distances are worked out exactly.
    """
    squares = (data**2).sum(axis=1)
    step = max(1, (1 << 22) // len(data))
    for start in range(0, len(asked), step):
        some = asked[start : start + step]
        for vector, rough in zip(some, squares - 2 * some @ data.T, strict=True):
            last = min(most, len(data)) - 1
            rounding = 1e-11 * (squares.max() + vector @ vector)
            near = np.flatnonzero(~(rough > np.partition(rough, last)[last] + rounding))
            scores = np.sqrt(((data[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((names[near], scores))[:most]
            yield names[near][best], scores[best]


def nearest(vectors: DataFrame, is_query: str, k: int = 10, seed: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition. Nearness
    is the Euclidean distance of the original vectors in double precision, ties to
    the smaller vec_id. Several curves each bring the vectors into an order that
    keeps near ones together, and are cut into stretches of equal size. A query is
    compared with all vectors of its stretch and of those beside it on every curve;
    the best are merged. The share of the table that a query meets does not shrink
    as the table grows (see ``stretches``), so neither does recall. Equal vectors take one place on the curves, however many
    they are, and are told apart at the end. The curves see all vectors scaled by one
    factor, which brings the median length to 1, so that they keep their distances.

    Vectors that are NULL, zero, of another length than most, or that hold a NULL
    or a non-finite number take no part. With fewer than ``k`` others, all are given.
    """
    shared_dir(vectors.sparkSession)
    sound = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"),
        F.expr(is_query).alias("asks"),
    )
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual.n if usual else 0))
    points = rows.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.max("asks").alias("asks")).checkpoint()
    named = rows.join(points.select("embedding", "point"), "embedding").select("vec_id", "point", "asks").checkpoint()
    turn = Window.partitionBy("point").orderBy("vec_id")
    copies = named.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= k + 1).select("point", "vec_id")

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    table = points.agg(F.count(F.lit(1)).alias("count"), F.percentile_approx(norm, 0.5).alias("norm")).first()
    length, beside = stretches(table["count"])
    usual_norm = table.norm

    @F.arrow_udf("array<bigint>")
    def keys(embeddings: pa.Array) -> pa.Array:
        data = np.array(embeddings.flatten(), dtype=np.float64).reshape(len(embeddings), -1)
        return pa.array(np.column_stack([curve_keys(data / usual_norm, c, seed) for c in range(CURVES)]).tolist())

    placed = running_total(
        points.select("point", "asks", F.posexplode(keys("embedding")).alias("curve", "key")).withColumn("one", F.lit(1)),
        ["curve", "key", "point"], "one", "place",
    ).select("point", "asks", F.floor(F.col("place") / length).alias("stretch"))
    vectors_of = points.select("point", "embedding")
    there = placed.select("point", "stretch").distinct().join(vectors_of, "point")
    asked = placed.where("asks").select(
        "point", F.explode(F.sequence(F.col("stretch") - beside, F.col("stretch") + beside)).alias("stretch")
    ).distinct().join(vectors_of, "point").select(
        F.col("stretch").alias("near"), F.col("point").alias("query"), F.col("embedding").alias("asked")
    )

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            best = closest(np.stack(others["embedding"]), others["point"].to_numpy(), np.stack(queries["asked"]), k + 1)
            for query, (points_there, scores) in zip(queries["query"], best, strict=True):
                found.append(pd.DataFrame({"query": query, "point": points_there, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "point": [], "score": []})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = asked.groupBy("near").cogroup(there.groupBy("stretch")).applyInPandas(
        compare, f"query {kind}, point {kind}, score double"
    ).groupBy("query", "point").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query").orderBy("score", "point")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    nearest_first = Window.partitionBy("query").orderBy("score", "vec_id")
    ranked = found.join(copies, "point").withColumn("rank", F.row_number().over(nearest_first)).where(
        F.col("rank") <= k + 1
    )
    # A query may be among its own results: it goes, and those after it move up.
    answers = named.where("asks").select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")).join(
        ranked.select("query", "vec_id", "score"), "query"
    ).where(F.col("vec_id") != F.col("query_id"))
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
