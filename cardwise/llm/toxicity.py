"""Toxicity by a chain of linear classifiers, one for each category."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.session import shared_dir

#: Labelled documents that the classifiers learn from, at most; further ones would hardly change them.
SAMPLE = 20_000
FOLDS = 3
#: Words that a category's classifier looks for, at most: those most telling in the sample ...
FEATURES = 300
#: ... that are in this many documents of it ...
MIN_DOCUMENTS = 5
#: ... and pass a chi-squared test of one degree of freedom at one in a million.
MIN_CHI_SQUARED = 23.9
#: Weight of the squared weights in the loss.
RIDGE = 0.1

_words = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class Link:
    """One category's classifier: weights of words and of the earlier categories' probabilities."""

    category: str
    intercept: float
    words: dict[str, float]
    earlier: tuple[float, ...]

    def probability(self, words: set[str], before: list[float]) -> float:
        score = self.intercept + sum(map(self.words.__getitem__, words & self.words.keys()))
        score += sum(w * p for w, p in zip(self.earlier, before, strict=True))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))


def distinct_words(text: str | None) -> set[str]:
    return set(_words((text or "").lower()))


def _labelled(documents: DataFrame, labels: DataFrame, categories: list[str], sample: int) -> DataFrame:
    """Distinct words and labels of a bounded, repeatable sample of the labelled documents, with folds."""
    ticket = F.xxhash64("doc_id")
    chosen = (
        labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
        .orderBy(ticket, "doc_id").limit(sample)
    )
    words = F.udf(lambda t: sorted(distinct_words(t)), "array<string>", useArrow=True)
    return (
        documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", *categories).agg(F.min("text").alias("text"))  # so that repeated ids keep the bound
        .select(words("text").alias("words"), *[F.col(c).cast("double").alias(c) for c in categories],
                F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"))
    )


def _telling_words(rows: DataFrame, categories: list[str]) -> dict[str, list[str]]:
    """For each category the words that are most unevenly spread over it and the rest."""
    total = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    words = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]
    ).where(F.col("n") >= MIN_DOCUMENTS).checkpoint()
    chosen = {}
    for c in categories:
        n, inside = float(total.n), float(total[c] or 0)
        spread = F.col("n") * (n - F.col("n")) * inside * (n - inside)
        excess = F.col(c) * n - F.col("n") * inside
        chi_squared = F.when(spread > 0, excess * excess * n / spread).otherwise(0)
        best = words.select("word", chi_squared.alias("chi")).where(F.col("chi") >= MIN_CHI_SQUARED)
        chosen[c] = [r.word for r in best.orderBy(F.desc("chi"), "word").limit(FEATURES).collect()]
    return chosen


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept last and free."""
    x = np.column_stack([features, np.ones(len(labels))])
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - labels) + ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> list[Link]:
    """Learn the categories one after another from 0/1 columns of ``labels``.

    Each classifier sees which telling words a text has and the probabilities of
    the earlier categories. In training those are out-of-fold: they come from
    classifiers that did not see the document, or its exact copies. At most
    ``sample`` labelled documents are used, chosen by a hash of the id, and only
    their telling words reach the driver. Rows with a NULL label or text teach
    nothing; without any others, no document will be found in a category.
    """
    shared_dir(documents.sparkSession)
    rows = _labelled(documents, labels, categories, sample).checkpoint()
    telling = _telling_words(rows, categories)
    place = {w: i for i, w in enumerate(sorted(set().union(*telling.values())))}
    known = F.array_intersect("words", F.lit(list(place)).cast("array<string>"))
    learned = rows.select("fold", *categories, known.alias("words")).toPandas()
    if learned.empty:
        return [Link(c, -500.0, {}, (0.0,) * i) for i, c in enumerate(categories)]
    has = np.zeros((len(learned), len(place)), dtype=np.float32)
    for row, words in enumerate(learned.words):
        has[row, [place[w] for w in words]] = 1
    folds = learned.fold.to_numpy()
    before = np.zeros((len(learned), 0))
    chain = []
    for category in categories:
        words = telling[category]
        x = np.column_stack([has[:, [place[w] for w in words]], before])
        y = learned[category].to_numpy()
        weights = logistic(x, y)
        chain.append(Link(
            category, float(weights[-1]), dict(zip(words, weights.tolist(), strict=False)),
            tuple(weights[len(words):-1].tolist()),
        ))
        unseen = np.zeros(len(y))
        for fold in range(FOLDS):
            here = folds == fold
            if here.any() and not here.all():
                apart = logistic(x[~here], y[~here])
                unseen[here] = _sigmoid(x[here] @ apart[:-1] + apart[-1])
        before = np.column_stack([before, unseen])
    return chain


def score(documents: DataFrame, chain: list[Link]) -> DataFrame:
    """Add p_<category> for each link, over the whole ``text``; all other columns stay.

    A NULL text counts as empty. Repeated rows each get their scores; columns of
    these names are replaced. The chain is small: a bounded number of words.
    """
    names = [f"p_{link.category}" for link in chain]

    @F.arrow_udf("struct<" + ", ".join(f"{n}: double" for n in names) + ">")
    def scores(texts: pa.Array) -> pa.Array:
        columns: list[list[float]] = [[] for _ in chain]
        for text in texts:
            words, before = distinct_words(text.as_py()), []
            for link, column in zip(chain, columns, strict=True):
                before.append(link.probability(words, before))
                column.append(before[-1])
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], names)

    scored = documents.withColumn("_scores", scores("text"))
    return scored.withColumns({n: F.col("_scores")[n] for n in names}).drop("_scores")
