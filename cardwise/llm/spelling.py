"""Spelling variants: words one typing error apart, grouped under the most common one.

All rotations of a word and its end mark are sorted. Words that differ in one place then
share all of a rotation but its last letter, which is that place; a word that lacks the
letter is that shared part itself. So each range of equal beginnings holds near words
only, at most one for each letter and one without it, and a scan tells each its best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.session import shared_dir

#: Ends each word in its rotations; no word may hold it.
END = "\x00"
#: Runs of Latin letters, as the sources write them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters of the whole texts with A-Z in lower case: (doc_id, word). NULL texts have none."""
    found = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("word")).withColumn(
        "word", F.translate("word", _CAPITALS, _CAPITALS.lower())
    )


def without_letter(word: Column, at: Column) -> Column:
    """The word without its letter number ``at``, from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """Add to (word, n) how many words are one inserted, deleted or replaced letter away, and the best of them.

    The best, ``near`` with ``near_n``, has the largest n, then comes first in code-point order.
    """
    word, at = F.col("word"), F.col("at")
    me = F.struct((-F.col("n")).alias("less"), "word")
    head, tail = F.substring(word, F.lit(1), at), F.substring(word, at + 1, F.length(word))
    turned = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(word)))).select("word", "n", "at", F.explode(F.array(
        F.struct(F.concat(tail, F.lit(END), head).alias("key"), F.lit(True).alias("whole")),
        F.struct(F.concat(F.substring(word, at + 2, F.length(word)), F.lit(END), head).alias("key"), F.lit(False).alias("whole")),
    )).alias("r")).select(
        "word", "n", "r.*",
        # Of equal letters in a row any may be the one too many: the first counts.
        ((at == 0) | (F.substring(word, at, F.lit(1)) != F.substring(word, at + 1, F.lit(1)))).alias("first"),
        (at < F.length(word)).alias("inside"),
    ).where("whole or inside").drop("inside")
    others = Window.partitionBy("key").orderBy("whole", F.desc("n"), "word")
    group = others.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut, shorter = ~F.col("whole"), F.max(F.when(F.col("whole"), me)).over(group)
    scanned = turned.select(
        "word", "n", "whole", "first", F.row_number().over(others).alias("turn"), shorter.alias("shorter"),
        F.count_if(cut).over(group).alias("n_cut"), F.count_if(cut & F.col("first")).over(group).alias("n_first"),
        F.nth_value(F.when(cut, me), 1).over(group).alias("best"), F.nth_value(F.when(cut, me), 2).over(group).alias("second"),
        F.min(F.when(cut & F.col("first"), me)).over(group).alias("longer"),
    )
    with_shorter = F.col("first") & F.col("shorter").isNotNull()
    replaced = F.when(F.col("turn") == 1, F.col("second")).otherwise(F.col("best"))
    return scanned.select(
        "word", "n",
        F.when(F.col("whole"), F.col("n_first")).otherwise(F.col("n_cut") - 1 + with_shorter.cast("int")).alias("near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(replaced, F.when(with_shorter, F.col("shorter")))).alias("best"),
    ).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def group_variants(runs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the distinct words of ``runs`` (a row for each occurrence, in ``word``) under their common spelling.

    Words shorter than ``least_length`` letters or rarer than ``least_count`` are left
    out. Returns word, n (occurrences), n_near (words one error away), form (the best of
    those, if it is at least ``ratio`` times as common), form_n, and root, the end of the
    chain of forms. NULL and empty words don't count; other columns are ignored; an
    empty table gives an empty result.
    """
    shared_dir(runs.sparkSession)
    words = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    near = near_words(words.where(F.col("n") >= least_count).checkpoint())
    better = F.col("near_n") >= ratio * F.col("n")
    named = near.select(
        "word", "n", "n_near", F.when(better, F.col("near")).alias("form"), F.when(better, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps; counts grow along a chain, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = jumped.drop("next")
        if jumped.where("next is not null").isEmpty():
            break
    return named.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
