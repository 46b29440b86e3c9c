"""Exact length histogram of a tokenized corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.running import running_total


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What any context limit would keep, from the lengths ``n_tokens`` of all documents.

    One row for each length that occurs, to be read as a context limit: documents of
    that length; documents and tokens of that length or more (suffix sums); the
    tokens left if longer documents are truncated to the limit; and the share of
    documents that fit whole, so the first row at 0.5 or more holds the median. For
    a limit between two rows, ``truncated_tokens`` is that of the next longer row
    less (its length - limit) * its ``documents_from``. NULL lengths count as 0; an
    empty table gives no rows.
    """
    counted = lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("documents")
    )
    counted = running_total(counted, ["n_tokens"], "documents", "shorter_documents")
    counted = counted.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    counted = running_total(counted, ["n_tokens"], "tokens", "shorter_tokens")
    whole = counted.agg(F.sum("documents").alias("_documents"), F.sum("tokens").alias("_tokens"))
    longer = F.col("_documents") - F.col("shorter_documents")
    return counted.join(F.broadcast(whole)).select(
        "n_tokens", "documents", longer.alias("documents_from"),
        (F.col("_tokens") - F.col("shorter_tokens")).alias("tokens_from"),
        (F.col("shorter_tokens") + longer * F.col("n_tokens")).alias("truncated_tokens"),
        ((F.col("shorter_documents") + F.col("documents")) / F.col("_documents")).alias("share_whole"),
    )
