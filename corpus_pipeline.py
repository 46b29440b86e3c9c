"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder) and returns a table that is written to the
shared checkpoint folder and read again as the next stage's documents. All but the
last return documents with the columns that they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.llm import jaccard, merge_replay, queries, repetition
from cardwise.llm.slices import small_batches
from cardwise.llm.written import Written
from cardwise.session import shared_dir


def whole(docs: DataFrame) -> DataFrame:
    """Each document's own columns as one struct, ``document``, beside those that the operators ask for.

    So whatever an operator adds or replaces, documents keep their columns, however they are called.
    """
    small_batches(docs.sparkSession)
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")


def with_rows(docs: DataFrame) -> DataFrame:
    """``whole`` with ``row``, a number of its own for each row, as documents may share a doc_id or have none.

    It is the row's place in the files that hold the documents, so it is the same whenever
    they are read. Documents that are not simply the rows of files are written to some first.
    """
    shared_dir(docs.sparkSession)
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = Written(docs).rows
    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["doc_id"], docs["text"], docs["source"],
        F.xxhash64(docs.metadataColumn("_metadata")["file_path"]).alias("file"),
        docs.metadataColumn("_metadata")["row_index"].alias("index"),
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("file").agg((F.max("index") + 1).alias("rows")).select(
        "file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    ).checkpoint()
    # Two numbers for each file, of which Spark's driver lists every one anyway.
    return placed.join(F.broadcast(starts), "file").withColumn("row", F.col("start") + F.col("index")).drop("file", "start", "index")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, learned from the labelled ones, does not find toxic.

    NULL and empty texts stay. Repeated rows are judged alike. An empty table stays empty.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return queries.toxicity_scores(whole(docs), labels).where(~F.col("toxic")).select("document.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length and repetition rules; NULL and empty texts are too short.

    Repeated rows are judged alike. An empty table stays empty.
    """
    return repetition.judge_repetition(whole(docs)).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, one without an id only if none has one.

    Rows with equal texts are near duplicates, whatever their ids; rows without words
    all stay. An empty table stays empty.
    """
    small_batches(spark)
    rows = with_rows(docs)
    groups = jaccard.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = Window.partitionBy("component_id").orderBy(F.col("doc_id").asc_nulls_last(), "row")
    others = named.withColumn("turn", F.row_number().over(first)).where(F.col("turn") > 1).select("row")
    return rows.join(others, "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them: once, repeatedly or not at all.

    A NULL source is one of its own, NULL and empty texts have no size and are taken with
    their source, repeated rows count each. An empty table stays empty.
    """
    rows = with_rows(docs)
    taken = queries.source_mix(rows.select("doc_id", "source", "text", "row"), "row").where(F.col("copies") > 0).select("row", "copies")
    repeated = rows.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix: doc_id, ids, n_tokens; NULL and empty texts have none."""
    small_batches(spark)
    return merge_replay.encode_documents(docs, queries.vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is kept beside the checkpoints."""
    place = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
