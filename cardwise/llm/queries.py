"""Corpus jobs: each takes a session and the folder of the tables and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import (
    alignment, jaccard, lengths, merge_replay, mixing, neighbours, packed_ids, pieces, repetition, toxicity,
)

#: Weights of the corpus mix, given to the sources in turn.
MIX_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(documents: DataFrame, *carried: str) -> DataFrame:
    """How often the corpus mix takes each document, by words, with the weights above; ``carried`` columns stay."""
    sizes = documents.select("doc_id", "source", *carried, mixing.word_count(F.col("text")).alias("size"))
    weights = mixing.cycled_weights(documents.select("source").distinct(), MIX_WEIGHTS)
    return mixing.mix(sizes, weights, max_epochs=MAX_EPOCHS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document, repeats counted."""
    mixed = source_mix(_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = merge_replay.encode_documents(_table(spark, folder, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their probabilities of low quality and of toxicity, the first an input to the second."""
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.fit_chain(documents, labels, ["low_quality", "toxic"])
    return toxicity.score(documents, chain).withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by classifiers learned from the labelled ones."""
    scored = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", "toxic")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the quality rules."""
    judged = repetition.judge_repetition(_table(spark, folder, "documents"))
    return judged.select("doc_id", "repetition.*", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their five-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit would keep of the encoded documents."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return lengths.length_histogram(merge_replay.encode_documents(_table(spark, folder, "documents"), ranks))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in packed token files, read back from them."""
    documents = _table(spark, folder, "documents")
    written = packed_ids.write_packed(documents, vocabulary("byte_bpe_50k.json"), end_id=2)
    return packed_ids.read_packed(spark, written)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector id."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual their links are in the corpus."""
    documents = _table(spark, folder, "documents")
    return alignment.align_corpus(documents, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    encoded = pieces.encode_pieces(
        _table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), end_id=2, decoded=True
    )
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
