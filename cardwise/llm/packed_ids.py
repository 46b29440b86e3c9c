"""Token ids packed into 64-bit words, in ordered shards.

A shard is the documents of one range of ids. It is stored as rows of Parquet, each
with the ids of some documents in one stretch:

- ``shard`` and ``before``: place of the shard, and ids before this row within it;
- ``doc_ids`` and ``lengths``: the documents in order and how many ids each has;
- ``words``: for every block of 1,024 ids the number of its first word (little-endian
  unsigned 32-bit), then all words (little-endian unsigned 64-bit).

The top four bits of a word select how many values of how many bits the other sixty
hold, lowest first. A value over sixty bits follows its selector as a word of its own.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.llm.merge_replay import ship
from cardwise.llm.pretokens import TextEncoder, in_slices
from cardwise.llm.resident import resident
from cardwise.llm.slices import by_size
from cardwise.session import shared_dir

BLOCK = 1024
#: Values in a word and bits of each, by selector; the last stands for a raw word that follows.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60), (1, 64)]
RAW = len(LAYOUTS) - 1
_COUNTS = np.array([count for count, _ in LAYOUTS])


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each place of each block the layout that takes most values from there."""
    best = np.full(values.shape, RAW, dtype=np.int8)
    for selector in range(RAW - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        wide = np.cumsum(np.pad(values >> np.uint64(bits) != 0, ((0, 0), (1, count))), axis=1, dtype=np.int32)
        best[wide[:, count : count + BLOCK] == wide[:, :BLOCK]] = selector
    return best


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned integers; all blocks are cut into words side by side."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK), dtype=np.uint64)
    values.reshape(-1)[: len(ids)] = ids
    if not blocks:
        return b""
    best = _selectors(values)
    at, open_blocks, cuts = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    sizes = np.minimum(len(ids) - np.arange(blocks) * BLOCK, BLOCK)
    while len(open_blocks):
        selector = best[open_blocks, at]
        cuts.append((open_blocks, at, selector))
        at = at + _COUNTS[selector]
        more = at < sizes[open_blocks]
        open_blocks, at = open_blocks[more], at[more]
    block, place, selector = (np.concatenate(c) for c in zip(*cuts, strict=True))
    order = np.lexsort((place, block))
    block, place, selector = block[order], place[order], selector[order].astype(np.int64)
    space = 1 + (selector == RAW)
    first = np.cumsum(space) - space
    words = np.zeros(int(space.sum()), dtype=np.uint64)
    words[first] = selector.astype(np.uint64) << np.uint64(60)
    padded = np.pad(values, ((0, 0), (0, 60)))
    for number, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == number)
        if number == RAW:
            words[first[here] + 1] = padded[block[here], place[here]]
            continue
        for k in range(count):
            words[first[here]] |= padded[block[here], place[here] + k] << np.uint64(bits * k)
    starts = first[np.searchsorted(block, np.arange(blocks))]
    return starts.astype("<u4").tobytes() + words.astype("<u8").tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` packed integers, all words of one layout at a time."""
    blocks = -(-size // BLOCK)
    starts = np.frombuffer(data, "<u4", blocks).astype(np.int64)
    words = np.frombuffer(data, "<u8", offset=4 * blocks)
    ids = np.zeros(blocks * BLOCK + 60, dtype=np.uint64)
    if not size:
        return ids[:0]
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for here in np.flatnonzero(selector == RAW).tolist():  # a raw word may look like any selector
        raw[here + 1] = not raw[here]
    first = np.flatnonzero(~raw)
    selector = selector[first]
    before = np.cumsum(_COUNTS[selector]) - _COUNTS[selector]
    head = np.searchsorted(first, starts)
    block = np.repeat(np.arange(blocks), np.diff(np.append(head, len(first))))
    place = before - before[head][block] + block * BLOCK
    end = (block + 1) * BLOCK
    for number, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == number)
        if number == RAW:
            ids[place[here]] = words[first[here] + 1]
            continue
        for k in range(count):
            inside = here[place[here] + k < end[here]]
            ids[place[inside] + k] = words[first[inside]] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    return ids[:size]


def _encoder(name: str) -> TextEncoder:
    """One for each worker process; it keeps the pieces that it has encoded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), 10_000):
            for e in tokenizer.encode_batch_fast(pieces[start : start + 10_000], add_special_tokens=False):
                yield np.array(e.ids, "<u4").tobytes()

    return TextEncoder(encode)


def write_packed(documents: DataFrame, tokenizer_path: str, end_id: int) -> str:
    """Encode every whole text, end it with ``end_id``, and write all ids in order of doc_id.

    Returns the new folder, in the shared checkpoint folder. Spark commits the
    output of each task once, so lost executors leave no broken or double rows. A
    NULL text counts as empty and has the end id only; repeated rows are kept.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/packed-{uuid.uuid4().hex}"
    name = ship(documents, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in by_size(batches):
            ids = [i + end for i in resident(_encoder, name).encode([t or "" for t in batch.column("text").to_pylist()])]
            lengths = [len(i) // 4 for i in ids]
            words = pack(np.frombuffer(b"".join(ids), "<u4"))
            docs = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard").slice(0, 1), pa.array([before], pa.int64()), docs,
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([words], pa.binary())],
                ["shard", "before", "doc_ids", "lengths", "words"])
            before += sum(lengths)

    kind = documents.schema["doc_id"].dataType.simpleString()
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = documents.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ranged.withColumn("shard", F.spark_partition_id()).mapInArrow(
        run, f"shard int, before bigint, doc_ids array<{kind}>, lengths array<bigint>, words binary"
    ).write.parquet(folder)
    return folder


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a packed folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the decoded ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(folder)
    kind = rows.schema["doc_ids"].dataType.elementType.simpleString()
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            lengths = np.array(batch.column("lengths")[0].as_py(), dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(batch.column("words")[0].as_py(), int(ends[-1])).astype("<u4").tobytes()
            starts = (ends - lengths).tolist()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends.tolist(), strict=True)]
            first = batch.column("shard_start")[0].as_py() + batch.column("before")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids").flatten(), pa.array(ends - lengths + first), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.join(F.broadcast(shards), "shard").mapInArrow(  # a row for each shard
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
