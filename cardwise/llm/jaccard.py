"""Similarity join of documents on their word shingles, exact at any threshold."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.resident import let_go
from cardwise.llm.written import Written
from cardwise.operators.components import connected_components
from cardwise.session import brief_shuffles, shared_dir

WORDS = 5
#: Documents link from this similarity on, in percent.
SIMILAR = 80
#: Counters of how common shingles are, whatever the size of the corpus, and parts that they are summed in.
COUNTERS, PARTS = 1 << 22, 16
#: Bits of the filter for documents whose sets will be compared, whatever their number.
FILTER_BITS = 1 << 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of all five-word shingles, sorted; a shorter text is one shingle.

    Spark gives all its Python workers one hash seed, so they agree on the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(WORDS, len(words))
    grams = one[: len(one) - size + 1] + np.uint64(size)
    for n in range(1, size):
        grams = grams * _FACTOR + one[n : n + len(grams)]
    grams ^= grams >> np.uint64(29)
    grams *= _FACTOR
    return np.unique(grams ^ (grams >> np.uint64(32)))


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def prefix(grams: np.ndarray, commonness: np.ndarray, similar: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first, as many as leave too few others for a link.

    All documents order shingles alike. So two sets that are similar enough have a
    shingle in common among these: without one, the overlap is below the bound. A
    shingle is given as a number that sorts by how common it is, then by its hash.
    """
    keep = len(grams) - -(-similar * len(grams) // 100) + 1
    common = commonness[_counter(grams)].astype(np.int64) - 128
    return np.sort(common << 56 | (grams >> np.uint64(8)).view(np.int64))[:keep]


def _summaries(documents: DataFrame) -> DataFrame:
    """Per document its set's size and digest, and per task its shingle counters in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        counts, ids = np.zeros(COUNTERS, np.int32), None
        for batch in batches:
            ids = batch.column("doc_id")
            sizes, digests = [], []
            for text in batch.column("text"):
                grams = shingles(text.as_py())
                np.add.at(counts, _counter(grams), 1)
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        if ids is not None:
            blobs = [zlib.compress(c.astype("<i8").tobytes(), 1) for c in np.split(counts, PARTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PARTS, ids.type), pa.nulls(PARTS, pa.int64()), pa.nulls(PARTS, pa.binary()),
                 pa.array(range(PARTS), pa.int32()), pa.array(blobs, pa.binary())], names)

    names = ["doc_id", "n_shingles", "digest", "part", "counts"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, digest binary, part int, counts binary"
    )


def _summed(counts: DataFrame) -> DataFrame:
    """Add up the counters of each part that meet in a task, one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                more = np.frombuffer(zlib.decompress(blob.as_py()), "<i8")
                sums[part] = sums[part] + more if part in sums else more
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([zlib.compress(c.tobytes(), 1) for c in sums.values()], pa.binary())],
            ["part", "counts"])

    return counts.mapInArrow(run, "part int, counts binary")


def _commonness(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in eighths of a power of two, from all documents."""
    some = _summed(counts.select("part", "counts").repartition("part", F.pmod(F.hash("counts"), F.lit(32))))
    sums = np.zeros(COUNTERS)
    width = COUNTERS // PARTS
    for row in _summed(some.repartition("part")).collect():
        sums[row.part * width : (row.part + 1) * width] = np.frombuffer(zlib.decompress(row.counts), "<i8")
    return np.minimum(255, 8 * np.log2(np.maximum(sums, 1))).astype(np.uint8)


def _prefixes(documents: DataFrame, commonness: np.ndarray, similar: int) -> DataFrame:
    """The entries of the document by shingle matrix that can bring a link about.

    With each (shingle, doc_id) comes ``place``, how many shingles of the document are rarer.
    """
    shared = documents.sparkSession.sparkContext.broadcast(commonness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [prefix(shingles(t.as_py()), shared.value, similar) for t in part.column("text")]
                rows = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                places = np.concatenate([np.arange(len(s), dtype=np.int32) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(sets)), part.column("doc_id").take(rows), pa.array(places)],
                    ["shingle", "doc_id", "place"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"shingle bigint, doc_id {kind}, place int")


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole texts of the wanted documents, and of few others, compressed: (doc_id, packed)."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    words = wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")
    )
    found = words.toPandas()  # at most one row for each 64 bits of the filter
    bits.view("<i8")[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            rows = np.flatnonzero(shared.value[slots // 8] >> (slots % 8).astype(np.uint8) & 1)
            for some in np.array_split(rows, len(rows) // 1000 + 1):
                part = batch.take(pa.array(some))
                packed = [zlib.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, f"doc_id {kind}, packed binary")


@lru_cache(maxsize=256)
def _unpacked(packed: bytes) -> np.ndarray:
    return shingles(zlib.decompress(packed).decode("utf-8", "surrogatepass"))


def _linked(pairs: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Sets are made anew: texts take less room."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(100 * both >= similar * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, f"a {kind}, b {kind}"
    )


def near_duplicates(documents: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar: doc_id, n_shingles, component_id.

    Two documents link when 100 * overlap >= ``similar`` * union; a component is
    all that links reach, named by its smallest doc_id. No link is missed. The join
    runs over documents with different sets. Rare shingles that two documents share
    make them a candidate pair, and the whole sets of each pair are compared. Bounds
    keep the pairs few:

    - Only the rarest of each document's shingles take part, a fifth at 80 percent (see ``prefix``).
    - Shingles of one document only, and ones with the same documents as another, go.
    - The first shingle that two documents have in common, from the rarest on, must
      leave enough others in both for a link; they are compared through no other.
    - Sizes must be within the threshold of each other, and both documents must have
      enough rare shingles in common with any others: a link of two sizes needs an
      overlap that the remaining shingles alone cannot reach.
    - In every round each remaining shingle compares some of its documents with all
      its others, except with those already in the same component. They are then
      done, and so are shingles whose documents are all in one component. The number
      compared grows from round to round, so that few rounds end with nothing left.

    Documents without words, or with a NULL text, have no shingles and link with
    nothing. Rows that share a doc_id are one document; a NULL doc_id is given a
    component only through equal texts. An empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    with brief_shuffles(documents.sparkSession):
        summaries = _summaries(documents).checkpoint()
        commonness = _commonness(summaries.where(F.col("part").isNotNull()))
        sized = summaries.where(F.col("part").isNull()).select("doc_id", "n_shingles", "digest")
        classes = sized.where(F.col("n_shingles") > 0).groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("node")
        ).checkpoint()

        entries = Written(_prefixes(documents, commonness, similar))
        shared = entries.rows.groupBy("shingle").count().where(F.col("count") > 1).select("shingle")
        one_of_each = classes.select(F.col("node").alias("doc_id"), "n_shingles")
        lists = entries.rows.join(shared, "shingle").join(one_of_each, "doc_id").groupBy(
            "shingle", F.col("doc_id").alias("node"), "n_shingles"
        ).agg(F.min("place").alias("place")).checkpoint()
        entries.remove()
        alike = ["size", "low", "mix", "total"]
        distinct = (
            lists.groupBy("shingle").agg(
                F.count(F.lit(1)).alias("size"), F.min("node").alias("low"), F.bit_xor(F.xxhash64("node")).alias("mix"),
                F.sum(F.pmod(F.hash("node"), F.lit(1 << 30))).alias("total"),
            )
            .where(F.col("size") > 1).groupBy(*alike).agg(
                F.min("shingle").alias("shingle"), F.count(F.lit(1)).alias("weight")
            ).select("shingle", "weight")
        )
        lists = lists.join(distinct, "shingle").checkpoint()
        common = lists.groupBy("node").agg(F.sum("weight").alias("common"))
        lists = lists.drop("weight").join(common, "node").checkpoint()
        texts = _texts(documents, lists.select(F.col("node").alias("doc_id")).distinct()).checkpoint()
        component = _joined(lists, texts, similar)

    named = classes.select("digest", "node").join(component, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    return sized.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _joined(lists: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """Components (node, component) of the links between documents that share a list."""
    kind = lists.schema["node"].dataType
    links = lists.sparkSession.createDataFrame([], f"node {kind.simpleString()}, component {kind.simpleString()}")
    compared, tested = 4, None
    while True:
        sizes = links.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
        labels = links.join(sizes, "component")
        placed = lists.join(labels, "node", "left").select(
            "shingle", "node", "n_shingles", "place", "common", F.coalesce("component", "node").alias("component"),
            F.coalesce("members", F.lit(1)).alias("members"),
        ).checkpoint()
        several = placed.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        ).where(F.col("low") < F.col("high")).select("shingle")
        placed = placed.join(several, "shingle").checkpoint()
        if placed.isEmpty():
            return links
        # Members of large components first: they compare with outsiders only, and most of those soon link.
        turn = Window.partitionBy("shingle").orderBy(F.desc("members"), F.xxhash64("node"), "node")
        chosen = placed.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= compared).select(
            "shingle", F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("place").alias("place_b"),
            F.col("common").alias("common_b"), F.col("component").alias("c_b"),
        ).checkpoint()
        smaller, larger = F.least("n_shingles", "n_b"), F.greatest("n_shingles", "n_b")
        needed = F.ceil((smaller + larger) * similar / (100 + similar) - F.lit(1e-6))
        others = F.ceil(larger * similar / 100 - F.lit(1e-6)) - 1  # shingles outside the rarest ones
        left = F.least(F.col("n_shingles") - F.col("place"), F.col("n_b") - F.col("place_b"))
        near = (
            (smaller * 100 >= larger * similar) & (left >= needed) & (F.least("common", "common_b") >= needed - others)
        )
        pairs = placed.join(chosen, "shingle").where(near & (F.col("component") != F.col("c_b"))).select(
            F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")
        ).distinct()
        pairs = (pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs).checkpoint()
        tested = tested.unionByName(pairs) if tested else pairs
        found = _linked(pairs, texts, similar).checkpoint()
        if not found.isEmpty():
            known = links.select(F.col("node").alias("a"), F.col("component").alias("b"))
            links = connected_components(known.unionByName(found)).checkpoint()
        lists = placed.join(
            chosen.select("shingle", F.col("b").alias("node")), ["shingle", "node"], "left_anti"
        ).select("shingle", "node", "n_shingles", "place", "common").checkpoint()
        if lists.isEmpty():
            return links
        compared *= 16
