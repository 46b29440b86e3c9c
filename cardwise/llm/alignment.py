"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Documents are cut into runs of a few megabytes. A run counts each pair of linked ids
once for every document, sorts the counts by the first tokenizer's id, and keeps them
compressed, one part for each range of a radix over those ids. A task merges the parts
of all runs with a heap. As soon as all pairs of an id are through, its most common
partner is known, and the counts flow back to the runs that asked for them. So no pair
takes more rows than there are runs, however many documents hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.merge_replay import ship
from cardwise.llm.pieces import read_model
from cardwise.llm.pretokens import Store
from cardwise.llm.resident import resident
from cardwise.llm.slices import by_size
from cardwise.llm.written import Written

#: Bytes of text in a run, and ranges that ids of the first tokenizer are dealt to, whatever the size of the corpus.
RUN_BYTES, RADIX = 8 << 20, 1 << 10
#: A text and the white space before it. Neither tokenizer joins a character and white space behind it, but for
#: carriage returns, which may follow a mark.
_white = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_chunks = re.compile(f"[{_white}]*[^{_white}]+(?:\r[{_white}]*[^{_white}]+)*(?:\r[{_white}]*\\Z)?|[{_white}]+").findall


class Chunk(NamedTuple):
    """Both tokenizers' cut of a stretch of text, with token numbers and pairs of linked ids (first << 16 | second)."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


class Aligner:
    """Cuts texts with a byte-level BPE (tokenizers file) and a SentencePiece model and links what overlaps."""

    def __init__(self, first_path: str, second_path: str, remember: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for each core
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        self.second = read_model(second_path)
        letters = _byte_letters()
        vocabulary = self.first.get_vocab()
        if max(len(self.second.texts), *vocabulary.values()) >> 16:
            raise ValueError("ids of 16 bits are expected")
        self.bytes_a = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if letters.keys() >= set(t)}
        self.bytes_b = self.second.spoken
        self.known = Store(remember)

    def _align(self, text: str, a: list[int]) -> Chunk | None:
        """None if a tokenizer changes the text."""
        b = self.second.encode(text)
        whole = text.encode("utf-8", "surrogatepass")
        cuts_a, cuts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(cuts_a) != whole or b"".join(cuts_b) != whole:
            return None
        pairs, groups, group = array("I"), [], 0
        i = j = first_i = first_j = 0
        end_a, end_b = len(cuts_a[0]), len(cuts_b[0])
        while True:
            pairs.append(a[i] << 16 | b[j])
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_i:i + 1]))}|{','.join(map(str, b[first_j:j + 1]))}")
                group += 1
                i, j = i + 1, j + 1
                if i == len(a):
                    return Chunk(len(a), len(b), group, ";".join(groups), pairs.tobytes())
                first_i, first_j = i, j
                end_a, end_b = end_a + len(cuts_a[i]), end_b + len(cuts_b[j])
            elif end_a < end_b:
                i += 1
                end_a += len(cuts_a[i])
            else:
                j += 1
                end_b += len(cuts_b[j])

    def align(self, texts: list[str | None]) -> list[list[Chunk]]:
        """The chunks of each whole text behind one space; none for an empty text or one that a tokenizer changes."""
        rows = [_chunks(" " + t) if t else [] for t in texts]
        missing = list(self.known.missing(set().union(*rows)))
        known = self.known.new
        for start in range(0, len(missing), 10_000):
            some = missing[start : start + 10_000]
            for chunk, a in zip(some, self.first.encode_batch_fast(some, add_special_tokens=False), strict=True):
                known[chunk] = self._align(chunk, a.ids)
        found = [list(map(known.__getitem__, row)) for row in rows]
        return [[] if None in row else row for row in found]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def _aligner(first: str, second: str) -> Aligner:
    """One for each worker process."""
    return Aligner(SparkFiles.get(first), SparkFiles.get(second))


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of small numbers, each as narrow as it can be, compressed."""
    narrow = [c.astype(np.min_scalar_type(int(c.max()) if len(c) else 0)) for c in columns]
    head = b"".join(c.dtype.itemsize.to_bytes(1) + len(c).to_bytes(8, "little") for c in narrow)
    return zstandard.compress(head + b"".join(c.tobytes() for c in narrow), 3)


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    data, at, found = zstandard.decompress(data), 9 * columns, []
    for n in range(columns):
        width, size = data[9 * n], int.from_bytes(data[9 * n + 1 : 9 * n + 9], "little")
        found.append(np.frombuffer(data, f"<u{width}", size, at).astype(np.int64))
        at += width * size
    return found


def _runs(documents: DataFrame, first: str, second: str, parts: int) -> DataFrame:
    """For each run a row with its documents, and one for each part with the pairs that they hold.

    ``pairs`` has the distinct pairs in order (as steps) and in how many documents each is;
    ``holders`` has, in the same order, those documents' places in the run and the links of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in by_size(batches, most=RUN_BYTES):
            rows = resident(_aligner, first, second).align(batch.column("text").to_pylist())
            digests = [hashlib.sha256(";".join([c.groups for c in r]).encode()).hexdigest() if r else "" for r in rows]
            sums = [[sum([c[k] for c in r]) for r in rows] for k in range(3)]
            links = [np.frombuffer(b"".join([c.pairs for c in r]), np.uint32) for r in rows]
            del rows
            places = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) for x in links])
            codes, times = np.unique(np.concatenate(links).astype(np.uint64) << np.uint64(32) | places, return_counts=True)
            del links, places
            pairs, starts, held = np.unique((codes >> np.uint64(32)).astype(np.int64), return_index=True, return_counts=True)
            part_of = (pairs >> 16) % RADIX * parts // RADIX
            order = np.argsort(part_of, kind="stable")
            name = task << 32 | number
            number += 1
            found = []
            for some in np.split(order, np.flatnonzero(np.diff(part_of[order])) + 1) if len(order) else []:
                at = np.repeat(starts[some] - (np.cumsum(held[some]) - held[some]), held[some]) + np.arange(held[some].sum())
                found.append((int(part_of[some[0]]), _packed(np.diff(pairs[some], prepend=0), held[some]),
                              _packed(codes[at] & np.uint64(0xFFFFFFFF), times[at])))
            n = len(found) + 1
            docs = {"doc_id": batch.column("doc_id").to_pylist(), "n_a": sums[0], "n_b": sums[1], "n_groups": sums[2],
                    "groups_sha256": digests}
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.int64()), pa.array([None, *(f[0] for f in found)], pa.int32()),
                 pa.array([None, *(f[1] for f in found)], pa.binary()), pa.array([None, *(f[2] for f in found)], pa.binary()),
                 *(pa.array([v, *[None] * len(found)], pa.list_(batch.schema.field("doc_id").type if k == "doc_id" else
                   pa.string() if k == "groups_sha256" else pa.int64())) for k, v in docs.items())],
                ["run", "part", "pairs", "holders", *docs])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"run bigint, part int, pairs binary, holders binary, doc_id array<{kind}>, n_a array<bigint>, "
        "n_b array<bigint>, n_groups array<bigint>, groups_sha256 array<string>"
    )


def _counted(part: pa.Table) -> pa.Table:
    """Merge one part of all runs; each run gets its pairs' counts, negative for an id's most common partners."""
    runs = part.column("run").to_pylist()

    def entries(number: int, data: bytes) -> Iterator[tuple[int, int, int]]:
        steps, held = _unpacked(data, 2)
        for pair, documents in zip(np.cumsum(steps).tolist(), held.tolist(), strict=True):
            yield pair, number, documents

    answers = [array("q") for _ in runs]
    rows = merge(*(entries(n, data.as_py()) for n, data in enumerate(part.column("pairs"))))
    for _, of_one_id in groupby(rows, key=lambda row: row[0] >> 16):
        of_one_id = list(of_one_id)
        counts: dict[int, int] = {}
        for pair, _, documents in of_one_id:
            counts[pair] = counts.get(pair, 0) + documents
        most = max(counts.values())
        for pair, number, _ in of_one_id:
            count = counts[pair]
            answers[number].append(-count if count == most else count)
    packed = []
    for answer in answers:
        counts = np.frombuffer(answer, np.int64)
        packed.append(_packed(np.abs(counts), counts < 0))
    return pa.table({"run": pa.array(runs, pa.int64()), "part": part.column("part"), "counts": pa.array(packed, pa.binary())})


def align_corpus(documents: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE and a SentencePiece model in every whole text behind one space.

    Returns per document doc_id; n_a and n_b, its tokens; n_groups, the stretches between
    neighbouring places where tokens of both end; n_links, pairs of tokens that share
    bytes; n_best, links whose ids are linked in as many documents of the corpus as the
    first id is with any; count_sum, those document numbers over all links; and
    groups_sha256, a digest of the groups' ids (``a1,a2|b1;a3|b2,b3``).

    NULL and empty texts, and texts that a tokenizer does not keep as they are, have no
    tokens: zeros and ''. Repeated rows each count as a document and give a row; other
    columns are ignored; an empty table gives an empty result. A very long text is a
    run of its own.
    """
    spark = documents.sparkSession
    parts = min(RADIX, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    first, second = ship(documents, first_path), ship(documents, second_path)
    runs = Written(_runs(documents, first, second, parts)).rows
    counts = runs.where(F.col("part").isNotNull()).select("run", "part", "pairs").groupBy("part").applyInArrow(
        _counted, "run bigint, part int, counts binary"
    )

    def settle(held: pa.Table, counted: pa.Table) -> pa.Table:
        """The documents of one run with what all its parts add to them."""
        answers = dict(zip(counted.column("part").to_pylist(), counted.column("counts"), strict=True))
        info = held.filter(pa.compute.is_null(held.column("part")))
        columns = {c: info.column(c).combine_chunks().flatten() for c in ("doc_id", "n_a", "n_b", "n_groups")}
        size = len(columns["doc_id"])
        best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for part, pairs, holders in zip(held.column("part").to_pylist(), held.column("pairs"), held.column("holders"), strict=True):
            if part is not None:
                of_pair, is_best = _unpacked(answers[part].as_py(), 2)
                places, times = _unpacked(holders.as_py(), 2)
                pair = np.repeat(np.arange(len(of_pair)), _unpacked(pairs.as_py(), 2)[1])
                np.add.at(total, places, times * of_pair[pair])
                np.add.at(best, places, times * is_best[pair])
        n_a, n_b, n_groups = (columns[c].to_numpy() for c in ("n_a", "n_b", "n_groups"))
        return pa.table({
            **columns, "n_links": n_a + n_b - n_groups,  # each group has one less than its tokens
            "n_best": best, "count_sum": total, "groups_sha256": info.column("groups_sha256").combine_chunks().flatten(),
        })

    return runs.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(
        settle, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string"
    )
