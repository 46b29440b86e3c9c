"""Byte-level BPE by replaying merges over many words at once."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cardwise.llm.pretokens import TextEncoder, in_slices
from cardwise.llm.resident import resident
from cardwise.llm.slices import by_size

#: Token ids stay below 2 to this power, so a pair of them fits one integer.
ID_BITS = 24
#: A token that a merge took, the end of a word, and the rank of a pair that no merge joins.
GONE, END, NEVER = -2, -1, 1 << ID_BITS


class MergeReplay:
    """Encodes lists of distinct words with a table of token bytes and ranks.

    All words lie in one row of tokens. An index leads from the token that a pair
    would become to the places where such a pair stands. The lowest rank is taken
    from the index and applied at its places, once in each word and from the left;
    only the pairs beside a merged place are looked up again and join the index.
    A second place in the same word waits for the next turn of that rank, since the
    first merge may have given rise to a lower pair, which comes before it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.get)
        self.texts = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:cut]] << ID_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max], dtype=np.int64)
        self.becomes = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), NEVER], dtype=np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair becomes, or NEVER; word ends are negative and join nothing."""
        codes = left << ID_BITS | right
        at = self.pairs.searchsorted(codes)
        return np.where(self.pairs[at] == codes, self.becomes[at], NEVER)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        whole = [self.ranks.get(d) for d in data]
        rest = iter(self._replay([d for d, w in zip(data, whole, strict=True) if w is None]))
        return [next(rest) if w is None else w.to_bytes(4, "little") for w in whole]

    def _replay(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        sizes = np.array([len(w) + 1 for w in words])
        tokens = np.full(sizes.sum() + 1, END, dtype=np.int64)  # one more end before the first word
        word = np.repeat(np.arange(len(words) + 1), [1, *sizes])
        letters = np.ones(len(tokens), dtype=bool)
        letters[np.cumsum([0, *sizes])] = False
        tokens[letters] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        becomes = np.append(self._merged(tokens[:-1], tokens[1:]), NEVER)
        order = np.argsort(becomes, kind="stable")
        found, starts = np.unique(becomes[order], return_index=True)
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(order, starts[1:]), strict=True) if r != NEVER}
        ranks = sorted(places)
        while ranks:
            rank = heappop(ranks)
            here = np.array(places.pop(rank))
            here.sort()
            here = here[becomes[here] == rank]  # else an earlier merge took one of the two
            if len(here) > 1:
                again = word[here[1:]] == word[here[:-1]]
                if again.any():
                    places[rank] = here[1:][again].tolist()
                    heappush(ranks, rank)
                    here = here[np.append(True, ~again)]
            taken = after[here]
            following = after[taken]
            tokens[here] = rank
            tokens[taken] = GONE
            becomes[taken] = NEVER
            after[here] = following
            before[following] = here
            touched = np.concatenate((before[here], here))
            becomes[touched] = new = self._merged(tokens[touched], tokens[after[touched]])
            for place, then in zip(touched.tolist(), new.tolist(), strict=True):
                if then != NEVER:
                    if then in places:
                        places[then].append(place)
                    else:
                        places[then] = [place]
                        heappush(ranks, then)
        row = tokens[tokens != GONE]
        ends = (np.flatnonzero(row == END) * 4).tolist()
        ids = row.astype("<u4").tobytes()
        return [ids[a + 4 : b] for a, b in zip(ends, ends[1:], strict=False)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        moves = self.starts[tokens] - (np.cumsum(lengths) - lengths)
        return self.texts[np.repeat(moves, lengths) + np.arange(lengths.sum())].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(name: str) -> tuple[MergeReplay, TextEncoder]:
    """One for each worker process; it keeps the pieces that it has encoded."""
    replay = MergeReplay(read_ranks(SparkFiles.get(name)))
    return replay, TextEncoder(replay.encode)


def ship(documents: DataFrame, path: str) -> str:
    """Send a vocabulary file of the driver to all executors; returns its name there."""
    documents.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_documents(documents: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """Encode every whole text: doc_id, ids (little-endian unsigned 32-bit, as binary), n_tokens.

    The ids are those of the pair merges applied to each piece of the published
    split pattern, without special tokens. With ``decoded``, the bytes that these
    ids stand for follow in a column of that name, to audit the round trip. A NULL
    text counts as empty and has no ids; other columns are ignored; repeated rows
    each give a row.
    """
    name = ship(documents, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, encoder = resident(_encoder, name)
        for batch in by_size(batches):
            ids = list(encoder.encode([t or "" for t in batch.column("text").to_pylist()]))
            columns = {
                "doc_id": batch.column("doc_id"),
                "ids": pa.array(ids, pa.binary()),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            }
            if decoded:
                columns["decoded"] = pa.array(map(replay.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, n_tokens bigint" + ", decoded binary" * decoded
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the bytes of the text. NULL ids decode to NULL."""
    name = ship(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = resident(_encoder, name)[0]
        for batch in in_slices(batches):
            texts = [None if i is None else replay.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"]
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(decode, f"{columns}, decoded binary")
