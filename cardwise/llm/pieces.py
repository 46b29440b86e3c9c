"""SentencePiece encoding and decoding, by backtracking over the longest matches.

Merging always joins the best-scored pair first. The result of that is the only way
to cut a text into pieces of which every two neighbours are compatible: merged anew
from their characters, they come out as these two pieces again. So a text is cut from
the left, each time with the longest piece that is compatible with the one before,
and cut anew from the last place with a shorter choice when none is.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cardwise.llm.merge_replay import ship
from cardwise.llm.pretokens import Store
from cardwise.llm.resident import resident
from cardwise.llm.slices import by_size

#: What stands for a space in pieces.
SPACE = "▁"
NEVER = 1 << 40


class PieceEncoder:
    """Encodes and decodes with a BPE model that keeps texts as they are and falls back to bytes.

    ``pieces`` are the texts of all ids, with "" for control ids; ``scores`` order the
    merges; ``byte_ids`` are the ids of the 256 bytes, for characters without a piece.
    Scores must differ, except those of runs of spaces, which may share the lowest.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        self.texts = pieces
        self.lengths = [len(p) for p in pieces]
        self.byte_ids = byte_ids
        not_merged = set(byte_ids)
        self.ids = {p: i for i, p in enumerate(pieces) if p and i not in not_merged}
        self.runs = {p: i for p, i in self.ids.items() if not p.strip(SPACE)}
        order = sorted((i for p, i in self.ids.items() if p not in self.runs), key=lambda i: -scores[i])
        self.rank = {i: n for n, i in enumerate(order)}
        merged = [scores[i] for i in order if len(pieces[i]) > 1]
        if len(set(merged)) < len(merged) or merged and max(map(scores.__getitem__, self.runs.values())) >= merged[-1]:
            raise ValueError("merges of equal score: the order in which this model joins pieces is not settled")
        #: For each piece the characters and pieces at its start, and at its end, that it grew from.
        self.heads: dict[int, list[int]] = {}
        self.tails: dict[int, list[int]] = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.heads[i] = self.tails[i] = [i]
        for i in order:
            if i not in self.heads:
                self._grow(i)
        self.reached = {pieces[i]: i for i in self.heads}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.reached.items():
            self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.shorter = {i: self._shorter(p) for p, i in self.reached.items()}
        known = "".join(re.escape(p) for p in self.ids if len(p) == 1)
        self.unknown = re.compile(f"([^{known}])" if known else "(.)", re.S)
        self.compatible: dict[int, bool] = {}
        byte_of = {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.spoken = spoken = [byte_of.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)]
        self.data = np.frombuffer(b"".join(spoken), np.uint8)
        self.sizes = np.array([len(s) for s in spoken])
        self.starts = np.cumsum(self.sizes) - self.sizes
        inner = {c for p in pieces for c in p[1:]}
        if SPACE in "".join(p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece has a space after other characters")
        # No piece goes on over a space, nor over a line end if none holds one: a text can be cut there.
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if "\n" in inner or "\n" in self.ids
                                 else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def _grow(self, i: int) -> None:
        """Find the two pieces that the last merge of a piece joins; without them it is never reached."""
        text = self.texts[i]
        for cut in range(1, len(text)):
            left, right = self.ids.get(text[:cut]), self.ids.get(text[cut:])
            if left in self.heads and right in self.heads and self._meet(left, right, self.rank[i]):
                self.heads[i] = [*self.heads[left], i]
                self.tails[i] = [*self.tails[right], i]
                return

    def _shorter(self, piece: str) -> int | None:
        """The next shorter piece that a piece starts with."""
        return next((self.reached[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.reached), None)

    def _meet(self, left: int, right: int, limit: int = NEVER) -> bool:
        """Whether merges below ``limit`` make these two pieces of their characters, and join nothing across.

        Only what touches the cut matters: the end of the left and the start of the right piece.
        """
        ends, starts = self.tails[left], self.heads[right]
        texts, rank, ids = self.texts, self.rank, self.ids
        i = j = 0
        while True:
            next_left = rank[ends[i + 1]] if i + 1 < len(ends) else NEVER
            next_right = rank[starts[j + 1]] if j + 1 < len(starts) else NEVER
            across = rank.get(ids.get(texts[ends[i]] + texts[starts[j]]), NEVER)
            # Of equal merges the one further left comes first.
            if across < limit and across < next_left and across <= next_right:
                return False
            if next_left <= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def _cut(self, text: str) -> list[int]:
        """Pieces of a text of known characters that has no run of spaces."""
        whole = self.reached.get(text)
        if whole is not None:
            return [whole]
        lengths, compatible, shorter = self.lengths, self.compatible, self.shorter
        longest = {}
        for end, (length, i) in self.matches.iter(text):
            longest[end + 1 - length] = i  # ends only grow, so the longest comes last
        ids: list[int] = []
        at, size, failed, last = 0, len(text), 0, -1
        piece = longest[0]
        while True:
            end = at + lengths[piece]
            if not failed >> end & 1:
                pair = last << 32 | piece
                fits = last < 0 or compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._meet(last, piece)
                if fits:
                    ids.append(piece)
                    if end == size:
                        return ids
                    at, last, piece = end, piece, longest[end]
                    continue
            piece = shorter[piece]
            while piece is None:  # nothing fits here: the piece before must be another one
                failed |= 1 << at
                piece = ids.pop()
                at -= lengths[piece]
                last = ids[-1] if ids else -1
                piece = shorter[piece]

    def _run(self, length: int) -> list[int]:
        """Pieces of so many spaces: all their merges score alike, so the pair furthest left joins first."""
        row = [SPACE] * length
        at = 0
        while at + 1 < len(row):
            if row[at] + row[at + 1] in self.runs:
                row[at : at + 2] = [row[at] + row[at + 1]]
                at = max(at - 1, 0)
            else:
                at += 1
        return [self.runs[r] for r in row]

    def encode(self, text: str) -> list[int]:
        """The ids of a text as it stands, with no space put first."""
        return [i for chunk in self.chunks(text.replace(" ", SPACE)) for i in self.encode_chunk(chunk)]

    def encode_chunk(self, chunk: str) -> list[int]:
        """The ids of a text in which spaces, written as in pieces, stand only at the start."""
        if len(self.compatible) > 1_000_000:
            self.compatible.clear()
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        ids: list[int] = []
        if spaces and word:
            word, spaces = SPACE + word, spaces - 1
        for n, part in enumerate(self.unknown.split(word)):
            if n % 2:
                ids += [self.byte_ids[b] for b in part.encode("utf-8", "surrogatepass")]
            elif part:
                ids += self._cut(part)
        if ids and spaces and ids[0] == self.runs[SPACE]:  # the word left its space to the others
            del ids[0]
            spaces += 1
        return self._run(spaces) + ids if spaces else ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first.

        Control ids stand for nothing. Bytes that are no part of a character become U+FFFD each.
        """
        lengths = self.sizes[ids]
        moves = self.starts[ids] - (np.cumsum(lengths) - lengths)
        text = self.data[np.repeat(moves, lengths) + np.arange(lengths.sum())].tobytes()
        said = ids[lengths > 0]
        if len(said) and self.texts[said[0]].startswith(SPACE):
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return text.decode("utf-8", "each")


def _each(error: UnicodeDecodeError) -> tuple[str, int]:
    """One sign for the first byte that is no part of a character; decoding goes on behind it."""
    return "\ufffd", error.start + 1


codecs.register_error("each", _each)


def read_model(path: str) -> PieceEncoder:
    """The pieces, scores and bytes of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    silent = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    pieces = ["" if s else model.id_to_piece(i) for i, s in zip(ids, silent, strict=True)]
    return PieceEncoder(pieces, [model.get_score(i) for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class CorpusEncoder:
    """Encodes texts, each distinct chunk once as long as it is remembered: twice ``remember`` chunks at most."""

    def __init__(self, encoder: PieceEncoder, remember: int = 250_000):
        self.encoder = encoder
        self.known = Store(remember)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit integers."""
        rows = [self.encoder.chunks(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        missing = self.known.missing(set().union(*rows))
        known, encode = self.known.new, self.encoder.encode_chunk
        for chunk in missing:
            known[chunk] = array("i", encode(chunk)).tobytes()
        return [b"".join(map(known.__getitem__, row)) for row in rows]


def _encoder(name: str) -> CorpusEncoder:
    """One for each worker process."""
    return CorpusEncoder(read_model(SparkFiles.get(name)))


def encode_pieces(documents: DataFrame, model_path: str, end_id: int | None = None, decoded: bool = False) -> DataFrame:
    """Encode every whole text with a SentencePiece model: doc_id, ids (array of integers), n_tokens.

    ``end_id`` is put behind the ids of each document. With ``decoded``, the text that
    the ids stand for follows in a column of that name, to audit the round trip. A
    NULL or empty text has the end id only; repeated rows each give a row; other
    columns are ignored; an empty table gives an empty result. Texts are encoded a
    few megabytes at a time, a longer one on its own.
    """
    name = ship(documents, model_path)
    end = b"" if end_id is None else array("i", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            corpus = resident(_encoder, name)
            rows = [ids + end for ids in corpus.encode([t or "" for t in batch.column("text").to_pylist()])]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
            ids = np.frombuffer(b"".join(rows), np.int32)
            columns = {
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                "n_tokens": pa.array(np.diff(ends), pa.int64()),
            }
            if decoded:
                cuts = zip(ends.tolist(), ends[1:].tolist(), strict=False)
                columns["decoded"] = pa.array([corpus.encoder.decode(ids[a:b]) for a, b in cuts], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, n_tokens bigint" + ", decoded string" * decoded
    return documents.select("doc_id", "text").mapInArrow(run, schema)
