"""Encoding whole texts through their distinct pre-tokens.

Byte-pair tokenizers first split a text by a pattern and then encode each piece
on its own. A corpus repeats most pieces, so a worker encodes each distinct piece
once and puts texts together from the results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
import regex

#: The published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Common letters, all of which the split pattern counts as such.
_letters = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_pieces = regex.compile(SPLIT).findall
#: A space before more white space, or at the end: there a cut before each space could part a piece.
_uneven = re.compile(r" (?:\s|\Z)").search
#: Characters of text that are split into words at a time.
STRIDE = 2_000_000


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterable[pa.RecordBatch]:
    """The rows of large batches, fewer at a time, so that results stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Store:
    """Results by key. Of those not asked for lately, at most ``size`` stay."""

    def __init__(self, size: int):
        self.size = size
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> set[str]:
        """The keys without a result; the results of the others will stay for now."""
        if len(self.new) > self.size:
            self.old, self.new = self.new, {}
        keys = keys.difference(self.new)
        known = keys.intersection(self.old)
        self.new.update((k, self.old[k]) for k in known)
        return keys - known


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    ``encode_pieces`` gives the ids of a list of distinct pieces. Up to twice
    ``remember`` results each of pieces and of words are kept for later texts.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], remember: int = 120_000):
        self.encode_pieces = encode_pieces
        self.pieces = Store(remember // 4)
        self.words = Store(remember)  # by the text after a space, with that space

    def encode(self, texts: list[str]) -> Iterable[bytes]:
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= STRIDE):
                size += len(texts[end])
                end += 1
            yield from self._encode(texts[start:end])
            start = end

    def _encode(self, texts: list[str]) -> Iterable[bytes]:
        heads, tails = [], []
        for text in texts:
            if _uneven(text):
                heads.append(_pieces(text))
                tails.append([])
            else:
                words = text.split(" ")
                heads.append(_pieces(words[0]))
                del words[0]
                tails.append(words)
        parts = {w: _split_word(w) for w in self.words.missing(set().union(*tails))}
        wanted = list(self.pieces.missing(set().union(*heads, *parts.values())))
        self.pieces.new.update(zip(wanted, self.encode_pieces(wanted), strict=True))
        piece, word = self.pieces.new.__getitem__, self.words.new.__getitem__
        self.words.new.update((w, b"".join(map(piece, p))) for w, p in parts.items())
        for head, tail in zip(heads, tails, strict=True):
            yield b"".join(map(piece, head)) + b"".join(map(word, tail))


def _split_word(word: str) -> list[str]:
    """Pieces of a space and a word; most are letters and perhaps one closing mark."""
    if _letters(word):
        return [" " + word]
    if _letters(word[:-1]) and word[-1] in ".,;:!?":
        return [" " + word[:-1], word[-1]]
    return _pieces(" " + word)
