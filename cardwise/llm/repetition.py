"""Quality rules from how much of a text repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Largest share of a text's characters, in percent, inside word n-grams that occurred before in it.
#: Twice what is usual for web pages, so that a short text may say one sentence again.
MAX_REPEATED = {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
#: Largest share of characters, in percent, in lines that repeat an earlier line.
MAX_LINE_REPEATS = 30
#: The n-gram length whose repeated words are counted for the base rule.
BASE_LENGTH = 8
MIN_WORDS = 20
MAX_REPEAT_WORDS = 30

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
    *[f"chars_in_{n}" for n in MAX_REPEATED],
]


def repeats(grams: np.ndarray) -> np.ndarray | None:
    """Which hashes equal an earlier one, or None if all differ."""
    in_order = np.sort(grams)
    if not (in_order[1:] == in_order[:-1]).any():
        return None
    order = np.argsort(grams, kind="stable")
    later = np.zeros(len(grams), dtype=bool)
    later[order[1:]] = grams[order[1:]] == grams[order[:-1]]
    return later


def covered_words(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in an n-gram whose start is marked."""
    edges = np.zeros(words + 1, dtype=np.int64)
    edges[:-1][: len(starts)] += starts
    edges[length:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: str | None) -> list[int]:
    """The counts above and, for each n-gram length, the characters inside repeated n-grams."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes part at the space and the five controls from tab on, and at nothing else
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    word_chars = len(text) - sum(map(text.count, SPACES))
    seen: set[bytes] = set()
    again = []
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                again.append(line)
            seen.add(line)
    line_chars = sum(len(b"".join(line.split()).decode("utf-8", "surrogatepass")) for line in again)
    repeat_words, inside = 0, dict.fromkeys(MAX_REPEATED, 0)
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams, lengths = one, None
    for n in range(2, min(max(MAX_REPEATED), len(words)) + 1):
        grams = grams[:-1] * _FACTOR + one[n - 1 :]
        if n not in inside:
            continue
        starts = repeats(grams)
        if starts is None:
            break  # then no longer n-gram repeats either
        if lengths is None:
            lengths = np.array([len(w.decode("utf-8", "surrogatepass")) for w in words])
        covered = covered_words(starts, n, len(words))
        inside[n] = int(lengths[covered].sum())
        if n == BASE_LENGTH:
            both = np.isin(grams, grams[starts])
            repeat_words = int(covered_words(both, n, len(words)).sum())
    symbols = sum(map(text.count, SYMBOLS))
    return [len(words), word_chars, symbols, len(again), repeat_words, line_chars, *inside.values()]


@F.arrow_udf(StructType([StructField(n, LongType()) for n in MEASURES]))
def repetition(texts: pa.Array) -> pa.Array:
    """Word, symbol and repetition counts of whole texts.

    Hashes of all word n-grams of a text roll from one length to the next;
    ``chars_in_5`` to ``chars_in_10`` count the characters inside n-grams that occurred
    before and ``dup_line_chars`` those of lines equal to an earlier one, while
    ``n_repeat_words`` counts words of repeated 8-word windows, first ones included.
    Characters are code points in words. A NULL text has no words.
    """
    counts = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], MEASURES)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated 8-word windows."""
    words = counts["n_words"]
    return (words < MIN_WORDS) | (counts["n_repeat_words"] * 100 > words * MAX_REPEAT_WORDS)


def repeats_too_much(counts: Column) -> Column:
    """More characters inside repeated n-grams or lines than the shares above allow."""
    chars = counts["word_chars"]
    verdict = counts["dup_line_chars"] * 100 > chars * MAX_LINE_REPEATS
    for n, percent in MAX_REPEATED.items():
        verdict = verdict | (counts[f"chars_in_{n}"] * 100 > chars * percent)
    return verdict


def judge_repetition(documents: DataFrame) -> DataFrame:
    """Add the struct ``repetition``, ``base_failed`` and ``kept`` to documents with a ``text``.

    A document is kept if it passes the base rule and does not repeat too much.
    All other columns stay; columns of these three names are replaced. Every row
    gets its own verdict, repeated ones too.
    """
    counts = F.col("repetition")
    return (
        documents.withColumn("repetition", repetition("text"))
        .withColumn("base_failed", base_failed(counts))
        .withColumn("kept", ~F.col("base_failed") & ~repeats_too_much(counts))
    )
