"""Corpus operators against brute force, exact round trips and hand-built rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cardwise.llm import (
    alignment, fixity, jaccard, lengths, merge_replay, mixing, neighbours, packed_ids, pieces, preferences, pretokens,
    repetition, spelling, toxicity,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
DOCUMENTS = "doc_id long, text string, source string"
# Made-up words: random letters, so that no sentence means anything.
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(3000)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def changed(text: str, at: list[int]) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = "changed"
    return " ".join(words)


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "a", 10) for i in range(300)] + [(300 + i, "b", 7) for i in range(40)] + [(900, None, 5), (901, "a", None)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 5), (None, 1)], "source string, weight int")
    got = mixing.mix(sizes, weights).toPandas()
    total = 300 * 10 + 40 * 7 + 5
    target = got.groupby("source", dropna=False).target.first().to_dict()
    assert target["b"] == 3 * 280
    assert target["a"] == pytest.approx(total - 3 * 280 - 15)
    assert got[got.source.isna()].copies.tolist() == [3]
    taken = (got.copies * got["size"]).groupby(got.source).sum()
    assert abs(taken["a"] - target["a"]) <= 10
    assert got.copies.max() == 3
    again = mixing.mix(sizes.repartition(5), weights).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.mix(sizes.limit(0), weights).count() == 0


def test_length_histogram_equals_brute_force(spark):
    sizes = [3, 3, 8, 1, 20, 0, 8]
    table = spark.createDataFrame([(s,) for s in sizes], "n_tokens long")
    for row in lengths.length_histogram(table).collect():
        limit = row.n_tokens
        assert row.documents_from == sum(s >= limit for s in sizes)
        assert row.tokens_from == sum(s for s in sizes if s >= limit)
        assert row.truncated_tokens == sum(min(s, limit) for s in sizes)
        assert row.share_whole == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))


def test_merge_replay_equals_reference_encoder():
    ranks = merge_replay.read_ranks(RANKS)
    replay = merge_replay.MergeReplay(ranks)
    encoder = pretokens.TextEncoder(replay.encode, remember=50)
    expected = tiktoken.Encoding("own", pat_str=pretokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    letters = " \n\t'sabtheé  .,1²３日本語한\x1c\x85\xa0　🎉ñ"
    luck = random.Random(3)
    texts = ["".join(luck.choices(letters, k=luck.randint(0, 60))) for _ in range(3000)] + ["a" * 500, " " * 40, ""]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert replay.decode(ids) == text.encode()


def test_packed_integers_come_back():
    luck = np.random.default_rng(1)
    for size in (0, 1, 1023, 1024, 1025, 4000):
        for most in (1, 300, 50_000, 1 << 59, (1 << 64) - 1):
            ids = luck.integers(0, most, size, dtype=np.uint64, endpoint=True)
            ids[::7] = 1
            assert (packed_ids.unpack(packed_ids.pack(ids), size) == ids).all()


def test_preferences_share_one_prompt(spark):
    turns = [
        (1, "chosen", 0, "user", "q"), (1, "chosen", 1, "assistant", "good"), (1, "rejected", 0, "user", "q"),
        (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 1, "assistant", "bad"), (2, "chosen", 0, "user", None),
        (None, "chosen", 0, "user", "q"), (3, "other", 0, "user", "q"),
    ]
    table = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = {(r.pair_id, r.part): (r.start, r.rendered, r.trained) for r in preferences.format_preferences(table).collect()}
    assert got == {
        (1, "prompt"): (0, "<|im_start|>user\nq<|im_end|>\n", False),
        (1, "chosen"): (0, "<|im_start|>assistant\ngood<|im_end|>\n", True),
        (1, "rejected"): (0, "<|im_start|>assistant\nbad<|im_end|>\n", True),
        (2, "chosen"): (0, "<|im_start|>user\n<|im_end|>\n", False),
    }


def test_preferences_equal_brute_force(spark):
    # Made-up turns, some of them repeated, without a number or with that of another.
    luck = random.Random(8)
    turns = []
    for pair in range(60):
        begun = [(n, luck.choice(("user", "assistant", None)), luck.choice(("", "é\n", "b", None))) for n in range(luck.randrange(5))]
        for side in ("chosen", "rejected")[: luck.choice((1, 2, 2, 2))]:
            more = [(luck.choice((None, 5, 6)), luck.choice(("user", "assistant")), luck.choice("xyz")) for _ in range(luck.randrange(4))]
            turns += [(pair, side, *turn) for turn in begun + more + more[:1]]
    sides = {}
    for pair, side, turn, role, text in turns:
        sides.setdefault(pair, {}).setdefault(side, set()).add((-1 if turn is None else turn, role or "", text or ""))
    wanted = {}
    for pair, found in sides.items():
        told = {side: [f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, r, t in sorted(rows, key=lambda row: (
            row[:2], hashlib.sha256(json.dumps({"role": row[1], "text": row[2]}, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest()
        ))] for side, rows in found.items()}
        shared = len(os.path.commonprefix([told.get("chosen", []), told.get("rejected", [])]))
        parts = {"prompt": told.get("chosen", [])[:shared]} | {side: rows[shared:] for side, rows in told.items()}
        wanted |= {(pair, part): "".join(rows) for part, rows in parts.items() if rows}
    table = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = {}
    for r in sorted(preferences.format_preferences(table).collect(), key=lambda r: r.start):
        before = got.get((r.pair_id, r.part), "")
        assert r.start == len(before) and (not r.trained or r.rendered.startswith("<|im_start|>assistant"))
        got[r.pair_id, r.part] = before + r.rendered
    assert got == wanted
    assert preferences.format_preferences(table.limit(0)).count() == 0


def test_repetition_counts_equal_brute_force():
    luck = random.Random(5)
    for _ in range(200):
        text = "".join(luck.choices(["a ", "b ", "é#\t", "c\n", "\n", "\xa0 "], k=luck.randint(0, 80)))
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = dict(zip(repetition.MEASURES, repetition.measure(text), strict=True))
        assert (got["n_words"], got["word_chars"]) == (len(words), sum(map(len, words)))
        assert (got["n_repeat_words"], got["n_dup_lines"]) == (len(inside), len(lines) - len(set(lines)))


def test_repetition_keeps_prose_and_drops_loops(spark):
    rows = [(1, prose(1, 300), "a"), (2, "one two three four five six " * 30, "a"), (3, None, "a"), (4, "short", "a")]
    got = repetition.judge_repetition(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: False, 3: False, 4: False}


def test_toxicity_chain_on_held_out_rows(spark):
    # Invented insults in random words; the labels follow from them.
    rows = [(i, prose(i, 60) + (" grumblo" if i % 5 == 0 else "") + (" snarfel" if i % 10 == 0 else ""), "a") for i in range(600)]
    documents = spark.createDataFrame([*rows, (600, None, "a")], DOCUMENTS)
    labels = documents.where("doc_id < 400").select(
        "doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("rude"), (F.col("doc_id") % 10 == 0).cast("int").alias("toxic")
    )
    chain = toxicity.fit_chain(documents, labels, ["rude", "toxic"])
    held_out = toxicity.score(documents, chain).where("doc_id >= 400").collect()
    assert all((r.p_toxic > 0.5) == (r.doc_id % 10 == 0 and r.text is not None) for r in held_out)
    untaught = toxicity.fit_chain(documents, labels.limit(0), ["rude", "toxic"])
    assert toxicity.score(documents, untaught).where("p_toxic > 0.01").isEmpty()


def brute_components(rows, similar=80):
    sets = {i: set(jaccard.shingles(t).tolist()) for i, t, _ in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_similarity_join_equals_brute_force(spark):
    base, luck = prose(7, 200), random.Random(9)
    rows = [(i, changed(base, luck.sample(range(200), luck.randint(0, 7))), "a") for i in range(60)]
    rows += [(100 + i, prose(50 + i, 30) + " " + prose(7, 50), "a") for i in range(30)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "Two words", "a"), (203, "two WORDS", "a"), (204, base, "a")]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows)
    assert jaccard.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_similarity_join_leaves_no_shuffle_files(spark):
    def files():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*")}

    earlier, setting = files(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows = [(i, changed(prose(7, 100), [i]), "a") for i in range(20)]
    before = spark.conf.get(setting)
    grouped = jaccard.near_duplicates(spark.createDataFrame(rows, DOCUMENTS))
    until = time.monotonic() + 20  # Spark deletes them in the background
    while files() - earlier and time.monotonic() < until:
        time.sleep(0.1)
    assert files() <= earlier
    assert spark.conf.get(setting) == before
    assert {r.component_id for r in grouped.collect()} == {0}


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    luck = np.random.default_rng(2)
    data = {i: luck.normal(size=8).astype(float).tolist() for i in range(60)}
    data.update({100 + i: data[0] for i in range(20)})
    odd = {200: None, 201: [0.0] * 8, 202: [float("nan")] * 8, 203: [1.0], 204: [None] * 8}
    table = spark.createDataFrame([*data.items(), *odd.items()], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, "vec_id % 50 = 0", k=5).orderBy("query_id", "rank").collect()
    for query in (0, 50, 100):
        far = sorted((float(np.sqrt(((np.array(v) - data[query]) ** 2).sum())), i) for i, v in data.items() if i != query)
        assert [r.vec_id for r in got if r.query_id == query] == [i for _, i in far[:5]]


def test_similarity_join_equals_brute_force_at_a_lower_threshold(spark):
    # Two thirds of the shingles of each pair are common to both, and none of the rarest fifth.
    rows = [(2 * i + j, changed(prose(300 + i, 200), [k + 20 * j for k in (10, 50, 90, 130)]), "a") for i in range(10) for j in (0, 1)]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), similar=60).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows, 60) == {i: i - i % 2 for i in range(20)}


def recall(spark, data, queries, k=10):
    """Share of the true neighbours, by brute force, that are found for each vector number in ``queries``."""
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    asks = f"vec_id in ({', '.join(map(str, queries))})"
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, asks, k=k).collect()}
    far = {q: np.argsort(((data - data[q]) ** 2).sum(axis=1))[1 : k + 1].tolist() for q in queries}
    return np.mean([(q, i) in got for q in queries for i in far[q]])


def test_neighbours_are_found_however_large_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 8)  # so that a small table is many times longer than the shortest stretches
    monkeypatch.setattr(neighbours, "LONGEST", 64)
    data = np.random.default_rng(4).normal(size=(12_000, 32))
    assert recall(spark, data / np.linalg.norm(data, axis=1, keepdims=True), range(0, 12_000, 200)) >= 0.9


def test_neighbours_of_unequal_length_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STRETCH", 8)
    luck = np.random.default_rng(6)
    data = luck.normal(size=(6_000, 6)) * luck.uniform(0.02, 1.5, size=(6_000, 1))
    short = np.argsort((data**2).sum(axis=1))[:600:20].tolist()
    assert recall(spark, data, short) >= 0.9


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", "x" * 9000) for i in range(200)], "page_id long, url string, html string")
    original = fixity.catalogue(pages).checkpoint()
    replica = original.where("page_id != 7").withColumn("digest", F.when(F.col("page_id") == 150, "bad").otherwise(F.col("digest")))
    assert {(r.page_id, r.status) for r in fixity.audit(original, replica).collect()} == {(7, "missing"), (150, "altered")}
    assert fixity.audit(original, original).count() == 0


def test_audit_of_a_replica_with_shifted_records(spark):
    # Made-up pages: one is lost, one cut short, one new; of two with one id, and of two without, the first is lost.
    kept = [(i, "u", "x" * 9000) for i in range(10, 200)] + [(5, "u", "second"), (None, "u", "second")]
    lost = [(7, "u", "lost"), (5, "u", "first"), (None, "u", "first")]
    schema = "page_id long, url string, html string"
    original = fixity.catalogue(spark.createDataFrame([*kept, *lost, (8, "u", "whole page")], schema)).checkpoint()
    replica = fixity.catalogue(spark.createDataFrame([*kept, (8, "u", "whole"), (6, "u", "new")], schema)).checkpoint()
    got = fixity.audit(original, replica).collect()
    assert sorted((r.page_id or 0, r.status) for r in got) == [
        (0, "missing"), (5, "missing"), (6, "unexpected"), (7, "missing"), (8, "altered"),
    ]
    offsets = {r.page_id: r.offset for r in original.collect()} | {r.page_id: r.offset for r in replica.where("page_id = 6").collect()}
    assert all(r.offset == offsets[r.page_id] for r in got if r.page_id in (6, 7, 8))


def test_equal_archives_are_known_by_their_roots(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "u", "x" * 9000) for i in range(90)] + [(None, None, None)] * 2, "page_id long, url string, html string")
    monkeypatch.delattr(fixity, "_placed")  # records are not matched when the roots agree
    assert fixity.audit(fixity.catalogue(pages), fixity.catalogue(pages.repartition(5))).count() == 0
    assert fixity.audit(fixity.catalogue(pages.limit(0)), fixity.catalogue(pages.limit(0))).count() == 0


def test_audit_with_one_empty_archive_or_a_late_difference(spark):
    pages = spark.createDataFrame([(i, "u", "x" * 90_000) for i in range(60)], "page_id long, url string, html string")
    whole = fixity.catalogue(pages).checkpoint()
    assert {r.status for r in fixity.audit(whole, fixity.catalogue(pages.limit(0))).collect()} == {"missing"}
    assert fixity.audit(fixity.catalogue(pages.limit(0)), whole).where("status = 'unexpected'").count() == 60
    late = fixity.catalogue(pages.where("page_id != 50").withColumn("html", F.when(F.col("page_id") == 55, "cut").otherwise(F.col("html"))))
    assert sorted((r.page_id, r.status) for r in fixity.audit(whole, late).collect()) == [(50, "missing"), (55, "altered")]


def test_stages_keep_documents_that_share_an_id_or_have_none(spark, scratch):
    texts = [prose(900 + i, 40) for i in range(8)]
    ids = [None, None, None, 4, 4, 4, 5, 6]
    rows = [(i, t, "a") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, (None, texts[7], "a"), (4, texts[3], "a")], DOCUMENTS)
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    for given in (docs, spark.read.parquet(f"{scratch}/docs")):
        kept = corpus_pipeline.drop_near_duplicates(spark, given, scratch).collect()
        assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame(rows, DOCUMENTS).collect())
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCUMENTS), scratch).collect()
    assert sorted(r.text for r in mixed) == sorted(texts)  # the only source is taken once as a whole


ODD_LETTERS = " \n\t\r'sabthe();é .,1²日本한\x1c\x85\xa0　🎉▁"


def odd_texts(seed: int, number: int) -> list[str]:
    luck = random.Random(seed)
    return ["".join(luck.choices(ODD_LETTERS, k=luck.randint(0, 50))) for _ in range(number)]


def test_piece_encoder_equals_reference_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, expected = pieces.read_model(path), SentencePieceProcessor(model_file=path)
    luck = random.Random(8)
    known = [p for p in encoder.ids if len(p) > 1]
    texts = odd_texts(1, 3000) + ["a" * 500, *(" " * k for k in range(40)), *(" " * k + "the" for k in range(40))]
    texts += ["".join(luck.choices(known, k=5)) for _ in range(10_000)]
    for text, ids in zip(texts, pieces.CorpusEncoder(encoder, remember=100).encode(texts), strict=True):
        ids = np.frombuffer(ids, np.int32)
        assert ids.tolist() == expected.encode(text)
        assert encoder.decode(ids) == expected.decode(ids.tolist())
    for _ in range(3000):  # any ids, as a model may write them
        ids = luck.choices([*range(1, 400), 28705, *range(30_000, 30_100)], k=luck.randint(0, 12))
        assert encoder.decode(np.array(ids, dtype=int)) == expected.decode(ids)


def test_encoded_pieces_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    long = prose(1, 400_000)
    table = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", "z"), (3, "a b", "z"), (4, long, "z")], "doc_id int, text string, ids string")
    got = pieces.encode_pieces(table, path, end_id=2, decoded=True).collect()
    assert sorted((r.doc_id, r.ids) for r in got if r.doc_id < 4) == [(1, [2]), (2, [2]), (3, [264, 287, 2]), (3, [264, 287, 2])]
    assert [r.decoded == long for r in got if r.doc_id == 4] == [True]
    assert pieces.encode_pieces(table.limit(0), path).count() == 0


def brute_alignment(rows: list[tuple], first: str, second: str) -> list[tuple]:
    """All links of each document by comparing the byte ranges of its tokens, counted over all documents."""
    a_model, b_model = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    found, held = [], Counter()
    for doc_id, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text or "")
        b_bytes = [bytes([i - 3]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            found.append((doc_id, [], [], set(), []))
            continue
        a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()  # one letter stands for one byte
        b_ends = np.cumsum([len(t) for t in b_bytes]).tolist()
        links = [
            (x, y) for x, s, e in zip(a.ids, [0, *a_ends], a_ends) for y, t, f in zip(b, [0, *b_ends], b_ends) if s < f and t < e
        ]
        held.update(set(links))
        found.append((doc_id, a.ids, b, set(a_ends) & set(b_ends), links))
    most = {x: max(n for (z, _), n in held.items() if z == x) for x in {x for x, _ in held}}
    return sorted(
        (d, len(a), len(b), len(ends), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
        for d, a, b, ends, links in found
    )


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_BYTES", 2000)  # many runs
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = [*enumerate(odd_texts(2, 400)), (1000, None), (1001, "<|endoftext|> a"), (1002, " "), (1003, "a;\r\n\r b\r")]
    got = alignment.align_corpus(spark.createDataFrame(rows, "doc_id long, text string"), first, second)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, got.select(names).collect())) == brute_alignment(rows, first, second)
    assert alignment.align_corpus(got.limit(0).select("doc_id", F.lit("").alias("text")), first, second).count() == 0
    chunks = alignment.Aligner(first, second).align(["one two"])[0]
    twice = alignment.align_corpus(spark.createDataFrame([(1, "one two")] * 2, "doc_id long, text string"), first, second)
    groups = ";".join(c.groups for c in chunks)
    assert groups == "530|624;734|989"
    assert [(r.groups_sha256, r.n_best, r.count_sum) for r in twice.collect()] == [(hashlib.sha256(groups.encode()).hexdigest(), 2, 4)] * 2


def brute_variants(counts: dict[str, int]) -> dict[str, tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        found[word] = (n, len(others), form)
    return found


def test_spelling_variants_equal_brute_force(spark):
    luck = random.Random(3)
    counts = {"".join(luck.choices("aabé", k=luck.randint(6, 8))): luck.choice([5, 6, 30, 31, 200, 1000]) for _ in range(700)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rareword",)] * 4 + [("short",)] * 9 + [(None,), ("",)]
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    expected = brute_variants(counts)
    assert {w: (r.n, r.n_near, r.form) for w, r in got.items()} == expected
    for word, row in got.items():
        while expected[word][2]:
            word = expected[word][2]
        assert row.root == word and row.form_n == (counts[row.form] if row.form else None)
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    table = spark.createDataFrame([(1, "Ab-ÀÉx 日本 z9"), (2, None)], "doc_id int, text string")
    assert [r.word for r in spelling.letter_runs(table).collect()] == ["ab", "ÀÉx", "z"]


def test_stages_keep_the_columns_of_documents(spark, scratch):
    names = ["kept", "repetition", "toxic", "p_toxic", "row", "file", "index", "start", "copies", "copy", "_row", "turn", "document"]
    texts = [prose(700 + i, 40) for i in range(6)]
    rows = [(i, t, "a", *[f"own {n}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS}, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/docs")
    for given in (docs, spark.read.parquet(f"{scratch}/docs")):
        for _, stage in corpus_pipeline.STAGES[:4]:
            kept = stage(spark, given, scratch)
            assert kept.columns == docs.columns
            assert sorted(map(tuple, kept.collect())) == rows
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0


def test_rows_made_from_one_file_row_are_documents_of_their_own(spark, scratch):
    texts = [prose(800 + i, 40) for i in range(4)]
    spark.createDataFrame([(1, texts, "a")], "doc_id long, texts array<string>, source string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs").select("doc_id", F.explode("texts").alias("text"), "source")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        assert sorted(r.text for r in stage(spark, docs, scratch).collect()) == sorted(texts)


def test_packed_ids_equal_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*enumerate(odd_texts(5, 200)), (900, None), (901, "<|endoftext|>"), (902, prose(3, 3000))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = packed_ids.read_packed(spark, packed_ids.write_packed(table, path, end_id=2))
    assert sorted(map(tuple, got.select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == expected
    assert packed_ids.read_packed(spark, packed_ids.write_packed(table.limit(0), path, end_id=2)).count() == 0


def test_repeated_ids_keep_the_bound_of_the_labelled_sample(spark):
    documents = spark.createDataFrame([(1, f"text {i}", "a") for i in range(50)], DOCUMENTS)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1)], "doc_id long, toxic int")
    assert toxicity._labelled(documents, labels, ["toxic"], 2).count() <= 2
