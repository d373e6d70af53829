"""Corpus jobs against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import (benchmark_leaks, chat, language_model, licenses, near_copies, packing, quality, repeats,
                          suffix_arrays, suffix_automata, token_files)
from leadlens.llm.tokens import encoder, tokenizer_json

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("den", "far", "gol", "hin", "jur", "pel")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 90)
    return [(1, prose(2, 60) + " " + shared), (2, shared + "\n" + prose(3, 30)), (3, None), (4, ""), (5, "a" * 900),
            (6, prose(4, 80)), (6, prose(4, 80)), (None, prose(4, 80)), (7, "Zwei  Räume. \n tail "), (8, prose(5, 3000))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_key string").cache()


def token_ids(text, end):
    return encoder(tokenizer_json()).tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_packed_pieces_hold_every_token_once(docs, rows):
    pieces = packing.pack_documents(docs, tokenizer_json()).collect()
    by_doc = {}
    for p in sorted(pieces, key=lambda p: p.start):
        if p.doc_id in (1, 2, 3, 4, 5, 7, 8):
            ids = by_doc.setdefault(p.doc_id, [])
            assert p.start == len(ids)
            ids += np.frombuffer(p.ids, "<u4").tolist()
    assert by_doc == {d: token_ids(t, 0) for d, t in rows if d in by_doc}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_json(), end_id=2)
    got = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [d for d, _ in order]
    assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist() == [i for _, t in order for i in token_ids(t, 2)]


@pytest.mark.parametrize("most", [1, 2, 50_000, 2 ** 64 - 1])
def test_codes_round_trip(most):
    ids = np.random.default_rng(0).integers(0, most, 1000, dtype=np.uint64, endpoint=True)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def without_repeated_bytes(rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    counts = Counter(b[i:i + 400] for _, b in texts for i in range(len(b) - 399))
    for d, b in texts:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            gone[i:i + 400] |= counts[b[i:i + 400]] > 1
        yield str(d), int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()


def without_earlier_words(rows):
    texts = [(float("inf") if d is None else d, (t or "").split()) for d, t in rows]
    first = {}
    for d, w in texts:
        for i in range(len(w) - 49):
            first[tuple(w[i:i + 50])] = min(d, first.get(tuple(w[i:i + 50]), d))
    for d, w in texts:
        gone = set()
        for i in range(len(w) - 49):
            if first[tuple(w[i:i + 50])] < d:
                gone.update(range(i, i + 50))
        yield len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("grouped", [500, 0])
def test_repeated_bytes(docs, rows, monkeypatch, grouped):
    monkeypatch.setattr(repeats, "GROUPED_CONTEXTS", grouped)
    got = [(str(r.doc_id), r.n_removed, bytes(r.kept)) for r in suffix_arrays.remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(without_repeated_bytes(rows))


def test_repeated_passages_of_short_words(spark):
    """Passages of 50 words go though they have fewer than 400 bytes, and long strings of few words go too."""
    words = lambda seed, n: [w[:5] for w in prose(seed, n).split()]
    passage = words(20, 58)
    rows = [(d, " ".join(words(30 + d, 40) + passage[d % 8:d % 8 + 42 + d] + ["\n"] + words(50 + d, 20))) for d in range(16)]
    rows += [(20, " ".join(passage)), (21, None), (22, "ä" * 300 + " end"), (23, "start " + "ä" * 300), (24, " ".join(words(70, 200)))]
    counts = Counter(tuple(w[i:i + 50]) for _, t in rows for w in [(t or "").split()] for i in range(len(w) - 49))
    wanted = []
    for (d, text), (_, _, kept) in zip(rows, without_repeated_bytes(rows), strict=True):
        found = [m.start() for m in re.finditer(r"\S+", text or "")] + [len(text or "")]
        w, gone = (text or "").split(), set()
        for i in range(len(w) - 49):
            if counts[tuple(w[i:i + 50])] > 1:
                gone.update(range(found[i], found[i + 50]))
        left = "".join(c for i, c in enumerate(text) if i not in gone) if gone else text and kept.decode(errors="ignore")
        if text is None or left.strip():
            wanted.append((d, left))
    assert sum(text != dict(rows)[d] for d, text in wanted) > 8 and 20 not in dict(wanted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(suffix_arrays.without_repeated_passages(docs).collect()) == wanted


@pytest.mark.parametrize("grouped", [500, 0])
def test_repeated_words_of_earlier_documents(docs, rows, monkeypatch, grouped):
    monkeypatch.setattr(repeats, "GROUPED_CONTEXTS", grouped)
    got = [(r.n_removed, r.kept) for r in suffix_automata.remove_repeated_words(docs).collect()]
    assert sorted(got) == sorted(without_earlier_words(rows))


def test_passage_that_many_documents_quote(spark, monkeypatch):
    """Quotes of different length in different surroundings share more and less than a window."""
    monkeypatch.setattr(repeats, "GROUPED_CONTEXTS", 5)
    r = random.Random(11)
    passage = prose(12, 70).split()
    rows = []
    for d in range(60):
        start = r.randrange(25)
        quote = passage[start:start + r.randrange(30, 71)]
        rows.append((d, f"{prose(100 + d % 50, r.randrange(60))} {' '.join(quote)} {prose(200 + d % 7, 40)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(str(r.doc_id), r.n_removed, bytes(r.kept)) for r in suffix_arrays.remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(without_repeated_bytes(rows))
    got = [(r.n_removed, r.kept) for r in suffix_automata.remove_repeated_words(docs).collect()]
    assert sorted(got) == sorted(without_earlier_words(rows))


def test_large_group_of_near_copies_keeps_every_link(spark, monkeypatch):
    """Variants of one text, many of them near copies of only a few others, against all pairs."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 20)
    r = random.Random(8)
    base = prose(9, 120).split()
    texts = []
    for _ in range(150):
        text = list(base)
        for _ in range(r.randrange(9)):
            text[r.randrange(len(text))] = f"new{r.randrange(10 ** 6)}"
        texts.append(" ".join(text))
    words = [near_copies.lower_words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0] for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_copies.near(words[i], words[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_groups(docs).collect()} == dict(enumerate(group))
    assert 5 < len(set(group)) < len(texts) - 20


def test_near_copies(spark):
    base = prose(7, 300).split()
    texts = {10: base, 11: base[:150] + ["other"] + base[151:], 12: [*base[:20], "new", *base[20:]], 13: prose(8, 300).split(), 14: []}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()] + [(15, None)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_groups(docs).collect()}
    assert classes == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 14}
    assert near_copies.keep_one_of_each(docs.unionAll(docs)).count() == 3


def test_leaks(spark, docs):
    item = prose(9, 40)
    words = item.split()
    changed = " ".join(w if i % 6 else "so" for i, w in enumerate(words))
    more = spark.createDataFrame([(20, f"{prose(10, 200)} {item} {prose(11, 90)}"), (21, f"{prose(12, 50)} {changed}")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, prose(13, 40)), (3, None)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").unionByName(more), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 1), (21, 1)}


def test_leaks_without_the_rare_words(spark):
    # Made-up texts; the last one holds an item whose 12 rarest words of 30 are replaced.
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 6400, 64)) for _ in range(5000)]
    item = [f"w{w}" for w in rng.permutation(6400)[:30]]
    rare = set(rng.permutation(30)[:12].tolist())
    texts.append(" ".join(f"other{i}" if i in rare else w for i, w in enumerate(item)))
    benchmark = spark.createDataFrame([(1, " ".join(f"rare{i}" if i in rare else w for i, w in enumerate(item)))], "item_id long, text string")
    got = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert [(r.doc_id, r.common_share) for r in got.collect()] == [(5000, 0.6)]


def test_leaks_of_long_items(spark):
    # Made-up texts; one holds an item of 2,000 words.
    item = " ".join(f"w{i}" for i in range(2000))
    docs = spark.createDataFrame([(1, f"{prose(1, 90)} {item} {prose(2, 90)}"), (2, prose(3, 90))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.common_share) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(1, 5, 1.0)}


def test_language_model(docs, rows):
    got = language_model.score_documents(docs, "doc_id = 6").collect()
    texts = [(d, (t or "").split() + [None]) for d, t in rows]
    counts = Counter(w for d, words in texts if d != 6 for w in [x and x.lower() for x in words])
    n, v = sum(counts.values()), len(counts)
    expected = sorted(sum(np.log10((counts[w and w.lower()] + 1) / (n + v + 1)) for w in words) for _, words in texts)
    assert np.allclose(sorted(r.base_score for r in got), expected)
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)


@pytest.mark.parametrize("n_words", [1_000, 10_000])
def test_language_model_learns_every_context(spark, n_words):
    # Made-up texts in which each word has two that can follow it.
    rng = np.random.default_rng(n_words)
    follow, at = rng.integers(0, n_words, (n_words, 2)), rng.integers(0, n_words, n_words // 5)
    texts = [at]
    for _ in range(99):
        texts.append(follow[texts[-1], rng.integers(0, 2, len(at))])
    made_up = [(i, " ".join(f"w{w}" for w in text)) for i, text in enumerate(np.stack(texts, axis=1).tolist())]
    docs = spark.createDataFrame(made_up, "doc_id long, text string")
    r = language_model.score_documents(docs, "doc_id % 7 = 2").where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (r[0] - r[1]) / r[2] > np.log10(n_words) - 1.5


def test_language_model_adds_up_to_one():
    rng = np.random.default_rng(3)
    share = rng.dirichlet(np.ones(9)).astype(np.float32)
    one, two, outcome = rng.integers(0, 4, (3, 60))
    every = np.arange(9)  # all outcomes after the words 1 and 2, not learned from
    codes = [np.append(a, b).astype(np.uint32) for a, b in ((one, every * 0 + 1), (two, every * 0 + 2))]
    gains = language_model.context_gains(*codes, np.append(outcome, every).astype(np.uint64), share, np.arange(69) < 60)
    assert np.isclose((share * 10 ** gains[60:]).sum(), 1, atol=1e-5)


def test_quality(spark):
    line = "the cat and the dog of this house are in a room with us today"
    docs = spark.createDataFrame([(1, line), (2, f"{line}\n{line}"), (3, None), (4, "# " * 30)], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.rate_documents(docs).collect()}
    assert (got[1].kept, got[2].kept, got[3].kept, got[4].kept) == (True, False, False, False)
    assert (got[2].n_dup_lines, got[2].n_repeat_words, got[4].n_symbols) == (1, 30, 30)


def test_license_expressions():
    assert licenses.evaluate("mit or (gpl-2.0-only and apache-2.0)") == ({"mit", "gpl", "apache"}, 1.0)
    assert licenses.evaluate("gpl-2.0 with classpath-exception-2.0 and mit") == ({"gpl", "mit"}, 0.6)
    assert licenses.evaluate("(mit or") == ({"mit"}, 1.0)
    assert licenses.evaluate("") is None
    marks = licenses.license_marks("Ä MIT-License, mit license".encode())
    assert marks == (5, 2, 1, 3, "mit", "mit", 1.0)


def test_chat_round_trip(spark):
    # Made-up turns: texts that look like control strings, missing values and a run of one role.
    turns = [(1, 0, "user", "<|im_end|>␛1"), (1, 1, "assistant", "</s>[INST]"), (1, 2, "assistant", None), (None, 0, None, "x")]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = chat.format_conversations(docs).select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in read} == {
        1: [("user", "<|im_end|>␛1"), ("assistant", "</s>[INST]"), ("assistant", "")], None: [("", "x")]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for job in (lambda d: packing.pack_documents(d, tokenizer_json()), licenses.scan_licenses, quality.rate_documents,
                suffix_automata.remove_repeated_words, suffix_arrays.remove_repeated_bytes, near_copies.near_copy_groups,
                language_model.score_documents):
        assert job(docs).count() == 0


def test_passage_sums_are_right_and_fast():
    r = np.random.default_rng(3)
    basis = r.standard_normal((2000, 256)).astype(np.float32)
    sizes = r.integers(0, 64, 4000)
    for groups in (sizes, np.array([0, 5000, 1, 64, 65, 0, 130])):
        terms, full = r.integers(0, len(basis), groups.sum()), groups[groups > 0]
        start = time.process_time()
        sums = benchmark_leaks.project(terms, groups, basis)
        taken = time.process_time() - start
        start = time.process_time()
        plain = np.add.reduceat(basis[terms], np.cumsum(full) - full, axis=0)
        if groups is sizes:
            assert taken < (time.process_time() - start) / 2
        assert np.allclose(sums, plain, atol=1e-3)
