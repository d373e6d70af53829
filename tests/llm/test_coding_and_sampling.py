"""Byte-pair coding, importance resampling and source divergence against plain Python, on odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from leadlens.llm import byte_pairs, source_divergence, target_resampling

SCHEMA = "doc_id long, text string, lang string, source string, ids string, rank string, weight string, term string"


def table(spark, rows):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    words = ["Zeta", "ÄPFEL", "äpfel", "don't", "x1", "42", "été", "日本語", "a_b", "\x00", "🙂", "<|endoftext|>", "  ", "\n", "KÖln", "mid-way"]
    texts = [" ".join(r.choices(words, range(1, 17), k=r.randrange(60))) for _ in range(120)]
    made = [(i, t, r.choice(["de", "fr", None]), r.choice(["web", "web", "web", "news", "\x01", None])) for i, t in enumerate(texts)]
    return [*made, (500, None, "it", "web"), (501, "", "it", "news"), (502, "word " * 300_000 + "end", "de", "web"),
            (503, "b" * 3000, "fr", "web"), (7, texts[7], "de", "web"), (7, texts[7], "de", "web"), (None, texts[8], None, None)]


def small_letters(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("by_word", [True, False])
def test_ids_are_those_of_the_rank_file(spark, rows, by_word):
    ranks = byte_pairs.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    definition = byte_pairs.tokenizer_from_ranks(ranks)
    tokens = byte_pairs.encode_texts(table(spark, rows).repartition(3), definition, by_word)
    got = byte_pairs.decode_ids(tokens, definition).collect()
    found = Counter((g.doc_id, tuple(g.ids), bytes(g.decoded), g.text) for g in got)
    assert found == Counter((d, tuple(plain.encode_ordinary(t or "")), (t or "").encode(), t or "") for d, t, *_ in rows)


def test_overlapping_merges_take_the_left_pair():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"ab": 257, b"ba": 258, b"aba": 259, b"aaa": 260, b"abab": 261}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    work = byte_pairs.ByteCoder(byte_pairs.tokenizer_from_ranks(ranks))
    r = random.Random(1)
    for text in ("".join(r.choices("ab", k=n)) for n in range(1, 60) for _ in range(20)):
        assert work.encode(pa.array([text]))[0].tolist() == plain.encode_ordinary(text)


def test_pieces_cut_within_characters(spark):
    text = "a🙂é日本 🙃"
    definition = byte_pairs.tokenizer_from_ranks({bytes([b]): b for b in range(256)})  # every byte is a token
    tokens = byte_pairs.encode_texts(table(spark, [(1, text, None, None)]), definition).first()
    assert tokens.ends == [len(text.encode()[:i + 1].decode(errors="replace")) for i in range(len(text.encode()))]
    for cut in range(len(tokens.ids) + 1):
        pieces = spark.createDataFrame([(0, tokens.ids[:cut]), (1, tokens.ids[cut:])], "doc_id long, ids array<int>")
        a, b = byte_pairs.decode_ids(pieces, definition).orderBy("doc_id").collect()
        split = bytes(a.tail) + bytes(b.head)
        assert a.text + split.decode() + b.text == text and len(split.decode()) <= 1 and not a.head and not b.tail


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, rows, longest):
    def buckets(text):
        w = WORDS.findall(small_letters(text))
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)], len(w)

    target = [(1, "äpfel 42 42 été x1", None, None), (2, None, None, None)]
    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(buckets(text)[0])
    for _, text, *_ in target:
        t.update(buckets(text)[0])
    size, aim = sum(s.values()) + 50, sum(t.values()) + 50
    gain = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in range(50)]
    expected = []
    for d, text, *_ in rows:
        found, n = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"5:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        expected.append((n, d, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((e for e in expected if e[0] >= 20), key=lambda e: (-e[4], e[1] is None, e[1]))
    drawn = Counter((*e, r) for r, e in enumerate(fit[:30 * len(fit) // 100], 1))
    rest = Counter((*e, None) for e in (Counter(expected) - Counter(d[:-1] for d in drawn.elements())).elements())
    got = target_resampling.resample(table(spark, rows).repartition(5), table(spark, target), longest, 50, percent=30, seed=5)
    assert Counter((g.n_words, g.doc_id, g.n_features, g.weight, g.score, g["rank"]) for g in got.collect()) == drawn + rest


def test_source_divergences(spark, rows):
    words = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = Counter(words.findall(small_letters(text)))
        documents[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    expected = set()
    for lang, seen in documents.items():
        kept = [w for w, n in seen.items() if n >= 15]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())  # the whole language
        p = {s: {w: 1 + 10 ** 9 * (c[w] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for w in kept} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in own if o not in (s, None)]
            terms = [(p[None][w] - p[s][w], w) for w in kept if own[s][w] and p[s][w] > p[None][w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 3)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:most]
                expected |= {(lang, s, part, item, -value, r) for r, (value, item) in enumerate(ranked, 1)}
    got = source_divergence.source_divergences(table(spark, rows).repartition(6), 15, 3).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(g.part == "pair" and g.value == 0 and g.lang == "it" for g in got)


def test_shares_of_very_large_counts():
    counts, wholes = np.array([5, 3 * 10 ** 14 + 7, 8 * 10 ** 15]), np.array([10 ** 15 + 1, 10 ** 15 + 1, 9 * 10 ** 15])
    assert source_divergence.shares(counts, wholes).tolist() == [
        1 + 10 ** 9 * c // w for c, w in zip(counts.tolist(), wholes.tolist(), strict=True)]


def test_empty_tables(spark, rows):
    none = table(spark, [])
    definition = byte_pairs.tokenizer_from_ranks({bytes([b]): b for b in range(256)})
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, definition), definition).collect() == []
    assert target_resampling.resample(none, none).collect() == []
    assert source_divergence.source_divergences(none).collect() == []
    assert target_resampling.resample(table(spark, rows[:5]), none, percent=100, least_words=0).where("rank > 0").count() == 5
