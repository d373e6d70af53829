"""Finding documents that quote or paraphrase benchmark items.

Latent semantic retrieval: overlapping passages of all documents are TF-IDF vectors over
the benchmark's words; a randomised SVD, computed where the passages are, gives the
directions in which they differ; passages close to an item in that space are then held against it
word by word, by longest common subsequence and by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, raw_bytes, releasing, row_key, slices
from leadlens.llm.near_copies import lower_words

PASSAGE, STEP = 64, 24
#: Benchmark items searched for at a time: bounds what is broadcast.
BLOCK = 1000
#: Directions of the latent space.
RANK = 256
#: Text that is projected at a time: each benchmark word in it takes a row of RANK numbers.
SLICE_BYTES = 1_000_000
#: A word found more often than in this share of the passages says nothing about where a passage comes from.
COMMON = 0.02
#: ... unless it is among so many rarest ones of an item.
KEPT_WORDS = 12
MIN_COSINE = 0.35
#: Share of an item's words found in order; the lower one holds if its answer is found too.
QUOTED, PARAPHRASED = 0.6, 0.4
#: How much an item weighs in the decomposition against a passage.
ITEM_WEIGHT = 100.0
#: The words of an item's last sentence serve as its answer, up to so many.
ANSWER_WORDS = 8

MATCHES = "doc_id long, item_id long, cosine double, common_share double, answer_found boolean"


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``b`` at once in the bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(b)) - 1
    for word in a:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(b) - row.bit_count()


def passages(first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and end of all passages: together they hold every word, and with a
    ``step`` below ``PASSAGE`` they overlap."""
    n = np.diff(first)
    counts = np.where(n > 0, 1 + -(-np.maximum(n - PASSAGE, 0) // step), 0)
    text = np.repeat(np.arange(len(n)), counts)
    start = first[text] + step * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    return text, start, np.minimum(start + PASSAGE, first[text + 1])


class Vocabulary:
    """Finds benchmark words among many words; few others get past a bitmap of hash prefixes."""

    def __init__(self, words: np.ndarray, useful: np.ndarray | None = None):
        self.numbers = np.flatnonzero(useful) if useful is not None else np.arange(len(words))
        self.words = words[self.numbers]
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[self.words >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are in the vocabulary, and their numbers."""
        places = np.flatnonzero(self.prefixes[words >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, words[places]), max(len(self.words) - 1, 0))
        good = self.words[at] == words[places]
        return places[good], self.numbers[at[good]]


class PassageTerms:
    """The benchmark words in each passage of a slice of texts, passage by passage."""

    def __init__(self, part: pa.RecordBatch, vocabulary: Vocabulary, step: int):
        self.words, self.first = lower_words(*raw_bytes(part.column("text").fill_null("")))
        self.text, self.start, self.end = passages(self.first, step)
        found, terms = vocabulary.find(self.words)
        low, high = np.searchsorted(found, self.start), np.searchsorted(found, self.end)
        self.sizes = high - low
        ends = np.cumsum(self.sizes)
        self.terms = terms[np.repeat(low - (ends - self.sizes), self.sizes) + np.arange(ends[-1] if len(ends) else 0)]


def project(terms: np.ndarray, sizes: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sums of the terms' rows of ``basis`` for each non-empty passage.

    The first terms of all passages are added at once, then the second ones, and so on;
    longer groups than a passage are summed in pieces."""
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return basis[:0]
    pieces = -(-sizes // PASSAGE)
    if pieces.max() > 1:
        parts = np.full(pieces.sum(), PASSAGE)
        parts[np.cumsum(pieces) - 1] = sizes - PASSAGE * (pieces - 1)
        return project(np.arange(len(parts)), pieces, project(terms, parts, basis))
    order = np.argsort(-sizes, kind="stable")
    at = (np.cumsum(sizes) - sizes)[order]
    sums = basis[terms[at]]
    for i, n in enumerate(np.searchsorted(-sizes[order], -np.arange(1, sizes.max())), 1):
        sums[:n] += basis[terms[at[:n] + i]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


class Items:
    """A block of benchmark items as word lists, their vocabulary, and the passages they are searched for by."""

    def __init__(self, rows: list):
        self.ids = [r["item_id"] for r in rows]
        words, first = lower_words(*raw_bytes(pa.array([r["text"] or "" for r in rows], pa.string())))
        self.words = [words[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
        self.answers = []
        for r, own in zip(rows, self.words, strict=True):
            last = len(((r["text"] or "").rstrip(" .!?\n").replace("\n", ". ").rpartition(". ")[2]).split())
            self.answers.append(own[-min(last, ANSWER_WORDS):] if own else [])
        self.vocabulary = np.unique(words) if len(words) else np.zeros(1, np.uint64)
        self.terms = np.searchsorted(self.vocabulary, words)
        self.item, start, end = passages(first, PASSAGE)
        self.sizes, self.offsets = end - start, start - first[self.item]


def term_weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse frequency of each vocabulary word over all documents; 0 for common words."""
    vocabulary = Vocabulary(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(vocabulary.words), np.int64), 0
        for part in slices(batches):
            words, _ = lower_words(*raw_bytes(part.column("text").fill_null("")))
            counts += np.bincount(vocabulary.find(words)[1], minlength=len(counts))
            total += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(counts))), pa.array(np.append(total, counts))],
                                         names=["term", "n"])

    rows = docs.select("text").mapInArrow(releasing(count), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(len(vocabulary.words) + 1)
    for r in rows:
        n[r["term"] + 1] = r["n"]
    n[0] /= PASSAGE
    kept = n[1:] <= max(COMMON * n[0], 20)
    for end, size in zip(np.cumsum(items.sizes), items.sizes, strict=True):
        own = items.terms[end - size:end]  # an item keeps its rarest words, however often it is quoted
        kept[own[np.argsort(n[1:][own], kind="stable")[:KEPT_WORDS]]] = True
    return np.where(kept, np.log1p((n[0] + 1) / (n[1:] + 1)), 0).astype(np.float32)


def latent_basis(docs: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Randomised SVD: an orthonormal basis of the directions (vocabulary x rank) that hold
    most of the TF-IDF matrix of all passages and the items.

    Each task multiplies its passages A with random directions R and sends only the
    product A'(AR), whose size is that of the vocabulary; Spark adds these up by word."""
    vocabulary, rank = items.vocabulary, min(RANK, len(items.vocabulary))
    start = np.random.default_rng(11).standard_normal((len(vocabulary), rank)).astype(np.float32)
    weighted = start * weights[:, None]
    useful = Vocabulary(vocabulary, weights > 0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(vocabulary), rank), np.float32)
        for part in slices(batches, most=SLICE_BYTES):
            p = PassageTerms(part, useful, PASSAGE)
            add_products(total, p.terms, p.sizes, weighted)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.FixedSizeListArray.from_arrays(pa.array(total[some].reshape(-1)), rank).cast(pa.list_(pa.float32()))],
            names=["term", "row"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for term, row in zip(b.column("term").to_pylist(), b.column("row"), strict=True):
                sums[term] = sums.get(term, 0) + row.values.to_numpy()
        yield pa.RecordBatch.from_pylist([{"term": t, "row": r} for t, r in sums.items()],
                                         pa.schema([("term", pa.int64()), ("row", pa.list_(pa.float32()))]))

    schema = "term long, row array<float>"
    rows = docs.select("text").mapInArrow(releasing(multiply), schema).repartition("term").mapInArrow(releasing(add_up), schema).toArrow()
    total = np.zeros((len(vocabulary), rank), np.float32)
    for term, row in zip(rows["term"].to_pylist(), rows["row"], strict=True):
        total[term] = row.values.to_numpy()
    own = np.zeros_like(total)
    add_products(own, items.terms, items.sizes, weighted)
    basis, _ = np.linalg.qr(weights[:, None] * (total + ITEM_WEIGHT * own))
    return basis.astype(np.float32)


def add_products(total: np.ndarray, terms: np.ndarray, sizes: np.ndarray, directions: np.ndarray) -> None:
    """Adds, to the row of every term, the projections of the passages that hold it."""
    if len(terms):
        projected = project(terms, sizes, directions)
        full = sizes[sizes > 0]
        holders = np.repeat(np.arange(len(full)), full)[np.argsort(terms, kind="stable")]
        found, counts = np.unique(terms, return_counts=True)
        total[found] += project(holders, counts, projected)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item (``item_id``, ``text``) that it holds.

    ``cosine`` is the best passage's in latent space, ``common_share`` the share of the item's words found
    in order there, ``answer_found`` whether the item's last words stand there in a row. A match has a share of
    0.6, or 0.4 with the answer. The benchmark is the query set and is searched
    for in blocks of 1,000 items. Texts without words, also null ones, match nothing; repeated rows
    give repeated matches; an empty benchmark or table gives no rows; further columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    block: list = []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            found, block = found.unionByName(search(docs, Items(block))), []
    return found.unionByName(search(docs, Items(block))) if block else found


def search(docs: DataFrame, items: Items) -> DataFrame:
    """The matches of one block of items."""
    weights = term_weights(docs, items)
    basis = latent_basis(docs, items, weights) * weights[:, None]
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    vectors = unit(project(items.terms, items.sizes, basis))
    useful = Vocabulary(items.vocabulary, weights > 0)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=SLICE_BYTES):
            p = PassageTerms(part, useful, STEP)
            cosines = unit(project(p.terms, p.sizes, basis)) @ vectors.T
            passage, piece = np.nonzero(cosines >= MIN_COSINE)
            best: dict[tuple[int, int], tuple[float, float, bool]] = {}
            where = np.flatnonzero(p.sizes)[passage]
            for at, i, offset, cosine in zip(where.tolist(), items.item[piece].tolist(), items.offsets[piece].tolist(),
                                             cosines[passage, piece].tolist(), strict=True):
                text, own, answer = int(p.text[at]), items.words[i], items.answers[i]
                # What the passage cuts off stands beside it, as does the rest of a long item.
                low = max(int(p.start[at]) - offset - STEP, int(p.first[text]))
                high = min(int(p.end[at]) + max(len(own) - offset - PASSAGE, 0) + STEP, int(p.first[text + 1]))
                words = p.words[low:high]
                share = common_subsequence(words.tolist(), own) / len(own)
                has_answer = share >= PARAPHRASED and words.tobytes().find(np.array(answer, np.uint64).tobytes()) >= 0
                if share >= QUOTED or has_answer:
                    best[text, i] = max(best.get((text, i), (0, 0, False)), (share, cosine, has_answer))
            ids = part.column("doc_id").cast(pa.int64()).to_pylist()
            rows = [{"doc_id": ids[t], "item_id": items.ids[i], "cosine": c, "common_share": s, "answer_found": a}
                    for (t, i), (s, c, a) in best.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()),
                ("common_share", pa.float64()), ("answer_found", pa.bool_())]))

    return docs.select("doc_id", "text").mapInArrow(releasing(match), MATCHES)


def load_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ``benchmark`` table (item_id, text) under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/benchmark.parquet")


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """All benchmark items under ``base`` that its documents hold."""
    return find_leaks(load_documents(spark, base), load_benchmark(spark, base))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, whose text holds no benchmark item."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), row_key().alias("_key"))
    leaked = find_leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_key"))
    return rows.join(leaked.distinct(), "_key", "left_anti").select("_row.*")
