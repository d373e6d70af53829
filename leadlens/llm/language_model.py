"""Scoring texts with a hashed maximum-entropy language model of the words before each word.

A word's probability is that of its class, times that of its class within that one, and so on down to a leaf class,
times its share of the leaf's counts. Each step is a softmax over ``CLASSES`` classes with
hashed features: the word before, the two before, and the one before last alone. The texts' words are
dealt out by the word before, so each task updates the weights of its own words from all that follows them, and scores
in the same place; no task holds the whole model, whose weights grow with the texts. Every text ends with an end token
that counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, mix, raw_bytes, releasing, slices, stored, with_row_key
from leadlens.llm.near_copies import lower_words

#: Classes that each softmax tells apart, and rows of its weights worked on at a time.
CLASSES, BLOCK_ROWS = 16, 8192
#: Counts added to those found with a feature, by what is expected without it.
WORD_PRIOR, SKIP_PRIOR, PAIR_PRIOR = 2, 8, 2
#: Part of its full step that the word before last makes.
SKIP_STEP = 0.5
#: Frequent words, told apart by all tasks; the other words' counts are joined.
SENT_WORDS = 200_000
#: Leaf classes of one word, and those that the other words share: a 128th of all words, between these bounds.
FEWEST_LEAVES, MOST_LEAVES = 1 << 15, 1 << 19
#: Words to a shared leaf in small vocabularies; within it each has its share by exact counts.
SHARED_LEAF = 4
#: Words that a task holds before it passes them or their counts on.
COUNTED_WORDS = 3_000_000
#: Words that are learned from at a time, and those of one context that stay together.
BUCKET_WORDS, CONTEXT_WORDS = 1_000_000, 400_000
#: One text in so many is searched for very frequent pairs of words.
SAMPLED = 64
RARE = np.uint32(1 << 31)
END = np.uint64(0x5851F42D4C957F2D)
PARTS = "row_key long, word long, n_tokens long, n_known long, count_score double"
DEALT = "bucket int, chunk long, row_keys binary, n int, words binary"
GAINS = "chunk long, row_keys binary, texts binary, gains binary"


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with its end token, and the texts' first tokens."""
    words, first = lower_words(*raw_bytes(part.column("text")))
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def before(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token and the one before that; before a text's start stand end tokens."""
    one, two = np.append(END, words[:-1]), np.append(np.full(2, END), words[:-2])[:len(words)]
    starts = first[:-1]
    one[starts] = two[starts] = END
    two[(starts + 1)[starts + 1 < first[1:]]] = END
    return one, two


class Words:
    """The frequent words with their counts, and each leaf class's share of all words. The most
    frequent words have leaves of their own; the others share leaves by hash."""

    def __init__(self, counts: DataFrame):
        frequent = counts.orderBy(F.desc("c"), "word").limit(SENT_WORDS).toArrow()
        self.by_rank = frequent["c"].to_numpy()
        words = frequent["word"].to_numpy()
        self.rank = np.argsort(words).astype(np.uint32)
        self.sorted = words[self.rank]
        n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
        self.tokens, self.distinct = n, v
        most = min(max(FEWEST_LEAVES, 1 << (v // 128).bit_length()), MOST_LEAVES)
        self.single = min(len(words), most)
        self.shared = min(1 << max(0, (v - self.single) // SHARED_LEAF).bit_length(), most)
        leaf = F.shiftrightunsigned("word", 32).bitwiseAND(F.lit(self.shared - 1))
        sizes = counts.groupBy(leaf.alias("g")).agg(F.sum(F.col("c") + 1).alias("n")).toArrow()
        rest = np.ones(self.shared)  # one for the unknown words of each leaf
        rest[sizes["g"].to_numpy()] += sizes["n"].to_numpy()
        hashed = (words.view(np.uint64) >> np.uint64(32)).astype(np.int64) & self.shared - 1
        np.subtract.at(rest, hashed, self.by_rank + 1)
        others = np.arange(self.single, len(words))
        np.add.at(rest, others & self.shared - 1, self.by_rank[others] + 1)
        self.total = n + v + self.shared
        self.share = (np.append(self.by_rank[:self.single] + 1, rest) / self.total).astype(np.float32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and a code for each: its rank, or bits of its hash."""
        codes = (words >> np.uint64(32)).astype(np.uint32) | RARE
        if not len(self.sorted):
            return np.zeros(len(words), bool), codes
        signed = words.view(np.int64)
        at = np.minimum(np.searchsorted(self.sorted, signed), len(self.sorted) - 1)
        known = self.sorted[at] == signed
        return known, np.where(known, self.rank[at], codes)

    def outcomes(self, codes: np.ndarray) -> np.ndarray:
        """The leaf of each code, as a place in ``share``."""
        return np.where(codes < self.single, codes, self.single + (codes & np.uint32(self.shared - 1))).astype(np.uint64)


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def numbered(keys: np.ndarray) -> np.ndarray:
    """For each of the ``keys``, which run of equal ones it stands in."""
    return np.cumsum(np.append(False, keys[1:] != keys[:-1]), dtype=np.int64)


def class_gains(node: np.ndarray, one: np.ndarray, two: np.ndarray, child: np.ndarray, plain: np.ndarray,
                learned: np.ndarray) -> np.ndarray:
    """How much likelier each token's class ``child`` is within ``node`` after the words before it than anywhere.

    A softmax over the node's classes with a row of weights for each hashed feature: the word before, the one before
    last (a skip feature), and both. Weights start at zero, where the classes have their ``plain`` shares. Each
    update moves them by the log of the counts found over those expected so far, both with a prior: first
    the word before, then the skip feature by a part of that step, then the pairs."""
    feature = mix(node << np.uint64(32) | one) >> np.uint64(32) << np.uint64(32)
    key = feature | mix(two + np.uint64(1)) >> np.uint64(32)
    order = np.argsort(key)
    key, node, child, weight = key[order], node[order].astype(np.int64), child[order], learned[order].astype(np.float32)
    begin = starts_of(key)
    row, bounds = numbered(key), np.append(begin, len(key))
    table = lambda group, n: np.bincount(group * CLASSES + child, weight, n * CLASSES).astype(np.float32).reshape(n, CLASSES)
    by_word = numbered(key[begin] >> np.uint64(32))
    words = starts_of(by_word)
    found = table(by_word[row], len(words))
    after_word = (found + WORD_PRIOR * plain[node[begin[words]]]) / (found.sum(1, keepdims=True) + WORD_PRIOR)

    skip = mix(node[begin].astype(np.uint64) << np.uint64(32) | two[order[begin]])
    by_skip = np.empty(len(begin), np.int64)
    skips = np.argsort(skip)
    by_skip[skips] = numbered(skip[skips])
    first = skips[starts_of(skip[skips])]
    seen = np.add.reduceat(weight, begin)[:, None]
    expected = np.zeros((len(first), CLASSES), np.float32)
    for s in range(0, len(begin), BLOCK_ROWS):  # small enough for the processor's cache
        here = np.argsort(by_skip[s:s + BLOCK_ROWS]) + s
        at = starts_of(by_skip[here])
        expected[by_skip[here[at]]] += np.add.reduceat(after_word[by_word[here]] * seen[here], at)
    prior = SKIP_PRIOR * plain[node[begin[first]]]
    skip_factor = ((table(by_skip[row], len(first)) + prior) / (expected + prior)) ** np.float32(SKIP_STEP)

    out = np.empty(len(key))
    for s in range(0, len(begin), BLOCK_ROWS):
        e = min(s + BLOCK_ROWS, len(begin))
        p = after_word[by_word[s:e]] * skip_factor[by_skip[s:e]]
        p *= PAIR_PRIOR / p.sum(1, keepdims=True)
        own = slice(bounds[s], bounds[e])
        cell = (row[own] - s) * CLASSES + child[own]
        p += np.bincount(cell, weight[own], p.size).reshape(p.shape)
        p /= seen[s:e] + PAIR_PRIOR
        out[order[own]] = p.reshape(-1)[cell] / plain[node[own], child[own]]
    return out


def context_gains(one: np.ndarray, two: np.ndarray, outcome: np.ndarray, share: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Log10 of how much likelier each outcome is after the words before it than anywhere.

    An outcome's probability is that of its class, times that of its class within that one, and so on; the last
    digit of its number in base ``CLASSES`` names the first class."""
    one, two, outcome = (x.astype(np.uint64) for x in (one, two, outcome))
    gains, nodes = np.zeros(len(one)), 1
    while nodes < len(share):
        whole = np.bincount(np.arange(len(share)) % (nodes * CLASSES), share, nodes * CLASSES).reshape(CLASSES, nodes).T
        plain = (whole / np.maximum(whole.sum(1, keepdims=True), 1e-30) + 1e-12).astype(np.float32)
        node, child = outcome % np.uint64(nodes), (outcome // np.uint64(nodes) % np.uint64(CLASSES)).astype(np.int64)
        gains += np.log10(class_gains(node, one, two, child, plain, learned))
        nodes *= CLASSES
    return gains


def packed(columns: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, equal bytes of each column side by side."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int, n: int) -> np.ndarray:
    """What ``packed`` was given."""
    planes = np.frombuffer(pa.decompress(data, columns * n * 4, codec="zstd"), np.uint8).reshape(columns, 4, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32).reshape(columns, n)


def frequent_pairs(texts: DataFrame, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of words too frequent to stay together, and into how many parts each is dealt."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            one, two = before(*tokens(part))
            pairs, times = np.unique(mix(one * np.uint64(3) + two), return_counts=True)
            some = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(pairs[some].view(np.int64)), pa.array(times[some])], names=["pair", "c"])

    if n_tokens <= 4 * CONTEXT_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    found = (texts.where(F.pmod("row_key", F.lit(SAMPLED)) == 0).select("text").mapInArrow(count, "pair long, c long")
             .groupBy("pair").agg(F.sum("c").alias("c")).where(F.col("c") * SAMPLED > CONTEXT_WORDS).orderBy("pair").toArrow())
    pairs = found["pair"].to_numpy().view(np.uint64)
    order = np.argsort(pairs)
    return pairs[order], (found["c"].to_numpy()[order] * SAMPLED // CONTEXT_WORDS + 1).astype(np.uint64)


def gains_by_text(texts: DataFrame, known: Words, n_tokens: int) -> DataFrame:
    """``row_key`` and ``context_score``, the sum of its words' gains, for every row of ``texts``.

    Words with the same word before them meet in one bucket. Where that is a very frequent word they are
    divided by the word before it, and those after a very frequent pair by their texts: each part has
    enough words of its own to learn from."""
    buckets = n_tokens // BUCKET_WORDS + 1
    pairs, pair_parts = frequent_pairs(texts, n_tokens)
    word_parts = (known.by_rank * (n_tokens / max(known.tokens, 1)) // CONTEXT_WORDS + 1).astype(np.uint64)
    word_parts = word_parts[word_parts > 1]  # ranks are by count

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        chunk = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            words, first = tokens(part)
            one, two = before(words, first)
            codes = known.find(words)[1]
            end = known.find(np.array([END]))[1]
            a, b = np.append(end, codes[:-1]), np.append(np.repeat(end, 2), codes[:-2])[:len(codes)]
            a[one == END], b[two == END] = end, end
            keys = part.column("row_key").to_numpy()
            text = np.repeat(np.arange(len(keys)), np.diff(first))
            place = one.copy()
            if len(word_parts):
                often = np.flatnonzero(a < len(word_parts))
                place[often] += mix(two[often]) % word_parts[a[often]] + np.uint64(1)
            if len(pairs):
                pair = mix(one * np.uint64(3) + two)
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                often = np.flatnonzero(pairs[at] == pair)
                place[often] += mix(keys.view(np.uint64)[text[often]]) % pair_parts[at[often]] << np.uint64(20)
            learned = ~part.column("held_out").to_numpy(zero_copy_only=False)
            held.append((keys, np.stack([codes, a, b, (text + sum(len(h[0]) for h in held)) * 2 + learned[text]]).astype(np.uint32),
                         (mix(place) % np.uint64(buckets)).astype(np.int32)))
            if sum(len(h[2]) for h in held) > COUNTED_WORDS:
                yield from parcels(held, chunk)
                held, chunk = [], chunk + 1
        if held:
            yield from parcels(held, chunk)

    def parcels(held: list[tuple], chunk: int) -> Iterator[pa.RecordBatch]:
        keys, columns, bucket = (np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
        order = np.argsort(bucket, kind="stable")
        begin = np.flatnonzero(np.append(True, bucket[order][1:] != bucket[order][:-1]))
        ends = np.append(begin[1:], len(order))
        rows = [{"bucket": int(bucket[order[i]]), "chunk": chunk, "row_keys": None if i else keys.tobytes(), "n": int(j - i),
                 "words": packed(columns[:, order[i:j]])} for i, j in zip(begin, ends, strict=True)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), (
            "row_keys", pa.binary()), ("n", pa.int32()), ("words", pa.binary())]))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["bucket"] != held[0]["bucket"]:
                    yield scored(held)
                    held = []
                held.append(row)
        if held:
            yield scored(held)

    def scored(rows: list[dict]) -> pa.RecordBatch:
        codes, one, two, text = np.concatenate([unpacked(r["words"], 4, r["n"]) for r in rows], axis=1)
        gains = context_gains(one, two, known.outcomes(codes), known.share, (text & 1).astype(bool))
        out, start = [], 0
        for r in rows:
            own = text[start:start + r["n"]] >> 1
            begin = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            sums = np.add.reduceat(gains[start:start + r["n"]], begin).astype(np.float32)
            out.append({"chunk": r["chunk"], "row_keys": r["row_keys"], "texts": packed(own[begin][None]), "gains": sums.tobytes()})
            start += r["n"]
        return pa.RecordBatch.from_pylist(out, pa.schema([("chunk", pa.int64()), *(
            (c, pa.binary()) for c in ("row_keys", "texts", "gains"))]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[int, np.ndarray] = {}
        sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["row_keys"] is not None:  # comes first
                keys[row["chunk"]] = np.frombuffer(row["row_keys"], np.int64)
                sums[row["chunk"]] = np.zeros(len(keys[row["chunk"]]))
            gains = np.frombuffer(row["gains"], np.float32)
            sums[row["chunk"]][unpacked(row["texts"], 1, len(gains))[0]] += gains
        for chunk, own in keys.items():
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(sums[chunk])], names=["row_key", "context_score"])

    dealt = texts.select("row_key", "text", "held_out").mapInArrow(deal, DEALT)
    gains = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(releasing(learn), GAINS)
    return (gains.repartition("chunk").sortWithinPartitions("chunk", F.col("row_keys").isNull())
            .mapInArrow(releasing(add_up), "row_key long, context_score double"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and its count ``c`` over all texts, end tokens included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches):
            held.append(tokens(part)[0])
            if sum(map(len, held)) > COUNTED_WORDS:
                yield totals(held)
                held = []
        if held:
            yield totals(held)

    def totals(held: list[np.ndarray]) -> pa.RecordBatch:
        words, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "c"])

    return texts.mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_documents(docs: DataFrame, held_out: str = "false") -> DataFrame:
    """Log10 probabilities of every document, one row each.

    The model learns from the rows for which the SQL condition ``held_out`` is false or null; their own
    scores are higher for it. Words are runs of other characters than white space, A-Z read as a-z. ``n_tokens``
    counts a document's words and its end, ``n_known`` those that occur in training, ``train_tokens`` all of
    training. ``base_score`` is the add-one unigram score, ``score`` the model's. A null
    text is an empty one (only its end); repeated rows count each time; further columns are ignored.
    """
    flagged = with_row_key(docs).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    counts = stored(word_counts(flagged.where("NOT held_out").select("text")), "word-counts")
    known = Words(counts)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with its own sums (no word), and one for each word whose count is to be joined."""
        for part in slices(batches):
            words, first = tokens(part)
            frequent, codes = known.find(words)
            own = np.zeros(len(words))
            own[frequent] = np.log10(known.by_rank[codes[frequent]] + 1.0)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            total = lambda x: np.add.reduceat(x, first[:-1])
            keys, rare = part.column("row_key"), np.flatnonzero(~frequent)
            here = pa.array(text[rare])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.nulls(len(keys), pa.int64()), pa.array(np.diff(first)),
                 pa.array(total(frequent.astype(np.int64))), pa.array(total(own))], names=names)
            yield pa.RecordBatch.from_arrays(
                [keys.take(here), pa.array(words.view(np.int64)[rare]), *(pa.nulls(len(rare), k) for k in (
                    pa.int64(), pa.int64(), pa.float64()))], names=names)

    names = ["row_key", "word", "n_tokens", "n_known", "count_score"]
    found = stored(flagged.select("row_key", "text").mapInArrow(parts, PARTS), "score-parts")
    n_tokens = found.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    joined = found.where("word IS NOT NULL").select("row_key", "word").join(counts, "word").select(
        "row_key", F.lit(0).alias("copies"), none.alias("n_tokens"), F.lit(1).cast("long").alias("n_known"),
        F.log10(F.col("c") + 1).alias("count_score"), nothing.alias("context_score"))
    own = found.where("word IS NULL").select("row_key", F.lit(1).alias("copies"), *names[2:], nothing.alias("context_score"))
    gains = gains_by_text(flagged, known, n_tokens).select(
        "row_key", F.lit(0).alias("copies"), none.alias("n_tokens"), none.alias("n_known"), nothing.alias("count_score"), "context_score")
    sums = own.unionByName(joined).unionByName(gains).groupBy("row_key").agg(
        *(F.sum(c).alias(c) for c in ["copies", *names[2:], "context_score"]))
    each = lambda c: F.col(c) / F.col("copies")  # equal rows share a key
    log_total = lambda extra: each("n_tokens") * float(np.log10(known.tokens + known.distinct + extra))
    return flagged.select("doc_id", "held_out", "row_key").join(sums, "row_key").select(
        "doc_id", "held_out", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (each("count_score") - log_total(1)).alias("base_score"),
        (each("count_score") - log_total(known.shared) + each("context_score")).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents under ``base``; a seventh of them, chosen by a checksum of the doc_id, is held out."""
    return score_documents(load_documents(spark, base), "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 2")
