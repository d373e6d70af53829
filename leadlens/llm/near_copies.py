"""Groups of documents that are near copies of each other.

Order MinHash: each text's 5-word sequences, labelled by their occurrence, are hashed
in several ways; each way keeps the three least and, in text order, makes them one sketch value.
Texts that share a value are candidates, and a banded alignment of their words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import (load_documents, mix, prefix_hashes, raw_bytes, releasing, row_key, slices, span_hashes,
                                  stored, with_row_key, word_hashes)
from leadlens.operators.identity import connected_components

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES, MINIMA = 16, 3
#: Shared sketch values from which two texts are compared.
SOME_SHARED = 2
#: Bytes of a signature, and the share of equal ones from which texts are aligned: four standard deviations below 0.8.
SIGNATURE, SIGNED_SHARE = 512, 0.73
#: Texts under one sketch value that are dealt out together.
BLOCK_TEXTS = 400
SEEDS = np.random.default_rng(5).integers(1, 2 ** 63, (SKETCHES, 2), dtype=np.uint64) | np.uint64(1)
SIGNATURE_SEEDS = np.random.default_rng(6).integers(1, 2 ** 63, (SIGNATURE, 2), dtype=np.uint64) | np.uint64(1)
SKETCHED = "row_key long, doc_id long, content long, sketch array<long>"
PAIRS = "a long, b long"


def lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with A-Z read as a-z."""
    return word_hashes(data + (((data >= 65) & (data <= 90)) * np.uint8(32)), offsets)


def shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's 5-word sequences (of all its words if fewer), and where they begin."""
    n = np.diff(first)
    counts = np.maximum(n - SHINGLE + 1, 1)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(n)), counts)
    start = first[text] + np.arange(ends[-1]) - (ends - counts)[text]
    return span_hashes(prefix_hashes(words), start, np.minimum(start + SHINGLE, first[text + 1])), np.append(0, ends)


def sketches(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values for each text."""
    hashed, begin = shingles(words, first)
    counts = np.diff(begin)
    text = np.repeat(np.arange(len(counts)), counts)
    own = mix(hashed + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = np.append(False, own[order][1:] == own[order][:-1])
    if same.any():  # label repeated sequences by their occurrence
        at = np.arange(len(own))
        nth = np.empty(len(own), np.uint64)
        nth[order] = at - np.maximum.accumulate(np.where(same, 0, at))
        hashed = np.where(nth > 0, mix(hashed + nth), hashed)
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    for j, (add, times) in enumerate(SEEDS):
        value = (hashed ^ add) * times
        value ^= value >> np.uint64(29)
        places = np.empty((MINIMA, len(counts)), np.int64)
        for k in range(MINIMA):
            hits = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begin[:-1]), counts))
            places[k] = hits[np.searchsorted(hits, begin[:-1])]
            value[places[k]] = np.uint64(2 ** 64 - 1)
        for row in np.sort(places, axis=0):
            out[:, j] = mix(out[:, j] + hashed[row] + np.uint64(j + 1))
    return out


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits between two texts, None if over ``most``. Aligns within the band of diagonals
    that ``most`` edits can reach, keeping the furthest place on each for every number of edits."""
    target = len(b) - len(a)
    stops: dict[int, np.ndarray] = {}

    def slide(i: int, k: int) -> int:
        if k not in stops:
            low, high = max(0, -k), min(len(a), len(b) - k)
            stops[k] = np.append(np.flatnonzero(a[low:high] != b[low + k:high + k]) + low, high)
        return int(stops[k][np.searchsorted(stops[k], i)]) if i <= stops[k][-1] else i

    reached = {0: slide(0, 0)}
    for e in range(most + 1):
        if reached.get(target, -1) >= len(a):
            return e
        further = {}
        for k in range(max(-e - 1, -len(a)), min(e + 1, len(b)) + 1):
            i = max(reached.get(k, -2) + 1, reached.get(k - 1, -2), reached.get(k + 1, -2) + 1)
            if i >= max(0, -k):
                further[k] = slide(min(i, len(a), len(b) - k), k)
        reached = further
    return None


def near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts share at least 0.8 of their 5-word sequences and, in order, of their words."""
    x, y = (np.unique(shingles(w, np.array([0, len(w)]))[0]) for w in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    if common < SIMILARITY * (len(x) + len(y) - common):
        return False
    return edits(a, b, int((1 - SIMILARITY) * max(len(a), len(b)))) is not None


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of ``texts`` that are near copies."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            sides = [lower_words(*raw_bytes(part.column(c))) for c in ("text_a", "text_b")]
            (a, at_a), (b, at_b) = sides
            good = [near(a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]) for i in range(part.num_rows)]
            yield part.select(["a", "b"]).filter(pa.array(good))

    side = lambda c: texts.select(F.col("row_key").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(releasing(compare), PAIRS)


def signatures(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``SIGNATURE`` bytes for each text: the share of equal bytes in two of them is close to
    the share of 5-word sequences that the texts have in common."""
    hashed, begin = shingles(words, first)
    out = np.empty((len(begin) - 1, SIGNATURE), np.uint8)
    for j, (add, times) in enumerate(SIGNATURE_SEEDS):
        out[:, j] = mix(np.minimum.reduceat((hashed ^ add) * times, begin[:-1])) & np.uint64(255)
    return out


def crowded(shared: DataFrame, unique: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts under each sketch value that still joins several groups, with what ``alike`` needs.

    A value with many texts is dealt out in blocks, each pair of blocks on its own (``left``, ``right``),
    so that no task has to hold all texts of a large group."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            signed = signatures(*lower_words(*raw_bytes(part.column("text"))))
            yield pa.RecordBatch.from_arrays([part.column("row_key"), pa.array([r.tobytes() for r in signed], pa.binary())],
                                             names=["row_key", "signature"])

    held = shared.select("value", "row_key").join(groups.withColumnRenamed("node", "row_key"), "row_key")
    mixed = (held.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("value", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")))
    held = stored(held.join(mixed, "value"), "crowded-values")
    signed = (texts.join(held.select("row_key").distinct(), "row_key", "left_semi").mapInArrow(releasing(sign), "row_key long, signature binary")
              .join(unique.select("row_key", "sketch"), "row_key"))
    block = F.pmod(F.xxhash64("row_key"), F.col("blocks")).cast("int")
    return (held.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("row_key", "value", "component", "block", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right")).join(signed, "row_key"))


def alike(held: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of ``crowded`` texts of different groups that may be near copies by their sketches and
    signatures: all of them, or only the ``nearest`` one of each text."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("value", "left", "right")), strict=True))
            start = 0
            for i, k in enumerate(keys):
                if k != key:
                    rows.append(batch.slice(start, i - start))
                    yield from among(key, rows)
                    rows, start, key = [], i, k
            rows.append(batch.slice(start))
        yield from among(key, rows)

    def among(key: tuple | None, rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(r.num_rows for r in rows) < 2:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        keys, group, block = (table[c].to_numpy() for c in ("row_key", "component", "block"))
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
        signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        value, left, right = key
        for i in np.flatnonzero(block == left) if not nearest else range(len(keys)):
            other = (group != group[i]) & (block == (left + right - block[i]))
            if left == right and not nearest:
                other[:i] = False
            at = np.flatnonzero(other)
            same = sketch[at] == sketch[i]
            good = same.sum(1) >= SOME_SHARED
            if not nearest:  # a pair counts under the first value that it shares
                good &= sketch[i][same.argmax(1)] == value
            at = at[good]
            share = (signed[at] == signed[i]).mean(1)
            at, share = at[share >= SIGNED_SHARE], share[share >= SIGNED_SHARE]
            if nearest and len(at):
                at, share = at[[share.argmax()]], share[[share.argmax()]]
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), keys[i])), pa.array(keys[at]), pa.array(share)],
                                                 names=["a", "b", "share"])

    order = ["value", "left", "right"]
    found = held.repartition(*order).sortWithinPartitions(*order, "row_key").mapInArrow(releasing(pair), PAIRS + ", share double")
    return found.groupBy("a").agg(F.max_by("b", F.struct("share", "b")).alias("b")) if nearest else found.select("a", "b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``class_id`` and ``kept_key`` of every row.

    ``class_id`` is the smallest doc_id of all documents linked to the row's, directly or over others;
    links need a similarity of 0.8 over 5-word sequences (see ``near``). ``kept_key`` is the
    ``row_key`` of that document. Texts with the same words, upper or lower case, are
    copies; texts without words (also null ones) are copies of each other. Null doc_ids keep
    their rows and never name a class that has others; further columns are ignored.
    """
    keyed = with_row_key(docs)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, first = lower_words(*raw_bytes(part.column("text")))
            content = span_hashes(prefix_hashes(words), first[:-1], first[1:]).view(np.int64)
            values = sketches(words, first).view(np.int64)
            at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * SKETCHES)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("doc_id").cast(pa.int64()), pa.array(content),
                 pa.ListArray.from_arrays(at, pa.array(values.reshape(-1)))],
                names=["row_key", "doc_id", "content", "sketch"])

    sketched = stored(keyed.mapInArrow(releasing(sketch), SKETCHED), "sketches")
    # One row stands for all texts with the same words.
    unique = stored(sketched.groupBy("content").agg(F.min("row_key").alias("row_key"), F.min("sketch").alias("sketch")),
                    "unique-texts")
    members = unique.select("row_key", F.explode("sketch").alias("value"))
    sizes = members.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "value"), "shared-sketches")
    texts = stored(keyed.select("row_key", "text").join(shared.select("row_key").distinct(), "row_key", "left_semi")
                   .dropDuplicates(["row_key"]), "candidate-texts")
    nodes = unique.select(F.col("row_key").alias("node"))

    def grouped(links: DataFrame) -> DataFrame:
        return connected_components(nodes, links.select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())

    # Most near copies are like the text in the middle of their group, whose sketch values are the most common.
    middle = shared.groupBy("row_key").agg(F.struct(F.sum("n").alias("texts"), "row_key").alias("rank"))
    ranked = shared.select("value", "row_key").join(middle, "row_key")
    leaders = ranked.groupBy("value").agg(F.max("rank").alias("leader"))
    pairs = (ranked.join(leaders, "value").groupBy(F.col("row_key").alias("a")).agg(F.max("leader").alias("leader"))
             .select("a", F.col("leader.row_key").alias("b")).where("a != b"))
    first = stored(verified(pairs, texts), "first-links")
    groups = stored(grouped(first), "first-groups")

    # The others are held against all texts of other groups: first the nearest, which joins most of them.
    held = stored(crowded(shared, unique, groups, texts), "crowded-texts")
    second = stored(verified(alike(held, nearest=True), texts), "second-links")
    groups = stored(grouped(first.unionByName(second)), "second-groups")
    held = held.drop("component").join(groups.withColumnRenamed("node", "row_key"), "row_key")
    third = stored(verified(alike(held, nearest=False), texts), "third-links")
    classes = grouped(first.unionByName(second).unionByName(third))
    rows = (sketched.select("row_key", "doc_id", "content").join(unique.select("content", F.col("row_key").alias("node")), "content")
            .join(classes, "node"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    best = rows.groupBy("component").agg(F.min(order).alias("best"))
    return rows.join(best, "component").select("row_key", "doc_id", F.col("best.doc_id").alias("class_id"),
                                               F.col("best.row_key").alias("kept_key"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, of which one stays for each group of near copies."""
    chosen = near_copy_groups(docs).select(F.col("kept_key").alias("_key")).distinct()
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), row_key().alias("_key"))
    return keyed.join(chosen, "_key").dropDuplicates(["_key"]).select("_row.*")


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-copy class of every document under ``base``."""
    return near_copy_groups(load_documents(spark, base)).select("doc_id", "class_id")
