"""Removal of long strings and passages that a corpus holds more than once.

Shards of texts that may share strings are sorted as suffix arrays, by
Larsson-Sadakane refinement in numpy: suffixes are ordered by their first bytes and
then, doubling the length compared each time, only groups that are still equal are
sorted again, by the rank of the suffix that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import (load_documents, raw_bytes, releasing, row_key, slices, stored, with_row_key, word_hashes,
                                  word_spans)
from leadlens.llm.repeats import covered, mask_runs, repeated_spans
from leadlens.llm.suffix_automata import MIN_WORDS

MIN_BYTES = 400
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` units, bytes (8 or more) or hashes of
    words; suffixes that agree in them share a rank. Past the end stand zeros."""
    n = len(data)
    known, key = 1, data
    if data.dtype == np.uint8:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        known, key = 8, np.zeros(n, np.uint64)
        for i in range(known):
            key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key)
    ranks, open_ = _ranks(order, key[order], np.zeros(n + length, np.int64))
    while known < length and len(open_):
        step = min(known, length - known)
        key = ranks[open_] << 32 | ranks[open_ + step]
        order = np.argsort(key)
        ranks, open_ = _ranks(open_[order], key[order], ranks)
        known += step
    return ranks


def _ranks(order: np.ndarray, key: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New ranks of suffixes in sorted order, and those whose group is not single.
    The ``key`` of a group already ranked starts with its rank, so groups only split."""
    first = np.append(True, key[1:] != key[:-1])
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(key)))
    base = ranks[order]
    begin = np.maximum.accumulate(np.where(np.append(True, base[1:] != base[:-1]), np.arange(len(key)), 0))
    ranks = ranks.copy()
    ranks[order] = base + np.repeat(starts, sizes) - begin
    return ranks, order[np.repeat(sizes > 1, sizes)]


def repeated_windows(groups: list[int], contexts: list[np.ndarray], first_docs: list[int],
                     length: int = MIN_BYTES) -> list[np.ndarray]:
    """Masks over the windows of ``length`` units in each context: found elsewhere too."""
    data = np.concatenate(contexts)
    sizes = np.array([len(c) for c in contexts])
    ends = np.cumsum(sizes)
    inside = np.concatenate([np.arange(n) <= n - length for n in sizes])
    ranks = suffix_ranks(data, length)[:len(data)]
    windows = np.flatnonzero(inside)
    counts = np.bincount(ranks[windows], minlength=len(data))
    repeated = np.zeros(len(data), bool)
    repeated[windows] = counts[ranks[windows]] > 1
    return [repeated[e - n:e - length + 1] for n, e in zip(sizes, ends, strict=True)]


def repeated_word_windows(groups: list[int], contexts: list[np.ndarray], first_docs: list[int]) -> list[np.ndarray]:
    """``repeated_windows`` of ``MIN_WORDS`` words."""
    return repeated_windows(groups, contexts, first_docs, MIN_WORDS)


def as_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as units of one byte."""
    return data, offsets


def repeated_byte_spans(docs: DataFrame) -> DataFrame:
    """``row_key`` and the byte ``spans`` to remove, for each text with any."""
    return repeated_spans(with_row_key(docs).withColumn("doc", F.lit(0).cast("long")), as_bytes, np.uint8, MIN_BYTES,
                          repeated_windows, earlier=False)


def repeated_word_spans(docs: DataFrame) -> DataFrame:
    """``row_key`` and the ``spans`` of words to remove, for each text with any."""
    return repeated_spans(with_row_key(docs).withColumn("doc", F.lit(0).cast("long")), word_hashes, np.uint64, MIN_WORDS,
                          repeated_word_windows, earlier=False)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that lie in a string of ``MIN_BYTES`` bytes
    which also starts anywhere else, in the same document too; one row each.

    All copies go, the first included; strings never cross documents and are judged on the
    input. ``kept`` holds the remaining bytes, which may begin or end inside a
    character. A null text is an empty one; repeated rows are copies of each other;
    null doc_ids keep their rows; further columns are ignored.
    """
    keyed = with_row_key(docs)
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = raw_bytes(part.column("text"))
            rows = []
            for a, b, s in zip(at[:-1], at[1:], part.column("spans"), strict=True):
                gone = covered(s, b - a)
                rows.append((b - a, int(gone.sum()), len(mask_runs(gone)), data[a:b][~gone].tobytes()))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()),
                 *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(repeated_byte_spans(docs), "row_key", "left").select("doc_id", "text", "spans").mapInArrow(releasing(clean), CLEANED)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, whose ``text`` has lost all that lies in a string of
    ``MIN_BYTES`` bytes or a passage of ``MIN_WORDS`` words which also starts anywhere else.

    All copies go, as in ``remove_repeated_bytes``, and both are judged on the input. Most passages of that
    many words have fewer bytes; texts with few spaces repeat long strings of fewer words. White space after a
    removed passage goes too, and so do characters cut in two and rows of which no word is left."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array, passages: pa.Array) -> pa.Array:
        data, at = raw_bytes(texts)
        kept = []
        for a, b, s, p in zip(at[:-1], at[1:], spans, passages, strict=True):
            text = data[a:b]
            gone = covered(s, len(text))
            if p.is_valid:
                starts = word_spans(text, np.array([0, len(text)]))[0]
                for first, end in mask_runs(covered(p, len(starts))):
                    gone[starts[first]:starts[end] if end < len(starts) else len(text)] = True
            kept.append(text[~gone].tobytes().decode(errors="ignore"))
        return pa.array(kept, pa.string())

    spans = stored(repeated_byte_spans(docs), "spans")
    passages = stored(repeated_word_spans(docs).withColumnRenamed("spans", "passages"), "passages")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), row_key().alias("row_key"))
    joined = rows.join(spans, "row_key", "left").join(passages, "row_key", "left")
    same = joined.where("spans IS NULL AND passages IS NULL").select("_row.*")
    cleaned = (joined.where("spans IS NOT NULL OR passages IS NOT NULL")
               .select("_row", cut("_row.text", "spans", "passages").alias("_text")))
    columns = [F.col("_text").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns]
    return same.unionByName(cleaned.where(F.col("_text").rlike(r"[^\x20\x09-\x0D]")).select(*columns))


def deduplicated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` without repeated strings, with a digest of what is left."""
    cleaned = remove_repeated_bytes(load_documents(spark, base))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
