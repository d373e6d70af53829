"""Importance resampling: draw the documents whose word sequences look most like a target's.

Word sequences are counted in hashed buckets, once over all documents and once over the target's
texts. A bucket's gain is the logarithm of how much more frequent it is in the target, a document's
weight the mean gain of its sequences. Gumbel noise on the weights makes the highest scores a draw
without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, slices, stored
from leadlens.llm.benchmark_leaks import load_benchmark
from leadlens.llm.joined_texts import joined_words

#: Digits, small letters and every character from U+0080 on.
LETTERS = rb"0-9a-z\x80-\xf4"
BUCKETS = 10_000
#: Weights and scores are whole thousandths.
UNIT = 1000


def hashed_sequences(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 1 to ``longest`` consecutive words of a text: the text's index and the bucket of
    the words joined by one space. Also returns the number of words of each text."""
    distinct, codes, first = joined_words(texts, LETTERS)
    words = distinct.to_pylist()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    text_of = np.searchsorted(first, np.arange(len(codes)), "right") - 1
    owners, found = [text_of], [hashes[codes] % buckets]
    runs = codes
    for n in range(2, longest + 1):
        last = codes[n - 1:]
        pairs, runs = np.unique(runs[:len(last)] * len(words) + last, return_inverse=True)
        before, word = np.divmod(pairs, max(len(words), 1))
        hashes = np.fromiter((zlib.crc32(b" " + words[w], int(hashes[b])) for b, w in zip(before, word, strict=True)),
                             np.int64, len(pairs))
        within = text_of[:len(last)] == text_of[n - 1:]
        owners.append(text_of[:len(last)][within])
        found.append(hashes[runs[within]] % buckets)
    return np.concatenate(owners), np.concatenate(found), np.diff(first)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word sequences of all ``text`` fall into each bucket. Tasks send one count for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            total += np.bincount(hashed_sequences(part.column("text"), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in whole thousandths, rounded down; every count is one higher."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(UNIT * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word sequences) and ``weight``: the mean gain of its
    sequences, rounded down; 0 without any. Null texts have no words; every row is kept."""
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, bucket, n_words = hashed_sequences(part.column("text"), longest, len(gains))
            n = np.bincount(owner, minlength=part.num_rows)
            total = np.bincount(owner, gains[bucket], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, f"doc_id {doc_id}, n_words long, n_features long, weight long")


def draw_documents(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents.

    The score is the weight plus noise that depends on the seed and ``doc_id`` alone. Of the documents with
    ``least_words`` or more, ``percent`` in a hundred (rounded down) with the highest scores are drawn and ranked
    from 1, ties by ``doc_id``; all others have no rank. Ranks come from counts for each distinct score, so
    no task sorts all documents. A null ``doc_id`` reads as empty in the noise and comes last in ties.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-float(UNIT) * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")
    fit = F.col("n_words") >= least_words
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tally = (scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
             .select(F.col("score").alias("drawn_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                     F.expr(f"sum(n) over () * {percent} div 100").alias("wanted"))
             .where(F.col("above") < F.col("wanted")))
    marked = scored.join(tally, fit & (F.col("score") == F.col("drawn_score")), "left")
    ties = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("above") + F.row_number().over(ties)
    drawn = marked.where("above IS NOT NULL").withColumn("rank", F.when(place <= F.col("wanted"), place))
    rest = marked.where("above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    columns = [*weighed.columns, "score", "rank"]
    return drawn.select(columns).unionByName(rest.select(columns))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, **draw) -> DataFrame:
    """Weigh all ``docs`` by how much they look like the texts of ``target`` and draw from them;
    see :func:`weigh_documents` and :func:`draw_documents` for columns and odd rows."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw_documents(weigh_documents(docs, gains, longest), **draw)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark; the others have no rank."""
    return resample(load_documents(spark, base), load_benchmark(spark, base)).select(
        "doc_id", "n_features", "weight", "score", "rank")
