"""Arrow helpers shared by the corpus operators: bounded slices of texts and
vectorised hashing of their words."""

from __future__ import annotations

import ctypes
import functools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.sinks import shared_scratch

#: Text worked on at a time; hashing takes some 50 times as much memory.
SLICE_BYTES = 2_000_000
#: Odd multiplier of the polynomial hashes (modulo 2**64) and its inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2 ** 64)


def load_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back: later
    stages start from the files, whichever executors are lost."""
    path = f"{shared_scratch(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text`` that stands for a document's row; equal rows share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce(F.col("text"), F.lit("")))


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and ``row_key``."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), row_key().alias("row_key"))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + most, "right")))
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def release_memory() -> None:
    """Give the memory that this process no longer uses back to the system."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: Task) -> Task:
    """``task`` for ``mapInArrow``, with its memory released when it is done: Python workers outlive
    their tasks, and several wait in each executor for the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()
    return run


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array without nulls, and the row offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


#: The longest table of powers made for each base in the present task.
_powers: dict[int, np.ndarray] = {}


def power_table(n: int, base: int = BASE) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(n + n // 8 + 1000, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_hashes(units: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit units, one entry more than units."""
    out = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * power_table(len(units))[:len(units)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of units; equal unit sequences hash alike wherever they stand."""
    back = power_table(len(prefix), BASE_INVERSE)
    return mix((prefix[ends] - prefix[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@functools.cache
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for every byte."""
    return np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64)


@functools.cache
def white_space() -> np.ndarray:
    """Which bytes separate words: space and the control characters 9 to 13."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the index of its
    first word (one entry more than rows). Words end at white space and row ends."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(white_space()[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(edge)
    if len(joined):  # words of neighbouring rows that touch: an end and a start there
        edges = np.sort(np.concatenate([edges, joined, joined]), kind="stable")
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's first word index."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_hashes(byte_values()[data]), starts, ends), first
