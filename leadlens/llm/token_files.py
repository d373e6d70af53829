"""Token ids of a corpus in files of word-aligned codes (Simple-8b).

A 64-bit code word holds a selector in its upper 4 bits and, below, as many ids
of equal width as fit into 60 bits. Ids are coded in frames of 128 that each
start at a new code word, so that all frames can be coded and decoded side by side.
Values of more than 60 bits stand apart, with their positions, as escapes.

Files are Parquet, so that any storage Spark can write holds them. One row is a
block of whole documents: ``shard`` and ``block`` give its place in the order,
``first`` the ids before it in its shard, ``doc_ids`` and ``doc_tokens`` its
documents, ``words`` the code words, ``frames`` the first code word of each frame
and ``escapes`` pairs of position and value (all little-endian, unsigned).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, slices
from leadlens.llm.tokens import encoder, tokenizer_json
from leadlens.sources.sinks import shared_scratch

FRAME = 128
#: By selector: how many ids a code word holds, and their width in bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS

BLOCKS = ("shard int, block int, first long, n_ids long, doc_ids array<long>, "
          "doc_tokens array<long>, words binary, frames binary, escapes binary")
DOCUMENTS = "shard int, doc_id long, shard_start long, n_tokens long, ids binary"


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words, the first code word of each frame, and escapes."""
    ids = np.asarray(ids, np.uint64)
    large = np.flatnonzero(ids >> np.uint64(60))
    escapes = np.stack([large.astype(np.uint64), ids[large]], 1) if len(large) else np.zeros((0, 2), np.uint64)
    n_frames = -(-len(ids) // FRAME)
    room = FRAME + int(COUNTS[-1])  # zeros after each frame, for its last code word
    values = np.zeros((n_frames, room), np.uint64)
    full = np.zeros(n_frames * FRAME, np.uint64)
    full[:len(ids)] = ids
    full[large] = 0
    values[:, :FRAME] = full.reshape(n_frames, FRAME)
    flat = values.reshape(-1)
    # Bits of each value, from the exponent of the float that holds its upper half, or else its lower one.
    upper = flat >> np.uint64(30)
    bits = np.frexp((flat & np.uint64(2 ** 30 - 1)).astype(np.float64))[1].astype(np.uint8)
    if upper.any():
        bits = np.where(upper > 0, np.frexp(upper.astype(np.float64))[1] + 30, bits).astype(np.uint8)
    at = np.arange(n_frames) * room
    ends = at + np.minimum(FRAME, len(ids) - np.arange(n_frames) * FRAME)
    found = []
    while len(at):
        selector = np.zeros(len(at), np.int64)
        most, going = bits[at], np.arange(len(at))
        for s in range(1, len(COUNTS)):  # the next selector holds more ids of less width
            top = most[going]
            for j in range(COUNTS[s - 1], COUNTS[s]):
                top = np.maximum(top, bits[at[going] + j])
            most[going] = top
            going = going[top <= WIDTHS[s]]
            if not len(going):
                break
            selector[going] = s
        found.append((at, selector))
        at = at + COUNTS[selector]
        more = at < ends
        at, ends = at[more], ends[more]
    where = np.concatenate([a for a, _ in found]) if found else np.zeros(0, np.int64)
    selector = np.concatenate([s for _, s in found]) if found else np.zeros(0, np.int64)
    order = np.argsort(where)
    where, selector = where[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        for j in range(COUNTS[s]):
            words[rows] |= flat[where[rows] + j] << np.uint64(j * WIDTHS[s])
    return words, np.searchsorted(where, np.arange(n_frames) * room).astype(np.uint32), escapes


def decode_ids(words: np.ndarray, frames: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of ``encode_ids``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    frame = np.repeat(np.arange(len(frames)), np.diff(np.append(frames, len(words)).astype(np.int64)))
    place = before - before[frames.astype(np.int64)][frame]  # in the frame
    out = np.zeros(len(frames) * FRAME, np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            rows = rows[place[rows] + j < FRAME]
            out[frame[rows] * FRAME + place[rows] + j] = words[rows] >> np.uint64(j * WIDTHS[s]) & mask
    out[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return out[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to the new
    folder ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a tokenizer file. A null text is an empty
    one; null doc_ids come first; rows that share a doc_id follow each other in the
    order of their texts; an empty table gives no blocks. Fails if ``path`` exists.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, shard, first = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for block, part in enumerate(slices(batches)):
            text_ids, counts = codec.encode(part.column("text"))
            ends = np.cumsum(counts + 1)
            ids = np.full(int(ends[-1]), end_id, np.uint64)
            inside = np.ones(len(ids), bool)
            inside[ends - 1] = False
            ids[inside] = text_ids
            words, frames, escapes = encode_ids(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first": first, "n_ids": len(ids),
                "doc_ids": part.column("doc_id").cast(pa.int64()).to_pylist(),
                "doc_tokens": (counts + 1).tolist(), "words": words.tobytes(),
                "frames": frames.tobytes(), "escapes": escapes.tobytes()}], schema=pa.schema([
                    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("words", pa.binary()), ("frames", pa.binary()), ("escapes", pa.binary())]))
            first += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                as_array = lambda name, kind: np.frombuffer(b[name].as_buffer(), kind)
                ids = decode_ids(as_array("words", "<u8"), as_array("frames", "<u4"),
                                 as_array("escapes", "<u8").reshape(-1, 2), b["n_ids"].as_py())
                n = b["doc_tokens"].values.to_numpy()
                ends = np.cumsum(n)
                bounds = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n), b["shard"].as_py(), np.int32)), b["doc_ids"].values,
                    pa.array(ends - n + b["first"].as_py()), pa.array(n),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, bounds, pa.py_buffer(ids.astype("<u4"))]),
                ], names=["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each shard; shards are the partitions of the writing job. Sent to all tasks, these
    # rows save a shuffle of all ids, which are larger than the texts.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (blocks.mapInArrow(decode, DOCUMENTS).join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` written as token files and read back, with a
    checksum in place of each document's ids. Documents end with id 2."""
    path = f"{shared_scratch(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(load_documents(spark, base), path, tokenizer_json(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
