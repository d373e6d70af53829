"""Packing token streams into training sequences of bounded length.

Documents keep their order. Within each run of documents a dynamic program
chooses where sequences end: at document ends for free, at sentence ends for a
small penalty, inside long sentences for a larger one, so that padding plus
penalties is least.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, releasing, slices
from leadlens.llm.tokens import encoder, tokenizer_json

MAX_TOKENS = 1024
#: Penalties, in tokens of padding, of ending a sequence at a sentence end and inside a sentence.
SENTENCE_CUT, PLAIN_CUT = 2.0, 16.0
#: Cuts inside a sentence lie so many tokens apart.
PLAIN_STEP = 32

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def cut_points(ids: np.ndarray, doc_ends: np.ndarray,
               ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, ascending from 0, and their penalties."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    points = np.unique(np.concatenate([[0], sentences, doc_ends]))
    penalty = np.full(len(points), SENTENCE_CUT)
    penalty[np.searchsorted(points, doc_ends)] = 0
    gaps = np.diff(points)
    extra = (gaps - 1) // PLAIN_STEP  # further points inside each gap
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    inner = np.repeat(points[:-1], extra) + steps * PLAIN_STEP
    points, penalty = np.concatenate([points, inner]), np.append(penalty, np.full(len(inner), PLAIN_CUT))
    order = np.argsort(points, kind="stable")
    return points[order], penalty[order]


def best_cuts(points: np.ndarray, penalty: np.ndarray, most: int) -> np.ndarray:
    """Ends of the sequences with the least sum of padding and penalties.

    cost(i) = penalty(i) + min over starts j within reach of
    cost(j) + most - (points(i) - points(j)). The part that depends on j is
    cost(j) + points(j), so a queue of ascending such values gives each minimum
    at once, and the whole program takes time in proportion to the points.
    Neighbouring points must be at most ``most`` apart.
    """
    at, fee = points.tolist(), penalty.tolist()
    before = [0] * len(at)
    queue = deque([(at[0], at[0], 0)])  # value, position, index
    for i in range(1, len(at)):
        here = at[i]
        while queue[0][1] < here - most:
            queue.popleft()
        value, _, before[i] = queue[0]
        value += most + fee[i]  # cost(i) + points(i)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = before[i]
    return np.array(cuts[::-1], np.int64)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0,
                   max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``max_tokens`` tokens.

    One row per piece: ``start`` and ``length`` in its document's tokens (the
    text's ids, then ``end_id``), ``doc_tokens`` of the whole document,
    ``sequence_id`` and ``offset`` of its place, and ``ids`` as little-endian
    unsigned 32-bit integers. Every token lies in exactly one piece and a
    sequence has no gaps; only its end is padded.

    ``tokenizer`` is the content of a tokenizer file. Each partition is packed in the
    order of its rows without a shuffle; its number is the upper part of
    ``sequence_id``. A null text is an empty one (only the end token); null and
    repeated doc_ids are packed like others; an empty table gives no rows;
    further columns are ignored.
    """
    if max_tokens < PLAIN_STEP:
        raise ValueError(f"max_tokens must be at least {PLAIN_STEP}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            text_ids, counts = codec.encode(part.column("text"))
            totals = counts + 1
            doc_ends = np.cumsum(totals)
            ids = np.full(int(doc_ends[-1]), end_id, "<u4")
            inside = np.ones(len(ids), bool)
            inside[doc_ends - 1] = False
            ids[inside] = text_ids
            cuts = best_cuts(*cut_points(ids, doc_ends, codec.ends_sentence), max_tokens)
            starts = np.unique(np.concatenate([[0], doc_ends[:-1], cuts[:-1]]))
            lengths = np.diff(np.append(starts, len(ids)))
            doc = np.searchsorted(doc_ends, starts, "right")
            place = np.searchsorted(cuts, starts, "right")
            data = pa.py_buffer(ids)
            bounds = np.append(starts, len(ids)) * 4
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)).cast(pa.int64()),
                pa.array(starts - (doc_ends - totals)[doc]), pa.array(lengths), pa.array(totals[doc]),
                pa.array(place + sequence), pa.array(starts - np.append(0, cuts)[place]),
                pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), data]),
            ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(cuts)

    return docs.select("doc_id", "text").mapInArrow(releasing(pack), PIECES)


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` packed, with a checksum in place of each piece's ids."""
    pieces = pack_documents(load_documents(spark, base), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
