"""Byte-level BPE by merge ranks: texts to token ids, and ids back to bytes.

A rank file lists byte strings in the order in which they are merged. The tokenizers library
works on characters, so every byte gets a visible character of its own; decoding reverses that
table. A token may hold a part of a character only: offsets and decoded pieces account for it.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from leadlens.llm.batches import load_documents, releasing, slices
from leadlens.llm.tokens import BatchEncoder

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers, other signs and white space; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded in one call. What the library returns is many times larger than the ids.
CALL_CHARACTERS = 200_000
#: Text encoded, and tokens decoded, at a time.
SLICE_BYTES, SLICE_TOKENS = 1_000_000, 300_000
#: A match of the pattern never goes on from a word into the space before the next.
BETWEEN_WORDS = re.compile(r"(?<=\w)(?= \w)")


def byte_characters() -> list[str]:
    """A visible character for each byte: itself in Latin-1 where that is visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks of a file with a base64 byte string and its rank a line; by default the 50k
    vocabulary in the folder that TOKENIZER_DIR names. Read on Spark's driver only."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The definition of a tokenizer that merges, within each match of ``pattern``, the two
    neighbours whose joint bytes have the lowest rank, until none have one."""
    shown = byte_characters()
    names = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [i for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        # Where a token can arise twice in three neighbours, the left one is merged.
        cuts.sort(key=lambda i: not token.startswith(token[i:]))
        merges += [(names[token[:i]], names[token[i:]]) for i in cuts]
    made = Tokenizer(models.BPE({names[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made.to_str()


def continues(data: np.ndarray) -> np.ndarray:
    """Which bytes are a later byte of a UTF-8 character."""
    return data & 0xC0 == 0x80


class ByteTable:
    """The bytes of every token of a tokenizer definition: the reverse of :func:`byte_characters`.

    Made on Spark's driver and sent to the tasks; it is far smaller than a tokenizer."""

    def __init__(self, definition: str):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = {i: bytes(map(byte_of.__getitem__, name)) for name, i in Tokenizer.from_str(definition).get_vocab().items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        begun = np.append(0, np.cumsum(~continues(self.data)))
        #: Characters whose first byte each token holds.
        self.begun = begun[self.starts + self.sizes] - begun[self.starts]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes end."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        at = np.repeat(self.starts[ids] - (ends - size), size)
        at += np.arange(len(at))
        return self.data[at], ends


class ByteCoder(BatchEncoder):
    """Encodes batches of texts with a tokenizer made from ranks.

    With ``by_word``, each distinct word of a batch is encoded once. The pattern must then start a new
    match at every space before a visible character, as :data:`SPLIT_PATTERN` does."""

    def __init__(self, definition: str, by_word: bool = True):
        super().__init__(definition)
        self.by_word = by_word

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, flat = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)]
        for owners, parts in _calls(texts):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            np.add.at(counts, owners, np.fromiter(map(len, found), np.int64, len(found)))
            flat.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(flat), counts


def _calls(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in calls of limited size; long ones are cut between words."""
    owners, parts, size = [], [], 0
    for n, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = BETWEEN_WORDS.search(text, start + CALL_CHARACTERS) if len(text) - start > CALL_CHARACTERS else None
            end = cut.start() if cut else len(text)
            owners.append(n)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= CALL_CHARACTERS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


@functools.lru_cache(maxsize=1)
def coder(definition: str, by_word: bool) -> ByteCoder:
    """One coder for each worker process."""
    return ByteCoder(definition, by_word)


def encode_texts(docs: DataFrame, definition: str, by_word: bool = True) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` and, for each id, ``ends``: how many characters
    of the text have begun when its bytes end.

    A null text reads as empty and has no ids. Rows are kept as they are, repeated ones too; other
    columns are left out. An empty table gives an empty one. For ``by_word`` see :class:`ByteCoder`.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    table = ByteTable(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = coder(definition, by_word)
        for part in slices(batches, most=SLICE_BYTES):
            ids, counts = work.encode(part.column("text"))
            at = np.append(0, np.cumsum(counts))
            begun = np.append(0, np.cumsum(table.begun[ids]))
            ends = begun[1:] - np.repeat(begun[at[:-1]], counts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)),
                 pa.ListArray.from_arrays(at.astype(np.int32), ends.astype(np.int32))], ["doc_id", "ids", "ends"])

    return rows.mapInArrow(releasing(encode), f"doc_id {doc_id}, ids array<int>, ends array<int>")


def decode_ids(tokens: DataFrame, definition: str) -> DataFrame:
    """The bytes behind every row's ``ids``: ``doc_id``, ``ids``, ``decoded``, ``head``, ``text`` and ``tail``.

    A row may be a piece of a text, cut within a character. ``head`` holds the bytes at its start
    that end an earlier piece's character, ``tail`` those of a character that the next piece ends, and
    ``text`` what is between. One piece's tail and the next one's head are the missing character.
    Null ids read as none. An id that is not in the vocabulary fails.
    """
    rows = tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    table = ByteTable(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_tokens(batches):
            lists = batch.column("ids")
            at = lists.offsets.to_numpy().astype(np.int64)
            data, ends = table.decode(lists.values.to_numpy()[at[0]:at[-1]])
            cuts = np.append(0, ends)[at - at[0]]
            decoded = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            head, tail = split_characters(data, cuts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, decoded.cast(pa.binary()), pa.array(head),
                                              pa.array(tail)], ["doc_id", "ids", "decoded", "head", "tail"])

    found = rows.mapInArrow(releasing(decode), f"doc_id {doc_id}, ids array<int>, decoded binary, head int, tail int")
    size = F.octet_length("decoded")
    inside = F.substring("decoded", F.col("head") + 1, size - F.col("head") - F.col("tail"))
    return found.select("doc_id", "ids", "decoded", F.substring("decoded", F.lit(1), F.col("head")).alias("head"),
                        F.make_valid_utf8(inside.cast("string")).alias("text"),
                        F.substring("decoded", size - F.col("tail") + 1, F.col("tail")).alias("tail"))


def _by_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, with about ``SLICE_TOKENS`` ids at a time (one row at least)."""
    for batch in batches:
        at, start = batch.column("ids").offsets.to_numpy(), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + SLICE_TOKENS, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def split_characters(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes at the start of each row end a character of the row before, and how
    many at its end begin one that goes on. Row ``i`` is ``data[cuts[i]:cuts[i + 1]]``."""
    starts, ends = cuts[:-1], cuts[1:]
    head, tail = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    padded = np.append(data, np.uint8(0))
    for n in range(3):
        here = np.minimum(starts + n, len(data))
        head += (head == n) & (starts + n < ends) & continues(padded[here])
    for n, least in ((3, 0xF0), (2, 0xE0), (1, 0xC0)):  # a first byte that asks for more than n bytes
        there = ends - n >= starts + head
        tail[there & (padded[np.maximum(ends - n, 0)] >= least)] = n
    return head, tail


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids with a space between) and ``decoded_sha256``."""
    definition = tokenizer_from_ranks(read_ranks())
    decoded = decode_ids(encode_texts(load_documents(spark, base), definition), definition)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
