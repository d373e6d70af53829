"""Words of a whole batch of texts in one pass over their joined bytes."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa

#: Stands between two texts. No UTF-8 text holds this byte.
SENTINEL = b"\xff"
#: Bytes searched at a time; the words found are many times larger than their bytes.
BLOCK_BYTES = 1_000_000


def joined_words(texts: pa.Array, letters: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, with A to Z as small letters.

    ``letters`` is what a word consists of, as the inside of a byte character class. Returns the
    distinct words, the index of each word in them, and each text's first word (one entry more than
    texts). Null texts have no words.
    """
    joined = SENTINEL.join(t or b"" for t in texts.cast(pa.large_binary()).to_pylist()).lower()
    words, gap = re.compile(rb"[" + letters + rb"]+|\xff"), re.compile(rb"[^" + letters + rb"]")
    cuts = [0]
    while cuts[-1] < len(joined):
        found = gap.search(joined, cuts[-1] + BLOCK_BYTES)
        cuts.append(found.start() if found else len(joined))
    blocks = [pa.array(words.findall(joined, a, b), pa.binary()) for a, b in pairwise(cuts)]
    chunks = pa.chunked_array(blocks, pa.binary()).dictionary_encode().unify_dictionaries().chunks
    distinct = chunks[-1].dictionary if chunks else pa.array([], pa.binary())
    codes = np.concatenate([np.zeros(0, np.int64), *(c.indices.to_numpy() for c in chunks)]).astype(np.int64)
    borders = np.flatnonzero(codes == distinct.index(pa.scalar(SENTINEL, pa.binary())).as_py())
    first = np.concatenate([[0], borders - np.arange(len(borders)), [len(codes) - len(borders)]])
    return distinct, np.delete(codes, borders), first if len(texts) else np.zeros(1, np.int64)
