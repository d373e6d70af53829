"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A space before white space or the text's end; there the next word does not begin with the space.
LOOSE_SPACE = r" ([\s\v\x{85}\pZ]|\z)"
WORDS_A_CALL, TEXTS_A_CALL = 500, 50
#: Words that a worker remembers before it starts afresh (some 40 MB).
KNOWN_WORDS = 150_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the 50k byte-level vocabulary
    in the folder that TOKENIZER_DIR names. Read once on Spark's driver and
    shipped to the tasks, so executors need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as f:
        return f.read()


class BatchEncoder:
    """Encodes batches of texts; special-token strings in a text are plain text.

    A byte-level tokenizer always starts a new piece at a space that is followed
    by a visible character. So each distinct word of a batch is encoded once, and the
    texts' ids are put together from the words' ids; texts with other spacing
    are encoded whole. Other kinds of tokenizers encode every text whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.by_word = (isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
                        and not self.tokenizer.pre_tokenizer.add_prefix_space
                        and self.tokenizer.normalizer is None)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.starts_word = np.array([n.startswith("Ġ") for n in names])
        self._forget()
        #: Tokens after which a sentence or line ends.
        self.ends_sentence = np.array([n[-1:] in ".!?Ċ" and n != "" for n in names])

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, flat = [], [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), TEXTS_A_CALL):  # what the library returns is many times larger than the ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + TEXTS_A_CALL], add_special_tokens=False)]
            counts += map(len, found)
            flat.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(flat), np.array(counts, np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct words, each with the space before it, stand in
        ``self.ids``, and how many they are. Words stay known for later batches."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        runs = [" " + " ".join(new[i:i + WORDS_A_CALL]) for i in range(0, len(new), WORDS_A_CALL)]
        ids, _ = self._whole(runs)
        starts = np.flatnonzero(self.starts_word[ids])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.sizes = np.append(self.sizes, np.diff(np.append(starts, len(ids))))
        self.starts = np.append(self.starts, starts + len(self.ids))
        self.ids = np.append(self.ids, ids)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return self.starts[at], self.sizes[at]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) and the number of ids of each text; null reads as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self._whole(texts.to_pylist())
        whole = pc.match_substring_regex(texts, LOOSE_SPACE)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        at = parts.offsets.to_numpy().astype(np.int64)
        pieces, at = parts.flatten(), at - at[0]
        leads = np.zeros(len(pieces), bool)
        leads[at[:-1]] = True
        first = pc.if_else(whole, texts, pieces.take(pa.array(at[:-1]))).dictionary_encode()
        rest = pieces.filter(pa.array(~leads)).dictionary_encode()
        first_ids, first_n = self._whole(first.dictionary.to_pylist())
        rest_at, rest_n = self._words(rest.dictionary.to_pylist())
        pool, sizes = np.concatenate([first_ids, self.ids]), np.concatenate([first_n, rest_n])
        starts = np.concatenate([np.cumsum(first_n) - first_n, rest_at + len(first_ids)])
        which = np.empty(len(pieces), np.int64)
        which[leads] = first.indices.to_numpy()
        which[~leads] = rest.indices.to_numpy().astype(np.int64) + len(first_n)
        n = sizes[which]
        ends = np.cumsum(n)
        take = np.repeat(starts[which] - (ends - n), n)
        take += np.arange(len(take))
        totals = np.append(0, ends)[at]
        return pool[take], np.diff(totals)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> BatchEncoder:
    """One encoder for each worker process and tokenizer."""
    return BatchEncoder(definition)
