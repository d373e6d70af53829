"""Removal of long word sequences that earlier documents already hold.

Reference shards, the passages that other documents may repeat, are built into suffix
automata; later documents stream through them, and where the longest match that ends at a
word reaches the threshold, the matched words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, releasing, slices, with_row_key, word_hashes
from leadlens.llm.repeats import covered, repeated_spans

MIN_WORDS = 50
LAST = 2 ** 63 - 1
CLEANED = "doc_id long, n_words long, n_removed long, kept string"


class SuffixAutomaton:
    """All word sequences of the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, text: list[int]) -> None:
        last = 0
        for word in text:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        following, link, length = self.next, self.link, self.length
        known = following[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = len(length)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and word not in following[p]:
                following[p][word] = new
                p = link[p]
            if p < 0:
                return new
            q = following[p][word]
            if length[q] == length[p] + 1:
                link[new] = q
                return new
        else:
            new, p, q = None, last, known
        clone = len(length)
        following.append(following[q].copy())
        length.append(length[p] + 1)
        link.append(link[q])
        while p >= 0 and following[p].get(word) == q:
            following[p][word] = clone
            p = link[p]
        link[q] = clone
        if new is None:
            return clone
        link[new] = clone
        return new

    def matches(self, text: list[int]) -> list[int]:
        """For each word, how many words up to it stand together in an added text."""
        following, link, length = self.next, self.link, self.length
        state, n, out = 0, 0, []
        for word in text:
            while state and word not in following[state]:
                state = link[state]
                n = length[state]
            if word in following[state]:
                state = following[state][word]
                n += 1
            out.append(n)
        return out


def earlier_windows(groups: list[int], contexts: list[np.ndarray], first_docs: list[int]) -> list[np.ndarray]:
    """Masks over the windows of ``MIN_WORDS`` words in each context: found in a context
    of the same group whose first document is earlier. Contexts come ordered by group and document."""
    out, waiting, group, doc, automaton = [], [], None, None, SuffixAutomaton()
    for g, units, d in zip(groups, contexts, first_docs, strict=True):
        text = units.tolist()
        if g != group:
            automaton, waiting = SuffixAutomaton(), []
        elif d != doc:
            for w in waiting:
                automaton.add(w)
            waiting = []
        group, doc = g, d
        found = np.array(automaton.matches(text) if len(automaton.length) > 1 else [0] * len(text))
        out.append(found[MIN_WORDS - 1:] >= MIN_WORDS)
        waiting.append(text)
    return out


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Every document without the words that lie in ``MIN_WORDS`` consecutive words which also
    stand in a document with a smaller doc_id; one row each.

    Sequences are judged on the input. ``kept`` joins the remaining words by one space. A
    null text has no words; rows of one doc_id do not count as repeats of each other; a
    document without doc_id comes after all others; further columns are ignored.
    """
    keyed = with_row_key(docs)
    ordered = keyed.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))
    spans = repeated_spans(ordered, word_hashes, np.uint64, MIN_WORDS, earlier_windows, earlier=True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, s in zip(part.column("text"), part.column("spans"), strict=True):
                words = text.as_buffer().to_pybytes().split()
                if not s.is_valid:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                gone = covered(s, len(words))
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((len(words), int(gone.sum()), b" ".join(kept)))
            n, removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(releasing(clean), CLEANED)


def deduplicated_words(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` without word sequences of earlier ones, with a digest of what is left."""
    cleaned = remove_repeated_words(load_documents(spark, base))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
