"""How the sources of each language differ in their words, and by which words.

Tasks fold whole documents into stripes: for each word of a language, in how many documents it
stands and how often each source uses it. Stripes are passed on whenever a task holds many, and are
merged by word. From the merged stripes follow each source's word shares, their distance between any two
sources of a language, and the words that a source uses more than its language does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents, slices, stored
from leadlens.llm.joined_texts import joined_words

#: Small letters and every character from U+0080 on.
LETTERS = rb"a-z\x80-\xf4"
#: Counts that a task holds before it passes its stripes on (some 60 MB).
HELD_COUNTS = 250_000
#: Words that a language keeps stand in this many of its documents.
LEAST_DOCUMENTS = 30
#: Shares are whole parts of this, from 1 on; every count is higher by SMOOTHING.
WHOLE, SMOOTHING = 10 ** 9, 5
#: Shares of words by source that are compared at a time.
BLOCK_SHARES = 2_000_000

STRIPES = "lang string, term string, source string, documents long, occurrences long"
FOUND = "lang string, source string, part string, item string, value long"


def _fold(part: pa.RecordBatch, stripes: dict) -> int:
    """Add the documents of one slice to ``stripes[lang][term][source]``; returns how many counts are new."""
    names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True))
    groups = list(dict.fromkeys(names))
    group_of = np.fromiter(map({g: i for i, g in enumerate(groups)}.__getitem__, names), np.int64, len(names))
    distinct, codes, first = joined_words(part.column("text"), LETTERS)
    size = len(distinct)
    text_of = np.repeat(np.arange(len(names)), np.diff(first))
    in_text, n = np.unique(text_of * size + codes, return_counts=True)  # each word of a text once
    text, code = np.divmod(in_text, max(size, 1))
    keys, where = np.unique(group_of[text] * size + code, return_inverse=True)
    documents, occurrences = np.bincount(where), np.bincount(where, n).astype(np.int64)
    words, new = distinct.to_pylist(), 0
    for lang, source in groups:  # the empty word stands for the source itself
        new += source not in stripes[lang][b""]
        stripes[lang][b""][source] = (0, 0)
    for key, docs, times in zip(keys.tolist(), documents.tolist(), occurrences.tolist(), strict=True):
        lang, source = groups[key // size]
        stripe = stripes[lang][words[key % size]]
        old = stripe.get(source)
        new += old is None
        stripe[source] = (docs + old[0], times + old[1]) if old else (docs, times)
    return new


def _stripe_rows(stripes: dict) -> pa.RecordBatch:
    rows = [(lang, term, source, *counts) for lang, terms in stripes.items()
            for term, stripe in terms.items() for source, counts in stripe.items()]
    lang, term, source, documents, occurrences = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.string()), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source, pa.string()),
         pa.array(documents, pa.int64()), pa.array(occurrences, pa.int64())],
        ["lang", "term", "source", "documents", "occurrences"])


def word_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``stripe`` (``source``, ``occurrences``) for each word that stands in
    ``least_documents`` or more of a language's documents, and for the empty word, which has every source."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, held = defaultdict(lambda: defaultdict(dict)), 0
        for part in slices(batches):
            held += _fold(part, stripes)
            if held >= HELD_COUNTS:
                yield _stripe_rows(stripes)
                stripes.clear()
                held = 0
        if stripes:
            yield _stripe_rows(stripes)

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_source = (rows.mapInArrow(fold, STRIPES).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("stripe"))
    return merged.where((F.col("documents") >= least_documents) | (F.col("term") == "")).select("lang", "term", "stripe")


def shares(counts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * counts / wholes), exact for wholes up to 9e15: a long division by thousands."""
    out, rest = np.zeros(np.broadcast(counts, wholes).shape, np.int64), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, wholes)
        out = out * 1000 + digits
    return out + 1


def _compare(lang: str, terms: pa.Array, stripe: pa.ListArray, sources: list[dict],
             n_terms: int) -> Iterator[pa.RecordBatch]:
    """What a block of one language's stripes adds to each distance, and the words that sources use more."""
    names = pa.array([s["source"] for s in sources], pa.string())
    totals = np.array([s["total"] for s in sources], np.int64)
    counts = np.zeros((len(terms), len(names)), np.int64)
    row = np.repeat(np.arange(len(terms)), pc.list_value_length(stripe).to_numpy())
    entries = stripe.flatten()
    counts[row, pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("occurrences").to_numpy()
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
    terms, counts = terms.filter(pa.array(real)), counts[real]
    smooth = SMOOTHING * n_terms
    own = shares(counts + SMOOTHING, np.maximum(totals + smooth, 1))
    usual = shares(counts.sum(1) + SMOOTHING, np.maximum(totals.sum() + smooth, 1))

    def rows(source, part: str, item, value) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), source, pa.array([part] * n, pa.string()), item,
             pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    for i in range(len(names)):
        others = pa.array(np.delete(np.arange(len(names)), i))
        distance = np.abs(own - own[:, i:i + 1]).sum(0)
        yield rows(names.take(pa.array([i] * len(others), pa.int64())), "pair", names.take(others), np.delete(distance, i))
    term, source = np.nonzero((counts > 0) & (own > usual[:, None]))
    yield rows(names.take(pa.array(source)), "term", terms.take(pa.array(term)), own[term, source] - usual[term])


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    In part ``pair``, items are the language's other sources and the value is the sum over all kept words of how
    far the two shares lie apart. In part ``term``, items are the ``top_terms`` words whose share in the source
    exceeds that in the language most. Ranks start at 1 with the highest value; ties go to the smaller item. Null
    texts, languages and sources read as empty; a source without words counts as one. An empty table gives an empty one.
    """
    stripes = stored(word_stripes(docs, least_documents), "word-stripes")
    totals = (stripes.select("lang", F.explode("stripe").alias("s")).groupBy("lang", "s.source")
              .agg(F.sum("s.occurrences").alias("total"))
              .groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("sources")))
    n_terms = stripes.groupBy("lang").agg(F.count(F.when(F.col("term") != "", 1)).alias("n_terms"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                sources, kept = own.column("sources")[0].as_py(), own.column("n_terms")[0].as_py()
                step = max(1, BLOCK_SHARES // len(sources))
                for at in range(0, own.num_rows, step):
                    block = own.slice(at, step)
                    yield from _compare(lang.as_py(), block.column("term"), block.column("stripe"), sources, kept)

    found = (stripes.join(totals.join(n_terms, "lang"), "lang").mapInArrow(compare, FOUND)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item"))
    return (found.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def document_source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """The divergence audit over all documents."""
    return source_divergences(load_documents(spark, base))
