"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)`` and returns what goes on; ``run`` writes each
result to the cluster's shared folder and starts the next stage from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.llm import benchmark_leaks, near_copies, packing, quality, suffix_arrays
from leadlens.llm.batches import load_documents, stored
from leadlens.llm.tokens import tokenizer_json


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the long strings and passages that stand anywhere else too; none is left without text."""
    return suffix_arrays.without_repeated_passages(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, benchmark_leaks.load_benchmark(spark, base))


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark items", benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents under ``base``."""
    docs = load_documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
