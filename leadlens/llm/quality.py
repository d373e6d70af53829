"""Quality rules over document texts, compiled into Spark expressions.

``RULES`` states each measure's allowed range; measures are ratios of words, lines,
symbols and stop words. Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.batches import load_documents
from leadlens.llm.expressions import let, words

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that for it with as was on be by at are this from or an not "
    "der die das und ist in zu den mit von sich des auf ein eine nicht dem "
    "le la les de des et en un une du est que qui pour dans au par sur "
    "el los las y se del con por su para una lo como").split()
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: (measure, least, most, least number of words from which the rule holds); None: no bound.
RULES = (
    ("n_words", 10, None, 0),
    ("repeat_share", None, 0.2, 0),
    ("mean_word_length", 2.0, 15.0, 0),
    ("symbols_per_word", None, 0.3, 0),
    ("dup_line_share", None, 0.5, 0),
    ("ellipsis_line_share", None, 0.3, 0),
    ("bullet_line_share", None, 0.9, 0),
    ("n_stop_words", 2, None, 50),
)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words found twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts whose windows are not all
    distinct go on to sort them and add up what their repeated ones cover."""
    n_windows = F.size(tokens) - (window - 1)

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, j: (
            (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    def over(hashed: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), n_windows - 1),
                             lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(window))))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(n_windows < 2, 0).otherwise(let(F.transform(tokens, lambda w: F.xxhash64(w)), over))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and ratios that ``RULES`` refers to."""
    text = F.coalesce(F.col("text"), F.lit(""))
    some_word = r"[^\x20\x09-\x0D]"
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(some_word))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    out = docs.select("*", words(text).alias("_words"), lines.alias("_lines"), text.alias("_text"))
    out = out.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect("_words", F.array(*map(F.lit, dict.fromkeys(STOP_WORDS))))).alias("n_stop_words"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.filter("_lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("_ellipsis"),
        F.size(F.filter("_lines", lambda x: x.rlike(r"^\s*[-*•]\s"))).alias("_bullets"))
    return out.select(
        "*", share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
        share(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
        share(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        share(F.col("n_dup_lines"), F.col("_n_lines")).alias("dup_line_share"),
        share(F.col("_ellipsis"), F.col("_n_lines")).alias("ellipsis_line_share"),
        share(F.col("_bullets"), F.col("_n_lines")).alias("bullet_line_share"))


def passes(rules: tuple = RULES) -> Column:
    """One condition out of the threshold table."""
    verdict = F.lit(True)
    for measure, least, most, from_words in rules:
        value = F.col(measure)
        bad = F.lit(False)
        if least is not None:
            bad = bad | (value < least)
        if most is not None:
            bad = bad | (value > most)
        verdict = verdict & ~(bad & (F.col("n_words") >= from_words))
    return verdict


def rate_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row each.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated
    5-word windows; ``kept``: all of ``RULES`` hold. A null text is an empty one and fails;
    null and repeated doc_ids keep their rows; further columns are ignored.
    """
    return measured(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias("base_failed"),
        passes().alias("_passes")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("_passes")).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes ``RULES``, with their columns."""
    text_only = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
                            F.col("text").alias("text"))
    return measured(text_only).where(passes()).select("_row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdicts of all documents under ``base``."""
    return rate_documents(load_documents(spark, base))
