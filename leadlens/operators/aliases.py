"""Ad tag aliases: misspelt utm_medium values mapped to the ad they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import ReportConfig
from leadlens.functions.columns import ad_key, is_paid_source


class AliasConflict(ValueError):
    """Two alias rows normalise to one variant but name different ads."""


def alias_pairs_frame(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """An alias table given inline as (variant, canonical) pairs."""
    return spark.createDataFrame(pairs, "variant string, canonical string")


def alias_lookup(ad_aliases: DataFrame) -> DataFrame:
    """Normalised map ``(variant_key, canonical_key)``, one row per variant key.

    Raises :class:`AliasConflict` if one variant key maps to two canonical
    keys: a lookup must give one answer, and a join on a duplicated key would
    silently double the touches that hit it.
    """
    keyed = (ad_aliases
             .where(F.col("variant").isNotNull() & F.col("canonical").isNotNull())
             .select(ad_key("variant").alias("variant_key"),
                     ad_key("canonical").alias("canonical_key")))
    per_key = keyed.groupBy("variant_key").agg(
        F.min("canonical_key").alias("canonical_key"),
        F.count_distinct("canonical_key").alias("targets"))
    stats = per_key.where(F.col("targets") > 1).agg(
        F.count(F.lit(1)).alias("conflicts"), F.max("variant_key").alias("example")).first()
    if stats["conflicts"]:
        raise AliasConflict(
            f"{stats['conflicts']} alias variant(s) map to different ads, e.g. {stats['example']!r}")
    return per_key.select("variant_key", "canonical_key")


def resolve_ad_key(df: DataFrame, tag_col: str, lookup: DataFrame) -> DataFrame:
    """Add ``ad_key``: the alias target of K(tag) if there is one, else K(tag).

    One hop only: a canonical key is never looked up again. ``lookup`` has
    unique variant keys, so the left join never multiplies rows.
    """
    tagged = df.withColumn("_tag_key", ad_key(tag_col))
    joined = tagged.join(lookup, tagged["_tag_key"] == lookup["variant_key"], "left")
    return joined.withColumn("ad_key", F.coalesce(F.col("canonical_key"), F.col("_tag_key"))) \
        .drop("_tag_key", "variant_key", "canonical_key")


def alias_conflicts(ad_aliases: DataFrame, ad_daily: DataFrame) -> DataFrame:
    """Audit of the alias list: per alias row, whether its normalised variant
    has another target, and whether its target names any ad ever delivered."""
    keyed = ad_aliases.select("variant", "canonical",
                              ad_key("variant").alias("variant_key"),
                              ad_key("canonical").alias("canonical_key"))
    targets = keyed.groupBy("variant_key").agg(
        F.count_distinct("canonical_key").alias("_targets"))
    known = ad_daily.select(ad_key("ad_name").alias("canonical_key")).where(
        F.col("canonical_key").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return (keyed.join(targets, "variant_key", "left")
            .join(known, "canonical_key", "left")
            .select("variant", "canonical", "variant_key", "canonical_key",
                    (F.coalesce(F.col("_targets"), F.lit(0)) > 1).alias("conflict"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


# Most edits between a misspelt tag and the ad key it is taken for.
MAX_EDITS = 3


def _key_pieces(keys: DataFrame, max_edits: int) -> DataFrame:
    """Each ad key cut into ``max_edits + 1`` pieces of even length."""
    n = max_edits + 1
    return keys.select("ad_key", F.char_length("ad_key").alias("size"),
                       F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")).selectExpr(
        "ad_key", "size", "piece",
        f"substring(ad_key, piece * size div {n} + 1, (piece + 1) * size div {n} - piece * size div {n}) AS text")


def _tag_pieces(tags: DataFrame, max_edits: int) -> DataFrame:
    """The parts of each tag that can be an unchanged piece of a key, for every length of key
    within reach. The piece before which ``piece`` or fewer edits lie is enough, so its place
    in the tag can differ by that many characters only, and likewise counted from the end."""
    n = max_edits + 1
    return (tags.selectExpr("tag_key", "char_length(tag_key) AS tag_size")
            .selectExpr("*", f"explode(sequence(greatest(1, tag_size - {max_edits}), tag_size + {max_edits})) AS size")
            .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
            .selectExpr("*", f"CAST(piece * size div {n} AS INT) AS start",
                        f"CAST((piece + 1) * size div {n} - piece * size div {n} AS INT) AS length")
            .selectExpr("*", f"greatest(0, start - piece, start + tag_size - size - ({max_edits} - piece)) AS first",
                        f"least(tag_size - length, start + piece, start + tag_size - size + ({max_edits} - piece)) AS last")
            .where("first <= last")
            .selectExpr("tag_key", "size", "piece", "length", "explode(sequence(first, last)) AS at")
            .selectExpr("tag_key", "size", "piece", "substring(tag_key, at + 1, length) AS text"))


def nearest_keys(tags: DataFrame, keys: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each ``tag_key``, the ``ad_key`` with the fewest character edits (ties: the smallest),
    and the number of ``edits``; tags with no key within ``max_edits`` are left out.

    Of ``max_edits + 1`` pieces of a key one at least survives that many edits. Tags and keys
    meet in an equi-join on such pieces, and only pairs that do are measured, by an edit
    distance that stops at the limit. Both inputs hold distinct, non-empty strings.
    """
    pairs = (_tag_pieces(tags, max_edits).join(_key_pieces(keys, max_edits), ["size", "piece", "text"])
             .withColumn("edits", F.levenshtein("tag_key", "ad_key", max_edits)).where(F.col("edits") >= 0))
    return (pairs.groupBy("tag_key").agg(F.min(F.struct("edits", "ad_key")).alias("_best"))
            .select("tag_key", "_best.ad_key", "_best.edits"))


def alias_suggestions(leads: dict[str, DataFrame], ad_daily: DataFrame, lookup: DataFrame,
                      cfg: ReportConfig) -> DataFrame:
    """Tags of paid leads that name no ad, with the ad each most likely means.

    ``leads`` maps the id column of each lead table to the table. ``leads`` in the result counts
    distinct lead rows with the tag, ``listed_key`` is what the alias list already says.
    """
    keys = ad_daily.select(ad_key("ad_name").alias("ad_key")).where(F.col("ad_key") != "").distinct()
    tagged = None
    for id_column, rows in leads.items():
        part = rows.where(is_paid_source("utm_source", cfg)).select(
            F.lit(id_column).alias("channel"), F.col(id_column).alias("source_id"), ad_key("utm_medium").alias("tag_key"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = (tagged.where(F.col("tag_key") != "")
              .join(keys, F.col("tag_key") == F.col("ad_key"), "left_anti").distinct()
              .groupBy("tag_key").agg(F.count(F.lit(1)).alias("leads")))
    found = nearest_keys(counts.select("tag_key"), keys)
    return (counts.join(found, "tag_key")
            .join(lookup, F.col("tag_key") == F.col("variant_key"), "left")
            .select("tag_key", "ad_key", "edits", "leads", F.col("canonical_key").alias("listed_key")))
