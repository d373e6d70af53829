"""Lead counts per ad key: per channel, captured, generated and qualified.

All counts are exact distinct counts computed as two aggregations with
partial (map-side) steps: first one row per ``(ad_key, identity)``, then one
row per ``ad_key``. An ad tag carrying a large share of all touches is
collapsed on every task before either shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import flag, identity
from leadlens.operators.touches import CHANNELS

CHANNEL_COUNT = {"signup": "signups", "inbound": "inbounds", "application": "applications"}


def identities(keys: DataFrame) -> DataFrame:
    """One row per ``(ad_key, identity)`` with identity = email, else phone.

    ``has_email`` marks identities that are an email; the ``email_via_*``
    flags say which channels that email came through, ``via_*`` whether any
    contact of the group came through the channel, and ``is_icp`` whether any
    touch of the identity qualified. Contacts with neither email nor phone
    form the null identity, kept only so that their ad key still has a row.
    A blank '' email is a value: all blanks are one identity.
    """
    has_email = F.col("email").isNotNull()
    return (keys.withColumn("identity", identity("email", "phone"))
            .groupBy("ad_key", "identity")
            .agg(F.max(flag(has_email)).alias("has_email"),
                 *[F.max(flag(has_email & (F.col(f"via_{c}") == 1))).alias(f"email_via_{c}")
                   for c in CHANNELS],
                 *[F.max(f"via_{c}").alias(f"via_{c}") for c in CHANNELS],
                 F.max("is_icp").alias("is_icp")))


def icp_identities(keys: DataFrame) -> DataFrame:
    """Qualified flag per ``(ad_key, identity)``; touches without contact dropped."""
    return identities(keys).where(F.col("identity").isNotNull()).select(
        "ad_key", "identity", F.col("is_icp").cast("int").alias("is_icp"))


def lead_counts(keys: DataFrame) -> DataFrame:
    """Per ad key with a touch: distinct emails per channel, captured (over
    all channels), generated (inbound + application) and qualified identities.

    ``has_touch_*`` say whether the key has any touch in the channel and
    ``has_identity`` whether it has any identity; they decide the rows of the
    narrower per-measure queries.
    """
    known = F.col("identity").isNotNull()
    counts = identities(keys).groupBy("ad_key").agg(
        *[F.sum(f"email_via_{c}").cast("long").alias(CHANNEL_COUNT[c]) for c in CHANNELS],
        F.sum("has_email").cast("long").alias("leads_captured"),
        F.sum(F.when(known, F.col("is_icp")).otherwise(0)).cast("long").alias("icp_leads"),
        *[F.max(f"via_{c}").alias(f"has_touch_{c}") for c in CHANNELS],
        F.max(flag(known)).alias("has_identity"))
    return counts.withColumn("leads_generated", F.col("inbounds") + F.col("applications"))


def cross_channel_overlap(keys: DataFrame) -> DataFrame:
    """Per ad key and channel count c, the emails seen through exactly c channels."""
    per_email = (keys.where(F.col("email").isNotNull())
                 .groupBy("ad_key", "email")
                 .agg(*[F.max(f"via_{c}").alias(c) for c in CHANNELS]))
    channels = sum((F.col(c) for c in CHANNELS), F.lit(0)).cast("int")
    return (per_email.withColumn("channels", channels)
            .groupBy("ad_key", "channels").agg(F.count(F.lit(1)).alias("emails")))


def unmatched_touch_tags(touches: DataFrame, rollup: DataFrame) -> DataFrame:
    """Touches whose ad key is null or names no in-scope ad, per channel and
    key: touch rows (repeats counted) and distinct emails."""
    ad_keys = rollup.select("ad_key").where(F.col("ad_key").isNotNull()).distinct()
    lost = touches.join(ad_keys, "ad_key", "left_anti")
    return lost.groupBy("channel", "ad_key").agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("email").alias("emails"))


def placement_lead_counts(inbound: DataFrame, cfg) -> DataFrame:
    """Inbound leads per form placement (allowed or not) and ad key: distinct
    emails and distinct qualified identities."""
    per_identity = (inbound.withColumn("identity", identity("email", "phone"))
                    .groupBy("from_source", "ad_key", "identity")
                    .agg(F.max(flag(F.col("email").isNotNull())).alias("has_email"),
                         F.max("is_icp").alias("is_icp")))
    known = F.col("identity").isNotNull()
    return per_identity.groupBy("from_source", "ad_key").agg(
        F.sum("has_email").cast("long").alias("leads"),
        F.sum(F.when(known, F.col("is_icp")).otherwise(0)).cast("long").alias("icp_leads")
    ).select("from_source", "ad_key",
             F.coalesce(F.col("from_source").isin(*cfg.inbound_placements), F.lit(False))
             .alias("allowed"), "leads", "icp_leads")


def touch_day(cfg):
    """Calendar day of a touch: stored day for signups, local day otherwise."""
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(cfg.local_tz), F.col("event_at")))
    return F.when(F.col("channel") == "signup", F.to_date("event_at")).otherwise(local)


def daily_ad_funnel(ad_rows: DataFrame, rollup: DataFrame, timed_touches: DataFrame,
                    cfg) -> DataFrame:
    """Per ad key and day: spend of its in-scope ads and distinct emails of
    that day's touches; keys of ads only."""
    keyed = ad_rows.join(rollup.select("ad_id", "ad_key"), "ad_id")
    spend = keyed.groupBy("ad_key", F.col("date").alias("day")).agg(
        F.sum("cost").cast("decimal(18,2)").alias("spend"))
    ad_keys = rollup.select("ad_key").where(F.col("ad_key").isNotNull()).distinct()
    touched = (timed_touches.join(ad_keys, "ad_key", "left_semi")
               .withColumn("day", touch_day(cfg))
               .groupBy("ad_key", "day").agg(F.count_distinct("email").alias("leads")))
    cond = spend["ad_key"].eqNullSafe(touched["ad_key"]) & (spend["day"] == touched["day"])
    out = spend.join(touched, cond, "full")
    return out.select(F.coalesce(spend["ad_key"], touched["ad_key"]).alias("ad_key"),
                      F.coalesce(spend["day"], touched["day"]).alias("day"),
                      spend["spend"],
                      F.coalesce(touched["leads"], F.lit(0)).cast("long").alias("leads"))


def approx_leads_captured(touches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lead emails per ad key from mergeable HyperLogLog++
    sketches: one shuffle of small sketches instead of an exact distinct.
    Repeated rows never raise an estimate."""
    return touches.groupBy("ad_key").agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("leads_estimate"))


def ad_key_collisions(rollup: DataFrame, counts: DataFrame) -> DataFrame:
    """Ad keys shared by two or more in-scope ads: each such ad receives the
    key's full lead counts, so the TOTAL row counts the key's captured leads
    ``ads - 1`` extra times. Lists the ads and that overcount."""
    shared = (rollup.where(F.col("ad_key").isNotNull()).groupBy("ad_key")
              .agg(F.count(F.lit(1)).alias("ads"),
                   F.array_sort(F.collect_set("ad_id")).alias("ad_ids"),
                   F.array_sort(F.collect_set("ad_name")).alias("ad_names"))
              .where(F.col("ads") >= 2))
    captured = counts.select("ad_key", "leads_captured")
    return (shared.join(captured, "ad_key", "left")
            .withColumn("leads_captured", F.coalesce(F.col("leads_captured"), F.lit(0)).cast("long"))
            .withColumn("extra_leads_in_total",
                        ((F.col("ads") - 1) * F.col("leads_captured")).cast("long")))
