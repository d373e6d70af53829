"""Ad delivery: scope, per-ad rollup, delivery ratios and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import (ad_key, in_date_window, is_json, json_text, percent_label,
                                        safe_ratio, scaled)
from leadlens.operators.merge import latest_restatements
from leadlens.sources.sinks import write_snapshot

AD_ATTRIBUTES = ("ad_name", "ad_group_id", "ad_group_name", "campaign_id", "campaign_name",
                 "platform")


def scope_ads(ad_daily: DataFrame, w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    """Delivery rows of the report: one platform, the report campaigns and the
    window's days, each row once per occurrence, with the payload's
    campaign id. All three conditions reach the Parquet scan."""
    return (ad_daily
            .where((F.col("platform") == F.lit(cfg.platform))
                   & F.col("campaign_name").isin(*cfg.campaigns)
                   & in_date_window("date", w))
            .select("ad_id", "ad_name", "ad_group_id", "ad_group_name",
                    json_text("raw_payload", "campaign_id").alias("campaign_id"),
                    "campaign_name", "platform", "date", "cost", "impressions",
                    "outbound_clicks"))


def ad_rollup(ad_rows: DataFrame) -> DataFrame:
    """One row per ad: each attribute is its own minimum (binary order), spend
    and impressions are sums (null if all null), link clicks sum outbound
    clicks (0 if all null); ``ad_key`` normalises the minimum name."""
    rolled = ad_rows.groupBy("ad_id").agg(
        *[F.min(c).alias(c) for c in AD_ATTRIBUTES],
        F.sum("cost").cast("decimal(18,2)").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("outbound_clicks"), F.lit(0)).cast("long").alias("link_clicks"))
    return rolled.withColumn("ad_key", ad_key("ad_name"))


def delivery_kpis(df: DataFrame) -> DataFrame:
    """Add click-through label, cost per mille and cost per click."""
    return df.withColumns({
        "ctr_pct": percent_label(F.col("link_clicks"), F.col("impressions")),
        "cpm": safe_ratio(scaled(F.col("spend"), 1000), F.col("impressions"), 2),
        "cost_per_click": safe_ratio(F.col("spend"), F.col("link_clicks"), 2),
    })


def ad_fatigue(ad_daily: DataFrame, cfg: ReportConfig, days: int = 7) -> DataFrame:
    """Per in-scope ad: its latest click rate over ``days`` calendar days beside its best.

    Rates are taken at the end of every day with a delivery row, once the ad is ``days`` days old,
    from the latest restated figures. Missing days and null figures add nothing to the sums.
    """
    rows = latest_restatements(ad_daily.select(
        "ad_id", "date", "platform", "campaign_name", "impressions", "outbound_clicks", "loaded_at"))
    scoped = rows.where((F.col("platform") == F.lit(cfg.platform)) & F.col("campaign_name").isin(*cfg.campaigns))
    day = F.unix_date("date")
    week = Window.partitionBy("ad_id").orderBy(day).rangeBetween(1 - days, 0)
    shown, clicks = F.sum("impressions").over(week), F.coalesce(F.sum("outbound_clicks").over(week), F.lit(0))
    rated = scoped.select(
        "ad_id", "date", shown.alias("shown"), (F.lit(100.0) * F.try_divide(clicks, shown)).alias("rate"),
        (day - F.min(day).over(Window.partitionBy("ad_id"))).alias("age"))
    per_ad = rated.where((F.col("age") >= days - 1) & (F.col("shown") > 0)).groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("days"), F.max("rate").alias("peak_rate"),
        F.max(F.struct("date", "rate")).getField("rate").alias("latest_rate"))
    return per_ad.withColumn("drop_pct", F.lit(100.0) * (1 - F.try_divide("latest_rate", "peak_rate")))


def ad_delivery_kpis(ad_daily: DataFrame, w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    return delivery_kpis(ad_rollup(scope_ads(ad_daily, w, cfg))).select(
        "ad_id", "ctr_pct", "cpm", "cost_per_click")


def ad_rename_log(ad_daily: DataFrame) -> DataFrame:
    """Ads delivered under two or more names, with the days each name was seen."""
    per_name = (ad_daily.where(F.col("ad_name").isNotNull())
                .groupBy("ad_id", "ad_name")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    names = Window.partitionBy("ad_id")
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(names))
            .where(F.col("_names") >= 2)
            .select("ad_id", "ad_name", "first_date", "last_date",
                    ad_key("ad_name").alias("ad_key")))


def payload_reason(payload: str = "raw_payload"):
    """Why a payload cannot give a campaign id: 'null', 'invalid' or 'missing';
    null for a clean payload."""
    p = F.col(payload)
    # A JSON object parses to a non-null map; anything else (array, scalar,
    # truncated or malformed text) is invalid.
    as_object = F.try_parse_json(p)
    is_object = is_json(p) & as_object.isNotNull() & (F.schema_of_variant(as_object).startswith("OBJECT"))
    kind = F.try_variant_get(as_object, "$.campaign_id", "string")
    is_string = F.schema_of_variant(F.variant_get(as_object, "$.campaign_id", "variant")) == "STRING"
    return (F.when(p.isNull(), F.lit("null"))
            .when(~is_object, F.lit("invalid"))
            .when(kind.isNull() | ~is_string, F.lit("missing")))


def ad_payload_quarantine(ad_daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivery rows into (quarantined, clean) by payload usability."""
    tagged = ad_daily.withColumn("reason", payload_reason())
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "ad_id", "date", "loaded_at", "raw_payload", "reason")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def store_quarantine(ad_daily: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Store quarantined delivery rows and clean rows as their own tables
    (each a new snapshot run, see :mod:`leadlens.sources.sinks`)."""
    quarantined, clean = ad_payload_quarantine(ad_daily)
    write_snapshot(quarantined, quarantine_path)
    write_snapshot(clean, clean_path)


def approx_daily_cpc_quantiles(ad_daily: DataFrame, w: ReportWindow, cfg: ReportConfig,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily cost per click per
    campaign. ``percentile_approx`` keeps a bounded sketch per group, merged
    across tasks, with rank error about ``1/accuracy`` of the group size."""
    rows = scope_ads(ad_daily, w, cfg).where(
        F.col("cost").isNotNull() & (F.col("outbound_clicks") > 0))
    cpc = (F.col("cost") / F.col("outbound_clicks")).cast("double")
    return rows.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(cpc, 0.5, accuracy).alias("p50"),
        F.percentile_approx(cpc, 0.9, accuracy).alias("p90"))
