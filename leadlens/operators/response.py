"""Spend response: how captured leads respond to daily spend, per campaign.

Each (campaign, day) with spend and captured leads is one point. The curve
is a power law, ``leads = a * spend ** b``, fitted by least squares on
logarithms; a day without leads counts as half a lead, so that it pulls the
curve down instead of dropping out. The fit needs only five sums per campaign, so it is one
aggregation with partial sums on every task, however many days there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.leads import touch_day


def daily_points(ad_rows: DataFrame, rollup: DataFrame, timed_touches: DataFrame,
                 cfg) -> DataFrame:
    """``(campaign_name, day, spend, leads)``: spend of the campaign's in-scope
    ads that day and distinct emails touched that day on their ad keys."""
    spend = ad_rows.groupBy("campaign_name", F.col("date").alias("day")).agg(
        F.sum("cost").alias("spend"))
    key_campaign = (ad_rows.join(rollup.select("ad_id", "ad_key"), "ad_id")
                    .where(F.col("ad_key").isNotNull())
                    .select("ad_key", "campaign_name").distinct())
    leads = (timed_touches.where(F.col("email").isNotNull())
             .withColumn("day", touch_day(cfg))
             .join(key_campaign, "ad_key")
             .select("campaign_name", "day", "email").distinct()
             .groupBy("campaign_name", "day").agg(F.count(F.lit(1)).alias("leads")))
    return spend.join(leads, ["campaign_name", "day"], "left").withColumn(
        "leads", F.coalesce(F.col("leads"), F.lit(0)))


def fit_power_law(points: DataFrame) -> DataFrame:
    """Per campaign: days used (spend > 0), exponent ``b``
    (elasticity of leads to spend), scale ``a``, and ``r2`` of the log fit.
    ``b`` is null with fewer than two distinct spend levels."""
    usable = points.where(F.col("spend") > 0).select(
        "campaign_name", F.log(F.col("spend").cast("double")).alias("x"),
        F.log(F.greatest(F.col("leads").cast("double"), F.lit(0.5))).alias("y"))
    s = usable.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("days"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    n = F.col("days").cast("double")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    b = F.when(vx > 1e-12, cov / vx)
    return s.select(
        "campaign_name", "days",
        F.exp((F.col("sy") - b * F.col("sx")) / n).alias("a"),
        b.alias("b"),
        F.when((vx > 1e-12) & (vy > 1e-12), (cov * cov) / (vx * vy)).alias("r2"),
        F.exp(F.col("sx") / n).alias("typical_daily_spend"))


def spend_response_curve(ad_rows: DataFrame, rollup: DataFrame, timed_touches: DataFrame,
                         cfg) -> DataFrame:
    return fit_power_law(daily_points(ad_rows, rollup, timed_touches, cfg))
