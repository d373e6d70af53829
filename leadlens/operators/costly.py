"""Ads that bring fewer leads for their money than the rest of their group, beyond chance."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import in_date_window
from leadlens.operators.merge import latest_restatements

#: Chances below this count as 0.
LEAST = 1e-12


def binomial_cdf(hits: np.ndarray, tries: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Chance of at most ``hits`` in ``tries`` independent tries; ``chance`` lies between 0 and 1.

    Terms are added outward from ``hits``, on the side where they shrink."""
    k, n, p = (np.asarray(x, float) for x in (hits, tries, chance))
    lower = k < n * p
    at = np.where(lower, k, np.minimum(k + 1, n))
    log_gamma = np.vectorize(lgamma, otypes=[float])
    term = np.exp(log_gamma(n + 1) - log_gamma(at + 1) - log_gamma(n - at + 1) + at * np.log(p) + (n - at) * np.log1p(-p))
    term[k >= n] = 0  # nothing lies above
    total = term.copy()
    while (term > total * 1e-17).any():
        term = term * np.where(lower, at * (1 - p) / ((n - at + 1) * p), (n - at) * p / ((at + 1) * (1 - p)))
        at = np.where(lower, np.maximum(at - 1, 0), np.minimum(at + 1, n))
        total += term
    return np.where(lower, total, 1 - total)


@F.arrow_udf(DoubleType())
def _chance_of_so_few(leads: pa.Array, all_leads: pa.Array, share: pa.Array) -> pa.Array:
    return pa.array(binomial_cdf(*(x.to_numpy(zero_copy_only=False) for x in (leads, all_leads, share))))


def with_q_value(rows: DataFrame) -> DataFrame:
    """Add ``q_value``, the false discovery rate at which a row's ``p_value`` would count.

    Rows are ranked within narrow ranges of p, some 650 at most, whose sizes and minima are then
    carried over, so no task ranks them all."""
    ranges = rows.withColumn("_range", F.when(F.col("p_value") > 0, F.floor(-16 * F.log2("p_value"))).otherwise(1000))
    below = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select(
        "_range", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("_below"), F.sum("n").over(every).alias("_all"))
    within = Window.partitionBy("_range").orderBy("p_value")  # equal values share the highest rank
    ranked = ranges.join(sizes, "_range").withColumn(
        "_q", F.col("p_value") * F.col("_all") / (F.col("_below") + F.count(F.lit(1)).over(within)))
    least = ranked.groupBy("_range").agg(F.min("_q").alias("_q")).select("_range", F.min("_q").over(above).alias("_above"))
    upward = within.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    q = F.least(F.min("_q").over(upward), "_above")
    return ranked.join(least, "_range").select(*rows.columns, F.when(q < LEAST, 0.0).otherwise(q).alias("q_value"))


def costly_ads(ad_daily: DataFrame, rollup: DataFrame, counts: DataFrame, w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    """Per ad group and ad key with spend: leads beside those its share of the group's spend would bring,
    and the chance of so few.

    Costs are the latest restated ones. Groups with one such key have nothing to compare and are left
    out. A key in several groups brings all its leads to each.
    """
    rows = latest_restatements(ad_daily.where(in_date_window("date", w)).select(
        "ad_id", "date", "platform", "campaign_name", "cost", "loaded_at"))
    scoped = rows.where((F.col("platform") == F.lit(cfg.platform)) & F.col("campaign_name").isin(*cfg.campaigns))
    keys = rollup.where("ad_group_id IS NOT NULL AND ad_key IS NOT NULL").select("ad_id", "ad_group_id", "ad_key")
    spent = (scoped.groupBy("ad_id").agg(F.sum("cost").alias("cost")).join(keys, "ad_id")
             .groupBy("ad_group_id", "ad_key").agg(F.sum("cost").cast("decimal(18,2)").alias("spend")).where("spend > 0"))
    leads = F.coalesce("leads_captured", F.lit(0)).cast("long")
    found = spent.join(counts.select("ad_key", "leads_captured"), "ad_key", "left").withColumn("leads", leads)
    totals = found.groupBy("ad_group_id").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("leads").alias("all_leads"), F.sum("spend").cast("double").alias("all_spend"))
    share = F.col("spend").cast("double") / F.col("all_spend")
    p = _chance_of_so_few("leads", "all_leads", "share")
    judged = (found.join(totals.where("keys > 1"), "ad_group_id").withColumn("share", share).withColumn("p_value", p)
              .select("ad_group_id", "ad_key", "spend", "leads", (F.col("all_leads") * F.col("share")).alias("expected_leads"),
                      F.when(F.col("p_value") < LEAST, 0.0).otherwise(F.col("p_value")).alias("p_value")))
    return with_q_value(judged)
