"""Plan shape, approximation bounds, and invariance properties."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from leadlens.config import DEFAULT_WINDOW
from leadlens.plans import jobs
from leadlens.plans.report import FunnelReport
from leadlens.sources.io import load_inputs

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["ad_funnel_report", "conversion_candidates", "prospect_ad_links",
                                  "owner_performance", "daily_ad_funnel", "input_profile"])
def test_no_nested_loop_cartesian_or_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in BAD_OPERATORS if op in plan]


def test_window_filters_reach_the_scans(spark):
    r = FunnelReport(load_inputs(spark, data_dir("sf0.001")), DEFAULT_WINDOW)
    plan = plan_text(r.touches) + plan_text(r.ad_rows) + plan_text(r.activity)
    for pushed in ("GreaterThanOrEqual(date_joined", "GreaterThanOrEqual(created_at",
                   "GreaterThanOrEqual(date,", "GreaterThanOrEqual(modified_on",
                   "EqualTo(platform,SocialAds)"):
        assert pushed in plan


def test_approx_leads_within_bound(spark):
    base = data_dir("sf0.01")
    exact = {r["ad_key"]: r["leads_captured"] for r in jobs.leads_captured(spark, base).collect()}
    est = {r["ad_key"]: r["leads_estimate"] for r in jobs.approx_leads_captured(spark, base).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_within_rank_bound(spark):
    base = data_dir("sf0.01")
    r = FunnelReport(load_inputs(spark, base), DEFAULT_WINDOW)
    vals = (r.ad_rows.where(F.col("cost").isNotNull() & (F.col("outbound_clicks") > 0))
            .select("campaign_name", (F.col("cost") / F.col("outbound_clicks")).cast("double").alias("v"))
            .collect())
    groups = {}
    for row in vals:
        groups.setdefault(row["campaign_name"], []).append(row["v"])
    got = jobs.approx_daily_cpc_quantiles(spark, base).collect()
    assert {g["campaign_name"] for g in got} == set(groups)
    for g in got:
        xs = sorted(groups[g["campaign_name"]])
        n = len(xs)
        assert g["n"] == n
        for q, value in ((0.5, g["p50"]), (0.9, g["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def _report_rows(report):
    return sorted(tuple(r) for r in report.collect())


def test_repeated_input_rows_change_nothing(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    doubled = inputs.replace(**{t: getattr(inputs, t).unionByName(getattr(inputs, t))
                                for t in ("signups", "inbound_forms", "applications", "crm_activity")})
    base = FunnelReport(inputs, DEFAULT_WINDOW).report
    again = FunnelReport(doubled, DEFAULT_WINDOW).report
    assert _report_rows(base) == _report_rows(again)


def test_partitioning_changes_nothing(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    shuffled = inputs.replace(**{t: getattr(inputs, t).repartition(7)
                                 for t in ("signups", "inbound_forms", "applications",
                                           "crm_activity", "ad_daily")})
    assert _report_rows(FunnelReport(inputs, DEFAULT_WINDOW).report) == \
        _report_rows(FunnelReport(shuffled, DEFAULT_WINDOW).report)


def test_count_laws(spark):
    base = data_dir("sf0.01")
    counts = jobs.ad_lead_counts(spark, base).collect()
    for c in counts:
        channels = [c["signups"], c["inbounds"], c["applications"]]
        assert max(channels) <= c["leads_captured"] <= sum(channels)
    for f in jobs.ad_sales_funnel(spark, base).collect():
        assert max(f["prospects"], f["sessions_scheduled"], f["sessions_done"]) <= f["assigned_leads"]
    winners = jobs.conversion_winners(spark, base)
    assert winners.count() == winners.select("email").distinct().count()
    credits = jobs.linear_attribution(spark, base).agg(
        F.sum(F.col("eng_credit") + F.col("gen_credit"))).first()[0]
    emails = jobs.conversion_candidates(spark, base).where(F.col("email").isNotNull()) \
        .select("email").distinct().count()
    assert abs((credits or 0) - emails) < 1e-9
    overlap = {}
    for o in jobs.cross_channel_overlap(spark, base).collect():
        overlap[o["ad_key"]] = overlap.get(o["ad_key"], 0) + o["emails"]
    captured = {c["ad_key"]: c["leads_captured"] for c in counts if c["leads_captured"]}
    assert overlap == captured


def test_period_over_period_matches_two_reports(spark):
    base = data_dir("sf0.01")
    got = {r["ad_id"]: r for r in jobs.period_over_period_report(spark, base).collect()}
    cur = {r["ad_id"]: r for r in jobs.ad_funnel_report(spark, base).collect() if r["ad_id"] != "TOTAL"}
    prev_w = DEFAULT_WINDOW.previous_month_same_days()
    prev = {r["ad_id"]: r for r in jobs.ad_funnel_report(spark, base, window=prev_w).collect()
            if r["ad_id"] != "TOTAL"}
    assert set(got) == set(cur) | set(prev)
    for ad_id, row in got.items():
        c, p = cur.get(ad_id), prev.get(ad_id)
        assert (row["spend_cur"], row["leads_cur"], row["conversions_cur"]) == (
            (c["spend"], c["leads_captured"], c["conversions"]) if c else (None, None, None))
        assert (row["spend_prev"], row["leads_prev"], row["conversions_prev"]) == (
            (p["spend"], p["leads_captured"], p["conversions"]) if p else (None, None, None))


def test_campaign_rollup_sums_report_rows(spark):
    base = data_dir("sf0.01")
    rows = [r for r in jobs.ad_funnel_report(spark, base).collect() if r["ad_id"] != "TOTAL"]
    for camp in jobs.campaign_funnel_rollup(spark, base).collect():
        mine = [r for r in rows if r["campaign_name"] == camp["campaign_name"]]
        assert camp["leads_captured"] == sum(r["leads_captured"] for r in mine)
        assert camp["conversions"] == sum(r["conversions"] for r in mine)


def test_session_time_zone_changes_nothing(spark):
    base = data_dir("sf0.001")
    utc = _report_rows(jobs.ad_funnel_report(spark, base))
    touches_utc = sorted(tuple(r) for r in jobs.all_touches(spark, base).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _report_rows(jobs.ad_funnel_report(spark, base)) == utc
        assert sorted(tuple(r) for r in jobs.all_touches(spark, base).collect()) == touches_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_files_added_in_a_session_count(spark, scratch_dir):
    base = os.path.join(scratch_dir, "tables")
    os.mkdir(base)
    for file in os.listdir(data_dir("sf0.001")):  # the folder itself may be read-only
        shutil.copyfile(os.path.join(data_dir("sf0.001"), file), os.path.join(base, file))
    captured = lambda: sum(r["leads_captured"] for r in jobs.leads_captured(spark, base).collect())
    before = captured()
    signups = spark.read.parquet(f"{base}/signups.parquet")
    more = signups.withColumn("email", F.concat(F.lit("new."), "email"))
    signups.unionByName(more).write.parquet(f"{scratch_dir}/signups")
    os.replace(f"{base}/signups.parquet", f"{scratch_dir}/old.parquet")
    os.replace(f"{scratch_dir}/signups", f"{base}/signups.parquet")
    assert captured() > before
