"""The per-ad funnel report and the plans built on it.

:class:`FunnelReport` builds each intermediate frame once per run and hands
out the same DataFrame to every consumer, so Spark reuses the scans and
shuffles they share (the touch contacts feed the lead counts, the conversion
match and the sales-funnel links).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_CONFIG, ReportConfig, ReportWindow
from leadlens.functions.columns import safe_ratio
from leadlens.operators import ads, aliases, conversions, funnel, leads
from leadlens.operators import touches as touch_ops
from leadlens.sources.io import Inputs

DIMENSIONS = ("ad_id", "ad_name", "ad_group_name", "campaign_name")
LEAD_MEASURES = ("inbounds", "applications", "leads_captured", "leads_generated", "icp_leads")
FUNNEL_MEASURES = ("assigned_leads", "prospects", "sessions_scheduled", "sessions_done")
COST_PER = (("leads_captured", "cost_per_captured"), ("leads_generated", "cost_per_generated"),
            ("icp_leads", "cost_per_icp"), ("assigned_leads", "cost_per_assigned"),
            ("conversions", "cost_per_conversion"))


def cohort_columns(cfg: ReportConfig) -> list[str]:
    return [f"m{m}_{short}" for short, _ in cfg.tracks for m in (0, 1)]


def report_columns(cfg: ReportConfig) -> list[str]:
    """Output columns of the report in display order."""
    return [*DIMENSIONS, "spend", "impressions", "link_clicks", "ctr_pct", "cpm",
            "cost_per_click", "inbounds", "applications", "leads_captured", "cost_per_captured",
            "leads_generated", "cost_per_generated", "icp_leads", "cost_per_icp",
            "assigned_leads", "cost_per_assigned", "prospects", "sessions_scheduled",
            "sessions_done", *cohort_columns(cfg), "conversions", "cost_per_conversion"]


def with_kpis(df: DataFrame) -> DataFrame:
    """Delivery ratios and cost per outcome (whole units), all from the row's
    own sums, so the same function serves ad rows and rolled-up rows."""
    df = ads.delivery_kpis(df)
    return df.withColumns({name: safe_ratio(F.col("spend"), F.col(count), 0)
                           for count, name in COST_PER if count in df.columns})


class FunnelReport:
    """All frames of one report run for window ``w``.

    Frames are never kept in Spark's cache: a later report in the same session reads
    the input files as they are then.
    """

    def __init__(self, inputs: Inputs, w: ReportWindow, cfg: ReportConfig = DEFAULT_CONFIG):
        self.inputs, self.w, self.cfg = inputs, w, cfg

    # -- touches and leads ---------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return aliases.alias_lookup(self.inputs.ad_aliases)

    @cached_property
    def touches(self) -> DataFrame:
        return touch_ops.all_touches(self.inputs, self.lookup, self.w, self.cfg)

    @cached_property
    def timed_touches(self) -> DataFrame:
        return touch_ops.all_touches(self.inputs, self.lookup, self.w, self.cfg, with_time=True)

    @cached_property
    def keys(self) -> DataFrame:
        return touch_ops.touch_keys(self.touches)

    @cached_property
    def lead_counts(self) -> DataFrame:
        return leads.lead_counts(self.keys)

    # -- conversions ---------------------------------------------------------
    @cached_property
    def enrollments(self) -> DataFrame:
        return (
            conversions.latest_enrollments(self.inputs.crm_activity, self.w, self.cfg))

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidates over raw touches: one row per matching touch row."""
        return conversions.conversion_candidates(self.enrollments, self.touches)

    @cached_property
    def winners(self) -> DataFrame:
        # Repeated touches never change a winner, so match distinct contacts.
        cands = conversions.match_candidates(self.enrollments, self.keys, distinct=True)
        return conversions.pick_winners(cands.select(*conversions.CANDIDATE_COLUMNS))

    @cached_property
    def cohorts(self) -> DataFrame:
        return conversions.cohort_conversions(self.winners, self.cfg)

    # -- sales funnel --------------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        return funnel.window_activity(self.inputs.crm_activity, self.w)

    @cached_property
    def owner_facts(self) -> DataFrame:
        return funnel.prospect_owner_facts(self.activity, self.cfg)

    @cached_property
    def per_prospect(self) -> DataFrame:
        return funnel.prospect_facts(self.owner_facts)

    @cached_property
    def assignments(self) -> DataFrame:
        return funnel.first_assignments(self.owner_facts)

    @cached_property
    def matched(self) -> DataFrame:
        roster = funnel.sales_roster(self.inputs.owner_roster, self.cfg)
        return funnel.roster_matched_assignments(self.assignments, roster)

    @cached_property
    def valid(self) -> DataFrame:
        return self.matched.select("prospect_id")

    @cached_property
    def contacts(self) -> DataFrame:
        return funnel.first_contacts(self.per_prospect, self.valid)

    @cached_property
    def contact_keys(self) -> DataFrame:
        return funnel.contact_keys(self.keys)

    @cached_property
    def links(self) -> DataFrame:
        return funnel.prospect_ad_links(self.contacts, self.contact_keys)

    @cached_property
    def funnel_counts(self) -> DataFrame:
        return funnel.funnel_counts(self.links)

    # -- ads and the report --------------------------------------------------
    @cached_property
    def ad_rows(self) -> DataFrame:
        return ads.scope_ads(self.inputs.ad_daily, self.w, self.cfg)

    @cached_property
    def rollup(self) -> DataFrame:
        return ads.ad_rollup(self.ad_rows)

    @cached_property
    def base(self) -> DataFrame:
        """One row per in-scope ad with every count joined on its ad key
        (missing = 0). Ads sharing a key each get the key's full counts."""
        cohort_cols = cohort_columns(self.cfg)
        metrics = [
            self.lead_counts.select("ad_key", *LEAD_MEASURES),
            self.funnel_counts.select("ad_key", *FUNNEL_MEASURES),
            self.cohorts.select("ad_key", *cohort_cols),
        ]
        out = self.rollup
        for m in metrics:
            out = out.join(m, "ad_key", "left")
        counts = [*LEAD_MEASURES, *FUNNEL_MEASURES, *cohort_cols]
        zero = F.lit(0).cast("long")
        out = out.withColumns({c: F.coalesce(F.col(c).cast("long"), zero) for c in counts})
        return (
            out.withColumn("conversions", sum((F.col(c) for c in cohort_cols), zero)))

    @cached_property
    def grand_total(self) -> DataFrame:
        """The TOTAL row: sums over the ad rows, every ratio recomputed from
        the sums. A global aggregate, so it exists even with no ads."""
        summed = [c for c in report_columns(self.cfg)[4:] if c in self.base.columns]
        totals = self.base.agg(
            *[F.sum(c).alias(c) for c in summed], F.count(F.lit(1)).alias("_n"))
        totals = totals.withColumn("spend", F.col("spend").cast("decimal(18,2)"))
        labelled = totals.withColumns({d: F.lit("TOTAL") for d in DIMENSIONS})
        return with_kpis(labelled)

    @cached_property
    def report(self) -> DataFrame:
        """Ad rows ordered by campaign, name and id (nulls last) and numbered
        1..n, then the TOTAL row as n+1.

        Every ad row is also a part of TOTAL, so one aggregation over both roles of a
        row gives the whole report and its base is computed once. A part without
        figures makes sure that TOTAL exists without ads. The numbering is a window over
        the finished report, which holds one row per ad: not a data-sized set.
        """
        summed = [c for c in report_columns(self.cfg)[4:] if c in self.base.columns]
        ad = F.struct(F.lit(False).alias("is_total"), *DIMENSIONS)
        total = F.struct(F.lit(True).alias("is_total"), *[F.lit("TOTAL").alias(d) for d in DIMENSIONS])
        parts = self.base.select(F.explode(F.array(ad, total)).alias("row"), *summed)
        seed = self.base.sparkSession.range(1).select(
            total.alias("row"), *[F.lit(None).cast(self.base.schema[c].dataType).alias(c) for c in summed])
        rows = parts.unionByName(seed).groupBy("row").agg(*[F.sum(c).alias(c) for c in summed]).select(
            "row.*", F.col("spend").cast("decimal(18,2)").alias("spend"), *[c for c in summed if c != "spend"])
        order = Window.orderBy("is_total", *[F.col(c).asc_nulls_last() for c in ("campaign_name", "ad_name", "ad_id")])
        return (with_kpis(rows).withColumn("row_order", F.row_number().over(order))
                .select(*report_columns(self.cfg), "row_order"))


def ad_funnel_report(inputs: Inputs, w: ReportWindow,
                     cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return FunnelReport(inputs, w, cfg).report


def campaign_funnel_rollup(report: FunnelReport) -> DataFrame:
    """Report measures summed per campaign, cost ratios recomputed."""
    sums = ("spend", "impressions", "link_clicks", "leads_captured", "icp_leads",
            "assigned_leads", "conversions")
    rolled = report.base.groupBy("campaign_name").agg(*[F.sum(c).alias(c) for c in sums])
    rolled = rolled.withColumn("spend", F.col("spend").cast("decimal(18,2)"))
    return rolled.withColumns({
        "cost_per_captured": safe_ratio(F.col("spend"), F.col("leads_captured"), 0),
        "cost_per_conversion": safe_ratio(F.col("spend"), F.col("conversions"), 0),
    }).select("campaign_name", *sums, "cost_per_captured", "cost_per_conversion")


def period_over_period(inputs: Inputs, w: ReportWindow,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend, captured leads and conversions per ad for ``w`` beside the same
    days of the month before. Only the branches these measures need (ad
    rollup, lead counts, cohort conversions) are planned for each period."""
    def measures(win: ReportWindow, suffix: str) -> DataFrame:
        r = FunnelReport(inputs, win, cfg)
        cohorts = cohort_columns(cfg)
        conv = r.cohorts.select("ad_key", sum((F.col(c) for c in cohorts), F.lit(0))
                                .cast("long").alias("_conv"))
        zero = F.lit(0).cast("long")
        return (r.rollup.join(r.lead_counts.select("ad_key", "leads_captured"), "ad_key", "left")
                .join(conv, "ad_key", "left")
                .select("ad_id", F.col("spend").alias(f"spend_{suffix}"),
                        F.coalesce(F.col("leads_captured"), zero).alias(f"leads_{suffix}"),
                        F.coalesce(F.col("_conv"), zero).alias(f"conversions_{suffix}")))

    cur, prev = measures(w, "cur"), measures(w.previous_month_same_days(), "prev")
    return cur.join(prev, "ad_id", "full").select(
        "ad_id", "spend_cur", "spend_prev", "leads_cur", "leads_prev",
        "conversions_cur", "conversions_prev")


def display_labels(cfg: ReportConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Human-readable headers of the report columns, for sheets and CSV."""
    labels = {
        "ad_id": "Ad ID", "ad_name": "Ad Name", "ad_group_name": "Ad Group Name",
        "campaign_name": "Campaign Name", "spend": "Ad Spend", "impressions": "Impressions",
        "link_clicks": "Link Clicks", "ctr_pct": "CTR%", "cpm": "CPM",
        "cost_per_click": "Cost per Link Click", "inbounds": "Inbound Requests",
        "applications": "Apply Form Fills", "leads_captured": "Leads Captured",
        "cost_per_captured": "Cost per Lead Captured", "leads_generated": "Leads Generated",
        "cost_per_generated": "Cost per Lead Generated", "icp_leads": "Qualified Leads",
        "cost_per_icp": "Cost per Qualified Lead", "assigned_leads": "Assigned Leads",
        "cost_per_assigned": "Cost per Assigned Lead", "prospects": "Prospects",
        "sessions_scheduled": "Sessions Scheduled", "sessions_done": "Sessions Done",
        "conversions": "Total Enrollments", "cost_per_conversion": "Cost per Enrollment",
    }
    for short, course in cfg.tracks:
        labels[f"m0_{short}"] = f"M0 Enrollments ({course})"
        labels[f"m1_{short}"] = f"M-1 Enrollments ({course})"
    return labels


def present(report: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report in display order with display headers, ordering column dropped."""
    labels = display_labels(cfg)
    return ordered(report).select(*[F.col(c).alias(labels[c]) for c in report_columns(cfg)])


def ordered(report: DataFrame) -> DataFrame:
    """Ads by campaign, name and id, TOTAL last."""
    return report.orderBy("row_order")
