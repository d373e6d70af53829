"""Runnable jobs: one function per query, each taking ``(spark, base)``.

``base`` is the folder holding the input tables (``<name>.parquet``). Every
job also takes an optional report window (default
:data:`leadlens.config.DEFAULT_WINDOW`) and config, and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_CONFIG, DEFAULT_WINDOW, ReportConfig, ReportWindow
from leadlens.operators import (ads, aliases, audience, conversions, costly, crm, forecast, funnel, identity, leads,
                                markov, merge, propensity, quality, response, uncontacted)
from leadlens.operators import touches as touch_ops
from leadlens.plans import report as report_plans
from leadlens.plans.report import FunnelReport
from leadlens.sources.io import load_inputs, load_table
from leadlens.sources.schemas import TABLES
from leadlens.sources.sinks import read_snapshot, run_folder


def report_for(spark: SparkSession, base: str, window: ReportWindow | None = None,
               cfg: ReportConfig | None = None) -> FunnelReport:
    """All frames of one report run over the tables under ``base``."""
    return FunnelReport(load_inputs(spark, base), window or DEFAULT_WINDOW, cfg or DEFAULT_CONFIG)


# -- the report ----------------------------------------------------------------

def ad_funnel_report(spark, base, window=None, cfg=None) -> DataFrame:
    """Per in-scope ad: spend, delivery, leads, qualified leads, sales funnel,
    cohort conversions and cost per outcome, plus a TOTAL row."""
    return report_for(spark, base, window, cfg).report


def report_grand_total(spark, base, window=None, cfg=None) -> DataFrame:
    """The TOTAL row alone."""
    r = report_for(spark, base, window, cfg)
    return r.grand_total.select(*report_plans.report_columns(r.cfg))


def campaign_funnel_rollup(spark, base, window=None, cfg=None) -> DataFrame:
    """Report measures per campaign with cost per lead and per conversion."""
    return report_plans.campaign_funnel_rollup(report_for(spark, base, window, cfg))


def period_over_period_report(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad: spend, captured leads and conversions beside the previous month."""
    return report_plans.period_over_period(load_inputs(spark, base), window or DEFAULT_WINDOW,
                              cfg or DEFAULT_CONFIG)


# -- ads -----------------------------------------------------------------------

def ads_in_scope(spark, base, window=None, cfg=None) -> DataFrame:
    """Delivery rows of the report: platform, campaigns and days of the window,
    with the payload's campaign id."""
    return report_for(spark, base, window, cfg).ad_rows


def ad_rollup(spark, base, window=None, cfg=None) -> DataFrame:
    """One row per in-scope ad: attributes, window spend, impressions,
    outbound clicks and ad key."""
    return report_for(spark, base, window, cfg).rollup


def ad_delivery_kpis(spark, base, window=None, cfg=None) -> DataFrame:
    """Per in-scope ad: click-through label, cost per mille and cost per click."""
    return ads.delivery_kpis(report_for(spark, base, window, cfg).rollup).select(
        "ad_id", "ctr_pct", "cpm", "cost_per_click")


def ad_rename_log(spark, base) -> DataFrame:
    """Ads delivered under two or more names, with the days each name was seen."""
    return ads.ad_rename_log(load_table(spark, base, "ad_daily"))


def ad_fatigue(spark, base, cfg=None) -> DataFrame:
    """Per in-scope ad: latest weekly click rate against the best week it ever had."""
    return ads.ad_fatigue(load_table(spark, base, "ad_daily"), cfg or DEFAULT_CONFIG)


def costly_ads(spark, base, window=None, cfg=None) -> DataFrame:
    """Ads with fewer leads for their money than the rest of their group, with the chance of so few."""
    r = report_for(spark, base, window, cfg)
    return costly.costly_ads(load_table(spark, base, "ad_daily"), r.rollup, r.lead_counts, r.w, r.cfg)


def approx_daily_cpc_quantiles(spark, base, window=None, cfg=None) -> DataFrame:
    """Approximate median and 90th percentile of daily cost per click per campaign."""
    return ads.approx_daily_cpc_quantiles(load_table(spark, base, "ad_daily"),
                                          window or DEFAULT_WINDOW, cfg or DEFAULT_CONFIG)


# -- aliases and touches -----------------------------------------------------

def alias_lookup(spark, base) -> DataFrame:
    """Normalised map from misspelt ad tags to ad keys; conflicting aliases fail."""
    return aliases.alias_lookup(load_table(spark, base, "ad_aliases"))


def alias_conflicts(spark, base) -> DataFrame:
    """Audit of the alias list: conflicting variants and targets naming no ad."""
    return aliases.alias_conflicts(load_table(spark, base, "ad_aliases"),
                                   load_table(spark, base, "ad_daily"))


def alias_suggestions(spark, base, cfg=None) -> DataFrame:
    """Misspelt ad tags on paid leads and the ad each most likely means."""
    leads_by_id = {"signup_id": load_table(spark, base, "signups"),
                   "response_id": load_table(spark, base, "inbound_forms"),
                   "application_id": load_table(spark, base, "applications")}
    return aliases.alias_suggestions(leads_by_id, load_table(spark, base, "ad_daily"), alias_lookup(spark, base),
                                     cfg or DEFAULT_CONFIG)


def signup_touches(spark, base, window=None, cfg=None) -> DataFrame:
    """Paid signups of the window as touches."""
    r = report_for(spark, base, window, cfg)
    return touch_ops.signup_touches(r.inputs.signups, r.lookup, r.w, r.cfg)


def inbound_touches(spark, base, window=None, cfg=None) -> DataFrame:
    """Paid inbound forms on allowed placements, on the local calendar, as touches."""
    r = report_for(spark, base, window, cfg)
    return touch_ops.inbound_touches(r.inputs.inbound_forms, r.lookup, r.w, r.cfg)


def application_touches(spark, base, window=None, cfg=None) -> DataFrame:
    """Paid course applications, dated by creation else update, as touches."""
    r = report_for(spark, base, window, cfg)
    return touch_ops.application_touches(r.inputs.applications, r.lookup, r.w, r.cfg)


def all_touches(spark, base, window=None, cfg=None) -> DataFrame:
    """All paid touches of the window, tagged by channel."""
    return report_for(spark, base, window, cfg).touches


def touch_contact_keys(spark, base, window=None, cfg=None) -> DataFrame:
    """Distinct (kind, ad key, contact) pairs used to link CRM prospects to ads."""
    return report_for(spark, base, window, cfg).contact_keys


# -- lead counts -------------------------------------------------------------

def _counts(spark, base, window, cfg) -> DataFrame:
    return report_for(spark, base, window, cfg).lead_counts


def channel_lead_counts(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: distinct lead emails per channel."""
    return _counts(spark, base, window, cfg).select("ad_key", "signups", "inbounds", "applications")


def leads_captured(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: distinct lead emails over all channels."""
    return _counts(spark, base, window, cfg).select("ad_key", "leads_captured")


def leads_generated(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key with an inbound or application touch: inbound plus application leads."""
    c = _counts(spark, base, window, cfg)
    return c.where((F.col("has_touch_inbound") == 1) | (F.col("has_touch_application") == 1)) \
        .select("ad_key", "leads_generated")


def icp_identities(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key and identity (email, else phone): whether any touch qualified."""
    return leads.icp_identities(report_for(spark, base, window, cfg).keys)


def icp_lead_counts(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: qualified identities."""
    c = _counts(spark, base, window, cfg)
    return c.where(F.col("has_identity") == 1).select("ad_key", "icp_leads")


def ad_lead_counts(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: all lead counts of the report."""
    return _counts(spark, base, window, cfg).select(
        "ad_key", "signups", "inbounds", "applications", "leads_captured", "leads_generated",
        "icp_leads")


def cross_channel_overlap(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: lead emails seen through one, two or three channels."""
    return leads.cross_channel_overlap(report_for(spark, base, window, cfg).keys)


def unmatched_touch_tags(spark, base, window=None, cfg=None) -> DataFrame:
    """Touch ad keys that match no in-scope ad, per channel, to find lost tags."""
    r = report_for(spark, base, window, cfg)
    return leads.unmatched_touch_tags(r.touches, r.rollup)


def placement_lead_counts(spark, base, window=None, cfg=None) -> DataFrame:
    """Inbound leads per form placement (allowed or not) and ad key."""
    r = report_for(spark, base, window, cfg)
    rows = touch_ops.inbound_touches(r.inputs.inbound_forms, r.lookup, r.w, r.cfg,
                                     placements=False)
    return leads.placement_lead_counts(rows, r.cfg)


def daily_ad_funnel(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key and day: spend of its ads and distinct leads touched."""
    r = report_for(spark, base, window, cfg)
    return leads.daily_ad_funnel(r.ad_rows, r.rollup, r.timed_touches, r.cfg)


def approx_leads_captured(spark, base, window=None, cfg=None) -> DataFrame:
    """Fast estimate of distinct lead emails per ad key (HyperLogLog++)."""
    return leads.approx_leads_captured(report_for(spark, base, window, cfg).touches)


# -- conversions -------------------------------------------------------------

def latest_enrollments(spark, base, window=None, cfg=None) -> DataFrame:
    """Enrollments sold in the window: latest CRM state per strictly cleaned email."""
    return report_for(spark, base, window, cfg).enrollments


def conversion_candidates(spark, base, window=None, cfg=None) -> DataFrame:
    """Every enrollment-touch pair matching by email, alternate email or phone."""
    return report_for(spark, base, window, cfg).candidates


def conversion_winners(spark, base, window=None, cfg=None) -> DataFrame:
    """The single ad key credited with each enrollment."""
    return report_for(spark, base, window, cfg).winners


def ad_cohort_conversions(spark, base, window=None, cfg=None) -> DataFrame:
    """Per winning ad key: enrollments by track and lead age (M0, M-1)."""
    return report_for(spark, base, window, cfg).cohorts


def unattributed_enrollments(spark, base, window=None, cfg=None) -> DataFrame:
    """Window enrollments that no paid touch matches."""
    r = report_for(spark, base, window, cfg)
    return conversions.unattributed_enrollments(r.enrollments, r.candidates)


def linear_attribution(spark, base, window=None, cfg=None) -> DataFrame:
    """Each enrollment's credit split equally over the ad keys that matched it."""
    r = report_for(spark, base, window, cfg)
    return conversions.linear_attribution(r.candidates, r.cfg)


def _timed_candidates(r: FunnelReport) -> DataFrame:
    return conversions.match_candidates(r.enrollments, r.timed_touches, ("event_at",))


def first_touch_attribution(spark, base, window=None, cfg=None) -> DataFrame:
    """Enrollments credited to the ad of the earliest matching touch."""
    r = report_for(spark, base, window, cfg)
    return conversions.touch_attribution(_timed_candidates(r), r.cfg, last=False)


def last_touch_attribution(spark, base, window=None, cfg=None) -> DataFrame:
    """Enrollments credited to the ad of the latest matching touch before the sale."""
    r = report_for(spark, base, window, cfg)
    return conversions.touch_attribution(_timed_candidates(r), r.cfg, last=True)


def time_to_enrollment(spark, base, window=None, cfg=None) -> DataFrame:
    """Per winning ad key: days from lead creation to sale."""
    return conversions.time_to_enrollment(report_for(spark, base, window, cfg).winners)


def monthly_enrollments(spark, base) -> DataFrame:
    """Distinct prospects enrolled per month and course."""
    return conversions.monthly_enrollments(load_table(spark, base, "crm_activity"))


def cohort_lag_matrix(spark, base, cfg=None) -> DataFrame:
    """Per sale month: enrollments by course and months since lead creation."""
    return conversions.cohort_lag_matrix(load_table(spark, base, "crm_activity"),
                                         cfg or DEFAULT_CONFIG)


def enrollment_forecast(spark, base, window=None, cfg=None) -> DataFrame:
    """Per month of leads: enrollments so far and those expected in the end."""
    return forecast.enrollment_forecast(load_table(spark, base, "crm_activity"), window or DEFAULT_WINDOW,
                                        cfg or DEFAULT_CONFIG)


def customer_exclusion_audience(spark, base, cfg=None) -> DataFrame:
    """Hashed emails and phones of enrolled prospects, to stop showing them ads."""
    return audience.customer_exclusion_audience(load_table(spark, base, "crm_activity"), cfg or DEFAULT_CONFIG)


# -- sales funnel ------------------------------------------------------------

def first_assignments(spark, base, window=None, cfg=None) -> DataFrame:
    """Earliest lead-stage assignment per prospect and owner in the window."""
    return report_for(spark, base, window, cfg).assignments


def roster_matched_assignments(spark, base, window=None, cfg=None) -> DataFrame:
    """Per prospect, the assignment inside a sales owner's roster period."""
    return report_for(spark, base, window, cfg).matched


def valid_assigned_prospects(spark, base, window=None, cfg=None) -> DataFrame:
    """Prospects validly assigned to a rostered sales owner."""
    return report_for(spark, base, window, cfg).valid


def prospect_first_contacts(spark, base, window=None, cfg=None) -> DataFrame:
    """Contact details of each valid prospect from its earliest window row."""
    return report_for(spark, base, window, cfg).contacts.select(
        "prospect_id", "email", "alt_email", "phone")


def prospect_ad_links(spark, base, window=None, cfg=None) -> DataFrame:
    """Every ad key each valid prospect touched (full credit)."""
    return report_for(spark, base, window, cfg).links.select("prospect_id", "ad_key")


def contact_match_audit(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: how far links by contact details agree with the CRM's own record."""
    r = report_for(spark, base, window, cfg)
    recorded = funnel.recorded_links(r.touches, load_table(spark, base, "lead_links"), r.valid)
    return funnel.contact_match_audit(r.links, recorded)


def uncontacted_leads(spark, base, window=None, cfg=None) -> DataFrame:
    """The window's paid leads that sales has neither called nor mailed since."""
    r = report_for(spark, base, window, cfg)
    touches = touch_ops.all_touches(r.inputs, r.lookup, r.w, r.cfg, with_time=True, raw=True)
    return uncontacted.uncontacted_leads(touches, r.inputs.crm_activity, load_table(spark, base, "lead_links"), r.cfg)


def assigned_leads_by_ad(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: linked valid prospects."""
    return report_for(spark, base, window, cfg).funnel_counts.select("ad_key", "assigned_leads")


def prospect_stage_flags(spark, base, window=None, cfg=None) -> DataFrame:
    """Per prospect: funnel stages reached by stage changes in the window."""
    return funnel.stage_flags(report_for(spark, base, window, cfg).per_prospect)


def stage_counts_by_ad(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: linked valid prospects reaching each stage."""
    return report_for(spark, base, window, cfg).funnel_counts.select(
        "ad_key", "prospects", "sessions_scheduled", "sessions_done")


def ad_sales_funnel(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: assigned leads and stage counts."""
    return report_for(spark, base, window, cfg).funnel_counts


def multi_ad_prospects(spark, base, window=None, cfg=None) -> DataFrame:
    """Valid prospects credited to two or more ad keys."""
    return funnel.multi_ad_prospects(report_for(spark, base, window, cfg).links)


def owner_performance(spark, base, window=None, cfg=None) -> DataFrame:
    """Per rostered owner: assigned prospects, stages reached and enrollments."""
    r = report_for(spark, base, window, cfg)
    return funnel.owner_performance(r.matched, r.per_prospect, r.inputs.crm_activity, r.w, r.cfg)


def lead_response_time(spark, base, window=None, cfg=None) -> DataFrame:
    """Per owner: hours from lead creation to valid assignment."""
    r = report_for(spark, base, window, cfg)
    return funnel.lead_response_time(r.matched, r.inputs.crm_activity)


# -- CRM views -----------------------------------------------------------------

def crm_prospect_latest_state(spark, base) -> DataFrame:
    """Each prospect's most recently modified CRM row."""
    return crm.crm_prospect_latest_state(load_table(spark, base, "crm_activity"))


def prospect_stage_history(spark, base) -> DataFrame:
    """Validity intervals of each prospect's stage."""
    return crm.prospect_stage_history(load_table(spark, base, "crm_activity"))


def stage_transition_counts(spark, base, cfg=None) -> DataFrame:
    """Counts of consecutive stage-to-stage changes."""
    return crm.stage_transition_counts(load_table(spark, base, "crm_activity"),
                                       cfg or DEFAULT_CONFIG)


# -- input audits ----------------------------------------------------------------

def _tables(spark, base) -> dict[str, DataFrame]:
    return {name: load_table(spark, base, name) for name in TABLES}


def input_profile(spark, base) -> DataFrame:
    """Loads every table with its declared schema (a mismatch fails) and profiles it."""
    return quality.input_profile(_tables(spark, base))


def duplicate_row_audit(spark, base) -> DataFrame:
    """Per input: rows, distinct rows and keys with conflicting versions."""
    return quality.duplicate_row_audit(_tables(spark, base))


def contact_quality_profile(spark, base) -> DataFrame:
    """Per contact column: missing, blank, padded, hidden-character and malformed values."""
    return quality.contact_quality_profile(_tables(spark, base))


def owner_roster_overlaps(spark, base) -> DataFrame:
    """Overlapping and reversed roster periods."""
    return quality.owner_roster_overlaps(load_table(spark, base, "owner_roster"))


def ad_payload_quarantine(spark, base) -> DataFrame:
    """Delivery rows whose payload cannot give a campaign id, with the reason.

    They are stored as a table of their own, and all other rows as the cleaned table."""
    out = run_folder(spark, base, "ad_payloads")
    ads.store_quarantine(load_table(spark, base, "ad_daily"), f"{out}/quarantined", f"{out}/clean")
    return read_snapshot(spark, f"{out}/quarantined")


# -- merged current tables ---------------------------------------------------------

def ad_daily_restatement_merge(spark, base) -> DataFrame:
    """Latest restated delivery row per ad and day."""
    return merge.latest_restatements(load_table(spark, base, "ad_daily"))


def crm_activity_incremental_merge(spark, base) -> DataFrame:
    """CRM activity with one row per activity id."""
    return merge.dedupe_by_id(load_table(spark, base, "crm_activity"), "activity_id")


def lead_table_dedup(spark, base) -> DataFrame:
    """Deduplicated lead events of the three channels with their event time,
    read back from the tables stored for each channel."""
    events = merge.lead_events(load_table(spark, base, "signups"), load_table(spark, base, "inbound_forms"),
                               load_table(spark, base, "applications"))
    folders = merge.store_lead_tables(events, run_folder(spark, base, "lead_tables"))
    signup, inbound, application = (read_snapshot(spark, f) for f in folders.values())
    return signup.unionByName(inbound).unionByName(application)


# -- identity resolution -----------------------------------------------------------

def identity_clusters(spark, base) -> DataFrame:
    """Connected groups of emails and phones seen together."""
    t = _tables(spark, base)
    return identity.identity_clusters(t["signups"], t["inbound_forms"], t["applications"],
                                      t["crm_activity"])


def cluster_leads_captured(spark, base, window=None, cfg=None) -> DataFrame:
    """Per ad key: distinct resolved people touched in the window."""
    r = report_for(spark, base, window, cfg)
    touches = touch_ops.all_touches(r.inputs, r.lookup, r.w, r.cfg, raw=True)
    clusters = identity.identity_clusters(r.inputs.signups, r.inputs.inbound_forms,
                                          r.inputs.applications, r.inputs.crm_activity)
    return identity.cluster_leads_captured(touches, clusters)


# -- models --------------------------------------------------------------------------

def spend_response_curve(spark, base, window=None, cfg=None) -> DataFrame:
    """Per campaign: power-law fit of daily captured leads to daily spend."""
    r = report_for(spark, base, window, cfg)
    return response.spend_response_curve(r.ad_rows, r.rollup, r.timed_touches, r.cfg)


def markov_attribution(spark, base, window=None, cfg=None) -> DataFrame:
    """Enrollments credited to ads by removal effect in a first-order chain."""
    r = report_for(spark, base, window, cfg)
    return markov.markov_attribution(r.timed_touches, r.rollup, r.enrollments)


def enrollment_propensity(spark, base, window=None, cfg=None) -> DataFrame:
    """The window's leads scored by a model trained on the three months before."""
    r = report_for(spark, base, window, cfg)
    return propensity.enrollment_propensity(r.inputs, r.lookup, r.w, r.cfg)


def ad_key_collisions(spark, base, window=None, cfg=None) -> DataFrame:
    """Ad keys shared by several in-scope ads and how much TOTAL over-counts them."""
    r = report_for(spark, base, window, cfg)
    return leads.ad_key_collisions(r.rollup, r.lead_counts)
