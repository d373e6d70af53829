"""Sales funnel: valid assignments, stage flags and full-credit links to ads.

The window's CRM activity is scanned once and aggregated per
``(prospect_id, owner)``; every per-prospect fact (first lead-stage
assignment per owner, stage flags, earliest contact details) comes out of
that one aggregation and a second, much smaller one per prospect. A
catch-all prospect holding a large share of the rows is collapsed by the
partial aggregation on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import email_light, flag, in_window, phone_light_crm
from leadlens.operators.util import HEAVY_ROWS, join_heavy

STAGE_FLAGS = ("is_prospect", "is_session_scheduled", "is_session_done")


def window_activity(crm: DataFrame, w: ReportWindow) -> DataFrame:
    """CRM rows with a prospect, modified on a stored day in the window."""
    return crm.where(F.col("prospect_id").isNotNull() & in_window("modified_on", w))


def prospect_owner_facts(activity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One row per ``(prospect_id, owner)`` of the window's activity.

    ``assigned_at`` is the earliest lead-stage assignment or stage change
    (null if none), ``first_contact`` the earliest row's lightly cleaned
    contact details, and the stage flags whether a stage change reached each
    funnel stage.
    """
    assign = (F.col("event").isin(*cfg.assignment_events)
              & (F.col("prospect_stage") == F.lit(cfg.lead_stage)))
    stage_change = F.col("event") == F.lit(cfg.stage_event)
    email, alt, phone = (email_light("email"), email_light("alt_email"),
                         phone_light_crm("phone"))
    contact = F.struct(
        F.col("modified_on").alias("_at"),
        email.isNull().alias("_e0"), email.alias("email"),
        alt.isNull().alias("_a0"), alt.alias("alt_email"),
        phone.isNull().alias("_p0"), phone.alias("phone"))
    return (activity.withColumn("owner", email_light("lead_owner"))
            .groupBy("prospect_id", "owner")
            .agg(F.min(F.when(assign, F.col("modified_on"))).alias("assigned_at"),
                 F.min(contact).alias("first_contact"),
                 F.max(flag(stage_change)).alias("has_stage_change"),
                 *[F.max(flag(stage_change & (F.col("current_stage") == F.lit(s)))).alias(n)
                   for n, s in zip(STAGE_FLAGS, cfg.stages)]))


def first_assignments(facts: DataFrame) -> DataFrame:
    """Earliest lead-stage assignment time per prospect and owner."""
    return facts.where(F.col("assigned_at").isNotNull()).select(
        "prospect_id", F.col("owner").alias("lead_owner"), "assigned_at")


def prospect_facts(facts: DataFrame) -> DataFrame:
    """Per prospect: earliest contact of the window and the stage flags."""
    return facts.groupBy("prospect_id").agg(
        F.min("first_contact").alias("first_contact"),
        F.max("has_stage_change").alias("has_stage_change"),
        *[F.max(n).alias(n) for n in STAGE_FLAGS])


def sales_roster(owner_roster: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Roster periods of sales owners of the report's course, with the owner
    cleaned like CRM owners."""
    return owner_roster.where((F.col("user_role") == F.lit(cfg.roster_role))
                                 & (F.col("course") == F.lit(cfg.roster_course))).select(
        email_light("lead_owner").alias("r_owner"), "effective_from", "effective_to")


def roster_matched_assignments(assignments: DataFrame, roster: DataFrame) -> DataFrame:
    """Per prospect, the first assignment of an owner that falls inside one of
    the owner's roster periods, taking the period that began last.

    An interval join: equality on the owner plus a range condition, planned
    as a hash join with a residual filter. The period's end is compared at
    midnight, so its last day counts only at 00:00:00.
    """
    at = F.col("assigned_at")
    cond = ((assignments["lead_owner"] == roster["r_owner"])
            & (at >= F.col("effective_from").cast("timestamp_ntz"))
            & (F.col("effective_to").isNull() | (at <= F.col("effective_to").cast("timestamp_ntz"))))
    matched = assignments.join(roster, cond, "inner").drop("r_owner")
    order = Window.partitionBy("prospect_id").orderBy(
        F.col("effective_from").desc(), F.col("lead_owner").asc_nulls_last(),
        F.col("assigned_at").asc(), F.col("effective_to").asc_nulls_last())
    return (matched.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
            .select("prospect_id", "lead_owner", "assigned_at", "effective_from", "effective_to"))


def first_contacts(per_prospect: DataFrame, valid: DataFrame) -> DataFrame:
    """Contact details of each valid prospect from its earliest window row."""
    return per_prospect.join(valid.select("prospect_id"), "prospect_id", "inner").select(
        "prospect_id", "first_contact.email", "first_contact.alt_email", "first_contact.phone",
        *STAGE_FLAGS)


def contact_keys(keys: DataFrame) -> DataFrame:
    """Distinct ``(kind, ad_key, value)`` pairs of the touches: emails (non-null,
    blank kept) and phones (non-null, non-blank)."""
    email = keys.where(F.col("email").isNotNull()).select(
        F.lit("email").alias("kind"), "ad_key", F.col("email").alias("value"))
    phone = keys.where(F.col("phone").isNotNull() & (F.col("phone") != "")).select(
        F.lit("phone").alias("kind"), "ad_key", F.col("phone").alias("value"))
    return email.unionByName(phone).distinct()


def prospect_ad_links(contacts: DataFrame, touch_contacts: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Every ad key a valid prospect touched, by email, alternate email or
    phone, one row per ``(prospect_id, ad_key)`` with the stage flags.

    The three OR-ed conditions become one equi-join on exploded
    ``(kind, value)`` keys. Very many prospects may share one, such as a blank email.
    """
    e, alt, ph = F.col("email"), F.col("alt_email"), F.col("phone")
    keys = F.array(
        F.when(e.isNotNull(), F.struct(F.lit("email").alias("kind"), e.alias("value"))),
        F.when(alt.isNotNull() & (alt != ""), F.struct(F.lit("email").alias("kind"),
                                                      alt.alias("value"))),
        F.when(ph.isNotNull() & (ph != ""), F.struct(F.lit("phone").alias("kind"),
                                                    ph.alias("value"))))
    exploded = (contacts.withColumn("_k", F.explode(keys)).where(F.col("_k").isNotNull())
                .select("prospect_id", *STAGE_FLAGS, "_k.kind", "_k.value"))
    return (join_heavy(exploded, touch_contacts, ["kind", "value"], heavy_rows)
            .select("prospect_id", "ad_key", *STAGE_FLAGS).distinct())


def funnel_counts(links: DataFrame) -> DataFrame:
    """Per ad key: linked valid prospects and those reaching each stage."""
    return links.groupBy("ad_key").agg(
        F.count(F.lit(1)).alias("assigned_leads"),
        F.sum("is_prospect").cast("long").alias("prospects"),
        F.sum("is_session_scheduled").cast("long").alias("sessions_scheduled"),
        F.sum("is_session_done").cast("long").alias("sessions_done"))


def stage_flags(per_prospect: DataFrame) -> DataFrame:
    """Prospects with a stage change in the window and the stages it reached."""
    return per_prospect.where(F.col("has_stage_change") == 1).select(
        "prospect_id", *[F.col(n).cast("int").alias(n) for n in STAGE_FLAGS])


def owner_performance(matched: DataFrame, per_prospect: DataFrame, crm: DataFrame,
                      w: ReportWindow, cfg: ReportConfig) -> DataFrame:
    """Per rostered owner: its assigned prospects, their stages, and those
    enrolled in a report track with the sale day in the window."""
    enrolled = (crm.where(F.col("prospect_id").isNotNull()
                          & F.col("course_enrolled").isin(*cfg.track_courses)
                          & in_window("enrolled_on", w))
                .select("prospect_id").distinct().withColumn("_enrolled", F.lit(1)))
    flags = per_prospect.select("prospect_id", *STAGE_FLAGS)
    rows = (matched.select("prospect_id", "lead_owner")
            .join(flags, "prospect_id", "left")
            .join(enrolled, "prospect_id", "left"))
    zero = F.lit(0)
    return rows.groupBy("lead_owner").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.sum(F.coalesce("is_prospect", zero)).cast("long").alias("prospects"),
        F.sum(F.coalesce("is_session_scheduled", zero)).cast("long").alias("sessions_scheduled"),
        F.sum(F.coalesce("is_session_done", zero)).cast("long").alias("sessions_done"),
        F.sum(F.coalesce("_enrolled", zero)).cast("long").alias("enrolled"))


def lead_response_time(matched: DataFrame, crm: DataFrame) -> DataFrame:
    """Per owner: hours from lead creation (earliest over all the prospect's
    rows) to the valid assignment."""
    created = (crm.where(F.col("prospect_id").isNotNull() & F.col("lead_created_on").isNotNull())
               .groupBy("prospect_id").agg(F.min("lead_created_on").alias("_created")))
    rows = matched.join(created, "prospect_id", "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("_created"), F.col("assigned_at"))
    hours = micros.cast("double") / F.lit(3_600_000_000.0)
    return rows.withColumn("_hours", hours).groupBy("lead_owner").agg(
        F.count(F.lit(1)).alias("prospects"), F.avg("_hours").alias("avg_hours"),
        F.max("_hours").alias("max_hours"))


def filed_leads(lead_links: DataFrame) -> DataFrame:
    """Distinct ``(prospect_id, channel, source_id)``: the lead rows filed under each prospect."""
    return lead_links.select("prospect_id", F.explode(F.array(*[
        F.struct(F.lit(channel).alias("channel"), F.col(c).alias("source_id"))
        for channel, c in (("signup", "signup_id"), ("inbound", "response_id"), ("application", "application_id"))]))
        .alias("_l")).select("prospect_id", "_l.channel", "_l.source_id").where(F.col("source_id").isNotNull()).distinct()


def recorded_links(touches: DataFrame, lead_links: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct ``(prospect_id, ad_key)`` pairs by the CRM's own record: lead rows filed under a
    valid prospect, with the ad key of the touch that the row is."""
    return (filed_leads(lead_links).join(valid.select("prospect_id"), "prospect_id", "left_semi")
            .join(touches.select("channel", "source_id", "ad_key").distinct(), ["channel", "source_id"])
            .select("prospect_id", "ad_key").distinct())


def contact_match_audit(by_contact: DataFrame, by_record: DataFrame) -> DataFrame:
    """Per ad key: prospects linked to it by contact details, by record, and by both.

    The two sets of distinct pairs are stacked and counted, not joined, so null keys meet too."""
    pairs = (by_contact.select("prospect_id", "ad_key", F.lit(1).alias("c"), F.lit(0).alias("r"))
             .unionByName(by_record.select("prospect_id", "ad_key", F.lit(0).alias("c"), F.lit(1).alias("r")))
             .groupBy("prospect_id", "ad_key").agg(F.max("c").alias("c"), F.max("r").alias("r")))
    return pairs.groupBy("ad_key").agg(
        F.sum("c").alias("by_contact"), F.sum("r").alias("by_record"), F.sum(F.col("c") * F.col("r")).alias("in_both"))


def multi_ad_prospects(links: DataFrame) -> DataFrame:
    """Valid prospects linked to two or more distinct ad keys (null is one)."""
    return (links.groupBy("prospect_id").agg(F.count(F.lit(1)).alias("ad_keys"))
            .where(F.col("ad_keys") >= 2))

