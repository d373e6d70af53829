"""Touches: paid lead rows of the three channels in one shape.

A touch is ``(channel, source_id, ad_key, email, phone, is_icp)`` with the ad
tag resolved through the alias map, the email lightly cleaned (trim spaces,
lower-case) and the phone cut to its last ten characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ReportConfig, ReportWindow
from leadlens.functions.columns import (application_icp, email_light, flag, in_local_window,
                                        in_window, inbound_icp, is_paid_source, phone_light,
                                        ts_literal)
from leadlens.operators.aliases import resolve_ad_key

TOUCH_COLUMNS = ("source_id", "ad_key", "email", "phone", "is_icp")
CHANNELS = ("signup", "inbound", "application")


def raw_contacts() -> list:
    """The uncleaned contact fields, kept for strict identity matching."""
    return [F.col("email").alias("raw_email"), F.col("phone").alias("raw_phone")]


def _as_touch(df: DataFrame, id_col: str, lookup: DataFrame, icp, extra=()) -> DataFrame:
    keyed = resolve_ad_key(df, "utm_medium", lookup)
    return keyed.select(F.col(id_col).alias("source_id"), "ad_key",
                        email_light("email").alias("email"),
                        phone_light("phone").alias("phone"),
                        icp.alias("is_icp"), *extra)


def signup_touches(signups: DataFrame, lookup: DataFrame, w: ReportWindow,
                   cfg: ReportConfig, with_time: bool = False, raw: bool = False) -> DataFrame:
    """Paid signups of the configured course page joined on a stored day in
    the window; never qualified."""
    rows = signups.where(in_window("date_joined", w)
                         & is_paid_source("utm_source", cfg)
                         & (F.col("course_slug") == F.lit(cfg.signup_course_slug))
                         & (F.col("marketing_slug") == F.lit(cfg.signup_marketing_slug)))
    extra = [F.col("date_joined").alias("event_at")] if with_time else []
    return _as_touch(rows, "signup_id", lookup, F.lit(0), extra + (raw_contacts() if raw else []))


def inbound_touches(inbound_forms: DataFrame, lookup: DataFrame, w: ReportWindow,
                    cfg: ReportConfig, placements: bool = True,
                    with_time: bool = False, raw: bool = False) -> DataFrame:
    """Paid inbound forms on allowed placements, created on a local day in the
    window, flagged by the inbound qualified-lead rule."""
    cond = in_local_window("created_at", w, cfg.local_tz) & is_paid_source("utm_source", cfg)
    if placements:
        cond = cond & F.col("from_source").isin(*cfg.inbound_placements)
    extra = [F.col("created_at").alias("event_at")] if with_time else []
    if not placements:
        extra = [*extra, F.col("from_source")]
    if raw:
        extra = [*extra, *raw_contacts()]
    return _as_touch(inbound_forms.where(cond), "response_id", lookup,
                     inbound_icp("expertise", "experience", cfg), extra)


def application_event_time():
    return F.coalesce(F.col("created_at"), F.col("updated_at"))


def application_touches(applications: DataFrame, lookup: DataFrame, w: ReportWindow,
                        cfg: ReportConfig, with_time: bool = False,
                        raw: bool = False) -> DataFrame:
    """Paid applications to the configured courses whose creation time (else
    last update) falls on a local day in the window.

    The coalesce is spelt out as an OR of plain ranges so both halves reach
    the Parquet scan.
    """
    lo, hi = w.utc_bounds(cfg.local_tz)
    created, updated = F.col("created_at"), F.col("updated_at")

    def in_range(c):
        return (c >= ts_literal(lo)) & (c < ts_literal(hi))

    cond = ((in_range(created) | (created.isNull() & in_range(updated)))
            & is_paid_source("utm_source", cfg)
            & F.col("course_slug").isin(*cfg.application_courses))
    extra = [application_event_time().alias("event_at")] if with_time else []
    extra += raw_contacts() if raw else []
    return _as_touch(applications.where(cond), "application_id", lookup,
                     application_icp("expertise", "experience", "role", cfg), extra)


def all_touches(inputs, lookup: DataFrame, w: ReportWindow, cfg: ReportConfig,
                with_time: bool = False, raw: bool = False) -> DataFrame:
    """Union of the three channels, tagged by channel; nothing is dropped for
    not matching an ad. ``with_time`` adds the touch time ``event_at`` and
    ``raw`` the uncleaned ``raw_email`` and ``raw_phone``."""
    parts = [
        signup_touches(inputs.signups, lookup, w, cfg, with_time, raw)
        .withColumn("channel", F.lit("signup")),
        inbound_touches(inputs.inbound_forms, lookup, w, cfg, with_time=with_time, raw=raw)
        .withColumn("channel", F.lit("inbound")),
        application_touches(inputs.applications, lookup, w, cfg, with_time, raw)
        .withColumn("channel", F.lit("application")),
    ]
    cols = (["channel", *TOUCH_COLUMNS] + (["event_at"] if with_time else [])
            + (["raw_email", "raw_phone"] if raw else []))
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def touch_keys(touches: DataFrame) -> DataFrame:
    """Distinct ``(ad_key, email, phone)`` contacts of the touches with, per
    contact, which channels it came through and whether any touch qualified.

    Every per-ad measure of the report depends on touches only through this
    frame, so the three lead tables are scanned and shuffled once and the
    result (far smaller than the touches) feeds the lead counts, the
    conversion match and the sales-funnel links.
    """
    ch = F.col("channel")
    return touches.groupBy("ad_key", "email", "phone").agg(
        *[F.max(flag(ch == F.lit(c))).alias(f"via_{c}") for c in CHANNELS],
        F.max("is_icp").alias("is_icp"))
