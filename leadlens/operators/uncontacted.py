"""Paid leads that sales has neither called nor mailed since they came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ReportConfig
from leadlens.functions.columns import email_strict, phone_strict
from leadlens.operators.funnel import filed_leads
from leadlens.operators.touches import CHANNELS

#: Activities in which sales reaches out to a lead.
OUTREACH = ("CallLogged", "EmailSent")


def _keys(email: list[str], phone: str, *more: Column) -> Column:
    """``kind`` and ``value`` of all usable contacts: an address with one ``@``, ten digits of a phone."""
    key = lambda kind, value, usable: F.when(usable, F.struct(F.lit(kind).alias("kind"), value.alias("value")))
    emails = [key("email", email_strict(c), email_strict(c).rlike(r"\A[^@]+@[^@]+\z")) for c in email]
    return F.array_compact(F.array(*emails, key("phone", phone_strict(phone), F.length(phone_strict(phone)) == 10), *more))


def _row_key() -> Column:
    return F.struct(F.col("channel").alias("kind"), F.col("source_id").cast("string").alias("value"))


def sales_facts(crm: DataFrame, links: DataFrame, cfg: ReportConfig) -> DataFrame:
    """What sales did with the prospects behind each contact and each linked lead row: ``reached`` (latest
    call or mail), ``enrolled`` and ``last`` (latest activity and its owner).

    Facts are merged per ``(kind, value)``, so a phone that very many prospects share is one row."""
    rows = crm.where("prospect_id IS NOT NULL")
    enrolled = F.col("enrolled_on").isNotNull() & F.col("course_enrolled").isin(*cfg.track_courses)
    facts = rows.groupBy("prospect_id").agg(
        F.max(F.when(F.col("event").isin(*OUTREACH), F.col("modified_on"))).alias("reached"),
        F.max(F.coalesce(enrolled, F.lit(False))).alias("enrolled"),
        F.max(F.struct("modified_on", "activity_id", F.lower(F.trim("lead_owner")).alias("owner"))).alias("last"))
    contacts = rows.select("prospect_id", F.explode(_keys(["email", "alt_email"], "phone")).alias("key"))
    filed = filed_leads(links).select("prospect_id", _row_key().alias("key"))
    keys = contacts.unionByName(filed).select("prospect_id", "key.*").distinct()
    return keys.join(facts, "prospect_id").groupBy("kind", "value").agg(
        F.max("reached").alias("reached"), F.max("enrolled").alias("enrolled"), F.max("last").alias("last"))


def uncontacted_leads(touches: DataFrame, crm: DataFrame, links: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One row per person among the window's ``touches`` (timed, with raw contacts) whom nobody called or
    mailed at or after their first touch and who has not enrolled.

    A person is an email address; without a usable one a phone, else the single lead row. Their prospects
    are those with one of their contacts and those that a lead row of theirs is filed under. The latest
    touch names the lead; of several at one time, the smallest channel and id.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in sorted(CHANNELS)]), F.col("channel"))
    rows = touches.select("*", _keys(["raw_email"], "raw_phone", _row_key()).alias("keys")).withColumn("person", F.col("keys")[0])
    people = rows.groupBy("person").agg(
        F.min("event_at").alias("waiting_since"), F.max("is_icp").cast("int").alias("is_icp"),
        F.max(F.struct("event_at", -order, -F.col("source_id"), "channel", "source_id", "ad_key")).alias("latest"))
    keys = rows.select("person", F.explode("keys").alias("key")).select("person", "key.*").distinct()
    known = keys.join(sales_facts(crm, links, cfg), ["kind", "value"]).groupBy("person").agg(
        F.max("reached").alias("reached"), F.max("enrolled").alias("enrolled"), F.max("last").alias("last"))
    waiting = F.coalesce(F.col("reached") < F.col("waiting_since"), F.lit(True)) & ~F.coalesce("enrolled", F.lit(False))
    return people.join(known, "person", "left").where(waiting).select(
        "latest.channel", "latest.source_id", "latest.ad_key", "waiting_since", "is_icp",
        F.col("last").isNotNull().alias("in_crm"), F.col("last.owner").alias("lead_owner"))
