"""Edge cases of the report rules on small built inputs (all contacts made up)."""

from decimal import Decimal as D

from conftest import build_inputs, ts
from leadlens.plans.report import FunnelReport
from test_golden_report import CFG, W, ad, golden_inputs

SRC = dict(utm_source="facebook_ads")


def signup(i, tag, email, phone=None, at="2026-09-03 10:00:00"):
    return dict(signup_id=i, utm_medium=tag, email=email, phone=phone, course_slug="course-b",
                marketing_slug="signup-b", date_joined=ts(at), **SRC)


def inbound(i, tag, email, phone=None, at="2026-09-04 10:00:00"):
    return dict(response_id=i, utm_medium=tag, email=email, phone=phone, expertise="Developers",
                experience="3 years", from_source="hero", created_at=ts(at), **SRC)


def enrolled(i, email, course, on, created, modified=None):
    return dict(activity_id=i, prospect_id=f"P{i}", email=email, event="NoteAdded",
                prospect_stage="Other", course_enrolled=course, enrolled_on=ts(on),
                lead_created_on=ts(created), modified_on=ts(modified or on))


def test_winner_without_an_ad_keeps_the_sale(spark):
    inputs = golden_inputs(spark, signups=[signup(1, "aaa", "q@x.test"), signup(2, "promo one", "q@x.test")],
                           inbound_forms=[], applications=[],
                           crm_activity=[enrolled(1, "q@x.test", "Course A", "2026-09-05 10:00:00",
                                                  "2026-09-01 00:00:00")])
    r = FunnelReport(inputs, W, CFG)
    assert [(x["email"], x["ad_key"]) for x in r.winners.collect()] == [("q@x.test", "aaa")]
    assert {x["ad_id"]: x["conversions"] for x in r.report.collect()}["A1"] == 0


def test_blank_emails_are_one_lead(spark):
    inputs = golden_inputs(spark, signups=[], applications=[],
                           inbound_forms=[inbound(1, "promo one", "", "+911111111111"),
                                          inbound(2, "promo one", " ", "+912222222222")])
    counts = FunnelReport(inputs, W, CFG).lead_counts.collect()
    row = [c for c in counts if c["ad_key"] == "promo one"][0]
    assert (row["leads_captured"], row["icp_leads"], row["inbounds"]) == (1, 1, 1)


def test_later_row_for_another_day_hides_a_valid_sale(spark):
    inputs = golden_inputs(spark, crm_activity=[
        enrolled(1, "ann@x.test", "Course A", "2026-09-05 10:00:00", "2026-09-01 00:00:00"),
        dict(enrolled(2, "ANN@x.test", "Course A", "2026-09-20 10:00:00", "2026-09-01 00:00:00"),
             prospect_id="P1")])
    assert FunnelReport(inputs, W, CFG).enrollments.count() == 0


def test_lead_two_months_old_is_in_no_cohort(spark):
    inputs = golden_inputs(spark, crm_activity=[
        enrolled(1, "ann@x.test", "Course A", "2026-09-05 10:00:00", "2026-07-20 00:00:00")])
    r = FunnelReport(inputs, W, CFG)
    assert r.winners.count() == 1
    assert sum(x["conversions"] for x in r.report.collect() if x["ad_id"] != "TOTAL") == 0


def test_renamed_ad_takes_its_smallest_name(spark):
    inputs = golden_inputs(spark, ad_daily=[ad("A9", "b", "2026-09-02", "10.00", 100, 1),
                                            ad("A9", "a", "2026-09-03", "10.00", 100, 1)],
                           signups=[signup(1, "b", "x@x.test"), signup(2, "a", "y@x.test"),
                                    signup(3, "a", "z@x.test")],
                           inbound_forms=[], applications=[], crm_activity=[])
    rows = {x["ad_id"]: x for x in FunnelReport(inputs, W, CFG).report.collect()}
    assert rows["A9"]["ad_name"] == "a" and rows["A9"]["leads_captured"] == 2
    assert rows["A9"]["spend"] == D("20.00")


def test_application_dated_by_update_when_creation_missing(spark):
    app = dict(application_id=7, user_id=7, utm_medium="promo one", email="u@x.test",
               expertise="Engineering", experience="3 years", course_slug="course-b",
               created_at=None, updated_at=ts("2026-09-09 10:00:00"), **SRC)
    outside = dict(app, application_id=8, email="v@x.test", updated_at=ts("2026-09-30 10:00:00"))
    inputs = golden_inputs(spark, applications=[app, outside], signups=[], inbound_forms=[])
    got = [(t["source_id"], t["is_icp"]) for t in FunnelReport(inputs, W, CFG).touches.collect()]
    assert got == [(7, 1)]


def test_alias_is_one_hop_and_variants_collapse(spark):
    inputs = golden_inputs(spark, ad_aliases=[dict(variant="Old One", canonical="promo one"),
                                               dict(variant="old-one ", canonical="PROMO_ONE"),
                                               dict(variant="promo one", canonical="promo zero")],
                           signups=[signup(1, "OLD_one", "a@x.test")], inbound_forms=[],
                           applications=[])
    r = FunnelReport(inputs, W, CFG)
    assert sorted((x["variant_key"], x["canonical_key"]) for x in r.lookup.collect()) == [
        ("old one", "promo one"), ("promo one", "promo zero")]
    assert [t["ad_key"] for t in r.touches.collect()] == ["promo one"]


def test_empty_inputs_give_a_total_row(spark):
    report = FunnelReport(build_inputs(spark), W, CFG).report.collect()
    assert [(r["ad_id"], r["row_order"], r["conversions"]) for r in report] == [("TOTAL", 1, None)]


def test_null_email_enrollments_collapse_and_count_nowhere(spark):
    crm = [dict(enrolled(1, None, "Course A", "2026-09-05 10:00:00", "2026-09-01 00:00:00"),
                phone="9000000002"),
           dict(enrolled(2, None, "Course B", "2026-09-06 10:00:00", "2026-09-01 00:00:00"),
                phone="9000000002", modified_on=ts("2026-09-04 10:00:00"))]
    inputs = golden_inputs(spark, crm_activity=crm, signups=[], applications=[],
                           inbound_forms=[inbound(1, "promo one", "t@x.test", "+919000000002")])
    r = FunnelReport(inputs, W, CFG)
    enr = r.enrollments.collect()
    assert len(enr) == 1 and enr[0]["email"] is None and enr[0]["course_enrolled"] == "Course A"
    # A non-null touch email differs from both null CRM emails: the phone matches,
    # but an enrollment without an email is counted in no cohort.
    assert [(w["email"], w["ad_key"], w["match_rank"]) for w in r.winners.collect()] == [
        (None, "promo one", 3)]
    assert sum(x["conversions"] for x in r.report.collect() if x["ad_id"] != "TOTAL") == 0
    # A touch without an email equals the null CRM emails null-safely: no match.
    no_email = golden_inputs(spark, crm_activity=crm, signups=[], applications=[],
                             inbound_forms=[inbound(1, "promo one", None, "+919000000002")])
    assert FunnelReport(no_email, W, CFG).winners.count() == 0


def test_punctuated_phone_matches_for_sales_but_not_for_funnel(spark):
    crm = [dict(enrolled(1, "crm@x.test", "Course A", "2026-09-05 10:00:00", "2026-09-01 00:00:00"),
                alt_email="alt@x.test", phone="+91 90000-00002", event="LeadAssigned",
                prospect_stage="Lead", lead_owner="rep1")]
    inputs = golden_inputs(spark, crm_activity=crm, signups=[], applications=[],
                           inbound_forms=[inbound(1, "promo one", "t@x.test", "+919000000002")])
    r = FunnelReport(inputs, W, CFG)
    assert [(w["ad_key"], w["match_rank"]) for w in r.winners.collect()] == [("promo one", 3)]
    assert [v["prospect_id"] for v in r.valid.collect()] == ["P1"]
    assert r.links.count() == 0
