"""A small report worked out by hand, with its own configuration.

All names, emails and phones are made up for the test.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from conftest import build_inputs, d, ts
from leadlens.config import ReportConfig, ReportWindow
from leadlens.plans.report import FunnelReport

CFG = ReportConfig(
    platform="social", campaigns=("Campaign 0", "Campaign 1", "Campaign 2", "Campaign 3"),
    paid_sources=("facebook_ads", "fb"), signup_course_slug="course-b",
    signup_marketing_slug="signup-b", inbound_placements=("hero", "brochure"),
    inbound_icp_expertise="Developers", inbound_excluded_experience=("Student",),
    application_courses=("course-a", "course-b"), application_icp_expertise="Engineering",
    application_excluded_experience=("College", "School"), application_excluded_role="Student",
    tracks=(("sde", "Course A"), ("gen", "Course B")), roster_course="Program")
W = ReportWindow(date(2026, 9, 1), date(2026, 9, 17))


def ad(ad_id, name, day, cost, impr, clicks):
    return dict(ad_id=ad_id, ad_name=name, ad_group_id="g", ad_group_name="G",
                campaign_name="Campaign 0", platform="social", raw_payload='{"campaign_id":"c0"}',
                date=d(day), cost=D(cost), impressions=impr, outbound_clicks=clicks,
                loaded_at=ts(day + " 23:00:00"))


def golden_inputs(spark, **overrides):
    src = dict(utm_source="facebook_ads")
    tables = dict(
        ad_daily=[ad("A1", "Promo_One", "2026-09-01", "600.00", 10000, 200),
                  ad("A1", "Promo_One", "2026-09-17", "400.00", 10000, 300),
                  ad("A1", "Promo_One", "2026-09-18", "999.00", 1, 1),
                  ad("A2", "promo-two", "2026-09-05", "501.00", 4000, None),
                  ad("A3", "PROMO TWO", "2026-09-05", "100.00", 0, 0)],
        ad_aliases=[dict(variant="old_one", canonical="Promo-One")],
        signups=[
            dict(signup_id=1, utm_medium="promo one", email=" ANN@x.test ", course_slug="course-b",
                 marketing_slug="signup-b", date_joined=ts("2026-09-02 10:00:00"), **src),
            dict(signup_id=2, utm_medium="promo two", email="ann@x.test", course_slug="course-b",
                 marketing_slug="signup-b", date_joined=ts("2026-09-06 10:00:00"), **src)],
        inbound_forms=[
            dict(response_id=1, utm_medium="OLD-ONE", email="ann@x.test", expertise="*Developers",
                 experience="3 years", from_source="hero", created_at=ts("2026-08-31 18:30:00"), **src),
            dict(response_id=2, utm_medium="promo-one", phone="+919000000002", expertise="Developers",
                 experience="3 years", from_source="hero", created_at=ts("2026-09-04 10:00:00"), **src),
            dict(response_id=3, utm_medium="promo two", email="cy@x.test", expertise="Developers",
                 experience="3 years", from_source="hero", created_at=ts("2026-09-17 18:30:00"), **src)],
        applications=[
            dict(application_id=1, user_id=1, utm_medium="promo_one", email="ann@x.test",
                 expertise="Design", experience="3 years", course_slug="course-a",
                 created_at=ts("2026-09-03 10:00:00"), updated_at=ts("2026-09-04 10:00:00"), **src),
            dict(application_id=2, user_id=2, utm_medium="promo two", email="bo.alt@x.test",
                 expertise="Engineering", experience="3 years", course_slug="course-a",
                 created_at=ts("2026-09-05 10:00:00"), updated_at=ts("2026-09-06 10:00:00"), **src)],
        crm_activity=[
            dict(activity_id=1, prospect_id="P1", email="ann@x.test", event="LeadAssigned",
                 prospect_stage="Lead", lead_owner="Rep1", modified_on=ts("2026-09-07 09:00:00"),
                 lead_created_on=ts("2026-09-02 00:00:00")),
            dict(activity_id=2, prospect_id="P1", email="ann@x.test", event="StageChange",
                 prospect_stage="Other", current_stage="Session Done", lead_owner="Rep1",
                 modified_on=ts("2026-09-08 09:00:00"), course_enrolled="Course A",
                 enrolled_on=ts("2026-09-08 09:00:00"), lead_created_on=ts("2026-09-02 00:00:00")),
            dict(activity_id=3, prospect_id="P2", email="bo@x.test", alt_email="bo.alt@x.test",
                 event="LeadAssigned", prospect_stage="Lead", lead_owner="Rep2",
                 modified_on=ts("2026-09-10 09:00:00"), course_enrolled="Course B",
                 enrolled_on=ts("2026-09-10 09:00:00"), lead_created_on=ts("2026-08-20 00:00:00")),
            dict(activity_id=4, prospect_id="P3", email="di@x.test", phone="9000000002",
                 event="StageChange", prospect_stage="Lead", current_stage="Prospect",
                 lead_owner="Rep1", modified_on=ts("2026-09-09 09:00:00"), course_enrolled="Course A",
                 enrolled_on=ts("2026-09-09 09:00:00"), lead_created_on=ts("2026-09-04 00:00:00"))],
        owner_roster=[
            dict(lead_owner="rep1", user_role="Sales", course="Program", effective_from=d("2026-09-01")),
            dict(lead_owner="rep2", user_role="Sales", course="Program",
                 effective_from=d("2026-09-01"), effective_to=d("2026-09-10"))],
    )
    tables.update(overrides)
    return build_inputs(spark, **tables)


EXPECTED = {
    # ad_id: (spend, impressions, link_clicks, ctr, cpm, cpc, inbounds, applications,
    #         captured, cost, generated, cost, icp, cost, assigned, cost,
    #         prospects, scheduled, done, m0_sde, m1_sde, m0_gen, m1_gen, conversions, cost, order)
    "A3": (D("100.00"), 0, 0, None, None, None, 0, 1, 2, D(50), 1, D(100), 1, D(100), 1, D(100),
           0, 0, 1, 0, 0, 0, 1, 1, D(100), 1),
    "A1": (D("1000.00"), 20000, 500, "2.50%", D("50.00"), D("2.00"), 1, 1, 1, D(1000), 2, D(500),
           2, D(500), 2, D(500), 1, 0, 1, 1, 0, 0, 0, 1, D(1000), 2),
    "A2": (D("501.00"), 4000, 0, "0.00%", D("125.25"), None, 0, 1, 2, D(251), 1, D(501), 1, D(501),
           1, D(501), 0, 0, 1, 0, 0, 0, 1, 1, D(501), 3),
    "TOTAL": (D("1601.00"), 24000, 500, "2.08%", D("66.71"), D("3.20"), 1, 3, 5, D(320), 4, D(400),
              4, D(400), 4, D(400), 1, 0, 3, 1, 0, 0, 2, 3, D(534), 4),
}


def test_golden_report(spark):
    report = FunnelReport(golden_inputs(spark), W, CFG).report
    rows = {r["ad_id"]: tuple(r)[4:] for r in report.collect()}
    assert rows == EXPECTED
    assert report.columns[23:27] == ["m0_sde", "m1_sde", "m0_gen", "m1_gen"]


def test_winner_is_smallest_key_and_touches_after_sale_count(spark):
    r = FunnelReport(golden_inputs(spark), W, CFG)
    winners = {w["email"]: (w["ad_key"], w["match_rank"]) for w in r.winners.collect()}
    assert winners == {"ann@x.test": ("promo one", 1), "bo@x.test": ("promo two", 2)}


def test_roster_last_day_counts_only_at_midnight(spark):
    r = FunnelReport(golden_inputs(spark), W, CFG)
    assert sorted(x["prospect_id"] for x in r.valid.collect()) == ["P1", "P3"]
    moved = golden_inputs(spark, crm_activity=[
        dict(activity_id=3, prospect_id="P2", email="bo@x.test", event="LeadAssigned",
             prospect_stage="Lead", lead_owner=" REP2 ", modified_on=ts("2026-09-10 00:00:00"))])
    assert [x["prospect_id"] for x in FunnelReport(moved, W, CFG).valid.collect()] == ["P2"]


def test_no_ads_gives_one_total_row_with_null_measures(spark):
    report = FunnelReport(golden_inputs(spark, ad_daily=[]), W, CFG).report.collect()
    assert len(report) == 1
    total = report[0]
    assert total["ad_id"] == "TOTAL" and total["spend"] is None and total["leads_captured"] is None
    assert total["row_order"] == 1


def test_reversed_window_gives_total_only(spark):
    report = FunnelReport(golden_inputs(spark), ReportWindow(date(2026, 9, 17), date(2026, 9, 1)),
                          CFG).report.collect()
    assert [r["ad_id"] for r in report] == ["TOTAL"]


def test_conflicting_aliases_are_rejected(spark):
    from leadlens.operators.aliases import AliasConflict
    inputs = golden_inputs(spark, ad_aliases=[dict(variant="a-b", canonical="X"),
                                               dict(variant="A_B", canonical="Y")])
    with pytest.raises(AliasConflict):
        FunnelReport(inputs, W, CFG).report


def test_presented_report_has_display_headers_in_order(spark):
    from leadlens.plans.report import present
    shown = present(FunnelReport(golden_inputs(spark), W, CFG).report, CFG)
    assert shown.columns[:3] == ["Ad ID", "Ad Name", "Ad Group Name"]
    assert "M-1 Enrollments (Course B)" in shown.columns and len(shown.columns) == 29
    assert [r["Ad ID"] for r in shown.collect()] == ["A3", "A1", "A2", "TOTAL"]


def test_roster_from_a_view(spark):
    from leadlens.sources.io import load_roster
    inputs = golden_inputs(spark)
    inputs.owner_roster.createOrReplaceTempView("saved_roster")
    assert load_roster(spark, "saved_roster").count() == 2
