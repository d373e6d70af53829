"""Alias suggestions, enrollment forecasts, ad fatigue, match audits and exclusion lists on hand-worked rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from conftest import d, frame, ts

from leadlens.config import DEFAULT_CONFIG as CFG
from leadlens.config import ReportWindow
from leadlens.operators import ads, aliases, audience, forecast, funnel

IN_SCOPE = {"platform": CFG.platform, "campaign_name": CFG.campaigns[0]}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_nearest_keys_are_those_of_brute_force(spark, most):
    r = random.Random(most)
    keys = {"".join(r.choices("abcé🙂 ", k=r.choice([1, 2, 3, 4, 5, 8, 13, 21]))) for _ in range(150)}
    tags = set()
    for key in sorted(keys):  # keys with up to five random edits
        tag = list(key)
        for _ in range(r.randrange(6)):
            at = r.randrange(len(tag) + 1)
            tag[at:at + r.randrange(2)] = r.choice(["", "a", "é", "x"])
        tags.add("".join(tag))
    tags -= {""}
    expected = {}
    for tag in tags:
        n, key = min((edits(tag, key), key.encode()) for key in keys)
        if n <= most:
            expected[tag] = (key.decode(), n)
    got = aliases.nearest_keys(spark.createDataFrame([(t,) for t in sorted(tags)], "tag_key string"),
                               spark.createDataFrame([(k,) for k in sorted(keys)], "ad_key string"), most)
    assert {g.tag_key: (g.ad_key, g.edits) for g in got.collect()} == expected


def test_alias_suggestions_count_leads_once(spark):
    ad_daily = frame(spark, "ad_daily", [{"ad_name": n} for n in ("Free-Class 1", "free class 2", None, "")])
    lead = {"utm_source": "SA", "utm_medium": "fre_class 1"}
    signups = frame(spark, "signups", [{"signup_id": 1, **lead}, {"signup_id": 1, **lead}, {"signup_id": 2, **lead},
                                       {"signup_id": 3, "utm_source": "sa", "utm_medium": "Free class 1"},
                                       {"signup_id": 4, "utm_source": " sa", "utm_medium": "free clas 1"},
                                       {"signup_id": 5, "utm_source": "sa", "utm_medium": "something else"},
                                       {"signup_id": 6, "utm_source": "sa"}, {"signup_id": 7, "utm_source": "sa", "utm_medium": " "}])
    forms = frame(spark, "inbound_forms", [{"response_id": 1, **lead}, {"response_id": 9, "utm_source": "sa", "utm_medium": "free class 3"}])
    lookup = aliases.alias_lookup(frame(spark, "ad_aliases", [{"variant": "fre class_1", "canonical": "Free Class 2"}]))
    got = aliases.alias_suggestions({"signup_id": signups, "response_id": forms}, ad_daily, lookup, CFG)
    assert sorted(map(tuple, got.collect())) == [("fre class 1", "free class 1", 1, 3, "free class 2"),
                                                 ("free class 3", "free class 1", 1, 1, None)]


def crm(spark, rows):
    return frame(spark, "crm_activity", rows)


def test_forecast_from_a_hand_worked_triangle(spark):
    def people(month, lags, n):
        made = [{"prospect_id": f"{month}-{i}", "lead_created_on": ts(f"2026-{month:02}-20")} for i in range(n)]
        for row, lag in zip(made, lags, strict=False):
            row |= {"course_enrolled": CFG.track_courses[0], "enrolled_on": ts(f"2026-{month + lag:02}-01")}
        return made

    # Enrolled by age: January 2, 3, 6; February 1, 2; March 4. The one a month early counts at age 0.
    rows = people(1, [0, 0, 1, 2, 2, 2], 10) + people(2, [-1, 1], 5) + people(3, [0, 0, 0, 0], 4)
    later = people(3, [0, 0, 0, 0, 1], 5)[4:] + people(4, [0], 1)  # after March, but for one more lead of March
    w = ReportWindow(d("2026-03-05"), d("2026-03-10"))
    got = [tuple(r) for r in forecast.enrollment_forecast(crm(spark, rows + rows + later), w, CFG).orderBy("cohort").collect()]
    assert got == [(d("2026-01-01"), 10, 6, 6.0), (d("2026-02-01"), 5, 2, 4.0),  # age 1 to 2: 6 / 3
                   (d("2026-03-01"), 5, 4, pytest.approx(4 * 5 / 3 * 2))]  # age 0 to 1: (3 + 2) / (2 + 1)


def test_fatigue_over_missing_days_and_restatements(spark):
    def day(n, shown, clicks, loaded=1, **more):
        return {"ad_id": "a", "date": d(f"2026-05-{n:02}"), "impressions": shown, "outbound_clicks": clicks,
                "loaded_at": ts(f"2026-06-{loaded:02}"), **IN_SCOPE, **more}

    rows = [day(1, 100, 50), day(6, 100, 10), day(7, 100, 0), day(7, 100, 30, loaded=2), day(7, 100, 30, loaded=2),
            day(8, None, 5), day(14, 200, None), day(15, 0, 1, ad_id="b"), day(30, 0, 1, ad_id="b"),
            day(7, 9, 9, loaded=3, ad_id="c"), day(20, 9, 0, loaded=3, ad_id="c", platform="Other"), day(25, 50, None)]
    got = {r.ad_id: tuple(r)[1:] for r in ads.ad_fatigue(frame(spark, "ad_daily", rows), CFG).collect()}
    # Week to the 7th: 90 of 300; to the 8th: 45 of 200; to the 14th: 5 of 200; to the 25th: 0 of 50.
    assert got == {"a": (4, 30.0, 0.0, 100.0)}


def test_match_audit_counts_each_kind_of_pair(spark):
    touches = spark.createDataFrame([("signup", 1, "x"), ("signup", 1, "x"), ("inbound", 1, None), ("application", 2, "y")],
                                    "channel string, source_id long, ad_key string")
    links = frame(spark, "lead_links", [
        {"link_id": 1, "signup_id": 1, "prospect_id": "p"}, {"link_id": 1, "signup_id": 1, "prospect_id": "p"},
        {"link_id": 2, "response_id": 1, "prospect_id": "p"}, {"link_id": 3, "application_id": 2, "prospect_id": "not valid"},
        {"link_id": 4, "application_id": 1, "prospect_id": "q"}])
    valid = spark.createDataFrame([("p",), ("q",)], "prospect_id string")
    recorded = funnel.recorded_links(touches, links, valid)
    by_contact = spark.createDataFrame([("p", None), ("q", "x"), ("q", "y")], "prospect_id string, ad_key string")
    got = {tuple(r) for r in funnel.contact_match_audit(by_contact, recorded).collect()}
    assert got == {("x", 1, 1, 0), (None, 1, 1, 1), ("y", 1, 0, 0)}


def test_exclusion_list_holds_each_contact_once_and_hashed(spark):
    # Made-up contacts of one customer and one other prospect.
    sale = {"course_enrolled": CFG.track_courses[1], "enrolled_on": ts("2026-05-01")}
    rows = [{"prospect_id": "p", "email": " Ann@Example.com", "phone": "98765 43210"},
            {"prospect_id": "p", "email": "ann@example.com\t", "alt_email": "a@b@c", "phone": "+91-9876543210", **sale},
            {"prospect_id": "p", "alt_email": "@example.com", "phone": "12345"}, {"prospect_id": "q", "email": "q@example.com"},
            {"prospect_id": "r", "email": "r@example.com", **sale, "course_enrolled": "Other"}, {"email": "n@example.com", **sale}]
    got = sorted(map(tuple, audience.customer_exclusion_audience(crm(spark, rows), CFG).collect()))
    assert got == [("email", sha256(b"ann@example.com").hexdigest()), ("phone", sha256(b"919876543210").hexdigest())]
