"""Leads without a call or mail, on hand-worked rows. All contacts are made up for the test."""

from __future__ import annotations

from conftest import frame, ts

from leadlens.config import DEFAULT_CONFIG as CFG
from leadlens.operators import uncontacted

TOUCHES = "channel string, source_id long, ad_key string, is_icp int, event_at timestamp_ntz, raw_email string, raw_phone string"


def test_leads_that_nobody_called_or_mailed(spark):
    day = lambda n: ts(f"2026-06-{n:02}")
    rows = [
        ("signup", 1, "x", 0, day(5), "New@Example.com ", None), ("inbound", 1, "y", 1, day(7), "new@example.com", None),
        ("application", 9, "z", 0, day(7), "new@example.com", None), ("application", 8, None, 0, day(7), "new@example.com", "n/a"),
        ("signup", 2, "x", 0, day(5), "called@example.com", None),
        ("signup", 3, "x", 0, day(5), "before@example.com", None),  # called, but before this touch
        ("signup", 4, "x", 0, day(5), "filed@example.com", None),  # mailed as a prospect with another address
        ("signup", 5, "x", 0, day(5), None, "98765 43210"), ("signup", 6, "x", 0, day(6), "", "+91-9876543210"),
        ("signup", 7, "x", 0, day(5), "n/a", None), ("signup", 8, "x", 0, day(5), "n/a", None),  # two people
        ("signup", 10, "x", 0, day(5), "bought@example.com", None), ("signup", 11, "x", 0, day(5), "phone@example.com", "9000000001")]
    touches = spark.createDataFrame(rows + rows[:3], TOUCHES)
    call, mail = {"event": "CallLogged"}, {"event": "EmailSent"}
    sale = {"enrolled_on": day(1), "course_enrolled": CFG.track_courses[0]}
    activity = [
        {"prospect_id": "a", "email": "called@example.com"}, {"prospect_id": "a", "modified_on": day(5), **call},
        {"prospect_id": "b", "alt_email": "before@example.com", "modified_on": day(4), "lead_owner": " Old", "activity_id": 2, **mail},
        {"prospect_id": "b", "modified_on": day(4), "lead_owner": " Ann B ", "activity_id": 3, "event": "NoteAdded"},
        {"prospect_id": "c", "email": "other@example.com", "modified_on": day(9), **mail},
        {"prospect_id": "d", "email": "bought@example.com", **sale}, {"prospect_id": "e", "phone": "09000000001", "modified_on": day(8), **call},
        {"prospect_id": "f", "email": "n/a", "modified_on": day(9), **call}, {"email": "new@example.com", "modified_on": day(9), **call}]
    crm = frame(spark, "crm_activity", activity)
    links = frame(spark, "lead_links", [{"signup_id": 4, "prospect_id": "c"}, {"signup_id": 4, "prospect_id": "c"}, {"signup_id": 5}])
    got = uncontacted.uncontacted_leads(touches, crm, links, CFG)
    assert sorted(map(tuple, got.collect())) == [
        ("application", 8, None, day(5), 1, False, None), ("signup", 3, "x", day(5), 0, True, "ann b"),
        ("signup", 6, "x", day(5), 0, False, None), ("signup", 7, "x", day(5), 0, False, None), ("signup", 8, "x", day(5), 0, False, None)]
    assert uncontacted.uncontacted_leads(touches.limit(0), crm, links, CFG).count() == 0
    assert uncontacted.uncontacted_leads(touches, crm.limit(0), links.limit(0), CFG).count() == 9
