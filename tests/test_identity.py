"""Identity clusters against a brute-force union-find.

All emails and phones are made up for the test.
"""

import re

import pytest

from conftest import build_inputs, data_dir
from leadlens.operators.identity import cluster_leads_captured, connected_components, identity_clusters
from leadlens.sources.io import load_inputs

STRIP = re.compile("[ \t\n\x0b\f\r\u200c\u200d\ufeff]")


def strict_email(v):
    if v is None:
        return None
    s = STRIP.sub("", v).lower()
    return "email:" + s if re.fullmatch(r"[^@]+@[^@]+", s) else None


def strict_phone(v):
    digits = re.sub("[^0-9]", "", v or "")[-10:]
    return "phone:" + digits if len(digits) == 10 else None


def brute_force(rows_by_table):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_prospect = {}
    for table, rows in rows_by_table.items():
        for r in rows:
            emails = [r.get("email")] + ([r.get("alt_email")] if table == "crm_activity" else [])
            nodes = [n for n in [*map(strict_email, emails), strict_phone(r.get("phone"))] if n]
            for n in nodes:
                parent.setdefault(n, n)
            for n in nodes[1:]:
                union(nodes[0], n)
            if table == "crm_activity" and r.get("prospect_id") is not None:
                by_prospect.setdefault(r["prospect_id"], []).extend(nodes)
    for nodes in by_prospect.values():
        for n in nodes[1:]:
            union(nodes[0], n)
    return {n: find(n) for n in parent}


def run(spark, inputs):
    got = identity_clusters(inputs.signups, inputs.inbound_forms, inputs.applications,
                            inputs.crm_activity).collect()
    return {f"{r['kind']}:{r['value']}": r["cluster_id"] for r in got}


def test_chain_across_tables_and_prospects(spark):
    tables = dict(
        signups=[dict(signup_id=1, email="A@x.test", phone="+91 90000 00001"),
                 dict(signup_id=2, email="bad-email", phone="123")],
        inbound_forms=[dict(response_id=1, email="b@x.test", phone="9000000001")],
        applications=[dict(application_id=1, user_id=1, email="c@x.test", phone="9000000009")],
        crm_activity=[dict(activity_id=1, prospect_id="P", email="c@x.test", event="NoteAdded"),
                      dict(activity_id=2, prospect_id="P", email=" d@x.test", alt_email="e@x.test",
                           event="NoteAdded"),
                      dict(activity_id=3, prospect_id=None, email="z@x.test", phone="9000000002",
                           event="NoteAdded")])
    got = run(spark, build_inputs(spark, **tables))
    assert got == brute_force(tables)
    assert got["email:e@x.test"] == "email:c@x.test"
    assert got["email:b@x.test"] == "email:a@x.test"
    assert "email:bad-email" not in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_union_find_on_tables(spark, folder):
    inputs = load_inputs(spark, data_dir(folder))
    tables = {t: [r.asDict() for r in getattr(inputs, t).collect()]
              for t in ("signups", "inbound_forms", "applications", "crm_activity")}
    assert run(spark, inputs) == brute_force(tables)


def test_person_counts_once_across_two_emails(spark):
    from leadlens.config import DEFAULT_WINDOW
    from leadlens.plans.report import FunnelReport
    from leadlens.operators.touches import all_touches
    inputs = load_inputs(spark, data_dir("sf0.001"))
    r = FunnelReport(inputs, DEFAULT_WINDOW)
    touches = all_touches(inputs, r.lookup, r.w, r.cfg, raw=True)
    clusters = identity_clusters(inputs.signups, inputs.inbound_forms, inputs.applications,
                                 inputs.crm_activity)
    people = {x["ad_key"]: x["people"] for x in cluster_leads_captured(touches, clusters).collect()}
    lookup = brute_force({t: [row.asDict() for row in getattr(inputs, t).collect()]
                          for t in ("signups", "inbound_forms", "applications", "crm_activity")})
    expected = {}
    for t in touches.collect():
        node = strict_email(t["raw_email"]) or strict_phone(t["raw_phone"])
        if node:
            expected.setdefault(t["ad_key"], set()).add(lookup[node])
    assert people == {k: len(v) for k, v in expected.items()}


def test_components_go_on_until_a_whole_round_is_unchanged(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("d", "c"), ("p1", "a"), ("p1", "b"), ("p2", "b"), ("p2", "c")],
                                  "u string, v string")
    nodes = edges.selectExpr("u AS node").union(edges.selectExpr("v")).distinct()
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {"a"}
