"""Costly ads against sums over all outcomes and a direct ranking."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest
from conftest import d, frame, money, ts

from leadlens.config import DEFAULT_CONFIG as CFG
from leadlens.config import ReportWindow
from leadlens.operators import ads, costly


def at_most(k, n, p):
    return sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))


def test_binomial_chances():
    cases = [(k, n, p) for n in (0, 1, 2, 9, 200) for p in (1e-6, 0.03, 0.5, 0.97) for k in range(0, n + 1, 1 + n // 9)]
    got = costly.binomial_cdf(*np.array(cases).T)
    assert got.tolist() == [pytest.approx(at_most(*c), rel=1e-9, abs=1e-14) for c in cases]


def test_q_values_are_those_of_a_direct_ranking(spark):
    r = np.random.default_rng(3)
    p = [*(r.random(60) ** 6).tolist(), 0.0, 0.0, 1.0, 1.0, 1.0, 0.5, 0.5, 1e-11]
    rows = spark.createDataFrame(list(enumerate(p)), "id long, p_value double")
    adjusted = {x: x * len(p) / sum(y <= x for y in p) for x in p}
    expected = {i: pytest.approx(min(q for y, q in adjusted.items() if y >= x)) for i, x in enumerate(p)}
    assert {g.id: g.q_value for g in costly.with_q_value(rows).collect()} == expected


def test_costly_ads_by_hand(spark):
    def day(ad, name, cost, group="g", loaded=1, **more):
        return {"ad_id": ad, "ad_name": name, "ad_group_id": group, "date": d("2026-06-05"), "loaded_at": ts(f"2026-06-{loaded + 5:02}"),
                "cost": money(cost), "platform": CFG.platform, "campaign_name": CFG.campaigns[0], **more}

    w = ReportWindow(d("2026-06-02"), d("2026-06-29"))
    rows = [day("1", "A", "10"), day("1", "A", "30", loaded=2), day("1", "A", "30", loaded=2), day("2", "b", "10"), day("3", "B ", "60"),
            day("4", "free", "0"), day("5", "alone", "5", "h"), day("6", "A", "5", None), day("7", None, "5"),
            day("8", "A", "1", "i"), day("9", "c", "3", "i"), day("9", "c", "900", "i", date=d("2026-07-01"))]
    table = frame(spark, "ad_daily", rows)
    counts = spark.createDataFrame([("a", 5), ("b", 1), (None, 9), ("alone", 3)], "ad_key string, leads_captured long")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in
           costly.costly_ads(table, ads.ad_rollup(ads.scope_ads(table, w, CFG)), counts, w, CFG).collect()}
    p = {("g", "a", money("30"), 5): (1.8, at_most(5, 6, 0.3)), ("g", "b", money("70"), 1): (4.2, at_most(1, 6, 0.7)),
         ("i", "a", money("1"), 5): (1.25, 1.0), ("i", "c", money("3"), 0): (3.75, 0.25 ** 5)}
    ranks = sorted(x for _, x in p.values())
    q = lambda x: min(y * 4 / sum(z <= y for z in ranks) for y in ranks if y >= x)
    assert got == {k: pytest.approx((e, x, q(x))) for k, (e, x) in p.items()}
    assert costly.costly_ads(table.limit(0), ads.ad_rollup(ads.scope_ads(table, w, CFG)), counts, w, CFG).count() == 0
