"""Markov attribution, spend response and propensity against independent
computations. All contacts and tags below are made up for the test."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from leadlens.operators.markov import CONV, NULL, START, markov_attribution, removal_effects
from leadlens.operators.propensity import FEATURES, area_under_roc, fit_and_score
from leadlens.operators.response import fit_power_law

T0 = datetime(2026, 6, 3, 9, 0)
TOUCH_SCHEMA = ("channel string, source_id long, ad_key string, email string, phone string, "
                "is_icp int, event_at timestamp_ntz")


def _paths(rows, in_scope, converted):
    by_person = {}
    for ch, sid, key, email, _, _, at in rows:
        if email:
            state = ("ad:" + key) if key in in_scope else ("other tag" if key else "no tag")
            by_person.setdefault(email, []).append((at, f"{state}|{ch}|{sid}", state))
    counts = {}
    for email, steps in by_person.items():
        seq = [START] + [s for _, _, s in sorted(steps)] + [CONV if email in converted else NULL]
        for a, b in zip(seq, seq[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def _conv_prob(counts, removed=None, rounds=5000):
    states = {a for a, _ in counts} | {b for _, b in counts}
    out = {}
    for (a, b), n in counts.items():
        out.setdefault(a, {})[b] = out.setdefault(a, {}).get(b, 0) + n
    p = {s: 0.0 for s in states}
    p[CONV] = 1.0
    for _ in range(rounds):
        nxt = {CONV: 1.0, NULL: 0.0}
        for s in states - {CONV, NULL}:
            if s == removed:
                nxt[s] = 0.0
                continue
            tot = sum(out.get(s, {}).values())
            nxt[s] = sum(n * p[t] for t, n in out.get(s, {}).items()) / tot if tot else 0.0
        p = {**p, **nxt}
    return p[START]


def test_markov_removal_effects_match_value_iteration(spark):
    rnd = random.Random(7)
    keys = ["promo a", "promo b", "promo c", "junk tag", None]
    rows = []
    for i in range(60):
        email = f"p{i % 15}@x.test"
        rows.append(("signup" if i % 2 else "inbound", i, rnd.choice(keys), email, None, 0,
                     T0 + timedelta(hours=rnd.randint(0, 400))))
    rows.append(("signup", 999, "promo a", "", None, 0, T0))
    converted = {f"p{i}@x.test" for i in (1, 4, 7, 9, 12)}
    touches = spark.createDataFrame(rows, TOUCH_SCHEMA)
    rollup = spark.createDataFrame([("promo a",), ("promo b",), ("promo c",)], "ad_key string")
    enrollments = spark.createDataFrame([(e, None) for e in converted], "email string, alt_email string")
    got = {(r["state"], r["ad_key"]): r for r in
           markov_attribution(touches, rollup, enrollments).collect()}
    counts = _paths(rows, {"promo a", "promo b", "promo c"}, converted)
    base = _conv_prob(counts)
    effects = {}
    for key in ("promo a", "promo b", "promo c"):
        effects[key] = 1 - _conv_prob(counts, "ad:" + key) / base
        assert math.isclose(got[("ad", key)]["removal_effect"], effects[key], abs_tol=1e-9)
    for pooled in ("other tag", "no tag"):
        effects[pooled] = 1 - _conv_prob(counts, pooled) / base
        assert math.isclose(got[(pooled, None)]["removal_effect"], effects[pooled], abs_tol=1e-9)
    credited = sum(r["credited_conversions"] for r in got.values())
    assert math.isclose(credited, len(converted), rel_tol=1e-9)


def test_removal_effects_by_walks_between_few_hubs(spark):
    rnd = random.Random(5)
    states = [f"ad:{i}" for i in range(9)]
    counts = {(a, b): rnd.randint(1, 9) + 15 * (b in (CONV, NULL)) for a in [START, *states] for b in [*states, CONV, NULL]
              if b in (CONV, NULL) and a != START or rnd.random() < 0.3}
    counts[START, states[0]] = 4
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "from_state string, to_state string, n long")
    got = {r["state"]: r["removal_effect"] for r in removal_effects(df, hubs=2).collect()}
    base = _conv_prob(counts)
    assert got.keys() == set(states)
    for s in states:
        assert math.isclose(got[s], 1 - _conv_prob(counts, s) / base, abs_tol=1e-9)


def test_markov_attribution_of_thousands_of_ads(spark):
    """Each person sees two ads of their own; every second person enrolls."""
    n = 2000
    people = spark.range(n)
    touches = people.select(
        F.lit("signup").alias("channel"), F.col("id").alias("source_id"), F.explode(F.array(
            *[F.struct(F.concat(F.lit(w), F.col("id")).alias("ad_key"), F.lit(T0 + timedelta(days=d)).cast("timestamp_ntz").alias("event_at"))
              for d, w in enumerate(("first ", "second "))])).alias("t"),
        F.concat("id", F.lit("@x.test")).alias("email")).select("channel", "source_id", "t.*", "email")
    enrollments = people.where("id % 2 = 0").select(F.concat("id", F.lit("@x.test")).alias("email"),
                                                    F.lit(None).cast("string").alias("alt_email"))
    got = markov_attribution(touches, touches.select("ad_key"), enrollments).collect()
    assert len(got) == 2 * n
    for r in got:
        converts = int(r["ad_key"].split()[1]) % 2 == 0
        assert math.isclose(r["removal_effect"], 2 / n if converts else 0, abs_tol=1e-12)
        assert math.isclose(r["credited_conversions"], 0.5 if converts else 0, abs_tol=1e-9)


def test_power_law_fit_matches_least_squares(spark):
    rnd = random.Random(3)
    pts = []
    for camp, (a, b) in {"c1": (0.5, 0.7), "c2": (2.0, 0.3)}.items():
        for d in range(20):
            spend = rnd.uniform(100, 5000)
            pts.append((camp, d, spend, max(1, round(a * spend ** b * rnd.uniform(0.8, 1.2)))))
    pts.append(("c1", 99, 0.0, 3))
    pts.append(("c3", 1, 50.0, 2))
    df = spark.createDataFrame(pts, "campaign_name string, day int, spend double, leads long")
    got = {r["campaign_name"]: r for r in fit_power_law(df).collect()}
    for camp in ("c1", "c2"):
        xs = np.log([p[2] for p in pts if p[0] == camp and p[2] > 0])
        ys = np.log([p[3] for p in pts if p[0] == camp and p[2] > 0])
        slope, intercept = np.polyfit(xs, ys, 1)
        assert got[camp]["days"] == len(xs)
        assert math.isclose(got[camp]["b"], slope, rel_tol=1e-9)
        assert math.isclose(got[camp]["a"], math.exp(intercept), rel_tol=1e-9)
        assert math.isclose(got[camp]["r2"], np.corrcoef(xs, ys)[0, 1] ** 2, rel_tol=1e-9)
    assert got["c3"]["b"] is None


def test_days_without_leads_stay_in_the_fit(spark):
    df = spark.createDataFrame([("c", 10.0, 0), ("c", 20.0, 2), ("c", 40.0, 8), ("c", 0.0, 5)],
                               "campaign_name string, spend double, leads long")
    row = fit_power_law(df).first()
    assert row["days"] == 3 and math.isclose(row["b"], 2.0) and math.isclose(row["a"], 0.005)


def _leads(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        feats = [float(rnd.randint(1, 6)), float(rnd.random() < .5), float(rnd.random() < .5),
                 float(rnd.random() < .5), float(rnd.random() < .3), float(rnd.randint(1, 3)),
                 float(rnd.random() < .7), float(rnd.randint(0, 27))]
        signal = 2.5 * feats[4] + 0.6 * feats[0] - 3.5
        label = 1.0 if rnd.random() < 1 / (1 + math.exp(-signal)) else 0.0
        rows.append((f"lead{i}@x.test", *feats, label))
    return spark.createDataFrame(rows, ["email", *FEATURES, "label"])


def test_propensity_learns_a_real_signal_on_held_out_leads(spark):
    train, test = _leads(spark, 3000, 1), _leads(spark, 1500, 2)
    auc = area_under_roc(fit_and_score(train, test))
    assert auc > 0.75


def test_single_class_training_gives_the_observed_rate(spark):
    train = _leads(spark, 200, 5).withColumn("label", F.lit(0.0))
    scored = fit_and_score(train, _leads(spark, 10, 6)).select("propensity").distinct().collect()
    assert [r["propensity"] for r in scored] == [0.0]
