"""Markov-chain attribution: credit enrollments by each ad's removal effect.

A person is a non-blank touch email. Their window touches, in time order,
form a path ``start -> s1 -> ... -> sn -> conv | null``; ``conv`` when the
email is an enrollment's primary or alternate email. States are the ad keys
of in-scope ads; tags matching no in-scope ad are pooled as one ``other tag``
state and missing tags as ``no tag``, so the chain has one state per ad the
report can credit.

Spark builds the paths (ordering each person's touches with the bucketed
two-level scan, so one person with very many touches is never sorted in one
task) and counts the first-order transitions.

A conversion passes a state ``s`` with probability ``hit(s) * conv(s)``: that of
reaching ``s`` from the start, and ``conv`` from there. All states get theirs from
one run over the chain. Its most linked states are hubs. Walks from each state that end at
the next hub are followed in Spark, as sparse rows; they turn the chain into one
that moves from hub to hub, whose few equations are solved at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.crm import with_previous
from leadlens.sources.sinks import shared_scratch

START, CONV, NULL = "start", "conv", "null"
OTHER, NO_TAG = "other tag", "no tag"
#: States whose equations are solved at once; a chain of no more states needs no walks.
HUBS = 100
#: Walks less likely than this change no digit of a result.
LEAST = 1e-17


def _states(touches: DataFrame, rollup: DataFrame) -> DataFrame:
    keys = rollup.select("ad_key").where(F.col("ad_key").isNotNull()).distinct() \
        .withColumn("_in_scope", F.lit(True))
    rows = touches.where(F.col("email").isNotNull() & (F.col("email") != "")) \
        .join(keys, "ad_key", "left")
    state = (F.when(F.col("_in_scope"), F.concat(F.lit("ad:"), F.col("ad_key")))
             .when(F.col("ad_key").isNotNull(), F.lit(OTHER)).otherwise(F.lit(NO_TAG)))
    tie = F.concat_ws("|", state, F.col("channel"), F.col("source_id").cast("string"))
    return rows.select("email", "event_at", state.alias("state"), tie.alias("_tie"))


def converted_emails(enrollments: DataFrame) -> DataFrame:
    """Emails (primary or non-blank alternate) of the window's enrollments."""
    primary = enrollments.select(F.col("email").alias("email"))
    alternate = enrollments.where(F.col("alt_email") != "").select(F.col("alt_email").alias("email"))
    return primary.unionByName(alternate).where(F.col("email").isNotNull()).distinct() \
        .withColumn("_converted", F.lit(True))


def transition_counts(touches: DataFrame, rollup: DataFrame, enrollments: DataFrame) -> DataFrame:
    """``(from_state, to_state, n)`` over every person's path."""
    rows = _states(touches, rollup)
    marked = with_previous(rows, "email", "event_at", "_tie", "state")
    steps = marked.select(F.when(F.col("_first"), F.lit(START)).otherwise(F.col("_prev"))
                          .alias("from_state"), F.col("state").alias("to_state"))
    last = rows.groupBy("email").agg(
        F.max(F.struct("event_at", "_tie", "state")).alias("_last"))
    ends = (last.join(converted_emails(enrollments), "email", "left")
            .select(F.col("_last.state").alias("from_state"),
                    F.when(F.col("_converted"), F.lit(CONV)).otherwise(F.lit(NULL)).alias("to_state")))
    return steps.unionByName(ends).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("n"))


def _product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two sparse matrices of ``(from_state, to_state, p)`` rows."""
    return (a.join(b.select(F.col("from_state").alias("to_state"), F.col("to_state").alias("_to"), F.col("p").alias("_p")),
                   "to_state")
            .groupBy("from_state", F.col("_to").alias("to_state")).agg(F.sum(F.col("p") * F.col("_p")).alias("p")))


def _visits(moves: DataFrame, is_hub: DataFrame) -> DataFrame:
    """Expected visits to each state that is no hub (``to_state``) before the next hub, by walks
    from every state and hub. Each round takes all walks one step on, until none is left."""
    inner = moves.join(is_hub.select(F.col("state").alias("to_state")), "to_state", "left_anti")
    others = moves.join(is_hub.select(F.col("state").alias("from_state")), "from_state", "left_anti")
    steps = inner.join(is_hub.select(F.col("state").alias("from_state")), "from_state", "left_anti").checkpoint()
    walks = others.select("from_state", F.col("from_state").alias("to_state"), F.lit(1.0).alias("p")).distinct().unionByName(
        inner.join(is_hub.select(F.col("state").alias("from_state")), "from_state", "left_semi")
        .select("from_state", "to_state", "p")).checkpoint()
    rounds = walks
    while not walks.isEmpty():
        walks = _product(walks, steps).where(F.col("p") > LEAST).checkpoint()
        rounds = rounds.unionByName(walks)
    return rounds.groupBy("from_state", "to_state").agg(F.sum("p").alias("p")).checkpoint()


def _expected_visits(between: np.ndarray) -> np.ndarray:
    """Visits to each state from each other, by Gauss-Jordan elimination of ``I - between``. Rows
    sum to 1 at most, so no pivots are sought."""
    n = len(between)
    rows = np.hstack([np.eye(n) - between, np.eye(n)])
    for k in range(n):
        rows[k] /= rows[k, k]
        others = rows[:, k].copy()
        others[k] = 0.0
        rows -= others[:, None] * rows[k]
    return rows[:, n:]


def removal_effects(counts: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``(state, removal_effect)`` of every state but the start and the ends: the share of
    conversions lost if all paths through it ended there.

    ``counts`` is read several times. Steps from a state to itself change no probability of
    reaching another state and are left out.
    """
    spark = counts.sparkSession
    shared_scratch(spark)
    left = counts.where("from_state != to_state")
    moves = left.join(left.groupBy("from_state").agg(F.sum("n").alias("_all")), "from_state").select(
        "from_state", "to_state", (F.col("n") / F.col("_all")).alias("p")).checkpoint()
    ends = [START, CONV, NULL]
    linked = (moves.select(F.explode(F.array("from_state", "to_state")).alias("state"))
              .where(~F.col("state").isin(ends)).groupBy("state").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "state").limit(hubs).collect())
    names = ends + [r["state"] for r in linked]
    is_hub = spark.createDataFrame([(n,) for n in names], "state string")
    visits = _visits(moves, is_hub)
    to_hub = moves.join(is_hub.select(F.col("state").alias("to_state")), "to_state", "left_semi")
    exits = _product(visits, to_hub).checkpoint()  # the next hub reached by way of other states

    at = {n: i for i, n in enumerate(names)}
    between = np.zeros((len(names), len(names)))
    for part in (to_hub, exits):
        for r in part.join(is_hub.select(F.col("state").alias("from_state")), "from_state", "left_semi").collect():
            between[at[r["from_state"]], at[r["to_state"]]] += r["p"]
    for end in (CONV, NULL):
        between[at[end]] = 0.0
    passed = _expected_visits(between)
    base = float(passed[at[START], at[CONV]])
    if base <= 0:
        return (counts.select(F.explode(F.array("from_state", "to_state")).alias("state")).distinct()
                .where(~F.col("state").isin(ends)).withColumn("removal_effect", F.lit(0.0)))
    solved = spark.createDataFrame(
        [(n, float(passed[at[START], i] * passed[i, at[CONV]] / passed[i, i] / base)) for n, i in at.items() if n not in ends],
        "state string, removal_effect double")

    between_hubs = spark.createDataFrame(
        [(a, b, float(passed[i, j])) for a, i in at.items() for b, j in at.items() if passed[i, j]],
        "from_state string, to_state string, p double")
    states = visits.where("from_state = to_state").select(F.col("from_state").alias("state"), F.col("p").alias("_own"))
    later = _product(exits.join(is_hub.select(F.col("state").alias("from_state")), "from_state", "left_anti"),
                     between_hubs).checkpoint()  # visits to hubs, from the other states
    from_start = between_hubs.where(F.col("from_state") == START).select(F.col("to_state").alias("_hub"), F.col("p").alias("_start"))
    arrivals = (visits.select(F.col("from_state").alias("_hub"), F.col("to_state").alias("state"), F.col("p").alias("_in"))
                .join(from_start, "_hub")
                .join(later.select(F.col("from_state").alias("state"), F.col("to_state").alias("_hub"), F.col("p").alias("_back")),
                      ["state", "_hub"], "left")
                .groupBy("state").agg(F.sum(F.col("_start") * F.col("_in")).alias("_visits"),
                                      F.sum(F.coalesce(F.col("_back"), F.lit(0.0)) * F.col("_in")).alias("_again")))
    converting = later.where(F.col("to_state") == CONV).select(F.col("from_state").alias("state"), F.col("p").alias("_conv"))
    effect = F.col("_visits") / (F.col("_own") + F.col("_again")) * F.coalesce(F.col("_conv"), F.lit(0.0)) / F.lit(base)
    return solved.unionByName(states.join(arrivals, "state").join(converting, "state", "left")
                              .select("state", effect.alias("removal_effect")))


def markov_attribution(touches: DataFrame, rollup: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per chain state: its removal effect and its share of the converting
    paths, ``conversions * effect / sum(effects)``."""
    shared_scratch(touches.sparkSession)
    counts = transition_counts(touches, rollup, enrollments).checkpoint()
    effects = removal_effects(counts).checkpoint()
    conversions = counts.where(F.col("to_state") == CONV).agg(F.sum("n")).first()[0] or 0
    total = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    credit = F.col("removal_effect") * F.lit(conversions / total if total > 0 else 0.0)
    is_ad = F.col("state").startswith("ad:")
    return effects.select(F.when(is_ad, "ad").otherwise(F.col("state")).alias("state"),
                          F.when(is_ad, F.expr("substring(state, 4)")).alias("ad_key"),
                          "removal_effect", credit.alias("credited_conversions"))
