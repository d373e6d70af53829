"""Identity resolution: connected groups of emails and phones.

Identifiers are strictly cleaned emails (one '@' with text on both sides)
and ten-digit phones. Two identifiers are linked when they occur on one lead
or CRM row, or on rows of one prospect. Groups are the connected components
of that graph, found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): each
round is a few aggregations and joins, rounds grow logarithmically with the
graph, and no node's neighbourhood is ever gathered in one place. Each round
is checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.columns import email_strict, phone_strict
from leadlens.sources.sinks import shared_scratch

EMAIL_OK = "^[^@]+@[^@]+$"


def email_node(col) -> F.Column:
    v = email_strict(col)
    return F.when(v.rlike(EMAIL_OK), F.concat(F.lit("email:"), v))


def phone_node(col) -> F.Column:
    v = phone_strict(col)
    return F.when(F.length(v) == 10, F.concat(F.lit("phone:"), v))


def _row_stars(df: DataFrame, email_cols: list[str], group_col: str | None) -> DataFrame:
    """Per row: its valid identifiers, their smallest (the row's centre), and
    the row's prospect (``grp``) when it has one. Linking every identifier to
    the centre connects the row without emitting all pairs, and needs no
    shuffle."""
    nodes = F.array_compact(F.array(*[email_node(c) for c in email_cols], phone_node("phone")))
    grp = F.col(group_col) if group_col else F.lit(None).cast("string")
    rows = df.select(grp.alias("grp"), nodes.alias("nodes")).where(F.size("nodes") > 0)
    return rows.withColumn("centre", F.array_min("nodes"))


def identity_graph(signups: DataFrame, inbound_forms: DataFrame, applications: DataFrame,
                   crm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the identity graph over all rows and dates.

    Rows of one prospect are connected by linking each row's centre to the
    prospect's smallest centre.
    """
    stars = [_row_stars(signups, ["email"], None), _row_stars(inbound_forms, ["email"], None),
             _row_stars(applications, ["email"], None),
             _row_stars(crm, ["email", "alt_email"], "prospect_id")]
    pairs = None
    for part in stars:
        # Self pairs (node, node) carry the nodes that have no edge.
        p = part.select(F.explode("nodes").alias("u"), F.col("centre").alias("v"))
        pairs = p if pairs is None else pairs.unionByName(p)
    centres = stars[3].where(F.col("grp").isNotNull()).select("grp", "centre").distinct()
    prospect_min = centres.groupBy("grp").agg(F.min("centre").alias("v"))
    by_prospect = centres.join(prospect_min, "grp").select(F.col("centre").alias("u"), "v")
    shared_scratch(pairs.sparkSession)
    graph = pairs.unionByName(by_prospect).distinct().checkpoint()
    nodes = graph.select(F.col("u").alias("node")).distinct()
    return nodes, graph.where(F.col("u") != F.col("v"))


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's
    closed neighbourhood."""
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    down = sym.where(F.col("v") < F.col("u"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("u"), "m")
    selves = m.select("u", "m")
    return (linked.unionByName(selves).where(F.col("u") != F.col("m"))
            .select("u", F.col("m").alias("v")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Edge count and an order-independent hash sum: if either differs
    between two edge sets, the sets differ."""
    h = F.xxhash64("u", "v").cast("decimal(20,0)")
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


def _same_edges(a: DataFrame, b: DataFrame, sig_a: tuple, sig_b: tuple) -> bool:
    """Exact equality of two edge sets; the cheap signature rules out most
    differences and the set difference confirms equality."""
    if sig_a != sig_b:
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = smallest node of its component.

    ``edges`` must be distinct and free of self loops. Each round's result is
    checkpointed to the shared folder (cutting the lineage); rounds go on until one
    changes nothing in either of its two steps.
    """
    shared_scratch(edges.sparkSession)
    current = edges.checkpoint()
    current_sig = _signature(current)
    while True:
        after = _small_star(_large_star(current)).checkpoint()
        after_sig = _signature(after)
        unchanged = _same_edges(after, current, after_sig, current_sig)
        current, current_sig = after, after_sig
        if unchanged:
            break
    # At convergence every component is a star around its smallest node.
    labels = _symmetric(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("c"))
    return (nodes.join(labels, nodes["node"] == labels["u"], "left")
            .select("node", F.coalesce(F.col("c"), F.col("node")).alias("component")))


def identity_clusters(signups: DataFrame, inbound_forms: DataFrame, applications: DataFrame,
                      crm: DataFrame) -> DataFrame:
    """One row per identifier: kind, value and its cluster id."""
    nodes, edges = identity_graph(signups, inbound_forms, applications, crm)
    comp = connected_components(nodes, edges)
    parts = F.split(F.col("node"), ":", 2)
    return comp.select(parts[0].alias("kind"), parts[1].alias("value"),
                       F.col("component").alias("cluster_id"))


def touch_person(touches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Touches with ``person`` = cluster of the valid strict email, else of
    the valid strict phone (raw contact columns ``raw_email``/``raw_phone``)."""
    node = F.coalesce(email_node("raw_email"), phone_node("raw_phone"))
    lookup = clusters.select(F.concat_ws(":", "kind", "value").alias("_node"),
                             F.col("cluster_id").alias("person"))
    return touches.withColumn("_node", node).where(F.col("_node").isNotNull()) \
        .join(lookup, "_node", "inner").drop("_node")


def cluster_leads_captured(touches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per ad key: distinct resolved people touched in the window."""
    return (touch_person(touches, clusters).select("ad_key", "person").distinct()
            .groupBy("ad_key").agg(F.count(F.lit(1)).alias("people")))
