"""Influence scores of the nodes of a directed graph (PageRank).

With damping d, a node's score is proportional to ``w = 1 + d * sum(w(u) / links(u))`` over the nodes u
that link to it. Nodes without outgoing links need no treatment of their own: what they would
spread evenly over all nodes only scales every w alike. The w are found by repeated substitution
from 1, which approaches them from below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.session import cut

DAMPING = 0.85
#: Bound on the error of every w, which is at least 1.
TOLERANCE = 2e-4
#: Substitutions in one job, between two stored results.
HOPS = 4


def link_weights(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(node, w)`` of every node that another links to; all others have w = 1. ``links`` holds distinct ``(a, b)``
    for a link from a to b.

    Beside w its value one substitution earlier is carried along. Their summed difference shrinks by the
    damping factor at least each time, which bounds the error that remains.
    """
    shares = F.lit(damping) / F.col("n")
    links = cut(links.join(links.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", shares.alias("share")))
    state = links.sparkSession.createDataFrame([], "a long, w double, before double")
    first = True
    while True:
        for _ in range(HOPS):
            before = F.lit(0.0) if first else F.coalesce("before", F.lit(1.0))
            state = links.join(state, "a", "left").groupBy(F.col("b").alias("a")).agg(
                (1 + F.sum(F.col("share") * F.coalesce("w", F.lit(1.0)))).alias("w"),
                (F.lit(1.0) + F.sum(F.col("share") * before)).alias("before"))
            first = False
        state = cut(state)
        left = state.agg(F.sum(F.col("w") - F.col("before"))).first()[0] or 0.0
        if left * damping / (1 - damping) <= tolerance:
            return state.select(F.col("a").alias("node"), "w")


def influence(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, followers, score)`` for all of ``nodes (node)``; scores sum to 1."""
    weights = link_weights(links)
    counts = links.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("followers"))
    total = nodes.count() + (weights.agg(F.sum(F.col("w") - 1)).first()[0] or 0.0)
    return nodes.join(weights.join(counts, "node"), "node", "left").select(
        "node", F.coalesce("followers", F.lit(0)).cast("long").alias("followers"), (F.coalesce("w", F.lit(1.0)) / F.lit(float(max(total, 1)))).alias("score"))
