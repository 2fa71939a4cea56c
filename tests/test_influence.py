"""Chat influence scores against a dense solution of the same equations."""

import random

import numpy as np

from playerpulse.operators import chat
from playerpulse.operators.influence import influence

from .frames import frame


def solved(n, links):
    """score = 0.15 / n + 0.85 * (what followers hand on + an even share of those who follow nobody)."""
    step = np.zeros((n, n))
    for a in range(n):
        targets = [b for x, b in links if x == a]
        for b in targets or range(n):
            step[b, a] += 1 / len(targets or range(n))
    return np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))


def test_scores_solve_the_equations(spark):
    rng = random.Random(4)
    links = {(a, int(60 * rng.random() ** 3)) for a in range(40) for _ in range(3)} | {(0, 1), (1, 0)}
    links = sorted((a, b) for a, b in links if a != b)
    nodes = spark.range(60).withColumnRenamed("id", "node")
    rows = {r.node: r for r in influence(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = solved(60, links)
    assert all(abs(rows[v].score - wanted[v]) <= 1e-3 * wanted[v] for v in range(60))
    assert all(rows[v].followers == sum(b == v for _, b in links) for v in range(60))


def test_without_links_all_score_alike(spark):
    none = spark.createDataFrame([], "a long, b long")
    nodes = spark.range(4).withColumnRenamed("id", "node")
    assert {(r.followers, r.score) for r in influence(nodes, none).collect()} == {(0, 0.25)}
    assert influence(nodes.limit(0), none).count() == 0


def test_followers_joined_a_chat_of_someone_else(spark):
    create = frame(spark, "chat_create", [("1", "9", "100", "t1"), ("2", "9", "100", "t2")], ["user_id", "team_id", "chat_session_id", "ts"])
    join = frame(spark, "chat_join", [("1", "100", "t3"), ("3", "100", "t3"), ("3", "100", "t4"), ("3", "101", "t4")], ["user_id", "chat_session_id", "ts"])
    edges = chat.edges(create, join, frame(spark, "chat_leave", [], ["user_id"]))
    assert sorted(map(tuple, chat.followers(edges).collect())) == [(1, 2), (3, 1), (3, 2)]
