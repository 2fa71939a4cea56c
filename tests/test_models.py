"""The split, naive Bayes, evaluation and k-means against formulas and brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerpulse.operators import bayes, evaluation, kmeans
from playerpulse.operators.sampling import first_by_hash
from playerpulse.plans import classifier, segments
from playerpulse.plans.modelling import modelling_frame


def _split_ids(df):
    return sorted((r["user_id"], r["v"]) for r in df.where("selected").select("user_id", "v").collect())


def test_split_size_and_stability(spark):
    rows = [(i, float(i % 7)) for i in range(11)]
    df = spark.createDataFrame(rows, "user_id long, v double")
    a = first_by_hash(df, None, 123, ["user_id"], fraction=0.3)
    assert a.where("selected").count() == 4 and a.count() == 11
    b = first_by_hash(df.repartition(3).orderBy(F.rand(7)), None, 123, ["user_id"], fraction=0.3)
    assert _split_ids(a) == _split_ids(b)
    c = first_by_hash(df, None, 124, ["user_id"], fraction=0.3)
    assert c.where("selected").count() == 4


def test_split_handles_repeated_rows(spark):
    rows = [(1, 1.0)] * 5 + [(2, 2.0)] * 3 + [(i, 0.0) for i in range(3, 20)]
    df = spark.createDataFrame(rows, "user_id long, v double")
    n = len(rows)
    a = first_by_hash(df, None, 123, ["user_id"], fraction=0.3)
    assert a.where("selected").count() == math.ceil(0.3 * n)
    b = first_by_hash(df.repartition(4), None, 123, ["user_id"], fraction=0.3)
    assert _split_ids(a) == _split_ids(b)


def test_split_of_modelling_set_is_disjoint_and_complete(spark, sf001):
    m = modelling_frame(spark, sf001)
    s = classifier.split(m).persist()
    n = m.count()
    assert s.count() == n
    assert s.where("is_test").count() == math.ceil(0.3 * n)
    other = classifier.split(m, seed=7)
    mine = {r["user_id"] for r in s.where("is_test").collect()}
    theirs = {r["user_id"] for r in other.where("is_test").collect()}
    assert mine != theirs


def test_naive_bayes_worked_example(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 2.0), (1, 10.0), (1, 14.0)], "label int, x double")
    model = bayes.fit(df, ["x"], "label")
    assert model.priors == {0: 0.5, 1: 0.5}
    assert model.means[(0, "x")] == 1.0 and model.means[(1, "x")] == 12.0
    eps = 1e-9 * np.var([0, 2, 10, 14])
    assert model.variances[(0, "x")] == pytest.approx(1.0 + eps, abs=1e-15)
    assert model.variances[(1, "x")] == pytest.approx(4.0 + eps, abs=1e-15)
    probe = spark.createDataFrame([(4.0,), (5.0,)], "x double")
    assert [r[0] for r in probe.select(model.predict()).collect()] == [0, 1]


def test_naive_bayes_matches_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.gauss(0, 1), rng.gauss(5, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, a double, b double")
    model = bayes.fit(df, ["a", "b"], "label")
    data = np.array([[r[1], r[2]] for r in rows])
    y = np.array([r[0] for r in rows])
    eps = 1e-9 * data.var(axis=0).max()
    scores = []
    for c in (0, 1):
        xc = data[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        lp = math.log(len(xc) / len(data)) - 0.5 * np.log(2 * np.pi * var).sum() - ((data - mu) ** 2 / (2 * var)).sum(axis=1)
        scores.append(lp)
    expected = np.where(scores[1] > scores[0], 1, 0)
    got = [r[0] for r in df.select(model.predict()).collect()]
    assert got == expected.tolist()


def test_classifier_law_refit_on_training_rows(spark, sf001):
    m = modelling_frame(spark, sf001)
    result = classifier.classify(m)
    preds = result.predictions.collect()
    assert len(preds) == math.ceil(0.3 * m.count())
    test_ids = [r["user_id"] for r in preds]
    train = m.join(spark.createDataFrame([(i,) for i in set(test_ids)], "user_id long"), "user_id", "left_anti")
    refit = bayes.fit(train, list(classifier.FEATURES), "ranking_class")
    assert refit.priors == pytest.approx(result.model.priors)


def test_evaluation_worked_example(spark):
    scored = spark.createDataFrame([(0, 1), (1, 1), (0, 1), (1, 0)], "actual int, predicted int")
    assert tuple(evaluation.binary_counts(scored).first()) == (0, 2, 1, 1)
    assert evaluation.accuracy(scored).first()["accuracy"] == 0.25
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in evaluation.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 0, (0, 1): 2, (1, 0): 1, (1, 1): 1}
    rep = {r["label"]: r for r in evaluation.classification_report(scored).collect()}
    assert rep["1"]["precision"] == pytest.approx(1 / 3) and rep["1"]["recall"] == 0.5
    assert rep["1"]["f1"] == pytest.approx(0.4)
    assert (rep["0"]["precision"], rep["0"]["recall"], rep["0"]["f1"]) == (0.0, 0.0, 0.0)
    assert rep["accuracy"]["support"] == 4
    assert rep["macro avg"]["recall"] == pytest.approx(0.25)


def test_kmeans_assign_and_cost_worked_example(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (6.0, 8.0), (100.0, 100.0)], "x double, y double")
    centres = [(3.0, 4.0), (100.0, 100.0)]
    assert [r["cluster"] for r in kmeans.assign(pts, "x", "y", centres).orderBy("x").collect()] == [0, 0, 1]
    c = kmeans.cost(pts, "x", "y", centres).first()
    assert (c["points"], c["sum_distance"], c["sum_squared_distance"]) == (3, 10.0, 50.0)


def _numpy_lloyd(points, weights, centres, rounds):
    centres = [tuple(c) for c in centres]
    for _ in range(rounds):
        d = ((points[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        new = list(centres)
        for j in range(len(centres)):
            mask = near == j
            if mask.any():
                w = weights[mask]
                new[j] = (float((points[mask, 0] * w).sum() / w.sum()), float((points[mask, 1] * w).sum() / w.sum()))
        if new == centres:
            break
        centres = new
    return centres


def test_lloyd_matches_numpy(spark):
    rng = random.Random(5)
    rows = [(float(rng.randint(0, 30)), float(rng.randint(0, 60))) for _ in range(400)]
    df = spark.createDataFrame(rows, "x double, y double")
    pts = kmeans.weighted_points(df, "x", "y").orderBy("x", "y")
    local = pts.collect()
    arr = np.array([[r["x"], r["y"]] for r in local])
    w = np.array([r["w"] for r in local])
    starts = {"a": [(0.0, 0.0), (10.0, 10.0), (30.0, 60.0)], "b": [(5.0, 5.0), (20.0, 40.0)]}
    got = kmeans.lloyd(pts, starts, 10)
    for name, start in starts.items():
        expected = _numpy_lloyd(arr, w, start, 10)
        flat = [v for c in got[name] for v in c]
        assert flat == pytest.approx([v for c in expected for v in c])


def test_elbow_laws(spark, sf001):
    m = modelling_frame(spark, sf001)
    rows = segments.build_elbow(m)
    n = m.count()
    assert [r[0] for r in rows] == list(range(2, 10))
    for _, sd, ssd in rows:
        assert sd >= 0 and ssd >= 0 and sd * sd <= n * ssd + 1e-6


def test_segments_laws(spark, sf001):
    seg = segments.player_segments(spark, sf001).collect()
    centres = sorted({(r["center_buy"], r["center_ad"]) for r in seg})
    assert len(centres) <= 3
    m = {r["user_id"]: r for r in modelling_frame(spark, sf001).collect()}
    for r in seg:
        p = m[r["user_id"]]
        dists = [math.dist((p["buy_clicks_count"], p["ad_clicks_count"]), c) for c in centres]
        assert r["distance"] == pytest.approx(min(dists))
    totals = segments.kmeans_centers(spark, sf001).collect()
    assert sum(r["points"] for r in totals) == len(seg)
