"""Laws of the jobs whose result no plain SQL states: approximate quartiles, the balanced set,
the derived threshold, classifier variants and segment summaries."""

import math

import numpy as np
import pytest

from playerpulse.plans import classifier, modelling, segments, statistics
from playerpulse.plans.profile import profile_of


def _within_rank_bound(values, p, got):
    ordered = sorted(values)
    n = len(ordered)
    target = p * (n - 1) + 1
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_approx_describe_within_rank_bound(spark, sf01):
    prof = profile_of(spark, sf01).collect()
    rows = {r["column_name"]: r for r in statistics.approx_describe_profile(spark, sf01).collect()}
    exact = {r["column_name"]: r for r in statistics.describe_profile(spark, sf01).collect()}
    for name, r in rows.items():
        values = [float(x[name]) for x in prof if x[name] is not None]
        for p, col in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert _within_rank_bound(values, p, r[col]), (name, col)
        assert r["count"] == exact[name]["count"] and r["max"] == exact[name]["max"]


def test_approx_fences_within_rank_bound(spark, sf01):
    m = modelling.clean(profile_of(spark, sf01))
    values = [r["hit_rate"] for r in m.active.collect()]
    got = modelling.approx_hit_rate_fences(spark, sf01).first()
    assert got["rows"] == len(values)
    assert _within_rank_bound(values, 0.25, got["q1"]) and _within_rank_bound(values, 0.75, got["q3"])
    assert got["lower_fence"] == pytest.approx(got["q1"] - 1.5 * (got["q3"] - got["q1"]))


def test_approx_box_stats_shape(spark, sf01):
    approx = {(r["platform_type"], r["metric"]): r for r in statistics.approx_platform_box_stats(spark, sf01).collect()}
    exact = {(r["platform_type"], r["metric"]): r for r in statistics.platform_box_stats(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, r in approx.items():
        assert r["n"] == exact[k]["n"]
        if r["n"]:
            assert r["lower_whisker"] <= r["q1"] <= r["median"] <= r["q3"] <= r["upper_whisker"]


def test_balanced_set_keeps_every_row_and_balances(spark, sf001):
    m = modelling.modelling_frame(spark, sf001)
    b = modelling.build_balanced(m)
    counts = {r["ranking_class"]: r["count"] for r in b.groupBy("ranking_class").count().collect()}
    assert len(set(counts.values())) == 1
    originals = b.where("replica = 0").drop("replica")
    assert sorted(map(tuple, originals.collect())) == sorted(map(tuple, m.collect()))
    again = modelling.build_balanced(m.repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, b.collect()))


def test_derived_threshold_is_mean_rate(spark, sf001):
    prof = profile_of(spark, sf001).collect()
    rates = [r["hit_rate"] for r in prof if r["hit_rate"] is not None]
    got = modelling.hit_rate_threshold(spark, sf001).first()
    assert got["rated_players"] == len(rates)
    assert got["derived_threshold"] == pytest.approx(float(np.mean(rates)))
    assert got["above_derived"] == sum(r > got["derived_threshold"] for r in rates)


def test_no_leak_classifier_uses_same_split(spark, sf001):
    full = classifier.hit_rate_classifier(spark, sf001)
    honest = classifier.hit_rate_classifier_no_leak(spark, sf001)
    assert sorted(r["user_id"] for r in full.collect()) == sorted(r["user_id"] for r in honest.collect())
    n = modelling.modelling_frame(spark, sf001).count()
    assert honest.count() == math.ceil(0.3 * n)


def test_evaluation_jobs_agree(spark, sf001):
    acc = classifier.classifier_accuracy(spark, sf001).first()
    counts = classifier.binary_confusion_counts(spark, sf001).first()
    cm = classifier.confusion_matrix(spark, sf001).collect()
    assert sum(r["rows"] for r in cm) == acc["test_rows"] == sum(counts)
    assert acc["correct"] == counts["tn"] + counts["tp"]


def test_segment_summary_counts_every_row(spark, sf001):
    summary = segments.segment_summary(spark, sf001).collect()
    assert [r["cluster"] for r in summary] == [0, 1, 2]
    assert sum(r["points"] for r in summary) == modelling.modelling_frame(spark, sf001).count()


def test_fitted_parameters_are_stored(spark, sf001):
    from playerpulse.sources.store import default_store

    preds = classifier.hit_rate_classifier(spark, sf001).count()
    seg = segments.player_segments(spark, sf001).collect()
    store = default_store(spark, sf001)
    params = store.read("hit_rate_classifier_model")
    assert preds > 0 and params.count() == len(classifier.FEATURES) * params.select("label").distinct().count()
    centres = sorted((r["center_buy"], r["center_ad"]) for r in store.read("player_segment_centres").collect())
    used = {(r["center_buy"], r["center_ad"]) for r in seg}
    assert len(centres) == 3 and used <= set(centres)
