"""Quantiles, fences, correlations, box statistics and audits on worked examples."""

import random

import numpy as np
import pytest

from playerpulse.operators import quantiles as Q
from playerpulse.operators import stats


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    q = df.agg(Q.quantiles("v", [0.25, 0.75]).alias("q")).first()["q"]
    assert q == [1.75, 5.5]
    assert Q.fences(*q) == (-3.875, 11.125)


def test_approximate_quantiles_within_rank_bound(spark):
    rng = random.Random(11)
    values = [rng.random() for _ in range(5000)] + [0.0] * 1500
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    probs = [0.25, 0.5, 0.75]
    got = df.agg(Q.quantiles("v", probs, approx=True).alias("q")).first()["q"]
    ordered = sorted(values)
    n = len(ordered)
    for p, value in zip(probs, got):
        target = p * (n - 1) + 1
        ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 3.0), (2.0, None, 3.0), (3.0, 5.0, 3.0), (None, 1.0, 3.0), (7.0, 4.0, 3.0)],
        "a double, b double, c double",
    )
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in stats.correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.5) and got[("b", "a")] == pytest.approx(0.5)
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    assert len(got) == 9


def test_correlation_matches_pandas_style_pairs(spark):
    rng = random.Random(2)
    rows = [tuple(rng.gauss(0, 1) if rng.random() > 0.2 else None for _ in range(3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["corr"] for r in stats.correlations(df, ["a", "b", "c"]).collect()}
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            pairs = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None])
            assert got[(x, y)] == pytest.approx(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1])


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([("p", float(v)) for v in (1, 2, 3, 4, 100)] + [("q", None)], "g string, m double")
    rows = {r["g"]: r for r in stats.box_stats(df, "g", ["m"]).collect()}
    p = rows["p"]
    assert (p["n"], p["q1"], p["median"], p["q3"], p["lower_whisker"], p["upper_whisker"]) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)
    q = rows["q"]
    assert q["n"] == 0 and q["q1"] is None and q["lower_whisker"] is None


def test_describe_covers_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r["column_name"]: r for r in stats.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["stddev"] == pytest.approx(2 ** 0.5) and rows["a"]["q25"] == 1.5
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None


def test_null_and_raw_audits(spark):
    df = spark.createDataFrame([("x", 1), (" ", None), ("", 2), (None, 3)], "t string, n int")
    nulls = {r["column_name"]: (r["nulls"], r["has_nulls"]) for r in stats.null_audit(df).collect()}
    assert nulls == {"t": (1, True), "n": (1, True)}
    raw = {r["column_name"]: (r["rows"], r["nulls"], r["blanks"]) for r in stats.raw_audit(df, "t").collect()}
    assert raw == {"t": (4, 1, 2), "n": (4, 1, 0)}


def test_shares_sum_to_100(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1)], "k string, c long")
    rows = stats.with_share(df, "c").collect()
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)


def test_global_row_number_matches_sorting(spark):
    import random as _r
    from pyspark.sql import functions as F
    from playerpulse.operators.ranking import global_row_number
    rng = _r.Random(4)
    rows = [(i, rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], partitions=5).collect()
    expected = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r["k"]: r["row_number"] for r in got} == expected


def test_exact_quantiles_agree_with_numpy(spark):
    import random as _r
    from playerpulse.operators.quantiles import exact_quantiles
    rng = _r.Random(8)
    rows = [(rng.choice("ab"), rng.random() if rng.random() > 0.1 else None) for _ in range(2000)]
    rows += [("a", 0.0)] * 700 + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    assert ("c", 0.25) not in got
    for g in "ab":
        vals = [v for gg, v in rows if gg == g and v is not None]
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    whole = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", probs).collect()}
    allv = [v for _, v in rows if v is not None]
    assert [whole[p] for p in probs] == pytest.approx(list(np.quantile(allv, probs)), abs=1e-12)


def test_exact_quantiles_of_millions_of_distinct_values(spark):
    from playerpulse.operators.quantiles import exact_quantiles
    n, probs = 3_000_000, [0.0, 0.25, 0.5, 0.75, 1.0]
    df = spark.range(n).selectExpr("id % 3 AS g", "pow((id * 7919) % 3000017, 1.5D) AS v")
    ids = np.arange(n)
    v = ((ids * 7919) % 3000017).astype(float) ** 1.5
    whole = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", probs).collect()}
    assert [whole[p] for p in probs] == pytest.approx(list(np.quantile(v, probs)), rel=1e-12)
    grouped = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        assert [grouped[(g, p)] for p in probs] == pytest.approx(list(np.quantile(v[ids % 3 == g], probs)), rel=1e-12)


def test_row_numbers_do_not_depend_on_exchange_reuse(spark):
    from pyspark.sql import functions as F
    from playerpulse.operators.ranking import global_row_number
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(100_000).selectExpr("id", "(id * 7919) % 100003 AS v")
        got = global_row_number(df, [F.col("v").desc()]).toPandas().sort_values("v", ascending=False)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got["row_number"].tolist() == list(range(100_000))
