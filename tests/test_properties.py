"""Property checks with generated inputs: quantiles, ranking and the seeded split."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playerpulse.operators.quantiles import exact_quantiles
from playerpulse.operators.ranking import global_row_number
from playerpulse.operators.sampling import first_by_hash

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3)), min_size=1, max_size=60)


@SETTINGS
@given(values)
def test_exact_quantiles_match_numpy(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "v double").repartition(3)
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9]).collect()}
    present = [v for v in data if v is not None]
    if not present:
        assert got == {}
        return
    for p in (0.1, 0.5, 0.9):
        assert math.isclose(got[p], float(np.quantile(present, p)), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=80), st.integers(1, 6))
def test_global_row_number_is_a_sort(spark, data, parts):
    df = spark.createDataFrame(list(enumerate(data)), "k long, v long")
    got = global_row_number(df, [F.col("v").desc(), F.col("k")], partitions=parts).collect()
    expected = [k for k, _ in sorted(enumerate(data), key=lambda kv: (-kv[1], kv[0]))]
    assert [r["k"] for r in sorted(got, key=lambda r: r["row_number"])] == expected


@SETTINGS
@given(st.lists(st.integers(0, 15), min_size=1, max_size=60), st.floats(0.05, 0.95))
def test_split_is_exact_and_order_free(spark, keys, fraction):
    df = spark.createDataFrame([(k, float(i % 3)) for i, k in enumerate(keys)], "user_id long, x double")
    a = first_by_hash(df, None, 123, ["user_id"], fraction=fraction)
    b = first_by_hash(df.orderBy(F.rand(1)).repartition(4), None, 123, ["user_id"], fraction=fraction)
    assert a.where("selected").count() == math.ceil(fraction * len(keys))
    pick = lambda d: sorted((r["user_id"], r["x"]) for r in d.where("selected").collect())
    assert pick(a) == pick(b)
