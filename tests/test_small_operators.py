"""Column expressions and small cleaning operators."""

import math
import random

import pytest
from pyspark.sql import functions as F

from playerpulse.functions import expressions as X
from playerpulse.operators import cleaning
from playerpulse.plans import geography, segments


def test_expressions(spark):
    df = spark.createDataFrame([("1990-12-31", 3, 4, None, 1, 0)], "t string, h long, c long, b long, a long, z long")
    r = df.select(
        X.age_in_years(F.to_date("t"), 2024).alias("age"),
        X.hit_rate("h", "c").alias("rate"),
        X.hit_rate("h", "z").alias("no_clicks"),
        X.ranking_class(F.lit(None).cast("double")).alias("cls"),
        X.total_clicks("b", "a", "c").alias("total"),
        X.total_clicks("b", "a", "c", missing_as_zero=True).alias("total0"),
        X.format_label("actual:%d", "a").alias("label"),
    ).first()
    assert (r["age"], r["rate"], r["no_clicks"], r["cls"], r["total"], r["total0"]) == (34, 0.75, None, 0, None, 5)
    assert r["label"] == "actual:1"


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(1, 0.1, 5), (2, 0.9, 6), (3, 0.5, 7)], "id long, rate double, x_drop long")
    assert cleaning.drop_columns_matching(df, "drop").columns == ["id", "rate"]


def test_segments_on_separated_points(spark):
    rows = [(float(x), float(y)) for x, y in [(0, 0), (1, 0), (0, 1)] * 5 + [(50, 50), (51, 50)] * 5 + [(100, 0)] * 4]
    df = spark.createDataFrame(rows, "buy_clicks_count double, ad_clicks_count double")
    centres = segments.fit_segments(df, restarts=5)
    assert [v for c in centres for v in c] == pytest.approx([1 / 3, 1 / 3, 50.5, 50.0, 100.0, 0.0])


def test_segment_count_by_silhouettes_of_all_pairs(spark):
    rng = random.Random(5)
    points = [(float(rng.randint(0, 4) + x), float(rng.randint(0, 4) + y)) for x, y in ((0, 0), (30, 5), (9, 40)) for _ in range(25)] + [(99.0, 99.0)]
    df = spark.createDataFrame(points, "buy_clicks_count double, ad_clicks_count double")
    found = segments.build_segment_counts(df, ks=(2, 3, 4, 5), restarts=3)
    scores = {}
    for k in (2, 3, 4, 5):
        centres = [(x, y) for kk, _, x, y, *_ in found if kk == k]
        nearest = [min(range(k), key=lambda j: (math.dist(p, centres[j]) ** 2, j)) for p in points]
        total = 0.0
        for i, p in enumerate(points):
            apart = [[math.dist(p, q) ** 2 for h, q in enumerate(points) if nearest[h] == j and h != i] for j in range(k)]
            own, other = apart[nearest[i]], min(sum(d) / len(d) for j, d in enumerate(apart) if d and j != nearest[i])
            if own and max(sum(own), other):
                total += (other - sum(own) / len(own)) / max(other, sum(own) / len(own))
        scores[k] = total / len(points)
        assert [n for kk, _, _, _, n, *_ in found if kk == k] == [nearest.count(j) for j in range(k)]
        assert [s for kk, *_, s, _ in found if kk == k] == pytest.approx([scores[k]] * k)
    assert {k for k, *_, chosen in found if chosen} == {max(scores, key=scores.get)}


def test_segment_count_skips_more_centres_than_points(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (1.0, 1.0)], "buy_clicks_count double, ad_clicks_count double")
    assert [(k, j, n, chosen) for k, j, _, _, n, _, chosen in segments.build_segment_counts(df)] == [(2, 0, 2, True), (2, 1, 1, True)]
    assert segments.build_segment_counts(df.limit(0)) == []


def test_map_clusters_split_up_as_the_map_grows(spark):
    places = spark.createDataFrame([(48.9, 2.4)] * 3 + [(52.5, 13.4), (-33.9, 151.2), (90.0, 180.0), (-90.0, -180.0)], "latitude double, longitude double")
    rows = geography.build_map_clusters(places).collect()
    users = {(r.zoom, r.tile_x, r.tile_y): r.users for r in rows}
    assert {z: sum(n for (level, _, _), n in users.items() if level == z) for z in range(19)} == dict.fromkeys(range(19), 7)
    for z, x, y in users:
        if z < 18:
            assert users[z, x, y] == sum(users.get((z + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
    assert users[4, 8, 5] == 4 and users[6, 32, 22] == 3 and (2, 3, 0) in users and (2, 0, 3) in users
    assert next(r for r in rows if (r.zoom, r.tile_x, r.tile_y) == (4, 8, 5)).latitude == pytest.approx((3 * 48.9 + 52.5) / 4)
