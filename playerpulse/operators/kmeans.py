"""Euclidean k-means on two numeric columns, as DataFrame aggregates.

Points are first collapsed to distinct (x, y) pairs with a weight, with partial aggregation
before the shuffle, so a very common point (every player with no purchases and no ad
clicks) is one weighted row. A centre-update round (Lloyd step) is one grouped aggregate:
each weighted point is tagged with its nearest centre through literal column expressions,
then weighted sums per centre give the new centres. Many models (every k and every
restart of an elbow sweep) advance together in the same job: each point is tagged once per
model, and the group key is (model, centre). Only centres, a few numbers per model, reach
the driver. Ties go to the lower centre number; an empty cluster keeps its centre.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Centres = list[tuple[float, float]]


def weighted_points(df: DataFrame, x: str, y: str) -> DataFrame:
    return (
        df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("x", "y")
        .agg(F.count("*").cast("double").alias("w"))
    )


def _sq(x: Column, y: Column, c: tuple[float, float]) -> Column:
    dx, dy = x - F.lit(float(c[0])), y - F.lit(float(c[1]))
    return dx * dx + dy * dy


def nearest(x: Column, y: Column, centres: Centres) -> Column:
    """Struct (d2, cluster) of the nearest centre: smallest squared distance, lowest number on ties."""
    options = [F.struct(_sq(x, y, c).alias("d2"), F.lit(j).alias("cluster")) for j, c in enumerate(centres)]
    return options[0] if len(options) == 1 else F.least(*options)


def assign(df: DataFrame, x: str, y: str, centres: Centres) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lowest number) and ``distance`` to it."""
    near = nearest(F.col(x).cast("double"), F.col(y).cast("double"), centres)
    return df.withColumn("_near", near).withColumns({
        "cluster": F.col("_near.cluster").cast("int"),
        "distance": F.sqrt(F.col("_near.d2")),
    }).drop("_near")


def cost(df: DataFrame, x: str, y: str, centres: Centres) -> DataFrame:
    """Points, summed distance and summed squared distance to the nearest centre."""
    near = nearest(F.col(x).cast("double"), F.col(y).cast("double"), centres)
    return df.select(near.getField("d2").alias("d2")).agg(
        F.count("*").alias("points"),
        F.coalesce(F.sum(F.sqrt("d2")), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.sum("d2"), F.lit(0.0)).alias("sum_squared_distance"),
    )


def seeded_starts(points: DataFrame, seeds: list[int], k: int) -> dict[int, Centres]:
    """For each seed, the ``k`` distinct points with the smallest seeded hash."""
    tagged = points.select("x", "y", F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"))
    tagged = tagged.withColumn("h", F.xxhash64("seed", "x", "y"))
    w = Window.partitionBy("seed").orderBy("h", "x", "y")
    rows = tagged.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).collect()
    out: dict[int, Centres] = {s: [] for s in seeds}
    for r in sorted(rows, key=lambda r: (r["seed"], r["r"])):
        out[r["seed"]].append((r["x"], r["y"]))
    return out


MODELS_TYPE = "array<struct<model:string,centres:array<struct<cx:double,cy:double,cluster:int>>>>"


def _models_literal(models: dict[str, Centres], names: list[str]) -> Column:
    """Every model's centres as one literal array of (model, [(cx, cy, cluster)...]).

    The centres travel as a single JSON text that the optimizer folds into a constant once,
    which keeps planning fast even with hundreds of centres.
    """
    payload = [
        {"model": m, "centres": [{"cx": float(c[0]), "cy": float(c[1]), "cluster": j} for j, c in enumerate(models[m])]}
        for m in names
    ]
    return F.from_json(F.lit(json.dumps(payload)), MODELS_TYPE)


def _tag_models(models: dict[str, Centres], names: list[str]) -> Column:
    """Per point, an array with one (model, nearest) entry per model. Higher-order functions
    keep the generated code the same size however many models advance together."""
    x, y = F.col("x"), F.col("y")

    def near(m):
        def dist(c):
            dx, dy = x - c["cx"], y - c["cy"]
            return F.struct((dx * dx + dy * dy).alias("d2"), c["cluster"].alias("cluster"))
        return F.struct(m["model"].alias("model"), F.array_min(F.transform(m["centres"], dist)).alias("near"))

    return F.transform(_models_literal(models, names), near)


def lloyd(points: DataFrame, models: dict[str, Centres], max_iter: int = 10) -> dict[str, Centres]:
    """Advance every model by up to ``max_iter`` centre updates; a model stops once its
    centres no longer move. ``points`` must have columns x, y, w
    and is read once per round, so callers persist it."""
    current = {m: list(c) for m, c in models.items()}
    active = set(current)
    for _ in range(max_iter):
        if not active:
            break
        names = sorted(active)
        sums = (
            points.select("x", "y", "w", F.explode(_tag_models(current, names)).alias("t"))
            .groupBy(F.col("t.model").alias("model"), F.col("t.near.cluster").alias("cluster"))
            .agg(F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x")).alias("sx"),
                 F.sum(F.col("w") * F.col("y")).alias("sy"))
            .collect()
        )
        moved = set()
        updated = {m: list(current[m]) for m in names}
        for r in sums:
            new = (r["sx"] / r["sw"], r["sy"] / r["sw"])
            if new != updated[r["model"]][r["cluster"]]:
                moved.add(r["model"])
            updated[r["model"]][r["cluster"]] = new
        current.update(updated)
        active = moved
    return current


def costs(points: DataFrame, models: dict[str, Centres]) -> dict[str, tuple[float, float]]:
    """(summed distance, summed squared distance) of every model over weighted points, in one job."""
    names = sorted(models)
    rows = (
        points.select("w", F.explode(_tag_models(models, names)).alias("t"))
        .groupBy(F.col("t.model").alias("model"))
        .agg(F.sum(F.col("w") * F.sqrt("t.near.d2")).alias("sd"),
             F.sum(F.col("w") * F.col("t.near.d2")).alias("ssd"))
        .collect()
    )
    return {r["model"]: (r["sd"], r["ssd"]) for r in rows}


def silhouettes(points: DataFrame, models: dict[str, Centres]) -> dict[str, tuple[dict[int, int], float]]:
    """Per model the number of points nearest to each centre, and the mean silhouette of all points under squared distances.

    The silhouette of a point compares its mean distance to its own cluster, a, with that to the nearest other one, b:
    ``(b - a) / max(a, b)``. Mean squared distances follow from each cluster's size and sums, so no two points are ever
    compared. A point alone in its cluster counts 0, and so does every point when all share one cluster."""
    names = sorted(models)
    x, y, w = F.col("x"), F.col("y"), F.col("w")
    tagged = points.select("x", "y", "w", F.explode(_tag_models(models, names)).alias("t"))
    sums = tagged.groupBy(F.col("t.model").alias("model"), F.col("t.near.cluster").alias("cluster")).agg(
        F.sum("w").alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"), F.sum(w * (x * x + y * y)).alias("sq"))
    rows = [r.asDict() for r in sums.collect()]
    payload = {name: [{k: v for k, v in r.items() if k != "model"} for r in rows if r["model"] == name] for name in names}
    clusters = F.from_json(F.lit(json.dumps(payload)), "map<string,array<struct<cluster:int,n:double,sx:double,sy:double,sq:double>>>")

    def distance_sum(c: Column) -> Column:
        return c["n"] * (x * x + y * y) - 2 * (x * c["sx"] + y * c["sy"]) + c["sq"]

    own = F.col("t.near.cluster")
    every = F.try_element_at(clusters, F.col("t.model"))
    mine = F.get(F.filter(every, lambda c: c["cluster"] == own), F.lit(0))
    apart = F.array_min(F.transform(F.filter(every, lambda c: c["cluster"] != own), lambda c: distance_sum(c) / c["n"]))
    measured = tagged.select("w", "t.model", mine["n"].alias("n"), F.try_divide(distance_sum(mine), mine["n"] - 1).alias("a"), apart.alias("b"))
    value = F.when(F.col("n") > 1, F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))).otherwise(0.0)
    means = {r["model"]: r["mean"] for r in measured.groupBy("model").agg((F.sum(w * value) / F.sum("w")).alias("mean")).collect()}
    return {name: ({r["cluster"]: int(r["n"]) for r in rows if r["model"] == name}, means[name]) for name in names}


def order_centres(centres: Centres) -> Centres:
    """Number centres by ascending first coordinate, then second."""
    return sorted(centres)
