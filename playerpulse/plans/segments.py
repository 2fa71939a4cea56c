"""Player segments: k-means on purchase and ad click counts of the modelling set."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import kmeans
from playerpulse.plans.modelling import modelling_frame
from playerpulse.sources.store import default_store

X, Y = "buy_clicks_count", "ad_clicks_count"
SEGMENTS = 3
MAX_ROUNDS = 10
SEGMENT_SEED = 42
ELBOW_KS = tuple(range(2, 10))
ELBOW_RESTARTS = 10
# Segment centres (purchases, ad clicks) used when none are given.
DEFAULT_CENTRES = [(0.0, 0.0), (3.0, 8.0), (10.0, 30.0)]


def fit_segments(modelling: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED,
                 restarts: int = 1, max_rounds: int = MAX_ROUNDS) -> kmeans.Centres:
    """Centres of the cheapest of ``restarts`` k-means runs, numbered by ascending coordinates;
    none when there are no points."""
    points = kmeans.weighted_points(modelling, X, Y).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = [seed + r for r in range(restarts)]
    starts = kmeans.seeded_starts(points, seeds, k)
    if not starts[seed]:
        points.unpersist()
        return []
    models = kmeans.lloyd(points, {f"r{s}": starts[s] for s in seeds}, max_rounds)
    scores = kmeans.costs(points, models)
    best = min(models, key=lambda m: (scores[m][1], m))
    points.unpersist()
    return kmeans.order_centres(models[best])


def centres_frame(spark: SparkSession, centres: kmeans.Centres) -> DataFrame:
    return spark.createDataFrame(
        [(j, float(c[0]), float(c[1])) for j, c in enumerate(centres)],
        "cluster int, center_buy double, center_ad double",
    )


def _segmented(spark: SparkSession, data_dir: str):
    modelling = modelling_frame(spark, data_dir)
    centres = fit_segments(modelling)
    default_store(spark, data_dir).write("player_segment_centres", centres_frame(spark, centres))
    return modelling, centres


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row's segment, its centre and the distance to it; the three centres are
    stored as table ``player_segment_centres``."""
    modelling, centres = _segmented(spark, data_dir)
    if not centres:
        return spark.createDataFrame([], "user_id long, cluster int, center_buy double, center_ad double, distance double")
    assigned = kmeans.assign(modelling, X, Y, centres)
    cx = F.array(*[F.lit(float(c[0])) for c in centres])
    cy = F.array(*[F.lit(float(c[1])) for c in centres])
    return assigned.select(
        "user_id", "cluster",
        F.element_at(cx, F.col("cluster") + 1).alias("center_buy"),
        F.element_at(cy, F.col("cluster") + 1).alias("center_ad"),
        "distance",
    )


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final segment centres with their number of players and summed distance."""
    modelling, centres = _segmented(spark, data_dir)
    if not centres:
        return spark.createDataFrame([], "cluster int, center_buy double, center_ad double, points long, sum_distance double")
    sizes = kmeans.assign(modelling, X, Y, centres).groupBy("cluster").agg(
        F.count("*").alias("points"), F.sum("distance").alias("sum_distance")
    )
    return centres_frame(spark, centres).join(F.broadcast(sizes), "cluster", "left").select(
        "cluster", "center_buy", "center_ad",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("sum_distance", F.lit(0.0)).alias("sum_distance"),
    )


def best_models(points: DataFrame, ks=ELBOW_KS, restarts: int = ELBOW_RESTARTS, seed: int = SEGMENT_SEED,
                max_rounds: int = MAX_ROUNDS) -> dict[int, tuple[kmeans.Centres, float, float]]:
    """For every k the centres of the best of ``restarts`` runs, with their summed distance and summed squared distance;
    empty without points. All k x restarts models advance together, one Spark job per update round."""
    seeds = [seed + r for r in range(restarts)]
    starts = kmeans.seeded_starts(points, seeds, max(ks))
    if not starts[seed]:
        return {}
    models = {f"k{k:02d}r{r:02d}": starts[s][:k] for k in ks for r, s in enumerate(seeds)}
    final = kmeans.lloyd(points, models, max_rounds)
    scores = kmeans.costs(points, final)
    best = {k: min((m for m in final if m.startswith(f"k{k:02d}")), key=lambda m: (scores[m][1], m)) for k in ks}
    return {k: (final[m], float(scores[m][0]), float(scores[m][1])) for k, m in best.items()}


def build_elbow(modelling: DataFrame, **options) -> list[tuple[int, float, float]]:
    """Cost of the best clustering for every k."""
    points = kmeans.weighted_points(modelling, X, Y).persist(StorageLevel.MEMORY_AND_DISK)
    found = best_models(points, **options)
    points.unpersist()
    return [(k, *found[k][1:]) if found else (k, 0.0, 0.0) for k in options.get("ks", ELBOW_KS)]


def build_segment_counts(modelling: DataFrame, **options) -> list[tuple]:
    """One row per k and centre; the k whose segments are best separated is chosen, the smallest among equals."""
    points = kmeans.weighted_points(modelling, X, Y).persist(StorageLevel.MEMORY_AND_DISK)
    models = {f"{k:02d}": kmeans.order_centres(centres) for k, (centres, *_) in best_models(points, **options).items() if len(centres) == k}
    found = kmeans.silhouettes(points, models) if models else {}
    points.unpersist()
    chosen = min(found, key=lambda m: (-found[m][1], m), default=None)
    return [(int(m), j, float(x), float(y), found[m][0].get(j, 0), found[m][1], m == chosen) for m in sorted(models) for j, (x, y) in enumerate(models[m])]


def segment_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well separated the segments are for every k from 2 to 9, with their centres and sizes, and the k to use."""
    return spark.createDataFrame(build_segment_counts(modelling_frame(spark, data_dir)),
                                 "k int, cluster int, center_buy double, center_ad double, points long, silhouette double, chosen boolean")


def elbow_frame(modelling: DataFrame) -> DataFrame:
    return modelling.sparkSession.createDataFrame(build_elbow(modelling), "k int, sum_distance double, sum_squared_distance double")


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost for every k from 2 to 9, to choose the number of segments."""
    return elbow_frame(modelling_frame(spark, data_dir))


def kmeans_assign(spark: SparkSession, data_dir: str, centres: kmeans.Centres = DEFAULT_CENTRES) -> DataFrame:
    """Each modelling row's nearest given centre and the distance to it."""
    return kmeans.assign(modelling_frame(spark, data_dir), X, Y, centres).select("user_id", "cluster", "distance")


def kmeans_cost(spark: SparkSession, data_dir: str, centres: kmeans.Centres = DEFAULT_CENTRES) -> DataFrame:
    """Summed distance and summed squared distance of the modelling points to given centres."""
    return kmeans.cost(modelling_frame(spark, data_dir), X, Y, centres)


def segment_summary(spark: SparkSession, data_dir: str, centres: kmeans.Centres = DEFAULT_CENTRES) -> DataFrame:
    """Size and mean engagement of the modelling rows nearest each given centre."""
    assigned = kmeans.assign(modelling_frame(spark, data_dir), X, Y, centres)
    means = assigned.groupBy("cluster").agg(
        F.count("*").alias("points"),
        F.avg("buy_clicks_count").alias("mean_buy"),
        F.avg("ad_clicks_count").alias("mean_ad"),
        F.avg("game_clicks_count").alias("mean_game"),
        F.avg("hit_rate").alias("mean_hit_rate"),
        F.avg("price_sum").alias("mean_price_sum"),
        F.avg("total_clicks").alias("mean_total_clicks"),
        F.avg((F.col("ranking_class") == 1).cast("double")).alias("share_class1"),
    )
    grid = spark.createDataFrame([(j,) for j in range(len(centres))], "cluster int")
    return grid.join(F.broadcast(means), "cluster", "left").select(
        "cluster", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        "mean_buy", "mean_ad", "mean_game", "mean_hit_rate", "mean_price_sum", "mean_total_clicks",
        "share_class1",
    )
