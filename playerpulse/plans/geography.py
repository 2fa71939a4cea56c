"""Where players are: profile countries matched to a gazetteer of country points.

The gazetteer has one row per country code. Spark broadcasts it under its size-checked
broadcast threshold, and the match is by exact text; no per-player network lookup is made.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.operators.stats import with_share
from playerpulse.plans.profile import build_player_places
from playerpulse.sources.tables import load_gazetteer, load_game_tables

CELL_DEGREES = 10.0
ZOOM_LEVELS = tuple(range(19))


def locate(profile: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Profile rows whose country text equals a gazetteer country, with its point."""
    points = gazetteer.select("country", "latitude", "longitude")
    return profile.where(F.col("country").isNotNull()).join(points, "country", "inner")


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate(build_player_places(load_game_tables(spark, data_dir)), load_gazetteer(spark, data_dir))


def user_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map coordinates of each located profile row, from its country's gazetteer point."""
    return _located(spark, data_dir).select("user_id", "country", "latitude", "longitude")


def user_geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located players per country with the country's point and share of located players."""
    grouped = _located(spark, data_dir).groupBy("country", "latitude", "longitude").agg(
        F.count("*").alias("users")
    )
    return with_share(grouped, "users")


def geo_grid_distribution(spark: SparkSession, data_dir: str, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Located players per map grid cell of ``cell_degrees`` degrees."""
    d = F.lit(float(cell_degrees))
    grouped = _located(spark, data_dir).groupBy(
        F.floor(F.col("latitude") / d).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / d).cast("long").alias("cell_lon"),
    ).agg(F.count("*").alias("users"))
    return with_share(grouped, "users")


def build_map_clusters(places: DataFrame, levels=ZOOM_LEVELS) -> DataFrame:
    """Map markers for ``places (latitude, longitude)`` at every zoom level of the Web Mercator map.

    Equal places are counted first, so the levels unfold few rows however many players there are."""
    counted = places.groupBy("latitude", "longitude").agg(F.count("*").alias("users"))
    zoomed = counted.withColumn("zoom", F.explode(F.array(*(F.lit(z) for z in levels))))

    def tile(share: Column) -> Column:
        """``share`` is the way from the west or north edge of the map to the other."""
        return F.greatest(F.lit(0), F.least(F.pow(F.lit(2.0), "zoom") - 1, F.floor(F.pow(F.lit(2.0), "zoom") * share))).cast("long")

    across = (F.col("longitude") + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2
    tiles = zoomed.groupBy("zoom", tile(across).alias("tile_x"), tile(down).alias("tile_y")).agg(
        F.sum("users").alias("users"), *((F.sum(F.col(c) * F.col("users")) / F.sum("users")).alias(c) for c in ("latitude", "longitude")))
    total = F.sum("users").over(Window.partitionBy("zoom"))
    return tiles.select("zoom", "tile_x", "tile_y", "users", (F.col("users") * 100.0 / total).alias("share_pct"), "latitude", "longitude")


def map_zoom_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located players grouped into map markers for every zoom level."""
    return build_map_clusters(_located(spark, data_dir))
