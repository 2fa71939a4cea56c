"""The modelling set: profiles cleaned into the hit-rate classifier's rows.

Steps, in the order that decides the result: fill gaps (age and total clicks stay missing),
encode platform and country over every profile row, drop inactive players, drop hit-rate
outliers beyond the interquartile fences of the remaining rows, then drop rows still
missing age or total clicks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.expressions import HIT_RATE_THRESHOLD
from playerpulse.operators import quantiles as Q
from playerpulse.operators.encoding import apply_codes, category_codes
from playerpulse.plans.profile import profile_of
from playerpulse.session import cut
from playerpulse.sources.store import default_store

FILL_DEFAULTS = {
    "platform_type": "No Platform",
    "country": "No Country",
    "team_id": 0,
    "strength": 0.0,
    "price_sum": 0.0,
    "buy_clicks_count": 0,
    "hit_count": 0,
    "game_clicks_count": 0,
    "ad_clicks_count": 0,
    "hit_rate": 0.0,
}
CATEGORY_COLUMNS = {"platform_type": "enc_platform_type", "country": "enc_country"}
FEATURES = (
    "age", "team_id", "strength", "price_sum", "buy_clicks_count", "hit_count",
    "game_clicks_count", "ad_clicks_count", "hit_rate", "total_clicks",
    "enc_platform_type", "enc_country",
)
MODELLING_COLUMNS = ("user_id",) + FEATURES[:10] + ("enc_platform_type", "enc_country", "ranking_class")
INACTIVE_COLUMNS = ("team_id", "strength", "game_clicks_count", "buy_clicks_count")


def fill_profile(profile: DataFrame) -> DataFrame:
    return profile.fillna(FILL_DEFAULTS)


def inactive(df: DataFrame) -> F.Column:
    """True when team, strength, game clicks and purchases are all 0 or missing."""
    cond = None
    for c in INACTIVE_COLUMNS:
        zero = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) == 0.0
        cond = zero if cond is None else cond & zero
    return cond


@dataclass
class Modelling:
    """Intermediate frames of one cleaning run and the fences it used."""

    filled: DataFrame
    codes: DataFrame
    active: DataFrame
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    modelling: DataFrame


def clean(profile: DataFrame, approx: bool = False) -> Modelling:
    """Run the cleaning steps. The fences come from exact quartiles (``approx`` switches to a
    sketch) and are two numbers read back to the driver, so the outlier filter is a plain
    literal comparison. The columns that modelling uses are stored first, so the profile plan
    runs once and nothing stays cached."""
    filled = cut(fill_profile(profile).select("user_id", *FEATURES[:10], *CATEGORY_COLUMNS, "ranking_class"))
    codes = category_codes(filled, list(CATEGORY_COLUMNS))
    encoded = apply_codes(filled, codes, CATEGORY_COLUMNS)
    active = cut(encoded.where(~inactive(encoded)))
    q1, q3 = Q.quartiles(active, "hit_rate", approx=approx)
    lower, upper = Q.fences(q1, q3)
    kept = active.where(~Q.outside("hit_rate", lower, upper))
    modelling = kept.where(F.col("age").isNotNull() & F.col("total_clicks").isNotNull()).select(
        *MODELLING_COLUMNS
    )
    return Modelling(filled, codes, active, q1, q3, lower, upper, modelling)


def modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling set of the tables in ``data_dir``, without storing it."""
    return clean(profile_of(spark, data_dir)).modelling


def modelling_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling set, store it as table ``modelling_set`` and return it."""
    store = default_store(spark, data_dir)
    store.write("modelling_set", modelling_frame(spark, data_dir))
    return store.read("modelling_set")


def build_category_codes(profile: DataFrame) -> DataFrame:
    return category_codes(fill_profile(profile), list(CATEGORY_COLUMNS))


def category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer codes the classifier uses for platforms and countries."""
    return build_category_codes(profile_of(spark, data_dir))


def build_inactive_users(profile: DataFrame) -> DataFrame:
    return profile.where(inactive(profile)).select("user_id", "ad_clicks_count")


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the modelling set drops as inactive (ad clicks do not count as activity)."""
    return build_inactive_users(profile_of(spark, data_dir))


def _fence_report(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    m = clean(profile_of(spark, data_dir), approx=approx)
    cols = [
        F.count("*").alias("rows"),
        F.lit(m.q1).cast("double").alias("q1"),
        F.lit(m.q3).cast("double").alias("q3"),
        F.lit(m.lower).cast("double").alias("lower_fence"),
        F.lit(m.upper).cast("double").alias("upper_fence"),
    ]
    if not approx:
        cols.append(F.count_if(Q.outside("hit_rate", m.lower, m.upper)).alias("outliers"))
    return m.active.agg(*cols)


def hit_rate_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact interquartile fences of the active players' hit rates and the outliers they cut."""
    return _fence_report(spark, data_dir, approx=False)


def approx_hit_rate_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fences from approximate quartiles, for modelling sets too large for exact ones."""
    return _fence_report(spark, data_dir, approx=True)


def _stage_outliers(df: DataFrame, stage: str) -> DataFrame:
    values = df.where(F.col("hit_rate").isNotNull())
    lower, upper = Q.fences(*Q.quartiles(values, "hit_rate"))
    return values.where(Q.outside("hit_rate", lower, upper)).select(
        F.lit(stage).alias("stage"), "user_id", "hit_rate",
        F.lit(lower).cast("double").alias("lower_fence"),
        F.lit(upper).cast("double").alias("upper_fence"),
    )


def hit_rate_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-rate box-plot outliers of the raw profile and of the modelling set."""
    m = clean(profile_of(spark, data_dir))
    # Only players with game clicks have a hit rate of their own; the others' was filled in.
    return _stage_outliers(m.filled.where("game_clicks_count > 0"), "profile").unionByName(_stage_outliers(m.modelling, "modelling"))


def _balance(df: DataFrame, stage: str) -> DataFrame:
    counts = df.agg(
        F.count_if(F.col("ranking_class") > 0).alias("above"), F.count("*").alias("total")
    )
    return counts.select(
        F.lit(stage).alias("stage"),
        F.explode(F.array(
            F.struct(F.lit("above").alias("side"), F.col("above").alias("rows")),
            F.struct(F.lit("not_above").alias("side"), (F.col("total") - F.col("above")).alias("rows")),
        )).alias("s"),
        "total",
    ).select(
        "stage", "s.side", "s.rows",
        F.try_divide(F.col("s.rows") * F.lit(100.0), F.col("total").cast("double")).alias("share_pct"),
    )


def build_class_balance(m: Modelling) -> DataFrame:
    return _balance(m.filled, "profile").unionByName(_balance(m.modelling, "modelling"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players above the hit-rate threshold against the rest, before and after cleaning."""
    return build_class_balance(clean(profile_of(spark, data_dir)))


def build_hit_rate_threshold(profile: DataFrame, fixed: float = HIT_RATE_THRESHOLD) -> DataFrame:
    """The average hit rate of players with one, as a data-derived class threshold, beside
    the fixed threshold and how many players each puts in class 1."""
    mean = profile.agg(F.avg("hit_rate").alias("m")).first()["m"]
    derived = F.lit(mean).cast("double")
    return profile.agg(
        F.count("hit_rate").alias("rated_players"),
        derived.alias("derived_threshold"),
        F.lit(fixed).alias("fixed_threshold"),
        F.count_if(F.col("hit_rate") > F.lit(fixed)).alias("above_fixed"),
        F.count_if(F.col("hit_rate") > derived).alias("above_derived"),
    )


def hit_rate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average hit rate as a data-derived class threshold, beside the fixed one."""
    return build_hit_rate_threshold(profile_of(spark, data_dir))


def build_balanced(modelling: DataFrame, seed: int = 123) -> DataFrame:
    """Oversample the smaller hit-rate class until both classes have the same number of rows.

    Every modelling row is kept. Each row of the smaller class is repeated ``target // n``
    times, and the remaining ``target % n`` extra copies go to the rows with the smallest
    seeded hash, so the result is exact and identical on every run. ``replica`` numbers the
    copies of a row (0 is the original).
    """
    from playerpulse.operators.sampling import first_by_hash

    counts = {r["ranking_class"]: r["n"] for r in modelling.groupBy("ranking_class").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return modelling.withColumn("replica", F.lit(0))
    (small, n_small), (_, n_large) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    if n_small == n_large:
        return modelling.withColumn("replica", F.lit(0))
    whole, extra = divmod(n_large, n_small)
    minority = modelling.where(F.col("ranking_class") == small)
    repeated = minority.withColumn("replica", F.explode(F.sequence(F.lit(0), F.lit(whole - 1))))
    chosen = first_by_hash(minority, extra, seed, key_cols=["user_id"]).where("selected").drop("selected", "_rank")
    extras = chosen.withColumn("replica", F.lit(whole))
    majority = modelling.where(F.col("ranking_class") != small).withColumn("replica", F.lit(0))
    return majority.unionByName(repeated).unionByName(extras.select(*majority.columns))


def balanced_modelling_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling set with the smaller hit-rate class oversampled to the size of the larger."""
    return build_balanced(modelling_frame(spark, data_dir))
