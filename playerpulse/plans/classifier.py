"""The hit-rate classifier: a seeded 70/30 split, Gaussian naive Bayes, and its evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators import bayes, evaluation
from playerpulse.operators.sampling import first_by_hash
from playerpulse.plans.modelling import FEATURES, modelling_frame
from playerpulse.session import cut
from playerpulse.sources.store import default_store

LABEL = "ranking_class"
SPLIT_SEED = 123
TEST_SIZE = 0.3
# The label is a threshold on hit_rate, and hit_count and game_clicks_count make up hit_rate,
# so the honest classifier leaves those three out.
NO_LEAK_FEATURES = (
    "age", "team_id", "strength", "price_sum", "buy_clicks_count", "ad_clicks_count",
    "total_clicks", "enc_platform_type", "enc_country",
)


def split(modelling: DataFrame, seed: int = SPLIT_SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_size * n)`` rows, chosen by a seeded hash of the
    player id, so the choice is the same on every run and partitioning."""
    return (
        first_by_hash(modelling, None, seed, ["user_id"], fraction=test_size)
        .withColumnRenamed("selected", "is_test")
        .drop("_rank")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row with whether it is held out for testing (seeded 70/30 split)."""
    return split(modelling_frame(spark, data_dir)).select("user_id", LABEL, "is_test")


@dataclass
class Classified:
    model: bayes.GaussianNB
    predictions: DataFrame


def classify(modelling: DataFrame, features: tuple[str, ...] = FEATURES, seed: int = SPLIT_SEED) -> Classified:
    """Fit on the training rows and predict the held-out rows."""
    rows = cut(split(modelling, seed))
    model = bayes.fit(rows.where(~F.col("is_test")), list(features), LABEL)
    predictions = rows.where(F.col("is_test")).select("user_id", LABEL, model.predict().alias("prediction"))
    return Classified(model, predictions)


def _classifier(spark: SparkSession, data_dir: str, features: tuple[str, ...], model_table: str) -> DataFrame:
    result = classify(modelling_frame(spark, data_dir), features)
    default_store(spark, data_dir).write(model_table, result.model.params(spark))
    return result.predictions


def hit_rate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the held-out players; the fitted parameters are stored as
    table ``hit_rate_classifier_model``."""
    return _classifier(spark, data_dir, FEATURES, "hit_rate_classifier_model")


def hit_rate_classifier_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same split and classifier without the three features the label derives from."""
    return _classifier(spark, data_dir, NO_LEAK_FEATURES, "hit_rate_classifier_no_leak_model")


def scored(modelling: DataFrame) -> DataFrame:
    """``actual`` and ``predicted`` class of the held-out rows."""
    return classify(modelling).predictions.select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(modelling_frame(spark, data_dir))


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the hit-rate classifier on its held-out rows."""
    return evaluation.accuracy(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows per (actual, predicted) class, zero cells included."""
    return evaluation.confusion_matrix(_scored(spark, data_dir))


def binary_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false negatives and positives on the held-out rows, class 1 positive."""
    return evaluation.binary_counts(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted means."""
    return evaluation.classification_report(_scored(spark, data_dir))


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the classifier fitted on every modelling row, stored as table
    ``naive_bayes_model``."""
    model = bayes.fit(modelling_frame(spark, data_dir), list(FEATURES), LABEL)
    store = default_store(spark, data_dir)
    store.write("naive_bayes_model", model.params(spark))
    return store.read("naive_bayes_model")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row scored by the classifier fitted on all of them."""
    rows = modelling_frame(spark, data_dir)
    model = bayes.fit(rows, list(FEATURES), LABEL)
    return rows.select("user_id", LABEL, model.predict().alias("prediction"))
