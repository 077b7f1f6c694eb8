"""Predict the probability that a trip has a recorded tip.

Cash tips mostly go unrecorded, so payment method is the main predictor.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, log2

from flagfall.functions.numbers import finite_or_null
from flagfall.functions.payments import has_fare_and_tips, payment_method
from flagfall.functions.times import utc_hour
from flagfall.plans.models.features import (
    HOLDOUT_START_DATE,
    split_by_start_date,
    with_valid_start_time,
)
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize, new_work_folder

_CATEGORICAL_COLUMNS = ["payment", "fare_band", "quarter_of_day"]
# Feature hashing keeps the model size fixed regardless of category cardinality.
_NUM_HASH_FEATURES = 4096


def train_tip_model(trips: DataFrame, model_path: str) -> None:
    """Train and save a model on typed trips with a valid start time, a fare and a known tip.

    All features are categorical, so the trips are aggregated into weighted feature combinations
    in one pass, and the solver iterates over only those rows.
    """
    label = (col("tips") > 0).cast("double").alias("label")
    examples = _with_categorical_columns(trips.filter(has_fare_and_tips()))
    counts = examples.groupBy(*_CATEGORICAL_COLUMNS, label).count()
    # Laplace smoothing keeps the fit well defined when all trips have the same label.
    pseudocounts = trips.sparkSession.range(2).selectExpr(
        "double(id) AS label", "1 AS count"
    )
    weighted_examples = materialize(
        counts.unionByName(pseudocounts, allowMissingColumns=True).hint("rebalance")
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    regression.fit(_with_features(weighted_examples)).save(model_path)


def predict_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Score trips that have a valid start time, adding `started_at` and `tip_probability`."""
    tip_probability = vector_to_array(col("probability"))[1].alias("tip_probability")
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(_with_categorical_columns(trips)))
    return scored.select(*trips.columns, "started_at", tip_probability)


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, first_held_out: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a model on earlier trips, then return holdout labels and predictions."""
    training, holdout = split_by_start_date(
        load(spark, data_dir, "trip_telemetry"), first_held_out
    )
    model_path = new_work_folder(spark, "tip-model")
    train_tip_model(training, model_path)
    return predict_tips(holdout.filter(has_fare_and_tips()), model_path).select(
        "trip_id", "started_at", (col("tips") > 0).alias("tipped"), "tip_probability"
    )


def _with_categorical_columns(trips: DataFrame) -> DataFrame:
    return with_valid_start_time(trips).withColumns(
        {
            "payment": payment_method(),
            "fare_band": floor(log2(finite_or_null("fare"))).cast("string"),
            "quarter_of_day": floor(utc_hour("started_at") / 6).cast("string"),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df)
