"""Transfer failure prediction with logistic regression."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.transfers import AMOUNT, CORRIDOR, failed, sent_hour
from cauris.plans.staging import filter_settled_transfers
from cauris.sources.scratch import materialize

_CATEGORICAL_FEATURES = ["canal", *CORRIDOR, "part_of_day", "is_positive"]
_FEATURES = [*_CATEGORICAL_FEATURES, "size"]
_TYPICAL_AMOUNT_XOF = 40_000
_MIN_PROBABILITY = 1e-6


def _with_features(transfers: DataFrame) -> DataFrame:
    is_positive = F.col(AMOUNT) > 0
    log2_ratio = F.log2(F.col(AMOUNT).cast("double") / _TYPICAL_AMOUNT_XOF)
    return transfers.withColumns(
        {
            "failed": failed(),
            "part_of_day": F.floor(sent_hour() / 3),
            "is_positive": is_positive,
            "size": F.when(is_positive, F.rint(log2_ratio * 2) / 4).otherwise(0.0),
        }
    )


def _fit_logistic_model(train_df: DataFrame, row_count: int) -> PipelineModel:
    """Fit a weighted logistic regression on hashed features.

    Feature hashing needs no vocabulary, so unexpected and unseen categories need no special
    handling. The L2 penalty is equivalent to a standard normal prior on each coefficient, which
    prevents overfitting to rare categories.
    """
    hasher = FeatureHasher(
        numFeatures=2**13,
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1 / row_count, standardization=False, tol=1e-5
    )
    labelled_df = train_df.withColumn("label", F.col("failed").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled_df)


def predict_transfer_failure(transfers: DataFrame, cutoff: date) -> DataFrame:
    """Train a logistic regression on settled transfers before `cutoff` and score the rest.

    The features are channel, source and destination country, time of day and amount. All are
    discrete, so the training data aggregates to one weighted row per feature and label combination
    and the cost of fitting does not grow with the number of transfers.
    """
    settled = _with_features(filter_settled_transfers(transfers))
    is_before_cutoff = F.col("date_transfert") < cutoff
    counts = settled.filter(is_before_cutoff).groupBy(*_FEATURES, "failed").count()
    # Sort so that floating-point sums, and therefore the fitted model, are deterministic.
    train_df = materialize(counts.orderBy(*counts.columns))
    label_counts = dict(train_df.groupBy("failed").agg(F.sum("count")).collect())
    row_count = sum(label_counts.values())

    scoring_df = settled.filter(~is_before_cutoff)
    if len(label_counts) == 2:
        scoring_df = _fit_logistic_model(train_df, row_count).transform(scoring_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((label_counts.get(True, 0) + 1) / (row_count + 2))
    low = F.lit(_MIN_PROBABILITY)
    high = F.lit(1 - _MIN_PROBABILITY)
    clipped = F.least(F.greatest(probability, low), high).alias("failure_probability")
    return scoring_df.select("transfert_id", "date_transfert", "failed", clipped)
