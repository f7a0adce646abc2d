"""Calibration of the health score's weights and healthy threshold against renewal outcomes.

All functions take labelled rows: point-in-time dimension and health scores, and the ``renewed`` label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    row_number,
)

from account_pulse.config import DIMENSIONS, Weights
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.exact import zero_if_null, ratio
from account_pulse.operators.ranking import running_total
from account_pulse.operators.scoring import DIMENSION_SCORES
from account_pulse.sources.tables import create_summary_df
from account_pulse.sources.workspace import checkpoint_eagerly

MAX_THRESHOLD = 100

_WEIGHTS_SCHEMA = (
    "term string, coefficient double, current_weight double, new_weight double"
)


@dataclass(frozen=True)
class RenewalModel:
    """A logistic regression of renewal on the five dimension scores, each divided by 100."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted renewal probability given a row's dimension scores."""
        terms = (
            feature * coefficient
            for feature, coefficient in zip(_features(), self.coefficients.values())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def weights(self, current_weights: Weights) -> dict[str, float]:
        """Clip coefficients at zero and normalise them to sum to 1. Falls back to ``current_weights`` if none is positive."""
        clipped = {
            dimension: max(coefficient, 0.0)
            for dimension, coefficient in self.coefficients.items()
        }
        total = sum(clipped.values())
        if total == 0:
            return {
                dimension: float(weight)
                for dimension, weight in current_weights.items()
            }
        return {
            dimension: coefficient / total for dimension, coefficient in clipped.items()
        }


def _features() -> list[Column]:
    return [col(score).cast("double") / 100 for score in DIMENSION_SCORES]


def fit_renewal_model(labelled: DataFrame) -> RenewalModel | None:
    """Fit the model with MLlib, or return ``None`` if either class is missing.

    The input is scanned several times, so it should be persisted or checkpointed.
    """
    if not labelled.agg(F.min("renewed") < F.max("renewed")).first()[0]:
        return None
    training_data = labelled.select(
        array_to_vector(array(*_features())).alias("features"),
        col("renewed").cast("double").alias("label"),
    )
    model = LogisticRegression(maxIter=200, tol=1e-7).fit(training_data)
    return RenewalModel(
        model.intercept, dict(zip(DIMENSIONS, model.coefficients.toArray().tolist()))
    )


def calibrate_weights(labelled: DataFrame, current_weights: Weights) -> DataFrame:
    """Return the fitted intercept and each dimension's coefficient, current weight and new weight."""
    model = fit_renewal_model(
        checkpoint_eagerly(labelled.select("renewed", *DIMENSION_SCORES))
    )
    terms = []
    if model:
        new_weights = model.weights(current_weights)
        terms.append(("intercept", model.intercept, None, None))
        terms += [
            (name, model.coefficients[name], float(weight), new_weights[name])
            for name, weight in current_weights.items()
        ]
    return create_summary_df(labelled.sparkSession, terms, _WEIGHTS_SCHEMA)


def roc_auc(labelled: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each ``predictor`` column that has non-null values, counting ties as half.

    The AUC is the fraction of (renewed, churned) row pairs that the predictor ranks correctly. It is
    computed from a running count over distinct predictor values, without enumerating the pairs.
    """
    counts = (
        labelled.unpivot("renewed", list(predictors), "predictor", "value")
        .where(all_not_null("value"))
        .groupBy("predictor", "value")
        .agg(count_if("renewed").alias("kept"), count_if(~col("renewed")).alias("lost"))
    )
    positives = col("kept").cast("double")
    negatives = col("lost")
    concordant_pairs = F.sum(positives * (col("lost_so_far") - negatives / 2))
    return (
        running_total(counts, "lost_so_far", negatives, ["value"], within=["predictor"])
        .groupBy("predictor")
        .agg(ratio(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias("auc"))
    )


def backtest(labelled: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on renewals before ``cutoff_date`` and predict the rest, adding the holdout AUC of the model and health score."""
    labelled = checkpoint_eagerly(labelled)
    is_holdout = col("renewal_date") >= cutoff_date
    model = fit_renewal_model(labelled.where(~is_holdout))
    probability = model.probability() if model else lit(None).cast("double")
    predictions = labelled.where(is_holdout).select(
        "account_id",
        "renewal_date",
        "renewed",
        "health_score",
        probability.alias("renewal_probability"),
    )
    predictors = {"model_auc": "renewal_probability", "score_auc": "health_score"}
    aucs = dict(roc_auc(predictions, list(predictors.values())).collect())
    return predictions.withColumns(
        {
            name: lit(aucs.get(column)).cast("double")
            for name, column in predictors.items()
        }
    )


def evaluate_healthy_thresholds(labelled: DataFrame) -> DataFrame:
    """Evaluate how well each integer threshold from 0 to 100 separates renewed from churned accounts.

    ``separation`` is Youden's J, and ``is_best`` marks the lowest threshold that maximises it. Rows
    are pre-aggregated by integer score, so the windows only process 101 rows.
    """
    score_bucket = greatest(
        least(floor("health_score"), lit(MAX_THRESHOLD)), lit(-1)
    ).cast("long")
    counts = labelled.groupBy(score_bucket.alias("threshold")).agg(
        count_if("renewed").alias("renewed"), count_if(~col("renewed")).alias("lost")
    )
    # Negative scores meet no threshold; bucket them at -1 so they still count towards the totals.
    thresholds = labelled.sparkSession.range(
        -1, MAX_THRESHOLD + 1, numPartitions=1
    ).toDF("threshold")
    cumulative_window = Window.orderBy(desc("threshold"))
    global_window = Window.partitionBy()
    true_positives = col("renewed_above")
    false_positives = col("lost_above")
    total_positives = col("all_renewed").cast("decimal(19,0)")
    total_negatives = col("all_lost").cast("decimal(19,0)")
    # Youden's J multiplied by both class totals.
    scaled_separation = (
        true_positives * total_negatives - false_positives * total_positives
    )
    ranking_window = Window.orderBy(scaled_separation.desc(), "threshold")
    return (
        thresholds.join(counts, "threshold", "left")
        .select(
            "threshold",
            F.sum(zero_if_null("renewed"))
            .over(cumulative_window)
            .alias("renewed_above"),
            F.sum(zero_if_null("lost")).over(cumulative_window).alias("lost_above"),
            F.sum("renewed").over(global_window).alias("all_renewed"),
            F.sum("lost").over(global_window).alias("all_lost"),
        )
        .where(col("threshold") >= 0)
        .withColumn(
            "separation", ratio(scaled_separation, total_positives * total_negatives)
        )
        .select(
            "threshold",
            true_positives,
            false_positives,
            ratio(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            ratio(true_positives, total_positives).alias("recall_rate"),
            "separation",
            (
                all_not_null("separation") & (row_number().over(ranking_window) == 1)
            ).alias("is_best"),
        )
    )
