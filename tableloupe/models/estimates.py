"""Out-of-fold predictions for every row, from models trained without any labels from that row's key.

Labelled and unlabelled rows are scored the same way, so the error on the former is a fair estimate for the latter.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    exp,
    expr,
    get,
    lit,
    log,
    stddev_pop,
    tanh,
    when,
    zeroifnull,
)

from tableloupe.functions.arithmetic import weighted_mean
from tableloupe.functions.cells import all_finite, finite, number
from tableloupe.functions.constants import constant_array
from tableloupe.functions.predicates import equal_to
from tableloupe.models.cross_fit import TrainingData, cross_fitted_scores
from tableloupe.models.features import MAX_Z_SCORE, FeatureColumns, clip
from tableloupe.operators.distribution import Distribution
from tableloupe.operators.reshape import melt

# Bound on the absolute score that keeps exp(score) finite and positive.
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class Estimates:
    """``rows`` with predictions, and lazily computed ``quality`` metrics on held-out keys."""

    rows: DataFrame
    judge: Callable[[DataFrame], DataFrame]

    @cached_property
    def quality(self) -> DataFrame:
        return self.judge(self.rows)


def estimate_amount(
    df: DataFrame, target: str, key: str, n_folds: int = 5
) -> DataFrame:
    """Add ``estimate``, a finite, positive prediction of ``target`` from a ridge regression on its logarithm.

    Near-zero, non-positive and extremely large amounts are clipped to the typical range of the training rows
    rather than dropped. The estimate is null only if no other key has a finite target.
    """
    data = TrainingData(
        df, key, finite(df, target), FeatureColumns(df, [target, key]), n_folds
    )
    log_labels = [
        when(F.col("fold") != fold, log("label")) for fold in range(data.n_folds)
    ]
    agg_exprs = (
        array(*(zeroifnull(agg_fn(col)) for col in log_labels))
        for agg_fn in (avg, stddev_pop)
    )
    means, stddevs = map(np.array, data.rows.agg(*agg_exprs).first())
    lower_bounds, upper_bounds = (
        np.clip(means + sign * MAX_Z_SCORE * stddevs, -_MAX_EXPONENT, _MAX_EXPONENT)
        for sign in (-1, 1)
    )

    def squared_loss(
        fold: int, amounts: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.log(
            np.clip(amounts, np.exp(lower_bounds[fold]), np.exp(upper_bounds[fold]))
        ) - scores, np.ones_like(scores)

    score = cross_fitted_scores(data, squared_loss, max_steps=1)
    lower, upper = (
        get(constant_array(bounds, "double"), data.fold)
        for bounds in (lower_bounds, upper_bounds)
    )
    return df.withColumn(
        "estimate", when(score.isNotNull(), exp(clip(score, lower, upper)))
    )


def estimate_probability(
    df: DataFrame, label: str, positive: str, negative: str, key: str, n_folds: int = 5
) -> DataFrame:
    """Add the ``probability`` that ``label`` is ``positive`` rather than ``negative``, using logistic regression.

    Rows with any other label are treated as unlabelled. The probability is null only if no other key has either label.
    """

    def logistic_loss(
        _: int, labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probabilities = (1 + np.tanh(scores / 2)) / 2
        return labels - probabilities, probabilities * (1 - probabilities)

    data = TrainingData(
        df,
        key,
        _encode_binary_label(df, label, positive, negative),
        FeatureColumns(df, [label, key]),
        n_folds,
    )
    score = cross_fitted_scores(data, logistic_loss, max_steps=12)
    return df.withColumn("probability", (1 + tanh(score / 2)) / 2)


def evaluate_amount_estimates(df: DataFrame, target: str) -> DataFrame:
    """Return one row with the median absolute errors of ``estimate`` and a median baseline on ``n`` labelled rows."""
    labelled_df = df.filter(all_finite(df, target, "estimate"))
    actual = number(labelled_df, target)
    errors_df = labelled_df.select(
        actual.alias("known"), F.abs(actual - F.col("estimate")).alias("error")
    )
    distribution = Distribution.of(
        melt(errors_df, ["known", "error"], number), ["column_no"]
    )
    medians = dict(
        distribution.quantiles(median=0.5).select("column_no", "median").collect()
    )
    baseline_errors_df = distribution.counts.filter("column_no = 0").withColumn(
        "value", F.abs(F.col("value") - medians.get(0))
    )
    baseline_distribution = Distribution(
        baseline_errors_df.groupBy("value").agg(F.sum("n").alias("n"))
    )
    return baseline_distribution.quantiles(median=0.5).agg(
        zeroifnull(F.max("n")).alias("n"),
        lit(medians.get(1)).cast("double").alias("median_error"),
        F.max("median").alias("median_guess_error"),
    )


def evaluate_probability_estimates(
    df: DataFrame, label: str, positive: str, negative: str
) -> DataFrame:
    """Return one row with ``share_yes``, ``mean_probability`` and the exact ROC AUC on ``n`` labelled rows."""
    outcomes_df = df.select(
        F.col("probability").alias("value"),
        _encode_binary_label(df, label, positive, negative).alias("outcome"),
    )
    distribution = Distribution.of(
        outcomes_df.dropna(), yes=F.sum("outcome"), no=F.sum(1 - F.col("outcome"))
    )
    return distribution.cumulative("no").agg(
        zeroifnull(F.sum("n")).alias("n"),
        expr("sum(yes) / sum(n) AS share_yes"),
        weighted_mean(F.col("value"), F.col("n")).alias("mean_probability"),
        expr(
            "try_divide(sum(yes * (no_below + no / 2)), sum(yes) * sum(no)) AS area_under_roc"
        ),
    )


def _encode_binary_label(
    df: DataFrame, label: str, positive: str, negative: str
) -> Column:
    return when(equal_to(df, label, positive), 1.0).when(
        equal_to(df, label, negative), 0.0
    )
