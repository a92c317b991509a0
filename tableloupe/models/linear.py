"""Linear analyses of a few columns, over the rows where all of them are finite.

Each analysis needs only the column means and the scatter matrix. Spark computes both in one scan; the rest is linear
algebra on the driver, using a matrix with one row per column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tableloupe.functions.cells import all_finite, number
from tableloupe.operators.moments import pair_moments
from tableloupe.plans.small import create_small_df

# On the scale of a correlation matrix, variance below this threshold is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Scatter:
    """Row count, column means and scatter matrix (centred sums of products)."""

    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> "Scatter":
        n = 0
        means = np.zeros(len(names))
        products = np.zeros((len(names), len(names)))
        for pair in pair_moments(df.filter(all_finite(df, *names)), names).collect():
            products[pair.i, pair.j] = products[pair.j, pair.i] = pair.sxy
            n, means[pair.i] = round(pair.n), pair.mean_x
        return cls(n, means, products)

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.diag(self.products))

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix, with a row and column of zeros for each constant column."""
        norms = np.where(self.norms > 0, self.norms, 1.0)
        return self.products / np.outer(norms, norms)


def linear_model(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit an ordinary least squares regression with an intercept.

    Returns ``term``, ``coefficient``, ``std_error``, ``r_squared`` and ``n_rows``. The result is empty if the
    solution is not unique or there are no residual degrees of freedom.
    """
    schema = "term string, coefficient double, std_error double, r_squared double, n_rows long"
    scatter = Scatter.of(df, [*predictors, target])
    predictor_corr = scatter.correlations[:-1, :-1]
    target_corr = scatter.correlations[:-1, -1]
    residual_dof = scatter.n - len(predictors) - 1
    if residual_dof < 1 or _is_singular(predictor_corr):
        return create_small_df(df.sparkSession, [], schema)

    norms = scatter.norms[:-1]
    target_norm = scatter.norms[-1]
    means = scatter.means[:-1]
    standardised_slopes = np.linalg.solve(predictor_corr, target_corr)
    r_squared = min(standardised_slopes @ target_corr, 1.0)
    slopes = standardised_slopes * target_norm / norms
    residual_variance = (1 - r_squared) * target_norm**2 / residual_dof
    inv_scatter = np.linalg.inv(predictor_corr) / np.outer(norms, norms)
    coefficients = [*slopes, scatter.means[-1] - slopes @ means]
    std_errors = np.sqrt(
        residual_variance
        * np.append(np.diag(inv_scatter), 1 / scatter.n + means @ inv_scatter @ means)
    )
    fit_stats = (r_squared if target_norm > 0 else None, scatter.n)
    terms = zip([*predictors, "intercept"], coefficients, std_errors)
    return create_small_df(
        df.sparkSession, [(*term, *fit_stats) for term in terms], schema
    )


def stepwise_selection(
    df: DataFrame, target: str, candidates: Sequence[str], max_steps: int = 5
) -> DataFrame:
    """Run forward selection, adding the candidate that increases ``r_squared`` most and breaking ties by name.

    Returns ``step``, ``column_name``, ``r_squared`` and ``n_rows``. A candidate that is constant, or a linear
    combination of those already selected, is skipped.
    """
    names = sorted(candidates)
    scatter = Scatter.of(df, [*names, target])
    residual = scatter.correlations
    rows = []
    while len(rows) < max_steps and scatter.norms[-1] > 0:
        gains = {
            i: residual[i, -1] ** 2 / residual[i, i]
            for i in range(len(names))
            if residual[i, i] > _VARIANCE_TOLERANCE
        }
        if not gains:
            break
        best = min(i for i, gain in gains.items() if gain > max(gains.values()) - 1e-13)
        residual = (
            residual - np.outer(residual[best], residual[best]) / residual[best, best]
        )
        rows.append(
            (len(rows) + 1, names[best], np.clip(1 - residual[-1, -1], 0, 1), scatter.n)
        )
    return create_small_df(
        df.sparkSession,
        rows,
        "step long, column_name string, r_squared double, n_rows long",
    )


def principal_components(
    df: DataFrame, names: Sequence[str], n_components: int = 3
) -> DataFrame:
    """Run PCA on the correlation matrix, orienting each component so that its largest-magnitude loading is positive.

    Returns ``component``, ``column_name``, ``loading`` and ``variance_pct`` for the leading components. The result is
    empty if any column is constant.
    """
    scatter = Scatter.of(df, names)
    rows = []
    if scatter.norms.all():
        eigenvalues, eigenvectors = np.linalg.eigh(scatter.correlations)
        for component, variance, vector in zip(
            range(1, n_components + 1), eigenvalues[::-1], eigenvectors.T[::-1]
        ):
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            variance_pct = max(variance, 0.0) / len(names) * 100
            rows += [
                (component, name, loading, variance_pct)
                for name, loading in zip(names, loadings)
            ]
    return create_small_df(
        df.sparkSession,
        rows,
        "component long, column_name string, loading double, variance_pct double",
    )


def multivariate_outliers(
    df: DataFrame, names: Sequence[str], cutoff: float
) -> DataFrame:
    """Return the rows whose squared Mahalanobis distance from the mean, added as ``distance_sq``, exceeds ``cutoff``.

    The result is empty if the sample covariance matrix is singular.
    """
    scatter = Scatter.of(df, names)
    distance_sq = lit(None).cast("double")
    if not _is_singular(scatter.correlations):
        whitening = (
            np.linalg.inv(np.linalg.cholesky(scatter.correlations))
            * np.sqrt(scatter.n - 1)
            / scatter.norms
        )
        centred = [
            number(df, name) - mean for name, mean in zip(names, scatter.means.tolist())
        ]
        whitened = [
            sum(col * weight for col, weight in zip(centred, row) if weight)
            for row in whitening.tolist()
        ]
        distance_sq = sum(col * col for col in whitened)
    return (
        df.filter(all_finite(df, *names))
        .withColumn("distance_sq", distance_sq)
        .filter(F.col("distance_sq") > cutoff)
    )


def _is_singular(correlations: np.ndarray) -> bool:
    return np.linalg.eigvalsh(correlations)[0] < _VARIANCE_TOLERANCE
