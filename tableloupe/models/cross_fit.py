"""Cross-fitted linear and logistic regression with L2 regularisation.

Rows are assigned to folds by key, and each fold is scored by a model trained on the other folds. MLlib would rescan
the table for every model and iteration. Here the table is read once into a narrow checkpoint, and each pass over it
takes a Newton step for all models. A linear model converges in one pass and a logistic model in a few.

The features are an intercept, a z-score and a missing indicator per numeric column, and a target encoding per string
column. Every category is encoded, however rare. The encoding excludes the row's own fold and the held-out fold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    when,
)

from tableloupe.functions.columns import column
from tableloupe.functions.constants import constant_array
from tableloupe.functions.matrices import to_column_matrix
from tableloupe.models.features import (
    CATEGORY_PRIOR_ROWS,
    MAX_Z_SCORE,
    FeatureColumns,
    clip,
    fit_scales,
    assign_fold,
    asinh_transform,
)
from tableloupe.plans.checkpoints import checkpoint_with_metrics

# L2 regularisation strength, expressed as an equivalent number of rows.
_PRIOR_ROWS = 5.0
# A model has converged once a step improves its loss by less than this per row.
_CONVERGENCE_TOLERANCE = 1e-3
# Number of hash buckets for categories. The bucket totals take 4 MiB per fold.
_CATEGORY_BUCKETS = 1 << 19

# Maps (held-out fold, labels, linear scores) to each row's residual and the second derivative of its loss.
Loss = Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class TrainingData:
    """Checkpointed training ``rows`` with columns ``fold``, ``label``, ``measures`` and ``codes``.

    The ``fold`` attribute computes the same fold assignment on the source DataFrame. ``teachable`` lists the folds
    that can be scored because other folds contain labelled rows.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: Column,
        features: FeatureColumns,
        n_folds: int,
    ):
        if n_folds < 3:
            raise ValueError(
                f"Scoring unseen rows by their codes needs at least three folds, not {n_folds}"
            )
        key_col = F.col("key")
        has_label = F.col("label").isNotNull()
        training_df, metrics = checkpoint_with_metrics(
            df.select(
                column(df, key).alias("key"), label.alias("label"), *features.cells
            ),
            filled=collect_set(when(has_label, assign_fold(key_col, n_folds))),
            first=F.min(when(has_label, key_col)),
            last=F.max(when(has_label, key_col)),
        )
        fold_cols = [assign_fold(col, n_folds) for col in (key_col, column(df, key))]
        self.n_folds = n_folds
        self.teachable = list(range(n_folds)) if metrics["filled"] else []
        if len(metrics["filled"]) == 1:
            # All labelled keys hashed to one fold, so fall back to two folds: the first labelled key and the rest.
            fold_cols = [
                col.eqNullSafe(metrics["first"]).cast("int")
                for col in (key_col, column(df, key))
            ]
            self.n_folds = 2
            self.teachable = [0] if metrics["first"] == metrics["last"] else [0, 1]
        self.inputs = features
        self.rows = training_df.withColumn("fold", fold_cols[0]).drop("key")
        self.fold = fold_cols[1]

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter(F.col("label").isNotNull())


@dataclass(frozen=True)
class _Encoder:
    """Feature encoder holding numeric ``scales`` and label ``totals`` (sum and count) per fold and category bucket."""

    scales: np.ndarray
    totals: Broadcast

    @classmethod
    def fit(cls, data: TrainingData) -> "_Encoder":
        labelled_df = data.labelled
        # Standardise labels within each fold so that other folds cannot leak into its totals.
        fold_scales = fit_scales(labelled_df.select("fold", "label"), data.n_folds)
        mean, stddev = (
            get(constant_array(stat, "double"), "fold") for stat in fold_scales
        )
        z_score = clip(
            (asinh_transform(F.col("label")) - mean) / stddev, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        exploded_df = labelled_df.withColumn("label", z_score).select(
            "fold", "label", explode("codes").alias("code")
        )
        bucket_stats = (
            exploded_df.groupBy(pmod("code", lit(_CATEGORY_BUCKETS)), "fold")
            .agg(F.sum("label"), count("*"))
            .toArrow()
        )
        buckets, folds, *label_stats = (col.to_numpy() for col in bucket_stats.columns)
        totals = np.zeros((data.n_folds, 2, _CATEGORY_BUCKETS), np.float32)
        totals[folds, :, buckets] = np.column_stack(label_stats)
        scales = fit_scales(
            data.rows.select(posexplode("measures")), len(data.inputs.measures)
        )
        return cls(scales, labelled_df.sparkSession.sparkContext.broadcast(totals))

    def inputs(
        self,
        fold_ids: np.ndarray,
        numeric: pa.ListArray,
        categorical: pa.ListArray,
        held_out_folds: Sequence[int],
    ) -> Iterator[np.ndarray]:
        """Yield the feature matrix for each held-out fold's model, with shape (n_features, n_rows)."""
        z_scores = (
            np.arcsinh(to_column_matrix(numeric)) - self.scales[0, :, None]
        ) / self.scales[1, :, None]
        dense_features = [
            np.ones(len(fold_ids)),
            np.nan_to_num(z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)),
            np.isnan(z_scores),
        ]
        totals = self.totals.value.take(
            to_column_matrix(categorical) % _CATEGORY_BUCKETS, axis=2
        )
        totals *= (np.arange(len(totals))[:, None] != fold_ids)[:, None, None]
        for fold in held_out_folds:
            sums, counts = sum(
                fold_totals for i, fold_totals in enumerate(totals) if i != fold
            )
            yield np.vstack([*dense_features, sums / (counts + CATEGORY_PRIOR_ROWS)])


def cross_fitted_scores(data: TrainingData, loss: Loss, max_steps: int) -> Column:
    """Return a column of out-of-fold linear scores for the source DataFrame, null where the fold has no model."""
    encoder = _Encoder.fit(data)
    trainable_folds = data.teachable
    weights = np.zeros(
        (data.n_folds, 1 + 2 * len(data.inputs.measures) + len(data.inputs.codes))
    )
    penalty = np.full(weights.shape[1], _PRIOR_ROWS)
    penalty[0] = 1e-6
    active_folds = list(trainable_folds)
    for _ in range(max_steps):
        if not active_folds:
            break
        for fold, stats in zip(
            list(active_folds),
            _aggregate_newton_stats(
                data.labelled, encoder, weights, active_folds, loss
            ),
        ):
            hessian = stats[:-1, :-1]
            neg_gradient = stats[:-1, -1] - penalty * weights[fold]
            n = stats[-1, -1]
            step = np.linalg.solve(hessian + np.diag(penalty), neg_gradient)
            weights[fold] += step
            if step @ neg_gradient / 2 < _CONVERGENCE_TOLERANCE * n:
                active_folds.remove(fold)

    @arrow_udf("double")
    def score(
        row_folds: pa.Array, numeric: pa.Array, categorical: pa.Array
    ) -> pa.Array:
        fold_ids = row_folds.to_numpy()
        scores = np.zeros(len(row_folds))
        for fold, x in zip(
            trainable_folds,
            encoder.inputs(fold_ids, numeric, categorical, trainable_folds),
        ):
            # Sum term by term so that identical rows get identical scores regardless of their position in a batch.
            scores[fold_ids == fold] = sum(
                weights[fold, :, None] * x.compress(fold_ids == fold, axis=1)
            )
        return pa.array(scores, mask=~np.isin(fold_ids, trainable_folds))

    return score(data.fold, *data.inputs.cells)


def _aggregate_newton_stats(
    labelled_df: DataFrame,
    encoder: _Encoder,
    weights: np.ndarray,
    held_out_folds: Sequence[int],
    loss: Loss,
) -> np.ndarray:
    """Return an augmented Hessian per held-out fold, with the negative gradient and row count in the last column."""
    shape = len(held_out_folds), weights.shape[1] + 1, weights.shape[1] + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            fold_ids = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            feature_matrices = encoder.inputs(
                fold_ids, batch["measures"], batch["codes"], held_out_folds
            )
            for stats, fold, x in zip(totals, held_out_folds, feature_matrices):
                x = x.compress(fold_ids != fold, axis=1)
                residuals, hessian_weights = loss(
                    fold, labels[fold_ids != fold], weights[fold] @ x
                )
                stats[:-1, :-1] += (x * hessian_weights) @ x.T
                stats[:, -1] += np.append(x @ residuals, len(residuals))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": totals.ravel()[nonzero_indices]}
        )

    entries = (
        labelled_df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    return totals
