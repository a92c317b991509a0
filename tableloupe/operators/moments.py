"""Mergeable statistics for computing correlations: counts, means and centered sums of squares and cross products.

The ``MOMENTS`` of a column pair cover the rows where both are finite. They are centered, so a column with a large
mean (e.g. 1e8) and a small variance loses no precision, and a constant column has a sum of squares of exactly zero.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    max_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
)

from tableloupe.functions.cells import number
from tableloupe.functions.matrices import to_column_matrix

MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")

# A centered sum below this fraction of the uncentered sum indicates catastrophic cancellation; recompute it directly.
_CANCELLATION_THRESHOLDS = {np.float64: 1e-5, np.float32: 1e-2}


def moment_aggregates(x: Column, y: Column) -> list[Column]:
    """Build aggregates for the ``MOMENTS`` of two expressions that are null in the same rows. Supports streaming."""
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    # Merging partial aggregates leaves rounding noise in a constant column, so detect constants with min and max.
    return [
        count(x).alias("n"),
        when(x_varies, avg(x)).otherwise(F.min(x)).alias("mean_x"),
        when(y_varies, avg(y)).otherwise(F.min(y)).alias("mean_y"),
        when(x_varies, regr_sxx(y, x)).otherwise(0.0).alias("sxx"),
        when(y_varies, regr_syy(y, x)).otherwise(0.0).alias("syy"),
        when(x_varies & y_varies, regr_sxy(y, x)).otherwise(0.0).alias("sxy"),
    ]


def pearson() -> Column:
    """Return the correlation for a row of ``MOMENTS``, clamped to [-1, 1]; null if either side is constant or empty."""
    return expr(
        "if(sxx > 0 AND syy > 0, greatest(-1D, least(1D, sxy / sqrt(sxx) / sqrt(syy))), NULL)"
    )


def merge_moments(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the ``MOMENTS`` of disjoint sets of rows (Chan, Golub and LeVeque 1979), and append ``extra_aggs``.

    Each key has one partial aggregate per task or input batch. Means are taken relative to that of the largest
    partial, which preserves precision and keeps a constant column's sum of squares at exactly zero.
    """
    key_window = Window.partitionBy(*keys)
    with_ref_means = partials.withColumns(
        {f"at_{side}": max_by(f"mean_{side}", "n").over(key_window) for side in "xy"}
    )
    offset = {side: f"(mean_{side} - at_{side})" for side in "xy"}
    shift = {side: f"try_divide(sum(n * {offset[side]}), sum(n))" for side in "xy"}
    means = [f"max(at_{side}) + {shift[side]} AS mean_{side}" for side in "xy"]
    sums = [
        f"sum(s{a}{b}) + zeroifnull(sum(n * {offset[a]} * {offset[b]}) - sum(n) * {shift[a]} * {shift[b]}) AS s{a}{b}"
        for a, b in ("xx", "yy", "xy")
    ]
    return with_ref_means.groupBy(*keys).agg(
        F.sum("n").alias("n"), *map(expr, means + sums), *extra_aggs
    )


def pair_moments(
    df: DataFrame, names: Sequence[str], precision: type = np.float64
) -> DataFrame:
    """Compute ``MOMENTS`` for all column index pairs ``i <= j`` in one scan. Pairs with no valid rows are omitted.

    Each task reduces its Arrow batches with a few matrix products and emits one row per pair, so BLAS does the
    per-row work and the shuffle does not grow with the row count. ``precision`` is the dtype of the matrix products.
    """
    upper_idx = np.triu_indices(len(names))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            partial = _batch_moments(to_column_matrix(batch["cells"]), precision)
            acc = partial if acc is None else _merge_batch_moments(acc, partial)
        if acc is not None:
            n, mean, squares, products = acc
            stats = [
                matrix[upper_idx]
                for matrix in (n, mean, mean.T, squares, squares.T, products)
            ]
            yield pa.record_batch(
                [*upper_idx, *stats], names=["i", "j", *MOMENTS]
            ).filter(stats[0] > 0)

    vectors_df = df.select(
        array(*(number(df, name) for name in names))
        .cast("array<double>")
        .alias("cells")
    )
    schema = "i long, j long, " + ", ".join(f"{moment} double" for moment in MOMENTS)
    return merge_moments(vectors_df.mapInArrow(aggregate_partition, schema), ["i", "j"])


def _batch_moments(columns: np.ndarray, precision: type) -> tuple[np.ndarray, ...]:
    """Return moment matrices whose entry [i, j] describes ``columns[i]`` where it and ``columns[j]`` are finite."""
    is_finite = np.isfinite(columns)
    center = np.array(
        [_approx_median(values[mask]) for values, mask in zip(columns, is_finite)]
    )[:, None]
    offsets = np.where(is_finite, columns - center, 0.0)
    # Scale each column by its largest absolute offset to avoid overflow. Products that underflow are recomputed.
    scale = np.abs(offsets).max(axis=1, keepdims=True)
    scaled = (offsets / np.where(scale > 0, scale, 1)).astype(precision)
    weights = is_finite.astype(precision)
    n, sums, scaled_squares = (
        (left @ weights.T).astype(float)
        for left in (weights, scaled, np.square(scaled))
    )
    sums = sums * scale
    raw_squares = scaled_squares * scale * scale
    shift = np.divide(sums, n, out=np.zeros_like(sums), where=n > 0)
    mean = center + shift
    squares = raw_squares - sums * shift
    products = (scaled @ scaled.T) * scale * scale.T - sums * shift.T

    underflows = (
        (n > 0) & (scale > 0) & (scaled_squares < np.sqrt(np.finfo(precision).tiny))
    )
    is_unstable = underflows | (
        squares < _CANCELLATION_THRESHOLDS[precision] * raw_squares
    )
    for i, j in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T))):
        pair = columns[[i, j]].compress(is_finite[i] & is_finite[j], axis=1)
        pair_mean = pair[:, 0] + np.mean(pair - pair[:, :1], axis=1)
        centered = pair - pair_mean[:, None]
        mean[i, j], mean[j, i] = pair_mean
        (squares[i, j], products[i, j]), (products[j, i], squares[j, i]) = (
            centered @ centered.T
        )
    return n, mean, squares, products


def _approx_median(values: np.ndarray) -> float:
    """Return the median element of a strided sample of ``values``, or 0.0 if there are none."""
    sample = np.sort(values[:: len(values) // 64 + 1])
    return sample[len(sample) // 2] if len(sample) else 0.0


def _merge_batch_moments(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    (n_a, mean_a, squares_a, products_a), (n_b, mean_b, squares_b, products_b) = (
        left,
        right,
    )
    n = n_a + n_b
    weight_b = np.divide(n_b, n, out=np.zeros_like(n), where=n > 0)
    delta = mean_b - mean_a
    mean = np.where(n_a > 0, mean_a + delta * weight_b, mean_b)
    squares = squares_a + squares_b + delta * delta * n_a * weight_b
    products = products_a + products_b + delta * delta.T * n_a * weight_b
    return n, mean, squares, products
