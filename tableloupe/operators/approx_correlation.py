"""Approximate correlations that trade a small error for much less computation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, broadcast, col, get

from tableloupe.functions.bins import add_bin_index
from tableloupe.functions.columns import numeric_columns
from tableloupe.operators.correlation import corr_pairs
from tableloupe.operators.rank_statistics import melt_with_target
from tableloupe.operators.reshape import reindex_by_columns
from tableloupe.operators.sketches import quantile_sketch_aggregate


def approx_corr_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``column_x``, ``column_y`` and the approximate Pearson ``corr`` for every pair of the named columns.

    All rows are read in one scan. The matrix products, whose cost is quadratic in the number of columns, use centred
    values in single precision. This halves their cost and is accurate to about four decimal places.
    """
    return corr_pairs(df, names, np.float32).drop("n_pairs")


def approx_kendall_with_target(
    df: DataFrame, target: str, n_bins: int = 128
) -> DataFrame:
    """Estimate Kendall's ``tau``-b between the target and each other numeric column, with the exact pair count ``n``.

    Comparing all pairs of rows is too expensive. One scan sketches the edges of ``n_bins`` quantile bins for both
    variables, a second counts the rows on that grid, and tau is exact for the binned data. Each edge value gets its
    own bin, so ties in ordinal data are preserved and tau is null only if either variable is constant.
    """
    names = numeric_columns(df, exclude=[target])
    pairs_df = melt_with_target(df, target, names)
    probabilities = [i / n_bins for i in range(1, n_bins)]
    bin_cols = {"value": "x", "target": "y"}
    edges_df = pairs_df.groupBy("column_no").agg(
        *(
            array_distinct(
                quantile_sketch_aggregate(name, probabilities, 0.25 / n_bins)
            ).alias(f"{name}_cuts")
            for name in bin_cols
        )
    )
    binned_df = pairs_df.join(broadcast(edges_df), "column_no")
    for name, bin_col in bin_cols.items():
        binned_df = add_bin_index(
            binned_df, name, col(f"{name}_cuts"), len(probabilities), bin_col
        )
        is_bin_edge = get(f"{name}_cuts", col(bin_col) - 1).eqNullSafe(col(name))
        binned_df = binned_df.withColumn(
            bin_col, 2 * col(bin_col) - is_bin_edge.cast("int")
        )
    grid_df = binned_df.groupBy("column_no", "x", "y").count()
    tau_df = grid_df.groupBy("column_no").applyInArrow(
        _kendall_tau_from_grid, "column_no int, n long, tau double"
    )
    return reindex_by_columns(tau_df, names, zero=["n"])


def _kendall_tau_from_grid(cells: pa.Table) -> pa.Table:
    x, y, counts = (cells[name].to_numpy() for name in ("x", "y", "count"))
    grid = np.zeros((x.max() + 1, y.max() + 1))
    grid[x, y] = counts
    smaller_x = np.cumsum(grid, axis=0) - grid
    up_to_y = np.cumsum(smaller_x, axis=1)
    concordant = up_to_y - smaller_x
    discordant = up_to_y[:, -1:] - up_to_y
    untied_x, untied_y = (
        marginal @ (np.cumsum(marginal) - marginal)
        for marginal in (grid.sum(axis=1), grid.sum(axis=0))
    )
    denominator = np.sqrt(untied_x * untied_y)
    tau = (
        np.clip(np.sum(grid * (concordant - discordant)) / denominator, -1, 1)
        if denominator
        else None
    )
    return pa.table(
        {
            "column_no": cells["column_no"][:1],
            "n": [counts.sum()],
            "tau": pa.array([tau], pa.float64()),
        }
    )
