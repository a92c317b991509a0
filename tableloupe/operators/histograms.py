"""Histogram bin counts. Each takes one scan for the range and one for the counts, with map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from tableloupe.functions.arithmetic import percent
from tableloupe.functions.bins import Bins, add_bin_index
from tableloupe.functions.cells import all_finite, finite, is_present, number
from tableloupe.functions.columns import column, lookup_column_name, numeric_columns
from tableloupe.operators.reshape import melt
from tableloupe.plans.small import create_small_df


def fit_bins(df: DataFrame, exprs: Sequence[Column], n_bins: int) -> list[Bins]:
    """Fit bins spanning each expression's minimum to maximum, all in a single scan."""
    mins, maxes = df.agg(array(*map(F.min, exprs)), array(*map(F.max, exprs))).first()
    return [Bins.spanning(low, high, n_bins) for low, high in zip(mins, maxes)]


def histogram(df: DataFrame, name: str, bins: int = 60) -> DataFrame:
    """Return ``bin``, ``lower_edge``, ``upper_edge`` and ``n`` for one column, including empty bins.

    Missing values are excluded. An infinite value raises an error, because no finite bin can contain it.
    """
    return histogram_with_bins(df, name, *fit_bins(df, [number(df, name)], bins))


def histogram_with_bins(df: DataFrame, name: str, bins: Bins) -> DataFrame:
    """Compute a :func:`histogram` in a single scan, using precomputed bins."""
    values = df.filter(is_present(df, name)).select(number(df, name).alias("value"))
    return _explode_bins(
        _counts_per_bin(bins.assign(values, "value")), bins.edge_array, bins.count
    )


def histogram_by_group(df: DataFrame, name: str, by: str, bins: int = 60) -> DataFrame:
    """Compute a histogram of each group's finite values on shared bins, with each bin's ``group_pct``."""
    valid_df = df.filter(all_finite(df, name) & is_present(df, by))
    values = valid_df.select(
        column(df, by).alias("key"), number(df, name).alias("value")
    )
    (fitted_bins,) = fit_bins(values, [col("value")], bins)
    counts = _counts_per_bin(fitted_bins.assign(values, "value"), "key")
    histogram_df = _explode_bins(counts, fitted_bins.edge_array, bins, "key", "total")
    return (
        histogram_df.withColumn("group_pct", percent("n", "total"))
        .drop("total")
        .withColumnRenamed("key", by)
    )


def histogram_per_column(df: DataFrame, bins: int = 60) -> DataFrame:
    """Compute a histogram of each numeric column's finite values over that column's own range."""
    names = numeric_columns(df)
    long_df = melt(df, names, finite).filter(col("value").isNotNull())
    fitted_bins = fit_bins(df, [finite(df, name) for name in names], bins)
    rows = [
        (column_no, col_bins.edges, col_bins.edges[1:-1])
        for column_no, col_bins in enumerate(fitted_bins)
    ]
    edges = create_small_df(
        df.sparkSession, rows, "column_no int, edges array<double>, cuts array<double>"
    )
    # Both broadcast DataFrames are small: one row per column.
    binned_df = add_bin_index(
        long_df.join(broadcast(edges), "column_no"),
        "value",
        col("cuts"),
        bins - 1,
        "bin",
    )
    counts = edges.join(
        broadcast(_counts_per_bin(binned_df, "column_no")), "column_no", "left"
    )
    return _explode_bins(
        counts.withColumn("column_name", lookup_column_name(names)),
        col("edges"),
        bins,
        "column_name",
    )


def density_grid(df: DataFrame, x: str, y: str, bins: int = 60) -> DataFrame:
    """Compute a 2D histogram: ``x_bin``, ``y_bin``, their lower edges and ``n``. Empty cells are omitted."""
    points = df.filter(all_finite(df, x, y)).select(
        number(df, x).alias("x"), number(df, y).alias("y")
    )
    x_bins, y_bins = fit_bins(points, [col("x"), col("y")], bins)
    counts = (
        y_bins.assign(x_bins.assign(points, "x", "x_bin"), "y", "y_bin")
        .groupBy("x_bin", "y_bin")
        .count()
    )
    return counts.select(
        col("x_bin").cast("long"),
        col("y_bin").cast("long"),
        get(x_bins.edge_array, "x_bin").alias("x_from"),
        get(y_bins.edge_array, "y_bin").alias("y_from"),
        col("count").alias("n"),
    )


def _counts_per_bin(binned_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, with its ``total`` and a ``counts`` map from each non-empty bin to its row count."""
    bin_counts = binned_df.groupBy(*keys, "bin").count()
    counts_map = map_from_entries(collect_list(struct("bin", "count")))
    return bin_counts.groupBy(*keys).agg(
        counts_map.alias("counts"), F.sum("count").alias("total")
    )


def _explode_bins(
    counts: DataFrame, edges: Column, bins: int, *passthrough_cols: str
) -> DataFrame:
    bin_idx = col("bin")
    return counts.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        *passthrough_cols,
        bin_idx.cast("long"),
        get(edges, bin_idx).alias("lower_edge"),
        get(edges, bin_idx + 1).alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_idx)).alias("n"),
    )
