"""Pearson correlations. Each pair uses the rows where both columns are finite, and is null if either is constant."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tableloupe.functions.cells import all_finite, finite, is_present, number
from tableloupe.functions.columns import column, lookup_column_name, numeric_columns
from tableloupe.operators.boxes import BoxPlot
from tableloupe.operators.moments import (
    merge_moments,
    moment_aggregates,
    pair_moments,
    pearson,
)
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.small import rank_small_df, create_small_df


def target_moments(
    df: DataFrame, target: str, names: Sequence[str], **keys: Column
) -> DataFrame:
    """Compute each named column's moments with the target, per ``column_no`` and ``keys``. Supports streaming."""
    long_df = melt(
        df.filter(all_finite(df, target)),
        names,
        finite,
        target=number(df, target),
        **keys
    )
    pairs = long_df.selectExpr(
        *keys, "column_no", "value AS x", "if(value IS NULL, NULL, target) AS y"
    )
    return pairs.groupBy(*keys, "column_no").agg(*moment_aggregates(col("x"), col("y")))


def correlations_from_moments(moments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``corr`` and ``n_pairs`` for each named column, given moments per ``column_no``."""
    stats = moments.select(
        "column_no", pearson().alias("corr"), col("n").alias("n_pairs")
    )
    return reindex_by_columns(stats, names, zero=["n_pairs"])


def corr_with_target(
    df: DataFrame, target: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Correlate each numeric (or named) column with the target, returning ``corr``, ``n_pairs`` and ``position``.

    ``position`` ranks by signed correlation ascending, with nulls last and ties broken by column name.
    """
    names = numeric_columns(df) if names is None else names
    corr = col("corr")
    is_self_corr = (col("column_name") == target) & corr.isNotNull()
    stats = correlations_from_moments(target_moments(df, target, names), names)
    stats = stats.withColumn("corr", when(is_self_corr, 1.0).otherwise(corr))
    # Round so that floating-point noise does not affect the order of equal correlations.
    return rank_small_df(stats, corr.isNull(), F.round(corr, 13), "column_name")


def corr_by_group(df: DataFrame, target: str, by: str) -> DataFrame:
    """Correlate all other numeric columns with the target within each group, returning ``corr`` and ``n_pairs``."""
    names = numeric_columns(df, exclude=[target, by])
    moments = target_moments(
        df.filter(is_present(df, by)), target, names, key=column(df, by)
    )
    return moments.select(
        col("key").alias(by),
        lookup_column_name(names).alias("column_name"),
        pearson().alias("corr"),
        col("n").alias("n_pairs"),
    )


def corr_without_outliers(
    df: DataFrame, target: str, by: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute correlations with the target, with and without the target's box-plot outliers per ``by`` group.

    A single scan computes moments for inliers and outliers separately; merging them gives the moments for all rows.
    """
    names = numeric_columns(df, exclude=[target])
    flagged_df = BoxPlot(df, target, by, iqr_multiplier).fences.mark(df, target, by)
    partials = target_moments(
        flagged_df, target, names, is_inner=col("__side").isNull()
    )
    inlier_exprs = {"n_inner": col("n"), "corr_inner": pearson()}
    inlier_aggs = (
        F.max(when(col("is_inner"), expr)).alias(name)
        for name, expr in inlier_exprs.items()
    )
    merged = merge_moments(partials, ["column_no"], *inlier_aggs)
    stats = merged.select(
        "column_no", col("n").alias("n_all"), pearson().alias("corr_all"), *inlier_exprs
    )
    return reindex_by_columns(stats, names, zero=["n_all", "n_inner"])


def corr_pairs(
    df: DataFrame, names: Sequence[str] | None = None, precision: type = np.float64
) -> DataFrame:
    """Return ``corr`` and ``n_pairs`` once per pair of distinct columns, with ``column_x < column_y``."""
    return _upper_triangle(df, names, precision).filter("column_x <> column_y")


def corr_matrix(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the full matrix in long format, diagonal included: ``column_x``, ``column_y``, ``corr``, ``n_pairs``."""
    mirror_expr = "explode(array_distinct(array(array(column_x, column_y), array(column_y, column_x)))) AS pair"
    mirrored = _upper_triangle(df, names).selectExpr(mirror_expr, "corr", "n_pairs")
    return mirrored.selectExpr(
        "pair[0] AS column_x", "pair[1] AS column_y", "corr", "n_pairs"
    )


def correlated_groups(
    df: DataFrame, names: Sequence[str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Group columns into connected components, where an edge is an absolute correlation of at least ``threshold``.

    Returns each column's ``group_name`` (the member that sorts first), ``group_size`` and degree ``n_links``. The
    graph has only one node per column, so its edges are collected and the components are built on the driver.
    """
    names = numeric_columns(df) if names is None else names
    edges = (
        corr_pairs(df, names)
        .filter(F.round(F.abs("corr"), 13) >= threshold)
        .select("column_x", "column_y")
    )
    groups = {name: {name} for name in names}
    degrees = dict.fromkeys(names, 0)
    for x, y in edges.collect():
        degrees[x] += 1
        degrees[y] += 1
        if groups[x] is not groups[y]:
            merged = groups[x] | groups[y]
            groups.update(dict.fromkeys(merged, merged))
    rows = [
        (name, min(groups[name]), len(groups[name]), degrees[name]) for name in names
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_name string, group_name string, group_size long, n_links long",
    )


def _upper_triangle(
    df: DataFrame, names: Sequence[str] | None, precision: type = np.float64
) -> DataFrame:
    names = sorted(numeric_columns(df) if names is None else names)
    pairs = [
        (i, j, x, y)
        for (i, x), (j, y) in combinations_with_replacement(enumerate(names), 2)
    ]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "i long, j long, column_x string, column_y string"
    )
    on_diagonal = (col("i") == col("j")) & (col("sxx") > 0)
    return pairs_df.join(
        pair_moments(df, names, precision).hint("shuffle_hash"), ["i", "j"], "left"
    ).select(
        "column_x",
        "column_y",
        when(on_diagonal, 1.0).otherwise(pearson()).alias("corr"),
        zeroifnull(F.round("n").cast("long")).alias("n_pairs"),
    )
