"""Approximate profiling with mergeable sketches, using one scan and a shuffle size independent of the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tableloupe.functions.cells import to_comparable, finite, is_present
from tableloupe.functions.columns import (
    column,
    lookup_column_name,
    numeric_columns,
    string_columns,
)
from tableloupe.operators.reshape import reindex_by_columns, melt

# Sketches are first merged in batches of this many tasks, so that no single task has to merge them all.
_TASKS_PER_MERGE = 256


def quantile_sketch_aggregate(
    name: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that computes an array of approximate quantiles of a double column.

    Each estimate is an input value, and the group must have at least one value. With 99% confidence, a rank is off by
    at most ``rank_error`` * n (Karnin, Lang and Liberty 2016).
    """
    # Apache DataSketches gives the rank error as 2.296 / k ** 0.9723 for a sketch of size k.
    sketch_size = math.ceil((2.296 / rank_error) ** (1 / 0.9723))
    sketch = kll_sketch_agg_double(name, sketch_size)
    return kll_sketch_get_quantile_double(
        sketch, F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    )


def approx_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each integer, float or decimal column.

    Returns one row per column and ``pct``, with the exact count ``n`` of finite values and an ``estimate``. The
    estimate is an input value within the ``rank_error`` described in :func:`quantile_sketch_aggregate`.
    """
    names = numeric_columns(df, booleans=False)
    estimates = quantile_sketch_aggregate(
        "value", [pct / 100 for pct in percentiles], rank_error
    )
    long_df = melt(df, names, finite).filter(col("value").isNotNull())
    stats = long_df.groupBy("column_no").agg(
        count("*").alias("n"), estimates.alias("estimates")
    )
    exploded = reindex_by_columns(stats, names, zero=["n"]).select(
        "*", posexplode(lit(list(percentiles)))
    )
    return exploded.selectExpr(
        "column_name", "bigint(col) AS pct", "n", "estimates[pos] AS estimate"
    )


def approx_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's exact non-missing count ``n_values`` and approximate distinct count ``n_distinct``.

    A theta sketch keeps the 2 ** ``precision`` smallest hashes. It is exact up to that many values, has a relative
    standard error of 2 ** (-``precision`` / 2) beyond that, and is unaffected by row order or duplicates.
    """
    hash_exprs = (
        when(is_present(df, name), xxhash64(to_comparable(df, name)))
        for name in df.columns
    )
    hashes = df.select(*(expr.alias(f"c{i}") for i, expr in enumerate(hash_exprs)))
    aggs = (
        F.expr(
            f"struct(count({name}) AS n_values, theta_sketch_agg({name}, {precision:d}) AS sketch)"
        )
        for name in hashes.columns
    )
    batches = hashes.withColumn(
        "bundle", floor(spark_partition_id() / _TASKS_PER_MERGE)
    ).groupBy("bundle")
    sketches = batches.agg(array(*aggs).alias("figures")).select(
        posexplode("figures").alias("column_no", "of")
    )
    n_distinct = theta_sketch_estimate(theta_union_agg("of.sketch", precision)).alias(
        "n_distinct"
    )
    merged = sketches.groupBy("column_no").agg(
        F.sum("of.n_values").alias("n_values"), n_distinct
    )
    return reindex_by_columns(merged, df.columns, zero=["n_values", "n_distinct"])


def approx_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return each string column's frequent values: ``value``, ``n_estimate`` and the column's exact ``n_values``.

    Every value with a frequency of at least ``min_support`` among non-null values is reported, and none below half
    that threshold. The frequent-items sketch is sized to keep the frequency error under a quarter of ``min_support``.
    """
    names = string_columns(df)
    top_k = round(2 / min_support)
    max_items_tracked = round(20 / min_support)
    long_df = melt(df, names, column).filter(col("value").isNotNull())
    stats = long_df.groupBy("column_no").agg(
        count("*").alias("n_values"),
        F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
    )
    items = stats.select(
        "column_no", "n_values", inline("top").alias("value", "n_estimate")
    )
    frequent = items.filter(col("n_estimate") >= col("n_values") * (0.75 * min_support))
    return frequent.select(
        lookup_column_name(names).alias("column_name"),
        "value",
        "n_estimate",
        "n_values",
    )
