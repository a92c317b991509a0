"""Statistics based on exact ranks, which are robust to long tails and data entry errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from tableloupe.functions.arithmetic import percent
from tableloupe.functions.cells import all_finite, finite, number
from tableloupe.functions.columns import lookup_column_name, numeric_columns, quoted
from tableloupe.operators.distribution import Distribution
from tableloupe.operators.moments import pearson
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.lookup import Lookup


def melt_with_target(df: DataFrame, target: str, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns to ``column_no``, ``value`` and ``target``, keeping only finite value-target pairs."""
    long_df = melt(
        df.filter(all_finite(df, target)), names, finite, target=number(df, target)
    )
    return long_df.filter(col("value").isNotNull())


def rank_corr_with_target(df: DataFrame, target: str) -> DataFrame:
    """Compute Spearman's ``rank_corr`` and ``n_pairs`` between the target and all other numeric columns.

    Each pair is ranked over only the rows where both columns are finite, and ties get their average rank. The input
    rows are never sorted: one scan ranks the distinct target values for all columns at once, and a second sums
    those ranks per distinct value of each column.
    """
    names = numeric_columns(df, exclude=[target])
    valid_df = df.filter(all_finite(df, target)).select(
        number(df, target).alias("__target"), *map(quoted, names)
    )
    ranked_df = _target_ranks(valid_df, names).attach(valid_df)
    long_df = melt(ranked_df, names, finite, ranks=col("__ranks")).filter(
        col("value").isNotNull()
    )
    y = get("ranks", col("column_no"))
    cumulative_counts = Distribution.of(
        long_df, ["column_no"], sum_y=F.sum(y), sum_yy=F.sum(y * y)
    ).cumulative()
    x = _centred_rank("n")
    sums = cumulative_counts.groupBy("column_no").agg(
        F.sum("n").alias("n_pairs"),
        F.sum(x * x * col("n")).alias("sxx"),
        F.sum("sum_yy").alias("syy"),
        F.sum(x * col("sum_y")).alias("sxy"),
    )
    return reindex_by_columns(
        sums.select("column_no", pearson().alias("rank_corr"), "n_pairs"),
        names,
        zero=["n_pairs"],
    )


def target_by_quantile(
    df: DataFrame, target: str, names: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the target mean per quantile bin (``band``) of each named column, to reveal nonlinear relationships.

    Tied values share a bin, so some bins may be absent. Also returns ``n``, ``min_value`` and ``max_value``.
    """
    first_bin = expr(f"1 + ({n_bins:d} * n_below) div n_total")
    last_bin = expr(f"1 + ({n_bins:d} * (n_below + n - 1)) div n_total")
    pairs = melt_with_target(df, target, names)
    distribution = Distribution.zoomed(
        pairs, ["column_no"], first_bin < last_bin, target_sum=F.sum("target")
    )
    stats = (
        distribution.cumulative()
        .groupBy("column_no", first_bin.alias("band"))
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("min_value"),
            F.max("highest").alias("max_value"),
            (F.sum("target_sum") / F.sum("n")).alias("mean_target"),
        )
    )
    return stats.select(
        lookup_column_name(names).alias("column_name"), *stats.columns[1:]
    )


def compare_tables(
    left: DataFrame, right: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Compare the distributions of the columns that are numeric in both tables, as a check before a union.

    Returns each table's ``<label>_missing_pct`` and ``<label>_mean``, and ``ks_distance``: the exact maximum distance
    between the two empirical CDFs of the finite values (the Kolmogorov-Smirnov statistic).
    """
    right_names = set(numeric_columns(right))
    names = [name for name in numeric_columns(left) if name in right_names]
    long_df = melt(left, names, number, in_a=lit(True)).union(
        melt(right, names, number, in_a=lit(False))
    )
    sides = {"a": col("in_a"), "b": ~col("in_a")}
    counts = {side: count_if(in_side) for side, in_side in sides.items()}
    sums = {
        f"{side}_sum": F.sum(when(in_side, finite(long_df, "value")))
        for side, in_side in sides.items()
    }

    cdf_before = {
        side: expr(f"try_divide({side}_below, {side}_total)") for side in sides
    }
    cdf_after = {
        side: expr(f"try_divide({side}_below + {side}, {side}_total)") for side in sides
    }
    cdf_diff = F.abs(cdf_after["a"] - cdf_after["b"])
    # Within a bucket, the CDF difference is largest when all of one table's values sort first.
    upper_bound = greatest(
        cdf_after["a"] - cdf_before["b"], cdf_after["b"] - cdf_before["a"]
    )
    may_contain_max = upper_bound > F.max(cdf_diff).over(
        Window.partitionBy("column_no")
    )
    distribution = Distribution.zoomed(
        long_df, ["column_no"], may_contain_max, list(sides), **counts, **sums
    )

    n_missing = {side: expr(f"sum(if(value IS NULL, {side}, 0))") for side in sides}
    n_finite = {side: expr(f"sum(if({side}_sum IS NULL, 0, {side}))") for side in sides}
    summary = distribution.counts.groupBy("column_no").agg(
        *(
            percent(n_missing[side], F.sum(side)).alias(f"{side}_missing_pct")
            for side in sides
        ),
        *(
            try_divide(F.sum(f"{side}_sum"), n_finite[side]).alias(f"{side}_mean")
            for side in sides
        ),
    )
    ks_distances = (
        distribution.cumulative(*sides)
        .groupBy("column_no")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
    stats = reindex_by_columns(
        summary.join(broadcast(ks_distances), "column_no", "left"), names
    )
    output_cols = [
        f"{label}_{metric}" for metric in ("missing_pct", "mean") for label in labels
    ]
    return stats.toDF("column_name", *output_cols, "ks_distance")


def _target_ranks(df: DataFrame, names: Sequence[str]) -> Lookup:
    """Build a lookup from ``__target`` to ``__ranks``, its centered rank among each named column's finite rows."""
    counts = {f"n{i}": count(col(f"c{i}")) for i in range(len(names))}
    finite_cols = (finite(df, name).alias(f"c{i}") for i, name in enumerate(names))
    targets = Distribution.of(
        df.select(col("__target").alias("value"), *finite_cols), **counts
    ).cumulative(*counts)
    ranks = array(*map(_centred_rank, counts)).alias("__ranks")
    ranks_df = targets.select(
        col("value").alias("__target"), col("n").alias("__rows"), ranks
    )
    return Lookup(ranks_df, ["__target"], weight="__rows")


def _centred_rank(weight: str) -> Column:
    """Return a value's average rank, centered on zero. These sum to zero, so their products need no centering."""
    return expr(f"{weight}_below + ({weight} - {weight}_total) / 2")
