"""Summary statistics per column and per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from tableloupe.functions.arithmetic import percent, weighted_mean
from tableloupe.functions.cells import all_finite, finite, is_present, number
from tableloupe.functions.columns import column, numeric_columns, quoted
from tableloupe.operators.boxes import QUARTILES
from tableloupe.operators.distribution import Distribution, contains_quantile_position
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.lookup import Lookup


def group_mean(df: DataFrame, by: str) -> DataFrame:
    """Return the per-group mean of each numeric column other than ``by``, sorted by key.

    Rows with a missing key are dropped, and missing values are ignored independently for each column. An infinite
    value makes the mean infinite; a mix of positive and negative infinity makes it null.
    """
    names = numeric_columns(df, exclude=[by])
    means = array(*(avg(number(df, name)) for name in names)).alias("means")
    groups = (
        df.filter(is_present(df, by))
        .groupBy(column(df, by).alias("key"))
        .agg(means)
        .orderBy("key")
    )
    return groups.selectExpr(
        "key", *(f"nanvl(means[{i}], NULL)" for i in range(len(names)))
    ).toDF(by, *names)


def column_summary(df: DataFrame) -> DataFrame:
    """Return summary statistics for each numeric column.

    Includes counts of finite, missing and infinite values, mean, standard deviation, min, max and exact quartiles.
    """
    names = numeric_columns(df)
    distribution = Distribution.zoomed(
        melt(df, names, number),
        ["column_no"],
        matters=contains_quantile_position(QUARTILES.values()),
        centre=expr("if(min(value) < max(value), avg(value), min(value))"),
        variance=expr("if(min(value) < max(value), var_pop(value), 0)"),
    )
    quartiles_per_column = broadcast(distribution.quantiles(**QUARTILES).drop("n"))
    counts = distribution.counts.join(quartiles_per_column, "column_no", "left")
    is_finite = all_finite(counts, "value")
    weight = when(is_finite, col("n"))
    # The median is within one standard deviation of the mean, so centering on it avoids catastrophic cancellation.
    offset = col("centre") - col("median")
    n = F.sum(weight)
    mean_offset = weighted_mean(offset, weight)
    sum_of_squares = (
        F.sum((col("variance") + offset * offset) * weight)
        - n * mean_offset * mean_offset
    )
    stats = counts.groupBy("column_no").agg(
        n.alias("n"),
        F.sum(when(col("value").isNull(), col("n"))).alias("n_missing"),
        F.sum(when(F.abs("value") == math.inf, col("n"))).alias("n_infinite"),
        (F.max("median") + mean_offset).alias("mean"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("stddev"),
        F.min(when(is_finite, col("value"))).alias("min_value"),
        *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
        F.max(when(is_finite, col("highest"))).alias("max_value"),
    )
    return reindex_by_columns(stats, names, zero=["n", "n_missing", "n_infinite"])


def percent_of_total(df: DataFrame, name: str, by: str) -> DataFrame:
    """Add ``group_pct`` and ``total_pct``: each finite value as a percentage of its group total and the grand total."""
    keyed_df = df.withColumn("__key", when(is_present(df, by), column(df, by)))
    value = finite(df, name)
    sums = keyed_df.groupBy("__key").agg(
        F.sum(value).alias("__sum"), count("*").alias("__rows")
    )
    group_totals = Lookup(sums, ["__key"], weight="__rows")
    total = lit(group_totals.figures.agg(F.sum("__sum")).first()[0])
    return group_totals.attach(keyed_df, "left").select(
        *map(quoted, df.columns),
        percent(value, "__sum").alias("group_pct"),
        percent(value, total).alias("total_pct"),
    )
