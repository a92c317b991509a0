"""Missing value handling and duplicate key detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    when,
)

from tableloupe.functions.cells import (
    all_finite,
    to_comparable,
    is_missing,
    is_present,
    number,
    nan_to_null,
)
from tableloupe.functions.columns import column, quoted
from tableloupe.functions.constants import constant_array
from tableloupe.operators.distribution import Distribution
from tableloupe.operators.missing import drop_missing, missing_count_aggregates
from tableloupe.plans.lookup import Lookup
from tableloupe.plans.small import create_small_df


@dataclass(frozen=True)
class CompleteCases:
    """Result of complete-case selection.

    ``table`` has no missing values. ``costs`` holds ``missing_count``, ``is_kept`` and ``n_sole_gap`` for each input
    column.
    """

    table: DataFrame
    costs: DataFrame


def select_complete_cases(
    df: DataFrame, max_missing_fraction: float = 0.5
) -> CompleteCases:
    """Drop columns missing in more than ``max_missing_fraction`` of rows, then rows that still have a missing value.

    ``n_sole_gap`` counts the rows that were dropped because of that column alone.
    """
    n_rows, missing_counts = df.agg(*missing_count_aggregates(df, df.columns)).first()
    column_stats = [
        (name, n, n <= max_missing_fraction * n_rows)
        for name, n in zip(df.columns, missing_counts)
    ]
    kept_columns = [name for name, _, is_kept in column_stats if is_kept]

    flags = df.select(
        array(*(is_missing(df, name) for name in kept_columns))
        .cast("array<boolean>")
        .alias("gaps")
    )
    bounds = flags.selectExpr(
        "array_position(gaps, true) AS first",
        "array_position(reverse(gaps), true) AS from_end",
    )
    single_missing = (
        bounds.filter(col("first") + col("from_end") == len(kept_columns) + 1)
        .groupBy("first")
        .count()
    )
    column_name = element_at(
        constant_array(kept_columns, "string"), col("first").cast("int")
    ).alias("column_name")
    single_missing_per_column = broadcast(
        single_missing.select(column_name, col("count").alias("n_sole_gap"))
    )
    stats_df = create_small_df(
        df.sparkSession,
        column_stats,
        "column_name string, missing_count long, is_kept boolean",
    )
    costs = stats_df.join(single_missing_per_column, "column_name", "left").fillna(
        0, "n_sole_gap"
    )
    return CompleteCases(
        drop_missing(df, *kept_columns).select(*map(quoted, kept_columns)), costs
    )


def fill_with_group_median(df: DataFrame, name: str, by: str) -> DataFrame:
    """Impute missing values in a numeric column with the exact group median, falling back to the table median.

    The column is cast to double. ``filled_from`` records the source of each value: 'own', the name of the grouping
    column, 'table', or 'none' if the table has no finite value.
    """
    original = number(df, name)
    values = df.filter(all_finite(df, name)).select(
        nan_to_null(df, by).alias("__key"), original.alias("value")
    )
    per_group = Distribution.of(values, ["__key"])
    pooled = Distribution(per_group.counts.groupBy("value").agg(F.sum("n").alias("n")))
    table_median = lit(pooled.median())
    medians = Lookup(
        per_group.quantiles(median=0.5).select(
            "__key", col("median").alias("__median")
        ),
        ["__key"],
    )

    # Only rows with a missing value get a join key, so other rows are never shuffled.
    joined = medians.attach(
        df.withColumn("__key", when(original.isNull(), nan_to_null(df, by))), "left"
    )
    sources = [("own", original), (by, col("__median")), ("table", table_median)]
    filled = coalesce(*(value for _, value in sources))
    source = coalesce(
        *(when(value.isNotNull(), label) for label, value in sources), lit("none")
    )
    return joined.withColumns({name: filled, "filled_from": source}).drop(
        "__key", "__median"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its ``n_rows``, ``n_versions`` (distinct rows) and ``differing_columns``.

    Null and NaN are treated as equal. Keys are counted first, so full rows are compared only for duplicate keys, and
    exact duplicates are aggregated before the shuffle.
    """
    names = sorted(name for name in df.columns if name != key)
    aliases = [f"c{i}" for i in range(len(names))]
    keyed_df = df.filter(is_present(df, key)).select(
        column(df, key), *(to_comparable(df, name) for name in names)
    )
    keyed_df = keyed_df.toDF("key", *aliases)
    duplicate_keys = Lookup(
        keyed_df.groupBy("key").count().filter(col("count") > 1),
        ["key"],
        weight="count",
    )
    versions = (
        duplicate_keys.attach(keyed_df)
        .groupBy("key", *aliases)
        .agg(count("*").alias("copies"))
    )
    differing_columns = (
        when(_has_conflicting_values(alias), name)
        for alias, name in zip(aliases, names)
    )
    key_stats = versions.groupBy("key").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return key_stats.withColumnRenamed("key", key)


def _has_conflicting_values(name: str) -> Column:
    """Return an aggregate that checks whether a column holds two distinct values, or a value and a null."""
    return expr(
        f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) <> max({name}))"
    )
