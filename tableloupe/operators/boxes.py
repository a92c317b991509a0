"""Box plot statistics and outlier detection using Tukey's fences.

Only finite values with a group key are included. The fences lie ``iqr_factor`` times the interquartile range outside
the quartiles, and an outlier lies strictly outside them. A whisker ends at the most extreme value within its fence,
but never inside the box. Output column names that collide with input columns get a trailing underscore.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tableloupe.functions.cells import all_finite, category, finite, is_present, number
from tableloupe.functions.columns import (
    column,
    make_unique_name,
    lookup_column_name,
    numeric_columns,
    quoted,
)
from tableloupe.operators.distribution import Distribution, contains_quantile_position
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.lookup import Lookup

BOX_STAT_NAMES = (
    "n",
    "q1",
    "median",
    "q3",
    "lower_whisker",
    "upper_whisker",
    "n_outliers",
)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


class BoxPlot:
    """The exact box plot of one column per group. Statistics and outliers share one scan for the quartiles."""

    def __init__(self, df: DataFrame, name: str, by: str, iqr_factor: float = 1.5):
        self._df, self._name, self._by = df, name, by
        self._values = Distribution.of(select_grouped_values(df, name, by), ["key"])
        self.fences = Fences(
            with_fences(self._values.quantiles(**QUARTILES), iqr_factor)
        )

    def stats(self) -> DataFrame:
        """Return one row per group, ordered by key, with the columns in ``BOX_STAT_NAMES``."""
        return _format_box_stats(self.fences.box_figures(self._values.counts), self._by)

    def outliers(self) -> DataFrame:
        """Return the input rows outside their group's fences, with ``side`` set to 'low' or 'high'."""
        outliers_df = self.fences.outliers(self._df, self._name, self._by).drop(
            "__fence"
        )
        return outliers_df.withColumnRenamed(
            "__side", make_unique_name("side", self._df.columns)
        )


class Fences:
    """A lookup of quartiles and fences per ``key`` that can be joined to a batch or streaming DataFrame."""

    def __init__(self, table: DataFrame):
        lookup_df = table.select(
            col("key").alias("__key"), struct(*table.drop("key").columns).alias("__box")
        )
        self._lookup = Lookup(lookup_df, ["__key"], weight="__box.n")

    @property
    def table(self) -> DataFrame:
        return self._lookup.figures.select(col("__key").alias("key"), "__box.*")

    def mark(self, df: DataFrame, name: str, by: str, how: str = "left") -> DataFrame:
        """Add ``__side`` and ``__fence``, the side and value of the crossed fence. Both are null for non-outliers."""
        value = finite(df, name)
        lower = col("__box.lower_fence")
        upper = col("__box.upper_fence")
        return self._lookup.attach(df.withColumn("__key", column(df, by)), how).select(
            *map(quoted, df.columns),
            when(value < lower, "low").when(value > upper, "high").alias("__side"),
            when(value < lower, lower).when(value > upper, upper).alias("__fence"),
        )

    def outliers(self, df: DataFrame, name: str, by: str) -> DataFrame:
        """Return the rows outside the fences, with the columns added by :meth:`mark`."""
        return self.mark(df.filter(all_finite(df, name)), name, by, "inner").filter(
            col("__side").isNotNull()
        )

    def box_figures(self, counts_df: DataFrame) -> DataFrame:
        """Compute the ``BOX_STAT_NAMES`` columns per key from a frequency table of ``key``, ``value`` and ``n``."""
        joined_df = self._lookup.attach(
            counts_df.select(
                col("key").alias("__key"), "value", col("n").alias("times")
            )
        )
        return _aggregate_box_stats(
            joined_df.select(col("__key").alias("key"), "value", "times", "__box.*"),
            ["key"],
        )


def box_stats(df: DataFrame, name: str, by: str, iqr_factor: float = 1.5) -> DataFrame:
    """Compute the exact box plot statistics (``BOX_STAT_NAMES``) of a column per group."""
    return BoxPlot(df, name, by, iqr_factor).stats()


def box_outliers(
    df: DataFrame, name: str, by: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Return the input rows outside their group's fences, with ``side`` set to 'low' or 'high'."""
    return BoxPlot(df, name, by, iqr_factor).outliers()


def approx_box_stats(
    df: DataFrame,
    name: str,
    by: str,
    iqr_factor: float = 1.5,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Like :func:`box_stats`, but with approximate quartiles whose ranks are off by at most ``rank_error`` * n.

    Only sketches are shuffled, regardless of how many distinct values a group has. Whiskers and outlier counts are
    exact for the quartiles returned.
    """
    values_df = select_grouped_values(df, name, by)
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartile_cols = (
        approx_quartiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)
    )
    fences = Fences(
        with_fences(
            values_df.groupBy("key").agg(count("*").alias("n"), *quartile_cols),
            iqr_factor,
        )
    )
    return _format_box_stats(fences.box_figures(values_df.withColumn("n", lit(1))), by)


def box_stats_per_category(
    df: DataFrame, name: str, group_cols: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute a column's exact box plot statistics for every ``category`` of each grouping column, in one scan."""
    keys = ["column_no", "category"]
    melted_df = melt(
        df.filter(all_finite(df, name)), group_cols, category, measure=number(df, name)
    )
    values_df = melted_df.filter(col("value").isNotNull()).selectExpr(
        "column_no", "value AS category", "measure AS value"
    )
    distribution = Distribution.of(values_df, keys)
    fence_lookup = Lookup(
        with_fences(distribution.quantiles(**QUARTILES), iqr_factor), keys, weight="n"
    )
    stats_df = _aggregate_box_stats(
        fence_lookup.attach(distribution.counts.withColumnRenamed("n", "times")), keys
    )
    return stats_df.select(
        lookup_column_name(group_cols).alias("column_name"), "category", *BOX_STAT_NAMES
    )


def outliers_per_column(df: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Return ``n``, the fences and the outlier counts ``n_low`` and ``n_high`` per integer, float or decimal column."""
    names = numeric_columns(df, booleans=False)
    melted_df = melt(df, names, finite).filter(col("value").isNotNull())
    quartiles_df = Distribution.zoomed(
        melted_df, ["column_no"], contains_quantile_position([0.25, 0.75])
    ).quantiles(q1=0.25, q3=0.75)
    fences_df = broadcast(with_fences(quartiles_df, iqr_factor))
    stats_df = (
        melted_df.join(fences_df, "column_no")
        .groupBy("column_no")
        .agg(
            *(first(stat).alias(stat) for stat in ("n", "lower_fence", "upper_fence")),
            count_if(col("value") < col("lower_fence")).alias("n_low"),
            count_if(col("value") > col("upper_fence")).alias("n_high"),
        )
    )
    return reindex_by_columns(stats_df, names, zero=["n", "n_low", "n_high"])


def select_grouped_values(df: DataFrame, name: str, by: str) -> DataFrame:
    """Select ``key`` and ``value`` from the rows that have both a group key and a finite value."""
    valid_df = df.filter(all_finite(df, name) & is_present(df, by))
    return valid_df.select(column(df, by).alias("key"), number(df, name).alias("value"))


def with_fences(quartiles_df: DataFrame, iqr_factor: float) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3`` columns."""
    margin = (col("q3") - col("q1")) * iqr_factor
    return quartiles_df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def _format_box_stats(stats_df: DataFrame, by: str) -> DataFrame:
    return stats_df.orderBy("key").toDF(
        by, *(make_unique_name(stat, [by]) for stat in BOX_STAT_NAMES)
    )


def _aggregate_box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = col("value")
    is_low = value < col("lower_fence")
    is_high = value > col("upper_fence")
    return df.groupBy(*keys).agg(
        *(F.max(stat).alias(stat) for stat in ("n", *QUARTILES)),
        least(F.min(when(~is_low, value)), F.max("q1")).alias("lower_whisker"),
        greatest(F.max(when(~is_high, value)), F.max("q3")).alias("upper_whisker"),
        F.sum(when(is_low | is_high, col("times")).otherwise(0)).alias("n_outliers"),
    )
