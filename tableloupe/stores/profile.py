"""A persisted column profile, updated incrementally from each batch."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tableloupe.functions.cells import finite, number
from tableloupe.functions.columns import numeric_columns
from tableloupe.operators.moments import merge_moments, moment_aggregates, pearson
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.small import create_small_df
from tableloupe.stores.revisions import RevisionStore

_STATE_SCHEMA = """
    delivery string, column_name string, n_rows long, n_present long, n_finite long, total double,
    min_value double, max_value double, n long, mean_x double, mean_y double, sxx double, syy double, sxy double
"""


class ProfileStore:
    """Tracks counts, means, min/max and target correlations for a table that arrives in named batches (deliveries).

    The store holds one row of mergeable statistics per batch and numeric column. An update writes only its own
    batch's statistics, so earlier batches are not reprocessed and an interrupted update leaves the profile unchanged.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, target: str):
        self._spark = spark
        self._stored = RevisionStore(spark, path)
        self._target = target

    def update(self, batch_name: str, df: DataFrame) -> None:
        """Upsert a batch's statistics, replacing any earlier batch with the same name."""
        self._stored.write(
            self._statistics(df).withColumn("delivery", lit(batch_name)), "delivery"
        )

    def deliveries(self) -> list[str]:
        """Return the sorted names of the batches ingested so far."""
        return sorted(
            name for (name,) in self._state().select("delivery").distinct().collect()
        )

    def read(self) -> DataFrame:
        """Return ``missing_count``, ``n``, ``mean``, ``min_value``, ``max_value`` and ``corr`` per ``column_name``.

        As in a union by name, if a batch lacks a column, its rows count as missing values in that column.
        """
        state_df = self._state()
        merged_df = merge_moments(
            state_df,
            ["column_name"],
            *(F.sum(name).alias(name) for name in ("n_present", "n_finite", "total")),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        n_rows = (
            state_df.groupBy("delivery")
            .agg(F.max("n_rows").alias("n_rows"))
            .agg(F.sum("n_rows"))
            .scalar()
        )
        is_self_correlation = (
            col("column_name") == self._target
        ) & pearson().isNotNull()
        return merged_df.select(
            "column_name",
            (n_rows - col("n_present")).alias("missing_count"),
            col("n_finite").alias("n"),
            try_divide("total", "n_finite").alias("mean"),
            "min_value",
            "max_value",
            when(is_self_correlation, 1.0).otherwise(pearson()).alias("corr"),
        )

    def _state(self) -> DataFrame:
        return (
            self._stored.read()
            if self._stored.exists()
            else create_small_df(self._spark, [], _STATE_SCHEMA)
        )

    def _statistics(self, df: DataFrame) -> DataFrame:
        numeric_cols = numeric_columns(df)
        target = (
            finite(df, self._target)
            if self._target in df.columns
            else lit(None).cast("double")
        )
        melted_df = melt(df, numeric_cols, number, target=target)
        value = finite(melted_df, "value")
        is_valid_pair = value.isNotNull() & col("target").isNotNull()
        stats_df = melted_df.groupBy("column_no").agg(
            count("*").alias("n_rows"),
            count("value").alias("n_present"),
            count(value).alias("n_finite"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *moment_aggregates(
                when(is_valid_pair, value), when(is_valid_pair, col("target"))
            ),
        )
        return reindex_by_columns(
            stats_df, numeric_cols, zero=["n_rows", "n_present", "n_finite", "n"]
        )
