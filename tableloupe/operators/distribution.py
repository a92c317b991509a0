"""Exact ranks and quantiles within groups of any size.

Spark's exact ``percentile`` holds a group's distinct values in one buffer, and a window sorts a group in one task.
This module first aggregates rows into counts per distinct value, which removes skew from repeated values before any
shuffle. If cardinality is still high, each large group is range-partitioned into slices. A running total is
then the sum of the preceding slices plus a running total within the current slice.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    least,
    lit,
    log,
    signum,
    sort_array,
    zeroifnull,
)

from tableloupe.functions.bins import add_bin_index
from tableloupe.functions.predicates import any_of
from tableloupe.limits import TASK_ROWS
from tableloupe.plans.checkpoints import checkpoint_with_metrics
from tableloupe.plans.lookup import Lookup

# Split points are sampled, so slice sizes vary; a mean well below the task limit keeps the largest slice near it.
_SLICES_PER_TASK_LIMIT = 8
# Cap on the expected number of split points across all groups, which also bounds each group's array of them.
_MAX_SPLIT_POINTS = 65_536
# Bucket width in log space, roughly the maximum relative difference between values in one bucket.
_LOG_BUCKET_WIDTH = 0.002
# Exceeds abs(log(x)) for every positive, finite double.
_LOG_OFFSET = 750
_MAX_LOG_BUCKET = round(2 * _LOG_OFFSET / _LOG_BUCKET_WIDTH)


class Distribution:
    """Checkpointed value counts: one row per group and distinct ``value``, with its frequency ``n``.

    Without keys, all rows form one group.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str] = ()):
        if not keys:
            counts = counts.withColumn("only_group", lit(0))
            keys = ["only_group"]
        self.keys = list(keys)
        self.counts, metrics = checkpoint_with_metrics(counts, size=count("*"))
        self.size: int = metrics["size"]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = (), **aggregates: Column
    ) -> "Distribution":
        """Count the rows of ``df`` per key and ``value``, optionally with additional aggregates."""
        return cls(
            df.groupBy(*keys, "value").agg(*_aggregates_with_count(aggregates)), keys
        )

    @classmethod
    def zoomed(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        matters: Column,
        weights: Sequence[str] = (),
        **aggregates: Column,
    ) -> "Distribution":
        """Like :meth:`of`, but count individual values only in selected buckets, for high-cardinality columns.

        The first scan aggregates narrow log-scale buckets, and the ``matters`` predicate selects which to refine from
        their :meth:`cumulative` ``weights``. The second scan counts and shuffles only the values in those buckets.
        Each remaining bucket stays a single row, with its minimum in ``value`` and its maximum in ``highest``.
        """
        aggs = _aggregates_with_count({"highest": F.max("value"), **aggregates})
        bucketed_df = df.withColumn("stretch", _log_bucket_index(col("value")))
        coarse = cls(
            bucketed_df.groupBy(*keys, "stretch").agg(
                F.min("value").alias("value"), *aggs
            ),
            keys,
        )

        selected = (
            coarse.cumulative(*weights)
            .withColumn("matters", matters)
            .filter("matters AND value < highest")
        )
        lookup = Lookup(
            selected.select(*keys, "stretch", col("n").alias("size")),
            [*keys, "stretch"],
            weight="size",
        )
        refined = lookup.attach(bucketed_df).groupBy(*keys, "value").agg(*aggs)
        unrefined = lookup.attach(coarse.counts, "left").filter("size IS NULL")
        return cls(refined.union(unrefined.select(*refined.columns)), keys)

    @property
    def finite_counts(self) -> DataFrame:
        """The counts of finite values, from which ranks and quantiles are computed."""
        return self.counts.filter(F.abs("value") < math.inf)

    def cumulative(self, *weights: str) -> DataFrame:
        """Return the finite counts with per-group ``<weight>_below`` (sum over smaller values) and ``<weight>_total``.

        ``weights`` names columns of the counts and defaults to ``n``.
        """
        return self._cumulative(weights or ["n"], needed_slices=lit(True))

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return ``n`` and each named quantile per group, linearly interpolated at zero-based position p * (n - 1)."""
        needed_slices = isnull("n_before") | contains_quantile_position(
            probabilities.values(), "n_before", "n_within"
        )
        aggs = (quantile_from_ranks(p).alias(name) for name, p in probabilities.items())
        return (
            self._cumulative(["n"], needed_slices)
            .groupBy(*self.keys)
            .agg(F.max("n_total").alias("n"), *aggs)
        )

    def median(self) -> float | None:
        """Return the median of an ungrouped distribution, or None if it has no finite values."""
        return next((row.median for row in self.quantiles(median=0.5).collect()), None)

    def _cumulative(self, weights: Sequence[str], needed_slices: Column) -> DataFrame:
        use_slices = self.size > TASK_ROWS.of(self.counts.sparkSession)
        counts = (
            self._slices(weights).filter(needed_slices)
            if use_slices
            else self.finite_counts
        )
        window = Window.partitionBy(
            *self.keys, *(["slice"] if use_slices else [])
        ).orderBy("value")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = []
        for weight in weights:
            below = F.sum(weight).over(running_window) - col(weight)
            total = F.sum(weight).over(full_window)
            if use_slices:
                below = below + zeroifnull(f"{weight}_before")
                total = coalesce(f"{weight}_total", total)
            sums += [below.alias(f"{weight}_below"), total.alias(f"{weight}_total")]
        return counts.select(*self.counts.columns, *sums)

    def _slices(self, weights: Sequence[str]) -> DataFrame:
        """Assign the finite counts a ``slice``, adding preceding, within-slice and total sums for split groups."""
        counts = self.finite_counts
        fraction = min(
            _SLICES_PER_TASK_LIMIT / TASK_ROWS.of(counts.sparkSession),
            _MAX_SPLIT_POINTS / self.size,
            1.0,
        )
        splits = (
            counts.sample(fraction, seed=0)
            .groupBy(*self.keys)
            .agg(sort_array(collect_list("value")).alias("cuts"))
        )
        with_splits = Lookup(splits, self.keys).attach(counts, "left")
        sliced_df = add_bin_index(
            with_splits,
            "value",
            col("cuts"),
            math.ceil(2 * fraction * self.size),
            "slice",
        )

        slice_aggs = (F.sum(weight).alias(f"{weight}_within") for weight in weights)
        totals = (
            sliced_df.filter(col("cuts").isNotNull())
            .groupBy(*self.keys, "slice")
            .agg(*slice_aggs)
        )
        group_window = Window.partitionBy(*self.keys)
        sums = {}
        for weight in weights:
            slice_total = col(f"{weight}_within")
            sums[f"{weight}_before"] = (
                F.sum(slice_total).over(group_window.orderBy("slice")) - slice_total
            )
            sums[f"{weight}_total"] = F.sum(slice_total).over(group_window)
        return Lookup(totals.withColumns(sums), [*self.keys, "slice"]).attach(
            sliced_df.drop("cuts"), "left"
        )


def contains_quantile_position(
    probabilities: Iterable[float], start: str = "n_below", size: str = "n"
) -> Column:
    """Check whether ``[start, start + size)`` contains a position needed for a given quantile of ``n_total`` values."""
    positions = map(_quantile_position_sql, probabilities)
    return any_of(
        expr(f"{start} <= ceil({pos}) AND floor({pos}) < {start} + {size}")
        for pos in positions
    )


def quantile_from_ranks(probability: float) -> Column:
    """Build an aggregate that interpolates a quantile from ``value``, ``n_below`` and ``n_total``."""
    pos = _quantile_position_sql(probability)
    low, high = (
        expr(f"max(if(n_below <= {round_fn}({pos}), value, NULL))")
        for round_fn in ("floor", "ceil")
    )
    return low + (high - low) * expr(f"max({pos} - floor({pos}))")


def _quantile_position_sql(probability: float) -> str:
    return f"(n_total - 1) * {float(probability)!r}D"


def _log_bucket_index(value: Column) -> Column:
    """Return a value's log-scale bucket index. Zero, null and each infinity get their own bucket."""
    abs_index = least(
        (log(F.abs(value)) + _LOG_OFFSET) / _LOG_BUCKET_WIDTH, lit(_MAX_LOG_BUCKET)
    )
    return coalesce((signum(value) * abs_index).cast("int"), lit(_MAX_LOG_BUCKET + 1))


def _aggregates_with_count(aggregates: dict[str, Column]) -> list[Column]:
    return [
        count("*").alias("n"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ]
