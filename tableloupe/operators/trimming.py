"""Iterative removal of interquartile range (IQR) outliers until none remain."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableloupe.functions.arithmetic import weighted_mean
from tableloupe.limits import TASK_ROWS
from tableloupe.operators.boxes import select_grouped_values, with_fences
from tableloupe.operators.distribution import Distribution, quantile_from_ranks
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.plans.lookup import Lookup

_TRIM_STATS_SCHEMA = "n_start long, n_kept long, n_passes long, min_value double, max_value double, mean_value double"


def trim_outliers(
    df: DataFrame, name: str, by: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Iteratively remove outliers from each group and summarize the remaining values.

    Returns ``n_start``, ``n_kept``, ``n_passes`` (passes that removed a value), and the min, max and mean per group.

    The table is scanned once to count each distinct value. Groups with few enough distinct values run all passes in a
    single task. Larger groups run one distributed pass at a time until they converge.
    """
    if iqr_factor < 1:
        raise ValueError(
            f"reach must be at least 1, or trimming could eat a whole group; got {iqr_factor}"
        )
    values = Distribution.of(select_grouped_values(df, name, by), ["key"])
    limit = TASK_ROWS.of(df.sparkSession)
    if values.size <= limit:
        return _trim_in_memory(values.counts, iqr_factor).withColumnRenamed("key", by)
    large_groups = Lookup(
        values.counts.groupBy("key").count().where(col("count") > limit),
        ["key"],
        weight="count",
    )
    small_counts = (
        large_groups.attach(values.counts, "left")
        .where(col("count").isNull())
        .drop("count")
    )
    large_distribution = Distribution(
        large_groups.attach(values.counts).drop("count"), ["key"]
    )
    results = [
        _trim_in_memory(small_counts, iqr_factor),
        *_trim_distributed(large_distribution, iqr_factor),
    ]
    return reduce(DataFrame.unionByName, results).withColumnRenamed("key", by)


def _trim_in_memory(counts: DataFrame, iqr_factor: float) -> DataFrame:
    schema = StructType([counts.schema["key"], *StructType.fromDDL(_TRIM_STATS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values, weights = group["value"].to_numpy(), group["n"].to_numpy()
        n_start = weights.sum()
        for n_passes in count():
            cum_counts = np.cumsum(weights)
            ranks = (cum_counts[-1] - 1) * np.array([0.25, 0.75])
            low, high = (
                values[np.searchsorted(cum_counts, fn(ranks), "right")]
                for fn in (np.floor, np.ceil)
            )
            q1, q3 = low + (high - low) * (ranks - np.floor(ranks))
            is_inlier = (values >= q1 - (q3 - q1) * iqr_factor) & (
                values <= q3 + (q3 - q1) * iqr_factor
            )
            if is_inlier.all():
                stats = [
                    n_start,
                    cum_counts[-1],
                    n_passes,
                    values[0],
                    values[-1],
                    np.average(values, weights=weights),
                ]
                return pa.table(
                    [group["key"][:1], *([stat] for stat in stats)], schema=arrow_schema
                )
            values, weights = values[is_inlier], weights[is_inlier]

    return counts.groupBy("key").applyInArrow(trim_group, schema)


def _trim_distributed(
    distribution: Distribution, iqr_factor: float
) -> Iterator[DataFrame]:
    """Yield statistics for the groups that converge in each pass.

    A group's remaining values always form a contiguous range in sort order. Values are therefore ranked once, and each
    pass only updates the range bounds without reshuffling the values.
    """
    ranked = checkpoint(
        distribution.cumulative().withColumnRenamed("n_total", "n_start")
    )
    active_groups = Lookup(_summarize_rank_ranges(ranked), ["key"], weight="n_kept")
    n_passes = 0
    while active_groups.n_keys:
        remaining = active_groups.attach(ranked).where(
            "value BETWEEN min_value AND max_value"
        )
        relative_ranks = remaining.selectExpr(
            "key", "value", "n_below - first_rank AS n_below", "n_kept AS n_total"
        )
        quartiles = relative_ranks.groupBy("key", "n_total").agg(
            quantile_from_ranks(0.25).alias("q1"),
            quantile_from_ranks(0.75).alias("q3"),
            F.min("value").alias("start"),
            F.max("value").alias("end"),
        )
        fences = Lookup(with_fences(quartiles, iqr_factor), ["key"], weight="n_total")
        inliers = fences.attach(ranked).where(
            "value BETWEEN greatest(lower_fence, start) AND least(upper_fence, end)"
        )
        ranges = checkpoint(_summarize_rank_ranges(inliers, "n_start", "n_total"))
        yield ranges.where("n_kept = n_total").withColumn(
            "n_passes", lit(n_passes)
        ).drop("first_rank", "n_total")
        active_groups = Lookup(
            ranges.where("n_kept < n_total").drop("n_start", "n_total"),
            ["key"],
            weight="n_kept",
        )
        n_passes += 1


def _summarize_rank_ranges(ranked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each group's first rank, value count, min, max and mean."""
    return ranked.groupBy("key", *passthrough_cols).agg(
        F.min("n_below").alias("first_rank"),
        F.sum("n").alias("n_kept"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        weighted_mean(col("value"), col("n")).alias("mean_value"),
    )
