"""Counting, previewing, sorting, ranking and sampling rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from tableloupe.functions.cells import (
    all_finite,
    to_comparable,
    finite,
    is_present,
    nan_to_null,
)
from tableloupe.functions.columns import column, quoted
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.plans.small import create_small_df


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        count("*").alias("n_rows"), lit(len(df.columns)).cast("long").alias("n_columns")
    )


def head(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, missing values last, or any ``n`` rows if no order is given."""
    return (df.orderBy(*_asc_nulls_last(df, order_by)) if order_by else df).limit(n)


def sort_by(
    df: DataFrame, name: str, ascending: bool = True, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Sort by one column with missing values last in either direction, breaking ties by ``tie_break`` ascending.

    Remaining ties are ordered by source partition ID, which lets the range partitioner spread a heavily skewed sort
    key over many tasks.
    """
    value = nan_to_null(df, name)
    sort_key = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    salted_df = df.withColumn("__origin", spark_partition_id())
    return salted_df.orderBy(
        sort_key, *_asc_nulls_last(df, tie_break), "__origin"
    ).drop("__origin")


def with_row_number(sorted_df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``position`` column to a sorted DataFrame without repartitioning it.

    A row's position is its row number within its partition plus the sizes of the preceding partitions. The input is
    checkpointed first because a sort may sample different partition bounds each time it runs.
    """
    id_cols = {"__part": spark_partition_id(), "__id": monotonically_increasing_id()}
    indexed_df = checkpoint(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        indexed_df.groupBy("__part").agg(F.min("__id"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = broadcast(
        create_small_df(sorted_df.sparkSession, offsets, "__part int, __shift long")
    )
    position = (col("__id") + col("__shift")).alias("position")
    return indexed_df.join(offsets_df, "__part").select(
        position, *map(quoted, sorted_df.columns)
    )


def first_per_group(
    df: DataFrame,
    by: str,
    order: Sequence[Column],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered from 1 in ``output_col``. Rows with a missing key are dropped.

    Spark applies the limit within each task before the shuffle (up to its window group limit threshold, 1000 by
    default), so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(column(df, by)).orderBy(*order))
    top_df = (
        df.filter(is_present(df, by))
        .withColumn(output_col, row_number)
        .filter(col(output_col) <= n)
    )
    return top_df.withColumn(output_col, col(output_col).cast("long"))


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``order_by``, treating missing values as oldest."""
    newest_first = [nan_to_null(df, name).desc_nulls_last() for name in order_by]
    return first_per_group(df, key, newest_first, 1, "__place").drop("__place")


def top_per_group(
    df: DataFrame, name: str, by: str, tie_break: Sequence[str] = (), n: int = 5
) -> DataFrame:
    """Return the ``n`` rows per group with the highest finite values in column ``name``.

    Adds ``position`` and ``times_mean``, the value divided by the mean of the group's finite values.
    """
    valid_df = df.filter(all_finite(df, name) & is_present(df, by))
    top_df = first_per_group(
        valid_df, by, [column(df, name).desc(), *_asc_nulls_last(df, tie_break)], n
    )
    means = valid_df.groupBy(column(df, by).alias("__key")).agg(
        avg(finite(df, name)).alias("__mean")
    )
    joined = top_df.join(means.hint("merge"), column(df, by) == col("__key"))
    return joined.withColumn("times_mean", try_divide(finite(df, name), "__mean")).drop(
        "__key", "__mean"
    )


def sample_per_group(df: DataFrame, by: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows per group uniformly without replacement.

    Adds ``draw_no`` and the group's ``n_rows``. Each row gets an exponentially distributed score derived from its
    content and the seed, and the lowest scores are selected, so the sample does not depend on partitioning. Duplicate
    rows need independent scores: among c such scores, the j-th smallest exceeds the previous one by an exponential
    variate divided by c - j + 1 (Rényi 1953), so only the first ``n`` duplicates need to be generated.
    """
    names = [quoted(name) for name in df.columns]
    valid_df = df.filter(is_present(df, by))
    distinct = valid_df.groupBy(*names).agg(count("*").alias("__copies"))
    values = [to_comparable(df, name) for name in df.columns]
    # xxhash64 skips nulls, so also hash flags for which values are missing and which of those were originally null.
    hashed = distinct.withColumn(
        "__hash", xxhash64(lit(seed), *values, *map(isnull, [*values, *names]))
    )
    n_copies = col("__copies")

    def next_score(acc: Column, copy_index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("__hash", copy_index), 11) + 1) / float(
            2**53
        )
        return acc - log(uniform) / (n_copies - copy_index + 1)

    exploded = hashed.withColumn(
        "__copy", explode(sequence(lit(1), least(n_copies, lit(n))))
    )
    scored = exploded.select(
        *names,
        aggregate(sequence(lit(1), "__copy"), lit(0.0), next_score).alias("__wait")
    )
    sampled = first_per_group(scored, by, [col("__wait")], n, "draw_no")
    group_sizes = valid_df.groupBy(column(df, by).alias("__key")).agg(
        count("*").alias("n_rows")
    )
    return sampled.join(group_sizes.hint("merge"), column(df, by) == col("__key")).drop(
        "__key", "__wait"
    )


def _asc_nulls_last(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [nan_to_null(df, name).asc_nulls_last() for name in names]
