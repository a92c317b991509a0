"""Missing-value patterns and their effect on a table's other columns."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    concat,
    count,
    count_if,
    getbit,
    size,
    stddev_samp,
    try_divide,
    when,
)

from tableloupe.functions.arithmetic import percent
from tableloupe.functions.cells import (
    all_finite,
    finite,
    is_missing,
    missing_bitmask,
    number,
)
from tableloupe.functions.columns import lookup_column_name, numeric_columns
from tableloupe.functions.constants import constant_array
from tableloupe.functions.matrices import to_column_matrix
from tableloupe.operators.reshape import reindex_by_columns, melt

_BITS_PER_WORD = 63


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns: ``pattern``, ``n_missing``, ``n_rows`` and ``row_pct``.

    A pattern is a sorted, comma-separated list of column names, or '' for complete rows. Rows are grouped by
    bitmask, so names are decoded only once per pattern.
    """
    names = sorted(df.columns)
    chunks = list(batched(names, _BITS_PER_WORD))
    counts = df.groupBy(
        *(
            missing_bitmask(df, chunk).alias(f"word_{i}")
            for i, chunk in enumerate(chunks)
        )
    ).count()
    missing_names = [
        _decode_bitmask(f"word_{i}", chunk) for i, chunk in enumerate(chunks)
    ]
    return counts.select(concat(*missing_names).alias("gaps"), "count").select(
        array_join("gaps", ",").alias("pattern"),
        size("gaps").cast("long").alias("n_missing"),
        col("count").alias("n_rows"),
        percent("count", df.agg(count("*")).scalar()).alias("row_pct"),
    )


def missing_together(df: DataFrame) -> DataFrame:
    """Return ``n_both``, ``n_either`` and the Jaccard index ``overlap`` for column pairs missing in the same row.

    Each task multiplies its missing-value mask by its transpose and emits one row per column pair.
    """
    names = sorted(df.columns)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_both = np.zeros((len(names), len(names)), dtype=np.int64)
        word_idx, bit_idx = np.divmod(np.arange(len(names)), _BITS_PER_WORD)
        for batch in batches:
            mask = (
                to_column_matrix(batch["words"])[word_idx] >> bit_idx[:, None] & 1
            ).astype(float)
            n_both += (mask @ mask.T).astype(np.int64)
        i, j = np.triu_indices(len(names), 1)
        n_either = n_both[i, i] + n_both[j, j] - n_both[i, j]
        yield pa.record_batch(
            [i, j, n_both[i, j], n_either], names=["i", "j", "both", "either"]
        ).filter(n_either > 0)

    masks = df.select(
        array(
            *(missing_bitmask(df, chunk) for chunk in batched(names, _BITS_PER_WORD))
        ).alias("words")
    )
    partials = masks.mapInArrow(count_pairs, "i long, j long, both long, either long")
    pair_counts = partials.groupBy("i", "j").agg(
        F.sum("both").alias("n_both"), F.sum("either").alias("n_either")
    )
    return pair_counts.filter(col("n_both") > 0).select(
        lookup_column_name(names, "i").alias("column_x"),
        lookup_column_name(names, "j").alias("column_y"),
        "n_both",
        "n_either",
        (col("n_both") / col("n_either")).alias("overlap"),
    )


def target_mean_by_missingness(df: DataFrame, target: str) -> DataFrame:
    """Return the count and mean of finite target values where each non-target column is missing versus present."""
    names = [name for name in df.columns if name != target]
    long_df = melt(
        df.filter(all_finite(df, target)), names, is_missing, target=number(df, target)
    )
    conditions = {"missing": col("value"), "present": ~col("value")}
    stats = long_df.groupBy("column_no").agg(
        *(count_if(cond).alias(f"n_{name}") for name, cond in conditions.items()),
        *(
            avg(when(cond, col("target"))).alias(f"mean_target_{name}")
            for name, cond in conditions.items()
        ),
    )
    return reindex_by_columns(stats, names, zero=["n_missing", "n_present"])


def dropped_rows_bias(df: DataFrame, target: str) -> DataFrame:
    """Measure how dropping rows with a missing target biases the other numeric columns.

    Returns the count and mean of each column's finite values in the kept and dropped rows, and ``std_diff``: the
    dropped mean minus the kept mean, in standard deviations of the whole column.
    """
    names = numeric_columns(df, exclude=[target])
    value = col("value")
    kept_value = when(~col("is_dropped"), value)
    dropped_value = when(col("is_dropped"), value)
    std_diff = try_divide(avg(dropped_value) - avg(kept_value), stddev_samp(value))
    stats = (
        melt(df, names, finite, is_dropped=is_missing(df, target))
        .groupBy("column_no")
        .agg(
            count(kept_value).alias("n_kept"),
            count(dropped_value).alias("n_dropped"),
            avg(kept_value).alias("mean_kept"),
            avg(dropped_value).alias("mean_dropped"),
            when(F.min(value) < F.max(value), std_diff).alias("std_diff"),
        )
    )
    return reindex_by_columns(stats, names, zero=["n_kept", "n_dropped"])


def _decode_bitmask(mask_col: str, names: Sequence[str]) -> Column:
    return F.filter(
        constant_array(names, "string"),
        lambda _, bit_idx: getbit(mask_col, bit_idx) == 1,
    )
