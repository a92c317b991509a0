"""Feature preprocessing that converts raw, uncleaned columns into finite model inputs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    signum,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tableloupe.functions.cells import finite
from tableloupe.functions.columns import (
    column,
    numeric_columns,
    string_columns,
    get_column_type,
)

# Z-scores are clipped to this bound so that a data entry error cannot skew a fit.
MAX_Z_SCORE = 3.0

# Target encoding smoothing: each category is treated as having this many extra rows with the mean label.
CATEGORY_PRIOR_ROWS = 10

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class FeatureColumns:
    """Model features: numeric, date and timestamp columns as ``measures``, and string columns as ``codes``.

    ``cells`` holds two array columns with those names, containing all of a row's features. Categories are hashed.
    """

    def __init__(self, df: DataFrame, exclude: Sequence[str]):
        temporal_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _TEMPORAL_TYPES) and field.name not in exclude
        ]
        self.measures = numeric_columns(df, exclude) + temporal_cols
        self.codes = [name for name in string_columns(df) if name not in exclude]
        values = array(*(_to_numeric_feature(df, name) for name in self.measures))
        hashes = array(
            *(xxhash64(lit(i), column(df, name)) for i, name in enumerate(self.codes))
        )
        self.cells = [
            values.cast("array<double>").alias("measures"),
            hashes.cast("array<long>").alias("codes"),
        ]


def fit_scales(df: DataFrame, n_groups: int) -> np.ndarray:
    """Return the mean and standard deviation of each group's values after :func:`asinh_transform`.

    ``df`` has two columns: a group index below ``n_groups`` and a value. Constant or empty groups get a standard
    deviation of 1.
    """
    transformed_df = df.toDF("number", "value").withColumn(
        "value", asinh_transform(col("value"))
    )
    stats_df = transformed_df.groupBy("number").agg(
        avg("value"), expr("if(min(value) < max(value), std(value), NULL)")
    )
    scales = np.array([np.zeros(n_groups), np.ones(n_groups)])
    for group_index, mean, stddev in stats_df.collect():
        scales[:, group_index] = mean or 0.0, stddev or 1.0
    return scales


def asinh_transform(value: Column) -> Column:
    """Apply the inverse hyperbolic sine, which compresses long tails like a log but accepts zero and negatives."""
    # Spark's asinh is numerically unstable for large negative values and overflows for very large magnitudes.
    return signum(value) * asinh(least(F.abs(value), lit(1e150)))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to the given bounds. Null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def assign_fold(key: Column, n_folds: int) -> Column:
    """Hash ``key`` to a fold index below ``n_folds``, so that rows with the same key stay in the same split."""
    return pmod(xxhash64(key), lit(n_folds)).cast("int")


def _to_numeric_feature(df: DataFrame, name: str) -> Column:
    """Return the column as a finite number or null. Dates and timestamps become days since the epoch."""
    if isinstance(get_column_type(df, name), _TEMPORAL_TYPES):
        return unix_date(column(df, name).cast("date")).cast("double")
    return finite(df, name)
