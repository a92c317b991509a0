"""Missing-value checks and conversions. Null and NaN count as missing; infinity and the empty string do not.

Spark treats NaN as an ordinary number greater than infinity, so every operator goes through these functions. Each
expression is parsed from a single SQL string, because chained ``Column`` methods each cost several JVM calls, which
adds up on wide tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, map_entries, sort_array
from pyspark.sql.types import DoubleType, FloatType, MapType

from tableloupe.functions.columns import quoted, require_numeric, get_column_type


def is_floating_column(df: DataFrame, name: str) -> bool:
    """Return whether the column is floating-point and can therefore hold NaN and infinity."""
    return isinstance(get_column_type(df, name), (FloatType, DoubleType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a non-nullable predicate that is true where the value is null or NaN."""
    return expr(_is_missing_sql(df, name))


def count_missing(df: DataFrame, names: Sequence[str]) -> Column:
    """Aggregate the given columns into an array of per-column missing-value counts."""
    counts_sql = ", ".join(
        f"count(*) - count({_nan_to_null_sql(df, name)})" for name in names
    )
    return expr(f"array({counts_sql})")


def missing_bitmask(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a bigint bitmask with bit i set where ``names[i]`` is missing. Supports up to 63 columns."""
    return expr(
        " | ".join(
            f"if({_is_missing_sql(df, name)}, {1 << bit}L, 0L)"
            for bit, name in enumerate(names)
        )
    )


def is_present(df: DataFrame, name: str) -> Column:
    """Return the negation of :func:`is_missing`, in a form that supports predicate pushdown."""
    col = quoted(name)
    return expr(
        f"{col} IS NOT NULL AND NOT isnan({col})"
        if is_floating_column(df, name)
        else f"{col} IS NOT NULL"
    )


def all_finite(df: DataFrame, *names: str) -> Column:
    """Match rows where all the given numeric columns are finite, in a form that supports predicate pushdown."""
    conditions = []
    for name in names:
        require_numeric(df, name)
        col = quoted(name)
        in_range = f"{col} > double('-inf') AND {col} < double('inf')"
        conditions.append(
            in_range if is_floating_column(df, name) else f"{col} IS NOT NULL"
        )
    return expr(" AND ".join(conditions) or "true")


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, preserving the column's type."""
    return expr(_nan_to_null_sql(df, name))


def to_comparable(df: DataFrame, name: str) -> Column:
    """Apply :func:`nan_to_null` and convert maps to sorted entry arrays, since Spark cannot hash or order maps."""
    col = nan_to_null(df, name)
    return (
        sort_array(map_entries(col))
        if isinstance(get_column_type(df, name), MapType)
        else col
    )


def number(df: DataFrame, name: str) -> Column:
    """Cast a numeric or boolean (0/1) column to double, with null for missing values."""
    require_numeric(df, name)
    col = f"double({quoted(name)})"
    return expr(f"nanvl({col}, NULL)" if is_floating_column(df, name) else col)


def finite(df: DataFrame, name: str) -> Column:
    """Cast a numeric or boolean (0/1) column to double, with null for missing or infinite values."""
    require_numeric(df, name)
    col = f"double({quoted(name)})"
    return expr(
        f"if(abs({col}) < double('inf'), {col}, NULL)"
        if is_floating_column(df, name)
        else col
    )


def category(df: DataFrame, name: str) -> Column:
    """Cast to string (null if missing), so categorical columns of different types can share one result column."""
    return nan_to_null(df, name).cast("string")


def _nan_to_null_sql(df: DataFrame, name: str) -> str:
    col = quoted(name)
    return f"if(isnan({col}), NULL, {col})" if is_floating_column(df, name) else col


def _is_missing_sql(df: DataFrame, name: str) -> str:
    col = quoted(name)
    return (
        f"{col} IS NULL OR isnan({col})"
        if is_floating_column(df, name)
        else f"{col} IS NULL"
    )
