"""Row predicates that never match missing values.

The predicates evaluate to null on null input, which filters treat as false and file scans can push down. Wrap one
in :func:`null_to_false` before storing or negating it.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from tableloupe.functions.cells import is_present, number
from tableloupe.functions.columns import column, require_numeric, get_column_type


def greater_than(df: DataFrame, name: str, threshold: float) -> Column:
    """Match values strictly greater than ``threshold``. Excludes NaN, which Spark sorts above every number."""
    require_numeric(df, name)
    col = (
        number(df, name)
        if isinstance(get_column_type(df, name), BooleanType)
        else column(df, name)
    )
    return (col > threshold) & is_present(df, name)


def equal_to(df: DataFrame, name: str, value: str | float | bool) -> Column:
    """Match ``value`` exactly. The comparison is case- and whitespace-sensitive, and strings never equal numbers."""
    data_type = get_column_type(df, name)
    incompatible_types = (
        (NumericType, BooleanType) if isinstance(value, str) else StringType
    )
    if isinstance(data_type, incompatible_types):
        return lit(False)
    if isinstance(data_type, BooleanType) != isinstance(value, bool):
        return number(df, name) == float(value)
    return (column(df, name) == value) & is_present(df, name)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow even with hundreds of conditions."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def null_to_false(condition: Column) -> Column:
    """Coalesce ``condition`` to false, so every row matches either the result or its negation."""
    return coalesce(condition, lit(False))
