"""Column lookup and naming helpers that handle special characters in column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tableloupe.functions.constants import constant_array


class ColumnError(ValueError):
    """Raised when a column does not exist or has a type the operation does not support."""


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches none of ``existing_names``, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    while candidate.lower() in existing_lower:
        candidate += "_"
    return candidate


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of the column named exactly ``name``."""
    try:
        return df.schema[name].dataType
    except KeyError:
        raise ColumnError(
            f"The table has no column {name!r}; its columns are {df.columns}"
        ) from None


def column(df: DataFrame, name: str) -> Column:
    """Return the column of ``df`` named exactly ``name``."""
    get_column_type(df, name)
    return expr(quoted(name))


def require_numeric(df: DataFrame, name: str) -> None:
    """Raise :class:`ColumnError` unless ``name`` is an integer, float, decimal or boolean column."""
    data_type = get_column_type(df, name)
    if not isinstance(data_type, (NumericType, BooleanType)):
        raise ColumnError(
            f"Column {name!r} must be numeric, but is {data_type.simpleString()}"
        )


def numeric_columns(
    df: DataFrame, exclude: Iterable[str] = (), booleans: bool = True
) -> list[str]:
    """Return the names of the integer, float and decimal columns, plus boolean columns if ``booleans`` is true."""
    types = (NumericType, BooleanType) if booleans else NumericType
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def lookup_column_name(names: Sequence[str], index_col: str = "column_no") -> Column:
    """Map the index in ``index_col`` to its column name. Jobs group by index and resolve names at the end."""
    return get(constant_array(names, "string"), col(index_col).cast("int"))
