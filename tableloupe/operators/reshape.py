"""Wide-to-long reshaping and unions of tables with different schemas."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, lit, posexplode_outer, zeroifnull
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from tableloupe.functions.columns import ColumnError, column, quoted
from tableloupe.plans.small import create_small_df


def melt(
    df: DataFrame,
    names: Sequence[str],
    cell: Callable[[DataFrame, str], Column],
    **id_cols: Column,
) -> DataFrame:
    """Unpivot the named columns into rows of ``column_no``, ``value`` (computed by ``cell``) and ``id_cols``.

    Grouping the result by ``column_no`` profiles any number of columns in one scan with one narrow aggregate. The
    unpivoted rows exist only within a task; partial aggregation combines them before the shuffle.
    """
    if not names:
        raise ColumnError(
            f"None of the columns {df.columns} has a type that this operation can use"
        )
    values = array(*(cell(df, name) for name in names)).alias("cells")
    array_df = df.select(
        *(value.alias(name) for name, value in id_cols.items()), values
    )
    # posexplode_outer stops Catalyst from adding a non-empty filter that would build every array a second time.
    return array_df.select(
        *id_cols, posexplode_outer("cells").alias("column_no", "value")
    )


def reindex_by_columns(
    stats: DataFrame, names: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column_no`` with ``column_name`` and add a row for each column without data.

    ``stats`` must have at most one row per ``column_no``. In added rows, the counts listed in ``zero`` are 0 and all
    other statistics are null.
    """
    columns_df = create_small_df(
        stats.sparkSession, enumerate(names), "column_no int, column_name string"
    )
    filled = (
        zeroifnull(name).alias(name) if name in zero else name
        for name in stats.drop("column_no").columns
    )
    return columns_df.join(broadcast(stats), "column_no", "left").select(
        "column_name", *filled
    )


def stats_to_table(stats: DataFrame, value_name: str) -> DataFrame:
    """Unpivot a row with one statistic per column into rows of ``column_name`` and ``value_name``."""
    return stats.unpivot(
        [], [quoted(name) for name in stats.columns], "column_name", value_name
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Missing columns are filled with null. Mixed integer types are widened to bigint, other mixed numeric types to
    double, and any other conflicting types are cast to string.
    """
    if not dfs:
        raise ValueError("There are no tables to stack")
    source_types: dict[str, list[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            source_types.setdefault(field.name, []).append(field.dataType)
    target_types = {
        name: _common_type(candidates) for name, candidates in source_types.items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = (
            column(df, name) if name in df.columns else lit(None)
            for name in target_types
        )
        return df.select(
            *(
                expr.cast(data_type)
                for expr, data_type in zip(exprs, target_types.values())
            )
        )

    return _union([align_schema(df).toDF(*target_types) for df in dfs])


def _common_type(candidates: Sequence[DataType]) -> DataType:
    distinct_types = {
        dtype.simpleString(): dtype
        for dtype in candidates
        if not isinstance(dtype, NullType)
    }
    if len(distinct_types) <= 1:
        common_type = next(iter(distinct_types.values()), NullType())
        return StructType().add("cell", common_type).toNullable()[0].dataType
    if all(isinstance(dtype, IntegralType) for dtype in distinct_types.values()):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in distinct_types.values()):
        return DoubleType()
    return StringType()


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, which keeps planning time near linear in the number of inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _union(dfs[:middle]).union(_union(dfs[middle:]))
