"""Finding, counting and dropping missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from tableloupe.functions.arithmetic import percent
from tableloupe.functions.cells import count_missing, is_missing, is_present
from tableloupe.functions.columns import column, lookup_column_name
from tableloupe.functions.constants import constant_array


def missing_mask(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a boolean mask of missing values, leaving the columns in ``keep`` unchanged."""
    keep_cols = {name: column(df, name) for name in keep}
    return df.select(
        *(
            keep_cols[name] if name in keep_cols else is_missing(df, name)
            for name in df.columns
        )
    ).toDF(*df.columns)


def missing_count_aggregates(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Build aggregates for ``n_rows`` and ``gaps``, the missing count of each named column. Supports streaming."""
    return [count("*").alias("n_rows"), count_missing(df, names).alias("gaps")]


def missing_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name``, ``missing_count`` and the table's ``n_rows`` for each named column (default: all)."""
    names = df.columns if names is None else names
    totals = df.agg(*missing_count_aggregates(df, names))
    counts = totals.select(
        "n_rows", posexplode("gaps").alias("column_no", "missing_count")
    )
    return counts.select(
        lookup_column_name(names).alias("column_name"), "missing_count", "n_rows"
    )


def rank_missing_counts(
    totals: DataFrame, names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each row of :func:`missing_count_aggregates` into a report, ranked by an array sort within the row."""
    labels = constant_array(names, "string")
    entries = zip_with(
        "gaps", labels, lambda n, name: struct((-n).alias("minus"), name.alias("name"))
    )
    sorted_entries = sort_array(F.filter(entries, lambda entry: entry["minus"] < 0))
    missing_count = -col("col.minus")
    return totals.select(*keys, "n_rows", posexplode(sorted_entries)).select(
        *keys,
        col("col.name").alias("column_name"),
        missing_count.alias("missing_count"),
        percent(missing_count, "n_rows").alias("missing_pct"),
        (col("pos") + 1).cast("long").alias("position"),
    )


def missing_report(df: DataFrame, by: str | None = None) -> DataFrame:
    """Rank the columns that have missing values by missing count, descending.

    Returns ``column_name``, ``missing_count``, ``missing_pct`` and ``position``. With ``by``, each group is reported
    separately and rows with a missing group key are excluded.
    """
    aggs = missing_count_aggregates(df, df.columns)
    if by is None:
        return rank_missing_counts(df.agg(*aggs), df.columns)
    group_totals = (
        df.filter(is_present(df, by)).groupBy(column(df, by).alias("__key")).agg(*aggs)
    )
    return rank_missing_counts(group_totals, df.columns, ["__key"]).withColumnRenamed(
        "__key", by
    )


def drop_missing(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a missing value in any named column. Other columns are not checked."""
    is_complete = lit(True)
    for name in names:
        is_complete &= is_present(df, name)
    return df.filter(is_complete)


def summarize_drop_missing(df: DataFrame, name: str, *extra_aggs: Column) -> DataFrame:
    """Return one row with a column's missing count and the table's shape before and after dropping those rows.

    ``extra_aggs`` are computed in the same scan and appended as additional columns.
    """
    n_columns = lit(len(df.columns)).cast("long")
    return df.agg(
        count_if(is_missing(df, name)).alias("missing_count"),
        count("*").alias("rows_before"),
        n_columns.alias("columns_before"),
        count_if(is_present(df, name)).alias("rows_after"),
        n_columns.alias("columns_after"),
        *extra_aggs,
    )
