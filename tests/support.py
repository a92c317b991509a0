"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tableloupe import limits
from tableloupe.plans.small import create_small_df

NAN, INF = math.nan, math.inf

TINY_LIMITS = {
    limits.BROADCAST_BYTES.key: 150,
    limits.TASK_ROWS.key: 16,
    limits.CSV_BLOCK_BYTES.key: 24,
}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame with three partitions, so that partial results have to be merged."""
    return create_small_df(spark, rows, schema).repartition(3)


def read_pandas_table(folder: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(folder / f"{name}.parquet")


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], **options
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert_ordered_rows(
        *(sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)),
        **options,
    )


def assert_ordered_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, folder: Path, tolerance: float = 1e-9
) -> None:
    """Assert that ``result`` has the columns and rows DuckDB returns for ``sql`` over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        columns = [entry[0] for entry in cursor.description]
        rows = cursor.fetchall()
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_rows(result, rows, tolerance=tolerance)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function that reports its scan count (rows read / total rows)."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def _to_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _sort_key(row: tuple) -> list:
    def numeric_key(value: float) -> tuple:
        return (
            (1, 0)
            if math.isnan(value)
            else (0, value if isinstance(value, int) else float(f"{value:.10g}"))
        )

    return [
        (
            numeric_key(value)
            if _is_number(value)
            else (2, str(value)) if value is not None else (3, "")
        )
        for value in row
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if (
        _is_number(a)
        and _is_number(b)
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
