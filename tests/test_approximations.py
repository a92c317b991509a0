"""Tests that approximate results stay within their documented error bounds of brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from tableloupe.operators import sketches
from tableloupe.operators.approx_correlation import (
    approx_corr_pairs,
    approx_kendall_with_target,
)
from tableloupe.reports import screening
from tableloupe.reports.housing import (
    read_houses,
    get_inspection_item_columns,
    read_inspections,
)
from tests.support import INF, NAN, read_pandas_table, assert_rows, table


def finite_values(series: pd.Series) -> np.ndarray:
    values = series.astype(float).to_numpy()
    return np.sort(values[np.isfinite(values)])


def assert_near_rank(estimate: float, sorted_values: np.ndarray, p: float) -> None:
    n = len(sorted_values)
    min_rank, max_rank = np.clip(
        [math.floor((p - 0.002) * n), math.ceil((p + 0.002) * n + 1)], 1, n
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def reference_tau(x: np.ndarray, y: np.ndarray) -> tuple:
    finite_mask = np.isfinite(x) & np.isfinite(y)
    x, y = x[finite_mask], y[finite_mask]
    sums = np.zeros(3)
    for i in range(len(x)):
        dx = np.sign(x[:i] - x[i])
        dy = np.sign(y[:i] - y[i])
        sums += [(dx * dy).sum(), np.count_nonzero(dx), np.count_nonzero(dy)]
    return len(x), sums[0] / math.sqrt(sums[1] * sums[2]) if sums[1:].all() else None


def test_box_stats_are_exact_given_approx_quartiles(spark, data_dir):
    zones = (
        read_pandas_table(data_dir / "sf0.1", "houses").groupby("ms_zoning").sale_price
    )
    prices = {
        zone: values for zone, series in zones if len(values := finite_values(series))
    }
    result = screening.approx_price_box_per_zone(
        spark, str(data_dir / "sf0.1")
    ).collect()
    assert [row.ms_zoning for row in result] == sorted(prices)
    for zone, n, q1, median, q3, *rest in result:
        values = prices[zone]
        for estimate, p in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_rank(estimate, values, p)
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        assert (n, *rest) == (
            len(values),
            min(inliers[0], q1),
            max(inliers[-1], q3),
            len(values) - len(inliers),
        )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    inspections_pdf = read_pandas_table(data_dir / "sf0.1", "house_inspections")
    result = screening.approx_inspection_percentiles(
        spark, str(data_dir / "sf0.1")
    ).collect()
    assert len({row[:2] for row in result}) == len(result) == 86 * 7
    for name, pct, n, estimate in result:
        values = finite_values(inspections_pdf[name])
        assert n == len(values) and (estimate is None) == (n == 0)
        if n:
            assert_near_rank(estimate, values, pct / 100)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    houses_pdf = read_pandas_table(data_dir / "sf0.1", "houses")
    result = screening.approx_house_cardinalities(
        spark, str(data_dir / "sf0.1")
    ).collect()
    assert [row[:2] for row in result] == list(houses_pdf.count().items())
    assert [row.n_distinct for row in result] == pytest.approx(
        houses_pdf.nunique().tolist(), rel=0.03
    )
    houses_df = read_houses(spark, str(data_dir / "sf0.1"))
    counts_with_duplicates = sketches.approx_distinct_counts(
        houses_df.union(houses_df).repartition(5)
    )
    assert_rows(
        counts_with_duplicates,
        [(name, 2 * n, n_distinct) for name, n, n_distinct in result],
    )


def test_approx_distinct_counts_handle_special_values(spark):
    rows = [(0.0, "", None), (-0.0, "a", None), (INF, "A", None), (NAN, None, None)]
    result = sketches.approx_distinct_counts(
        table(spark, "x double, t string, none long", rows)
    )
    assert_rows(result, [("x", 3, 2), ("t", 3, 3), ("none", 0, 0)])


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir):
    houses_pdf = read_pandas_table(data_dir / "sf0.1", "houses")
    result = screening.approx_frequent_text_values(
        spark, str(data_dir / "sf0.1")
    ).collect()
    for name in (
        name
        for name, dtype in read_houses(spark, str(data_dir / "sf0.1")).dtypes
        if dtype == "string"
    ):
        counts = houses_pdf[name].value_counts()
        rows_by_value = {row.value: row for row in result if row.column_name == name}
        assert set(counts.index[counts >= 0.01 * counts.sum()]) <= set(rows_by_value)
        for value, row in rows_by_value.items():
            assert row.n_values == counts.sum()
            assert (
                abs(row.n_estimate - counts[value])
                <= 0.005 * row.n_values
                <= counts[value]
            )


def test_approx_kendall_matches_reference_on_housing_data(spark, data_dir):
    houses_pdf = read_pandas_table(data_dir / "sf0.001", "houses")
    result = screening.approx_price_concordance(
        spark, str(data_dir / "sf0.001")
    ).collect()
    assert len(result) == 16
    prices = houses_pdf.sale_price.to_numpy()
    expected = [
        (name, *reference_tau(houses_pdf[name].astype(float).to_numpy(), prices))
        for name, *_ in result
    ]
    assert_rows(result, expected, tolerance=0.01)


def test_approx_kendall_handles_heavy_ties(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(size=3000)
    columns = {
        "y": y,
        "same_order": np.exp(y),
        "mostly_zero": np.where(y > 2.7, -y, 0),
        "narrow": np.where(np.abs(y) < 0.01, -y, NAN),
        "flat": np.where(y > 0, 1.0, INF),
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    for target in ("y", "mostly_zero"):
        expected = [
            (name, *reference_tau(values, columns[target]))
            for name, values in columns.items()
            if name != target
        ]
        assert_rows(approx_kendall_with_target(df, target), expected, tolerance=0.01)


@pytest.mark.parametrize("copies", [1, 30])
def test_approx_correlations_are_within_tolerance_regardless_of_row_count(
    spark, data_dir, copies
):
    """Replicating a table's rows leaves its correlations unchanged."""
    inspections_df = read_inspections(spark, str(data_dir / "sf0.1"))
    columns = sorted(get_inspection_item_columns(inspections_df))
    pdf = (
        read_pandas_table(data_dir / "sf0.1", "house_inspections")[columns]
        .astype(float)
        .replace([INF, -INF], NAN)
    )
    exact = (pdf - pdf.median()).corr()
    new_ids_expr = (
        f"sequence({copies} * inspection_id, {copies} * (inspection_id + 1) - 1)"
    )
    replicated_df = inspections_df.selectExpr(*columns, f"explode({new_ids_expr})")
    expected = [
        (x, y, None if np.isnan(exact[x][y]) else exact[x][y])
        for x in columns
        for y in columns
        if x < y
    ]
    assert_rows(approx_corr_pairs(replicated_df, columns), expected, tolerance=1e-4)


def test_approx_correlations_include_outliers_and_sparse_pairs(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "if(id = 7, 1e6, sin(id)) AS a",
        "if(id = 7, 1e6, cos(id)) AS b",
        "if(id < 100003, id, NULL) AS early",
        "if(id > 99999, -id, NULL) AS late",
        "if(id = 100001, 1e60, id) AS mistyped",
        "if(id = 100001, NULL, id) AS plain",
    )
    corr_by_pair = {
        row[:2]: row.corr for row in approx_corr_pairs(df, df.columns[1:]).collect()
    }
    assert (corr_by_pair["a", "b"], corr_by_pair["early", "late"]) == pytest.approx(
        (1, -1), abs=1e-3
    )
    assert corr_by_pair["mistyped", "plain"] == pytest.approx(1, abs=1e-6)
