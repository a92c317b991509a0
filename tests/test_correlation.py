"""Tests for Pearson and rank correlations."""

import numpy as np
import pandas as pd
import pytest

from tableloupe.operators import correlation
from tableloupe.operators.rank_statistics import rank_corr_with_target
from tableloupe.session import settings
from tests.support import INF, NAN, assert_ordered_rows, assert_rows, table


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Return edge-case columns on which naive formulas lose precision or report a correlation with a constant."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    is_first_half = np.arange(400) < 200
    return pd.DataFrame(
        {
            "base": base,
            "far": 1e8 + np.round(base + rng.normal(size=400), 2),
            "same": np.full(400, 0.1),
            "none": np.full(400, NAN),
            "first_half": np.where(is_first_half, base**2, NAN),
            "second_half": np.where(is_first_half, INF, -base),
            "flat_in_first_half": np.where(is_first_half, 0.3, base),
            "two_units": np.where(is_first_half, base, 1e7 + base),
            "once": np.where(np.arange(400) == 7, 1.0, NAN),
            "grade": np.round(base),
        }
    )


def reference_corr(pdf: pd.DataFrame, x: str, y: str, ranked: bool = False) -> tuple:
    finite_mask = np.isfinite(pdf[x]) & np.isfinite(pdf[y])
    a, b = (
        pdf[name][finite_mask].rank() if ranked else pdf[name][finite_mask]
        for name in (x, y)
    )
    return (
        np.corrcoef(a, b)[0, 1] if min(a.nunique(), b.nunique()) > 1 else None,
        int(finite_mask.sum()),
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return table(
        spark, ", ".join(f"{name} double" for name in pdf), pdf.to_numpy().tolist()
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_corr_matrix_matches_pairwise_numpy(spark, awkward, batch_rows):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        expected = [
            (x, y, *reference_corr(awkward, x, y)) for x in awkward for y in awkward
        ]
        assert_rows(
            correlation.corr_matrix(to_spark_df(spark, awkward)),
            expected,
            tolerance=1e-8,
        )


@pytest.mark.parametrize("target", ["base", "first_half", "same", "none"])
def test_target_correlations_match_pairwise_numpy(spark, awkward, target):
    result = correlation.corr_with_target(to_spark_df(spark, awkward), target).drop(
        "position"
    )
    assert_rows(
        result,
        [(name, *reference_corr(awkward, name, target)) for name in awkward],
        tolerance=1e-8,
    )


def test_rank_correlations_match_pandas_ranks(spark, awkward, either_plan):
    expected = [
        (name, *reference_corr(awkward, name, "grade", ranked=True))
        for name in awkward
        if name != "grade"
    ]
    assert_rows(rank_corr_with_target(to_spark_df(spark, awkward), "grade"), expected)


def test_ranking_breaks_ties_by_name_and_sorts_nulls_last(spark):
    df = spark.range(0, 343, 1, 7).selectExpr(
        "id AS y", "1D AS flat", "id * 0.1D AS z", "id * 7 AS a", "id < 100 AS low"
    )
    ranked = correlation.corr_with_target(df, "y").select("column_name", "position")
    assert_ordered_rows(ranked, [("low", 1), ("a", 2), ("y", 3), ("z", 4), ("flat", 5)])


def test_corr_by_group_returns_null_for_columns_without_valid_pairs(spark):
    rows = [("a", 1, 1), ("a", 2, 3), ("b", None, 1), ("c", 1, NAN), (None, 1, 1)]
    df = table(spark, "g string, x long, y double", rows)
    assert_rows(
        correlation.corr_by_group(df, "y", "g"),
        [("a", "x", 1.0, 2), ("b", "x", None, 0)],
    )


def test_excluding_outliers_removes_spurious_correlation(spark):
    df = table(
        spark,
        "g string, x long, y double",
        [*(("a", 0, y) for y in (1, 2, 3, 4)), ("a", 1, 99), (None, 0, 99)],
    )
    expected = np.corrcoef([0, 0, 0, 0, 1, 0], [1, 2, 3, 4, 99, 99])[0, 1]
    assert_rows(
        correlation.corr_without_outliers(df, "y", "g"), [("x", 6, expected, 5, None)]
    )


def test_correlated_groups_are_connected_components(spark):
    angles = np.linspace(0, 2 * np.pi, 100, endpoint=False)
    shifted_sines = {
        name: np.sin(angles + 0.5 * step) for step, name in enumerate("dbca")
    }
    pdf = pd.DataFrame(shifted_sines | {"e": np.sin(2 * angles)})
    pdf["c"] *= -1
    expected = [
        ("a", "a", 4, 1),
        ("b", "a", 4, 2),
        ("c", "a", 4, 2),
        ("d", "a", 4, 1),
        ("e", "e", 1, 0),
    ]
    assert_rows(correlation.correlated_groups(to_spark_df(spark, pdf)), expected)


def test_empty_input_returns_null_correlations(spark):
    df = table(spark, "x double, y long")
    assert_rows(correlation.corr_pairs(df), [("x", "y", None, 0)])
    assert_rows(
        correlation.corr_with_target(df, "y"), [("x", None, 0, 1), ("y", None, 0, 2)]
    )
    assert_rows(
        correlation.corr_without_outliers(df, "y", "x"), [("x", 0, None, 0, None)]
    )
    assert_rows(rank_corr_with_target(df, "y"), [("x", None, 0)])
