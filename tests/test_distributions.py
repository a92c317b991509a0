"""Tests for histograms, quantiles, box plots and summary statistics."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tableloupe import limits
from tableloupe.operators import boxes, categories, histograms, summaries
from tableloupe.operators.distribution import Distribution
from tableloupe.operators.rank_statistics import compare_tables, target_by_quantile
from tableloupe.operators.trimming import trim_outliers
from tableloupe.session import settings
from tests.support import INF, NAN, assert_ordered_rows, assert_rows, table


def numbers(spark, values):
    return table(spark, "g string, x double", [("a", value) for value in values])


def nonempty_bins(df):
    return {row.bin: row.n for row in df.collect() if row.n}


def test_value_on_bin_edge_is_assigned_to_upper_bin(spark):
    df = numbers(spark, [0, 31 * (1 / 60), 1, NAN, None])
    assert nonempty_bins(histograms.histogram(df, "x")) == {0: 1, 31: 1, 59: 1}


@pytest.mark.parametrize(
    ("values", "low", "high", "counts"),
    [([5, 5, 5], 4.5, 5.5, {30: 3}), ([None], 0, 1, {})],
)
def test_histogram_range_for_constant_or_all_null_column(
    spark, values, low, high, counts
):
    result = histograms.histogram(numbers(spark, values), "x")
    bins = result.collect()
    assert (
        len(bins),
        bins[0].lower_edge,
        bins[-1].upper_edge,
        nonempty_bins(result),
    ) == (60, low, high, counts)


def test_zero_width_bins_from_rounding_are_empty(spark):
    assert nonempty_bins(
        histograms.histogram(numbers(spark, [2.0**60] * 2), "x")
    ) == {59: 2}


@pytest.mark.parametrize("values", [[1, INF], [-INF], [INF, INF]])
def test_histogram_rejects_infinite_values(spark, values):
    with pytest.raises(ValueError, match="not finite"):
        histograms.histogram(numbers(spark, values), "x")


@hypothesis_settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.integers(-300, 300).map(lambda n: n / 10), min_size=1, max_size=200),
    st.integers(1, 70),
)
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(values, bins)
    result = histograms.histogram(numbers(spark, values), "x", bins)
    assert_ordered_rows(result, zip(range(bins), edges, edges[1:], counts))


def test_histograms_per_group_and_column(spark):
    rows = [("a", 0, None), ("a", 4, None), ("b", 1, None), ("b", INF, None)]
    df = table(spark, "g string, x double, none long", rows)
    per_group = [
        ("a", 0, 0, 2, 1, 50),
        ("a", 1, 2, 4, 1, 50),
        ("b", 0, 0, 2, 1, 100),
        ("b", 1, 2, 4, 0, 0),
    ]
    assert_rows(histograms.histogram_by_group(df, "x", "g", 2), per_group)
    per_column = [
        ("x", 0, 0, 2, 2),
        ("x", 1, 2, 4, 1),
        ("none", 0, 0, 0.5, 0),
        ("none", 1, 0.5, 1, 0),
    ]
    assert_rows(histograms.histogram_per_column(df, 2), per_column)
    assert_rows(
        histograms.density_grid(df, "x", "x", 2), [(0, 0, 0, 0, 2), (1, 1, 2, 2, 1)]
    )
    assert_rows(histograms.density_grid(df, "x", "none"), [])


def test_quantiles_and_ranks_match_numpy_under_skew(spark, either_plan):
    rng = np.random.default_rng(1)
    groups = {"hot": rng.normal(1e8, 1, 3000), "ties": rng.integers(0, 40, 900) ** 3.0}
    groups["one"] = np.array([-0.0, 0.0])
    groups |= {f"small {i}": rng.normal(size=i + 1) for i in range(30)}
    df = table(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    distribution = Distribution.of(df, ["key"])
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "most": 1}
    expected = [
        (key, len(groups[key]), *np.quantile(groups[key], list(probabilities.values())))
        for key in groups
    ]
    assert_rows(distribution.quantiles(**probabilities), expected, tolerance=1e-15)
    for key, value, n, n_below, total in distribution.cumulative().collect():
        assert (n, n_below, total) == (
            (groups[key] == value).sum(),
            (groups[key] < value).sum(),
            len(groups[key]),
        )


@pytest.mark.parametrize(
    ("values", "figures"),
    [
        ([1, 2, 3, 4, NAN, INF], (4, 1.75, 2.5, 3.25, 1, 4, 0)),
        ([1, 1, 1, 100], (4, 1, 1, 25.75, 1, 25.75, 1)),
        ([-1, 2, 3, 4, 7], (5, 2, 3, 4, -1, 7, 0)),
        ([7], (1, 7, 7, 7, 7, 7, 0)),
    ],
)
def test_box_stats(spark, values, figures):
    assert_rows(boxes.box_stats(numbers(spark, values), "x", "g"), [("a", *figures)])


def test_box_outliers_preserve_duplicates_and_skip_missing_group_keys(
    spark, either_plan
):
    rows = [(1.0, x) for x in [-50, *range(20), 90, 90, INF]]
    rows += [(key, x) for key in (None, NAN) for x in [1] * 9 + [99]]
    df = table(spark, "n double, q1 double", rows)
    assert_rows(
        boxes.box_outliers(df, "q1", "n"),
        [(1, -50, "low"), (1, 90, "high"), (1, 90, "high")],
    )


def test_summaries_handle_edge_case_columns(spark):
    rows = [
        (1e8 + 0.25, 0.1, None, True),
        (1e8 + 0.5, 0.1, NAN, None),
        (1e8 + 0.75, 0.1, -INF, None),
    ]
    df = table(spark, "far double, same double, none double, once boolean", rows)
    summary = summaries.column_summary(df)
    assert_rows(
        summary,
        [
            (
                "far",
                3,
                0,
                0,
                1e8 + 0.5,
                0.25,
                1e8 + 0.25,
                1e8 + 0.375,
                1e8 + 0.5,
                1e8 + 0.625,
                1e8 + 0.75,
            ),
            ("same", 3, 0, 0, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
            ("none", 0, 2, 1, *[None] * 7),
            ("once", 1, 2, 0, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        tolerance=0,
    )
    fences = [
        ("far", 3, 1e8, 1e8 + 1, 0, 0),
        ("same", 3, 0.1, 0.1, 0, 0),
        ("none", 0, None, None, 0, 0),
    ]
    assert_rows(boxes.outliers_per_column(df), fences)


def test_summaries_and_deciles_match_pandas_at_any_magnitude(spark, either_plan):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "crowded": rng.normal(-100, 1, 2002),
            "narrow": 1e8 + rng.random(2002),
            "tiny": rng.normal(5e-100, 1e-101, 2002),
            "signed": np.round(rng.normal(0, 300, 2002)) * 1e100,
        }
    )
    df = table(
        spark, ", ".join(f"{name} double" for name in pdf), pdf.to_numpy().tolist()
    )
    summary = (
        summaries.column_summary(df)
        .drop("n_missing", "n_infinite")
        .toPandas()
        .set_index("column_name")
    )
    np.testing.assert_allclose(summary.loc[pdf.columns], pdf.describe().T, rtol=1e-9)

    expected = []
    for name in pdf:
        for decile, group in pdf.groupby(
            1 + 10 * (pdf[name].rank(method="min") - 1) // len(pdf)
        ):
            expected.append(
                (
                    name,
                    decile,
                    len(group),
                    group[name].min(),
                    group[name].max(),
                    group.crowded.mean(),
                )
            )
    assert_rows(target_by_quantile(df, "crowded", df.columns), expected)


def test_group_means(spark):
    rows = [
        (2, True, INF),
        (2, False, 1),
        (1, None, INF),
        (1, None, -INF),
        (3, True, NAN),
    ]
    rows += [(None, True, 1), (NAN, True, 1)]
    means = summaries.group_mean(
        table(spark, "key double, means boolean, x double", rows), "key"
    )
    assert means.columns == ["key", "means", "x"]
    assert_ordered_rows(means, [(1, None, None), (2, 0.5, INF), (3, 1.0, None)])


def test_percent_of_total(spark, either_plan):
    df = table(
        spark,
        "g string, x double",
        [("a", 1), ("a", 3), ("a", INF), ("zero", 2), ("zero", -2), (None, 4)],
    )
    expected = [("a", 1, 25, 12.5), ("a", 3, 75, 37.5), ("a", INF, None, None)]
    expected += [("zero", 2, None, 25), ("zero", -2, None, -25)]
    assert_rows(
        summaries.percent_of_total(df, "x", "g"), [*expected, (None, 4, None, 50)]
    )


def test_tied_values_share_quantile_bucket(spark):
    df = table(
        spark,
        "x double, y double",
        [(1, 1), (1, 2), (1, 3), (2, 10), (None, 0), (3, NAN)],
    )
    assert_rows(
        target_by_quantile(df, "y", ["x"]),
        [("x", 1, 3, 1, 1, 2), ("x", 8, 1, 2, 2, 10)],
    )


def test_compare_tables(spark):
    left_df = table(
        spark, "x double, t string", [(1, "a"), (2, "a"), (INF, "a"), (NAN, "a")]
    )
    right_df = table(spark, "t long, x long", [(1, 2), (1, 2), (1, 3), (1, 5)])
    assert_rows(compare_tables(left_df, right_df), [("x", 25, 0, 1.5, 3, 0.5)])
    assert_rows(
        compare_tables(left_df, right_df.limit(0)), [("x", 25, None, 1.5, None, None)]
    )


@pytest.mark.parametrize("centre", [0, 100, 1e8])
def test_ks_statistic_is_exact(spark, centre):
    rng = np.random.default_rng(6)
    a = np.sort(rng.normal(centre, 1, 1500))
    b = np.sort(rng.normal(centre + 0.1, 1.1, 700))
    pooled = np.concatenate([a, b])
    ks_statistic = np.abs(
        np.searchsorted(a, pooled, "right") / len(a)
        - np.searchsorted(b, pooled, "right") / len(b)
    ).max()
    result = compare_tables(
        table(spark, "x double", zip(a)), table(spark, "x double", zip(b))
    )
    assert_rows(result, [("x", 0, 0, a.mean(), b.mean(), ks_statistic)])


@pytest.mark.parametrize("task_rows", [30, 1000])
def test_trim_outliers_matches_reference_loop(spark, task_rows):
    rng = np.random.default_rng(3)
    groups = {
        size: np.round(rng.lognormal(size=size), 2) for size in (1, 2, 20, 25, 60, 200)
    }
    expected = []
    for size, inliers in groups.items():
        sizes = []
        while len(inliers) not in sizes:
            sizes.append(len(inliers))
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            inliers = inliers[
                (inliers >= q1 - 1.5 * (q3 - q1)) & (inliers <= q3 + 1.5 * (q3 - q1))
            ]
        expected.append(
            (
                size,
                size,
                len(inliers),
                len(sizes) - 1,
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            )
        )
    df = table(
        spark,
        "g long, x double",
        [(size, value) for size, values in groups.items() for value in values],
    )
    with settings(spark, {limits.TASK_ROWS.key: task_rows}):
        assert_rows(trim_outliers(df, "x", "g"), expected)


def test_trim_outliers_converges_on_large_group_after_many_passes(spark):
    """Each value is four times the previous one, so every pass removes about a quarter of the remaining values."""
    df = spark.range(120).selectExpr("0 AS g", "pow(4, id) AS x")
    expected = trim_outliers(df, "x", "g").collect()
    assert expected[0].n_passes > 10
    with settings(spark, {limits.TASK_ROWS.key: 2}):
        assert_rows(trim_outliers(df, "x", "g"), expected)


def test_input_without_valid_rows_returns_empty_results(spark):
    df = numbers(spark, [None])
    box_operators = (boxes.box_stats, boxes.approx_box_stats, boxes.box_outliers)
    for operator in (*box_operators, histograms.histogram_by_group, trim_outliers):
        assert_rows(operator(df, "x", "g"), [])
    assert_rows(categories.threshold_crosstab(df, "x", 0, "g", "g"), [])
    assert_rows(boxes.box_stats_per_category(df, "x", ["g"]), [])
