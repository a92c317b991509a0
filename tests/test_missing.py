"""Tests for detecting, analysing, dropping and imputing missing values."""

import pytest

from tableloupe.operators import gap_analysis, missing, repair
from tableloupe.reports.gaps import write_complete_houses
from tableloupe.stores.parts import PartStore
from tests.support import INF, NAN, assert_ordered_rows, assert_rows, table

SCHEMA = "x double, `t.u` string, list array<int>, y long"


@pytest.fixture
def gappy(spark):
    data = [
        (INF, "", [None], 1),
        (None, "NaN", None, 3),
        (NAN, None, [], 8),
        (1, None, [1], None),
    ]
    return table(spark, SCHEMA, data)


def test_only_null_and_nan_are_missing(gappy):
    assert_ordered_rows(
        missing.missing_counts(gappy),
        [("x", 2, 4), ("t.u", 2, 4), ("list", 1, 4), ("y", 1, 4)],
    )
    expected = [
        (False, False, False, 1),
        (True, False, True, 3),
        (True, True, False, 8),
        (False, True, False, None),
    ]
    assert_rows(missing.missing_mask(gappy, keep=["y"]), expected)


def test_missing_report_ranks_by_count_then_name(gappy):
    expected = [
        ("t.u", 2, 50.0, 1),
        ("x", 2, 50.0, 2),
        ("list", 1, 25.0, 3),
        ("y", 1, 25.0, 4),
    ]
    assert_ordered_rows(missing.missing_report(gappy), expected)
    assert_rows(
        missing.missing_report(gappy, by="t.u"),
        [("NaN", "list", 1, 100.0, 1), ("NaN", "x", 1, 100.0, 2)],
    )


def test_drop_missing_checks_only_given_column(gappy):
    assert_rows(
        missing.drop_missing(gappy, "x").select("x", "y"), [(INF, 1), (1.0, None)]
    )
    assert_rows(missing.summarize_drop_missing(gappy, "x"), [(2, 4, 4, 2, 4)])


def test_missing_patterns_and_cooccurrence(gappy):
    patterns = [
        ("", 0, 1, 25.0),
        ("list,x", 2, 1, 25.0),
        ("t.u,x", 2, 1, 25.0),
        ("t.u,y", 2, 1, 25.0),
    ]
    assert_rows(gap_analysis.missing_patterns(gappy), patterns)
    cooccurrences = [
        ("list", "x", 1, 2, 0.5),
        ("t.u", "x", 1, 3, 1 / 3),
        ("t.u", "y", 1, 2, 0.5),
    ]
    assert_rows(gap_analysis.missing_together(gappy), cooccurrences)


def test_missing_patterns_with_more_than_64_columns(spark):
    null_indices = {0, 62, 63, 64, 129}
    df = table(
        spark,
        ", ".join(f"c{i:03} int" for i in range(130)),
        [[None if i in null_indices else 0 for i in range(130)]],
    )
    assert_rows(
        gap_analysis.missing_patterns(df), [("c000,c062,c063,c064,c129", 5, 1, 100.0)]
    )


def test_target_mean_by_missingness(gappy):
    expected = [
        ("x", 2, 1, 5.5, 1.0),
        ("t.u", 1, 2, 8.0, 2.0),
        ("list", 1, 2, 3.0, 4.5),
    ]
    assert_rows(gap_analysis.target_mean_by_missingness(gappy, "y"), expected)


def test_dropped_rows_bias(spark):
    data = [(INF, 1, 0.1, 1), (5, 3, 0.1, INF), (NAN, 5, 0.1, None)]
    bias = gap_analysis.dropped_rows_bias(
        table(spark, "y double, a long, same double, few double", data), "y"
    )
    assert_rows(
        bias,
        [
            ("a", 2, 1, 2.0, 5.0, 1.5),
            ("same", 2, 1, 0.1, 0.1, None),
            ("few", 1, 0, 1.0, None, None),
        ],
    )


def test_missing_value_operators_handle_empty_input(spark):
    empty_df = table(spark, "x double, y long")
    assert_rows(missing.missing_counts(empty_df), [("x", 0, 0), ("y", 0, 0)])
    assert_rows(
        gap_analysis.target_mean_by_missingness(empty_df, "y"),
        [("x", 0, 0, None, None)],
    )
    assert_rows(
        gap_analysis.dropped_rows_bias(empty_df, "y"), [("x", 0, 0, None, None, None)]
    )
    assert_rows(
        repair.select_complete_cases(empty_df).costs,
        [("x", 0, True, 0), ("y", 0, True, 0)],
    )
    for report in (
        missing.missing_report,
        gap_analysis.missing_patterns,
        gap_analysis.missing_together,
    ):
        assert_rows(report(empty_df), [])


def test_complete_cases_keep_column_with_exactly_half_missing(spark):
    data = [(1, 1, None), (NAN, 2, None), (None, None, None), (INF, None, "a")]
    complete_cases = repair.select_complete_cases(
        table(spark, "a double, b long, c string", data)
    )
    assert_rows(complete_cases.table, [(1.0, 1)])
    assert_rows(
        complete_cases.costs, [("a", 2, True, 1), ("b", 2, True, 1), ("c", 3, False, 0)]
    )


def test_write_complete_houses_replaces_output_on_rerun(spark, data_dir, tmp_path):
    for scale in ("sf0.01", "sf0.001"):
        drop_stats = write_complete_houses(
            spark, str(data_dir / scale), str(tmp_path)
        ).collect()
    output_df = PartStore(spark, tmp_path).latest()
    assert output_df.columns == [row.column_name for row in drop_stats if row.is_kept]
    assert output_df.count() == drop_stats[0].n_rows_written
    assert_rows(missing.missing_report(output_df), [])


def test_imputation_falls_back_from_group_to_global_median(spark, either_plan):
    data = [
        ("a", 1),
        ("a", 2),
        ("a", INF),
        ("a", NAN),
        ("b", None),
        (None, 9),
        (None, None),
    ]
    assert_rows(
        repair.fill_with_group_median(
            table(spark, "g string, x double", data), "x", "g"
        ),
        [
            ("a", 1.0, "own"),
            ("a", 2.0, "own"),
            ("a", INF, "own"),
            ("a", 1.5, "g"),
            ("b", 2.0, "table"),
            (None, 9.0, "own"),
            (None, 2.0, "table"),
        ],
    )


def test_imputation_returns_null_when_all_values_are_missing(spark):
    imputed_df = repair.fill_with_group_median(
        table(spark, "g string, x double", [("a", NAN)]), "x", "g"
    )
    assert_rows(imputed_df, [("a", None, "none")])
