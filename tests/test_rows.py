"""Tests for filtering, sorting, sampling, deduplicating and unioning rows."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from tableloupe.functions.predicates import equal_to, null_to_false, greater_than
from tableloupe.operators import rows
from tableloupe.operators.repair import find_duplicate_keys
from tableloupe.operators.reshape import stats_to_table, union_by_name
from tableloupe.reports.rows import sample_per_neighborhood
from tableloupe.session import settings
from tests.support import (
    INF,
    NAN,
    read_pandas_table,
    assert_ordered_rows,
    assert_rows,
    table,
)


def test_predicates_never_match_missing_values(spark):
    df = table(
        spark,
        "x double, t string",
        [(1, "Y"), (0, "y"), (None, "Y "), (NAN, None), (INF, "")],
    )
    flags = df.select(
        "x",
        null_to_false(greater_than(df, "x", 0)),
        null_to_false(equal_to(df, "t", "Y")),
        null_to_false(equal_to(df, "x", NAN)),
    )
    no_match = (False, False, False)
    assert_rows(
        flags,
        [
            (1.0, True, True, False),
            (0.0, *no_match),
            (None, *no_match),
            (NAN, *no_match),
            (INF, True, False, False),
        ],
    )


def test_comparisons_across_types(spark):
    df = table(spark, "x long, t string, b boolean", [(1, "1", True), (0, "a", False)])
    cases = [
        ("x", "1", 0),
        ("t", 1, 0),
        ("b", "Y", 0),
        ("b", 1, 1),
        ("x", True, 1),
        ("b", False, 1),
    ]
    assert [
        df.where(equal_to(df, name, value)).count() for name, value, _ in cases
    ] == [n for *_, n in cases]
    assert df.where(greater_than(df, "b", 0.5)).count() == 1


@pytest.mark.parametrize(
    ("ascending", "ids"), [(True, [4, 1, 6, 5, 2, 3]), (False, [5, 1, 6, 4, 2, 3])]
)
def test_missing_values_sort_last_in_both_directions(spark, ascending, ids):
    df = table(
        spark,
        "id long, `x.y` double",
        [(1, 2), (2, NAN), (3, None), (4, -1), (5, INF), (6, 2)],
    )
    numbered_df = rows.with_row_number(
        rows.sort_by(df, "x.y", ascending, tie_break=["id"])
    )
    assert_ordered_rows(numbered_df.select("position", "id"), enumerate(ids, 1))


def test_duplicate_rows_span_partitions_and_get_consecutive_row_numbers(spark):
    duplicates = spark.range(0, 8000, 1, 16).select(lit(1.0).alias("x")).checkpoint()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            rows.with_row_number(rows.sort_by(duplicates, "x"))
            .select("position", spark_partition_id())
            .collect()
        )
    assert sorted(position for position, _ in result) == list(range(1, 8001))
    assert max(Counter(partition_id for _, partition_id in result).values()) <= 2000


def test_shape_head_and_row_number_handle_empty_input(spark):
    df = table(spark, "x double, t string")
    assert_rows(rows.shape(df), [(0, 2)])
    assert_rows(rows.head(df), [])
    assert_rows(rows.with_row_number(rows.sort_by(df, "x")), [])


def test_top_rows_per_group(spark):
    data = [("a", 2, 5), ("a", 1, 5), ("a", 1, 5), ("a", 3, 1), ("a", 4, INF)]
    data += [("z", 5, 1), ("z", 6, -1), (None, 7, 9)]
    top_df = rows.top_per_group(
        table(spark, "g string, id long, x double", data), "x", "g", ["id"], n=2
    )
    assert_rows(
        top_df,
        [
            ("a", 1, 5.0, 1, 1.25),
            ("a", 1, 5.0, 2, 1.25),
            ("z", 5, 1.0, 1, None),
            ("z", 6, -1.0, 2, None),
        ],
    )


def test_latest_row_per_key(spark):
    df = table(
        spark,
        "k long, t long, id long",
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, 7, 3), (2, None, 4)],
    )
    assert_rows(rows.latest_per_key(df, "k", ["t", "id"]), [(1, 5, 2), (2, None, 4)])


def test_sampling_is_uniform_with_duplicate_rows(spark):
    """Each group has six duplicates with x = 0 and four other rows, so the sampled zero count is hypergeometric."""
    df = spark.range(30_000).selectExpr(
        "id div 10 AS g", "greatest(id % 10 - 5, 0) AS x"
    )
    zero_counts = (
        rows.sample_per_group(df, "g", n=3)
        .groupBy("g")
        .agg(count_if(col("x") == 0).alias("zeros"))
    )
    frequencies = {
        n_zeros: n / 3000
        for n_zeros, n in zero_counts.groupBy("zeros").count().collect()
    }
    assert frequencies == pytest.approx(
        {0: 4 / 120, 1: 36 / 120, 2: 60 / 120, 3: 20 / 120}, abs=0.03
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(200).selectExpr("id % 2 AS g", "id")
    baseline = sorted(rows.sample_per_group(df, "g").collect())
    assert sorted(rows.sample_per_group(df.repartition(7), "g").collect()) == baseline
    assert sorted(rows.sample_per_group(df, "g", seed=1).collect()) != baseline


def test_sample_covers_all_neighborhoods_and_is_unbiased(spark, data_dir):
    houses = read_pandas_table(data_dir / "sf0.01", "houses")
    ids = dict(list(houses.groupby("neighborhood").house_id))
    sample = sample_per_neighborhood(spark, str(data_dir / "sf0.01")).collect()
    expected = [
        (name, i + 1, len(group))
        for name, group in ids.items()
        for i in range(min(5, len(group)))
    ]
    assert_rows([row[:3] for row in sample], expected)
    source_counts = Counter(zip(houses.neighborhood, houses.house_id))
    assert (
        not Counter((row.neighborhood, row.house_id) for row in sample) - source_counts
    )
    pct_ranks = [
        ((ids[row[0]] < row.house_id).mean() + (ids[row[0]] <= row.house_id).mean()) / 2
        for row in sample
    ]
    assert abs(sum(pct_ranks) / len(pct_ranks) - 0.5) < 1.5 / len(pct_ranks) ** 0.5


def test_union_by_name_aligns_columns_and_widens_types(spark):
    first_df = table(
        spark,
        "a int, b long, c long, d decimal(4,1), e boolean",
        [(1, 2, 3, Decimal("0.5"), True)] * 2,
    )
    schema = "`f.g` date, e long, d long, c string, b double, a long"
    second_df = table(spark, schema, [(date(2024, 1, 2), 7, 1, "", NAN, 4)])
    union_df = union_by_name([first_df, second_df, first_df.limit(0)])
    assert [dtype for _, dtype in union_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
        "date",
    ]
    assert_rows(
        union_df,
        [(1, 2.0, "3", 0.5, "true", None)] * 2
        + [(4, NAN, "", 1.0, "7", date(2024, 1, 2))],
    )


def test_stats_to_table_unpivots_single_row(spark):
    assert_rows(
        stats_to_table(table(spark, "`a.b` long, c long", [(1, None)]), "n"),
        [("a.b", 1), ("c", None)],
    )


def test_duplicate_detection_and_sampling_support_map_columns(spark):
    data = [
        (1, [("a", 1), ("b", 2)]),
        (1, [("b", 2), ("a", 1)]),
        (2, [("a", 1)]),
        (2, None),
    ]
    df = table(spark, "id long, tags map<string, int>", data)
    assert_rows(find_duplicate_keys(df, "id"), [(1, 2, 1, ""), (2, 2, 2, "tags")])
    assert_rows(
        rows.sample_per_group(df, "id", n=1).select("id", "n_rows"), [(1, 2), (2, 2)]
    )


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(
    spark, either_plan
):
    data = [
        (1, NAN, "a"),
        (1, None, "a"),
        (2, 0.0, "a"),
        (2, -0.0, "A"),
        (2, 0.0, "a"),
        (3, 1, None),
        (3, None, ""),
    ]
    df = table(spark, "id long, x double, t string", [*data, (4, 1, "once")])
    assert_rows(
        find_duplicate_keys(df, "id"), [(1, 2, 1, ""), (2, 3, 2, "t"), (3, 2, 2, "t,x")]
    )
