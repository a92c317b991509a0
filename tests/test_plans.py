"""Tests for physical plans: scans, shuffles and skew handling."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tableloupe import limits
from tableloupe.operators.distribution import Distribution, contains_quantile_position
from tableloupe.operators.missing import missing_counts
from tableloupe.plans.checkpoints import (
    get_checkpoint_dir,
    materialize_uncompressed,
    temporary_copies,
)
from tableloupe.plans.lookup import Lookup
from tableloupe.reports import associations, distributions, gaps, rows
from tableloupe.session import settings
from tests.support import assert_rows, get_executed_plan

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def max_partition_rows(df) -> int:
    return (
        df.checkpoint()
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_filter_is_pushed_down_without_shuffle(spark, folder):
    plan = get_executed_plan(rows.expensive_houses_with_air(spark, folder))
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "GreaterThan(sale_price,600000.0)" in pushed_filters
        and "EqualTo(central_air,Y)" in pushed_filters
    )
    assert "Exchange" not in plan


def test_histogram_prunes_unused_columns(spark, folder):
    plan = get_executed_plan(distributions.price_histogram(spark, folder))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<sale_price:double>"]


@pytest.mark.parametrize(
    "report",
    [
        gaps.house_gap_report,
        gaps.gap_report_per_agency,
        associations.price_correlations,
        distributions.zone_means,
    ],
)
def test_all_columns_are_profiled_in_one_scan_without_python_udfs(
    spark, folder, report
):
    plan = get_executed_plan(report(spark, folder))
    assert plan.count("ReadSchema") == 1 and "partial_" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, folder):
    assert "row_number(), 5, Partial" in get_executed_plan(
        rows.top_sales_per_neighborhood(spark, folder)
    )


@pytest.mark.parametrize("weight", ["count", None])
def test_lookup_too_large_to_broadcast_avoids_partition_skew(spark, weight):
    """A third of the rows share one hot key, a third have a null key, and the rest have unique keys."""
    skewed_df = spark.range(0, 30_000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    with settings(spark, NO_COALESCING | {limits.BROADCAST_BYTES.key: 1000}):
        joined_df = Lookup(
            skewed_df.dropna().groupBy("key").count(), ["key"], weight
        ).attach(skewed_df, "left")
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert max_partition_rows(joined_df) < 2000
        assert_rows(
            joined_df.groupBy("count").count(),
            [(10_000, 10_000), (1, 10_000), (None, 10_000)],
        )


def test_lookup_without_hot_keys_avoids_union_and_broadcast(spark):
    uniform_df = spark.range(3000).selectExpr("id div 3 AS key")
    with settings(spark, {limits.BROADCAST_BYTES.key: 1000}):
        joined_df = Lookup(uniform_df.groupBy("key").count(), ["key"], "count").attach(
            uniform_df
        )
    assert not re.search("Broadcast|Union", get_executed_plan(joined_df))
    assert_rows(joined_df.groupBy("count").count(), [(3, 3000)])


def test_large_group_is_ranked_across_partitions(spark):
    with settings(spark, NO_COALESCING | {limits.TASK_ROWS.key: 1000}):
        ranked_df = Distribution.of(
            spark.range(20_000).selectExpr("double(id) AS value")
        ).cumulative()
        assert max_partition_rows(ranked_df) < 6000
        assert ranked_df.filter("n_below = value AND n_total = 20000").count() == 20_000


def test_median_shuffles_small_subset_of_distinct_values(spark):
    df = spark.range(1_000_000).selectExpr("0 AS key", "double(id) AS value")
    distribution = Distribution.zoomed(df, ["key"], contains_quantile_position([0.5]))
    assert distribution.size < 10_000
    assert_rows(distribution.quantiles(median=0.5), [(0, 1_000_000, 499_999.5)])


def test_profiling_wide_table_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    wide_df = spark.range(100).selectExpr(
        *(f"if(id < {i}, NULL, id) AS c{i}" for i in range(80))
    )
    assert_rows(missing_counts(wide_df), [(f"c{i}", i, 100) for i in range(80)])
    assert spark.conf.getAll == original_conf


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_only_temporary_copies_are_deleted_on_error(spark):
    materialized_df = materialize_uncompressed(spark.range(3))
    with pytest.raises(InterruptedError), temporary_copies(spark) as make_copy:
        files = [
            Path(urlparse(uri).path) for uri in make_copy(materialized_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise InterruptedError
    assert not any(file.exists() for file in files)
    assert_rows(materialized_df, [(0,), (1,), (2,)])
