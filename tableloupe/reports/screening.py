"""Approximate reports for initial profiling of large tables where exact statistics are too slow."""

from pyspark.sql import DataFrame, SparkSession

from tableloupe.operators import approx_correlation, boxes, sketches
from tableloupe.reports.housing import (
    PRICE_COLUMN,
    read_houses,
    get_inspection_item_columns,
    read_inspections,
)


def approx_price_box_per_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price box plot statistics per zoning class using approximate quartiles."""
    return boxes.approx_box_stats(read_houses(spark, sf_dir), PRICE_COLUMN, "ms_zoning")


def approx_inspection_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate seven percentiles for each integer and float column of the inspection table."""
    return sketches.approx_quantiles(read_inspections(spark, sf_dir))


def approx_house_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each column, to distinguish grouping keys from IDs and constants."""
    return sketches.approx_distinct_counts(read_houses(spark, sf_dir))


def approx_frequent_text_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a string column, such as skewed keys and boilerplate text."""
    return sketches.approx_frequent_values(read_houses(spark, sf_dir))


def approx_item_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of inspection items using single-precision products."""
    inspections_df = read_inspections(spark, sf_dir)
    return approx_correlation.approx_corr_pairs(
        inspections_df, get_inspection_item_columns(inspections_df)
    )


def approx_price_concordance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate Kendall's tau-b rank correlation between price and each numeric column."""
    return approx_correlation.approx_kendall_with_target(
        read_houses(spark, sf_dir), PRICE_COLUMN
    )
