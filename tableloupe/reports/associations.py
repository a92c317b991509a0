"""Reports on correlations and associations, both with the price and between columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tableloupe.functions.cells import all_finite
from tableloupe.functions.columns import numeric_columns
from tableloupe.operators import categories, correlation, missing, rank_statistics, rows
from tableloupe.reports.housing import (
    CATEGORICAL_COLUMNS,
    PRICE_COLUMN,
    read_houses,
    get_inspection_item_columns,
    read_inspections,
)


def price_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all numeric columns by their Pearson correlation with the price."""
    return correlation.corr_with_target(read_houses(spark, sf_dir), PRICE_COLUMN)


def price_correlations_per_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each numeric column's correlation with the price within each neighborhood."""
    return correlation.corr_by_group(
        read_houses(spark, sf_dir), PRICE_COLUMN, "neighborhood"
    )


def price_correlations_without_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare price correlations with and without the price outliers of each ``central_air`` group."""
    return correlation.corr_without_outliers(
        read_houses(spark, sf_dir), PRICE_COLUMN, "central_air"
    )


def price_rank_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each numeric column's Spearman correlation with the price."""
    return rank_statistics.rank_corr_with_target(
        read_houses(spark, sf_dir), PRICE_COLUMN
    )


def price_per_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean price per decile of each numeric feature."""
    houses = read_houses(spark, sf_dir)
    feature_columns = numeric_columns(
        houses, exclude=["house_id", PRICE_COLUMN], booleans=False
    )
    deciles = rank_statistics.target_by_quantile(houses, PRICE_COLUMN, feature_columns)
    return deciles.withColumnsRenamed({"band": "decile", "mean_target": "mean_price"})


def price_variance_per_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraction of price variance explained by each categorical column, since correlations skip strings."""
    return categories.category_strength(
        read_houses(spark, sf_dir), PRICE_COLUMN, CATEGORICAL_COLUMNS
    )


def code_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the association (Cramér's V) between each pair of categorical columns.

    ``block_code`` is excluded because its groups are too small to distinguish an association from chance.
    """
    names = [name for name in CATEGORICAL_COLUMNS if name != "block_code"]
    return categories.category_associations(read_houses(spark, sf_dir), names)


def house_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the correlation matrix of the numeric columns, excluding rows with a missing price."""
    return correlation.corr_matrix(
        missing.drop_missing(read_houses(spark, sf_dir), PRICE_COLUMN)
    )


def inspection_correlation_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise correlations between the numeric columns of the wide inspection table."""
    return correlation.corr_pairs(read_inspections(spark, sf_dir))


def redundant_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group inspection items that are highly correlated with each other."""
    inspections = read_inspections(spark, sf_dir)
    return correlation.correlated_groups(
        inspections, get_inspection_item_columns(inspections)
    )


def item_price_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each inspection item with the price, using one row per house: its latest inspection and mean price."""
    sales = read_houses(spark, sf_dir)
    inspections = read_inspections(spark, sf_dir)
    prices = (
        sales.filter(all_finite(sales, PRICE_COLUMN))
        .groupBy("house_id")
        .agg(avg(PRICE_COLUMN).alias(PRICE_COLUMN))
    )
    latest_inspections = rows.latest_per_key(
        inspections, "house_id", ["inspected_at", "inspection_id"]
    )
    # Both sides have one row per house and are already partitioned by house_id, so the join needs no extra shuffle.
    joined = latest_inspections.join(prices.hint("merge"), "house_id")
    return correlation.corr_with_target(
        joined, PRICE_COLUMN, get_inspection_item_columns(inspections)
    ).drop("position")
