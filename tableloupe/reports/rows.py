"""Reports that filter, flag, sort or union the rows of the house tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableloupe.functions.arithmetic import percent
from tableloupe.functions.cells import number, nan_to_null
from tableloupe.functions.columns import column
from tableloupe.functions.predicates import null_to_false
from tableloupe.operators import missing, repair, reshape, rows, summaries
from tableloupe.reports.housing import (
    EXPENSIVE_THRESHOLD,
    PRICE_COLUMN,
    has_central_air,
    read_houses,
    is_expensive,
    read_listings,
)


class PricedHouses(NamedTuple):
    """The ``rows`` that have a price, and a ``summary`` of the missing count and the size before and after the drop."""

    rows: DataFrame
    summary: DataFrame


def prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the price column."""
    houses_df = read_houses(spark, sf_dir)
    return houses_df.select(column(houses_df, PRICE_COLUMN))


def house_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all rows, including those with missing values."""
    return rows.shape(read_houses(spark, sf_dir)).select("n_rows")


def priced_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row and column counts after dropping rows with a missing price."""
    return rows.shape(missing.drop_missing(read_houses(spark, sf_dir), PRICE_COLUMN))


def first_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first five rows by house ID, breaking ties on the remaining columns."""
    houses_df = read_houses(spark, sf_dir)
    return rows.head(houses_df, 5, order_by=houses_df.columns)


def price_against_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a ``price_pct`` column with the price as a percentage of ``EXPENSIVE_THRESHOLD``."""
    houses_df = read_houses(spark, sf_dir)
    return houses_df.withColumn(
        "price_pct", percent(number(houses_df, PRICE_COLUMN), lit(EXPENSIVE_THRESHOLD))
    )


def drop_unpriced(spark: SparkSession, sf_dir: str) -> PricedHouses:
    """Drop rows with a missing price and return the remaining rows with a summary of the drop."""
    houses_df = read_houses(spark, sf_dir)
    return PricedHouses(
        missing.drop_missing(houses_df, PRICE_COLUMN),
        missing.summarize_drop_missing(houses_df, PRICE_COLUMN),
    )


def priced_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows retained by :func:`drop_unpriced`."""
    return drop_unpriced(spark, sf_dir).rows


def expensive_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows with a sale price above 600,000."""
    houses_df = read_houses(spark, sf_dir)
    return houses_df.filter(is_expensive(houses_df))


def houses_with_air(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows where ``central_air`` is exactly 'Y'."""
    houses_df = read_houses(spark, sf_dir)
    return houses_df.filter(has_central_air(houses_df))


def expensive_houses_with_air(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows with a sale price above 600,000 and central air."""
    houses_df = read_houses(spark, sf_dir)
    return houses_df.filter(is_expensive(houses_df) & has_central_air(houses_df))


def filter_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return non-null boolean flags per row for the price filter, the central air filter and their conjunction."""
    houses_df = read_houses(spark, sf_dir)
    price_condition = is_expensive(houses_df)
    air_condition = has_central_air(houses_df)
    flags = {
        "is_expensive": price_condition,
        "has_air": air_condition,
        "is_match": price_condition & air_condition,
    }
    return houses_df.select(
        "house_id",
        *(null_to_false(condition).alias(name) for name, condition in flags.items())
    )


def price_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each row's price as a percentage of its neighborhood total and of the grand total."""
    shares_df = summaries.percent_of_total(
        read_houses(spark, sf_dir), PRICE_COLUMN, "neighborhood"
    )
    return shares_df.select(
        "house_id",
        "neighborhood",
        col("group_pct").alias("neighborhood_pct"),
        "total_pct",
    )


def cheapest_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers by ascending price, with missing values last."""
    return _sort_with_row_number(
        read_houses(spark, sf_dir), PRICE_COLUMN, ascending=True
    )


def widest_frontage_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers by descending lot frontage, with missing values last."""
    return _sort_with_row_number(
        read_houses(spark, sf_dir), "lot_frontage", ascending=False
    )


def houses_and_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union sales and listings by column name, widening conflicting types."""
    return reshape.union_by_name(
        [read_houses(spark, sf_dir), read_listings(spark, sf_dir)]
    )


def top_sales_per_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five sales by price per neighborhood, with each price's ratio to the neighborhood mean."""
    top_sales_df = rows.top_per_group(
        read_houses(spark, sf_dir), PRICE_COLUMN, "neighborhood", tie_break=["house_id"]
    )
    return top_sales_df.select(
        "neighborhood", "position", "house_id", PRICE_COLUMN, "times_mean"
    )


def sample_per_neighborhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample five random rows per neighborhood, since the first rows of a unioned table cover only one source."""
    output_cols = ["house_id", "recorded_at", PRICE_COLUMN]
    sample_df = rows.sample_per_group(
        read_houses(spark, sf_dir).select("neighborhood", *output_cols), "neighborhood"
    )
    return sample_df.select("neighborhood", "draw_no", "n_rows", *output_cols)


def repeated_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate house IDs, distinguishing exact duplicates from conflicting rows."""
    return repair.find_duplicate_keys(read_houses(spark, sf_dir), "house_id")


def _sort_with_row_number(df: DataFrame, name: str, ascending: bool) -> DataFrame:
    selected_df = df.select("house_id", nan_to_null(df, name).alias(name))
    return rows.with_row_number(
        rows.sort_by(selected_df, name, ascending, tie_break=["house_id"])
    )
