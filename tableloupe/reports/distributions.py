"""Reports on the distributions of prices and other numeric columns, overall and per category."""

from pyspark.sql import DataFrame, SparkSession

from tableloupe.operators import (
    boxes,
    categories,
    histograms,
    missing,
    rank_statistics,
    summaries,
    trimming,
)
from tableloupe.reports.housing import (
    CATEGORICAL_COLUMNS,
    EXPENSIVE_THRESHOLD,
    PRICE_COLUMN,
    TABLE_STUDY,
    read_houses,
    read_listings,
)
from tableloupe.study import Study


def price_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all price study metrics: shapes, histogram, correlations, box plot, expensive houses and zone means."""
    return Study(read_houses(spark, sf_dir), TABLE_STUDY).figures()


def price_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a price histogram with 60 equal-width bins."""
    return histograms.histogram(read_houses(spark, sf_dir), PRICE_COLUMN)


def price_histogram_per_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a price histogram per zoning class, using shared bin edges so the classes are comparable."""
    histogram_df = histograms.histogram_by_group(
        read_houses(spark, sf_dir), PRICE_COLUMN, "ms_zoning"
    )
    return histogram_df.withColumnRenamed("group_pct", "zone_pct")


def measure_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 60-bin histogram for each numeric column."""
    return histograms.histogram_per_column(read_houses(spark, sf_dir))


def area_price_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 60x60 2D histogram of living area and price, for data too large for a scatter plot."""
    grid_df = histograms.density_grid(
        read_houses(spark, sf_dir), "living_area", PRICE_COLUMN
    )
    return grid_df.toDF("area_bin", "price_bin", "area_from", "price_from", "n")


def price_box_per_air(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price box plot statistics for each central air category."""
    return boxes.box_stats(read_houses(spark, sf_dir), PRICE_COLUMN, "central_air")


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full rows whose price is outside the box plot whiskers of their central air group."""
    return boxes.box_outliers(read_houses(spark, sf_dir), PRICE_COLUMN, "central_air")


def price_box_per_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price box plot statistics per zone, neighborhood and block. Group sizes are heavily skewed."""
    return boxes.box_stats_per_category(
        read_houses(spark, sf_dir),
        PRICE_COLUMN,
        ["ms_zoning", "neighborhood", "block_code"],
    )


def measure_outlier_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the IQR fences and outlier counts for each numeric column."""
    return boxes.outliers_per_column(read_houses(spark, sf_dir))


def trimmed_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize prices per neighborhood after iteratively removing outliers until none remain."""
    trimmed_df = trimming.trim_outliers(
        read_houses(spark, sf_dir), PRICE_COLUMN, "neighborhood"
    )
    return trimmed_df.toDF(
        "neighborhood",
        "n_start",
        "n_kept",
        "n_rounds",
        "min_price",
        "max_price",
        "mean_price",
    )


def measure_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for each numeric column."""
    return summaries.column_summary(read_houses(spark, sf_dir))


def zone_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each numeric column per zoning class, excluding rows with a missing price."""
    return summaries.group_mean(
        missing.drop_missing(read_houses(spark, sf_dir), PRICE_COLUMN), "ms_zoning"
    )


def price_per_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the frequency and mean price per category for each categorical column."""
    profile_df = categories.category_profile(
        read_houses(spark, sf_dir), PRICE_COLUMN, CATEGORICAL_COLUMNS
    )
    return profile_df.withColumnsRenamed(
        {"n_target": "n_priced", "mean_target": "mean_price"}
    )


def misspelled_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find category spelling variants, such as 'y' for 'Y', that split groups and are missed by equality filters."""
    return categories.find_spelling_variants(
        read_houses(spark, sf_dir), CATEGORICAL_COLUMNS
    )


def expensive_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate mean price and share of expensive sales by zoning class and central air; totals use '' as key."""
    crosstab_df = categories.threshold_crosstab(
        read_houses(spark, sf_dir),
        PRICE_COLUMN,
        EXPENSIVE_THRESHOLD,
        "ms_zoning",
        "central_air",
    )
    crosstab_df = crosstab_df.replace(
        {"row": "zone", "column": "air"}, subset="level"
    ).fillna("")
    return crosstab_df.toDF(
        "level",
        "ms_zoning",
        "central_air",
        "n",
        "mean_price",
        "n_expensive",
        "expensive_pct",
    )


def listings_against_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare missing rates and distributions of the numeric columns shared by sales and listings."""
    return rank_statistics.compare_tables(
        read_houses(spark, sf_dir), read_listings(spark, sf_dir), ("houses", "listings")
    )
