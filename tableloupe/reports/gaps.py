"""Reports on missing values in the house tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tableloupe.functions.cells import is_missing
from tableloupe.operators import gap_analysis, missing, repair, reshape
from tableloupe.plans.checkpoints import make_temp_path
from tableloupe.reports.housing import PRICE_COLUMN, read_houses, read_inspections
from tableloupe.stores.parts import PartStore


def house_gap_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's house ID and a boolean missing-value mask of its other columns."""
    return missing.missing_mask(read_houses(spark, sf_dir), keep=["house_id"])


def unpriced_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows with a missing price."""
    return missing.missing_counts(read_houses(spark, sf_dir), [PRICE_COLUMN]).select(
        "missing_count"
    )


def inspection_gap_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in each column of the wide inspection table, including zero counts."""
    return missing.missing_counts(read_inspections(spark, sf_dir))


def house_gap_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values and unpivot the result to one row per column."""
    houses_df = read_houses(spark, sf_dir)
    counts_df = houses_df.agg(
        *(count_if(is_missing(houses_df, name)) for name in houses_df.columns)
    ).toDF(*houses_df.columns)
    return reshape.stats_to_table(counts_df, "missing_count")


def house_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing count and percentage for columns with missing values, ranked by descending count."""
    return missing.missing_report(read_houses(spark, sf_dir))


def inspection_columns_with_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nonzero missing counts of the inspection table."""
    return (
        inspection_gap_counts(spark, sf_dir)
        .filter(col("missing_count") > 0)
        .drop("n_rows")
    )


def gap_report_per_agency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing values per source agency, to show which columns each agency omits."""
    return missing.missing_report(read_houses(spark, sf_dir), by="agency")


def house_gap_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows for each combination of missing columns."""
    return gap_analysis.missing_patterns(read_houses(spark, sf_dir))


def items_skipped_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute missing-value co-occurrence for pairs of inspection columns."""
    return gap_analysis.missing_together(read_inspections(spark, sf_dir))


def price_with_and_without_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each column, compare the mean price of rows where it is missing and rows where it is present."""
    means_df = gap_analysis.target_mean_by_missingness(
        read_houses(spark, sf_dir), PRICE_COLUMN
    )
    return means_df.toDF(
        "column_name",
        "n_missing",
        "n_present",
        "mean_price_missing",
        "mean_price_present",
    )


def unpriced_rows_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how dropping rows with a missing price biases the other numeric columns."""
    return gap_analysis.dropped_rows_bias(read_houses(spark, sf_dir), PRICE_COLUMN)


def filled_frontage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's lot frontage, imputing missing values with the neighborhood median."""
    houses_df = read_houses(spark, sf_dir).select(
        "house_id", "neighborhood", "lot_frontage"
    )
    return repair.fill_with_group_median(houses_df, "lot_frontage", "neighborhood")


def write_complete_houses(
    spark: SparkSession, sf_dir: str, destination: str
) -> DataFrame:
    """Write the complete cases of the houses table and return per-column drop statistics.

    Overwrites the table in ``destination``. Read it with ``PartStore(spark, destination).latest()``.
    """
    complete_cases = repair.select_complete_cases(read_houses(spark, sf_dir))
    store = PartStore(spark, destination, complete_cases.table.schema)
    store.write(complete_cases.table)
    return complete_cases.costs.withColumn(
        "n_rows_written", lit(store.latest().count()).cast("long")
    )


def try_complete_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`write_complete_houses` on a temp path to preview drop statistics before overwriting a real table."""
    return write_complete_houses(
        spark, sf_dir, make_temp_path(spark, "complete-houses")
    )
