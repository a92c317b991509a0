"""Table readers and shared configuration for the house sale reports."""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from tableloupe.functions.predicates import equal_to, greater_than
from tableloupe.study import StudyPlan

PRICE_COLUMN = "sale_price"

# A sale strictly above this price is classified as expensive.
EXPENSIVE_THRESHOLD = 600_000

# Categorical columns of `houses`; free-text columns are excluded.
CATEGORICAL_COLUMNS = (
    "agency",
    "ms_zoning",
    "neighborhood",
    "block_code",
    "alley",
    "building_type",
    "garage_type",
    "central_air",
)

# Price study configurations for the typed table's column names and the CSV export headers.
TABLE_STUDY = StudyPlan(
    PRICE_COLUMN,
    "central_air",
    "ms_zoning",
    EXPENSIVE_THRESHOLD,
    matching={"central_air": "Y"},
)
EXPORT_STUDY = StudyPlan(
    "SalePrice",
    "CentralAir",
    "MSZoning",
    EXPENSIVE_THRESHOLD,
    matching={"CentralAir": "Y"},
)

# Maps each CSV export header to its column name and data type in the typed tables.
EXPORT_COLUMNS = {
    "Id": ("id", "bigint"),
    "MSZoning": ("ms_zoning", "string"),
    "LotFrontage": ("lot_frontage", "double"),
    "LotArea": ("lot_area", "bigint"),
    "LivingArea": ("living_area", "bigint"),
    "Alley": ("alley", "string"),
    "CentralAir": ("central_air", "string"),
    "Floors": ("floors", "bigint"),
    "HasPool": ("has_pool", "boolean"),
    "Unit": ("unit", "string"),
    "Remarks": ("remarks", "string"),
    "SalePrice": ("sale_price", "double"),
}

SALE_REPORT_SCHEMA = """
    report_id bigint, house_id bigint, ms_zoning string, central_air string, lot_area bigint, living_area bigint,
    quality bigint, sale_price double, sold_at timestamp_ntz, received_at timestamp_ntz
"""


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sale records combined from multiple agencies' exports."""
    return read_table(spark, folder, "houses")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the house listings, which come from a source system with a different schema."""
    return read_table(spark, folder, "house_listings")


def read_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the wide inspection table (about 100 columns)."""
    return read_table(spark, folder, "house_inspections")


def get_inspection_item_columns(inspections_df: DataFrame) -> list[str]:
    """Return the names of the score, reading and defect columns that inspectors fill in."""
    return [
        name
        for name in inspections_df.columns
        if name.startswith(("score_", "reading_", "defect_"))
    ]


def is_expensive(sales_df: DataFrame) -> Column:
    return greater_than(sales_df, PRICE_COLUMN, EXPENSIVE_THRESHOLD)


def has_central_air(sales_df: DataFrame) -> Column:
    return equal_to(sales_df, "central_air", "Y")


def get_export_types(*headers: str) -> dict[str, str]:
    """Map the given export headers to their declared data types."""
    return {header: EXPORT_COLUMNS[header][1] for header in headers}


def rename_export_columns(exports_df: DataFrame) -> DataFrame:
    """Rename export columns to match the typed tables."""
    return exports_df.toDF(
        *(
            EXPORT_COLUMNS[name][0] if name in EXPORT_COLUMNS else name
            for name in exports_df.columns
        )
    )
