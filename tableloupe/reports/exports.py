"""Reports on a folder of house sale CSV files exported or uploaded by agencies."""

from pyspark.sql import DataFrame, SparkSession

from tableloupe.reports.housing import (
    EXPORT_COLUMNS,
    EXPORT_STUDY,
    get_export_types,
    rename_export_columns,
)
from tableloupe.sources import csv_audit
from tableloupe.sources.csv_checked import validate_and_load
from tableloupe.sources.csv_folder import LINEAGE_COLUMNS, CsvFolder
from tableloupe.sources.folders import list_files
from tableloupe.study import study_folder


def run_export_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the price study directly on the CSV files: missing values, histogram, correlations, box plot and means."""
    return study_folder(spark, folder, EXPORT_STUDY).figures()


def union_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Union all exports, selecting lineage and the main house columns with the typed tables' names and types."""
    column_types = get_export_types(
        *(header for header in EXPORT_COLUMNS if header != "LivingArea")
    )
    exports_df = CsvFolder(spark, folder).load(declared=column_types, with_origin=True)
    return rename_export_columns(exports_df.select(*LINEAGE_COLUMNS, *column_types))


def export_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns with missing values across all files, ranked by descending missing count."""
    return csv_audit.missing_report(CsvFolder(spark, folder))


def export_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing count and total row count for each column across all files, including zero counts."""
    return csv_audit.missing_counts(CsvFolder(spark, folder))


def validate_uploads(spark: SparkSession, folder: str, destination: str) -> DataFrame:
    """Load valid records from manually edited files, quarantine invalid ones and return each record's outcome."""
    column_types = get_export_types(
        "Id", "MSZoning", "CentralAir", "LotArea", "SalePrice"
    )
    uploads = CsvFolder(spark, folder, files=list_files(spark, folder))
    return rename_export_columns(
        validate_and_load(uploads, column_types, "Id", destination).outcomes()
    )
