"""Maintenance jobs that keep the stored housing tables up to date."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tableloupe.functions.cells import finite
from tableloupe.reports.housing import PRICE_COLUMN, get_export_types
from tableloupe.stores.corrections import CorrectionStore
from tableloupe.stores.csv_archive import CsvArchive
from tableloupe.stores.profile import ProfileStore


def merge_late_prices(
    sales: DataFrame, report_batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert batches of sale reports into the price table at ``path``, initialising it from ``sales`` if needed."""
    price_store = CorrectionStore(sales.sparkSession, path, "house_id", PRICE_COLUMN)
    price_store.start(sales, "recorded_at")
    for batch in report_batches:
        price_store.merge(batch)
    return price_store.read()


def update_house_profile(
    spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], path: str
) -> DataFrame:
    """Update the column profile at ``path`` with named batches of sales and return it."""
    profile_store = ProfileStore(spark, path, PRICE_COLUMN)
    for batch_name, sales in batches:
        profile_store.update(batch_name, sales)
    return profile_store.read()


def archive_control_totals(archive: CsvArchive) -> DataFrame:
    """Return control totals per archived file and load: the row count and the count and sum of finite prices."""
    records = archive.read(get_export_types("SalePrice"))
    price = finite(records, "SalePrice")
    return records.groupBy("file_path", "load_no").agg(
        count("*").alias("n_rows"),
        count(price).alias("n_priced"),
        F.sum(price).alias("price_sum"),
    )
