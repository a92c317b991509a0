"""Streaming queries over incoming sale reports and CSV exports.

Each function takes the job that holds the stream's checkpoint and results, and starts or resumes the stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableloupe.functions.cells import all_finite
from tableloupe.reports.housing import (
    PRICE_COLUMN,
    SALE_REPORT_SCHEMA,
    get_export_types,
    has_central_air,
    is_expensive,
)
from tableloupe.streaming import monitors
from tableloupe.streaming.csv_ingest import CsvIngest
from tableloupe.streaming.job import StreamJob, read_parquet_stream

_DEDUP_KEY = "report_id"


def track_missing_values(job: StreamJob, input_dir: str) -> StreamingQuery:
    """Publish a ranked missing-value report over all records received so far."""
    return monitors.track_missing(job, _read_sale_reports(job, input_dir))


def track_price_correlations(job: StreamJob, input_dir: str) -> StreamingQuery:
    """Publish the correlations of lot area, living area and quality with the reported price."""
    feature_cols = ["lot_area", "living_area", "quality"]
    return monitors.track_correlations(
        job, _read_sale_reports(job, input_dir), _DEDUP_KEY, PRICE_COLUMN, feature_cols
    )


def track_price_histogram(
    job: StreamJob, input_dir: str, history: DataFrame
) -> StreamingQuery:
    """Publish a histogram of reported prices using the historical bin edges, to monitor distribution drift."""
    return monitors.track_histogram(
        job, _read_sale_reports(job, input_dir), _DEDUP_KEY, PRICE_COLUMN, history
    )


def track_daily_zone_means(job: StreamJob, input_dir: str) -> StreamingQuery:
    """Publish mean price and areas per sale date and zoning class; reports over 30 days late are only counted."""
    reports_df = _read_sale_reports(job, input_dir)
    mean_cols = {
        "mean_price": PRICE_COLUMN,
        "mean_living_area": "living_area",
        "mean_lot_area": "lot_area",
    }
    time_config = monitors.EventTimeConfig(
        happened_at="sold_at", received_at="received_at", day="sold_on"
    )
    return monitors.track_daily_means(
        job,
        reports_df.filter(all_finite(reports_df, PRICE_COLUMN)),
        _DEDUP_KEY,
        "ms_zoning",
        mean_cols,
        time_config,
    )


def alert_on_expensive_sales(job: StreamJob, input_dir: str) -> StreamingQuery:
    """Append deduplicated alerts for sales above 600,000 with central air."""
    reports_df = _read_sale_reports(job, input_dir)
    output_cols = ["house_id", "ms_zoning", PRICE_COLUMN, "sold_at"]
    return monitors.announce_matches(
        job,
        reports_df,
        _DEDUP_KEY,
        is_expensive(reports_df) & has_central_air(reports_df),
        output_cols,
    )


def alert_on_price_outliers(
    job: StreamJob, input_dir: str, history: DataFrame
) -> StreamingQuery:
    """Append deduplicated alerts for sales priced outside the historical IQR fences of their central air group."""
    reports_df = _read_sale_reports(job, input_dir).select(
        _DEDUP_KEY, "house_id", "central_air", PRICE_COLUMN
    )
    return monitors.announce_outliers(
        job, reports_df, _DEDUP_KEY, PRICE_COLUMN, "central_air", history
    )


def create_export_ingest(job: StreamJob, input_dir: str) -> CsvIngest:
    """Create an ingest that appends the main columns of incoming CSV exports to the job's table."""
    return CsvIngest(
        job,
        input_dir,
        get_export_types(
            "Id", "MSZoning", "CentralAir", "LotArea", "LivingArea", "SalePrice"
        ),
    )


def _read_sale_reports(job: StreamJob, input_dir: str) -> DataFrame:
    return read_parquet_stream(job.spark, input_dir, SALE_REPORT_SCHEMA)
