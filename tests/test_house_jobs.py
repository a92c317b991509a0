"""Tests for the built-in jobs on house exports, feeds and stored tables, using synthetic houses and sale reports."""

from datetime import date, datetime

import pytest

from tableloupe.reports import exports, feeds, upkeep
from tableloupe.reports.housing import SALE_REPORT_SCHEMA
from tableloupe.stores.csv_archive import CsvArchive
from tableloupe.streaming.job import StreamJob
from tests.plain_csv import write_folder
from tests.support import INF, NAN, assert_rows, table

SOLD = datetime(2025, 1, 1)
SOON = datetime(2025, 1, 2)
LATE = datetime(2025, 3, 1)
REPORTS = [
    (1, 10, "RL", "Y", 900, 100, 5, 700_000, SOLD, SOON),
    (1, 10, "RL", "Y", 900, 100, 5, 700_000, SOLD, SOON),
    (2, 10, "RL", "y", 900, 100, 5, 800_000, SOLD, LATE),
    (3, 11, "RL", "Y", None, 200, 5, 600_000, SOLD, SOON),
    (4, None, None, "Y", None, None, None, NAN, None, SOON),
]


@pytest.fixture
def folder(tmp_path):
    csv_files = {
        "a.csv": "Id,SalePrice\n1,5\n2,inf\nNA,7.5\n",
        "b.csv": "MSZoning,Id\nRL,3\n",
    }
    return str(write_folder(tmp_path / "exports", csv_files))


def test_exports_are_unioned_with_typed_table_column_names(spark, folder):
    union_df = exports.union_exports(spark, folder).select(
        "id", "ms_zoning", "has_pool", "sale_price"
    )
    assert_rows(
        union_df,
        [
            (1, None, None, 5),
            (2, None, None, INF),
            (None, None, None, 7.5),
            (3, "RL", None, None),
        ],
    )
    expected = [("MSZoning", 3, 75, 1), ("Id", 1, 25, 2), ("SalePrice", 1, 25, 3)]
    assert_rows(exports.export_missing_report(spark, folder), expected)
    assert_rows(
        exports.export_missing_counts(spark, folder),
        [(name, count, 4) for name, count, *_ in expected],
    )


def test_validate_uploads_reports_status_and_handles_empty_folder(
    spark, folder, tmp_path
):
    validated_df = exports.validate_uploads(spark, folder, str(tmp_path / "checked"))
    assert_rows(
        validated_df.select("status", "id"),
        [("ok", 1), ("ok", 2), ("no_id", None), ("ok", 3)],
    )
    assert_rows(
        exports.validate_uploads(
            spark, str(write_folder(tmp_path / "none", {})), str(tmp_path / "checked")
        ),
        [],
    )


def test_archive_control_totals_count_only_finite_prices(spark, folder, tmp_path):
    archive = CsvArchive(spark, tmp_path / "archive")
    archive.sync(folder)
    assert_rows(
        upkeep.archive_control_totals(archive),
        [("a.csv", 1, 3, 2, 12.5), ("b.csv", 1, 1, 0, None)],
    )


def test_merge_late_prices_uses_latest_report(spark, tmp_path):
    sales = table(
        spark,
        "house_id long, sale_price double, recorded_at timestamp_ntz",
        [(10, NAN, SOLD), (9, 1, None)],
    )
    prices = upkeep.merge_late_prices(
        sales, [table(spark, SALE_REPORT_SCHEMA, REPORTS)], str(tmp_path)
    )
    assert_rows(
        prices,
        [
            (9, 1, None, "kept"),
            (10, 800_000, 2, "filled"),
            (11, 600_000, 3, "inserted"),
        ],
    )


def test_export_study_reports_expensive_count_and_zone_mean(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        {"a.csv": "SalePrice,CentralAir,MSZoning\n700000,Y,RL\n5,Y,RL\nNA,N,RM\n"},
    )
    metrics = {
        row[:3]: row.value
        for row in exports.run_export_study(spark, str(folder)).collect()
    }
    assert (metrics["expensive", "", "rows"], metrics["mean", "RL", "SalePrice"]) == (
        1,
        350_002.5,
    )


def test_house_profile_aggregates_all_deliveries(spark, tmp_path):
    deliveries = [
        (name, table(spark, "sale_price double", [(price,), (NAN,)]))
        for name, price in (("a", 1), ("b", 3))
    ]
    assert_rows(
        upkeep.update_house_profile(spark, deliveries, str(tmp_path)),
        [("sale_price", 2, 2, 2, 1, 3, 1)],
    )


def test_streaming_profiles_and_outlier_alerts(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, SALE_REPORT_SCHEMA, REPORTS).write.parquet(input_dir)
    history = table(
        spark, "central_air string, sale_price double", [("Y", 580_000), ("Y", 640_000)]
    )
    missing_job, correlation_job, histogram_job, outlier_job = (
        StreamJob(spark, tmp_path / name) for name in "abcd"
    )
    feeds.track_missing_values(missing_job, input_dir).awaitTermination()
    feeds.track_price_correlations(correlation_job, input_dir).awaitTermination()
    feeds.track_price_histogram(histogram_job, input_dir, history).awaitTermination()
    feeds.alert_on_price_outliers(outlier_job, input_dir, history).awaitTermination()
    assert_rows(
        missing_job.published().filter("position = 1"), [("lot_area", 2, 40, 1)]
    )
    assert_rows(
        correlation_job.published().dropna(), [("living_area", -(0.75**0.5), 3)]
    )
    assert_rows(
        histogram_job.published().filter("n_stream > 0"), [(20, 0, 1), (60, 0, 2)]
    )
    assert_rows(
        outlier_job.appended().select("report_id", "side", "fence"),
        [(1, "high", 670_000)],
    )


def test_streaming_expensive_sale_alerts_and_daily_zone_means(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, SALE_REPORT_SCHEMA, REPORTS).write.parquet(input_dir)
    alert_job = StreamJob(spark, tmp_path / "alerts")
    daily_means_job = StreamJob(spark, tmp_path / "daily")
    feeds.alert_on_expensive_sales(alert_job, input_dir).awaitTermination()
    feeds.track_daily_zone_means(daily_means_job, input_dir).awaitTermination()
    assert_rows(alert_job.appended(), [(1, 10, "RL", 700_000, SOLD)])
    assert_rows(
        daily_means_job.revised(), [(date(2025, 1, 1), "RL", 2, 1, 650_000, 150, 900)]
    )
