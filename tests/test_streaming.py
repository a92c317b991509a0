"""Tests for streaming jobs across batches, duplicates and restarts, using synthetic data and simulated failures."""

from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tableloupe.session import settings
from tableloupe.stores.parts import PartStore
from tableloupe.streaming import monitors
from tableloupe.streaming.csv_ingest import CsvIngest, _ListingReader
from tableloupe.streaming.job import StreamJob, read_parquet_stream
from tests.plain_csv import write_folder
from tests.support import INF, NAN, assert_rows, table

SCHEMA = "id long, g string, x long, y double"
BATCHES = [
    [
        (1, "a", 1, 1),
        (2, "a", 2, 3),
        (2, "a", 2, 3),
        (3, None, None, 50),
        (4, "a", 7, NAN),
    ],
    [
        (1, "a", 1, 1),
        (5, "b", 4, 4),
        (6, "a", None, -9),
        (3, None, None, 50),
        (7, "a", 1, INF),
    ],
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Use two shuffle partitions: each query start opens a state store per partition, and two suffice to split state."""
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, tmp_path / "job")


def write_and_process_batch(
    job, start_query, rows, schema=SCHEMA, files_per_batch=2
) -> None:
    """Append the rows to the input directory, start the streaming query and wait for it to finish."""
    input_dir = f"{job.folder}-inbox"
    table(job.spark, schema, rows).write.mode("append").parquet(input_dir)
    start_query(
        job, read_parquet_stream(job.spark, input_dir, schema, files_per_batch)
    ).awaitTermination()


def fail_after_write():
    """Return a patch that fails a batch after its output is written, when a non-idempotent retry would count it twice."""
    original_write = PartStore.write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    return patch.object(PartStore, "write", write_then_fail)


def test_missing_value_report_updates_each_batch_and_recovers_from_failure(job):
    write_and_process_batch(job, monitors.track_missing, BATCHES[0])
    assert_rows(job.published(), [("g", 1, 20, 1), ("x", 1, 20, 2), ("y", 1, 20, 3)])
    with fail_after_write(), pytest.raises(StreamingQueryException):
        write_and_process_batch(job, monitors.track_missing, BATCHES[1])
    write_and_process_batch(job, monitors.track_missing, [])
    assert_rows(job.published(), [("x", 3, 30, 1), ("g", 2, 20, 2), ("y", 1, 10, 3)])


def test_long_running_job_publishes_after_each_batch(spark, tmp_path):
    job = StreamJob(spark, tmp_path / "job", every="100 milliseconds")
    input_dir = write_folder(tmp_path / "inbox", {})
    query = monitors.track_missing(job, read_parquet_stream(spark, input_dir, "x long"))
    try:
        for value, missing_pct in [(None, 100), (1, 50)]:
            table(spark, "x long", [(value,)]).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert_rows(job.published(), [("x", 1, missing_pct, 1)])
    finally:
        query.stop()


def test_correlations_deduplicate_records(job):
    for rows in BATCHES:
        write_and_process_batch(
            job,
            partial(monitors.track_correlations, key="id", target="y", names=["x"]),
            rows,
        )
    assert_rows(job.published(), [("x", 13 / 14, 3)])


def test_histogram_keeps_initial_bins_across_restarts(spark, job):
    for rows, history_values in zip(BATCHES, ([0, 1, 4, INF], [1000])):
        history_df = table(spark, "y double", zip(history_values))
        write_and_process_batch(
            job,
            partial(
                monitors.track_histogram, key="id", name="y", history=history_df, bins=2
            ),
            rows,
        )
    assert_rows(job.published(), [(-1, 0, 1), (0, 2, 1), (1, 1, 2), (2, 0, 1)])


def test_matching_rows_are_emitted_exactly_once(job):
    for rows in BATCHES:
        write_and_process_batch(
            job,
            partial(monitors.announce_matches, key="id", condition=col("x") < 3),
            rows,
        )
    assert_rows(job.appended().select("id"), [(1,), (2,), (7,)])
    assert (
        job.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_outlier_detection_uses_historical_fences_per_group(spark, job, either_plan):
    history_df = table(
        spark,
        "g string, y double",
        [(group, y) for group in ("a", "c", "d", None) for y in (0, 0.5, 1)],
    )
    for rows in BATCHES:
        write_and_process_batch(
            job,
            partial(
                monitors.announce_outliers,
                key="id",
                name="y",
                by="g",
                history=history_df,
            ),
            rows,
        )
    assert_rows(
        job.appended().select("id", "side", "fence"),
        [(2, "high", 1.5), (6, "low", -0.5)],
    )


def test_daily_means_update_past_days_and_count_late_records(job):
    sold_at = datetime(2025, 1, 1, 12)
    max_delay = timedelta(hours=720)
    duplicate_row = (1, "a", 10, sold_at, sold_at)
    batches = [
        [duplicate_row, (2, None, 1, sold_at, sold_at), (3, "a", 1, None, sold_at)],
        [
            duplicate_row,
            (4, "a", 20, sold_at, sold_at + max_delay),
            (5, "a", None, sold_at, sold_at + max_delay),
        ],
        [
            duplicate_row,
            (6, "a", 99, sold_at, sold_at + max_delay + timedelta(minutes=1)),
            (7, "b", 5, sold_at - 9 * max_delay, sold_at + max_delay),
        ],
    ]
    time_config = monitors.EventTimeConfig(happened_at="sold", received_at="got")
    start_query = partial(
        monitors.track_daily_means,
        key="id",
        by="g",
        means={"mean_y": "y"},
        times=time_config,
    )
    for rows in batches:
        write_and_process_batch(
            job,
            start_query,
            rows,
            "id long, g string, y double, sold timestamp_ntz, got timestamp_ntz",
            None,
        )
    assert_rows(
        job.revised(),
        [(date(2025, 1, 1), "a", 3, 1, 15), (date(2024, 4, 6), "b", 0, 1, None)],
    )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_daily_means_handle_out_of_order_files_and_write_only_changed_days(
    job, files_per_batch
):
    days = [datetime(2025, 1, 1) + timedelta(days=offset) for offset in range(10)]
    schema = "id long, g string, at timestamp_ntz"
    time_config = monitors.EventTimeConfig("at", "at")
    start_query = partial(
        monitors.track_daily_means, key="id", by="g", means={}, times=time_config
    )
    write_and_process_batch(
        job,
        start_query,
        [(i, "a", days[i % 10]) for i in range(60)],
        schema,
        files_per_batch,
    )
    write_and_process_batch(
        job, start_query, [(60, "a", days[0]), (1, "a", days[1])], schema, None
    )
    assert_rows(
        job.revised(), [(day.date(), "a", 6 + (day == days[0]), 0) for day in days]
    )
    assert job.parts("table").latest().count() == 1


def test_pre_epoch_records_are_counted_once(job):
    pre_epoch = datetime(1965, 1, 1)
    start_query = partial(
        monitors.track_daily_means,
        key="id",
        by="g",
        means={},
        times=monitors.EventTimeConfig("at", "at"),
    )
    for ids in ([1, 2], [2, 3], [3, 4]):
        write_and_process_batch(
            job,
            start_query,
            [(i, "a", pre_epoch) for i in ids],
            "id long, g string, at timestamp_ntz",
            None,
        )
    assert_rows(job.revised(), [(pre_epoch.date(), "a", 4, 0)])


def test_new_files_are_ingested_exactly_once(job, tmp_path):
    folder = write_folder(tmp_path / "in box", {})
    ingest = CsvIngest(job, folder, {"Id": "bigint", "Price": "double"})
    ingest.start().awaitTermination()
    assert_rows(ingest.table(), [])

    ignored_files = dict.fromkeys(["year=2025/a.csv", ".b.csv", "c.CSV"], "Id\n0")
    write_folder(
        folder,
        {
            "á [1] 5%.csv": "Id,Price\n1,2.5\nx,NA\n",
            "_a.csv": "Id\n3",
            "empty.csv": "",
            **ignored_files,
        },
    )
    ingest.start(files_per_batch=2).awaitTermination()
    write_folder(folder, {"b.csv": 'Other,Price,Id\n"\n",7,4\n'})
    with fail_after_write(), pytest.raises(StreamingQueryException):
        ingest.start().awaitTermination()
    ingest.start().awaitTermination()
    expected = [("á [1] 5%.csv", 1, 1, 2.5), ("á [1] 5%.csv", 2, None, None)]
    expected += [("_a.csv", 1, 3, None), ("b.csv", 1, 4, 7)]
    assert_rows(ingest.table(), expected)


def test_partitions_share_one_listing_of_a_large_folder(tmp_path):
    file_names = [f"{prefix}{i}.csv" for prefix in ("", "_") for i in range(2100)]
    reader = _ListingReader(
        f"file:{write_folder(tmp_path, dict.fromkeys(file_names, ''))}", "*.csv"
    )
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    write_folder(tmp_path, {"next_batch.csv": ""})
    assert len(partitions) > 1
    assert [
        file.name for partition in partitions for file in reader.read(partition)
    ] == sorted(file_names)


def test_running_query_ingests_underscore_prefixed_files_exactly_once(spark, tmp_path):
    folder = write_folder(tmp_path / "in", {})
    expected = []
    ingest = CsvIngest(
        StreamJob(spark, tmp_path / "job", every="100 milliseconds"),
        folder,
        {"Id": "bigint"},
    )
    for file_names in (["_year=2025.csv", "_late.csv"], ["_after_restart.csv"]):
        query = ingest.start()
        try:
            for file_name in file_names:
                write_folder(tmp_path, {file_name: "Id\n1"}).joinpath(file_name).rename(
                    folder / file_name
                )
                query.processAllAvailable()
                expected.append((file_name, 1, 1))
                assert_rows(ingest.table(), expected)
        finally:
            query.stop()
