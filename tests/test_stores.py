"""Tests for stores across reruns, replays and interrupted writes, using synthetic files and simulated failures."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest

from tableloupe.stores.corrections import CorrectionStore
from tableloupe.stores.csv_archive import CsvArchive
from tableloupe.stores.parts import PartStore
from tableloupe.stores.profile import ProfileStore
from tableloupe.stores.revisions import RevisionStore
from tests.plain_csv import write_folder
from tests.support import INF, NAN, assert_rows, table

REPORT_SCHEMA = "report_id long, id long, price double, received_at long"


@contextmanager
def stop_before_writing(folder_name: str):
    original_write = PartStore.write

    def write_or_fail(store: PartStore, *args, **kwargs):
        if store.folder.endswith(folder_name):
            raise InterruptedError
        return original_write(store, *args, **kwargs)

    with patch.object(PartStore, "write", write_or_fail), pytest.raises(
        InterruptedError
    ):
        yield


def test_uncommitted_write_is_never_read(spark, tmp_path):
    store = PartStore(spark, tmp_path, "id long")
    assert (store.last_number(), store.read().count(), store.latest().count()) == (
        0,
        0,
        0,
    )
    store.write(spark.range(2))
    no_marker_writer = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / f"00000002-{'f' * 32}"))
    assert (store.numbers(), store.latest().count()) == ([1], 2)
    store.write(spark.range(3))
    store.write(spark.range(9), number=2)
    assert (store.numbers(), store.latest().count(), store.read().count()) == (
        [1, 2],
        3,
        5,
    )


def test_revisions_replace_all_rows_with_matching_keys(spark, tmp_path):
    store = RevisionStore(spark, tmp_path, whole_every=3)
    for rows in (
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4), ("b", 5)],
        [("a", 6)],
        [],
        [(None, 7)],
    ):
        store.write(table(spark, "key string, value long", rows), "key")
    assert_rows(store.read(), [("a", 6), ("b", 4), ("b", 5), (None, 7)])
    assert not any("/00000002-" in path for path in store.read().inputFiles())


def test_archive_ingests_each_file_once_and_supports_schema_evolution(spark, tmp_path):
    folder = write_folder(tmp_path / "in", {})
    archive = CsvArchive(spark, tmp_path / "archive")
    assert archive.sync(folder) == archive.read({"n": "bigint"}).count() == 0
    assert (
        archive.sync(
            write_folder(folder, {"a.csv": "n,t\n1,007\n1,007\n", "empty.csv": ""})
        )
        == 2
    )
    assert archive.read().dtypes[3:] == [("n", "bigint"), ("t", "bigint")]

    write_folder(
        folder, {"a.csv": 'never "read again', "b.csv": '"x, y",t,n\ntrue,K,2.5\n'}
    )
    with stop_before_writing("ledger"):
        archive.sync(folder)
    assert archive.read().count() == 2

    resumed_archive = CsvArchive(spark, tmp_path / "archive")
    assert (resumed_archive.sync(folder), resumed_archive.sync(folder)) == (1, 0)
    assert resumed_archive.read().columns == [
        "file_path",
        "row_no",
        "load_no",
        "n",
        "t",
        "x, y",
    ]
    expected = [
        ("a.csv", 1, 1, 1.0, "007", None),
        ("a.csv", 2, 1, 1.0, "007", None),
        ("b.csv", 1, 2, 2.5, "K", True),
    ]
    assert_rows(resumed_archive.read(), expected)
    assert_rows(
        resumed_archive.loaded_files().drop("size_bytes"),
        [("a.csv", 1), ("empty.csv", 1), ("b.csv", 2)],
    )


@pytest.mark.parametrize(
    ("order", "max_pending"), [([0, 1, 2], 16), ([2, 1, 0, 1, 0], 2), ([1, 0, 2], 1)]
)
def test_corrections_do_not_depend_on_order_replays_or_compaction(
    spark, tmp_path, order, max_pending
):
    history = [
        (1, 10, 1),
        (1, 12, 2),
        (1, 11, 2),
        (1, 99, None),
        (1, INF, 3),
        (2, NAN, 1),
        (3, 30, 1),
        (4, None, 1),
    ]
    batches = [
        [(1, 2, 20, 5), (2, 3, 31, 9), (3, None, 1, 9)],
        [(4, 2, 21, 4), (5, 3, 30, 9), (6, 1, NAN, 9), (7, 5, 50, 1)],
        [],
    ]
    store = CorrectionStore(spark, tmp_path, "id", "price", max_pending=max_pending)
    for batch_index in order:
        store.start(table(spark, "id long, price double, at long", history), "at")
        store.merge(table(spark, REPORT_SCHEMA, batches[batch_index]))
    expected = [
        (1, 12, None, "kept"),
        (2, 20, 1, "filled"),
        (3, 30, 5, "replaced"),
        (4, None, None, "kept"),
    ]
    assert_rows(store.read(), [*expected, (5, 50, 7, "inserted")])


def test_interrupted_merge_leaves_table_readable(spark, tmp_path):
    store = CorrectionStore(spark, tmp_path, "id", "price", max_pending=1)
    batch_df = table(spark, REPORT_SCHEMA, [(7, 1, 11, 0)])
    with pytest.raises(FileNotFoundError, match="Start the table"):
        store.merge(batch_df)
    store.start(table(spark, "id long, price double, at long", [(1, 10, 0)]), "at")
    for folder_name, expected in [
        ("upserts", (1, 10, None, "kept")),
        ("snapshots", (1, 11, 7, "replaced")),
    ]:
        with stop_before_writing(folder_name):
            store.merge(batch_df)
        assert_rows(store.read(), [expected])
    store.merge(batch_df)
    assert_rows(store.read(), [(1, 11, 7, "replaced")])


def test_redelivery_replaces_previous_profile_statistics(spark, tmp_path):
    schema = "x double, flat double, y double"
    deliveries = [
        ("first", table(spark, schema, [(500, 9, 9)])),
        (
            "second",
            table(
                spark, schema, [(1e8 + 4, 0.1, 4), (INF, 0.1, 7), (1e8 + 9, NAN, None)]
            ),
        ),
        ("empty", table(spark, schema)),
        ("narrow", table(spark, "flat double", [(0.1,)])),
        ("first", table(spark, schema, [(1e8 + 1, 0.1, 1), (1e8 + 2, 0.1, 3)])),
    ]
    for name, df in deliveries:
        ProfileStore(spark, tmp_path, "y").update(name, df)
    store = ProfileStore(spark, tmp_path, "y")
    assert store.deliveries() == ["empty", "first", "narrow", "second"]
    assert_rows(
        store.read(),
        [
            (
                "x",
                1,
                4,
                1e8 + 4,
                1e8 + 1,
                1e8 + 9,
                np.corrcoef([1, 2, 4], [1, 3, 4])[0, 1],
            ),
            ("flat", 1, 5, 0.1, 0.1, 0.1, None),
            ("y", 2, 4, 3.75, 1, 7, 1.0),
        ],
    )
