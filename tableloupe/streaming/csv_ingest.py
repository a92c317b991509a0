"""Streaming ingestion of CSV files from a watched folder into a typed table."""

import hashlib
import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tableloupe.functions.columns import quoted
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.sources.csv_folder import CsvFolder
from tableloupe.sources.folders import (
    LISTING_SCHEMA,
    DataFile,
    Listing,
    list_files_at_uri,
    filter_new_files,
    qualify_path,
)
from tableloupe.streaming.job import StreamJob

_FILES_PER_TASK = 2_000


class CsvIngest:
    """Appends ``file_path``, ``row_no`` and the declared columns of every record, matched by header name.

    Any change to the folder listing triggers a micro-batch, which ingests the files not yet in the manifest. Records
    are committed once their files are in the manifest, so an interrupted or replayed batch causes no data loss or
    duplicates. Files must appear atomically, for example by being renamed into place.
    """

    def __init__(
        self,
        job: StreamJob,
        folder: str | os.PathLike,
        types: Mapping[str, str],
        pattern: str = "*.csv",
    ):
        self._job = job
        self._folder = qualify_path(job.spark, folder)
        self._types = dict(types)
        self._pattern = pattern
        column_defs = (
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )
        schema = StructType.fromDDL(
            ", ".join(["file_path string, row_no long", *column_defs])
        )
        self._records = job.parts("table", schema)
        self._ledger = job.parts("ledger", LISTING_SCHEMA)
        job.spark.dataSource.register(_FolderListingSource)

    def start(self, files_per_batch: int = 10_000) -> StreamingQuery:
        """Start the stream or resume it from its checkpoint, committing at most ``files_per_batch`` files at a time."""

        def write_batch(listing_df: DataFrame, _: int) -> None:
            new_files_df = checkpoint(filter_new_files(self._ledger.read(), listing_df))
            while self._store_next(new_files_df, files_per_batch) == files_per_batch:
                pass

        reader = self._job.spark.readStream.format(_FolderListingSource.name()).schema(
            LISTING_SCHEMA
        )
        return self._job.start(
            reader.load(
                folder=self._folder, pattern=self._pattern
            ).writeStream.foreachBatch(write_batch)
        )

    def run(self) -> None:
        """Run the stream until it terminates, by default once all available files have been ingested."""
        self.start().awaitTermination()

    def table(self) -> DataFrame:
        """Return the records committed so far."""
        return self._records.read(self._ledger.numbers())

    def _store_next(self, files_df: DataFrame, max_files: int) -> int:
        files = Listing.measured(
            filter_new_files(self._ledger.read(), files_df)
            .orderBy("file_path")
            .limit(max_files)
        )
        if files.n_files:
            df = CsvFolder(files_df.sparkSession, self._folder, files=files).select(
                self._types, with_origin=True
            )
            self._ledger.write(files.table, self._records.write(df))
        return files.n_files


class _FolderListingSource(DataSource):
    """Streams folder listings, since Spark's file source skips most file names that start with an underscore."""

    @classmethod
    def name(cls) -> str:
        return "tableloupe_watched_folder"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"], self.options["pattern"])


class _ListingReader(DataSourceStreamReader):
    def __init__(self, folder: str, pattern: str):
        self._folder, self._pattern = folder, pattern

    def initialOffset(self) -> dict:
        return {"names": ""}

    def latestOffset(self) -> dict:
        names = "/".join(
            file.name for file in list_files_at_uri(self._folder, self._pattern)
        )
        return {"names": hashlib.sha256(names.encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """List the folder once per batch and partition the files. An empty folder yields one empty partition."""
        files = list_files_at_uri(self._folder, self._pattern)
        start_indices = range(0, len(files) or 1, _FILES_PER_TASK)
        return [InputPartition(files[i : i + _FILES_PER_TASK]) for i in start_indices]

    def read(self, partition: InputPartition) -> Iterator[DataFile]:
        return iter(partition.value)
