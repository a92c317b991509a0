"""Helpers for reading streams and running checkpointed queries that restart without data loss or duplicates."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableloupe.session import settings
from tableloupe.sources.folders import qualify_path
from tableloupe.stores.parts import PartStore
from tableloupe.stores.revisions import RevisionStore

# Applied unless overridden in the session config.
_STREAM_DEFAULTS = {
    # The keys seen so far can outgrow the heap, so store state in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str | os.PathLike,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in a folder as a stream with the given schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(os.fspath(folder))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate an at-least-once stream, assuming rows with the same ``key`` are duplicates.

    Keys stay in state indefinitely (no watermark), so rows may arrive out of order and arbitrarily late.
    """
    return stream_df.dropDuplicates([key])


class StreamJob:
    """Manages one streaming query's checkpoint, output ``table`` and optional comparison baseline.

    By default a run processes all available data and then stops, which suits scheduled jobs. With an ``every``
    trigger interval, such as '1 minute', it keeps running. Restarting in the same folder resumes from the checkpoint.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, every: str | None = None
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to the table. The file sink's metadata log provides exactly-once semantics."""
        return self.start(
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/table"
            )
        )

    def appended(self) -> DataFrame:
        """Return the rows appended so far."""
        return self.spark.read.parquet(f"{self.folder}/table")

    def publish(
        self,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """After each batch, apply ``transform`` to a streaming aggregate and write it as the next table version.

        A batch replayed after a restart writes the same results again, which is harmless.
        """
        versions = self.parts("table")

        def write_batch(batch_df: DataFrame, _: int) -> None:
            versions.write(transform(batch_df))

        return self.start(
            agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )

    def published(self) -> DataFrame:
        """Return the latest version of the table."""
        return self.parts("table").latest()

    def revise(self, agg_df: DataFrame, *keys: str) -> StreamingQuery:
        """After each batch, upsert the changed rows of a streaming aggregate grouped by ``keys``.

        The upsert is idempotent, so replaying a batch after a restart is harmless.
        """
        revisions = RevisionStore(self.spark, f"{self.folder}/table")

        def upsert_batch(updates_df: DataFrame, _: int) -> None:
            revisions.write(updates_df, *keys)

        return self.start(
            agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )

    def revised(self) -> DataFrame:
        """Return the latest row for each key."""
        return RevisionStore(self.spark, f"{self.folder}/table").read()

    def baseline(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the baseline, computed and stored once so that restarts neither rescan history nor change it."""
        baseline_store = self.parts("baseline")
        if not baseline_store.last_number():
            baseline_store.write(compute())
        return baseline_store.latest()

    def parts(self, name: str, schema: StructType | str | None = None) -> PartStore:
        return PartStore(self.spark, f"{self.folder}/{name}", schema)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream with this job's checkpoint and trigger."""
        # A query copies the session config at startup, so the defaults only need to be set while it starts.
        defaults = {
            key: value
            for key, value in _STREAM_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        with settings(self.spark, defaults):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**self._trigger)
                .start()
            )
