"""A merge-on-read table in which each write upserts rows by key and leaves other keys unchanged."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tableloupe.functions.columns import quoted
from tableloupe.stores.parts import PartStore


class RevisionStore:
    """Stores each write as a part, compacting every ``whole_every`` writes to bound the number of parts to read."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, whole_every: int = 64
    ):
        self._parts = PartStore(spark, folder)
        self._whole_every = whole_every

    def exists(self) -> bool:
        return self._parts.last_number() > 0

    def write(self, rows: DataFrame, *keys: str) -> None:
        """Upsert ``rows``, replacing all earlier rows with the same keys. Each key should have few rows."""
        revision = self._parts.last_number() + 1
        versioned_df = rows.withColumns(
            {"__key": struct(*map(quoted, keys)), "__revision": lit(revision)}
        )
        if revision % self._whole_every == 0:
            versioned_df = _filter_latest_revision(
                self._recent().unionByName(versioned_df)
            )
        self._parts.write(versioned_df, revision)

    def read(self) -> DataFrame:
        """Return the latest rows for each key. Raises if nothing has been written yet."""
        return _filter_latest_revision(self._recent()).drop("__key", "__revision")

    def _recent(self) -> DataFrame:
        last_revision = self._parts.last_number()
        return self._parts.read(
            range(
                max(last_revision - last_revision % self._whole_every, 1),
                last_revision + 1,
            )
        )


def _filter_latest_revision(versioned_df: DataFrame) -> DataFrame:
    latest_revision = F.max("__revision").over(Window.partitionBy("__key"))
    return (
        versioned_df.withColumn("__latest", latest_revision)
        .filter("__revision = __latest")
        .drop("__latest")
    )
