"""A persistent table with one value per key that supports upserts of late-arriving and corrected values."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from tableloupe.functions.cells import all_finite, finite, is_present
from tableloupe.functions.columns import column
from tableloupe.stores.parts import PartStore


@dataclass(frozen=True)
class CorrectionStore:
    """A merge-on-read table holding an initial ``value`` per ``key`` and the report that overrides it.

    The report with the latest ``received_at`` takes precedence, with ties broken by the highest ``report_id``. This is
    a max aggregation, so merges are idempotent and order-independent, and an older report never overwrites a newer one.

    An upsert writes only its batch's latest report per key, so its cost does not depend on the table size. Reads merge
    the latest snapshot with subsequent upserts. After ``max_pending`` upserts, they are compacted into a new snapshot.
    """

    spark: SparkSession
    path: str | os.PathLike
    key: str
    value: str
    report_id: str = "report_id"
    received_at: str = "received_at"
    max_pending: int = 16

    def start(self, df: DataFrame, recorded_at: str) -> None:
        """Write the initial snapshot if absent, using each key's latest finite value (the highest on ties)."""
        value = finite(df, self.value)
        latest = F.max(
            when(
                value.isNotNull(), struct(column(df, recorded_at), value.alias("value"))
            )
        )
        by_key = df.filter(is_present(df, self.key)).groupBy(
            column(df, self.key).alias("key")
        )
        self._snapshots.write(
            by_key.agg(lit(True).alias("is_known"), latest["value"].alias("start")),
            number=1,
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert a batch of reports, ignoring those without a key or a finite value."""
        snapshot_version = self._snapshots.last_number()
        if not snapshot_version:
            raise FileNotFoundError(
                f"Start the table in {self.path} before merging into it"
            )
        report = struct(
            column(reports, self.received_at).alias("received_at"),
            column(reports, self.report_id).alias("id"),
            finite(reports, self.value).alias("value"),
        )
        valid_reports = reports.filter(
            is_present(reports, self.key) & all_finite(reports, self.value)
        )
        latest = valid_reports.groupBy(column(reports, self.key).alias("key")).agg(
            F.max(report).alias("report")
        )
        version = self._upserts.write(
            latest, max(snapshot_version, self._upserts.last_number()) + 1
        )
        if version - snapshot_version >= self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Compact pending upserts into a snapshot with the version number of the latest upsert."""
        self._snapshots.write(self._state(), self._upserts.last_number())

    def read(self) -> DataFrame:
        """Return the key, value, applied report ID and ``outcome``: 'kept', 'inserted', 'filled' or 'replaced'."""
        outcome = """CASE WHEN report IS NULL THEN 'kept' WHEN is_known IS NULL THEN 'inserted'
                          WHEN start IS NULL THEN 'filled' ELSE 'replaced' END"""
        df = self._state().selectExpr(
            "key", "coalesce(report.value, start)", "report.id", outcome
        )
        return df.toDF(self.key, self.value, self.report_id, "outcome")

    def _state(self) -> DataFrame:
        snapshot_version = self._snapshots.last_number()
        snapshot = self._snapshots.latest()
        if pending := [
            version for version in self._upserts.numbers() if version > snapshot_version
        ]:
            combined = snapshot.unionByName(
                self._upserts.read(pending), allowMissingColumns=True
            )
            return combined.groupBy("key").agg(
                *(F.max(name).alias(name) for name in ("is_known", "start", "report"))
            )
        if "report" not in snapshot.columns:
            return snapshot.withColumn(
                "report", lit(None).cast("struct<id: long, value: double>")
            )
        return snapshot

    @property
    def _snapshots(self) -> PartStore:
        return PartStore(self.spark, f"{self.path}/snapshots")

    @property
    def _upserts(self) -> PartStore:
        return PartStore(self.spark, f"{self.path}/upserts")
