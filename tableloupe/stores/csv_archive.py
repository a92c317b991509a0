"""Incremental ingestion of a growing folder of CSV files into a stored table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit

from tableloupe.functions import csv_text
from tableloupe.functions.columns import column
from tableloupe.operators.reshape import melt
from tableloupe.plans.small import create_small_df
from tableloupe.sources.csv_folder import LINEAGE_COLUMNS, CsvFolder
from tableloupe.sources.folders import (
    LISTING_SCHEMA,
    Listing,
    filter_new_files,
    list_files,
)
from tableloupe.stores.parts import PartStore

_MANIFEST_SCHEMA = f"{LISTING_SCHEMA}, load_no long"
_COLUMNS_SCHEMA = "place int, name string, kinds int"


class CsvArchive:
    """Stores each CSV record in a folder exactly once, with its ``file_path``, ``row_no`` and ``load_no``.

    A load writes its records, then the column metadata, and finally the file manifest, which commits the load.
    Output from an interrupted load is never read. Fields are stored as strings in positional columns, so a later
    file can add a column of any name, or widen a type, without rewriting earlier loads.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._records = PartStore(spark, f"{path}/records")
        self._columns = PartStore(spark, f"{path}/columns", _COLUMNS_SCHEMA)
        self._ledger = PartStore(spark, f"{path}/ledger", _MANIFEST_SCHEMA)

    def sync(self, folder: str | os.PathLike, pattern: str = "*.csv") -> int:
        """Load files whose names are not yet in the manifest and return the number of files loaded."""
        files = Listing.of(self._spark, list_files(self._spark, folder, pattern))
        if self._ledger.last_number():
            files = Listing.measured(filter_new_files(self.loaded_files(), files.table))
        if not files.n_files:
            return 0
        source = CsvFolder(self._spark, folder, files=files)
        type_masks = self._kinds()
        names = list(dict.fromkeys([*type_masks, *source.opening(0).names]))

        load_no = lit(len(self._ledger.numbers()) + 1).cast("long")
        records_df = source.numbered_columns(dict.fromkeys(names, "string"))
        part_number = self._records.write(records_df.withColumn("load_no", load_no))
        new_masks = _infer_kinds_by_position(
            self._stored(len(names), [part_number]).drop(*LINEAGE_COLUMNS, "load_no")
        )
        columns = [
            (i, name, type_masks.get(name, 0) | new_masks.get(i, 0))
            for i, name in enumerate(names)
        ]
        self._columns.write(
            create_small_df(self._spark, columns, _COLUMNS_SCHEMA).coalesce(1),
            part_number,
        )
        self._ledger.write(files.table.withColumn("load_no", load_no), part_number)
        return files.n_files

    def loaded_files(self) -> DataFrame:
        """Return ``file_path``, ``size_bytes`` and ``load_no`` for every loaded file, even those with no records."""
        return self._ledger.read()

    def read(self, types: dict[str, str] | None = None) -> DataFrame:
        """Read the stored records using the inferred schema, or only the columns and types given in ``types``."""
        part_numbers = self._ledger.numbers()
        masks = self._kinds()
        types = (
            {name: csv_text.infer_column_type(mask) for name, mask in masks.items()}
            if types is None
            else types
        )
        column_map = {name: f"c{i}" for i, name in enumerate(masks)}
        records_df = self._stored(len(masks), part_numbers)
        casts = (
            csv_text.cast_value(column_map.get(name, "string(NULL)"), dtype)
            for name, dtype in types.items()
        )
        return records_df.selectExpr(*LINEAGE_COLUMNS, "load_no", *casts).toDF(
            *LINEAGE_COLUMNS, "load_no", *types
        )

    def _stored(self, n_columns: int, part_numbers: list[int]) -> DataFrame:
        schema = "file_path string, row_no long, load_no long" + "".join(
            f", c{i} string" for i in range(n_columns)
        )
        return PartStore(self._spark, self._records.folder, schema).read(part_numbers)

    def _kinds(self) -> dict[str, int]:
        """Return the bitmask of value types seen so far for each column, in stored column order."""
        last_load = self._ledger.last_number()
        rows = self._columns.read([last_load]).collect() if last_load else []
        return {name: type_mask for _, name, type_mask in sorted(rows)}


def _infer_kinds_by_position(raw_df: DataFrame) -> dict[int, int]:
    if not raw_df.columns:
        return {}
    melted_df = melt(raw_df, raw_df.columns, column).filter(col("value").isNotNull())
    return dict(
        melted_df.groupBy("column_no")
        .agg(bit_or(expr(csv_text.infer_value_type("value"))))
        .collect()
    )
