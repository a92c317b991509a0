"""Apply vectorized functions to a text column in size-bounded batches, regardless of the table's other columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableloupe.functions.columns import get_column_type
from tableloupe.session import settings

SLICE_BYTES = 1 << 19
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ROW_KEY = ["id_hash", "text_hash"]


class AliasedTable:
    """An input DataFrame with positional column aliases, to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._df = df
        self.frame = df.toDF(*(f"c{i}" for i in range(len(df.columns))))

    def __getitem__(self, name: str) -> Column:
        return col(self.name_of(name))

    def name_of(self, name: str) -> str:
        """Return the alias of input column ``name`` in ``frame``."""
        get_column_type(self._df, name)
        return f"c{self._df.columns.index(name)}"

    def keyed(self, id_col: str, text_col: str) -> DataFrame:
        """Return ``frame`` with ``doc_id``, ``text`` and ``ROW_KEY`` added. The key is non-null even for null ids."""
        columns = {"doc_id": self[id_col], "text": self[text_col]}
        return self.frame.withColumns(
            columns | dict(zip(ROW_KEY, map(xxhash64, columns.values())))
        )

    def restore(
        self, aliased_df: DataFrame, new_columns: dict[str, Column] | None = None
    ) -> DataFrame:
        """Select the input columns under their original names and add ``new_columns``, replacing same-named ones."""
        new_columns = new_columns or {}
        columns = {
            i: col(f"c{i}").alias(self._df.columns[i])
            for i in self.places_beside(new_columns)
        }
        for append_index, (name, value) in enumerate(
            new_columns.items(), len(self._df.columns)
        ):
            columns[
                (
                    self._df.columns.index(name)
                    if name in self._df.columns
                    else append_index
                )
            ] = value.alias(name)
        return aliased_df.select(*(columns[i] for i in sorted(columns)))

    def places_beside(self, excluded_names: Iterable[str]) -> list[int]:
        """Return the indices of the input columns that are not in ``excluded_names``, ignoring case."""
        excluded_lower = {name.lower() for name in excluded_names}
        return [
            i
            for i, name in enumerate(self._df.columns)
            if name.lower() not in excluded_lower
        ]


def limit_batch_bytes(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Cap Arrow batches at ``max_bytes`` within a ``with`` block, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's default costs an executor hundreds of megabytes.
    """
    return settings(
        spark,
        (
            {}
            if spark.conf.get(_MAX_BATCH_BYTES_KEY, None)
            else {_MAX_BATCH_BYTES_KEY: max_bytes}
        ),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str | int, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text_col`` data, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def split_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into arrays of at most ``max_bytes``, plus one text."""
    return (
        batch.column(0)
        for batch in split_batches(
            [pa.record_batch([texts], names=["text"])], 0, max_bytes
        )
    )


def add_text_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of ``text_col``, without a shuffle.

    ``keep`` lists the input columns to retain (default: all). New columns replace existing ones of the same name.
    """
    table = AliasedTable(df)
    added_schema = StructType.fromDDL(schema)
    keep_indices = [
        i
        for i in table.places_beside(added_schema.names)
        if keep is None or df.columns[i] in keep
    ]
    input_cols = list(
        dict.fromkeys([*(f"c{i}" for i in keep_indices), table.name_of(text_col)])
    )
    input_df = table.frame.withColumn(
        table.name_of(text_col), table[text_col].cast("string")
    ).select(*input_cols)
    output_schema = StructType(
        input_df.schema.fields[: len(keep_indices)] + added_schema.fields
    )
    text_index = input_cols.index(table.name_of(text_col))
    n_passthrough = len(keep_indices)
    types = to_arrow_schema(added_schema).types
    names = output_schema.names

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_index, max_bytes):
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(batch.column(text_index)), types)
            ]
            yield pa.record_batch(batch.columns[:n_passthrough] + computed, names=names)
        # Release unused memory, since the worker process is reused by later stages.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process, output_schema).toDF(
        *(df.columns[i] for i in keep_indices), *added_schema.names
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, whose ``lower``, ``split`` and ``strip`` are ASCII-only. Nulls become empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
