"""Read a folder of CSV files as one table, matching columns by header name rather than position."""

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode_outer,
    expr,
    format_string,
    get,
    posexplode_outer,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tableloupe.functions import csv_text
from tableloupe.functions.columns import ColumnError
from tableloupe.session import create_case_sensitive_session
from tableloupe.sources.csv_blocks import read_blocks, read_file_heads
from tableloupe.sources.csv_columns import TypedColumns
from tableloupe.sources.folders import DataFile, Listing, list_files, qualify_path

LINEAGE_COLUMNS = ("file_path", "row_no")


@dataclass(frozen=True)
class CsvColumn:
    """A column's name, bitmask of observed value types (``kinds``) and count of non-missing values."""

    name: str
    kinds: int
    n_values: int

    @property
    def data_type(self) -> str:
        return csv_text.infer_column_type(self.kinds)


@dataclass(frozen=True)
class CsvProfile:
    """The number of records in a folder, and its columns in order of first appearance."""

    n_rows: int
    columns: list[CsvColumn]

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.data_type for column in self.columns}

    @property
    def missing_counts(self) -> dict[str, int]:
        """The missing-value count per column, including all records from files that lack the column."""
        return {column.name: self.n_rows - column.n_values for column in self.columns}


class CsvFolder:
    """A reader for a folder of CSV files, listed once. Reading a malformed file's records raises an error naming it.

    Raises ``FileNotFoundError`` if no file matches ``pattern``. An explicit ``files`` listing is used even if empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        pattern: str = "*.csv",
        missing_tokens: Iterable[str] = csv_text.MISSING_TOKENS,
        files: Sequence[DataFile] | Listing | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, folder)
        self.missing_tokens = tuple(missing_tokens)
        if files is None and not (files := list_files(spark, self.path, pattern)):
            raise FileNotFoundError(f"No file in {folder} matches {pattern!r}")
        self.files = files if isinstance(files, Listing) else Listing.of(spark, files)

    def manifest(self) -> DataFrame:
        """Return ``file_path`` and ``size_bytes`` for each file."""
        return self.files.table

    @cached_property
    def blocks(self) -> DataFrame:
        """Record-aligned blocks of all files, including malformed ones; see :func:`read_blocks`."""
        return read_blocks(self.path, self.files)

    def records(self, **block_exprs: Column) -> DataFrame:
        """Return the rows of :func:`split_records`. Evaluating ``fields`` for a malformed file raises an error.

        ``block_exprs`` are evaluated once per block and added as columns to each of its records.
        """
        extra_fields_reason = format_string(
            "record %d has more fields than its header", "row_no"
        )
        reason = coalesce(
            "flaw", when(size("fields") > size("header"), extra_fields_reason)
        )
        error = raise_error(
            format_string("The CSV file '%s' is malformed: %s", "file_path", reason)
        )
        validated_fields = when(reason.isNull(), col("fields")).otherwise(error)
        return split_records(self.blocks.withColumns(block_exprs)).withColumn(
            "fields", validated_fields
        )

    def scan(self) -> DataFrame:
        """Return ``file_path``, ``row_no`` and ``fields``: one unquoted string per header column, null if empty."""
        is_complete = "size(fields) = size(header) AND NOT array_contains(fields, '')"
        padded = (
            "zip_with(fields, header, (field, name) -> if(field = '', NULL, field))"
        )
        return (
            self.records()
            .filter("row_no > 0")
            .selectExpr(
                *LINEAGE_COLUMNS, f"if({is_complete}, fields, {padded}) AS fields"
            )
        )

    def cells(self) -> DataFrame:
        """Return one row per record and column: index (``place``), ``name``, unquoted ``text`` and type (``kind``).

        ``kind`` is 0 for missing values and for the header row, which is included so that header-only files appear.
        """
        exploded = self.records().select(
            *LINEAGE_COLUMNS,
            "fields",
            posexplode_outer("header").alias("place", "name"),
        )
        cells = exploded.selectExpr(
            *LINEAGE_COLUMNS, "place", "name", "get(fields, place) AS text"
        )
        return cells.withColumn("kind", self._kind())

    @cached_property
    def names(self) -> list[str]:
        """The sorted, distinct column names across all headers, found without parsing data records into fields."""
        names = (
            self.blocks.filter("first_no = 0")
            .select(explode_outer("header"))
            .distinct()
            .dropna()
        )
        return sorted(name for (name,) in names.collect())

    @cached_property
    def profile(self) -> CsvProfile:
        """Column names, types and counts from one full scan. Only one row per column is collected to the driver."""
        # Group values by two numeric keys: header hash and column index. Only header rows carry the column names
        # and file path, which determine the column order.
        lines = self.records(layout=xxhash64("header"))
        header_info = when(col("row_no") == 0, struct("file_path", "header")).alias(
            "heading"
        )
        lines = lines.select("layout", "row_no", header_info, "fields")
        cells = lines.select(
            "layout",
            "row_no",
            "heading",
            posexplode_outer("fields").alias("place", "text"),
        )
        cells = cells.withColumns(
            {"name": get("heading.header", "place"), "kind": self._kind()}
        )
        type_counts = cells.groupBy(
            "layout", "place", "name", "heading.file_path", "kind"
        ).count()
        position_stats = type_counts.groupBy("layout", "place").agg(
            F.max("name").alias("name"),
            F.min("file_path").alias("file_path"),
            bit_or("kind").alias("kinds"),
            expr("sum(if(kind > 0, count, 0)) AS n_values"),
            expr("sum(if(file_path IS NULL AND place = 0, count, 0)) AS n_rows"),
        )
        column_stats = position_stats.groupBy("name").agg(
            F.min(struct("file_path", "place")).alias("first_seen"),
            bit_or("kinds").alias("kinds"),
            F.sum("n_values").alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
        )
        rows = sorted(column_stats.collect(), key=lambda row: row.first_seen)
        columns = [CsvColumn(row["name"], row.kinds, row.n_values) for row in rows]
        return CsvProfile(sum(row.n_rows for row in rows), columns)

    def load(
        self, declared: Mapping[str, str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Union all files by column name, inferring types from all values unless overridden in ``declared``."""
        types = self.profile.types | dict(declared or {})
        return self._named_columns(
            types, with_origin, all_fit=types == self.profile.types
        )

    def select(self, types: Mapping[str, str], with_origin: bool = False) -> DataFrame:
        """Read the given columns as bigint, double, boolean or string, without a schema inference pass.

        Missing and invalid values become null. ``with_origin`` prepends ``file_path`` and ``row_no``. If two names
        differ only by case, the result belongs to a case-sensitive copy of the session.
        """
        return self._named_columns(types, with_origin, all_fit=False)

    def numbered_columns(
        self, types: Mapping[str, str], all_fit: bool = False
    ) -> DataFrame:
        """Return ``LINEAGE_COLUMNS`` and the typed columns, aliased ``c0``, ``c1``, etc. so any header name is safe."""
        columns = TypedColumns(types, self.missing_tokens, all_fit)
        records = columns.convert(self.records(**columns.places).filter("row_no > 0"))
        return records.select(
            *LINEAGE_COLUMNS,
            *(columns.value(name).alias(f"c{i}") for i, name in enumerate(types)),
        )

    def opening(self, n: int) -> "CsvFolder":
        """Return a copy limited to the first ``n`` records of each file. The rest of a large file is not read."""
        head = self.with_files(self.files)
        head.blocks = read_file_heads(self.path, self.files, n)
        return head

    def with_files(
        self, files: Listing, spark: SparkSession | None = None
    ) -> "CsvFolder":
        """Return a reader with the same path and options for a different file listing or session."""
        return CsvFolder(
            spark or self.spark,
            self.path,
            missing_tokens=self.missing_tokens,
            files=files,
        )

    def _kind(self) -> Column:
        is_missing = csv_text.is_gap("text", self.missing_tokens)
        return expr(
            f"if(row_no = 0 OR {is_missing}, 0, {csv_text.infer_value_type('text')})"
        )

    def _named_columns(
        self, types: Mapping[str, str], with_origin: bool, all_fit: bool
    ) -> DataFrame:
        if with_origin and (conflicts := set(LINEAGE_COLUMNS) & set(types)):
            raise ColumnError(f"The files already have a column {min(conflicts)!r}")
        names = [*LINEAGE_COLUMNS, *types] if with_origin else list(types)
        source = self
        if len({name.lower() for name in names}) < len(names):
            case_sensitive_spark = create_case_sensitive_session(self.spark)
            source = self.with_files(
                self.files.in_session(case_sensitive_spark), case_sensitive_spark
            )
        typed_df = source.numbered_columns(types, all_fit)
        return (typed_df if with_origin else typed_df.drop(*LINEAGE_COLUMNS)).toDF(
            *names
        )


def split_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, headers included, with ``row_no``, the raw ``record`` and ``fields``."""
    metadata_cols = blocks.drop("text", "records").columns
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would parse each block a second time.
    lines = blocks.select(
        *metadata_cols, posexplode_outer("records").alias("place", "record")
    )
    fields = f"if(flaw IS NULL, {csv_text.fields('record')}, NULL) AS fields"
    return lines.selectExpr(
        *metadata_cols, "first_no + place AS row_no", "record", fields
    ).filter("row_no >= 0")
