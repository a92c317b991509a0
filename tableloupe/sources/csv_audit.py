"""Data quality reports for a folder of CSV files, for use before or during a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_or,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tableloupe.functions import csv_text
from tableloupe.functions.columns import lookup_column_name
from tableloupe.operators.missing import rank_missing_counts
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.plans.lookup import Lookup
from tableloupe.plans.small import rank_small_df, create_small_df
from tableloupe.sources.csv_folder import LINEAGE_COLUMNS, CsvFolder, split_records


def inferred_types(folder: CsvFolder) -> DataFrame:
    """Return ``column_name``, ``column_type`` and ``n_values`` (the non-missing count) for each column."""
    rows = [
        (column.name, column.data_type, column.n_values)
        for column in folder.profile.columns
    ]
    return create_small_df(
        folder.spark, rows, "column_name string, column_type string, n_values long"
    )


def missing_counts(folder: CsvFolder) -> DataFrame:
    """Return ``missing_count`` and ``n_rows`` per ``column_name``. A column absent from a file counts as missing."""
    rows = [
        (name, n_missing, folder.profile.n_rows)
        for name, n_missing in folder.profile.missing_counts.items()
    ]
    return create_small_df(
        folder.spark, rows, "column_name string, missing_count long, n_rows long"
    )


def missing_report(folder: CsvFolder) -> DataFrame:
    """Rank columns by missing count across all files. Reuses the type inference pass, so no load is needed."""
    counts = folder.profile.missing_counts
    totals = create_small_df(
        folder.spark,
        [(folder.profile.n_rows, list(counts.values()))],
        "n_rows long, gaps array<long>",
    )
    return rank_missing_counts(totals, list(counts))


def gap_spellings(folder: CsvFolder) -> DataFrame:
    """Return ``n_cells`` and ``n_files`` per ``column_name`` and missing-value representation (``spelling``).

    ``spelling`` is a missing-value token, '(empty)' for an empty or omitted trailing field, or '(absent)' if the file
    lacks the column. Absent cells are never materialised: their counts are the folder totals minus the totals of the
    files that have the column.
    """
    missing_token = expr(
        "CASE WHEN kind > 0 OR row_no = 0 THEN NULL WHEN text <> '' THEN text ELSE '(empty)' END"
    )
    cells = (
        folder.cells()
        .withColumn("spelling", missing_token)
        .withColumnRenamed("name", "column_name")
    )
    n_records = count_if(col("row_no") > 0).alias("n")
    per_file = checkpoint(
        cells.groupBy("file_path", "column_name", "place", "spelling").agg(n_records)
    )
    count_exprs = [
        expr("sum(n) AS n_cells"),
        expr("count(DISTINCT if(n > 0, file_path, NULL)) AS n_files"),
    ]

    token_counts = (
        per_file.filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(*count_exprs)
    )
    # Every record has exactly one cell at header position 0.
    total_rows, total_files = per_file.filter("place = 0").agg(*count_exprs).first()
    column_totals = per_file.groupBy("column_name").agg(*count_exprs)
    absent_counts = column_totals.select(
        "column_name",
        lit("(absent)"),
        lit(total_rows) - col("n_cells"),
        lit(total_files) - col("n_files"),
    )
    return token_counts.union(absent_counts).filter("n_cells > 0")


def header_layouts(folder: CsvFolder) -> DataFrame:
    """Return ``first_file``, ``column_names``, ``n_files``, ``n_records`` and ``absent_columns`` per distinct header.

    ``absent_columns`` lists the columns that appear only in other headers.
    """
    is_header = col("row_no") == 0
    lines = folder.records().select(
        "file_path", when(is_header, col("header")).alias("header"), "fields"
    )
    counts = lines.groupBy("file_path", "header").agg(
        count_if(size("fields") > 0).alias("n_lines")
    )
    files = counts.groupBy("file_path").agg(
        F.max("header").alias("column_names"), F.sum("n_lines").alias("n_lines")
    )
    layouts = checkpoint(
        files.groupBy("column_names").agg(
            F.min("file_path").alias("first_file"),
            count("*").alias("n_files"),
            F.sum(col("n_lines") - 1).alias("n_records"),
        )
    )
    all_columns = (
        layouts.select(explode("column_names"))
        .agg(sort_array(collect_set("col")))
        .scalar()
    )
    absent_columns = array_except(all_columns, "column_names").alias("absent_columns")
    return layouts.select(
        "first_file", "column_names", "n_files", "n_records", absent_columns
    )


def type_conflicts(folder: CsvFolder) -> DataFrame:
    """Find columns whose inferred type differs between files.

    Returns ``column_name``, ``file_type``, ``n_files`` and ``first_file``.
    """
    per_file = (
        folder.cells()
        .groupBy("name", "file_path")
        .agg(bit_or("kind").alias("kinds"))
        .filter("kinds > 0")
    )
    file_type = lookup_column_name(
        [csv_text.infer_column_type(mask) for mask in range(2 * csv_text.TEXT)], "kinds"
    )
    per_type = per_file.groupBy(
        col("name").alias("column_name"), file_type.alias("file_type")
    ).agg(count("*").alias("n_files"), F.min("file_path").alias("first_file"))
    type_stats = collect_list(struct("file_type", "n_files", "first_file")).alias(
        "types"
    )  # At most four types.
    per_column = per_type.groupBy("column_name").agg(type_stats)
    return per_column.filter(size("types") > 1).select("column_name", inline("types"))


def copied_files(folder: CsvFolder) -> DataFrame:
    """Find duplicate files, which have the same header and records as an earlier file.

    Returns ``file_path``, the original file (``copy_of``) and the ``n_records`` that a load would double-count.
    Line endings, blank lines and byte order marks are ignored. A file's fingerprint is the XOR of a 128-bit hash of
    each record and its row number, so blocks can be aggregated in any order.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "row_no", "record")) for seed in (1, 2))
    files = (
        split_records(folder.blocks)
        .groupBy("file_path")
        .agg(array(*hashes).alias("fingerprint"), F.max("row_no").alias("n_records"))
    )
    files = checkpoint(files.filter("n_records > 0"))
    originals = files.groupBy("fingerprint").agg(
        F.min("file_path").alias("copy_of"), count("*").alias("n_files")
    )
    duplicate_lookup = Lookup(
        originals.filter("n_files > 1"), ["fingerprint"], weight="n_files"
    )
    return (
        duplicate_lookup.attach(files)
        .filter("file_path <> copy_of")
        .select("file_path", "copy_of", "n_records")
    )


def preview(folder: CsvFolder, n: int = 5) -> DataFrame:
    """Return the first ``n`` records in load order, unpivoted to one row per record and column across all headers.

    The columns are ``position``, ``column_name``, ``file_path``, ``row_no`` and the string ``field`` (null if missing).
    """
    head = folder.opening(n)
    names = head.names
    first_rows = rank_small_df(
        head.numbered_columns(dict.fromkeys(names, "string"))
        .orderBy(*LINEAGE_COLUMNS)
        .limit(n),
        *LINEAGE_COLUMNS,
    )
    fields = array(*(f"c{i}" for i in range(len(names)))).cast("array<string>")
    cells = first_rows.select(
        "position", *LINEAGE_COLUMNS, posexplode(fields).alias("column_no", "field")
    )
    return cells.select(
        "position",
        lookup_column_name(names).alias("column_name"),
        *LINEAGE_COLUMNS,
        "field",
    )
