"""Split CSV files into record-aligned blocks so that files of any size can be read in parallel.

Spark's CSV source cannot split a file that may contain quoted line breaks, does not number records and matches
columns by position. Here, tasks only fetch byte ranges, and Spark expressions do the parsing.

A small file is a single block. A large file is first split into chunks at line boundaries, which may fall inside a
quoted field. One pass summarises each chunk for both initial quote states. Window functions over those summaries
then resolve the actual state, which gives the byte offset and row number of each block's first record.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    every,
    expr,
    is_valid_utf8,
    lag,
    lead,
    least,
    lit,
    max_by,
    size,
    when,
)
from pyspark.sql.types import StructType

from tableloupe.functions import csv_text
from tableloupe.limits import CSV_BLOCK_BYTES
from tableloupe.plans.checkpoints import checkpoint, checkpoint_with_metrics
from tableloupe.sources.folders import Listing, resolve_filesystem

UNCLOSED_QUOTE = "it ends inside quotes"
NOT_UTF8 = "it is not UTF-8 text"
REPEATED_NAME = "its header repeats a name"

_BLOCKS_PER_TASK = 8
# Opening a file takes about as long as parsing this many bytes.
_OPEN_COST_BYTES = 32 * 1024


def read_blocks(folder: str, files: Listing) -> DataFrame:
    """Read the given files from a fully qualified folder path, returning one row per block.

    ``text`` starts at byte offset ``start`` of ``file_path`` and is split into ``records``. ``first_no`` is the row
    number of the first record within its file, where the header is row 0. ``header`` is the array of column names,
    or null for an empty file. ``flaw`` is the reason the whole file is malformed, or null.
    """
    block_bytes = CSV_BLOCK_BYTES.of(files.table.sparkSession)
    ranges = _prefix_ranges(
        files.table.filter(col("size_bytes") <= block_bytes), col("size_bytes")
    )
    ranges = ranges.drop("size_bytes")
    if files.largest > block_bytes:
        ranges = ranges.unionByName(_record_aligned_ranges(folder, files, block_bytes))
    return _to_blocks(_with_records(ranges, folder, files))


def read_file_heads(folder: str, files: Listing, n: int) -> DataFrame:
    """Read each file's header and first ``n`` records, in the format of :func:`read_blocks` without ``text``.

    Only files whose prefix was too short are reread with a longer one. Once the prefix would exceed one block, the
    remaining files fall back to :func:`read_blocks`.
    """
    block_bytes = CSV_BLOCK_BYTES.of(files.table.sparkSession)
    completed = []
    prefix_bytes = min(_OPEN_COST_BYTES, block_bytes)
    first_records = expr(f"slice(records, 1, int({n + 1:d} - first_no))")
    while prefix_bytes <= block_bytes:
        ranges = _prefix_ranges(files.table, least(lit(prefix_bytes), "size_bytes"))
        chunks = _with_records(
            ranges,
            folder,
            files._replace(n_bytes=min(files.n_bytes, files.n_files * prefix_bytes)),
        )
        # A record is known to be complete once another follows it or the file ends.
        chunks = chunks.withColumn(
            "is_short", (col("end") < col("size_bytes")) & (size("records") <= n + 1)
        )
        blocks = _to_blocks(
            chunks.withColumn("records", first_records), "size_bytes", "is_short"
        ).drop("text")
        heads, metrics = checkpoint_with_metrics(blocks, n_short=count_if("is_short"))
        completed.append(heads.filter("NOT is_short").drop("size_bytes", "is_short"))
        if not metrics["n_short"]:
            return reduce(DataFrame.union, completed)
        files = Listing.measured(
            heads.filter("is_short").select("file_path", "size_bytes")
        )
        prefix_bytes = prefix_bytes * 16
    remaining = (
        read_blocks(folder, files)
        .filter(col("first_no") <= n)
        .withColumn("records", first_records)
        .drop("text")
    )
    return reduce(DataFrame.union, completed, checkpoint(remaining))


def _prefix_ranges(files: DataFrame, end: Column) -> DataFrame:
    """Return one byte range per file, from offset 0 to ``end``."""
    zero = lit(0).cast("long")
    null_str = lit(None).cast("string")
    return files.withColumns(
        {
            "start": zero,
            "end": end,
            "first_no": zero,
            "header_line": null_str,
            "flaw": null_str,
        }
    )


def _with_records(ranges: DataFrame, folder: str, files: Listing) -> DataFrame:
    chunks = _with_bytes(ranges, folder, files).withColumn(
        "text", col("bytes").cast("string")
    )
    return chunks.withColumn("records", expr(csv_text.records("text")))


def _to_blocks(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    chunks = chunks.withColumn(
        "header_line", coalesce("header_line", expr(csv_text.first_record("text")))
    )
    blocks = chunks.withColumn("header", expr(csv_text.fields("header_line")))
    error = (
        when(col("flaw").isNotNull(), col("flaw"))
        .when(~is_valid_utf8("text"), NOT_UTF8)
        .when(
            expr(csv_text.has_unclosed_quote("try_element_at(records, -1)")),
            UNCLOSED_QUOTE,
        )
        .when(
            array_size(array_distinct("header")) < array_size("header"), REPEATED_NAME
        )
    )
    return blocks.select(
        "file_path",
        "start",
        "text",
        "first_no",
        "records",
        "header",
        error.alias("flaw"),
        *extra_cols,
    )


def _record_aligned_ranges(folder: str, files: Listing, block_bytes: int) -> DataFrame:
    """Split large files into record-aligned byte ranges. The window functions process only one small row per block."""
    large_files = files.table.filter(col("size_bytes") > block_bytes)
    offsets = large_files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS start"
    )
    splits = offsets.selectExpr(
        "file_path", "start", f"least(start + {block_bytes}, size_bytes) AS end"
    )
    chunks = _summarise_chunks(_with_bytes(splits, folder, files).filter("start < end"))
    ordered_window = Window.partitionBy("file_path").orderBy("start")
    file_window = Window.partitionBy("file_path")

    # A chunk resets, preserves or toggles the quote state, so the state is the parity of toggles since the last reset.
    n_resets = count_if(col("opens") == col("stays_open")).over(ordered_window)
    n_toggles = count_if("opens").over(
        Window.partitionBy("file_path", "fixes").orderBy("start")
    )
    chunks = chunks.withColumn("fixes", n_resets).withColumn(
        "ends_open", n_toggles % 2 == 1
    )
    error = when(~every("is_utf8").over(file_window), NOT_UTF8)
    error = error.when(max_by("ends_open", "start").over(file_window), UNCLOSED_QUOTE)
    # Keep malformed files split at line boundaries, since an unclosed quote would make the rest a single record.
    starts_in_quotes = (
        lag("ends_open", default=False).over(ordered_window) & col("flaw").isNull()
    )
    blocks = chunks.withColumn("flaw", error).select(
        "file_path",
        "flaw",
        F.max("end").over(file_window).alias("size"),
        (
            col("start") + when(starts_in_quotes, col("bytes_to_close")).otherwise(0)
        ).alias("first_byte"),
        when(starts_in_quotes, col("n_after_closing"))
        .otherwise(col("n_records"))
        .alias("n"),
    )
    blocks = blocks.filter("n > 0").withColumnRenamed("first_byte", "start")
    end = coalesce(lead("start").over(ordered_window), "size").alias("end")
    first_row_no = (F.sum("n").over(ordered_window) - col("n")).alias("first_no")
    ranges = checkpoint(blocks.select("file_path", "start", end, first_row_no, "flaw"))

    header_line = expr(csv_text.first_record("string(bytes)")).alias("header_line")
    headers = _with_bytes(ranges.filter("first_no = 0"), folder, files).select(
        "file_path", header_line
    )
    return checkpoint(ranges.join(headers.hint("merge"), "file_path"))


def _summarise_chunks(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's record count and final quote state, for a start both outside and inside quotes."""
    # Latin-1 has one character per byte, so string lengths are byte offsets.
    text = "decode(bytes, 'ISO-8859-1')"
    quote_prefixed = f"""concat('"', {text})"""
    # A chunk with no quote character cannot close the open quote, so no record starts in it.
    records_in_quotes = f"""if(contains(bytes, X'22'), {csv_text.records(quote_prefixed)}, array('"'))"""
    parsed = chunks.withColumns(
        {"outside": expr(csv_text.records(text)), "inside": expr(records_in_quotes)}
    )
    return parsed.selectExpr(
        "file_path",
        "start",
        "end",
        "is_valid_utf8(string(bytes)) AS is_utf8",
        "size(outside) AS n_records",
        f"{csv_text.has_unclosed_quote('try_element_at(outside, -1)')} AS opens",
        "length(inside[0]) AS bytes_to_close",
        "size(inside) - 1 AS n_after_closing",
        f"{csv_text.has_unclosed_quote('element_at(inside, -1)')} AS stays_open",
    )


def _with_bytes(ranges: DataFrame, folder: str, files: Listing) -> DataFrame:
    """Advance ``start`` and ``end`` to line boundaries and read that range into a ``bytes`` column."""
    spark = ranges.sparkSession
    block_bytes = CSV_BLOCK_BYTES.of(spark)
    cost_bytes = files.n_bytes + files.n_files * _OPEN_COST_BYTES
    n_partitions = max(
        cost_bytes // (_BLOCKS_PER_TASK * CSV_BLOCK_BYTES.default),
        spark.sparkContext.defaultParallelism,
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        for batch in batches:
            schema = batch.schema.append(pa.field("bytes", pa.binary()))
            buffer = []
            buffered_bytes = 0
            for row_no, row in enumerate(batch.to_pylist(), 1):
                with filesystem.open_input_file(f"{root}/{row['file_path']}") as file:
                    start, end = _find_line_start(file, row["start"]), _find_line_start(
                        file, row["end"]
                    )
                    buffer.append(
                        row
                        | {
                            "start": start,
                            "end": end,
                            "bytes": file.read_at(end - start, start),
                        }
                    )
                buffered_bytes += end - start
                if buffered_bytes >= block_bytes or row_no == batch.num_rows:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0

    return ranges.repartition(n_partitions).mapInArrow(
        read_ranges, StructType([*ranges.schema]).add("bytes", "binary")
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if none. Skips a byte order mark."""
    if offset <= len(BOM_UTF8) and file.read_at(len(BOM_UTF8), 0) == BOM_UTF8:
        return len(BOM_UTF8)
    if offset in (0, file.size()):
        return offset
    position = offset - 1
    while position < file.size():
        buffer = file.read_at(16 * 1024, position)
        if b"\n" in buffer:
            return position + buffer.index(b"\n") + 1
        position += len(buffer)
    return file.size()
