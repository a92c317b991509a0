"""Reversible cross-document line deduplication using cuckoo filters backed by exact reference counts.

Lines are normalized into keys by trimming ASCII whitespace and lowercasing A-Z. Keys are stored as 128-bit BLAKE2
digests. An index has three tables:

- ``references``: which documents contain each key.
- ``counts``: the document count and largest document id per key. That document retains its copies of the line.
- ``filters``: one cuckoo filter of repeated keys per shard. A key is inserted when its count reaches the threshold
  and deleted when it falls below. Only lines that pass a filter are looked up in ``counts``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tableloupe.limits import BROADCAST_BYTES
from tableloupe.llm.batches import ROW_KEY, AliasedTable, add_text_columns, as_bytes
from tableloupe.llm.cuckoo import CuckooFilter, FilterFullError
from tableloupe.plans.checkpoints import materialize_parquet, checkpoint_with_metrics
from tableloupe.plans.lookup import Lookup
from tableloupe.plans.small import create_small_df

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, n_docs long, keeper long",
    "filters": "shard long, slots binary",
}
_SETTINGS_SCHEMA = "min_chars int, min_docs int, n_shards int"
_LINE_TYPE = pa.struct({"line_no": pa.int32(), "key": pa.binary()})
_SLICE_BYTES = 4 << 20
# Must match Spark's xxhash64 seed so that Python workers and SQL expressions assign a key to the same shard.
_SEED = 42


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. ``insert`` and ``delete`` return a new index."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 20,
        min_docs: int = 3,
        n_shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index.

        A key counts as repeated if it has at least ``min_chars`` characters and appears in at least ``min_docs``
        documents. ``n_shards`` defaults to the number of shuffle partitions. Filters use 3 to 6 bytes per repeated key.
        """
        if min_docs < 1:
            raise ValueError(f"min_docs must be positive, not {min_docs}")
        tables = (
            create_small_df(spark, [], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(
            *tables,
            min_chars,
            min_docs,
            n_shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, *spark.read.parquet(f"{path}/settings").first())

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last so that a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [(self.min_chars, self.min_docs, self.n_shards)]
        create_small_df(
            self.counts.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")

    def insert(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> "LineIndex":
        """Add documents to the index. Rows with the same id count as one document, so inserts are idempotent.

        Rows with a null id are skipped.
        """
        table = AliasedTable(docs)
        incoming_refs = (
            self._keyed_lines(table, doc_id, text)
            .select("key", "doc_id")
            .dropna()
            .distinct()
        )
        new_refs = materialize_parquet(
            incoming_refs.join(self.references, ["key", "doc_id"], "left_anti")
        )
        increments = new_refs.groupBy("key").agg(
            count("*").alias("gain"), F.max("doc_id").alias("newest")
        )
        count_updates = increments.join(self.counts, "key", "left").select(
            "key",
            zeroifnull("n_docs").alias("n_before"),
            (zeroifnull("n_docs") + col("gain")).alias("n_docs"),
            greatest("keeper", "newest").alias("keeper"),
        )
        return self._updated(self.references.unionByName(new_refs), count_updates)

    def delete(self, docs: DataFrame, doc_id: str = "doc_id") -> "LineIndex":
        """Remove documents by id, fully reverting their insertion. Null and unknown ids are ignored."""
        table = AliasedTable(docs)
        ids = table.frame.select(table[doc_id].cast("long").alias("doc_id")).distinct()
        remaining_refs = materialize_parquet(
            self.references.join(ids, "doc_id", "left_anti").select("key", "doc_id")
        )
        decrements = (
            self.references.join(ids, "doc_id", "left_semi")
            .groupBy("key")
            .agg(count("*").alias("loss"))
        )
        affected_keys = Lookup(
            decrements.join(self.counts.drop("keeper"), "key"), ["key"], weight="n_docs"
        )
        max_doc_ids = (
            affected_keys.attach(remaining_refs)
            .groupBy("key")
            .agg(F.max("doc_id").alias("keeper"))
        )
        count_updates = affected_keys.figures.join(max_doc_ids, "key", "left").select(
            "key",
            col("n_docs").alias("n_before"),
            (col("n_docs") - col("loss")).alias("n_docs"),
            "keeper",
        )
        return self._updated(remaining_refs, count_updates)

    def clean(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove repeated lines from ``docs``, keeping each only in the highest-id document that contains it.

        All rows and columns are preserved. Adds or overwrites ``n_lines`` (the count before removal) and
        ``n_dropped``. Null or empty text counts as one empty line and is left unchanged. Rows with a null id never
        retain a repeated line.
        """
        table = AliasedTable(docs)
        repeated_keys = Lookup(
            self.counts.filter(col("n_docs") >= self.min_docs), ["key"], weight="n_docs"
        )
        matches = repeated_keys.attach(self._passing_filters(table, doc_id, text))
        duplicates = matches.filter(~col("doc_id").eqNullSafe(col("keeper")))
        lines_to_drop = Lookup(
            duplicates.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("dropped")),
            ROW_KEY,
        )

        original_text = table[text].cast("string")
        joined = lines_to_drop.attach(table.keyed(doc_id, text), "left")
        # Bind the split to a lambda variable so it is evaluated once, even if Catalyst inlines this into a filter.
        cleaned_text = transform(
            array(split(original_text, "\n")), _join_retained_lines
        )[0]
        output_columns = {
            text: when(col("dropped").isNull(), original_text).otherwise(cleaned_text),
            "n_lines": size(split(coalesce(original_text, lit("")), "\n")).cast("long"),
            "n_dropped": zeroifnull(array_size("dropped")).cast("long"),
        }
        return table.restore(joined, output_columns)

    def _keyed_lines(
        self,
        table: AliasedTable,
        doc_id: str,
        text: str,
        filters: Broadcast | None = None,
    ) -> DataFrame:
        """Return the row key, ``doc_id``, ``line_no`` and ``key`` of each eligible line.

        Lines must have at least ``min_chars`` characters after trimming and pass ``filters``, if provided.
        """
        min_chars = self.min_chars
        n_shards = self.n_shards

        def hash_lines(cell: bytes) -> Iterator[tuple[int, bytes]]:
            for line_no, line in enumerate(cell.lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    yield line_no, hashlib.blake2b(key, digest_size=16).digest()

        def extract_keys(cells: pa.Array) -> list:
            lines = pa.array(
                [list(hash_lines(cell)) for cell in as_bytes(cells)],
                pa.list_(_LINE_TYPE),
            )
            if filters is None:
                return [lines]
            candidate_indices = np.flatnonzero(
                _probe_filters(lines.values.field("key"), filters.value, n_shards)
            )
            offsets = np.searchsorted(
                candidate_indices, lines.offsets.to_numpy()
            ).astype(np.int32)
            return [
                pa.ListArray.from_arrays(offsets, lines.values.take(candidate_indices))
            ]

        keyed = table.keyed(doc_id, text).withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        schema = "lines array<struct<line_no: int, key: binary>>"
        keep = [*ROW_KEY, "doc_id"]
        return add_text_columns(
            keyed, "text", extract_keys, schema, keep, _SLICE_BYTES
        ).select(*keep, inline("lines"))

    def _address(self) -> list[Column]:
        return [
            xxhash64("key").alias("hash"),
            pmod(xxhash64("key"), lit(self.n_shards)).alias("shard"),
        ]

    def _updated(self, references: DataFrame, count_updates: DataFrame) -> "LineIndex":
        """Return a new index with ``count_updates`` (``n_before`` to ``n_docs``) applied to the counts and filters."""
        count_updates = materialize_parquet(count_updates)
        counts = count_updates.filter(col("n_docs") > 0).drop("n_before")
        if not self.counts.isEmpty():
            counts = materialize_parquet(
                self.counts.join(count_updates, "key", "left_anti").unionByName(counts)
            )

        is_repeated = col("n_docs") >= self.min_docs
        filter_updates = count_updates.filter(
            is_repeated != (col("n_before") >= self.min_docs)
        )
        filter_updates = filter_updates.select(
            *self._address(), is_repeated.alias("enters")
        ).groupBy("shard")
        filters = filter_updates.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _update_shard_filter, _TABLE_SCHEMAS["filters"]
        )
        filters, metrics = checkpoint_with_metrics(
            filters, n_full=count_if(col("slots").isNull())
        )
        if metrics["n_full"]:
            members = counts.filter(is_repeated).select(*self._address())
            members = members.join(
                filters.filter(col("slots").isNull()), "shard", "left_semi"
            )
            rebuilt = members.groupBy("shard").applyInArrow(
                _build_shard_filter, _TABLE_SCHEMAS["filters"]
            )
            filters = materialize_parquet(filters.dropna().union(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _passing_filters(
        self, table: AliasedTable, doc_id: str, text: str
    ) -> DataFrame:
        """Return candidate repeated lines. Broadcast the filters if they fit; otherwise cogroup with keys by shard."""
        spark = self.filters.sparkSession
        (filter_bytes,) = self.filters.agg(
            zeroifnull(F.sum(octet_length("slots")))
        ).first()
        if filter_bytes <= BROADCAST_BYTES.of(spark):
            filters = spark.sparkContext.broadcast(
                {shard: bytes(slots) for shard, slots in self.filters.collect()}
            )
            return self._keyed_lines(table, doc_id, text, filters)
        lines = materialize_parquet(self._keyed_lines(table, doc_id, text))
        keys = (
            lines.groupBy("key")
            .agg(count("*").alias("n_lines"))
            .select("*", *self._address())
        )
        shards = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        candidates = shards.applyInArrow(_probe_shard, "key binary, n_lines long")
        return (
            Lookup(candidates, ["key"], weight="n_lines").attach(lines).drop("n_lines")
        )


def drop_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Index ``docs`` and remove their repeated lines; see ``LineIndex.clean``. Empty input produces empty output."""
    index = LineIndex.empty(docs.sparkSession, min_chars, min_docs).insert(
        docs, doc_id, text
    )
    return index.clean(docs, doc_id, text)


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(transform(retained_indices, lambda line_no: lines[line_no]), "\n")


def _make_filter_row(shard: tuple, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.binary())}
    )


def _build_shard_filter(shard: tuple, members: pa.Table) -> pa.Table:
    return _make_filter_row(
        shard, CuckooFilter.holding(np.sort(members["hash"].to_numpy())).to_bytes()
    )


def _update_shard_filter(
    shard: tuple, updates: pa.Table, stored_filter: pa.Table
) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. The returned row has null ``slots`` if the filter overflows."""
    if not len(stored_filter):
        return _build_shard_filter(shard, updates)
    cuckoo_filter = CuckooFilter(bytearray(stored_filter["slots"][0].as_py()))
    hashes = updates["hash"].to_numpy()
    is_insert = updates["enters"].to_numpy().astype(bool)
    cuckoo_filter.delete(np.sort(hashes[~is_insert]))
    try:
        cuckoo_filter.insert(np.sort(hashes[is_insert]))
    except FilterFullError:
        return _make_filter_row(shard, None)
    return _make_filter_row(shard, cuckoo_filter.to_bytes())


def _probe_filters(
    keys: pa.Array, filters: dict[int, bytes], n_shards: int
) -> np.ndarray:
    hashes = np.array(
        [xxhash.xxh64_intdigest(key, _SEED) for key in keys.to_pylist()], np.uint64
    ).view(np.int64)
    shards = hashes % n_shards
    is_candidate = np.zeros(len(keys), bool)
    for shard in filters.keys() & set(shards.tolist()):
        is_candidate[shards == shard] = CuckooFilter(filters[shard]).contains(
            hashes[shards == shard]
        )
    return is_candidate


def _probe_shard(keys: pa.Table, stored_filter: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(keys), bool)
    if len(stored_filter):
        is_candidate = CuckooFilter(stored_filter["slots"][0].as_py()).contains(
            keys["hash"].to_numpy()
        )
    return keys.select(["key", "n_lines"]).filter(pa.array(is_candidate, pa.bool_()))
