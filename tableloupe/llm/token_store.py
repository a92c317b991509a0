"""On-disk storage for a tokenized corpus: one compressed file per shard, holding its token ids as a wavelet matrix.

``shards/`` contains a single-row Parquet file per shard. ``parts/`` records each partition's start offset in the
corpus; it is written last, so an incomplete store cannot be opened. Besides reading documents back, a store supports
token lookups by position, token counts and occurrence searches directly on the bit planes, without decoding them.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    explode,
    flatten,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableloupe.llm.arrays import Texts, lengths_to_offsets
from tableloupe.llm.batches import AliasedTable, split_batches
from tableloupe.llm.bpe import WordEncoder
from tableloupe.llm.wavelet import WaveletMatrix
from tableloupe.plans.small import create_small_df

_SHARDS_SCHEMA = "part int, offset long, size long, doc_ids array<long>, lengths array<long>, alphabet array<int>, planes binary"
_PARTS_SCHEMA = "part int, part_start long"
_TEXT_BYTES_PER_TASK = 256 << 20
# Lookup positions are grouped into pages of 2**_PAGE_BITS tokens, which bounds how many are collected into one row.
_PAGE_BITS = 20


class TokenStore:
    """A tokenized corpus stored in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        partition_offsets = broadcast(
            spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
        )
        shards = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{path}/shards")
            .join(partition_offsets, "part")
        )
        self._shards = shards.withColumn("start", F.col("part_start") + F.col("offset"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
        end_id: int = 0,
        shard_text_bytes: int = 6 << 20,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write to the new directory ``path`` in ascending id order.

        The tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Null text is treated as empty. Every row
        is written: null ids sort first, and rows with the same id are ordered by a hash of their text. Each shard
        holds whole documents, up to ``shard_text_bytes`` of text plus one more document. Other columns are ignored,
        and empty input produces an empty store.
        """
        spark = docs.sparkSession
        table = AliasedTable(docs)
        with open(
            tokenizer_file
            or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            "rb",
        ) as file:
            tokenizer_json = file.read().decode()
        schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = WordEncoder(tokenizer_json, end_id)
            offset = 0
            for batch in split_batches(batches, "text", shard_text_bytes):
                ids, lengths = encoder.encode(batch["text"])
                matrix = WaveletMatrix.build(ids)
                shard = (
                    batch["part"][0].as_py(),
                    offset,
                    len(ids),
                    batch["doc_id"].to_pylist(),
                    lengths,
                )
                yield pa.record_batch(
                    [
                        [value]
                        for value in (*shard, matrix.alphabet, matrix.packed.tobytes())
                    ],
                    schema,
                )
                offset += len(ids)

        texts = table.frame.select(
            table[doc_id].cast("long").alias("doc_id"),
            table[text].cast("string").alias("text"),
        )
        (n_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
        n_partitions = max(
            n_bytes // _TEXT_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        sort_keys = "doc_id", xxhash64("text")
        ordered = texts.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        ordered = ordered.withColumns(
            {"text": make_valid_utf8("text"), "part": spark_partition_id()}
        )
        shards = ordered.mapInArrow(encode_partition, _SHARDS_SCHEMA)
        shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
            f"{path}/shards"
        )

        sizes = dict(
            sorted(
                spark.read.schema(_SHARDS_SCHEMA)
                .parquet(f"{path}/shards")
                .groupBy("part")
                .sum("size")
                .collect()
            )
        )
        starts = lengths_to_offsets(np.array(list(sizes.values()), np.int64)).tolist()
        create_small_df(spark, zip(sizes, starts), _PARTS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/parts")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the corpus, ``n_tokens`` and little-endian uint32 ``ids``."""

        def read_documents(
            shard: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            offsets = lengths_to_offsets(shard["lengths"].values.to_numpy())
            ids = Texts(matrix.ids().astype("<u4").view(np.uint8), 4 * offsets)
            yield [
                shard["doc_ids"].values,
                start + offsets[:-1],
                np.diff(offsets),
                ids.cut(ids.offsets),
            ]

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _map_shards(self._shards, read_documents, schema, "doc_ids", "lengths")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count each token id's occurrences in the corpus as ``token_id, n``. An empty store returns no rows."""
        unique_ids = sorted(set(token_ids))

        def count(
            _: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            yield [unique_ids, [matrix.count(token_id) for token_id in unique_ids]]

        return (
            _map_shards(self._shards, count, "token_id int, n long")
            .groupBy("token_id")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``token_id``, corpus ``position`` and ``doc_id`` of every occurrence of the given token ids."""
        unique_ids = sorted(set(token_ids))

        def search_shard(
            shard: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            doc_ends = np.cumsum(shard["lengths"].values.to_numpy())
            for token_id in unique_ids:
                positions = matrix.occurrences(token_id)
                doc_ids = shard["doc_ids"].values.take(
                    np.searchsorted(doc_ends, positions, "right")
                )
                yield [np.full(len(positions), token_id), start + positions, doc_ids]

        return _map_shards(
            self._shards,
            search_shard,
            "token_id int, position long, doc_id long",
            "doc_ids",
            "lengths",
        )

    def tokens_at(self, positions: DataFrame, position: str = "position") -> DataFrame:
        """Return ``position, token_id`` for each distinct position within the bounds of the corpus."""

        def read_tokens(
            shard: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            requested = shard["wanted"].values.to_numpy()
            requested = requested[
                (requested >= start) & (requested < start + matrix.size)
            ]
            yield [requested, matrix.access(requested - start)]

        table = AliasedTable(positions)
        position_col = table[position].cast("long")
        pages = table.frame.groupBy(shiftright(position_col, _PAGE_BITS).alias("page"))
        pages = pages.agg(collect_set(position_col).alias("wanted"))
        first, last = (
            shiftright(pos, _PAGE_BITS)
            for pos in (F.col("start"), F.col("start") + F.col("size") - 1)
        )
        shard_pages = self._shards.select(
            "start", explode(sequence(first, last)).alias("page")
        ).join(pages, "page")
        requests = shard_pages.groupBy("start").agg(
            flatten(collect_list("wanted")).alias("wanted")
        )
        return _map_shards(
            self._shards.join(requests, "start"),
            read_tokens,
            "position long, token_id int",
            "wanted",
        )


def _map_shards(
    shards: DataFrame,
    read_fn: Callable[..., Iterator[list]],
    schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Apply ``read_fn(shard, matrix, start)`` to each shard and return the columns it yields as a DataFrame.

    ``extra_cols`` lists the additional shard columns that ``read_fn`` needs.
    """
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                planes = np.frombuffer(shard["planes"].as_py(), np.uint8)
                matrix = WaveletMatrix(
                    shard["alphabet"].values.to_numpy(), planes, shard["size"].as_py()
                )
                for columns in read_fn(shard, matrix, shard["start"].as_py()):
                    yield pa.record_batch(
                        [pa.array(col, t) for col, t in zip(columns, out_schema.types)],
                        out_schema,
                    )

    return shards.select("start", "size", "alphabet", "planes", *extra_cols).mapInArrow(
        map_partition, schema
    )
