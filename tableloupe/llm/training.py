"""Helpers for training models on a table: count aggregation over all rows, and size-bounded sampling."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tableloupe.llm.batches import SLICE_BYTES, split_batches
from tableloupe.plans.small import create_small_df

_TIERS_PER_DOUBLING = 16
_ROW_OVERHEAD_BYTES = 64
_CHUNK_CELLS = 1 << 14
_CHUNKS_SCHEMA = "chunk int, cells binary"


@dataclass(frozen=True)
class Sample:
    """Deduplicated, deterministically shuffled texts and their labels, with each label's row count before sampling."""

    texts: pa.Array
    labels: list
    n_rows: dict


def bounded_sample(examples: DataFrame, max_bytes: int) -> Sample:
    """Sample whole texts from ``examples (label, text)``, splitting a budget of ``max_bytes`` evenly across labels.

    Sampling is keyed on a hash of the text, so ids, row order and duplicates do not affect it. The budget is exceeded
    only to give a label at least one text. Rows with a null label or text are dropped.
    """
    key = shiftrightunsigned(xxhash64("text"), 1)
    hashed = examples.dropna().withColumns(
        {"draw": key, "tier": floor(log2(key + 1.0) * _TIERS_PER_DOUBLING)}
    )
    row_bytes = F.max(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    deduped = hashed.groupBy("label", "tier", "draw").agg(
        row_bytes.alias("size"), F.count("*").alias("n")
    )
    tier_bytes = defaultdict(dict)
    n_rows = defaultdict(int)
    for label, tier, n_bytes, n in sorted(
        deduped.groupBy("label", "tier").agg(F.sum("size"), F.sum("n")).collect()
    ):
        tier_bytes[label][tier] = n_bytes
        n_rows[label] += n

    selected, remaining_bytes = [], max_bytes
    for i, label in enumerate(
        sorted(tier_bytes, key=lambda label: sum(tier_bytes[label].values()))
    ):
        label_budget = remaining_bytes // (len(tier_bytes) - i)
        used_bytes = 0
        for tier, n_bytes in tier_bytes[label].items():
            if used_bytes + n_bytes <= max(
                label_budget, min(tier_bytes[label].values())
            ):
                selected.append((label, tier))
                used_bytes += n_bytes
        remaining_bytes -= used_bytes

    tiers_df = create_small_df(
        examples.sparkSession,
        selected,
        f"label {dict(examples.dtypes)['label']}, tier long",
    )
    rows = (
        hashed.join(broadcast(tiers_df), ["label", "tier"])
        .select("draw", "label", "text")
        .distinct()
        .toArrow()
    )
    rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    return Sample(
        rows["text"].combine_chunks(), rows["label"].to_pylist(), dict(n_rows)
    )


def build_count_table(
    examples: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    n_cells: int,
    max_bytes: int = SLICE_BYTES,
    dtype: type = np.uint32,
) -> np.ndarray:
    """Build an array of ``n_cells`` counts by calling ``update_fn(counts, batch)`` on every batch of ``examples``.

    ``examples`` must have a ``text`` column. Each task accumulates partial counts of type ``dtype``. These are summed
    per chunk on the executors, so the driver collects only one table regardless of the number of tasks.
    """
    n_chunks = -(-n_cells // _CHUNK_CELLS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_chunks * _CHUNK_CELLS, dtype)
        for batch in split_batches(batches, "text", max_bytes):
            update_fn(counts, batch)
        yield _serialize_chunks(
            (i, cells)
            for i, cells in enumerate(counts.reshape(n_chunks, -1))
            if cells.any()
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(_CHUNK_CELLS, np.uint64))
        for chunk_id, cells in _deserialize_chunks(batches, dtype):
            sums[chunk_id] += cells
        yield _serialize_chunks(
            (chunk_id, cells.astype(np.float32)) for chunk_id, cells in sums.items()
        )

    merged = (
        examples.mapInArrow(count, _CHUNKS_SCHEMA)
        .repartition("chunk")
        .mapInArrow(merge, _CHUNKS_SCHEMA)
    )
    counts = np.zeros((n_chunks, _CHUNK_CELLS), np.float32)
    for chunk_id, cells in _deserialize_chunks(
        merged.toArrow().to_batches(), np.float32
    ):
        counts[chunk_id] = cells
    return counts.ravel()[:n_cells]


def _serialize_chunks(chunks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [
        {"chunk": chunk_id, "cells": pa.compress(cells, "zstd", asbytes=True)}
        for chunk_id, cells in chunks
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"chunk": pa.int32(), "cells": pa.binary()})
    )


def _deserialize_chunks(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    chunk_bytes = _CHUNK_CELLS * np.dtype(dtype).itemsize
    for batch in batches:
        for chunk_id, cells in zip(batch["chunk"].to_pylist(), batch["cells"]):
            yield chunk_id, np.frombuffer(
                pa.decompress(cells.as_buffer(), chunk_bytes, "zstd"), dtype
            )
