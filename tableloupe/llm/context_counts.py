"""Context counts for a corpus, stored in a sharded table whose shard count scales with the corpus size.

Texts are tokenized and processed in blocks. A block sends each shard one request with the paths assigned to that
shard, and receives the count states of their decisions. Every context is counted separately, and no task holds more
than one shard.

The combined responses are larger than the input texts. Each shard therefore stores the response to each distinct path
once, in a lookup record. Blocks read from these records in waves, and each wave frees its disk space for the next.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tableloupe.limits import CONTEXT_SHARD_BYTES
from tableloupe.llm.arrays import Texts, lengths_to_offsets
from tableloupe.llm.batches import split_batches, limit_batch_bytes
from tableloupe.llm.context_mixing import (
    Contexts,
    Predictions,
    ContextRuns,
    Tokens,
    encode_slot_states,
)
from tableloupe.llm.decision_paths import (
    PARTITION_BITS,
    WINDOW_SIZE,
    Paths,
    RaggedArray,
    Spans,
    change_mask,
    factorize_keys,
    assign_path_cells,
    path_lengths,
)
from tableloupe.plans.checkpoints import (
    materialize_parquet,
    materialize_uncompressed,
    eager_shuffle_cleanup,
    temporary_copies,
)

_BLOCK_BYTES = 4 << 20
# A block requests each distinct word once. Where block boundaries do not affect results, merge batches up to this size.
_JOINED_BYTES = 10 << 20
# Serializing a block or processing a lookup record takes about as long as starting a task.
_BLOCKS_PER_TASK, _SHEETS_PER_TASK = 4, 16
_N_FOLDS = 5
# Input that would fill more shards than this is read in one wave per fold.
_SHARDS_AT_ONCE = 16
_PATHS_AT_ONCE = 4096
_SMALL_STATES = encode_slot_states(
    np.arange(1 << 16, dtype="<u2").view(np.uint8).reshape(-1, 2)
)
_LARGE_COUNT = 127
# Request schema. ``marks`` holds twice each path's count, plus one if the path starts the next entry in ``families``.
# Large counts are stored separately.
_PARCELS = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "families": pa.binary(),
        "turns": pa.binary(),
        "marks": pa.binary(),
        "large_counts": pa.binary(),
    }
)
_ANSWERS = pa.schema({"block": pa.int64(), "shard": pa.int64(), "states": pa.binary()})
# Lookup record schema: responses to distinct paths, the blocks that requested ``n_paths`` each, and the indices of
# those paths per fold (``places``). Responses are split into one part per fold, for paths only that fold needs,
# followed by a shared part. The indices number the shared paths first.
_SHEETS = pa.schema(
    {
        "shard": pa.int64(),
        "lengths": pa.list_(pa.binary()),
        "states": pa.list_(pa.binary()),
        "blocks": pa.list_(pa.int64()),
        "n_paths": pa.list_(pa.int64()),
        "places": pa.list_(pa.binary()),
    }
)
_BLOCKS = "rows binary, tokens array<binary>"

# Maps a block's rows, tokens and token predictions to result rows.
BlockReader = Callable[[pa.RecordBatch, Tokens, Predictions], pa.Table]


@dataclass(frozen=True)
class ContextCounts:
    """Sharded context counts. ``totals`` has one row per shard, with its distinct paths and their training counts."""

    contexts: Broadcast
    totals: DataFrame
    n_shards: int

    @classmethod
    def count_and_read(
        cls,
        texts_df: DataFrame,
        n_bytes: int,
        contexts: Contexts,
        reader: BlockReader,
        schema: StructType | str,
    ) -> tuple["ContextCounts", DataFrame]:
        """Count contexts in a ``text`` column of ``n_bytes``, and apply ``reader`` to blocks of deduplicated texts.

        Each of the five folds is predicted from the counts of the other folds. Texts are assigned to blocks by hash,
        so input order does not matter. The rows passed to ``reader`` hold each text's occurrence count in ``copies``.
        """
        spark = texts_df.sparkSession
        n_blocks = _N_FOLDS * (n_bytes // (_N_FOLDS * _BLOCK_BYTES) + 1)
        n_shards = max(
            n_bytes // CONTEXT_SHARD_BYTES.of(spark) + 1,
            4 * spark.sparkContext.defaultParallelism,
        )
        contexts_bc = spark.sparkContext.broadcast(contexts)
        merged_schema = pa.unify_schemas([_PARCELS, _SHEETS])

        def serialize_group(rows: pa.Table) -> pa.Table:
            (batch,) = (
                rows.select(["text", "copies"])
                .sort_by("text")
                .combine_chunks()
                .to_batches()
            )
            return pa.table(
                {**_serialize_block(batch, ["copies"]), "block": rows["block"][:1]}
            )

        def aggregate_shard(counted: pa.Table) -> pa.Table:
            shard = _Shard(counted)
            return pa.Table.from_pylist(
                [*shard.totals(n_shards).to_pylist(), *shard.sheets()], merged_schema
            )

        distinct_df = texts_df.groupBy("text").agg(count("*").alias("copies"))
        bucketed_df = distinct_df.withColumn(
            "block", pmod(xxhash64("text"), lit(n_blocks))
        )
        bucketed_df = bucketed_df.repartition(
            _compute_task_count(bucketed_df, n_blocks, _BLOCKS_PER_TASK), "block"
        )
        with limit_batch_bytes(spark, _BLOCK_BYTES), eager_shuffle_cleanup(
            spark
        ), temporary_copies(spark) as materialize:
            blocks = materialize(
                bucketed_df.groupBy("block").applyInArrow(
                    serialize_group, f"{_BLOCKS}, block long"
                )
            )
            requests_df = _partition_paths_by_shard(
                blocks, contexts_bc, n_shards, counted=True
            )
            merged_df = materialize(
                requests_df.groupBy("shard").applyInArrow(
                    aggregate_shard, from_arrow_schema(merged_schema)
                )
            )
            counts = cls(
                contexts_bc,
                materialize_uncompressed(merged_df.select(_PARCELS.names).dropna()),
                n_shards,
            )
            return counts, counts._read(
                blocks,
                n_bytes,
                merged_df.select(_SHEETS.names).dropna(),
                reader,
                schema,
            )

    def read(
        self,
        docs_df: DataFrame,
        reader: BlockReader,
        schema: StructType | str,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Predict ``text`` from the full counts, apply ``reader`` to blocks of ``docs_df`` and materialize the result.

        The rows passed to ``reader`` hold the columns in ``keep`` (all columns by default).
        """
        spark = docs_df.sparkSession
        keep_columns = list(docs_df.columns if keep is None else keep)

        def serialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in _group_batches(split_batches(batches, "text", _BLOCK_BYTES)):
                (batch,) = pa.Table.from_batches(group).combine_chunks().to_batches()
                yield pa.record_batch(
                    {
                        **_serialize_block(batch, keep_columns),
                        "size": [batch["text"].nbytes],
                    }
                )

        def build_lookups(counted: pa.Table, requests: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                _Shard(counted, requests).sheets() if len(requests) else [], _SHEETS
            )

        serialized_df = docs_df.mapInArrow(
            serialize_batches, f"{_BLOCKS}, size long"
        ).withColumn("block", monotonically_increasing_id())
        with limit_batch_bytes(spark, _BLOCK_BYTES), eager_shuffle_cleanup(
            spark
        ), temporary_copies(spark) as materialize:
            blocks = materialize(serialized_df)
            (n_bytes,) = blocks.agg(zeroifnull(F.sum("size"))).first()
            # If the input is far larger than the shards were sized for, replicate each shard and salt the requests.
            n_replicas = max(
                n_bytes // (self.n_shards * CONTEXT_SHARD_BYTES.of(spark)), 1
            )
            totals_df = self.totals.withColumn(
                "lane", explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            requests_df = _partition_paths_by_shard(
                blocks, self.contexts, self.n_shards
            )
            requests_df = requests_df.withColumn(
                "lane", pmod(F.hash("block"), lit(n_replicas))
            )
            shards = totals_df.groupBy("shard", "lane").cogroup(
                requests_df.groupBy("shard", "lane")
            )
            lookups_df = materialize(
                shards.applyInArrow(build_lookups, from_arrow_schema(_SHEETS))
            )
            return self._read(blocks, n_bytes, lookups_df, reader, schema)

    def _read(
        self,
        blocks: DataFrame,
        n_bytes: int,
        lookups_df: DataFrame,
        reader: BlockReader,
        schema: StructType | str,
    ) -> DataFrame:
        contexts_bc = self.contexts
        shard_bytes = CONTEXT_SHARD_BYTES.of(blocks.sparkSession)
        n_waves = _N_FOLDS if n_bytes > _SHARDS_AT_ONCE * shard_bytes else 1
        n_tasks = _compute_task_count(
            lookups_df, max(self.n_shards, n_bytes // shard_bytes), _SHEETS_PER_TASK
        )

        def read_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            rows, tokens = _deserialize_block(block["rows"][0], block["tokens"][0])
            predictions = _assemble_predictions(
                contexts_bc.value, tokens.in_pieces(), responses
            )
            pa.default_memory_pool().release_unused()
            return reader(rows, tokens, predictions)

        def read_wave(wave: int) -> DataFrame:
            wave_df = blocks.where(col("block") % n_waves == wave)
            responses_df = _get_wave_responses(lookups_df, wave, n_waves, n_tasks)
            return materialize_parquet(
                wave_df.groupBy("block")
                .cogroup(responses_df.groupBy("block"))
                .applyInArrow(read_block, schema)
            )

        return reduce(DataFrame.union, map(read_wave, range(n_waves)))


def _compute_task_count(df: DataFrame, n_items: int, items_per_task: int) -> int:
    """Return the task count for at most ``items_per_task`` items each, rounded up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * -(-n_items // (n_cores * items_per_task))


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield ``batches`` in block-sized groups. An oversized batch forms its own group."""
    group, group_bytes = [], 0
    for batch in batches:
        if group and group_bytes + batch.nbytes > _JOINED_BYTES:
            yield group
            group, group_bytes = [], 0
        group.append(batch)
        group_bytes += batch.nbytes
    if group:
        yield group


def _partition_paths_by_shard(
    blocks: DataFrame, contexts_bc: Broadcast, n_shards: int, counted: bool = False
) -> DataFrame:
    """Partition each block's paths by shard. If ``counted``, include their occurrence counts within the block."""

    def partition_block(block: pa.StructScalar) -> pa.RecordBatch:
        rows, tokens = _deserialize_block(block["rows"], block["tokens"])
        runs = ContextRuns(tokens.in_pieces())
        paths, run_offsets = contexts_bc.value.paths(runs)
        paths, path_indices = paths.dealt()
        counts = np.zeros(len(paths.turns), np.int64)
        if counted:
            np.add.at(
                counts,
                path_indices,
                np.repeat(runs.counts(rows["copies"].to_numpy()), np.diff(run_offsets)),
            )
        return _build_shard_requests(block["block"].as_py(), paths, counts, n_shards)

    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            partition_block(block)
            for batch in batches
            for block in batch.to_struct_array()
        )
        pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(generate_requests, from_arrow_schema(_PARCELS))


def _build_shard_requests(
    block: int, paths: Paths, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request row per shard that receives any of ``paths``, which must already be ordered by partition."""
    is_family_start = change_mask(paths.families)
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    family_starts = np.append(np.flatnonzero(is_family_start), len(is_family_start))
    families = paths.families.take(family_starts[:-1])
    shards = (families >> (64 - PARTITION_BITS)).view(
        np.int64
    ) * n_shards >> PARTITION_BITS
    shard_offsets = np.append(np.flatnonzero(change_mask(shards)), len(shards))
    path_offsets = family_starts.take(shard_offsets)
    packed_counts = (
        np.minimum(counts, _LARGE_COUNT).astype(np.uint8) * 2 + is_family_start
    )
    parts = (
        (families, shard_offsets),
        (paths.turns, path_offsets),
        (packed_counts, path_offsets),
        (counts.take(large_indices), np.searchsorted(large_indices, path_offsets)),
    )
    columns = (
        shards.take(shard_offsets[:-1]),
        np.full(len(shard_offsets) - 1, block),
        *(RaggedArray(*part).rows for part in parts),
    )
    return pa.record_batch(list(columns), names=_PARCELS.names).cast(_PARCELS)


def _get_wave_responses(
    lookups_df: DataFrame, wave: int, n_waves: int, n_tasks: int
) -> DataFrame:
    """Expand the lookup records into responses for each block in the given wave."""

    def generate_responses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lookup in (row for batch in batches for row in batch.to_struct_array()):
            blocks, n_paths = (
                lookup[name].values.to_numpy() for name in ("blocks", "n_paths")
            )
            for fold in np.unique(blocks[blocks % n_waves == wave] % _N_FOLDS).tolist():
                lengths = _decompress_fold_parts(
                    lookup["lengths"], fold, np.uint8
                ).astype(np.int64)
                states = RaggedArray(
                    _decompress_fold_parts(lookup["states"], fold, np.int16),
                    lengths_to_offsets(lengths),
                )
                in_fold, (values, offsets) = blocks % _N_FOLDS == fold, states.take(
                    _delta_decode_positions(lookup["places"][fold])
                )
                responses = RaggedArray(
                    values, offsets.take(lengths_to_offsets(n_paths[in_fold]))
                ).rows
                columns = [
                    blocks[in_fold],
                    np.full(len(responses), lookup["shard"].as_py()),
                    responses,
                ]
                yield pa.record_batch(columns, names=_ANSWERS.names).cast(_ANSWERS)
        pa.default_memory_pool().release_unused()

    def null_if_unused(cell: Column, part_index: Column) -> Column:
        return when((part_index % n_waves == wave) | (part_index == _N_FOLDS), cell)

    wave_df = lookups_df.where(exists("blocks", lambda block: block % n_waves == wave))
    wave_df = wave_df.withColumns(
        {
            name: transform(name, null_if_unused)
            for name in ("lengths", "states", "places")
        }
    )
    return wave_df.coalesce(n_tasks).mapInArrow(
        generate_responses, from_arrow_schema(_ANSWERS)
    )


def _assemble_predictions(
    contexts: Contexts, token_pieces: Tokens, responses: pa.Table
) -> Predictions:
    """Assemble one block's predictions from the shard ``responses`` to its paths."""
    runs = ContextRuns(token_pieces)
    states, offsets = _gather_run_states(
        *_compute_response_spans(contexts, runs), responses
    )
    return Predictions(contexts, runs, states, offsets[:-1], np.diff(offsets))


def _compute_response_spans(
    contexts: Contexts, runs: ContextRuns
) -> tuple[Spans, np.ndarray]:
    """Return the span of each path's states in the concatenated shard responses, and each run's path offset."""
    paths, run_offsets = contexts.paths(runs)
    partitioned_paths, path_indices = paths.dealt()
    state_offsets = lengths_to_offsets(
        path_lengths(partitioned_paths.turns).astype(np.int64)
    )
    return (
        Spans(state_offsets.take(path_indices), path_lengths(paths.turns)),
        run_offsets,
    )


def _gather_run_states(
    spans: Spans, run_offsets: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the states in run order, followed by one window of padding, and each run's state offset."""
    chunks = map(Texts.of, responses["states"].chunks)
    rows = [
        chunk.data[start:end].view(np.int16)
        for chunk in chunks
        for start, end in pairwise(chunk.offsets.tolist())
    ]
    rows = [
        *(rows[i] for i in np.argsort(responses["shard"].to_numpy())),
        np.zeros(WINDOW_SIZE, np.int16),
    ]
    states = np.empty(spans.offsets[-1] + WINDOW_SIZE, np.int16)
    spans.of(np.concatenate(rows), out=states)
    return states, spans.offsets.take(run_offsets)


class _Shard:
    """One shard's distinct paths from ``counted`` and ``requests``. Requests default to the counted blocks."""

    def __init__(self, counted: pa.Table, requests: pa.Table | None = None):
        self._held_out = requests is None
        tables, requests = (
            ([counted], counted) if self._held_out else ([counted, requests], requests)
        )
        combined = pa.concat_tables(
            table.select(_PARCELS.names[2:]) for table in tables if len(table)
        )
        packed_counts = _concat_binary_column(combined["marks"], np.uint8)
        family_ids, self._families = factorize_keys(
            _concat_binary_column(combined["families"], np.uint64)
        )
        family_sizes = np.diff(
            np.flatnonzero((packed_counts & 1).view(bool)), append=len(packed_counts)
        )
        keys = np.repeat(
            family_ids.astype(np.uint64) << 32, family_sizes
        ) | _concat_binary_column(combined["turns"], np.uint32)
        path_indices, self._keys = factorize_keys(keys)
        counts = (packed_counts >> 1).astype(np.float64)
        counts[packed_counts >= 2 * _LARGE_COUNT] = _concat_binary_column(
            combined["large_counts"], np.int64
        )
        self._totals = np.bincount(path_indices, counts)

        self._shard = requests["shard"][0].as_py()
        self._blocks = requests["block"].to_numpy()
        self._n_paths = pc.binary_length(requests["marks"]).to_numpy()
        folds = np.repeat((self._blocks % _N_FOLDS).astype(np.uint8), self._n_paths)
        path_indices, counts = path_indices[-len(folds) :], counts[-len(folds) :]
        self._questions = [path_indices[folds == fold] for fold in range(_N_FOLDS)]
        self._left_out = [
            np.bincount(fold_paths, counts[folds == fold], len(self._keys))
            for fold, fold_paths in enumerate(self._questions if self._held_out else [])
        ]

    def totals(self, n_shards: int) -> pa.RecordBatch:
        """Return the paths and counts of all counted blocks, aggregated into a single block."""
        paths = Paths(
            self._families.take(self._keys.view(np.int64) >> 32),
            self._keys.astype(np.uint32),
        )
        return _build_shard_requests(0, paths, self._totals.astype(np.int64), n_shards)

    def sheets(self) -> list[dict]:
        """Build one lookup record for all blocks or, in held-out mode, one per fold excluding that fold's counts."""
        lengths = path_lengths(self._keys.astype(np.uint32))
        is_requested = np.zeros((_N_FOLDS, len(self._keys)), bool)
        for fold, fold_paths in enumerate(self._questions):
            is_requested[fold][fold_paths] = True
        path_masks = (
            is_requested if self._held_out else is_requested.any(0, keepdims=True)
        )
        is_shared = (is_requested.sum(0, np.uint8) > 1) & (not self._held_out)
        family_starts = np.searchsorted(
            self._keys, self._keys[::_PATHS_AT_ONCE] >> 32 << 32
        )
        chunk_offsets = np.unique(np.append(family_starts, len(lengths)))
        lookups = []
        chunk_states = (
            _states(
                self._keys[chunk],
                self._totals[chunk],
                [counts[chunk] for counts in self._left_out],
                path_masks[:, chunk],
            )
            for chunk in (slice(start, end) for start, end in pairwise(chunk_offsets))
        )
        for i, states in enumerate(zip(*chunk_states)):
            if (block_mask := self._blocks % len(path_masks) == i).any():
                responses = RaggedArray(
                    np.concatenate(states),
                    lengths_to_offsets((lengths * path_masks[i]).astype(np.int64)),
                )
                lookups.append(
                    self._sheet(block_mask, responses, is_requested, is_shared)
                )
        pa.default_memory_pool().release_unused()
        return lookups

    def _sheet(
        self,
        block_mask: np.ndarray,
        responses: RaggedArray,
        is_requested: np.ndarray,
        is_shared: np.ndarray,
    ) -> dict:
        """Build the lookup record for the blocks in ``block_mask``, given the per-fold and shared path masks."""
        lengths, states, positions = ([None] * (_N_FOLDS + 1) for _ in range(3))
        shared_paths = np.flatnonzero(is_shared)
        lookup_indices = np.empty(len(is_shared), np.int32)

        def write_part(part_index: int, paths: np.ndarray, start: int) -> None:
            (values, offsets), lookup_indices[paths] = responses.take(paths), np.arange(
                start, start + len(paths), dtype=np.int32
            )
            lengths[part_index], states[part_index] = _compress_array(
                np.diff(offsets).astype(np.uint8)
            ), _compress_array(values)

        write_part(_N_FOLDS, shared_paths, 0)
        for fold in np.unique(self._blocks[block_mask] % _N_FOLDS).tolist():
            write_part(
                fold, np.flatnonzero(is_requested[fold] & ~is_shared), len(shared_paths)
            )
            positions[fold] = _delta_encode_positions(
                lookup_indices.take(self._questions[fold])
            )
        row = (
            self._shard,
            lengths,
            states,
            self._blocks[block_mask],
            self._n_paths[block_mask].astype(np.int64),
            positions,
        )
        return dict(zip(_SHEETS.names, row))


def _states(
    keys: np.ndarray,
    totals: np.ndarray,
    held_out_counts: list[np.ndarray],
    path_masks: np.ndarray,
) -> list[np.ndarray]:
    """Compute the decision states of the paths each lookup record needs. ``keys`` must cover complete families."""
    lengths, cells, n_cells = assign_path_cells(keys)
    cell_counts = np.bincount(cells, np.repeat(totals, lengths), n_cells).astype(
        np.int64
    )
    # Nearly all nodes have small counts, so their states come from a precomputed table.
    small_counts = cell_counts.astype(np.uint8)
    is_large = (cell_counts > 255).view(np.uint16) > 0
    large_indices = np.flatnonzero(is_large)
    large_counts = cell_counts.reshape(-1, 2).take(large_indices, 0)
    if not held_out_counts:
        states = _SMALL_STATES.take(small_counts.view("<u2"), mode="clip")
        states[large_indices] = encode_slot_states(large_counts)
        states = states.take(cells >> 1, mode="clip")
        return [
            states if path_masks.all() else states[np.repeat(path_masks[0], lengths)]
        ]
    # Compute out-of-fold counts by subtracting each fold's counts from a copy of the totals.
    folds, paths = path_masks.nonzero()
    sizes = lengths.take(paths).astype(np.intp)
    fold_offsets = np.searchsorted(folds, np.arange(len(path_masks) + 1))
    spans = Spans(lengths_to_offsets(lengths).take(paths), sizes)
    path_counts = np.array(held_out_counts)[folds, paths].astype(np.int64)
    requested_cells = spans.of(
        np.append(cells.astype(np.int32), np.zeros(WINDOW_SIZE, np.int32))
    )
    requested_cells = [
        requested_cells[start:end].astype(np.intp)
        for start, end in pairwise(spans.offsets.take(fold_offsets))
    ]
    states, large_counts_by_fold = (
        np.empty((len(path_masks), n_cells // 2), np.int16),
        [],
    )
    for fold_cells, fold_states, (start, end) in zip(
        requested_cells, states, pairwise(fold_offsets)
    ):
        out_of_fold_counts = cell_counts.copy()
        np.subtract.at(
            out_of_fold_counts,
            fold_cells,
            path_counts[start:end].repeat(sizes[start:end]),
        )
        _SMALL_STATES.take(
            out_of_fold_counts.astype(np.uint8).view("<u2"),
            out=fold_states,
            mode="clip",
        )
        large_counts_by_fold.append(
            out_of_fold_counts.reshape(-1, 2).take(large_indices, 0)
        )
    states[:, large_indices] = encode_slot_states(
        np.concatenate(large_counts_by_fold)
    ).reshape(len(path_masks), -1)
    return [
        fold_states.take(fold_cells >> 1, mode="clip")
        for fold_cells, fold_states in zip(requested_cells, states)
    ]


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    parts = [Texts.of(chunk).data for chunk in column.chunks]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).view(dtype)


def _compress_array(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(values, "zstd", asbytes=True)


def _decompress_array(cell: pa.Scalar, dtype: type) -> np.ndarray:
    buffer = cell.as_buffer()
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8].to_pybytes()), "zstd"),
        dtype,
    )


def _decompress_fold_parts(parts: pa.ListScalar, fold: int, dtype: type) -> np.ndarray:
    return np.concatenate(
        [_decompress_array(parts[part_index], dtype) for part_index in (_N_FOLDS, fold)]
    )


def _encode_integers(values: np.ndarray) -> bytes:
    """Compress integers of up to 32 bits as the maximum byte width followed by byte planes, least significant first."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return _compress_array(
        np.append(
            np.uint8(width),
            values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T,
        )
    )


def _decode_integers(cell: pa.Scalar) -> np.ndarray:
    data = _decompress_array(cell, np.uint8)
    byte_planes = data[1:].reshape(data[0], -1)
    return sum(
        plane.astype(np.uint32) << (8 * i) for i, plane in enumerate(byte_planes)
    ).astype(np.int64)


def _delta_encode_positions(places: np.ndarray) -> bytes:
    """Encode mostly ascending positions as zigzag deltas, with the sign in the lowest bit."""
    deltas = np.diff(places.astype(np.int64), prepend=0)
    return _encode_integers(deltas << 1 ^ deltas >> 63)


def _delta_decode_positions(cell: pa.Scalar) -> np.ndarray:
    deltas = _decode_integers(cell)
    return np.cumsum(deltas >> 1 ^ -(deltas & 1))


def _serialize_block(batch: pa.RecordBatch, keep: list[str]) -> dict[str, list]:
    """Serialize the ``keep`` columns and the tokenized ``text`` column into a single row."""
    rows = batch.select(keep)
    tokens = Tokens.of(batch["text"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    vocab = Texts.of(tokens.distinct)
    int_arrays = np.diff(vocab.offsets), tokens.numbers, tokens.offsets, tokens.n_bytes
    return {
        "rows": [sink.getvalue().to_pybytes()],
        "tokens": [[_compress_array(vocab.data), *map(_encode_integers, int_arrays)]],
    }


def _deserialize_block(
    rows: pa.Scalar, tokens: pa.ListScalar
) -> tuple[pa.RecordBatch, Tokens]:
    data, lengths, *int_arrays = tokens
    vocab = Texts(
        _decompress_array(data, np.uint8), lengths_to_offsets(_decode_integers(lengths))
    )
    decoded_tokens = Tokens(
        vocab.cut(vocab.offsets), *map(_decode_integers, int_arrays)
    )
    return pa.ipc.open_stream(rows.as_py()).read_next_batch(), decoded_tokens
