"""Sequences of binary decisions represented as binary tree paths, each encoded as a pair of integers.

Within a family (paths with the same context hash), the preceding outcomes determine the next decision's context and
node. Paths with a common prefix therefore share its counts, and sorting finds all shared prefixes without hashing
individual decisions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tableloupe.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

MAX_PATH_LENGTH = 31
# Number of leading family hash bits that ``Paths.dealt`` sorts by.
PARTITION_BITS = 24
WINDOW_SIZE = MAX_PATH_LENGTH + 1
_WINDOWS_AT_ONCE, _RANGES_AT_ONCE = 1024, 1 << 15
_DEPTHS = np.arange(MAX_PATH_LENGTH + 1, dtype=np.uint8)


class Paths(NamedTuple):
    """Each path's family hash and 32-bit ``turns``: its outcomes from the highest bit down, then a sentinel 1 bit."""

    families: np.ndarray
    turns: np.ndarray

    @classmethod
    def cut(
        cls,
        stream: np.ndarray,
        families: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple["Paths", np.ndarray]:
        """Split ranges of a ``pack_bit_stream`` result into paths, returning the paths and per-range offsets.

        ``sizes`` gives the length of each range's first path. Each later path's family is a hash of those before it.
        """
        offsets = lengths_to_offsets(
            (lengths - sizes + (2 * MAX_PATH_LENGTH - 1)) // MAX_PATH_LENGTH
        )
        paths = cls(np.empty(offsets[-1], np.uint64), np.empty(offsets[-1], np.uint32))
        for batch_start in range(0, len(starts), _RANGES_AT_ONCE):
            batch = slice(batch_start, batch_start + _RANGES_AT_ONCE)
            paths._fill(
                offsets[:-1][batch],
                stream,
                families[batch],
                starts[batch],
                lengths[batch],
                sizes[batch],
            )
        return paths, offsets

    def _fill(
        self, indices: np.ndarray, stream: np.ndarray, *range_columns: np.ndarray
    ) -> None:
        families, starts, lengths, sizes = range_columns
        while len(indices):
            path_bits = stream.take(starts >> 5, mode="clip")
            padding_bits = (MAX_PATH_LENGTH - sizes).astype(np.uint32)
            path_bits <<= starts.view(np.uint64) & 31
            path_bits >>= 32
            path_bits = (
                path_bits.astype(np.uint32) >> padding_bits | 1
            ) << padding_bits
            self.families[indices], self.turns[indices] = families, path_bits
            (remaining,) = (lengths > sizes).nonzero()
            families = mix64(
                families[remaining] + path_bits[remaining] * GOLDEN_RATIO_64
            )
            sizes = sizes[remaining]
            indices = indices[remaining] + 1
            starts = starts[remaining] + sizes
            lengths = lengths[remaining] - sizes
            sizes = np.minimum(lengths, MAX_PATH_LENGTH)

    def dealt(self) -> tuple["Paths", np.ndarray]:
        """Sort by leading family and outcome bits and drop adjacent duplicates. Return paths and inverse indices."""
        shift = 64 - PARTITION_BITS
        keys = self.families >> shift
        keys <<= 32
        keys |= self.turns
        keys <<= shift - 32
        order = _argsort_high_bits(keys)
        families = self.families.take(order)
        path_bits = self.turns.take(order)
        is_group_start = change_mask(families) | change_mask(path_bits)
        group_starts = np.flatnonzero(is_group_start)
        return Paths(
            families.take(group_starts), path_bits.take(group_starts)
        ), _inverse_indices(order, is_group_start)


class RaggedArray:
    """Variable-length rows of ``values`` delimited by ``offsets``. Copies whole rows to avoid a per-value index."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self._dtype = values.dtype
        offsets = offsets * values.itemsize
        self.rows = Texts(values.view(np.uint8), offsets).cut(offsets)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the rows at ``indices``, returning the values and row offsets."""
        _, offsets, data = pc.take(self.rows, indices, boundscheck=False).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(indices) + 1) // self._dtype.itemsize
        )
        return np.frombuffer(data or b"", self._dtype, offsets[-1]), offsets


class Spans:
    """Gathers many short ranges of an array into contiguous output delimited by ``offsets``.

    Ranges are copied in windows of fixed ``width`` so the CPU can overlap memory reads. Anything copied past the end
    of a range is overwritten by the first windows of the following ranges.
    """

    def __init__(
        self, starts: np.ndarray, lengths: np.ndarray, width: int = WINDOW_SIZE
    ):
        (long_spans,), lengths = (lengths > width).nonzero(), lengths.astype(
            np.int64, copy=False
        )
        self.offsets = lengths_to_offsets(lengths)
        self._width = width
        self._sources, self._targets = starts, self.offsets[:-1]
        if len(long_spans):
            n_extra_windows = (lengths[long_spans] - 1) // width
            long_spans, shifts = (
                long_spans.repeat(n_extra_windows),
                concat_ranges(1, n_extra_windows) * width,
            )
            self._sources, self._targets = (
                np.concatenate([pos[long_spans] + shifts, pos])
                for pos in (starts, self._targets)
            )

    def of(self, values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Gather the ranges from ``values``. Both ``values`` and any ``out`` must extend a window past each range."""
        result = (
            np.empty(self.offsets[-1] + self._width, values.dtype)
            if out is None
            else out
        )
        source = self._windows(values)
        target = self._windows(result)
        for batch_start in range(0, len(self._sources), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            target[self._targets[batch]] = source[self._sources[batch]]
        return result[: self.offsets[-1]]

    def _windows(self, values: np.ndarray) -> np.ndarray:
        window_dtype = f"V{self._width * values.itemsize}"
        return np.ndarray(
            len(values) - self._width + 1, window_dtype, values, strides=values.strides
        )


def pack_bit_stream(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the high 32 bits of ``codes`` into a stream at the given bit ``offsets``.

    Returns overlapping 64-bit windows with a 32-bit stride. Overwrites ``codes``.
    """
    sums = np.zeros((offsets[-1] >> 5) + 2, np.uint64)
    starts = offsets[:-1].astype(np.uint8)
    codes >>= starts & 31
    last_indices = np.append(
        np.flatnonzero(change_mask(starts & 32)[1:]), len(codes) - 1
    )
    sums[: len(last_indices)] = np.diff(
        np.cumsum(codes, out=codes).take(last_indices), prepend=np.uint64(0)
    )
    halves = (sums | np.roll(sums, 1) << 32) >> 32
    return halves[:-1] << 32 | halves[1:]


def path_lengths(path_bits: np.ndarray) -> np.ndarray:
    """Return the number of decisions in each path."""
    return 32 - np.bitwise_count(path_bits ^ (path_bits - 1))


def assign_path_cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the path lengths, each decision's cell index, and the total number of cells (two per tree node).

    ``keys`` must be unique and sorted ascending. Each packs a family ID above the 32 path bits.
    """
    lengths = path_lengths(keys.astype(np.uint32))
    shared_depths = np.zeros(len(keys), np.uint8)
    shared_depths[1:] = np.maximum(33 - np.frexp(keys[1:] ^ keys[:-1])[1], 0)
    # Nodes are numbered in level order. A node shared with the previous path reuses the most recently assigned ID.
    is_new_node = (_DEPTHS[:, None] >= shared_depths) & (_DEPTHS[:, None] < lengths)
    nodes = _cumulative_counts(is_new_node.ravel())
    path_spans = Spans(np.arange(0, is_new_node.size, WINDOW_SIZE), lengths)
    cells = nodes.reshape(is_new_node.shape).T.flatten()
    cells -= 1
    cells += cells
    cells += np.unpackbits(keys.astype(">u4").view(np.uint8))
    return lengths, path_spans.of(cells).astype(np.intp), 2 * int(nodes[-1])


def _cumulative_counts(flags: np.ndarray) -> np.ndarray:
    """Return prefix sums of ``flags`` in a dtype that fits twice the total. The length must be a multiple of four."""
    if np.count_nonzero(flags) >= 1 << 15:
        return np.cumsum(flags, dtype=np.int32)
    # One multiplication computes the prefix sums of the four 16-bit lanes in a 64-bit word.
    packed = flags.astype("<u2").view("<u8")
    lane_ones = 0x0001_0001_0001_0001
    packed[1:] += np.cumsum(packed[:-1] * lane_ones >> 48)
    packed *= lane_ones
    return packed.view("<u2")


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse indices and sorted unique values of unsigned ``keys``."""
    spare_bits = 64 - int(keys.max()).bit_length()
    order = _argsort_high_bits(keys << spare_bits)
    sorted_keys = keys.take(order)
    if spare_bits < len(keys).bit_length():
        full_key_order = np.argsort(sorted_keys, kind="stable")
        order = order.take(full_key_order)
        sorted_keys = sorted_keys.take(full_key_order)
    is_group_start = change_mask(sorted_keys)
    return _inverse_indices(order, is_group_start), sorted_keys.take(
        np.flatnonzero(is_group_start)
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of ``values`` that differ from the previous value. The first entry is always true."""
    return np.append(True, values[1:] != values[:-1])


def _argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys`` by their high bits, overwriting the input.

    The low bits are replaced with each key's index, so ties break the same way on every machine.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def _inverse_indices(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_group_start.astype(np.int32), dtype=np.int32) - 1
    return inverse
