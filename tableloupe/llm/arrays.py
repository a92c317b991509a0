"""Vectorized helpers for use inside tasks: contiguous text buffers, ragged ranges and 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words. The slice ``offsets[i]:offsets[i + 1]`` selects the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: bytes = b"", after: bytes = b"") -> "Texts":
        """Pack ``texts``, adding prefix ``before`` and suffix ``after`` to each. Nulls are treated as empty strings."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        if before or after:
            prefix, suffix, separator = (
                pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
            )
            texts = pc.binary_join_element_wise(prefix, texts, suffix, separator)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK) -> WordSpans:
        """Find maximal runs of bytes selected by ``word_byte_mask``. Every text must end in a non-word byte."""
        boundaries = np.flatnonzero(
            np.diff(word_byte_mask.take(self.data), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return zero-copy byte slices between consecutive ``boundaries``."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(boundaries, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def split_long_ranges(boundaries: np.ndarray, max_bytes: int) -> np.ndarray:
    """Split ranges longer than ``max_bytes`` by inserting a boundary every ``max_bytes`` bytes."""
    oversized = np.flatnonzero(np.diff(boundaries) > max_bytes)
    n_splits = (boundaries[oversized + 1] - boundaries[oversized] - 1) // max_bytes
    splits = np.repeat(boundaries[oversized], n_splits) + max_bytes * concat_ranges(
        np.ones_like(oversized), n_splits
    )
    return (
        np.insert(boundaries, np.repeat(oversized + 1, n_splits), splits)
        if len(oversized)
        else boundaries
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span of ``data`` using prefix sums."""
    powers = np.cumprod(np.full(len(data) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    # Scale each span to the highest power, then multiply by its modular inverse to cancel out the span's offset.
    inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64(
        (prefix_sums.take(ends) - prefix_sums.take(starts))
        * powers.take(len(data) - starts)
        * inverse
    )


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read one ``dtype`` value at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,)).copy()


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive ``hashes``, indexed by start position."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = np.full(count, n, np.uint64)
    for shift in range(n):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)
