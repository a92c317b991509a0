"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tableloupe.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 256
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)
_SELECTS_PER_BATCH = 1 << 14


class BitPlane:
    """A packed bit vector that supports rank and select using cumulative per-block popcounts."""

    def __init__(self, packed: np.ndarray, size: int):
        self._blocks = packed.reshape(-1, _BLOCK_BITS // 8)
        self._size = size

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(1, np.int64)
        )

    @property
    def n_zeros(self) -> int:
        return self._size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(self._blocks, count=self._size).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks.take(positions >> 3) >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = self._blocks.view(np.uint64)[blocks] & _PREFIX_MASKS[offsets]
        return self._ones_before[blocks] + np.bitwise_count(prefix_bits).sum(
            1, np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` (zero-based) for each n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        running_counts = (np.unpackbits(self._blocks[blocks], axis=1) == bit).cumsum(
            1, np.int16
        )
        return blocks * _BLOCK_BITS + (
            running_counts > (ranks - block_ranks[blocks])[:, None]
        ).argmax(1)

    def below(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions holding ``bits`` to the next plane, which orders this plane's zeros before its ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` ids encoded as ``alphabet`` indices, with one plane per bit, most significant first.

    The alphabet lists only the ids that occur, most frequent first. This saves planes and keeps the top ones sparse.
    """

    alphabet: np.ndarray
    packed: np.ndarray
    size: int

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes = id_to_code.take(ids)
        depth = _bit_depth(alphabet)
        packed = np.zeros(
            (depth, (len(ids) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
        )
        for level, plane in enumerate(packed):
            bits = codes & (1 << (depth - 1 - level)) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits)
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, packed.ravel(), len(ids))

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [
            BitPlane(plane, self.size)
            for plane in self.packed.reshape(_bit_depth(self.alphabet), -1)
        ]

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpacked()
            low_bits = codes
            codes = np.empty_like(codes)
            zeros = np.flatnonzero(~bits)
            codes[zeros], codes[np.flatnonzero(bits)] = low_bits[
                : len(zeros)
            ], low_bits[len(zeros) :] | (1 << shift)
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.below(positions, bits)
        return self.alphabet.take(codes)

    def count(self, token_id: int, end: int | None = None) -> int:
        """Count occurrences of ``token_id`` before position ``end``, or in the whole sequence if ``end`` is None."""
        return len(self._range(token_id, self.size if end is None else end)[0])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        span, bits = self._range(token_id, self.size)
        position_batches = []
        for positions in np.array_split(
            np.arange(span.start, span.stop), len(span) // _SELECTS_PER_BATCH + 1
        ):
            for plane, bit in zip(reversed(self._planes), reversed(bits)):
                positions = plane.select(bit, positions - bit * plane.n_zeros)
            position_batches.append(positions)
        return np.concatenate(position_batches)

    def _range(self, token_id: int, end: int) -> tuple[range, list[int]]:
        """Return the leaf-level range of a token's occurrences before ``end``, and the bits of its code."""
        (codes,) = np.nonzero(self.alphabet == token_id)
        if not len(codes):
            return range(0), []
        bits = [
            int(codes[0]) >> shift & 1 for shift in reversed(range(len(self._planes)))
        ]
        bounds = np.array([0, end])
        for plane, bit in zip(self._planes, bits):
            bounds = plane.below(bounds, bit)
        return range(*bounds), bits


def _bit_depth(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()
