"""Logistic context mixing (Mahoney, 2005) for the texts of one task.

Each byte is encoded as a few binary decisions. For each decision, outcome counts are looked up in four contexts:
the word's last two bytes, its last four bytes, the word prefix, and the word prefix plus the previous word's suffix.
Their log odds are mixed using weights selected by a gate (the confidence levels of the last two contexts), then
refined by an adaptive probability map (APM). The weights and APM are updated online, independently for each text.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tableloupe.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    byte_windows,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    span_hashes,
    split_long_ranges,
)
from tableloupe.llm.decision_paths import (
    MAX_PATH_LENGTH,
    WINDOW_SIZE,
    Paths,
    Spans,
    pack_bit_stream,
    change_mask,
    factorize_keys,
)

_END_MARKER = b"\n"
_NORMALIZATION_TABLE = bytes(
    ord(" ") if bytes([byte]).isspace() else byte for byte in bytes(range(256)).lower()
)
_BYTE_ORDERS, _ENDING_BYTES = (2, 4), 3
_N_CONTEXTS = 4
# A word's first bytes form a separate run, so words that follow the same suffix are spread across many path families.
_HEADER_BYTES, _HEAD_BYTES = 4, 2
# The word-only context uses a sentinel suffix. Its tail switches family after a short first path to avoid shard skew.
_ALONE = 1 << 8 * _ENDING_BYTES
_FIRST_PATH_ALONE = 6
_N_TREES = 640
# Within-word contexts reset after this many bytes, which bounds the number of decisions per step.
_MAX_PIECE_BYTES = 64
_CONFIDENCE_LEVELS = 8
_LOG_ODDS_UNIT, _MAX_LOG_ODDS = 0.1, 12
_STATE_DTYPE = np.dtype([("log_odds", np.int8), ("level", np.uint8)])
_MAP_CELLS = 4096
_TOKENS_PER_STEP = 32
# These batch sizes keep the working arrays in the CPU cache. They do not affect results.
_BYTES_AT_ONCE = 1 << 14
_TOKENS_AT_ONCE = 8192
_TEXTS_AT_ONCE = 32
_STEPS_AT_ONCE = 32
_BYTE_WINDOW = 8
_WEIGHT_RATE = 0.004
_LARGEST_UPDATE = 0.1
_MAP_RATE = 0.12

# Lookup tables for the loss and its gradient, indexed by the quantized log odds against the observed outcome.
_STEPS_PER_NAT = 64
_SIGMOID_TABLE = 1 / (
    1
    + np.exp(
        np.linspace(
            _MAX_LOG_ODDS, -_MAX_LOG_ODDS, 2 * _MAX_LOG_ODDS * _STEPS_PER_NAT + 1
        )
    )
)
_LOSSES, _MAP_STEPS = -np.log1p(-_SIGMOID_TABLE).astype(np.float32), (
    -_MAP_RATE * _SIGMOID_TABLE
).astype(np.float32)
_WEIGHT_STEPS = np.repeat(
    _MAP_STEPS[:, None] * (_WEIGHT_RATE * _LOG_ODDS_UNIT / _MAP_RATE), _N_CONTEXTS, 1
)
_MAP_STEPS *= _STEPS_PER_NAT
# Stored as arrays to avoid a scalar conversion in each of the mixer's many small operations.
_STEPS_PER_UNIT = np.array(_LOG_ODDS_UNIT * _STEPS_PER_NAT, np.float32)
_ZERO_LOG_ODDS_OFFSET = np.array(_MAX_LOG_ODDS * _STEPS_PER_NAT + 0.5, np.float32)
_UPDATE_BOUNDS = np.array(-_LARGEST_UPDATE, np.float32), np.array(
    _LARGEST_UPDATE, np.float32
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: ASCII-lowercased words, each with a trailing space, followed by an end marker.

    ``numbers[offsets[i]:offsets[i + 1]]`` are the token IDs of text ``i``, which index into ``distinct``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    n_bytes: np.ndarray

    @classmethod
    def of(cls, cells: pa.Array) -> "Tokens":
        raw = Texts.of(cells, after=b" " + _END_MARKER)
        data = np.frombuffer(
            bytearray(raw.data).translate(_NORMALIZATION_TABLE), np.uint8
        )
        data[raw.offsets[1:] - 1] = ord(_END_MARKER)
        is_delimiter = (data == ord(" ")) | (data == ord(_END_MARKER))
        extra_spaces = np.flatnonzero((data == ord(" ")) & np.roll(is_delimiter, 1))
        texts = Texts(
            np.delete(data, extra_spaces),
            raw.offsets - np.searchsorted(extra_spaces, raw.offsets),
        )
        token_offsets = np.append(
            0, np.flatnonzero(np.delete(is_delimiter, extra_spaces)) + 1
        )
        encoded = texts.cut(token_offsets).dictionary_encode()
        offsets = np.searchsorted(token_offsets, texts.offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            np.diff(texts.offsets),
        )

    def in_pieces(self) -> "Tokens":
        """Return the same texts with tokens longer than ``_MAX_PIECE_BYTES`` split into pieces."""
        pieces, piece_offsets = _pieces(self.distinct)
        if len(pieces) == len(self.distinct):
            return self
        n_pieces = np.diff(piece_offsets).take(self.numbers)
        piece_ids = concat_ranges(piece_offsets.take(self.numbers), n_pieces)
        return Tokens(
            pieces,
            piece_ids,
            lengths_to_offsets(n_pieces).take(self.offsets),
            self.n_bytes,
        )


def _pieces(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long ``tokens`` and return all pieces with each token's offset into them."""
    words = Texts.of(tokens)
    byte_offsets = split_long_ranges(words.offsets, _MAX_PIECE_BYTES)
    return words.cut(byte_offsets), lengths_to_offsets(
        -(-np.diff(words.offsets) // _MAX_PIECE_BYTES)
    )


class ContextRuns:
    """Context lookups for a batch of tokens, as runs: sequences in which each byte is predicted from its prefix.

    ``edges`` delimits four sections: the short and long ``grams`` (a byte packed above the previous two or four), the
    ``heads`` (a suffix packed above a word's first two bytes), and the tails (the remainder of each distinct token,
    then of each distinct pair of previous suffix and token).
    """

    def __init__(self, tokens: Tokens):
        self.tokens = tokens
        words = Texts.of(tokens.distinct)
        suffix_bits = 8 * _ENDING_BYTES
        self.gram_numbers, long_grams = pd.factorize(_grams(words), size_hint=1 << 16)
        self.shorter, short_grams = pd.factorize(long_grams >> 16)
        self.grams = (short_grams, long_grams)
        pairs = tokens.numbers.astype(np.int64) << suffix_bits | _get_previous_suffixes(
            tokens
        )
        self.pair_numbers, pairs = factorize_keys(pairs.view(np.uint64))
        self.tail_words = np.append(
            np.arange(len(words)), pairs.view(np.int64) >> suffix_bits
        )
        suffixes = np.append(
            np.full(len(words), _ALONE, np.uint64), pairs & (_ALONE - 1)
        )
        first, second = (
            words.data.take(np.minimum(words.offsets[:-1] + pos, words.offsets[1:] - 1))
            for pos in (0, 1)
        )
        prefixes = (second.astype(np.uint16) << 8 | first).take(self.tail_words)
        self.head_numbers, self.heads = pd.factorize(
            suffixes << 16 | prefixes, size_hint=1 << 16
        )
        self.edges = lengths_to_offsets(
            [len(short_grams), len(long_grams), len(self.heads), len(self.tail_words)]
        )

    @property
    def spelled(self) -> pa.Array:
        """The serialized runs, each consisting of a header, the word's context bytes and the bytes to predict.

        The header holds the number of context bytes, the context type and the previous word's suffix, if any.
        """
        parts = [
            _prepend_headers(
                np.full(len(grams), context << 3 | order), _low_bytes(grams, order + 1)
            )
            for context, (order, grams) in enumerate(zip(_BYTE_ORDERS, self.grams))
        ]
        suffixes = (self.heads >> 16).take(self.head_numbers)
        bodies = self.tokens.distinct.take(self.tail_words)
        headers = np.where(suffixes == _ALONE, 2 << 3, suffixes << 8 | 3 << 3)
        heads = _prepend_headers(
            headers, pc.binary_slice(bodies, 0, _HEAD_BYTES)
        ).unique()
        return pa.concat_arrays(
            [*parts, heads, _prepend_headers(headers | _HEAD_BYTES, bodies)]
        )

    def counts(self, text_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each run, weighting each text by ``text_counts``."""
        weights = np.repeat(
            text_counts.astype(np.float64), np.diff(self.tokens.offsets)
        )
        word_counts = np.bincount(self.tokens.numbers, weights)
        pair_counts = np.bincount(self.pair_numbers, weights)
        byte_counts = np.repeat(
            word_counts, pc.binary_length(self.tokens.distinct).to_numpy()
        )
        gram_counts = np.bincount(self.gram_numbers, byte_counts)
        tail_counts = np.append(word_counts, pair_counts)
        counts = (
            np.bincount(self.shorter, gram_counts),
            gram_counts,
            np.bincount(self.head_numbers, tail_counts),
            tail_counts,
        )
        return np.concatenate(counts, dtype=np.int64, casting="unsafe")


def _get_previous_suffixes(tokens: Tokens) -> np.ndarray:
    """Return the previous token's suffix, packed as an integer, for each token occurrence."""
    words = Texts.of(tokens.distinct)
    starts = words.offsets[:-1]
    last_positions = words.offsets[1:] - 2
    suffix_bytes = (
        words.data.take(np.maximum(last_positions - lag, starts))
        for lag in range(_ENDING_BYTES)
    )
    suffixes = sum(
        row.astype(np.int32) << (8 * lag) for lag, row in enumerate(suffix_bytes)
    )
    # Every text follows an end marker, including the first once the final marker is rolled to the front.
    return np.roll(suffixes.take(tokens.numbers), 1)


def _low_bytes(values: np.ndarray, n_bytes: int) -> pa.Array:
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].ravel()
    offsets = np.arange(0, len(data) + 1, n_bytes)
    return Texts(data, offsets).cut(offsets)


def _prepend_headers(headers: np.ndarray, bodies: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _low_bytes(headers, _HEADER_BYTES), bodies, pa.scalar(b"", pa.large_binary())
    )


@dataclass(frozen=True)
class Contexts:
    """Encodes bytes as binary decisions and maps each to a count cell per context: ``2 * slot + outcome``.

    The word's last two bytes select a Huffman tree, which needs under three decisions per byte instead of eight.
    For ``code = trees[last_two] + byte``, the ``lengths[code]`` decisions start at ``decisions[firsts[code]]``, each
    stored as ``2 * node + outcome``. ``outcomes[code]`` packs just the outcomes into its highest bits.
    """

    trees: np.ndarray
    decisions: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def build(cls, tokens: pa.Array, counts: np.ndarray) -> "Contexts":
        """Build the Huffman trees from frequent tokens. Rare byte pairs share a tree, and every byte gets a code."""
        words = Texts.of(tokens)
        last_two = (_grams(words) >> 16).astype(np.uint16)
        weights = np.repeat(counts, np.diff(words.offsets))
        totals = np.bincount(last_two, weights, 1 << 16)
        trees = np.zeros(1 << 16, np.intp)
        top_pairs = np.argsort(-totals, kind="stable")[
            : min(np.count_nonzero(totals), _N_TREES - 1)
        ]
        trees[top_pairs] = 256 * np.arange(1, len(top_pairs) + 1)
        next_byte_counts = np.bincount(
            trees[last_two] + words.data, weights, 256 * (len(top_pairs) + 1)
        ).reshape(-1, 256)
        paths = [
            path
            for row in next_byte_counts
            for path in _huffman_paths(row + (row.sum() + 1) / 65536)
        ]
        lengths = np.array([len(path) for path in paths])
        decisions = np.fromiter(chain.from_iterable(paths), np.int16)
        offsets = lengths_to_offsets(lengths)
        bits = (decisions & 1).astype(np.uint64) << (
            63 - concat_ranges(0, lengths)
        ).view(np.uint64)
        return cls(
            trees, decisions, offsets, lengths, np.add.reduceat(bits, offsets[:-1])
        )

    def paths(self, runs: ContextRuns) -> tuple[Paths, np.ndarray]:
        """Return the decision paths of ``runs`` and each run's offset into them."""
        (short_grams, long_grams), codes = runs.grams, self.codes(runs.grams[0])
        short_codewords = self.outcomes.take(codes) | self.lengths.take(codes).view(
            np.uint64
        )
        codewords = np.empty(len(short_grams) + len(runs.gram_numbers), np.uint64)
        codewords[: len(short_grams)] = short_codewords
        short_codewords.take(runs.shorter).take(
            runs.gram_numbers, out=codewords[len(short_grams) :], mode="clip"
        )
        bit_offsets = np.zeros(len(codewords) + 1, np.int64)
        np.bitwise_and(codewords.view(np.int64), 255, out=bit_offsets[1:])
        np.cumsum(bit_offsets, out=bit_offsets)
        codewords &= ~np.uint64(255)
        byte_offsets = Texts.of(runs.tokens.distinct).offsets + len(short_grams)
        word_starts = bit_offsets.take(byte_offsets)
        tail_starts = bit_offsets.take(
            np.minimum(byte_offsets[:-1] + _HEAD_BYTES, byte_offsets[1:])
        )
        head_words = np.empty(len(runs.heads), np.intp)
        head_words[runs.head_numbers] = runs.tail_words
        gram_bounds = (
            bit_offsets[: len(short_grams)],
            bit_offsets[1 : len(short_grams) + 1],
        )
        sections = [
            (*gram_bounds, np.arange(len(short_grams))),
            (*gram_bounds, runs.shorter),
            (word_starts[:-1], tail_starts, head_words),
            (tail_starts, word_starts[1:], runs.tail_words),
        ]
        starts = np.concatenate([start.take(indices) for start, _, indices in sections])
        lengths = np.concatenate(
            [
                (end - start).astype(np.int16).take(indices)
                for start, end, indices in sections
            ]
        )
        first_path_sizes = np.minimum(lengths, MAX_PATH_LENGTH)
        word_only_sizes = first_path_sizes[runs.edges[3] :][: len(tail_starts)]
        np.minimum(word_only_sizes, _FIRST_PATH_ALONE, out=word_only_sizes)
        context_keys = (
            short_grams & 0xFFFF,
            long_grams & 0xFFFFFFFF,
            runs.heads >> 16,
            runs.heads,
        )
        *families, tail_families = (
            mix64(keys << 2 | section) for section, keys in enumerate(context_keys)
        )
        families = np.concatenate([*families, tail_families.take(runs.head_numbers)])
        return Paths.cut(
            pack_bit_stream(codewords, bit_offsets),
            families,
            starts,
            lengths,
            first_path_sizes,
        )

    def cells(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Assign cells like ``assign_path_cells``, but for unsorted serialized runs, at one hash per decision."""
        texts = Texts.of(runs)
        starts = texts.offsets[:-1]
        prefix_sizes = _HEADER_BYTES + (texts.data.take(starts) & 7)
        sizes = np.maximum(np.diff(texts.offsets) - prefix_sizes, 0)
        positions = concat_ranges(starts + prefix_sizes, sizes)
        starts = np.repeat(starts, sizes)
        context_lengths = positions - starts - _HEADER_BYTES
        last, second_last = (
            texts.data.take(positions - lag) * (context_lengths >= lag)
            for lag in (1, 2)
        )
        grams = (
            texts.data.take(positions).astype(np.uint64) << 16
            | last.astype(np.uint64) << 8
            | second_last
        )
        lengths, decisions = self.spell(grams)
        # Include the length because the hash cannot distinguish contexts that differ only in trailing zero bytes.
        keys = np.repeat(
            span_hashes(texts.data, starts, positions).view(np.int64)
            + (context_lengths << 8),
            lengths,
        )
        slots, unique_keys = pd.factorize(keys + (decisions >> 1))
        return (
            np.diff(lengths_to_offsets(lengths).take(lengths_to_offsets(sizes))),
            2 * slots + (decisions & 1),
            2 * len(unique_keys),
        )

    def codes(self, grams: np.ndarray) -> np.ndarray:
        """Return the code table index for the last byte of each short n-gram."""
        return self.trees.take(grams.astype(np.uint16)) + (grams >> 16).view(np.int64)

    def spell(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the last byte of each short n-gram, returning the code lengths and concatenated decisions."""
        codes = self.codes(grams)
        lengths = self.lengths.take(codes)
        return lengths, self.decisions.take(
            concat_ranges(self.firsts.take(codes), lengths), mode="clip"
        )


def _grams(words: Texts) -> np.ndarray:
    """Pack each byte and the previous four into an integer, most recent highest, zero-padded at word starts."""
    grams = byte_windows(np.append(np.zeros(7, np.uint8), words.data), "<u8")
    padding_bits = np.zeros(len(grams), np.uint8)
    for pos in reversed(range(4)):
        padding_bits[words.offsets[:-1] + pos] = 32 - 8 * pos
    grams >>= padding_bits + 24
    grams <<= padding_bits
    return grams[: len(words.data)]


def encode_slot_states(counts: np.ndarray) -> np.ndarray:
    """Encode each pair of outcome counts in two bytes: the log odds and a confidence level based on their total."""
    (zeros, ones), states = counts.T.astype(np.float32, order="C"), np.zeros(
        len(counts), _STATE_DTYPE
    )
    log_odds = np.log((ones + 0.4) / (zeros + 0.4)).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    states["log_odds"] = np.rint(log_odds / _LOG_ODDS_UNIT)
    states["level"] = np.minimum(
        np.ceil(np.log2(zeros + ones + 1) / 1.5), _CONFIDENCE_LEVELS - 1
    )
    return states.view(np.int16)


class Predictions:
    """Slot states of all four contexts for each decision in a batch of tokens. ``offsets`` delimits the texts."""

    def __init__(
        self,
        contexts: Contexts,
        runs: ContextRuns,
        states: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        """Index the slot states, where run ``i`` has ``lengths[i]`` states beginning at ``starts[i]``.

        Each decision of a distinct word is packed into four bytes: three log odds, then the word context's part of the
        gate, with the outcome as the sign bit.
        """
        self.offsets = runs.tokens.offsets
        self._pair_numbers = runs.pair_numbers
        self._words = runs.tokens.distinct
        self._states = (
            states
            if len(states) >= (starts + lengths).max() + WINDOW_SIZE
            else np.pad(states, (0, WINDOW_SIZE))
        )
        heads = runs.head_numbers + runs.edges[2]
        tails = slice(*runs.edges[3:])
        n_words = len(self._words)
        span_columns = (
            starts.take(heads),
            starts[tails],
            lengths.take(heads),
            lengths[tails],
        )
        word_spans = np.stack([column[:n_words] for column in span_columns], 1)
        self._edges = lengths_to_offsets(word_spans[:, 2] + word_spans[:, 3])
        # Per pair: the head and tail state offsets, their lengths, and the offset of the word's packed decisions.
        pair_columns = *(column[n_words:] for column in span_columns), self._edges.take(
            runs.tail_words[n_words:]
        )
        fits_int32 = max(len(states), self._edges[-1]) < 1 << 31
        self._of_pairs = np.array(
            pair_columns, np.int32 if fits_int32 else np.int64
        ).T.copy()

        sizes, decisions = contexts.spell(runs.grams[1] >> 16)
        self._grams = runs.gram_numbers
        self._gram_sizes = sizes.astype(np.uint8)
        packed_grams = np.pad(decisions, (0, _BYTE_WINDOW)).astype(np.int32) << 16
        for context, run_ids in enumerate([runs.shorter, np.arange(*runs.edges[1:3])]):
            run_states = Spans(starts.take(run_ids), sizes, _BYTE_WINDOW).of(
                self._states
            )
            packed_grams[: len(run_states)].view(np.int8)[context::4] = run_states.view(
                _STATE_DTYPE
            )["log_odds"]
        self._spelled, self._decisions = (
            np.empty(self._edges[-1] + WINDOW_SIZE, dtype)
            for dtype in (np.int32, np.int16)
        )
        gram_spans = lengths_to_offsets(sizes)[:-1] << 8 | sizes
        for word_slice, gram_ids, decision_slice in self._portions():
            spans = gram_spans.take(gram_ids, mode="clip")
            packed = Spans(spans >> 8, spans & 255, _BYTE_WINDOW).of(packed_grams)
            self._decisions[decision_slice] = packed >> 16
            run_states = Spans(
                word_spans[word_slice, :2].ravel(), word_spans[word_slice, 2:].ravel()
            ).of(self._states)
            run_states += (run_states & -256) * (_CONFIDENCE_LEVELS - 1)
            run_states |= self._decisions[decision_slice] * -(1 << 15)
            packed &= 0xFFFF
            np.bitwise_or(
                packed,
                run_states.astype(np.int32) << 16,
                out=self._spelled[decision_slice],
            )

    def at(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each decision's four log odds, gate and word cell, plus offsets, for the tokens at ``positions``."""
        log_odds, gates, _, word_spans = self.inputs(positions)
        return (
            log_odds,
            gates,
            word_spans.of(self._cells).astype(np.int32),
            word_spans.offsets,
        )

    def inputs(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans]:
        """Return each decision's four log odds, gate and outcome (as an integer's sign bit), plus the word spans."""
        pairs = self._of_pairs.take(
            self._pair_numbers.take(positions), 0, mode="clip"
        ).T.astype(np.intp, order="C")
        word_spans = Spans(pairs[4], pairs[2] + pairs[3])
        packed = word_spans.of(self._spelled)
        pair_states = (
            Spans(_interleave(*pairs[:2]), _interleave(*pairs[2:4]))
            .of(self._states)
            .astype(np.int32)
        )
        gates = packed >> 24
        gates &= _CONFIDENCE_LEVELS**2 - 1
        gates += pair_states >> 8
        pair_states <<= 24
        pair_states |= packed & 0xFFFFFF
        return (
            pair_states.view(np.int8).reshape(-1, _N_CONTEXTS),
            gates,
            packed,
            word_spans,
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        """The word cell of each packed decision: ``2 * hash(word prefix, node) + outcome``."""
        cells, self._decisions = self._decisions, None
        for word_slice, gram_ids, decision_slice in self._portions():
            words = Texts.of(self._words[word_slice])
            starts = np.repeat(words.offsets[:-1], np.diff(words.offsets))
            hashes = (
                span_hashes(words.data, starts, np.arange(len(starts)))
                * GOLDEN_RATIO_64
                >> 42
            ).astype(np.int16)
            cells[decision_slice] += np.repeat(
                2 * hashes, self._gram_sizes.take(gram_ids, mode="clip")
            )
            cells[decision_slice] &= _MAP_CELLS - 1
        return cells

    def _portions(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield batches of distinct words as (word slice, n-gram ID per byte, slice of packed decisions)."""
        offsets = Texts.of(self._words).offsets
        batch_starts = np.flatnonzero(change_mask(offsets[:-1] // _BYTES_AT_ONCE))
        for start, end in pairwise([*batch_starts.tolist(), len(self._words)]):
            yield slice(start, end), self._grams[offsets[start] : offsets[end]], slice(
                *self._edges[[start, end]]
            )


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    result = np.empty(2 * len(first), first.dtype)
    result[::2], result[1::2] = first, second
    return result


@dataclass(frozen=True)
class Mixer:
    """Mixes log odds with a weight per gate and context. A zero-initialized APM corrects by word cell and sign."""

    weights: np.ndarray

    @classmethod
    def even(cls) -> "Mixer":
        return cls(np.full((_CONFIDENCE_LEVELS**2, _N_CONTEXTS), 0.3, np.float32))

    def after_reading(self, predictions: Predictions, positions: np.ndarray) -> "Mixer":
        """Return a copy trained on the tokens at ``positions``, averaging weights over the second half of training."""
        weights, history = self.weights, []
        n_steps = len(positions) // (4 * _TOKENS_PER_STEP) + 1
        starts = lengths_to_offsets(
            len(positions) // n_steps + (np.arange(n_steps) < len(positions) % n_steps)
        )
        for step in range(0, n_steps, _STEPS_AT_ONCE):
            step_offsets = starts[step : step + _STEPS_AT_ONCE + 1]
            log_odds, gates, signs, word_spans = predictions.inputs(
                positions[step_offsets[0] : step_offsets[-1]]
            )
            inputs = _log_odds_against_outcomes(log_odds, signs)
            gates = gates.astype(np.intp)
            for start, end in pairwise(
                word_spans.offsets.take(step_offsets - step_offsets[0]).tolist()
            ):
                batch = inputs[start:end].astype(np.float32), gates[start:end]
                weights = weights + _update_weights(
                    weights, *batch, _to_table_indices(_mix_log_odds(weights, *batch))
                )
                history.append(weights)
        return Mixer(np.mean(history[len(history) // 2 :], 0))

    def bits(self, predictions: Predictions, offsets: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits. Texts are scored independently, each with a copy of this mixer.

        Texts of similar length are batched together. Each step predicts a chunk of every text, then trains on it.
        Chunks start at one token and never exceed the length already processed, so the model adapts to short texts too.
        """
        sizes = np.diff(offsets)
        nats = np.zeros(len(offsets) - 1)
        for text_ids in np.array_split(
            np.argsort(-sizes), -(-len(sizes) // _TEXTS_AT_ONCE)
        ):
            weights = np.tile(self.weights, (len(text_ids), 1))
            maps = np.zeros(len(text_ids) * _MAP_CELLS, np.float32)
            for batch in _steps(predictions, offsets[text_ids], sizes[text_ids]):
                losses = _read(weights, maps, *batch)
                nats[text_ids[: len(losses)]] += losses
        return nats / np.log(2)


def _steps(
    predictions: Predictions, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's predictions and offsets for the unfinished texts. ``sizes`` must be in descending order."""
    warmup_offsets = [
        0,
        *(1 << power for power in range(_TOKENS_PER_STEP.bit_length() - 1)),
    ]
    consumed = np.append(
        warmup_offsets,
        np.arange(_TOKENS_PER_STEP, sizes[0] + _TOKENS_PER_STEP, _TOKENS_PER_STEP),
    )
    consumed = np.minimum(
        consumed[: np.searchsorted(consumed, sizes[0]) + 1, None], sizes
    )
    batch_starts = np.flatnonzero(change_mask(consumed[:-1].sum(1) // _TOKENS_AT_ONCE))
    for batch_start, batch_end in pairwise([*batch_starts.tolist(), len(consumed) - 1]):
        lengths = (
            consumed[batch_start + 1 : batch_end + 1] - consumed[batch_start:batch_end]
        )
        *arrays, offsets = predictions.at(
            concat_ranges(
                (starts + consumed[batch_start:batch_end]).ravel(), lengths.ravel()
            )
        )
        offsets = offsets.take(lengths_to_offsets(lengths.ravel()))
        for step, n_texts in enumerate(np.count_nonzero(lengths, 1).tolist()):
            text_offsets = offsets[step * len(sizes) :][: n_texts + 1]
            start, stop = int(text_offsets[0]), int(text_offsets[-1])
            yield *(array[start:stop] for array in arrays), text_offsets - start


def _read(
    weights: np.ndarray,
    maps: np.ndarray,
    log_odds: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute each text's loss for one step, then update its APM and weights in place from every decision."""
    sizes = offsets[1:] - offsets[:-1]
    signs = cells << 31
    inputs = _log_odds_against_outcomes(log_odds, signs).astype(np.float32)
    weights = weights[: len(sizes) * _CONFIDENCE_LEVELS**2]
    entries = np.arange(0, len(weights), _CONFIDENCE_LEVELS**2, np.int32).repeat(sizes)
    gates += entries
    gates = gates.astype(np.intp)
    mixed = _flip_signs(_mix_log_odds(weights, inputs, gates), signs)
    cells &= _MAP_CELLS - 2
    entries *= _MAP_CELLS // _CONFIDENCE_LEVELS**2
    entries += cells
    entries += mixed > 0
    entries = entries.astype(np.intp)
    mixed += maps.take(entries, mode="wrap")

    table_indices = _to_table_indices(_flip_signs(mixed, signs))
    # The view restores the built-in dtype. A table pickled for a task has a copy, which makes ``add.at`` 30x slower.
    np.add.at(
        maps,
        entries,
        _flip_signs(
            _MAP_STEPS.view(np.float32).take(table_indices, out=mixed, mode="clip"),
            signs,
        ),
    )
    losses = np.add.reduceat(
        _LOSSES.take(table_indices, out=mixed, mode="clip"), offsets[:-1]
    )
    weights += _update_weights(weights, inputs, gates, table_indices)
    return losses


def _log_odds_against_outcomes(log_odds: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` in place to log odds against the outcome, negating all four where the sign bit is set."""
    factors = signs >> 31
    factors |= 0x01010101
    log_odds *= factors.view(np.int8).reshape(log_odds.shape)
    return log_odds


def _mix_log_odds(
    weights: np.ndarray, log_odds: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    """Return each decision's sum of log odds under its gate's weights, in quantization steps."""
    terms = weights.take(gates, 0, mode="wrap")
    terms *= log_odds
    # Viewing the four terms as complex numbers sums them in two passes instead of three.
    pairs = terms.view(np.complex64)
    pairs = pairs[:, 0] + pairs[:, 1]
    mixed = pairs.real + pairs.imag
    mixed *= _STEPS_PER_UNIT
    return mixed


def _to_table_indices(scaled_log_odds: np.ndarray) -> np.ndarray:
    """Round the scaled log odds against each outcome to the nearest lookup table index. Overwrites the input."""
    scaled_log_odds += _ZERO_LOG_ODDS_OFFSET
    return scaled_log_odds.astype(np.intp)


def _update_weights(
    weights: np.ndarray,
    inputs: np.ndarray,
    gates: np.ndarray,
    table_indices: np.ndarray,
) -> np.ndarray:
    """Return each gate's weight update, summed over its decisions and clipped. Overwrites ``inputs``."""
    inputs *= _WEIGHT_STEPS.take(table_indices, 0, mode="clip")
    pairs = inputs.view(np.complex64)
    update = np.zeros((len(weights), 2), np.complex64)
    for column in (0, 1):
        np.add.at(update[:, column], gates, pairs[:, column])
    update, (lower, upper) = update.view(np.float32), _UPDATE_BOUNDS
    return np.minimum(np.maximum(update, lower, out=update), upper, out=update)


def _flip_signs(values: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Negate ``values`` in place wherever ``signs`` has the sign bit set."""
    bits = values.view(np.int32)
    bits ^= signs
    return values


def _huffman_paths(weights: np.ndarray) -> list[list[int]]:
    """Return each symbol's root-to-leaf decisions. Nodes are numbered by descending weight for cache locality."""
    paths = [[] for _ in weights]
    heap = [(weight, [symbol]) for symbol, weight in enumerate(weights.tolist())]
    heapq.heapify(heap)
    for node in reversed(range(len(weights) - 1)):
        children = heapq.heappop(heap), heapq.heappop(heap)
        for outcome, (_, symbols) in enumerate(children):
            for symbol in symbols:
                paths[symbol].insert(0, 2 * node + outcome)
        heapq.heappush(
            heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
        )
    return paths
