"""Subword segmentation lattice for a batch of texts, sampled with a Gumbel-perturbed A* search.

Adding Gumbel noise to each segmentation's log probability and taking the top k samples segmentations without
replacement (Kool et al., 2019). The noise is drawn top-down (Maddison et al., 2014): a hypothesis is a prefix, and its
priority is the highest perturbed score among its completions, which makes the A* heuristic exact.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tableloupe.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)

# Fixed-point resolution of probabilities and log probabilities, so that sums do not depend on other texts in the batch.
_SCORE_RESOLUTION = 2.0**-32
# Gumbel noise from 53 random bits spans about 41, so a branch this far below its hypothesis can never rank first.
_NOISE_BOUND = 48
# Words are processed byte by byte, vectorized across words. Above this length a scalar loop per word is faster.
_LONG_WORD_BYTES = 512


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with a trie over their bytes. ``adjacent`` flags byte pairs that occur inside a piece."""

    surfaces: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    trie: pd.Index
    piece_at: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def build(
        cls, surfaces: list[bytes], log_weights: np.ndarray, byte_ids: list[int]
    ) -> "Vocabulary":
        """Build a vocabulary. ``byte_ids`` are the byte fallback pieces, used only for out-of-vocabulary characters."""
        transitions = {}
        state_to_piece = {}
        adjacent = np.zeros(1 << 16, bool)
        fallback_ids = set(byte_ids)
        for piece_id, surface in enumerate(surfaces):
            if surface and piece_id not in fallback_ids:
                state = 0
                for byte in surface:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                state_to_piece[state] = piece_id
                for left, right in pairwise(surface):
                    adjacent[left << 8 | right] = True
        piece_ids = np.array(
            [state_to_piece.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )
        texts = pa.array(surfaces, pa.large_binary())
        return cls(
            texts,
            log_weights,
            np.array(byte_ids, np.int32),
            pd.Index(list(transitions)),
            piece_ids,
            adjacent,
        )


class Segmentations(NamedTuple):
    """One segmentation for each text indexed by ``rows``."""

    rows: np.ndarray
    ids: pa.ListArray
    log_probabilities: np.ndarray


class _Hypothesis(NamedTuple):
    """The segmentations that match sample ``parent`` up to byte offset ``place`` and then take ``arc``."""

    priority: float
    parent: int = -1
    place: int = 0
    arc: int = 0


class Lattice:
    """Segmentation lattice for a batch of texts.

    Texts are split into words at boundaries that no piece can span. Identical words share their nodes and arcs.
    """

    def __init__(self, texts: Texts, vocabulary: Vocabulary):
        self._offsets = texts.offsets
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.adjacent.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        self._edges = np.flatnonzero(is_boundary)
        self._row_of_word = lengths_to_run_ids(
            np.diff(np.searchsorted(self._edges, texts.offsets))
        )
        encoded = texts.cut(self._edges).dictionary_encode()
        # Append a sentinel byte that never occurs in UTF-8 to give each word an end node.
        words = Texts.of(encoded.dictionary, after=b"\xff")
        self._node_shift = (
            words.offsets.take(encoded.indices.to_numpy()) - self._edges[:-1]
        )
        self._find_arcs(words, vocabulary)
        self._weigh_arcs(words, vocabulary.log_weights.take(self._pieces))

    def sample(
        self, seeds: np.ndarray, k: int
    ) -> tuple[list[Segmentations], np.ndarray]:
        """Return up to ``k`` distinct segmentations per text, and the perturbed score of the best unsampled one."""
        seeds = mix64(seeds)
        frontiers = [[_Hypothesis(-score)] for score in _gumbel_noise(seeds).tolist()]
        paths, samples = [], []
        for sample_idx in range(k):
            seeds = mix64(seeds + GOLDEN_RATIO_64)
            rows = np.flatnonzero([bool(frontier) for frontier in frontiers])
            path = np.full(self._offsets[-1], -1, np.int32)
            prefix_ends = self._offsets[1:].copy()
            max_scores = np.zeros(len(seeds))
            for row in rows.tolist():
                best = heapq.heappop(frontiers[row])
                start = self._offsets[row]
                max_scores[row], prefix_ends[row] = -best.priority, start
                if best.parent >= 0:
                    path[start : best.place], path[best.place] = (
                        paths[best.parent][start : best.place],
                        best.arc,
                    )
                    prefix_ends[row] = best.place + int(self._steps[best.arc])
            self._complete(path, prefix_ends, seeds)
            paths.append(path)

            positions = np.flatnonzero(path >= 0)
            arcs = path.take(positions)
            offsets = np.searchsorted(positions, self._offsets)
            cum_costs = lengths_to_offsets(self._costs.take(arcs))
            list_offsets = np.append(offsets[rows], len(arcs)).astype(np.int32)
            ids = pa.ListArray.from_arrays(list_offsets, self._pieces.take(arcs))
            samples.append(
                Segmentations(
                    rows, ids, np.diff(-cum_costs[offsets])[rows] * _SCORE_RESOLUTION
                )
            )
            for row, priority, position, arc in self._branches(
                positions,
                arcs,
                cum_costs,
                prefix_ends,
                max_scores,
                seeds,
                k - sample_idx,
            ):
                heapq.heappush(
                    frontiers[row], _Hypothesis(priority, sample_idx, position, arc)
                )
        return samples, np.array(
            [-frontier[0].priority if frontier else -np.inf for frontier in frontiers]
        )

    def _find_arcs(self, words: Texts, vocabulary: Vocabulary) -> None:
        """Build the arcs by traversing the trie from all nodes at once. A node's arcs are contiguous, longest first."""
        data, self._inner = words.data, np.ones(len(words.data), bool)
        self._inner[words.offsets[1:] - 1] = False
        char_bytes = (
            np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0])
            .astype(np.uint8)
            .take(data)
        )
        needs_fallback, matches = self._inner.copy(), []
        nodes = np.flatnonzero(self._inner)
        states = np.zeros_like(nodes)
        for length in count(1):
            states = (
                vocabulary.trie.get_indexer(
                    states << 8 | data.take(nodes + (length - 1))
                )
                + 1
            )
            active = np.flatnonzero(states > 0)
            if not len(active):
                break
            nodes = nodes.take(active)
            states = states.take(active)
            piece_ids = vocabulary.piece_at.take(states)
            sources = nodes.compress(piece_ids >= 0)
            matches.append((sources, piece_ids.compress(piece_ids >= 0), length))
            needs_fallback[sources.compress(char_bytes.take(sources) == length)] = False
        matches.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_ids.take(data[needs_fallback]),
                1,
            ),
        )

        self._degrees = np.bincount(
            np.concatenate([sources for sources, _, _ in matches]), minlength=len(data)
        )
        self._firsts = lengths_to_offsets(self._degrees)
        self._pieces, self._steps = np.empty(self._firsts[-1], np.int32), np.empty(
            self._firsts[-1], np.int16
        )
        write_offsets = self._firsts[:-1].copy()
        for sources, piece_ids, length in reversed(matches):
            arcs = write_offsets.take(sources)
            self._pieces[arcs], self._steps[arcs], write_offsets[sources] = (
                piece_ids,
                length,
                arcs + 1,
            )

    def _weigh_arcs(self, words: Texts, log_weights: np.ndarray) -> None:
        """Run the backward algorithm over each word and compute each arc's transition probability."""
        self._sources = sources = lengths_to_run_ids(self._degrees)
        targets = sources + self._steps
        backward_scores = np.zeros(len(words.data))
        nodes = words.offsets[1:] - 2
        starts = words.offsets[:-1]
        is_long = nodes - starts >= _LONG_WORD_BYTES
        for start, last in zip(starts[is_long].tolist(), nodes[is_long].tolist()):
            self._sum_long_word(backward_scores, log_weights, start, last)
        nodes, starts = nodes[~is_long], starts[~is_long]
        while len(nodes):
            degrees = self._degrees.take(nodes)
            arcs = concat_ranges(self._firsts.take(nodes), degrees)
            node_indices = lengths_to_run_ids(degrees)
            arc_scores = log_weights.take(arcs) + backward_scores.take(
                targets.take(arcs)
            )
            max_scores = np.full(len(nodes), -np.inf)
            np.maximum.at(max_scores, node_indices, arc_scores)
            backward_scores[nodes] = max_scores + np.log(
                np.bincount(
                    node_indices, np.exp(arc_scores - max_scores.take(node_indices))
                )
            )
            nodes, starts = nodes.compress(nodes > starts) - 1, starts.compress(
                nodes > starts
            )

        log_probs = np.minimum(
            log_weights + backward_scores.take(targets) - backward_scores.take(sources),
            0,
        )
        self._costs = np.rint(log_probs / -_SCORE_RESOLUTION).astype(np.int64)
        cum_probs = lengths_to_offsets(
            (np.exp(log_probs) / _SCORE_RESOLUTION).astype(np.int64)
        )
        self._limits = np.minimum(
            cum_probs[1:] - cum_probs.take(self._firsts).take(sources), 2**32 - 1
        ).astype(np.uint32)
        self._limits[self._firsts[1:].compress(self._inner) - 1] = 2**32 - 1

    def _sum_long_word(
        self,
        backward_scores: np.ndarray,
        log_weights: np.ndarray,
        start: int,
        last: int,
    ) -> None:
        """Compute ``backward_scores`` in place for one word, from node ``last`` back to node ``start``."""
        scores, weights, arc_offsets, arc_lengths = map(
            memoryview, (backward_scores, log_weights, self._firsts, self._steps)
        )
        for node in range(last, start - 1, -1):
            arc_scores = [
                weights[arc] + scores[node + arc_lengths[arc]]
                for arc in range(arc_offsets[node], arc_offsets[node + 1])
            ]
            max_score = max(arc_scores)
            scores[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in arc_scores])
            )

    def _complete(
        self, path: np.ndarray, prefix_ends: np.ndarray, seeds: np.ndarray
    ) -> None:
        """Complete ``path`` in place from ``prefix_ends``, vectorized across words.

        Sampling arcs by transition probability is equivalent to following the child with the best perturbed score.
        """
        positions = np.maximum(self._edges[:-1], prefix_ends.take(self._row_of_word))
        words = np.flatnonzero(positions < self._edges[1:])
        positions = positions.take(words)
        nodes = positions + self._node_shift.take(words)
        keys = (seeds - self._offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64).take(
            self._row_of_word.take(words)
        )
        sizes = self._edges[1:].take(words) - positions
        long_words = np.flatnonzero(sizes > _LONG_WORD_BYTES)
        if len(long_words):
            for word in long_words.tolist():
                self._complete_long_word(
                    path, positions[word], nodes[word], sizes[word], keys[word]
                )
            nodes, positions, keys = (
                np.delete(values, long_words) for values in (nodes, positions, keys)
            )
        while len(nodes):
            draws = mix64(keys + positions.view(np.uint64) * GOLDEN_RATIO_64).astype(
                np.uint32
            )
            arcs = self._firsts.take(nodes)
            pending = np.flatnonzero(draws > self._limits.take(arcs))
            while len(pending):
                arcs[pending] = next_arcs = arcs.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) > self._limits.take(next_arcs)
                )
            path[positions] = arcs
            arc_lengths = self._steps.take(arcs)
            nodes, positions = nodes + arc_lengths, positions + arc_lengths
            active = np.flatnonzero(self._inner.take(nodes))
            nodes, positions, keys = (
                nodes.take(active),
                positions.take(active),
                keys.take(active),
            )

    def _complete_long_word(
        self, path: np.ndarray, position: int, node: int, size: int, key: np.uint64
    ) -> None:
        """Scalar equivalent of ``_complete`` for a word's last ``size`` bytes, from ``position`` and ``node``."""
        draws = mix64(
            key + np.arange(position, position + size).view(np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        draws, arc_offsets, cdf, arc_lengths = map(
            memoryview, (draws, self._firsts[node:], self._limits, self._steps)
        )
        path_view, offset = memoryview(path[position:]), 0
        while offset < len(draws):
            arc = arc_offsets[offset]
            while draws[offset] > cdf[arc]:
                arc += 1
            path_view[offset] = arc
            offset += arc_lengths[arc]

    def _branches(
        self,
        positions: np.ndarray,
        arcs: np.ndarray,
        cum_costs: np.ndarray,
        prefix_ends: np.ndarray,
        max_scores: np.ndarray,
        seeds: np.ndarray,
        max_branches: int,
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield each text's top ``max_branches`` arcs that diverge from its path after the fixed prefix.

        Each result is (row, priority, position, arc). The sampled path has the maximum perturbed score, so each
        branch's score is drawn from a Gumbel distribution truncated at ``max_scores``.
        """
        starts = np.searchsorted(positions, prefix_ends)
        ends = np.searchsorted(positions, self._offsets[1:])
        lengths = (
            np.minimum(
                np.searchsorted(
                    cum_costs, cum_costs[starts] + int(_NOISE_BOUND / _SCORE_RESOLUTION)
                ),
                ends,
            )
            - starts
        )
        steps = concat_ranges(starts, lengths)
        row_ids = lengths_to_run_ids(lengths)
        nodes = self._sources.take(arcs.take(steps))
        node_indices = lengths_to_run_ids(self._degrees[nodes])
        branch_arcs = concat_ranges(self._firsts[nodes], self._degrees[nodes])
        is_off_path = branch_arcs != arcs[steps][node_indices]
        node_indices = node_indices.compress(is_off_path)
        branch_arcs = branch_arcs.compress(is_off_path)
        steps = steps[node_indices]
        row_ids = row_ids[node_indices]

        prefix_costs = (
            cum_costs[steps]
            - cum_costs[np.searchsorted(positions, self._offsets[:-1])][row_ids]
            + self._costs[branch_arcs]
        )
        branch_keys = (positions[steps] - self._offsets[row_ids]) << 32 | self._pieces[
            branch_arcs
        ]
        perturbed = (
            _gumbel_noise(
                mix64(~seeds)[row_ids] + branch_keys.view(np.uint64) * GOLDEN_RATIO_64
            )
            - prefix_costs * _SCORE_RESOLUTION
        )
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(row_ids, np.arange(len(seeds) + 1)).tolist())
        ):
            selected = range(start, end)
            if len(selected) > max_branches:
                selected = (
                    start
                    + perturbed[start:end].argpartition(-max_branches)[-max_branches:]
                ).tolist()
            for branch in selected:
                yield row, np.logaddexp(-perturbed[branch], -max_scores[row]), int(
                    positions[steps[branch]]
                ), int(branch_arcs[branch])


def _gumbel_noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((mix64(keys) >> 12) + 0.5) * 2.0**-52))
