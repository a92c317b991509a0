"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tableloupe.llm.arrays import lengths_to_run_ids

_RATE, _DECAY = 0.3, 1e-3


class LabelledSequence(NamedTuple):
    """A training sequence: feature names and a label per item, and a transition type ID per adjacent pair."""

    features: list[list[str]]
    relations: list[int]
    labels: list[bool]


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` scores label 1 by feature name. ``transitions[relation][prev][next]`` scores adjacent labels."""

    weights: dict[str, float]
    transitions: list

    @classmethod
    def fit(
        cls, sequences: Sequence[LabelledSequence], n_relations: int, epochs: int = 6
    ) -> "ChainCrf":
        """Maximize the conditional likelihood of the labels with AdaGrad, one sequence per step."""
        sequences = [seq for seq in sequences if seq.labels]
        names = sorted(
            {name for seq in sequences for item in seq.features for name in item}
        )
        name_to_id = {name: index for index, name in enumerate(names)}
        feature_ids = [
            np.array(
                [name_to_id[name] for item in seq.features for name in sorted(item)]
            )
            for seq in sequences
        ]
        parameters = np.zeros(len(names) + 4 * n_relations)
        weights = parameters[: len(names)]
        transitions = parameters[len(names) :].reshape(-1, 2, 2)
        squared_gradient_sum = np.full(len(parameters), 1.0)
        rng = np.random.default_rng(0)
        for index in np.concatenate(
            [rng.permutation(len(sequences)) for _ in range(epochs)]
        ):
            features, relations, labels = sequences[index]
            item_ids = lengths_to_run_ids([len(item) for item in features])
            labels = np.array(labels, int)
            marginals, pair_marginals = compute_marginals(
                np.bincount(item_ids, weights[feature_ids[index]]),
                transitions[relations],
            )
            pair_marginals[np.arange(len(pair_marginals)), labels[:-1], labels[1:]] -= 1
            gradient = (
                np.bincount(
                    feature_ids[index], (marginals - labels)[item_ids], len(parameters)
                )
                + _DECAY * parameters
            )
            np.add.at(
                gradient[len(names) :].reshape(-1, 2, 2), relations, pair_marginals
            )
            squared_gradient_sum += gradient**2
            parameters -= _RATE * gradient / np.sqrt(squared_gradient_sum)
        return cls(dict(zip(names, weights.tolist())), transitions.tolist())

    def decode(self, features: list[list[str]], relations: list[int]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        if not features:
            return []
        emissions = [
            math.fsum(self.weights.get(name, 0) for name in item) for item in features
        ]
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, relation in zip(emissions[1:], relations):
            (t00, t01), (t10, t11) = self.transitions[relation]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each item's probability of label 1 and the marginals of adjacent label pairs."""
    forward = _forward_log_odds(emissions, transitions)
    backward = _forward_log_odds(emissions[::-1], transitions[::-1].transpose(0, 2, 1))[
        ::-1
    ]
    joint = transitions.copy()
    joint[:, 1, :] += forward[:-1, None]
    joint[:, :, 1] += backward[1:, None]
    pairs = np.exp(joint - joint.max((1, 2), keepdims=True))
    return np.exp(-np.logaddexp(0, emissions - forward - backward)), pairs / pairs.sum(
        (1, 2), keepdims=True
    )


def _forward_log_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the log odds of label 1 at each position, given the sequence up to that position."""
    log_odds = emissions.tolist()
    for i, ((t00, t01), (t10, t11)) in enumerate(np.exp(transitions).tolist()):
        prob_1 = (1 + math.tanh(log_odds[i] / 2)) / 2
        log_odds[i + 1] += math.log(
            (t01 + prob_1 * (t11 - t01)) / (t00 + prob_1 * (t10 - t00))
        )
    return np.array(log_odds)
