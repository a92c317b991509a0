"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between the two classes, computed over all labelled rows. A
linear hinge-loss model is fitted to a bounded sample by dual coordinate descent (Hsieh et al., 2008), and its
cross-validated margins are calibrated to probabilities with Platt scaling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tableloupe.llm.arrays import (
    Texts,
    ngram_hashes,
    lengths_to_run_ids,
    segment_sums,
    mix64,
    span_hashes,
)
from tableloupe.llm.batches import AliasedTable, add_text_columns, split_texts
from tableloupe.llm.training import bounded_sample, build_count_table

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
_N_FOLDS = 4
_MAX_EPOCHS, _TOLERANCE = 50, 0.05


def _classify_byte(byte: bytes) -> int:
    if byte.islower() or not byte.isascii():
        return ord("a")
    return ord("A" if byte.isupper() else "0" if byte.isdigit() else byte)


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier: the log odds of label 1 are ``intercept`` plus the summed ``weights`` of a text's n-grams."""

    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text: str = "text", keep: list[str] | None = None
    ) -> DataFrame:
        """Return the columns in ``keep`` plus ``score``, the probability of label 1.

        ``keep`` defaults to all columns except an existing ``score``. Each row is scored independently, using only
        its full text. A null or blank text has no n-grams and is scored from the intercept alone.
        """

        def score_batch(cells: pa.Array) -> list:
            features, offsets = ngram_indicators(cells)
            return [
                _sigmoid(
                    segment_sums(self.weights.take(features), offsets) + self.intercept
                )
            ]

        return add_text_columns(docs, text, score_batch, "score double", keep)


def train_quality_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "label",
    sample_bytes: int = 12 << 20,
    cost: float = 0.01,
) -> QualityModel:
    """Train a quality classifier on the rows whose ``label`` is 0 or 1, treating null texts as empty.

    Log-count ratios are computed over all of those rows, and the SVM is fitted to at most ``sample_bytes`` of their
    texts. ``cost`` is the SVM's C parameter, which trades off hinge loss against regularization. If a class has no
    rows, every text gets the same score: the smoothed prior of label 1.
    """
    aliased = AliasedTable(docs)
    text_expr = coalesce(aliased[text].cast("string"), lit(""))
    labelled_df = aliased.frame.filter(aliased[label].cast("double").isin(0, 1))
    train_df = labelled_df.select(
        aliased[label].cast("int").alias("label"), text_expr.alias("text")
    )
    sample = bounded_sample(train_df, sample_bytes)
    class_counts = np.array([sample.n_rows.get(value, 0) for value in (0, 1)])
    labels = np.array(sample.labels)
    if not class_counts.all():
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32),
            np.log((class_counts[1] + 1) / (class_counts[0] + 1)),
        )

    ngram_counts = build_count_table(train_df, _count_ngrams, 2 * _N_FEATURES).reshape(
        2, -1
    )
    doc_features = []
    for features, offsets in map(ngram_indicators, split_texts(sample.texts)):
        doc_features += np.split(features.astype(np.int32), offsets[1:-1])

    weights, bias = _fit_svm(
        doc_features, labels, _log_count_ratios(ngram_counts), cost
    )
    if np.bincount(labels).min() < _N_FOLDS:
        return QualityModel(weights, bias)
    margins = _out_of_fold_margins(doc_features, labels, ngram_counts, cost)
    slope, intercept = _fit_platt_scaling(
        margins, labels, (class_counts / np.bincount(labels))[labels]
    )
    return QualityModel(weights * np.float32(slope), bias * slope + intercept)


def ngram_indicators(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text as one flat array, along with per-text offsets.

    Features include word n-grams and word-shape n-grams. A shape encodes the classes of a word's first and last
    characters and whether it repeats the previous word, which captures all-caps text, symbol runs and repetition in
    any language.
    """
    texts = Texts.of(cells, after=b" ")
    words = texts.words()
    hashes = span_hashes(texts.lower().data, words.starts, words.ends)
    row_ids = lengths_to_run_ids(np.diff(words.offsets))
    shapes = (
        _BYTE_CLASSES[texts.data[words.starts]] << 9
        | _BYTE_CLASSES[texts.data[words.ends - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])

    packed_keys = []
    for tokens, orders in ((hashes, _WORD_ORDERS), (mix64(shapes), _SHAPE_ORDERS)):
        for n in orders:
            features = (ngram_hashes(tokens, n) >> (64 - _FEATURE_BITS)).view(np.int64)
            start_rows = row_ids[: len(features)]
            packed_keys.append(
                (start_rows << _FEATURE_BITS | features).compress(
                    start_rows == row_ids[n - 1 :]
                )
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys.compress(np.diff(packed_keys, prepend=-1) != 0)
    return packed_keys % _N_FEATURES, np.searchsorted(
        packed_keys, np.arange(len(texts) + 1) << _FEATURE_BITS
    )


def _count_ngrams(table: np.ndarray, batch: pa.RecordBatch) -> None:
    features, offsets = ngram_indicators(batch["text"])
    np.add.at(
        table,
        np.repeat(batch["label"].to_numpy() * _N_FEATURES, np.diff(offsets)) + features,
        np.uint32(1),
    )


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios. Smoothing is proportional to class size, so unseen n-grams get a log ratio of zero."""
    totals = counts.sum(1, keepdims=True, dtype=np.float64) + 1
    frequencies = counts / totals + 8 / totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def _fit_svm(
    doc_features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent. Return the weights for the unscaled indicators, and the bias."""
    values = [ratios.take(features) for features in doc_features]
    squared_norms = [float(row @ row) + 1 for row in values]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(doc_features)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(doc_features)).tolist():
            active_weights = weights.take(doc_features[row])
            gradient = signs[row] * (float(active_weights @ values[row]) + bias) - 1
            if (
                delta := min(max(duals[row] - gradient / squared_norms[row], 0), cost)
                - duals[row]
            ):
                duals[row] += delta
                weights[doc_features[row]] = (
                    active_weights + delta * signs[row] * values[row]
                )
                bias += delta * signs[row]
                max_update = max(max_update, abs(delta) * squared_norms[row])
        if max_update < _TOLERANCE:
            break
    return weights * ratios, bias


def _out_of_fold_margins(
    doc_features: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each document's margin with its fold held out from both the n-gram counts and the SVM fit."""
    margins = np.zeros(len(doc_features))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
    for fold in range(_N_FOLDS):
        holdout_rows, train_rows, train_counts = (
            np.flatnonzero(folds == fold),
            np.flatnonzero(folds != fold),
            counts.copy(),
        )
        for row in holdout_rows:
            train_counts[labels[row], doc_features[row]] -= 1
        weights, bias = _fit_svm(
            [doc_features[row] for row in train_rows],
            labels[train_rows],
            _log_count_ratios(train_counts),
            cost,
        )
        margins[holdout_rows] = [
            weights.take(doc_features[row]).sum() + bias for row in holdout_rows
        ]
    return margins


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to the margins and return its slope and intercept. The loss decreases monotonically."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    sample_weights = sample_weights / sample_weights.mean()
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    inverse_hessian_bound = np.linalg.pinv(inputs.T * sample_weights @ inputs / 4)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += inverse_hessian_bound @ (
            inputs.T @ (sample_weights * (targets - _sigmoid(inputs @ coefficients)))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
