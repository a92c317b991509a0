"""Language identification with a linear softmax over mean-pooled hashed subword embeddings (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample split into variable-length snippets. A fifth
of the sample is held out to calibrate the probabilities and the minimum subword coverage of a known language.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableloupe.llm.arrays import Texts, byte_windows, segment_sums
from tableloupe.llm.batches import AliasedTable, add_text_columns, as_bytes, split_texts
from tableloupe.llm.training import bounded_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or bytes([byte]).isalpha() else _SPACE
        for byte in bytes(range(256)).lower()
    ]
)
_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SNIPPET_WORD_COUNTS = 1 << np.arange(8)
_HOLDOUT_INTERVAL = 5
_SCALES = np.geomspace(0.03, 30, 25)
_EXPONENTS = np.linspace(0, 0.75, 7)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``logits`` is the product of the output weights and the embeddings. It is precomputed because mean pooling
    commutes with the linear layer.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    log_prior: np.ndarray
    scale: float = 1.0
    exponent: float = 0.0
    min_familiar: float = 0.0

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        min_probability: float = 0.5,
        keep: list[str] | None = None,
    ) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag to the columns in ``keep``.

        A text is rejected if its score is below ``min_probability`` or its rate of unseen subwords is far higher than
        in the holdout set, as with an unknown script. Null texts and texts with no letters are labelled ``und``,
        scored 0 and rejected, as are all texts if the model has no languages. Ties go to the language that sorts
        first. Rows are classified independently using their full text. By default, all input columns are kept
        except those that share a name with an output column.
        """

        def predict_batch(cells: pa.Array) -> tuple:
            if not self.languages:
                return (
                    [UNDETERMINED] * len(cells),
                    np.zeros(len(cells)),
                    np.ones(len(cells), bool),
                )
            logits, coverage, n_subwords = self.pooled(cells)
            probs = _softmax(
                logits * (self.scale * n_subwords**self.exponent)[:, None]
                + self.log_prior
            )
            has_letter = (
                pc.match_substring_regex(cells, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = np.where(
                has_letter,
                np.array(self.languages, object)[probs.argmax(1)],
                UNDETERMINED,
            )
            scores = probs.max(1) * has_letter
            return (
                predictions,
                scores,
                ~has_letter
                | (scores < min_probability)
                | (coverage < self.min_familiar),
            )

        return add_text_columns(
            docs,
            text,
            predict_batch,
            "lang_pred string, score double, rejected boolean",
            keep,
        )

    def pooled(self, cells: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean subword logits, fraction of subwords seen in training, and subword count."""
        buckets, offsets = subwords(cells)
        n_subwords = np.maximum(np.diff(offsets), 1)
        means = [
            segment_sums(row.take(buckets), offsets) / n_subwords
            for row in (*self.logits, self.familiar)
        ]
        return np.column_stack(means[:-1]), means[-1], n_subwords


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_bytes: int = 3 << 20,
    dimensions: int = 16,
    epochs: int = 2,
) -> LanguageModel:
    """Train on at most ``sample_bytes`` of labelled texts containing a letter, sampled evenly across languages."""
    table = AliasedTable(docs)
    examples = table.frame.select(
        table[lang].cast("string").alias("label"),
        table[text].cast("string").alias("text"),
    )
    sample = bounded_sample(
        examples.filter(col("text").rlike(_LETTER_PATTERN)), sample_bytes
    )
    languages, labels = np.unique(np.array(sample.labels, object), return_inverse=True)
    if not len(languages):
        return LanguageModel((), *[np.empty(0)] * 3)

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
        ] = True
    snippets, targets = _split_into_snippets(
        sample.texts.filter(~is_holdout), labels[~is_holdout]
    )
    # Every language gets the same sampling budget; the prior restores the corpus distribution.
    log_prior = np.log(
        [sample.n_rows[language] for language in languages] / np.bincount(targets)
    )
    model = LanguageModel(
        tuple(languages), *_fit_sgd(snippets, targets, dimensions, epochs), log_prior
    )
    return (
        _calibrate_temperature(
            model, sample.texts.filter(is_holdout), labels[is_holdout]
        )
        if is_holdout.any()
        else model
    )


def subwords(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the 2- to 4-byte n-grams of each space-padded word, and per-text offsets into them."""
    texts = Texts.of(cells, before=b" ", after=b" ")
    normalized = _NORMALIZATION_TABLE.astype(np.uint8).take(texts.data)
    windows = byte_windows(normalized, "<u4")
    is_letter = np.append(normalized != _SPACE, [False, False])
    in_word = np.column_stack(
        [
            is_letter[:-2] | is_letter[1:-1],
            is_letter[1:-1],
            is_letter[1:-1] & is_letter[2:],
        ]
    )
    ngrams = np.column_stack(
        [windows & np.uint32(0xFFFF), windows & np.uint32(0xFFFFFF), windows]
    )
    indices = np.flatnonzero(in_word)
    buckets = (ngrams.take(indices) * _HASH_MULTIPLIER) >> np.uint32(32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        indices, texts.offsets * ngrams.shape[1]
    )


def _split_into_snippets(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into snippets of 1 to 128 words and return the snippets with their labels."""
    rng = np.random.default_rng(0)
    snippets = []
    targets = []
    for text, label in zip(as_bytes(texts), labels):
        words, start = text.split(), 0
        while start < len(words):
            end = start + _SNIPPET_WORD_COUNTS[rng.integers(len(_SNIPPET_WORD_COUNTS))]
            snippets.append(b" ".join(words[start:end]))
            targets.append(label)
            start = end
    return pa.array(snippets, pa.large_binary()), np.array(targets)


def _fit_sgd(
    snippets: pa.Array, labels: np.ndarray, dimensions: int, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run per-snippet SGD with learning rate decay. Return per-bucket logits and a mask of the buckets seen."""
    examples = []
    seen_mask = np.zeros(1 << _BUCKET_BITS, np.float32)
    for buckets, offsets in map(subwords, split_texts(snippets)):
        seen_mask[buckets] = 1
        for features in np.split(buckets.astype(np.int32), offsets[1:-1]):
            unique_buckets, counts = np.unique(features, return_counts=True)
            examples.append(
                (unique_buckets, counts.astype(np.float32) / max(len(features), 1))
            )

    rng = np.random.default_rng(0)
    one_hot = np.eye(labels.max() + 1, dtype=np.float32)
    # Zero-initialize the embeddings so that unseen subwords contribute nothing to the logits.
    embeddings = np.zeros((len(seen_mask), dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (len(one_hot), dimensions)
    ).astype(np.float32)
    order = np.concatenate(
        [
            rng.permutation(len(examples))
            for _ in range(max(epochs, 2000 // len(examples)))
        ]
    )
    for learning_rate, i in zip(
        np.linspace(0.5, 0, len(order), dtype=np.float32), order
    ):
        buckets, frequencies = examples[i]
        features = embeddings.take(buckets, 0)
        pooled = frequencies @ features
        step = learning_rate * (one_hot[labels[i]] - _softmax(output_weights @ pooled))
        embeddings[buckets] = features + np.outer(frequencies, step @ output_weights)
        output_weights += np.outer(step, pooled)
    return output_weights @ embeddings.T, seen_mask


def _calibrate_temperature(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature, a power law in text length, to maximize the holdout likelihood."""
    snippets, targets = _split_into_snippets(texts, labels)
    pooled = map(model.pooled, [*split_texts(snippets), *split_texts(texts)])
    (logits, coverage, n_subwords), targets = map(
        np.concatenate, zip(*pooled)
    ), np.append(targets, labels)

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(logits * (params[0] * n_subwords ** params[1])[:, None])
        return -np.log(probs[np.arange(len(targets)), targets] + 1e-3).sum()

    scale, exponent = min(product(_SCALES, _EXPONENTS), key=log_loss)
    return replace(
        model,
        scale=scale,
        exponent=exponent,
        min_familiar=np.quantile(coverage[n_subwords > 1], 0.01) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(-1, keepdims=True))
    return weights / weights.sum(-1, keepdims=True)
