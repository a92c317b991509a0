"""Score texts with a context-mixing language model trained on a corpus, alongside a unigram baseline.

Word and context counts cover the full training corpus and are stored as distributed tables with no size limit.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableloupe.limits import BROADCAST_BYTES
from tableloupe.llm.arrays import segment_sums
from tableloupe.llm.batches import (
    ROW_KEY,
    AliasedTable,
    split_batches,
    limit_batch_bytes,
)
from tableloupe.llm.context_counts import ContextCounts
from tableloupe.llm.context_mixing import Contexts, Mixer, Predictions, Tokens
from tableloupe.llm.word_index import WordIndex
from tableloupe.plans.checkpoints import materialize_parquet, eager_shuffle_cleanup

_SMOOTHING = 0.5
_SLICE_BYTES, _SLICES_PER_SUM = 4 << 20, 8
_TOKEN_OVERHEAD_BYTES = 48
_HUFFMAN_SAMPLE_TOKENS = 1 << 16
_SCAN_SCHEMA = "n_bytes long, bits double, n_tokens long, n_frequent long, log_counts double, rare array<binary>"


@dataclass(frozen=True)
class CorpusModel:
    """A trained corpus model. ``vocabulary (token, n)`` holds all word counts; the ``frequent`` subset is broadcast."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: Broadcast
    counts: ContextCounts
    mixer: Mixer

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score each row, returning ``doc_id, n_tokens, n_known, base_score, score, bits, bits_per_byte``.

        Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. ``n_known``
        counts the tokens seen in training. ``base_score`` is the text's log10 probability under a unigram model with
        add-0.5 smoothing. ``score`` and ``bits`` are its log10 probability and code length under the mixing model.
        Null or blank text contains only the end-of-text token. Rows are scored independently, even with null or
        duplicate ids. Other columns are ignored.
        """
        frequent = self.frequent
        mixer = self.mixer
        key_cols = [*ROW_KEY, "doc_id"]
        scan_schema = StructType.fromDDL(_SCAN_SCHEMA)
        types = to_arrow_schema(scan_schema).types
        names = key_cols + scan_schema.names

        def score_batch(
            rows: pa.RecordBatch, tokens: Tokens, predictions: Predictions
        ) -> pa.Table:
            bits = mixer.bits(predictions, predictions.offsets)
            counts, *index = frequent.value
            metrics = (
                tokens.n_bytes,
                bits,
                np.diff(tokens.offsets),
                *_lookup_frequent_tokens(tokens, WordIndex(*index), counts),
            )
            return pa.table(
                [*rows.select(key_cols).columns, *map(pa.array, metrics, types)],
                names=names,
            )

        keyed = (
            AliasedTable(docs)
            .keyed(doc_id, text)
            .select(*key_cols, col("text").cast("string"))
        )
        schema = StructType(keyed.select(key_cols).schema.fields + scan_schema.fields)
        scanned = self.counts.read(keyed, score_batch, schema, key_cols)

        # Frequent tokens were resolved by the broadcast lookup, so this join has no hot keys.
        rare = (
            scanned.select(*ROW_KEY, "rare")
            .distinct()
            .select(*ROW_KEY, explode("rare").alias("token"))
        )
        rare = rare.join(self.vocabulary, "token").groupBy(*ROW_KEY)
        rare = rare.agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("n") + _SMOOTHING)).alias("log_rare"),
        )
        n_known = col("n_frequent") + zeroifnull("n_rare")
        log_unknown = (col("n_tokens") - n_known) * math.log10(_SMOOTHING)
        log_counts = col("log_counts") + zeroifnull("log_rare") + log_unknown
        log_total = math.log10(self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        return scanned.join(rare.hint("rebalance"), ROW_KEY, "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            "bits",
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )


def train_corpus_model(docs: DataFrame, text: str = "text") -> CorpusModel:
    """Train a model on the word and context counts of all ``docs``, treating null text as empty.

    Each context is counted separately. The mixer's initial weights are fitted on every token of the distinct training
    texts, then adapted independently for each scored text. An empty corpus gives a uniform initial byte distribution.
    """
    table = AliasedTable(docs)
    sc = docs.sparkSession.sparkContext
    texts = table.frame.select(
        coalesce(table[text].cast("string"), lit("")).alias("text")
    )
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, n long")
    with limit_batch_bytes(docs.sparkSession, _SLICE_BYTES), eager_shuffle_cleanup(
        docs.sparkSession
    ):
        vocabulary = materialize_parquet(
            partial_counts.repartition("token")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
    n_tokens, n_distinct, n_bytes, frequent = _summarize_vocabulary(vocabulary)

    top_tokens = frequent.sort_by([("n", "descending"), ("token", "ascending")])[
        :_HUFFMAN_SAMPLE_TOKENS
    ]
    contexts = Contexts.build(
        top_tokens["token"].combine_chunks(), top_tokens["n"].to_numpy()
    )
    counts, block_weights = ContextCounts.count_and_read(
        texts, n_bytes, contexts, _fit_block_mixer, "place long, weight float, n long"
    )
    mixer = _average_mixers(block_weights) if n_tokens else Mixer.even()
    index = WordIndex().extended(
        frequent["token"].combine_chunks().cast(pa.large_binary())
    )
    frequent_broadcast = sc.broadcast((frequent["n"].to_numpy(), *index))
    return CorpusModel(
        vocabulary, n_tokens, n_distinct, frequent_broadcast, counts, mixer
    )


def _fit_block_mixer(
    rows: pa.RecordBatch, tokens: Tokens, predictions: Predictions
) -> pa.Table:
    order = np.random.default_rng(0).permutation(predictions.offsets[-1])
    weights = Mixer.even().after_reading(predictions, order).weights.ravel()
    return pa.table(
        {
            "place": np.arange(len(weights)),
            "weight": weights,
            "n": np.full(len(weights), len(order)),
        }
    )


def _average_mixers(block_weights: DataFrame) -> Mixer:
    """Return the token-weighted mean of the per-block mixers, each fitted on counts that exclude its own block."""
    means = (
        block_weights.groupBy("place")
        .agg(F.sum(col("weight").cast("double") * col("n")) / F.sum("n"))
        .collect()
    )
    return Mixer(
        np.array([mean for _, mean in sorted(means)], np.float32).reshape(
            Mixer.even().weights.shape
        )
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens = Tokens.of(batch["text"])
        return pa.table(
            {
                "token": tokens.distinct.cast(pa.binary()),
                "n": np.bincount(tokens.numbers),
            }
        )

    for counts in batched(
        map(count_batch, split_batches(batches, "text", _SLICE_BYTES)), _SLICES_PER_SUM
    ):
        sums = (
            pa.concat_tables(counts)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from pa.table({"token": sums["token"], "n": sums["n_sum"]}).to_batches()
    pa.default_memory_pool().release_unused()


def _summarize_vocabulary(vocabulary: DataFrame) -> tuple[int, int, int, pa.Table]:
    """Return token, distinct token and byte counts, plus the most frequent tokens that fit the broadcast limit."""
    size = octet_length("token")
    aggs = (
        F.sum("n"),
        count("*"),
        F.sum(col("n") * size),
        F.min("n"),
        F.sum(size + _TOKEN_OVERHEAD_BYTES),
    )
    histogram = sorted(
        vocabulary.groupBy(floor(4 * log2("n"))).agg(*aggs).collect(), reverse=True
    )
    _, n_tokens, n_distinct, n_bytes, min_counts, bucket_bytes = (
        np.array(histogram, np.int64).reshape(-1, 6).T
    )
    cutoffs = min_counts[
        np.cumsum(bucket_bytes) <= BROADCAST_BYTES.of(vocabulary.sparkSession)
    ]
    frequent = vocabulary.where(
        col("n") >= int(cutoffs[-1]) if len(cutoffs) else lit(False)
    )
    return (
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        int(n_bytes.sum()),
        frequent.toArrow().combine_chunks(),
    )


def _lookup_frequent_tokens(
    tokens: Tokens, frequent: WordIndex, counts: np.ndarray
) -> tuple:
    """Return each text's number of frequent tokens, the sum of their log counts, and its remaining (rare) tokens."""
    token_ids = frequent.find(tokens.distinct)
    log_counts = np.log10(np.append(counts + _SMOOTHING, 1)[token_ids]).take(
        tokens.numbers
    )
    rare_indices = np.flatnonzero((token_ids < 0).take(tokens.numbers))
    rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
    rare_tokens = tokens.distinct.take(tokens.numbers.take(rare_indices))
    rare_tokens = pa.ListArray.from_arrays(
        rare_offsets.astype(np.int32), rare_tokens.cast(pa.binary())
    )
    return (
        np.diff(tokens.offsets - rare_offsets),
        segment_sums(log_counts, tokens.offsets),
        rare_tokens,
    )
