import math
from collections import Counter
from contextlib import suppress
from itertools import pairwise, product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from tableloupe.limits import CONTEXT_SHARD_BYTES
from tableloupe.llm import context_counts
from tableloupe.llm.arrays import lengths_to_offsets
from tableloupe.llm.context_mixing import (
    Contexts,
    Mixer,
    Predictions,
    ContextRuns,
    Tokens,
    encode_slot_states,
)
from tableloupe.llm.decision_paths import (
    RaggedArray,
    Spans,
    factorize_keys,
    assign_path_cells,
)
from tableloupe.llm.lm_scoring import train_corpus_model
from tableloupe.plans.checkpoints import get_checkpoint_dir
from tableloupe.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows

PHRASE = "the quick brown fox jumps over the lazy dog"
TRAINING_ROWS = [(n, f"{prose(n)} {PHRASE}") for n in range(200)] + EDGE_CASE_ROWS[:5]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def predicted(texts, train_texts, contexts=None):
    train_runs = ContextRuns(Tokens.of(pa.array(train_texts)))
    query_runs = ContextRuns(Tokens.of(pa.array(texts)))
    contexts = contexts or Contexts.build(train_runs.spelled[:0], np.zeros(0))
    n_train_runs = len(train_runs.spelled)
    lengths, cells, n_cells = contexts.cells(
        pa.concat_arrays([train_runs.spelled, query_runs.spelled])
    )
    weights = np.repeat(
        train_runs.counts(np.ones(len(train_texts))), lengths[:n_train_runs]
    )
    states = encode_slot_states(
        np.bincount(cells[: len(weights)], weights, n_cells).reshape(-1, 2)
    )[cells >> 1]
    starts = np.cumsum(lengths) - lengths
    return (
        Predictions(
            contexts, query_runs, states, starts[n_train_runs:], lengths[n_train_runs:]
        ),
        query_runs.tokens.offsets,
    )


def reference_decisions(text, contexts):
    """Yield the four context keys (each with its tree node) and the outcome of each decision. Assumes short words."""
    words = [word + b" " for word in text.encode().lower().split()] + [b"\n"]
    for prev_word, word in pairwise([b"\n ", *words]):
        prev_suffix = prev_word[:-1].rjust(3, prev_word[:1])[-3:]
        for pos, byte in enumerate(word):
            prev_bytes = word[:pos].rjust(4, b"\0")[-4:]
            code = contexts.trees[prev_bytes[3] << 8 | prev_bytes[2]] + byte
            for decision in contexts.decisions[
                contexts.firsts[code] : contexts.firsts[code + 1]
            ].tolist():
                context_values = (
                    prev_bytes[2:],
                    prev_bytes,
                    word[:pos],
                    (prev_suffix, word[:pos]),
                )
                yield [
                    (kind, value, decision // 2)
                    for kind, value in enumerate(context_values)
                ], decision % 2


def reference_inputs(texts, train_texts, contexts):
    """Yield each text with its expected log odds and gates, computed from a dictionary of context counts."""
    decisions = (
        decision
        for text in train_texts
        for decision in reference_decisions(text, contexts)
    )
    counts = Counter((key, outcome) for keys, outcome in decisions for key in keys)
    for text in texts:
        slot_counts = [
            (counts[key, 0], counts[key, 1])
            for keys, _ in reference_decisions(text, contexts)
            for key in keys
        ]
        log_odds, levels = (
            encode_slot_states(np.array(slot_counts)).view(np.int8).reshape(-1, 2).T
        )
        yield text, log_odds.tolist(), (8 * levels[2::4] + levels[3::4]).tolist()


def make_inputs_reader():
    def read_inputs(rows, tokens, predictions):
        inputs_per_text = [
            predictions.at(np.arange(start, end))
            for start, end in pairwise(predictions.offsets)
        ]
        log_odds, gates = (
            [inputs[field].ravel().astype(np.int64) for inputs in inputs_per_text]
            for field in (0, 1)
        )
        return pa.table({"text": rows["text"], "log_odds": log_odds, "gates": gates})

    return read_inputs, "text string, log_odds array<long>, gates array<long>"


def get_temp_file_sizes(spark):
    """Return the size in bytes of each shuffle and checkpoint file in a local Spark session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    shuffle_files = [
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    ]
    sizes = {}
    for file in [
        *shuffle_files,
        *Path(urlparse(get_checkpoint_dir(spark)).path).rglob("part-*"),
    ]:
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def code_lengths(texts, train_texts):
    return Mixer.even().bits(*predicted(texts, train_texts))


def reference_code_length(predictions, start, end):
    """Compute code length per decision without rounding, updating after batches of 1, 1, 2, 4, ... up to 32 tokens."""
    weights = np.full((64, 4), 0.3)
    corrections = Counter()
    bits = 0.0
    batch_starts = [
        start + offset
        for offset in (0, 1, 2, 4, 8, 16, *range(32, end - start, 32))
        if start + offset < end
    ]
    for batch_start, batch_end in pairwise([*batch_starts, end]):
        log_odds, gates, cells, _ = predictions.at(np.arange(batch_start, batch_end))
        weight_updates = np.zeros_like(weights)
        correction_updates = Counter()
        for inputs, gate, cell in zip(log_odds / 10, gates, cells):
            logit, outcome = weights[gate] @ inputs, cell % 2
            correction_key = cell // 2 % 2048, logit > 0
            prob = 1 / (
                1 + math.exp(-np.clip(logit + corrections[correction_key], -12, 12))
            )
            bits -= math.log2(prob if outcome else 1 - prob)
            correction_updates[correction_key] += 0.12 * (outcome - prob)
            weight_updates[gate] += 0.004 * (outcome - prob) * inputs
        weights += weight_updates.clip(-0.1, 0.1)
        corrections.update(correction_updates)
    return bits


def test_word_counts_match_brute_force(spark, either_plan):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = [(n, prose(n).upper()) for n in range(190, 210)] + EDGE_CASE_ROWS
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    ]
    model = train_corpus_model(documents(spark, TRAINING_ROWS))
    scored_rows = model.score(documents(spark, rows)).collect()
    assert model.n_tokens == counts.total()
    assert_rows([row[:4] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.mark.parametrize("shard_bytes", [CONTEXT_SHARD_BYTES.default, 200])
def test_contexts_are_counted_without_collisions(spark, shard_bytes):
    train_texts = [prose(n % 25) for n in range(30)] + ["", "a\0b a\0\0c ab é"]
    texts = [
        prose(n, language=language) for n in range(20, 55) for language in ("aa", "bb")
    ] + train_texts[-2:]
    with settings(spark, {CONTEXT_SHARD_BYTES.key: shard_bytes}):
        counts = train_corpus_model(documents(spark, enumerate(train_texts))).counts
        actual = counts.read(
            documents(spark, enumerate(texts)).select("text"), *make_inputs_reader()
        ).collect()
    assert counts.n_shards * shard_bytes >= sum(map(len, train_texts))
    assert sorted(map(tuple, actual)) == sorted(
        reference_inputs(texts, train_texts, counts.contexts.value)
    )


def test_counts_are_exact_for_long_and_frequent_words(spark):
    # Synthetic URLs share a prefix of dozens of bytes, with counts on both sides of the single-byte limit.
    prefix = "example.test/日本語/0123456789-qwertyuiop-zxcvbnm"
    text_counts = {
        f"{prefix}/a": 126,
        f"{prefix}/b {prefix}": 127,
        f"{prefix[:30]}x {prefix}/a": 256,
        prose(1): 70_000,
        prose(2): 1,
    }
    train_df = documents(spark, text_counts.items(), "text string, n int")
    counts = train_corpus_model(
        train_df.withColumn("n", explode(F.sequence(lit(1), "n")))
    ).counts
    contexts = counts.contexts.value
    expected = Counter()
    for text, n in text_counts.items():
        for keys, outcome in reference_decisions(text, contexts):
            expected.update({(key, outcome): n for key in keys})
    texts = [*text_counts, f"{prefix}/c {prefix[::-1]}"]
    actual = counts.read(
        documents(spark, enumerate(texts)).select("text"), *make_inputs_reader()
    ).collect()
    assert sorted(row.text for row in actual) == sorted(texts)
    for text, *inputs in actual:
        slot_counts = [
            (expected[key, 0], expected[key, 1])
            for keys, _ in reference_decisions(text, contexts)
            for key in keys
        ]
        log_odds, levels = (
            encode_slot_states(np.array(slot_counts)).view(np.int8).reshape(-1, 2).T
        )
        assert inputs == [log_odds.tolist(), (8 * levels[2::4] + levels[3::4]).tolist()]


def test_sorted_paths_and_hashed_runs_assign_equivalent_slots():
    tokens = Tokens.of(
        pa.array(
            [text for _, text in EDGE_CASE_ROWS] + ["x" * 64, "\0a a\0 " + "語" * 100]
        )
    ).in_pieces()
    runs = ContextRuns(tokens)
    contexts = Contexts.build(tokens.distinct, np.bincount(tokens.numbers))
    paths, path_offsets = contexts.paths(runs)
    key_indices, keys = factorize_keys(
        factorize_keys(paths.families)[0].astype(np.uint64) << 32 | paths.turns
    )
    lengths, cells, n_cells = assign_path_cells(keys)
    cells, cell_offsets = RaggedArray(cells, lengths_to_offsets(lengths)).take(
        key_indices
    )
    hashed_lengths, hashed_cells, n_hashed_cells = contexts.cells(runs.spelled)
    assert np.array_equal(
        np.diff(cell_offsets[path_offsets]), hashed_lengths
    ) and np.array_equal(cells % 2, hashed_cells % 2)
    assert (
        n_cells
        == n_hashed_cells
        == 2 * len(np.unique(cells // 2 * n_hashed_cells + hashed_cells // 2))
    )


def test_scoring_tokenizes_each_text_once(spark, monkeypatch):
    docs_df = documents(spark, TRAINING_ROWS)
    n_tokenized = spark.sparkContext.accumulator(0)
    model = train_corpus_model(docs_df)

    class TokensSpy(Tokens):
        @classmethod
        def of(cls, texts):
            n_tokenized.add(len(texts))
            return Tokens.of(texts)

    monkeypatch.setattr(context_counts, "Tokens", TokensSpy)
    assert (
        len(model.score(docs_df).collect()) == n_tokenized.value == len(TRAINING_ROWS)
    )


def test_scoring_merges_small_batches_into_one_block(spark):
    docs_df = documents(spark, TRAINING_ROWS).select("text")
    counts = train_corpus_model(docs_df).counts
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        block_sizes_df = counts.read(
            docs_df.coalesce(1), lambda rows, *_: pa.table({"n": [len(rows)]}), "n long"
        )
    assert [row.n for row in block_sizes_df.collect()] == [len(TRAINING_ROWS)]


@pytest.mark.parametrize(
    ("width", "dtype"), [(8, np.int16), (32, np.uint8), (32, np.int32)]
)
def test_spans_copy_ranges_of_any_length(width, dtype):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 256, 1100 + width).astype(dtype)
    starts = rng.integers(0, 1001, 20_000)
    lengths = rng.choice(
        [0, 1, 2, width - 1, width, width + 1, 2 * width, 100], len(starts)
    )
    expected = np.concatenate(
        [values[start : start + length] for start, length in zip(starts, lengths)]
    )
    assert np.array_equal(Spans(starts, lengths, width).of(values), expected)


@pytest.mark.parametrize("n_paths", [1, 1400, 4000])
def test_assigns_two_cells_per_node_for_any_path_count(n_paths):
    keys = np.unique(
        np.random.default_rng(0).integers(0, 3 << 32, n_paths, np.uint64) | 1
    )
    decisions = [
        (key >> 31 - depth, depth) for key in keys.tolist() for depth in range(31)
    ]
    nodes = [(prefix // 2, depth) for prefix, depth in decisions]
    _, cells, n_cells = assign_path_cells(keys)
    assert (cells % 2).tolist() == [prefix % 2 for prefix, _ in decisions]
    assert set(cells // 2) == set(range(n_cells // 2))
    assert n_cells // 2 == len(set(nodes)) == len(set(zip(nodes, cells // 2)))


def test_common_word_prefix_does_not_skew_shards(spark):
    rng = Random(0)
    words = [
        "ht" + "".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(20_000)
    ]
    with settings(spark, {CONTEXT_SHARD_BYTES.key: 8192}):
        totals = train_corpus_model(
            documents(spark, [(1, " ".join(words))])
        ).counts.totals.collect()
    shard_sizes = [
        sum(len(value) for value in row if isinstance(value, bytes | bytearray))
        for row in totals
    ]
    assert max(shard_sizes) < 3 * sum(shard_sizes) / len(shard_sizes)


def test_initial_weights_are_fitted_on_all_training_texts(spark):
    docs_df = documents(spark, TRAINING_ROWS[:200])
    model = train_corpus_model(docs_df)
    fold_weights = []
    fold_sizes = []
    text_folds = sorted(
        docs_df.select("text", pmod(xxhash64("text"), lit(5))).collect()
    )
    for fold in range(5):
        fold_texts, train_texts = (
            [text for text, fold_id in text_folds if (fold_id == fold) == in_fold]
            for in_fold in (True, False)
        )
        predictions, offsets = predicted(
            fold_texts, train_texts, model.counts.contexts.value
        )
        token_order = np.random.default_rng(0).permutation(offsets[-1])
        fold_weights.append(
            Mixer.even().after_reading(predictions, token_order).weights
        )
        fold_sizes.append(len(token_order))
    assert sum(fold_sizes) == model.n_tokens
    assert model.mixer.weights == pytest.approx(
        np.average(fold_weights, 0, fold_sizes), abs=1e-6
    )


def test_shuffle_and_checkpoint_files_are_smaller_than_input(spark):
    rows = [(n, prose(n, 1500)) for n in range(200)]
    docs_df = documents(spark, rows)
    existing_files = get_temp_file_sizes(spark)
    scored_df = train_corpus_model(docs_df).score(docs_df)
    assert scored_df.filter("score < 0").count() == len(rows)
    temp_bytes = sum(
        size
        for file, size in get_temp_file_sizes(spark).items()
        if file not in existing_files
    )
    assert 0 < temp_bytes < sum(len(text) for _, text in rows)


def test_multi_pass_reading_preserves_scores(spark):
    docs_df = documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS[6:])
    expected = train_corpus_model(docs_df).score(docs_df).collect()
    with settings(spark, {CONTEXT_SHARD_BYTES.key: 4096}):
        assert_rows(
            train_corpus_model(docs_df).score(docs_df), expected, tolerance=1e-6
        )


def test_in_distribution_text_has_shorter_code_length(spark):
    texts = [
        PHRASE,
        " ".join(reversed(PHRASE.split())),
        prose(1000),
        prose(1000, language="bb"),
    ]
    scored_df = train_corpus_model(documents(spark, TRAINING_ROWS)).score(
        documents(spark, enumerate(texts))
    )
    phrase, reordered, unseen, foreign = scored_df.orderBy("doc_id").collect()
    assert phrase.score > reordered.score + 5
    assert unseen.bits_per_byte < 2 and foreign.bits_per_byte > 5


def test_scores_are_independent_of_batch_size_and_session_config_is_preserved(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = documents(spark, TRAINING_ROWS)
    original_value = spark.conf.get(config_key, None)
    expected = train_corpus_model(docs_df).score(docs_df).collect()
    assert spark.conf.get(config_key, None) == original_value
    with settings(spark, {config_key: 4096}):
        assert_rows(
            train_corpus_model(docs_df).score(docs_df), expected, tolerance=1e-6
        )
        assert spark.conf.get(config_key) == "4096"


def test_probabilities_of_all_texts_sum_to_one():
    words = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    texts = [
        " ".join(sequence)
        for size in range(4)
        for sequence in product(words, repeat=size)
    ]
    assert (
        0.95
        < np.exp2(-code_lengths(texts, ["a", "ab b", "", "ba"] * 500)).sum()
        <= 1.0001
    )


def test_code_lengths_match_reference_mixer():
    texts = [prose(1, 200), None, prose(2, 70, "bb"), PHRASE]
    predictions, offsets = predicted(texts, [prose(n) for n in range(50)])
    expected = [
        reference_code_length(predictions, start, end)
        for start, end in pairwise(offsets)
    ]
    assert Mixer.even().bits(predictions, offsets) == pytest.approx(expected, rel=1e-3)


def test_mixer_adapts_online_to_each_text_independently():
    train_texts = [prose(n) for n in range(50)]
    foreign_text = prose(1, 96, "bb") + " "
    single_bits, repeated_bits, _ = code_lengths(
        [foreign_text, foreign_text * 4, prose(2, 300)], train_texts
    )
    assert repeated_bits < 3.5 * single_bits
    assert code_lengths(["x", None, foreign_text], train_texts)[2] == pytest.approx(
        single_bits, rel=1e-6
    )


def test_mixer_adapts_online_to_short_text():
    bits_1x, bits_2x, bits_9x, bits_10x = code_lengths(
        ["schung " * n for n in (1, 2, 9, 10)], [prose(n) for n in range(50)]
    )
    assert bits_10x - bits_9x < 0.8 * (bits_2x - bits_1x)


def test_handles_empty_input(spark):
    model = train_corpus_model(documents(spark))
    scored_df = model.score(documents(spark, [(1, "ab"), (2, "")]))
    # The end marker visits two nodes whose correction "a" shifted by 1/16 nat. It takes the same branch at one of them.
    bits = 30 + math.log2(1 + math.exp(-1 / 16)) + math.log2(1 + math.exp(1 / 16))
    expected = [
        (1, 2, 0, 0.0, -bits * math.log10(2), bits, bits / 4),
        (2, 1, 0, 0.0, -8 * math.log10(2), 8.0, 8.0),
    ]
    assert_rows(scored_df, expected, tolerance=1e-5)
    assert model.score(documents(spark)).count() == 0
