import math
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece

from tableloupe.llm.pieces import decode_pieces, load_vocabulary, sample_segmentations
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(alpha=0.2)


def all_segmentations(text, vocabulary):
    """Return the probability of every possible segmentation of an ASCII text."""
    piece_ids = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def segment(suffix):
        heads = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_ids
        ]
        return (
            [
                (piece_ids[head], *tail)
                for head in heads
                for tail in segment(suffix[len(head) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(vocabulary.log_weights[list(ids)].sum())
        for ids in segment(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once(spark, vocabulary):
    samples_df = sample_segmentations(
        documents(spark, [(1, "to be")]), vocabulary, k=40
    )
    expected = [
        (list(ids), math.log(prob), 0.0)
        for ids, prob in all_segmentations("to be", vocabulary).items()
    ]
    assert_rows(
        samples_df.select("ids", "log_probability", "log_inclusion"),
        expected,
        tolerance=1e-7,
    )


def test_distribution_matches_sampling_without_replacement(spark, vocabulary):
    n = 6000
    probs = all_segmentations("the cat", vocabulary)
    samples = sample_segmentations(
        documents(spark, [(doc_id, "the cat") for doc_id in range(n)]), vocabulary
    ).collect()
    sample_counts = Counter((row.sample_no, tuple(row.ids)) for row in samples)
    estimated_probs = defaultdict(float)
    for row in samples:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert (sample_counts[1, ids] / n, sample_counts[2, ids] / n) == pytest.approx(
            (prob, second_prob), abs=0.02
        )
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.02)


def test_edge_case_rows_yield_distinct_samples_that_round_trip(spark, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 3000),
        (4, "но" * 3000),
        (2, "  two  spaces "),
        (3, "<s> <0x41> ﬁ"),
    ]
    decoded_rows = decode_pieces(
        sample_segmentations(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    n_segmentations = {901: 1, 902: 1, 903: 2}
    expected = [
        (doc_id, text or "")
        for doc_id, text in rows
        for _ in range(n_segmentations.get(doc_id, 3))
    ]
    assert_rows([(row.doc_id, row.text) for row in decoded_rows], expected)
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert all(
        row.round_trip and tokenizer.decode(row.ids) == row.text for row in decoded_rows
    )
    assert all(-math.inf < row.log_inclusion <= 0 for row in decoded_rows)
    assert (
        len({(row.doc_id, tuple(row.ids)) for row in decoded_rows})
        == len(decoded_rows) - 3
    )


def test_long_word_has_no_forced_piece_boundaries(spark, vocabulary):
    text = b" " + b"a" * 9000
    surfaces = vocabulary.surfaces.to_pylist()
    log_weights = dict(zip(surfaces, vocabulary.log_weights))
    forward_scores = [0.0]
    max_piece_length = max(map(len, surfaces))
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in log_weights
        ]
        forward_scores.append(
            np.logaddexp.reduce(
                [
                    forward_scores[start] + log_weights[text[start:end]]
                    for start in starts
                ]
            )
        )
    samples_df = sample_segmentations(
        documents(spark, [(doc_id, text[1:].decode()) for doc_id in range(30)]),
        vocabulary,
    )
    boundaries = []
    for row in samples_df.collect():
        assert row.round_trip
        assert row.log_probability == pytest.approx(
            vocabulary.log_weights[row.ids].sum() - forward_scores[-1], abs=1e-6
        )
        boundaries.append(
            set(accumulate(len(surfaces[piece_id]) for piece_id in row.ids))
        )
    assert set.intersection(*boundaries) == {len(text)}


def test_samples_depend_only_on_key_and_seed(spark, vocabulary):
    docs_df = documents(spark, [(doc_id, prose(doc_id % 5)) for doc_id in range(40)])
    samples = sample_segmentations(docs_df, vocabulary).collect()
    assert sorted(samples) == sorted(
        sample_segmentations(docs_df.orderBy("text").coalesce(1), vocabulary).collect()
    )
    reseeded_samples = sample_segmentations(docs_df, vocabulary, seed=1).collect()
    assert len({tuple(row.ids) for row in samples + reseeded_samples}) == 240


def test_decodes_edge_case_ids(spark, vocabulary):
    rows = [
        (None,),
        ([],),
        ([1, None, -5, 10**6, 2],),
        ([int(vocabulary.byte_ids[0xE2])],),
    ]
    ids_df = documents(spark, rows, "ids array<int>")
    assert_rows(
        decode_pieces(ids_df, vocabulary).select("text"),
        [(None,), ("",), ("",), ("\ufffd",)],
    )


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert sample_segmentations(documents(spark), vocabulary).count() == 0
    assert_rows(
        sample_segmentations(documents(spark, [(1, None)]), vocabulary),
        [(1, 1, [], 0.0, 0.0, True)],
    )
