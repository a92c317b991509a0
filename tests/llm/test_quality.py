import numpy as np
import pyarrow as pa

from tableloupe.llm.quality import ngram_indicators, train_quality_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows

LABELLED_SCHEMA = "doc_id long, text string, label int"


def labelled(seeds):
    """Yield labelled rows, deliberately corrupting every fourth text in one of three ways."""
    for seed in seeds:
        text = prose(seed)
        corrupted_texts = [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            f"{text.split()[0]} " * 60,
        ]
        yield (seed, text, 1) if seed % 4 else (seed, corrupted_texts[seed % 3], 0)


def test_scores_unseen_and_edge_case_rows(spark):
    train_rows = [*labelled(range(160)), (1, None, 0), (2, "ka", None), (3, "ki", 7)]
    model = train_quality_model(
        documents(spark, train_rows, LABELLED_SCHEMA), sample_bytes=40_000
    )
    scored_rows = model.score(
        documents(spark, labelled(range(1000, 1100)), LABELLED_SCHEMA)
    ).collect()
    assert all(abs(row.score - row.label) < 0.3 for row in scored_rows)

    scored_edge_cases = model.score(
        documents(spark, EDGE_CASE_ROWS), keep=["doc_id"]
    ).collect()
    assert len(scored_edge_cases) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_edge_cases
    )
    assert (
        len({row.score for row in scored_edge_cases if row.doc_id in (901, 902, 903)})
        == 1
    )
    assert model.score(documents(spark)).count() == 0


def test_score_is_constant_with_fewer_than_two_classes(spark):
    docs_df = documents(spark, [(1, "ka", 1), (2, "ki", 1)], LABELLED_SCHEMA)
    assert_rows(
        train_quality_model(docs_df).score(docs_df, keep=[]), [(0.75,), (0.75,)]
    )
    assert_rows(
        train_quality_model(docs_df.limit(0)).score(docs_df, keep=[]), [(0.5,), (0.5,)]
    )


def test_trains_on_one_row_per_class(spark):
    docs_df = documents(spark, labelled([4, 5]), LABELLED_SCHEMA)
    negative_row, positive_row = (
        train_quality_model(docs_df).score(docs_df).orderBy("label").collect()
    )
    assert negative_row.score < 0.5 < positive_row.score


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b a b", "b", None, "", "b A b"]
    features, offsets = ngram_indicators(pa.array(texts))
    for text, text_features in zip(texts, np.split(features, offsets[1:-1])):
        assert text_features.tolist() == sorted(
            set(ngram_indicators(pa.array([text], pa.string()))[0])
        )
