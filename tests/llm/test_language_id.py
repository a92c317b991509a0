import pytest

from tableloupe.llm.language_id import train_language_model
from tableloupe.llm.training import bounded_sample
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support import assert_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 80, lang), lang)
        for lang, count in zip(SYLLABLES, (90, 30, 10))
        for n in range(count)
    ]
    return train_language_model(
        documents(
            spark,
            [*rows, (1, None, "aa"), (2, "ka", None), (3, "1 2", "zz")],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_and_accepts_unseen_texts(spark, model):
    rows = [
        (n, prose(n, 8, lang), lang) for lang in SYLLABLES for n in range(1000, 1030)
    ]
    predictions = model.identify(documents(spark, rows, LABELLED_SCHEMA)).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_rejects_unknown_script(spark, model):
    row = model.identify(
        documents(spark, [(1, "Съешь же ещё этих мягких булок " * 9)])
    ).first()
    assert row.rejected and row.lang_pred in SYLLABLES


def test_prediction_uses_full_text(spark, model):
    assert (
        model.identify(documents(spark, [(1, prose(1, 2000) + prose(2, 9000, "bb"))]))
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    predictions = model.identify(
        documents(spark, EDGE_CASE_ROWS), keep=["doc_id"]
    ).collect()
    assert_rows(
        [row for row in predictions if row.lang_pred == "und"],
        [(n, "und", 0.0, True) for n in range(901, 905)],
    )
    assert [
        row.lang_pred for row in predictions if row.doc_id not in range(901, 906)
    ] == ["aa"] * 6
    assert model.identify(documents(spark)).count() == 0


def test_trains_on_single_row_or_empty_input(spark):
    docs_df = documents(spark, [(1, "Ka.", "aa")], LABELLED_SCHEMA)
    assert_rows(
        train_language_model(docs_df).identify(docs_df, keep=[]), [("aa", 1.0, False)]
    )
    assert_rows(
        train_language_model(docs_df.limit(0)).identify(docs_df, keep=[]),
        [("und", 0.0, True)],
    )


def test_sample_respects_size_limit_and_includes_rare_labels(spark):
    rows = (
        [("common", prose(n)) for n in range(400)]
        + [("common", prose(0))] * 400
        + [("rare", "x"), (None, "y")]
    )
    sample = bounded_sample(table(spark, "label string, text string", rows), 20_000)
    assert 12_000 < sum(map(len, sample.texts.to_pylist())) <= 20_000
    assert len(sample.texts.unique()) == len(sample.texts) and "rare" in sample.labels
    assert sample.n_rows == {"common": 800, "rare": 1}
