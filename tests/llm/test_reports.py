"""End-to-end tests of the report jobs against the stored tables."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableloupe.llm import reports, reports_sql
from tests.support import read_pandas_table, assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


def held_out(result_df, fold, n_folds):
    result_pdf = result_df.toPandas()
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in result_pdf.doc_id
    ]
    return result_pdf[result_pdf.held_out]


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "repeated_lines", "benchmark_contamination"]
)
def test_report_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        getattr(reports, name)(spark, str(folder)),
        getattr(reports_sql, name.upper()),
        folder,
    )


def test_predicts_language_of_held_out_documents(spark, folder):
    held_out_pdf = held_out(reports.document_languages(spark, str(folder)), 2, 4).merge(
        read_pandas_table(folder, "documents")
    )
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.99 and held_out_pdf.rejected.mean() < 0.01


def test_predicts_quality_of_held_out_documents(spark, folder):
    held_out_pdf = held_out(reports.document_quality(spark, str(folder)), 0, 5).merge(
        read_pandas_table(folder, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_context_mixing_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    held_out_pdf = held_out(reports.document_likelihoods(spark, str(folder)), 1, 5)
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_stored_tokens_match_tokenizer_output(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected, start = [], 0
    for doc in (
        read_pandas_table(folder, "documents").sort_values("doc_id").itertuples()
    ):
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(reports.stored_tokens(spark, str(folder)), expected)
