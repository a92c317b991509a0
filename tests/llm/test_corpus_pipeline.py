import corpus_pipeline
from tableloupe.llm.pieces import decode_pieces, load_vocabulary
from tableloupe.plans.checkpoints import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows, table

SCHEMA = "doc_id long, text string, lang string, n_chars long"
FOOTER = prose(500, 8)


def write_tables(spark, folder, rows):
    table(spark, "item_id long, text string", [(1, prose(7, 20))]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {n: prose(n) for n in range(30)}
    texts = (
        clean_texts
        | {n: f"{clean_texts[n]}\n{FOOTER}" for n in (1, 2, 3)}
        | {30: clean_texts[1].upper()}
    )
    rows = [(n, text, "aa", len(text)) for n, text in texts.items()] + [
        (*row, None, None) for row in EDGE_CASE_ROWS
    ]
    write_tables(spark, tmp_path, rows)
    docs_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_parquet(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids == [{901, 902, 903, 904, 905}, set(), {30}, {7}]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    samples_df = corpus_pipeline.encode_pieces(spark, docs_df, str(tmp_path)).filter(
        "doc_id between 0 and 99"
    )
    expected_rows = [
        pair for pair in (clean_texts | {3: texts[3]}).items() if pair[0] != 7
    ]
    assert_rows(
        decode_pieces(samples_df, load_vocabulary()).select("doc_id", "text"),
        expected_rows * 3,
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
