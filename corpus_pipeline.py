"""Turn raw documents into training token ids: language filter, line and near-duplicate dedup, decontamination, encoding.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve their
input columns, regardless of column names. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tableloupe.llm import decontamination, language_id, line_dedup, pieces, simhash
from tableloupe.llm.batches import AliasedTable
from tableloupe.llm.reports import read_repartitioned, read_table
from tableloupe.plans.checkpoints import materialize_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def _with_batch_limit(stage: Stage) -> Stage:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's default costs an executor hundreds of megabytes.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are dropped. If no document has a language label, the result is empty.
    """
    table = AliasedTable(docs)
    predictions_df = language_id.train_language_model(docs).identify(
        table.frame, text=table.name_of("text")
    )
    return table.restore(predictions_df.filter(~col("rejected")))


@_with_batch_limit
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last. Keep all rows and update ``n_chars``."""
    table = AliasedTable(docs)
    deduped_df = line_dedup.drop_repeated_lines(
        table.frame, table.name_of("doc_id"), table.name_of("text")
    )
    if "n_chars" not in docs.columns:
        return table.restore(deduped_df)
    n_chars = when(col("n_dropped") > 0, length(table["text"])).otherwise(
        table["n_chars"]
    )
    return table.restore(deduped_df, {"n_chars": n_chars})


@_with_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_with_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark_df, window_words=13, min_percent=5
    )


@_with_batch_limit
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and validate each by decoding it."""
    return pieces.sample_segmentations(docs, pieces.load_vocabulary(), k=3)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
