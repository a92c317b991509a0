"""End-to-end jobs for the corpus operators. Each takes a SparkSession and the directory of the Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tableloupe.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    pieces,
    quality,
    simhash,
    vector_search,
)
from tableloupe.llm.token_store import TokenStore
from tableloupe.plans.checkpoints import materialize_parquet, make_temp_path
from tableloupe.plans.lookup import Lookup


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it has fewer partitions than cores."""
    df = read_table(spark, sf_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus. The rest is flagged as held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language_id.train_language_model(docs.filter(~held_out)).identify(
        docs, keep=["doc_id"]
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = read_repartitioned(spark, sf_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.train_on_crawl(pages), keep=["page_id", "url"]
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both trained on 80% of the corpus."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = lm_scoring.train_corpus_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    metric_cols = (
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )
    return model.score(docs).select("doc_id", held_out, *metric_cols)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest document id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize_vector(col("embedding"), 256).alias("vector")
    )
    return vector_search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify document quality with a model trained on 80% of the labels. A probability of 0.3 or more is positive."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    examples = materialize_parquet(Lookup(labels, ["doc_id"]).attach(docs))
    scored = quality.train_quality_model(examples).score(docs, keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, verifying each by decoding it."""
    return pieces.sample_segmentations(
        read_repartitioned(spark, sf_dir, "documents"), pieces.load_vocabulary(), k=3
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, returning line counts and a hash of each remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, sf_dir, "documents"), min_chars=20, min_docs=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and hash the ids of the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(
        docs, benchmark, window_words=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents into a temporary store, then read back each one's offset, token count and checksum."""
    store = TokenStore.write(
        read_table(spark, sf_dir, "documents"),
        make_temp_path(spark, "tokens"),
        end_id=0,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
