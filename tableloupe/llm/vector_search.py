"""Exact top-k inner product search, using one KD-tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block searches a single
shard first. Each query's k-th best score then serves as a lower bound for the remaining shards, which prunes the
trees and filters out most matches before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tableloupe.llm.batches import AliasedTable
from tableloupe.llm.kd_tree import KdTree
from tableloupe.plans.checkpoints import checkpoint, checkpoint_with_metrics

_INT64_INFO = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null vectors and those containing null, NaN or inf give null."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "vector",
    shard_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Both tables need an id and an integer array; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. If either
    table is empty, so is the result. ``shard_values``, the number of components per task, does not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    vectors, n_values = _prepare_vectors(vectors, vec_id, vector)
    queries, n_query_values = _prepare_vectors(queries, vec_id, vector)
    n_shards = max(
        n_values // shard_values + 1,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks = 4 * n_query_values // shard_values + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    shards = vectors.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    shards = shards.withColumn("block", explode_range(n_blocks))
    blocks = queries.toDF("query_id", "query").withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks))
    )
    first_shard = col("block") % n_shards
    is_first_shard = col("shard") == first_shard

    initial_queries = blocks.withColumns(
        {"shard": first_shard, "floor": lit(None).cast("long")}
    )
    initial_matches = checkpoint(
        _search_shards(initial_queries, shards.filter(is_first_shard), k)
    )
    lower_bounds = initial_matches.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    replicated = blocks.join(lower_bounds, "query_id", "left").withColumn(
        "shard", explode_range(n_shards)
    )
    matches = initial_matches.union(
        _search_shards(
            replicated.filter(~is_first_shard), shards.filter(~is_first_shard), k
        )
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, int]:
    """Return one null-free ``vector`` per ``id``, and the total component count after padding to the longest vector."""
    src = AliasedTable(df)
    typed = src.frame.select(
        src[vec_id].cast("long").alias("id"),
        src[vector].cast("array<long>").alias("vector"),
    )
    valid = typed.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduped = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    deduped, metrics = checkpoint_with_metrics(
        deduped, n=F.count("*"), width=F.max(size("vector"))
    )
    return deduped, metrics["n"] * (metrics["width"] or 1)


def _search_shards(blocks: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 3
        if len(block) and len(shard):
            queries, points = _to_padded_matrices(block["query"], shard["vector"])
            bounds = [
                -np.inf if bound in (None, _INT64_INFO.min) else bound
                for bound in block["floor"].to_pylist()
            ]
            tree = KdTree.build(shard["id"].to_numpy(), points)
            *columns, scores = tree.search(
                block["query_id"].to_numpy(),
                queries,
                np.array(bounds, queries.dtype),
                k,
            )
            columns.append(
                np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            )
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad list columns into equal-width matrices: float64 if their products stay exact, else Python integers."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if max_abs_score < _MAX_EXACT_DOUBLE_INT else object)
        for matrix in matrices
    ]
