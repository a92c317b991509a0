import numpy as np
import pytest
from pyspark.sql.functions import col

from tableloupe.llm.kd_tree import KdTree
from tableloupe.llm.vector_search import quantize_vector, top_k
from tests.llm.corpus import documents
from tests.support import INF, NAN, assert_rows, table

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("shard_values", [300, 1 << 21])
def test_top_k_matches_brute_force_with_ties_and_skew(spark, shard_values):
    points = np.random.default_rng(0).integers(-4, 5, (1500, 3))
    points[::3] = 4, 4, -1
    rows = list(enumerate([*points.tolist(), [0, 0, 0]]))
    top_k_df = top_k(
        documents(spark, rows[::20], SCHEMA),
        documents(spark, rows, SCHEMA),
        shard_values=shard_values,
    )
    assert_rows(top_k_df, brute_force_top_k(rows[::20], rows, 5))


def test_kd_tree_search_prunes_most_nodes(monkeypatch):
    points = np.random.default_rng(0).integers(-999, 999, (8192, 3)).astype(float)
    tree = KdTree.build(np.arange(8192), points, leaf_rows=8)
    visited = []
    original_bounds = KdTree.bounds
    monkeypatch.setattr(
        KdTree,
        "bounds",
        lambda node, queries: visited.append(node) or original_bounds(node, queries),
    )
    _, ids, _ = tree.search(np.array([-1]), points[:1], np.array([-INF]), 5)
    assert ids.tolist() == np.argsort(-points @ points[0], kind="stable")[:5].tolist()
    assert len(visited) < 100


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [2**40 + 1, 3]), (2, [2**20 + 1]), (3, []), (4, [-1, 1, 7])]
    vectors_df = documents(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (4, [5]),
            (5, None),
            (6, [1, None]),
            (None, [9, 9]),
        ],
        SCHEMA,
    )
    assert_rows(
        top_k(vectors_df, vectors_df), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = table(spark, SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_quantization_returns_null_for_missing_or_non_finite_values(spark):
    vectors_df = table(
        spark,
        "x array<float>",
        [([0.5, -0.001, 1e38],), ([NAN],), ([-INF],), ([None, 1.0],), (None,)],
    )
    assert_rows(
        vectors_df.select(quantize_vector(col("x"))),
        [([128, -1, 2**63 - 1],), *[(None,)] * 4],
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, SCHEMA)
    assert (
        top_k(empty_df, empty_df).count()
        == top_k(table(spark, SCHEMA, [(1, [1])]), empty_df).count()
        == 0
    )
