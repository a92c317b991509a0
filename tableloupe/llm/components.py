"""Connected components, computed over an edge DataFrame or locally within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tableloupe.plans.checkpoints import checkpoint_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for integer edges ``(a, b)``, where ``root`` is the smallest node in the component.

    Root nodes have no row of their own. Alternates small-star and large-star steps (Kiveris et al., 2014) until only
    stars remain. No adjacency lists are built: each step is a partial min aggregation and a join that Spark can split.
    """
    edges = pairs.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    # A step can only merge edges or decrease their endpoints, so an unchanged count and sum imply convergence.
    metric_exprs = {
        "n": count("*"),
        "total": F.sum(col("node").cast("decimal(20, 0)") + col("root")),
    }
    edges, metrics = checkpoint_with_metrics(edges.distinct(), **metric_exprs)
    previous_metrics = None
    while metrics["n"] and metrics != previous_metrics:
        previous_metrics = metrics
        edges, metrics = checkpoint_with_metrics(
            _large_star(_small_star(edges)).distinct(), **metric_exprs
        )
    return edges


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    """Find each node's smallest neighbour.

    The result is rebalanced because Spark only splits a skewed join key if the join itself shuffles both sides.
    """
    return (
        edges.groupBy(col("node").alias(key))
        .agg(F.min("root").alias("lowest"))
        .hint("rebalance")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined_df.select(node.alias("node"), col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return updated union-find ``roots`` (each index's smallest reachable index) after adding edges ``(a, b)``."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
