"""Segment rows using k-means clustering on standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    stddev_pop,
    when,
)

from tableloupe.functions.cells import all_finite, number
from tableloupe.functions.columns import quoted
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.plans.small import create_small_df

# The initial centroids come from the best of a few short k-means|| runs.
_N_INITIALIZATIONS = 3
_INIT_ITERATIONS = 5


@dataclass(frozen=True)
class Segmentation:
    """``rows`` with their ``segment``, and a ``summary`` with each segment's ``n_rows`` and column means."""

    rows: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class _Assignment:
    """The centroid, size and mean of each non-empty cluster after an assignment step."""

    centres: np.ndarray
    sizes: list[int]
    means: np.ndarray


def segment(
    df: DataFrame,
    names: Sequence[str],
    order_by: str,
    k: int = 6,
    tolerance: float = 0.02,
    seed: int = 0,
) -> Segmentation:
    """Cluster the rows where all named columns are finite into ``k`` segments, numbered by mean ``order_by``.

    Centroids are initialised and updated from the full dataset. Each iteration of Lloyd's algorithm is one pass that
    shuffles one row per task and segment. Iteration stops once the fraction of rows closer to another segment's mean
    than to their own is at most ``tolerance``.
    """
    valid_df = df.filter(all_finite(df, *names))
    values = [number(df, name) for name in names]
    stddev_exprs = (
        when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        for value in values
    )
    means, scales = valid_df.agg(array(*map(avg, values)), array(*stddev_exprs)).first()
    feature_cols = [f"__z{i}" for i in range(len(names))]
    z_scores = (
        (value - mean) / scale if scale else lit(0.0)
        for value, mean, scale in zip(values, means, scales)
    )
    scaled_df = valid_df.withColumns(dict(zip(feature_cols, z_scores)))

    label, summary = lit(None), []
    if None not in means:
        features_df = checkpoint(scaled_df.select(*feature_cols))
        clusters = _run_kmeans(
            features_df,
            feature_cols,
            _initialize_centroids(features_df, k, seed),
            k,
            tolerance,
        )
        order = np.argsort(
            clusters.means[:, list(names).index(order_by)], kind="stable"
        )
        label = get(
            lit((np.argsort(order) + 1).tolist()),
            _nearest_centroid(feature_cols, clusters.centres),
        )
        summary = [
            (rank, clusters.sizes[i], *(clusters.means[i] * scales + means))
            for rank, i in enumerate(order, 1)
        ]
    schema = "segment long, n_rows long, " + ", ".join(
        f"{quoted(name)} double" for name in names
    )
    segmented_df = scaled_df.withColumn("segment", label.cast("long")).drop(
        *feature_cols
    )
    return Segmentation(segmented_df, create_small_df(df.sparkSession, summary, schema))


def _run_kmeans(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    k: int,
    tolerance: float,
) -> _Assignment:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the point farthest from any centroid."""
    previous = None
    while True:
        current, n_reassigned = _assign_points(df, feature_cols, centroids, previous)
        if previous and n_reassigned <= tolerance * sum(current.sizes):
            return previous
        previous, centroids = current, current.means
        if len(centroids) < k:
            distance_sq = array_min(_squared_distances(feature_cols, current.centres))
            if (
                farthest := df.filter(distance_sq > 0)
                .orderBy(distance_sq.desc())
                .select(*feature_cols)
                .first()
            ):
                previous = None
                centroids = np.vstack([current.centres, farthest])


def _assign_points(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    previous: _Assignment | None,
) -> tuple[_Assignment, int]:
    """Assign each point to its nearest centroid and count the reassigned points, in a single scan."""
    is_reassigned = (
        col("__nearest") != _nearest_centroid(feature_cols, previous.centres)
        if previous
        else lit(True)
    )
    clusters = df.withColumn(
        "__nearest", _nearest_centroid(feature_cols, centroids)
    ).groupBy("__nearest")
    cluster_stats = clusters.agg(
        count("*"), count_if(is_reassigned), array(*map(avg, feature_cols))
    ).collect()
    cluster_ids, sizes, n_reassigned, means = map(list, zip(*sorted(cluster_stats)))
    return _Assignment(centroids[cluster_ids], sizes, np.array(means)), sum(
        n_reassigned
    )


def _initialize_centroids(df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return ``k`` initial centroids, or fewer if there are not enough distinct points."""
    vectors_df = df.select(array_to_vector(array(*df.columns)).alias("features"))
    estimators = (
        KMeans(k=max(k, 2), maxIter=_INIT_ITERATIONS, seed=seed + run)
        for run in range(_N_INITIALIZATIONS)
    )
    best_model = min(
        (estimator.fit(vectors_df) for estimator in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return np.array(best_model.clusterCenters()[:k])


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array column with the row's squared distance to each centroid."""
    distances = []
    for centroid in centroids.tolist():
        offsets = [
            f"({name} - {coordinate!r}D)"
            for name, coordinate in zip(feature_cols, centroid)
        ]
        distances.append(expr(" + ".join(f"{offset} * {offset}" for offset in offsets)))
    return array(*distances)


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
