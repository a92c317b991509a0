"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Fingerprints are deduplicated, then distributed across small shards so that any pair within the distance threshold
shares a shard. Each shard builds a table of Hamming distances to fixed pivots. By the triangle inequality, a pair can
be pruned if its distances to any pivot differ by more than the threshold; only the remaining pairs are compared.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tableloupe.functions.constants import constant_array
from tableloupe.llm.arrays import GOLDEN_RATIO_64, concat_ranges, mix64
from tableloupe.llm.batches import AliasedTable, add_text_columns, as_bytes
from tableloupe.llm.components import connected_components, merge_roots
from tableloupe.plans.checkpoints import checkpoint, checkpoint_with_metrics
from tableloupe.plans.lookup import Lookup

_SEED = 42
_BIT_MASKS = np.int64(1) << np.arange(64)
_PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64) * GOLDEN_RATIO_64)
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19
# Target shard size as a fraction of the maximum bucket size, to limit the skew that one large bucket can cause.
_SHARD_FRACTION = 0.25


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles), np.uint64
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Text is split on ASCII whitespace and only A-Z is lowercased; a text shorter than a shingle forms a single shingle.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null or blank text has
    fingerprint zero and is matched like any other. Rows with the same id are connected. A row with a null id adds no
    edges; it gets the component of a document with the same fingerprint, or null. Other columns are ignored, and
    empty input produces an empty result.
    """
    table = AliasedTable(docs)
    texts = table.frame.select(
        table[doc_id].cast("long").alias("doc_id"), table[text].alias("text")
    )

    def hash_texts(values: pa.Array) -> list:
        return [[compute_simhash(value, shingle_words) for value in as_bytes(values)]]

    fingerprints = checkpoint(
        add_text_columns(texts, "text", hash_texts, "fingerprint long", keep=["doc_id"])
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_rows")
    )
    nodes = checkpoint(nodes.filter(col("node").isNotNull()))
    roots = connected_components(
        build_spanning_edges(nodes.select("fingerprint", "node"), max_distance)
    )
    duplicates = nodes.join(roots, "node", "left").filter(
        col("root").isNotNull() | (col("n_rows") > 1)
    )
    duplicates = duplicates.select(
        "fingerprint", "n_rows", coalesce("root", "node").alias("root")
    )
    labelled = Lookup(duplicates, ["fingerprint"], weight="n_rows").attach(
        fingerprints, "left"
    )
    return labelled.select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Ties on id go to the row whose text sorts first. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(
        docs, doc_id, text, shingle_words, max_distance
    ).dropna(subset="doc_id")
    id_lookup = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("first"), count("*").alias("n_rows")
    )
    is_canonical = col("first") == col("doc_id")
    id_lookup = Lookup(
        id_lookup.filter(~is_canonical | (col("n_rows") > 1)),
        ["doc_id"],
        weight="n_rows",
    )

    table = AliasedTable(docs)
    joined = id_lookup.attach(
        table.frame.withColumn("doc_id", table[doc_id].cast("long")), "left"
    )
    unique_docs = table.restore(joined.filter(col("first").isNull()))
    if id_lookup.figures.filter(is_canonical).isEmpty():
        return unique_docs
    first_row = min_by(struct(*table.frame.columns), struct(table[text])).alias("row")
    return unique_docs.union(
        table.restore(
            joined.filter(is_canonical).groupBy("doc_id").agg(first_row).select("row.*")
        )
    )


def build_spanning_edges(
    nodes: DataFrame, max_distance: int = 2, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` between ``node`` ids that span each component of near-duplicate ``fingerprint`` values.

    The fingerprints must be distinct. Each shard emits a spanning forest rather than all of its matching pairs.
    ``bucket_rows`` bounds the work per shard and does not affect the components.
    """
    if not 0 <= max_distance < math.log2(bucket_rows):
        raise ValueError(
            f"max_distance must be at least 0 and below log2(bucket_rows), not {max_distance}"
        )

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints, first_indices = np.unique(
            shard["fingerprint"].to_numpy().view(np.uint64), return_index=True
        )
        node_ids = shard["node"].to_numpy()[first_indices]
        roots = np.arange(len(fingerprints))
        for a, b in find_close_pairs(fingerprints, max_distance):
            roots = merge_roots(roots, a, b)
        has_parent = roots != np.arange(len(fingerprints))
        return pa.table({"a": node_ids[has_parent], "b": node_ids[roots[has_parent]]})

    buckets, n_rows = _build_bounded_buckets(nodes, max_distance, bucket_rows)
    shard_id = pmod(
        xxhash64("mask", "bits"),
        lit(n_rows // math.ceil(bucket_rows * _SHARD_FRACTION) + 1),
    )
    sharded = buckets.select(shard_id.alias("shard"), "fingerprint", "node")
    return sharded.groupBy("shard").applyInArrow(build_shard_edges, "a long, b long")


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all ``fingerprints`` within Hamming distance ``max_distance`` of each other."""
    pivot_distances = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    # Sort by distance to the first two pivots, so the candidates that pass both form a few contiguous ranges.
    sort_keys = pivot_distances[0].astype(np.int64) * 256 + pivot_distances[1]
    order = np.argsort(sort_keys, kind="stable")
    pivot_distances = pivot_distances[:, order]
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    for indices in np.array_split(
        np.arange(len(fingerprints)), len(fingerprints) ** 2 // _PAIRS_PER_BATCH + 1
    ):
        centres = sort_keys[indices, None] + 256 * np.arange(max_distance + 1)
        starts = np.maximum(
            np.searchsorted(sort_keys, centres - max_distance), indices[:, None] + 1
        )
        lengths = np.maximum(
            np.searchsorted(sort_keys, centres + max_distance, "right") - starts, 0
        )
        a = np.repeat(indices, lengths.sum(1))
        b = concat_ranges(starts.ravel(), lengths.ravel())
        for distances in pivot_distances[2:]:
            candidates = np.flatnonzero(
                np.abs(distances[a] - distances[b]) <= max_distance
            )
            a, b = a[candidates], b[candidates]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        yield order[a[is_match]], order[b[is_match]]


def _build_bounded_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Replicate ``nodes`` into size-bounded buckets keyed by ``(mask, bits)``, so that near duplicates share a bucket.

    When a bucket's varying bits are split into ``max_distance + 1`` bands, two near-duplicate fingerprints must agree
    on at least one band. Oversized buckets, such as those of a large near-duplicate cluster, are split again until
    none remain. Returns the bucketed rows and the number of rows generated across all rounds.
    """
    n_bands = max_distance + 1
    initial_masks = constant_array(
        (int(_BIT_MASKS[band::n_bands].sum()) for band in range(n_bands)), "long"
    )
    pending = nodes.withColumn("masks", initial_masks)
    completed = []
    n_rows = 0
    while True:
        bucketed = pending.select("fingerprint", "node", explode("masks").alias("mask"))
        bucketed = bucketed.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucketed, metrics = checkpoint_with_metrics(
            bucketed.distinct() if completed else bucketed, n=count("*")
        )
        n_rows += metrics["n"]
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("mask", "bits").agg(
            count("*").alias("n_rows"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("n_rows") > bucket_rows)
        oversized = oversized.withColumn("masks", _part_masks(col("varying"), n_bands))
        oversized = Lookup(oversized, ["mask", "bits"], weight="n_rows")
        if not oversized.n_keys:
            return reduce(DataFrame.unionByName, completed, bucketed), n_rows
        joined = oversized.attach(bucketed, "left")
        completed.append(joined.filter(col("masks").isNull()).select(*bucketed.columns))
        pending = joined.filter(col("masks").isNotNull())


def _part_masks(varying_bits: Column, n_bands: int) -> Column:
    """Build one mask per band, covering all bits outside ``varying_bits`` and every ``n_bands``-th bit inside it."""
    bits = F.filter(
        constant_array(_BIT_MASKS.tolist(), "long"),
        lambda bit: bit.bitwiseAND(varying_bits) != 0,
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, position: position % n_bands == band)
        return aggregate(
            band_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), build_mask)
