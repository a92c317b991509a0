"""Skew-aware joins of per-group statistics back to rows, for any number of groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from tableloupe.functions.columns import quoted
from tableloupe.limits import BROADCAST_BYTES, TASK_ROWS
from tableloupe.plans.checkpoints import checkpoint, checkpoint_with_metrics

# A key with fewer rows than this fraction of the per-task row limit is never treated as hot.
_HOT_KEY_TASK_FRACTION = 0.01
_KEY_SAMPLE_FRACTION = 0.01


class Lookup:
    """A checkpointed lookup table with one row per key, whose estimated size determines the join strategy.

    The table is broadcast if it fits the broadcast limit. Otherwise input rows are shuffled, except for those with hot
    keys. If k lookup rows fit the limit, a hot key is one with more than 1/k of the input rows. There are fewer than k
    hot keys, so their lookup rows can be broadcast and no task receives a skewed group.

    ``weight`` names a column holding each key's row count. If omitted, hot keys are detected by sampling the input,
    which affects only the join strategy used for each row.
    """

    def __init__(
        self, stats: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        row_bytes = _estimate_row_bytes(stats.schema)
        metric_exprs = {
            "n_keys": count("*"),
            "total": F.sum(row_bytes),
            "widest": F.max(row_bytes),
        }
        self.figures, metrics = checkpoint_with_metrics(stats, **metric_exprs)
        self.n_keys: int = metrics["n_keys"]
        self._keys = list(keys)
        self._weight = weight
        broadcast_limit = BROADCAST_BYTES.of(stats.sparkSession)
        self._fits = (metrics["total"] or 0) <= broadcast_limit
        self._busy_share = (metrics["widest"] or 0) / broadcast_limit

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is ``inner`` or ``left``. Null keys never match."""
        if self._fits:
            return df.join(broadcast(self.figures), self._keys, how)
        hashes = self._busy_hashes(df)
        if how == "left":
            # A left join keeps null-key rows, but they never match, so treat null as a hot key to skip the shuffle.
            hashes = hashes.union(
                df.sparkSession.range(1, numPartitions=1).select(xxhash64(lit(None)))
            )
        hashes, metrics = checkpoint_with_metrics(hashes, n=count("*"))
        if not metrics["n"]:
            return df.join(self.figures.hint("merge"), self._keys, how)

        hot_hashes = broadcast(hashes)
        is_hot = xxhash64(*self._keys) == col("__busy_hash")
        hot_stats = broadcast(self.figures.join(hot_hashes, is_hot, "left_semi"))
        broadcast_joined = df.join(hot_hashes, is_hot, "left_semi").join(
            hot_stats, self._keys, how
        )
        merge_joined = df.join(hot_hashes, is_hot, "left_anti").join(
            self.figures.hint("merge"), self._keys, how
        )
        return broadcast_joined.union(merge_joined)

    def _busy_hashes(self, df: DataFrame) -> DataFrame:
        key_hash = xxhash64(*self._keys).alias("__busy_hash")
        if self._weight:
            sizes = self.figures.select(key_hash, col(self._weight).alias("n_rows"))
        else:
            sample = df.select(key_hash).sample(_KEY_SAMPLE_FRACTION, seed=0)
            sizes = checkpoint(
                sample.groupBy("__busy_hash").agg(
                    (count("*") / _KEY_SAMPLE_FRACTION).alias("n_rows")
                )
            )
        (n_rows,) = sizes.agg(zeroifnull(F.sum("n_rows"))).first()
        threshold = max(
            n_rows * self._busy_share,
            TASK_ROWS.of(df.sparkSession) * _HOT_KEY_TASK_FRACTION,
        )
        return sizes.filter(col("n_rows") > threshold).select("__busy_hash")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: 8 bytes per field and array element, plus the size of string and nested values."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"8L * coalesce(array_size({name}), 0)")
        elif not isinstance(data_type, AtomicType):
            terms.append(f"coalesce(octet_length(string({name})), 0)")
    return expr(" + ".join(terms))
