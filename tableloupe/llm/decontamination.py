"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. A window shared by a document and a benchmark
item has the same fingerprint in both, so joining on fingerprints produces no false negatives. Each seed match is
then extended to the surrounding windows, which are compared word for word to eliminate false positives.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tableloupe.limits import BROADCAST_BYTES
from tableloupe.llm.arrays import Texts, ngram_hashes, lengths_to_run_ids, span_hashes
from tableloupe.llm.batches import ROW_KEY, AliasedTable, add_text_columns
from tableloupe.plans.checkpoints import materialize_parquet, checkpoint_with_metrics
from tableloupe.plans.lookup import Lookup

_WORD_BYTE_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_NON_WORD_TO_SPACE = bytes(
    byte if in_word else ord(" ") for byte, in_word in enumerate(_WORD_BYTE_MASK)
)
_SEEDS_SCHEMA = "n_words long, seeds array<struct<fingerprint: long, width: int, first: int, passage: binary>>"
# In repetitive text, one fingerprint can span many windows, so cap the number of windows per passage.
_WINDOWS_PER_PASSAGE = 256
_PREFILTER_BITS_PER_FINGERPRINT = 4096


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window_words: int = 13,
    gram_words: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Compute the overlap between each row of ``docs`` and the ``benchmark`` items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``gram_words`` is the k-gram
    size and does not affect the result. The output columns are ``doc_id``, ``n_words``, ``n_hit`` (number of words in
    matching windows), ``spans`` (their zero-based, end-exclusive ranges), ``item_ids`` (ascending) and
    ``contaminated`` (at least one word and at least ``min_percent`` percent of all words match).

    Null text has no words. Rows are evaluated independently, even with null or duplicate ids. Items with a null id
    can match but are omitted from ``item_ids``. Other columns are ignored, and an empty benchmark matches nothing.
    """
    return _compute_overlap(
        AliasedTable(docs),
        benchmark,
        doc_id,
        text,
        window_words,
        gram_words,
        min_percent,
    ).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window_words: int = 13,
    gram_words: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    table = AliasedTable(docs)
    overlap = _compute_overlap(
        table, benchmark, doc_id, text, window_words, gram_words, min_percent
    )
    contaminated = Lookup(
        overlap.filter("contaminated").groupBy(*ROW_KEY).count(),
        ROW_KEY,
        weight="count",
    )
    joined = contaminated.attach(table.keyed(doc_id, text), "left")
    return table.restore(joined.filter(col("count").isNull()))


def _compute_overlap(
    table: AliasedTable,
    benchmark: DataFrame,
    doc_id: str,
    text: str,
    window_words: int,
    gram_words: int,
    min_percent: int,
) -> DataFrame:
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be positive")
    item_seeds = add_text_columns(
        benchmark,
        "text",
        _make_item_seed_extractor(window_words, gram_words),
        _SEEDS_SCHEMA,
        keep=["item_id"],
    )
    item_seeds, metrics = checkpoint_with_metrics(
        item_seeds.select("item_id", inline("seeds")),
        n=count("*"),
        widths=collect_set("width"),
    )
    extract_seeds = _make_document_seed_extractor(
        sorted(metrics["widths"]),
        gram_words,
        _build_prefilter(item_seeds, metrics["n"]),
    )
    scanned = materialize_parquet(
        add_text_columns(
            table.keyed(doc_id, text),
            "text",
            extract_seeds,
            _SEEDS_SCHEMA,
            keep=[*ROW_KEY, "doc_id"],
        )
    )

    doc_seeds = scanned.select(*ROW_KEY, inline("seeds"))
    hits = Lookup(
        _extend_seed_matches(doc_seeds, item_seeds),
        ["width", "passage"],
        weight="n_seeds",
    ).attach(doc_seeds)
    hits = hits.groupBy(*ROW_KEY).agg(
        _collect_array_union(
            transform("covered", lambda offset: offset + col("first"))
        ).alias("hit"),
        _collect_array_union(col("item_ids")).alias("item_ids"),
    )
    hits = hits.withColumns(
        {
            "n_hit": size("hit").cast("long"),
            "spans": _find_consecutive_ranges(col("hit")),
        }
    ).drop("hit")
    n_hit = zeroifnull("n_hit")
    return scanned.join(hits.hint("rebalance"), ROW_KEY, "left").select(
        *ROW_KEY,
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _extend_seed_matches(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return the ``covered`` word offsets and ``item_ids`` for each distinct passage with a matching window.

    Both sides are deduplicated before the join, so text repeated across documents or items causes no fan-out.
    """

    def explode_windows(passages: DataFrame) -> DataFrame:
        split = passages.withColumn(
            "words", F.split(col("passage").cast("string"), " ")
        )
        offsets = split.withColumn(
            "offset", explode(sequence(lit(0), size("words") - col("width")))
        )
        return offsets.withColumn(
            "window", array_join(F.slice("words", col("offset") + 1, col("width")), " ")
        )

    item_windows = (
        explode_windows(item_seeds)
        .groupBy("fingerprint", "window")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    passages = doc_seeds.groupBy("fingerprint", "width", "passage").agg(
        count("*").alias("n_seeds")
    )
    candidates = explode_windows(
        passages.join(item_seeds.select("fingerprint"), "fingerprint", "left_semi")
    )
    matches = candidates.join(item_windows.hint("rebalance"), ["fingerprint", "window"])
    return matches.groupBy("width", "passage").agg(
        F.max("n_seeds").alias("n_seeds"),
        _collect_array_union(
            sequence("offset", col("offset") + col("width") - 1)
        ).alias("covered"),
        _collect_array_union(col("item_ids")).alias("item_ids"),
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _find_consecutive_ranges(sorted_values: Column) -> Column:
    """Collapse consecutive integers in a sorted array into half-open ``(start, end)`` ranges."""
    starts = F.filter(
        sorted_values, lambda x, i: ~get(sorted_values, i - 1).eqNullSafe(x - 1)
    )
    lasts = F.filter(
        sorted_values, lambda x, i: ~get(sorted_values, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _build_prefilter(
    item_seeds: DataFrame, n_fingerprints: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter over the benchmark fingerprints to reduce the join input.

    The bitmap is capped at the broadcast limit. An oversized benchmark adds false positives, never false negatives.
    """
    spark = item_seeds.sparkSession
    n_blocks = (
        min(
            n_fingerprints * _PREFILTER_BITS_PER_FINGERPRINT // 64,
            BROADCAST_BYTES.of(spark) // 8 - 1,
        )
        + 1
    )
    bit = pmod("fingerprint", lit(64 * n_blocks))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    blocks = (
        item_seeds.groupBy(shiftright(bit, 6).alias("cell"))
        .agg(bit_or(mask).alias("flags"))
        .toArrow()
    )
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["flags"].to_numpy()
    bitmap_broadcast = spark.sparkContext.broadcast(bitmap)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        bits = fingerprints % (64 * n_blocks)
        return (bitmap_broadcast.value[bits >> 6] >> (bits & 63)) & 1 == 1

    return might_contain


def _make_item_seed_extractor(
    window_words: int, gram_words: int
) -> Callable[[pa.Array], tuple]:
    def extract_seeds(cells: pa.Array) -> tuple:
        winnower = _Winnower(cells, gram_words)
        widths = np.minimum(winnower.n_words, window_words)
        seeds = [[] for _ in widths]
        for width in set(widths.tolist()) - {0}:
            runs = winnower.winnow(width)
            for row, seed in winnower.seeds(
                runs[widths[winnower.row_of[runs[:, 1]]] == width], width
            ):
                seeds[row].append(seed)
        return winnower.n_words, seeds

    return extract_seeds


def _make_document_seed_extractor(
    widths: Sequence[int],
    gram_words: int,
    prefilter: Callable[[np.ndarray], np.ndarray],
) -> Callable[[pa.Array], tuple]:
    def extract_seeds(cells: pa.Array) -> tuple:
        winnower = _Winnower(cells, gram_words)
        seeds = [[] for _ in winnower.n_words]
        for width in widths:
            runs = winnower.winnow(width)
            for row, seed in winnower.seeds(runs[prefilter(runs[:, 0])], width):
                seeds[row].append(seed)
        return winnower.n_words, seeds

    return extract_seeds


class _Winnower:
    """Computes winnowing fingerprints for a batch of texts, with words indexed across the whole batch."""

    def __init__(self, cells: pa.Array, gram_words: int):
        self._texts = Texts.of(cells, after=b" ").lower()
        self._words = self._texts.words(_WORD_BYTE_MASK)
        self._hashes = span_hashes(
            self._texts.data, self._words.starts, self._words.ends
        )
        self._gram_words = gram_words
        self.n_words = np.diff(self._words.offsets)
        self.row_of = lengths_to_run_ids(self.n_words)

    def winnow(self, width: int) -> np.ndarray:
        """Return ``(fingerprint, first, last)`` for each run of window starts with the same minimum k-gram hash."""
        k = min(self._gram_words, width)
        n_windows = max(len(self._hashes) - width + 1, 0)
        gram_hashes = ngram_hashes(self._hashes, k).view(np.int64)
        min_hashes = gram_hashes[:n_windows].copy()
        for shift in range(1, width - k + 1):
            np.minimum(
                min_hashes, gram_hashes[shift : shift + n_windows], out=min_hashes
            )
        within_row = self.row_of[:n_windows] == self.row_of[width - 1 :]
        same_run = np.zeros(n_windows + 1, bool)
        same_run[1:-1] = (min_hashes[1:] == min_hashes[:-1]) & (
            self.row_of[:n_windows][:-1] == self.row_of[width:]
        )
        firsts = np.flatnonzero(within_row & ~same_run[:-1])
        lasts = np.flatnonzero(within_row & ~same_run[1:])
        return np.column_stack([min_hashes[firsts], firsts, lasts])

    def seeds(self, runs: np.ndarray, width: int) -> Iterator[tuple[int, tuple]]:
        """Yield ``(row index, seed)`` pairs whose passages cover all windows in ``runs``."""
        words = self._words
        for fingerprint, first, last in runs.tolist():
            row = self.row_of[first]
            for start in range(first, last + 1, _WINDOWS_PER_PASSAGE):
                final_word = min(start + _WINDOWS_PER_PASSAGE - 1, last) + width - 1
                raw = self._texts.data[
                    words.starts[start] : words.ends[final_word]
                ].tobytes()
                passage = b" ".join(raw.translate(_NON_WORD_TO_SPACE).split())
                yield row, (fingerprint, width, start - words.offsets[row], passage)
