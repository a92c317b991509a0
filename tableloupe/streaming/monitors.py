"""Streaming profiles and alerts. Each function starts a query that writes to the given job's table.

``key`` is the deduplication key: rows that share it are redelivered duplicates. Filters run before
deduplication, so only the keys of relevant rows are kept in state.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count_if, expr, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tableloupe.functions.bins import Bins
from tableloupe.functions.cells import all_finite, is_present, number
from tableloupe.functions.columns import column, make_unique_name, quoted
from tableloupe.operators.boxes import BoxPlot, Fences
from tableloupe.operators.correlation import correlations_from_moments, target_moments
from tableloupe.operators.histograms import histogram
from tableloupe.operators.missing import missing_count_aggregates, rank_missing_counts
from tableloupe.plans.small import create_small_df
from tableloupe.streaming.job import StreamJob, deduplicate_stream


@dataclass(frozen=True)
class EventTimeConfig:
    """The event-time and arrival-time columns, the lateness threshold in hours, and the event-date output column."""

    happened_at: str
    received_at: str
    late_after_hours: int = 720
    day: str = "day"


def track_missing(job: StreamJob, df: DataFrame) -> StreamingQuery:
    """Publish a ranked missing-value report over all rows, including duplicates. The state is a single row."""
    return job.publish(
        df.agg(*missing_count_aggregates(df, df.columns)),
        lambda totals_df: rank_missing_counts(totals_df, df.columns),
    )


def track_correlations(
    job: StreamJob, df: DataFrame, key: str, target: str, names: Sequence[str]
) -> StreamingQuery:
    """Publish each named column's correlation with the target as ``corr`` and ``n_pairs``."""
    deduped_df = deduplicate_stream(
        _select_columns(df, key, target, *names).filter(all_finite(df, target)), key
    )
    return job.publish(
        target_moments(deduped_df, target, names),
        lambda moments: correlations_from_moments(moments, names),
    )


def track_histogram(
    job: StreamJob,
    df: DataFrame,
    key: str,
    name: str,
    history: DataFrame,
    bins: int = 60,
) -> StreamingQuery:
    """Publish ``n_history`` and ``n_stream`` per ``bin`` of the historical histogram of a column's finite values.

    Values below the historical range go in underflow bin -1, and values above it in an overflow bin after the last.
    """
    baseline = sorted(
        job.baseline(
            lambda: histogram(history.filter(all_finite(history, name)), name, bins)
        ).collect()
    )
    bin_spec = Bins(baseline[0].lower_edge, baseline[-1].upper_edge, len(baseline))
    history_counts = [
        (-1, 0),
        *((row.bin, row.n) for row in baseline),
        (bin_spec.count, 0),
    ]

    deduped_df = deduplicate_stream(
        _select_columns(df, key, name).filter(all_finite(df, name)), key
    )
    value = col("value")
    bin_no = (
        when(value < bin_spec.low, -1)
        .when(value > bin_spec.high, bin_spec.count)
        .otherwise(col("bin"))
    )
    counts_df = (
        bin_spec.assign(
            deduped_df.select(number(deduped_df, name).alias("value")), "value"
        )
        .groupBy(bin_no.alias("bin"))
        .count()
    )

    def join_history_counts(stream_counts_df: DataFrame) -> DataFrame:
        all_bins_df = create_small_df(
            stream_counts_df.sparkSession, history_counts, "bin long, n_history long"
        )
        joined_df = all_bins_df.join(broadcast(stream_counts_df), "bin", "left")
        return joined_df.select(
            "bin", "n_history", zeroifnull("count").alias("n_stream")
        )

    return job.publish(counts_df, join_history_counts)


def track_daily_means(
    job: StreamJob,
    df: DataFrame,
    key: str,
    by: str,
    means: Mapping[str, str],
    times: EventTimeConfig,
) -> StreamingQuery:
    """Upsert the on-time count ``n``, the late count ``n_late`` and the requested means per day and group.

    ``means`` maps output names to input columns. Late rows are counted regardless of age but excluded from the means.
    Rows may arrive out of order, and a batch writes only the days and groups that it changes.
    """
    valid_df = df.filter(is_present(df, by) & is_present(df, times.happened_at))
    projected_df = _select_columns(
        valid_df, key, by, times.happened_at, times.received_at, *means.values()
    )
    deduped_df = deduplicate_stream(projected_df, key)
    event_time = column(deduped_df, times.happened_at)
    is_late = column(deduped_df, times.received_at) > event_time + expr(
        f"INTERVAL {times.late_after_hours:d} HOURS"
    )
    daily_df = deduped_df.groupBy(
        event_time.cast("date").alias(times.day), column(deduped_df, by)
    ).agg(
        count_if(~is_late).alias("n"),
        count_if(is_late).alias("n_late"),
        *(
            avg(when(~is_late, number(deduped_df, name))).alias(alias)
            for alias, name in means.items()
        ),
    )
    return job.revise(daily_df, times.day, by)


def announce_matches(
    job: StreamJob,
    df: DataFrame,
    key: str,
    condition: Column,
    output_cols: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append deduplicated rows matching ``condition``, keeping the key and ``output_cols`` (default: all columns)."""
    matched_df = _select_columns(
        df.filter(condition), key, *(df.columns if output_cols is None else output_cols)
    )
    return job.append(deduplicate_stream(matched_df, key))


def announce_outliers(
    job: StreamJob,
    df: DataFrame,
    key: str,
    name: str,
    by: str,
    history: DataFrame,
    iqr_multiplier: float = 1.5,
) -> StreamingQuery:
    """Append deduplicated rows outside their group's historical box-plot fences, adding ``side`` and ``fence``."""
    fences = Fences(
        job.baseline(lambda: BoxPlot(history, name, by, iqr_multiplier).fences.table)
    )
    rename_map = {
        f"__{col_name}": make_unique_name(col_name, df.columns)
        for col_name in ("side", "fence")
    }
    return job.append(
        deduplicate_stream(
            fences.outliers(df, name, by).withColumnsRenamed(rename_map), key
        )
    )


def _select_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*map(quoted, dict.fromkeys(names)))
