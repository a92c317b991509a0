"""End-to-end exploratory analysis of one target column, from a typed table or a folder of CSV files."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tableloupe.functions.bins import Bins
from tableloupe.functions.cells import number
from tableloupe.functions.columns import (
    column,
    lookup_column_name,
    require_numeric,
    get_column_type,
)
from tableloupe.functions.predicates import equal_to, greater_than
from tableloupe.operators.boxes import BOX_STAT_NAMES, BoxPlot
from tableloupe.operators.correlation import corr_with_target
from tableloupe.operators.histograms import histogram_with_bins
from tableloupe.operators.missing import (
    drop_missing,
    summarize_drop_missing,
    missing_counts,
    missing_report,
)
from tableloupe.operators.reshape import melt
from tableloupe.operators.rows import head
from tableloupe.operators.summaries import group_mean
from tableloupe.plans.checkpoints import checkpoint, materialize_parquet
from tableloupe.sources import csv_audit
from tableloupe.sources.csv_folder import LINEAGE_COLUMNS, CsvFolder

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class StudyPlan:
    """Configuration for a study.

    The box plot of ``target`` is grouped by ``box_by`` and the means are grouped by ``mean_by``. Selected rows have
    a target strictly greater than ``above`` and equal the ``matching`` values in other columns.
    """

    target: str
    box_by: str
    mean_by: str
    above: float
    matching: Mapping[str, str | float | bool] = field(default_factory=dict)
    bins: int = 60


class Study:
    """The results of a study, each a DataFrame built lazily on first access.

    The preview, sizes and missing-value statistics cover all rows. Other results exclude rows with a missing target.
    """

    RESULTS = (
        "preview",
        "missing_counts",
        "missing_report",
        "sizes",
        "histogram",
        "correlations",
        "box_stats",
        "box_outliers",
        "selected_rows",
        "group_means",
    )

    def __init__(self, table: DataFrame, plan: StudyPlan):
        require_numeric(table, plan.target)
        for name in (plan.box_by, plan.mean_by, *plan.matching):
            get_column_type(table, name)
        self.table, self.plan = table, plan

    @property
    def kept_rows(self) -> DataFrame:
        return drop_missing(self.table, self.plan.target)

    @cached_property
    def preview(self) -> DataFrame:
        return head(self.table, _PREVIEW_ROWS)

    @cached_property
    def missing_counts(self) -> DataFrame:
        return missing_counts(self.table)

    @cached_property
    def missing_report(self) -> DataFrame:
        return missing_report(self.table)

    @cached_property
    def sizes(self) -> DataFrame:
        return self._totals.drop("low", "high", "n_selected")

    @cached_property
    def histogram(self) -> DataFrame:
        low, high = self._totals.select("low", "high").first()
        return histogram_with_bins(
            self.table, self.plan.target, Bins.spanning(low, high, self.plan.bins)
        )

    @cached_property
    def correlations(self) -> DataFrame:
        return corr_with_target(self.table, self.plan.target)

    @cached_property
    def box_stats(self) -> DataFrame:
        return self._box_plot.stats()

    @cached_property
    def box_outliers(self) -> DataFrame:
        return self._box_plot.outliers()

    @cached_property
    def selected_rows(self) -> DataFrame:
        return self.table.filter(self._is_selected)

    @cached_property
    def group_means(self) -> DataFrame:
        return group_mean(self.kept_rows, self.plan.mean_by)

    @property
    def _is_selected(self) -> Column:
        condition = greater_than(self.table, self.plan.target, self.plan.above)
        for name, value in self.plan.matching.items():
            condition &= equal_to(self.table, name, value)
        return condition

    @cached_property
    def _totals(self) -> DataFrame:
        """A one-row summary of table sizes, target range and selected row count, computed in a single scan."""
        target = number(self.table, self.plan.target)
        min_max_aggs = F.min(target).alias("low"), F.max(target).alias("high")
        n_selected = count_if(self._is_selected).alias("n_selected")
        return checkpoint(
            summarize_drop_missing(
                self.table, self.plan.target, *min_max_aggs, n_selected
            )
        )

    @cached_property
    def _box_plot(self) -> BoxPlot:
        return BoxPlot(self.table, self.plan.target, self.plan.box_by)

    def results(self) -> dict[str, DataFrame]:
        """Return all results keyed by name, in report order."""
        return {name: getattr(self, name) for name in self.RESULTS}

    def write(self, folder: str | os.PathLike) -> None:
        """Write each result as a Parquet table under its name. Raises if a table already exists."""
        for name, result_df in self.results().items():
            result_df.write.parquet(f"{folder}/{name}")

    def figures(self) -> DataFrame:
        """Return all study metrics in long format: ``section``, ``category``, ``item`` and ``value``.

        The sections are 'loaded' and 'priced' (the size before and after dropping rows with a missing target),
        'histogram', 'corr', 'box', 'expensive' (the number of selected rows) and 'mean'. Only 'box' and 'mean' have
        categories; elsewhere the category is ''.
        """
        sizes_expr = """stack(5,
            'loaded', '', 'rows', rows_before,
            'loaded', '', 'columns', columns_before,
            'loaded', '', 'unpriced', missing_count,
            'priced', '', 'rows', rows_after,
            'priced', '', 'columns', columns_after) AS (section, category, item, value)"""
        sections = [
            self.sizes.selectExpr(sizes_expr),
            _to_section_rows(self.histogram, "histogram", col("bin"), "n"),
            _to_section_rows(self.correlations, "corr", col("column_name"), "corr"),
            _to_category_rows(self.box_stats.toDF("key", *BOX_STAT_NAMES), "box"),
            _to_section_rows(self._totals, "expensive", lit("rows"), "n_selected"),
        ]
        if len(self.group_means.columns) > 1:
            sections.append(_to_category_rows(self.group_means, "mean"))
        return reduce(DataFrame.union, sections)


class FolderStudy(Study):
    """A study of the CSV files in a folder.

    The files are parsed twice: once to infer the schema and count missing values, and once to materialize a Parquet
    copy that all other results read.
    """

    RESULTS = ("files", *Study.RESULTS)

    def __init__(self, source: CsvFolder, plan: StudyPlan):
        super().__init__(source.load(), plan)
        self.source, self.table = source, materialize_parquet(self.table)

    @cached_property
    def files(self) -> DataFrame:
        return self.source.manifest()

    @cached_property
    def preview(self) -> DataFrame:
        types = self.source.profile.types
        records_df = self.source.opening(_PREVIEW_ROWS).numbered_columns(types)
        return (
            head(records_df, _PREVIEW_ROWS, order_by=LINEAGE_COLUMNS)
            .drop(*LINEAGE_COLUMNS)
            .toDF(*types)
        )

    @cached_property
    def missing_counts(self) -> DataFrame:
        return csv_audit.missing_counts(self.source)

    @cached_property
    def missing_report(self) -> DataFrame:
        return csv_audit.missing_report(self.source)

    def figures(self) -> DataFrame:
        """Extend :meth:`Study.figures` with the missing count and percentage for each column with missing values."""
        sections = ("missing_count", "missing_pct")
        missing_dfs = (
            _to_section_rows(self.missing_report, name, col("column_name"), name)
            for name in sections
        )
        return reduce(DataFrame.union, missing_dfs, super().figures())


def study_folder(
    spark: SparkSession,
    folder: str | os.PathLike,
    plan: StudyPlan,
    pattern: str = "*.csv",
) -> FolderStudy:
    """Load and analyze the matching files in a folder. Raises if none match or the plan does not fit their schema."""
    return FolderStudy(CsvFolder(spark, folder, pattern), plan)


def _to_section_rows(
    df: DataFrame, section: str, item: Column, value_col: str
) -> DataFrame:
    return df.select(
        lit(section), lit(""), item.cast("string"), col(value_col).cast("double")
    )


def _to_category_rows(df: DataFrame, section: str) -> DataFrame:
    key, *value_cols = df.columns
    melted_df = melt(df, value_cols, number, category=column(df, key).cast("string"))
    return melted_df.select(
        lit(section), "category", lookup_column_name(value_cols), "value"
    )
