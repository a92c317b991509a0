"""Tests that every report expressible in SQL matches its DuckDB reference query."""

import pytest

from tableloupe import limits
from tableloupe.reports import (
    associations,
    associations_sql,
    distributions,
    distributions_sql,
    gaps,
    gaps_sql,
    rows,
    rows_sql,
)
from tableloupe.session import settings
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    distributions.price_study: distributions_sql.PRICE_STUDY,
    rows.prices: rows_sql.PRICES,
    rows.house_count: rows_sql.HOUSE_COUNT,
    rows.priced_shape: rows_sql.PRICED_SHAPE,
    rows.first_houses: rows_sql.FIRST_HOUSES,
    rows.price_against_threshold: rows_sql.PRICE_PCT_OF_THRESHOLD,
    rows.priced_houses: rows_sql.PRICED_HOUSES,
    rows.expensive_houses: rows_sql.EXPENSIVE_HOUSES,
    rows.houses_with_air: rows_sql.HOUSES_WITH_AIR,
    rows.expensive_houses_with_air: rows_sql.EXPENSIVE_HOUSES_WITH_AIR,
    rows.filter_flags: rows_sql.FILTER_FLAGS,
    rows.price_shares: rows_sql.PRICE_SHARES,
    rows.cheapest_first: rows_sql.CHEAPEST_FIRST,
    rows.widest_frontage_first: rows_sql.WIDEST_FRONTAGE_FIRST,
    rows.houses_and_listings: rows_sql.HOUSES_AND_LISTINGS,
    rows.top_sales_per_neighborhood: rows_sql.TOP_SALES_PER_NEIGHBORHOOD,
    rows.repeated_houses: rows_sql.DUPLICATE_HOUSES,
    gaps.house_gap_flags: gaps_sql.HOUSE_MISSING_FLAGS,
    gaps.unpriced_count: gaps_sql.MISSING_PRICE_COUNT,
    gaps.inspection_gap_counts: gaps_sql.INSPECTION_MISSING_COUNTS,
    gaps.house_gap_counts: gaps_sql.HOUSE_MISSING_COUNTS,
    gaps.inspection_columns_with_gaps: gaps_sql.INSPECTION_COLUMNS_WITH_MISSING,
    gaps.house_gap_report: gaps_sql.HOUSE_MISSING_REPORT,
    gaps.gap_report_per_agency: gaps_sql.MISSING_REPORT_PER_AGENCY,
    gaps.house_gap_patterns: gaps_sql.HOUSE_MISSING_PATTERNS,
    gaps.items_skipped_together: gaps_sql.ITEM_MISSING_COOCCURRENCE,
    gaps.price_with_and_without_gaps: gaps_sql.PRICE_BY_MISSINGNESS,
    gaps.unpriced_rows_bias: gaps_sql.UNPRICED_ROWS_BIAS,
    gaps.filled_frontage: gaps_sql.FILLED_FRONTAGE,
    gaps.try_complete_houses: gaps_sql.COMPLETE_HOUSES_DROP_STATS,
    distributions.price_histogram: distributions_sql.PRICE_HISTOGRAM,
    distributions.price_histogram_per_zone: distributions_sql.PRICE_HISTOGRAM_PER_ZONE,
    distributions.measure_histograms: distributions_sql.NUMERIC_HISTOGRAMS,
    distributions.area_price_grid: distributions_sql.AREA_PRICE_GRID,
    distributions.price_box_per_air: distributions_sql.PRICE_BOX_PER_AIR,
    distributions.price_outliers: distributions_sql.PRICE_OUTLIERS,
    distributions.price_box_per_place: distributions_sql.PRICE_BOX_PER_LOCATION,
    distributions.measure_outlier_counts: distributions_sql.NUMERIC_OUTLIER_COUNTS,
    distributions.trimmed_prices: distributions_sql.TRIMMED_PRICES,
    distributions.measure_summary: distributions_sql.NUMERIC_SUMMARY,
    distributions.zone_means: distributions_sql.ZONE_MEANS,
    distributions.price_per_code: distributions_sql.PRICE_PER_CODE,
    distributions.misspelled_codes: distributions_sql.MISSPELLED_CODES,
    distributions.expensive_share: distributions_sql.EXPENSIVE_SHARE,
    distributions.listings_against_sales: distributions_sql.LISTINGS_VS_SALES,
    associations.price_correlations: associations_sql.PRICE_CORRELATIONS,
    associations.price_correlations_per_neighborhood: associations_sql.PRICE_CORRELATIONS_PER_NEIGHBORHOOD,
    associations.price_correlations_without_outliers: associations_sql.PRICE_CORRELATIONS_WITHOUT_OUTLIERS,
    associations.price_rank_correlations: associations_sql.PRICE_RANK_CORRELATIONS,
    associations.price_per_decile: associations_sql.PRICE_PER_DECILE,
    associations.price_variance_per_code: associations_sql.PRICE_VARIANCE_PER_CODE,
    associations.code_associations: associations_sql.CODE_ASSOCIATIONS,
    associations.house_correlation_matrix: associations_sql.HOUSE_CORRELATION_MATRIX,
    associations.inspection_correlation_pairs: associations_sql.INSPECTION_CORRELATION_PAIRS,
    associations.redundant_items: associations_sql.REDUNDANT_ITEMS,
    associations.item_price_correlations: associations_sql.ITEM_PRICE_CORRELATIONS,
}

# One inspection column has values near 1e8 with low variance, so its correlations are accurate to about eight digits.
TOLERANCES = {
    associations.inspection_correlation_pairs: 1e-7,
    associations.item_price_correlations: 1e-7,
}

SIZE_DEPENDENT_REPORTS = [
    rows.price_shares,
    rows.repeated_houses,
    gaps.filled_frontage,
    distributions.price_box_per_air,
    distributions.price_outliers,
    distributions.price_box_per_place,
    distributions.measure_outlier_counts,
    distributions.measure_summary,
    distributions.trimmed_prices,
    distributions.listings_against_sales,
    associations.price_correlations_without_outliers,
    associations.price_rank_correlations,
    associations.price_per_decile,
    associations.code_associations,
]


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, report):
    folder = data_dir / "sf0.01"
    assert_matches_sql(
        report(spark, str(folder)),
        REFERENCE_SQL[report],
        folder,
        TOLERANCES.get(report, 1e-9),
    )


@pytest.mark.parametrize("report", SIZE_DEPENDENT_REPORTS)
def test_report_matches_sql_with_large_table_plan(spark, data_dir, report):
    folder = data_dir / "sf0.01"
    with settings(spark, {limits.BROADCAST_BYTES.key: 300, limits.TASK_ROWS.key: 400}):
        assert_matches_sql(report(spark, str(folder)), REFERENCE_SQL[report], folder)
