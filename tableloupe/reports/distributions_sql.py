"""DuckDB reference queries for the reports in :mod:`tableloupe.reports.distributions`."""

from tableloupe.reports.associations_sql import PRICE_CORRELATIONS
from tableloupe.reports.rows_sql import EXPENSIVE_HOUSES_WITH_AIR
from tableloupe.reports.shared_sql import (
    CENTRAL_AIR_FENCES,
    FINITE_PRICE_HOUSES,
    HOUSE_CATEGORICAL_COLUMNS,
    HOUSE_NUMERIC_COLUMNS,
    IN_BIN,
    PRICED,
    bin_edges_sql,
    cells,
    fences,
    finite,
    missing,
    number,
)


def _box_stats_sql(relation: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, n, q1, median, q3,
               least(min(x) FILTER (x >= lower_fence), q1) AS lower_whisker,
               greatest(max(x) FILTER (x <= upper_fence), q3) AS upper_whisker,
               count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
        FROM {relation} JOIN ({fences(relation, group_keys)}) USING ({group_keys})
        GROUP BY {group_keys}, n, q1, median, q3"""


PRICE_HISTOGRAM = f"""
    WITH prices AS (SELECT sale_price AS x FROM {PRICED})
    SELECT bin, lower_edge, upper_edge, count(x) AS n
    FROM ({bin_edges_sql("prices")}) LEFT JOIN prices ON {IN_BIN} GROUP BY ALL"""

PRICE_HISTOGRAM_PER_ZONE = f"""
    WITH prices AS (SELECT ms_zoning, sale_price AS x FROM {FINITE_PRICE_HOUSES} WHERE ms_zoning IS NOT NULL),
    zone_bins AS (SELECT ms_zoning, count(*) AS total, unnest(range(60)) AS bin FROM prices GROUP BY ms_zoning)
    SELECT zone_bins.ms_zoning, bin, lower_edge, upper_edge, count(x) AS n, count(x) / max(total) * 100 AS zone_pct
    FROM zone_bins JOIN ({bin_edges_sql("prices")}) USING (bin)
         LEFT JOIN prices ON zone_bins.ms_zoning = prices.ms_zoning AND {IN_BIN}
    GROUP BY ALL"""

NUMERIC_HISTOGRAMS = f"""
    WITH measures AS (SELECT {cells(HOUSE_NUMERIC_COLUMNS, finite)} FROM houses)
    SELECT edges.column_name, bin, lower_edge, upper_edge, count(x) AS n
    FROM ({bin_edges_sql("measures", "column_name")}) AS edges
         LEFT JOIN measures ON edges.column_name = measures.column_name AND {IN_BIN}
    GROUP BY ALL"""

AREA_PRICE_GRID = f"""
    WITH points AS (SELECT living_area::DOUBLE AS area, sale_price FROM {FINITE_PRICE_HOUSES} WHERE area IS NOT NULL)
    SELECT a.bin AS area_bin, p.bin AS price_bin, a.lower_edge AS area_from, p.lower_edge AS price_from, count(*) AS n
    FROM points
         ASOF JOIN ({bin_edges_sql("(SELECT area AS x FROM points)")}) AS a ON area >= a.lower_edge
         ASOF JOIN ({bin_edges_sql("(SELECT sale_price AS x FROM points)")}) AS p ON sale_price >= p.lower_edge
    GROUP BY ALL"""

PRICE_BOX_PER_AIR = _box_stats_sql(
    f"(SELECT central_air, sale_price AS x FROM {FINITE_PRICE_HOUSES})", "central_air"
)

PRICE_OUTLIERS = f"""
    SELECT priced.*, if(sale_price < lower_fence, 'low', 'high') AS side
    FROM {FINITE_PRICE_HOUSES} AS priced JOIN ({CENTRAL_AIR_FENCES}) USING (central_air)
    WHERE sale_price NOT BETWEEN lower_fence AND upper_fence"""

PRICE_BOX_PER_LOCATION = _box_stats_sql(
    f"""(SELECT column_name, x AS category, sale_price AS x
         FROM (SELECT sale_price, {cells(["ms_zoning", "neighborhood", "block_code"])} FROM {FINITE_PRICE_HOUSES}))""",
    "column_name, category",
)

NUMERIC_OUTLIER_COUNTS = f"""
    WITH measures AS (SELECT {cells(HOUSE_NUMERIC_COLUMNS, finite, but=["has_pool"])} FROM houses)
    SELECT column_name, n, lower_fence, upper_fence,
           count(*) FILTER (x < lower_fence) AS n_low, count(*) FILTER (x > upper_fence) AS n_high
    FROM measures JOIN ({fences("measures", "column_name")}) USING (column_name) GROUP BY ALL"""

TRIMMED_PRICES = f"""
    WITH RECURSIVE passes AS (
        SELECT neighborhood, count(*) AS n_start, 0::BIGINT AS n_rounds, list(sale_price) AS kept
        FROM {FINITE_PRICE_HOUSES} WHERE neighborhood IS NOT NULL GROUP BY neighborhood
        UNION ALL
        SELECT neighborhood, n_start, n_rounds + 1, inner_prices
        FROM (SELECT *, [x FOR x IN kept IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inner_prices
              FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                           list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM passes))
        WHERE len(inner_prices) < len(kept))
    SELECT neighborhood, n_start, len(kept) AS n_kept, n_rounds,
           list_min(kept) AS min_price, list_max(kept) AS max_price, list_avg(kept) AS mean_price
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY neighborhood)"""

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(v) AS n, count(*) - count(x) AS n_missing, count(x) - count(v) AS n_infinite,
           avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT *, {finite("x")} AS v FROM (SELECT {cells(HOUSE_NUMERIC_COLUMNS, number)} FROM houses)) GROUP BY ALL"""

ZONE_MEANS = f"""
    SELECT ms_zoning, {", ".join(f"{number(f'avg({number(name)})')} AS {name}" for name in HOUSE_NUMERIC_COLUMNS)}
    FROM {PRICED} WHERE ms_zoning IS NOT NULL GROUP BY ms_zoning"""

PRICE_PER_CODE = f"""
    SELECT column_name, x AS category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM houses) * 100 AS row_pct,
           count(y) AS n_priced, avg(y) AS mean_price
    FROM (SELECT {finite("sale_price")} AS y, {cells(HOUSE_CATEGORICAL_COLUMNS)} FROM houses)
    WHERE x IS NOT NULL GROUP BY column_name, x"""

MISSPELLED_CODES = f"""
    SELECT *, first(spelling) OVER usual_first AS usual_spelling, first(n_rows) OVER usual_first AS n_usual
    FROM (SELECT column_name, x AS spelling, count(*) AS n_rows
          FROM (SELECT {cells(HOUSE_CATEGORICAL_COLUMNS)} FROM houses) GROUP BY ALL)
    WINDOW usual_first AS (
        PARTITION BY column_name, lower(nfc_normalize(trim(spelling))) ORDER BY n_rows DESC, spelling)
    QUALIFY spelling <> usual_spelling"""

EXPENSIVE_SHARE = f"""
    SELECT ['cell', 'zone', 'air', 'total'][grouping(zone_code, air_code) + 1] AS level,
           coalesce(zone_code, '') AS ms_zoning, coalesce(air_code, '') AS central_air,
           count(*) AS n, avg(sale_price) AS mean_price, count(*) FILTER (sale_price > 600000) AS n_expensive,
           n_expensive / n * 100 AS expensive_pct
    FROM (SELECT ms_zoning AS zone_code, central_air AS air_code, sale_price FROM {FINITE_PRICE_HOUSES})
    WHERE zone_code IS NOT NULL AND air_code IS NOT NULL
    GROUP BY CUBE (zone_code, air_code) HAVING n > 0"""

_SHARED_NUMERIC_COLUMNS = [
    "house_id",
    "lot_area",
    "lot_frontage",
    "living_area",
    "year_built",
    "quality",
    "has_pool",
]
LISTINGS_VS_SALES = f"""
    WITH measures AS (
        SELECT *, {finite("x")} AS v
        FROM (SELECT true AS sold, {cells(_SHARED_NUMERIC_COLUMNS, number)} FROM houses
              UNION ALL SELECT false, {cells(_SHARED_NUMERIC_COLUMNS, number)} FROM house_listings))
    SELECT column_name,
           avg((x IS NULL)::INT) FILTER (sold) * 100 AS houses_missing_pct,
           avg((x IS NULL)::INT) FILTER (NOT sold) * 100 AS listings_missing_pct,
           avg(v) FILTER (sold) AS houses_mean, avg(v) FILTER (NOT sold) AS listings_mean,
           max(abs(sold_share - listed_share)) AS ks_distance
    FROM (SELECT *,
                 count(v) FILTER (sold) OVER so_far / nullif(count(v) FILTER (sold) OVER whole, 0) AS sold_share,
                 count(v) FILTER (NOT sold) OVER so_far / nullif(count(v) FILTER (NOT sold) OVER whole, 0)
                     AS listed_share
          FROM measures WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY v))
    GROUP BY ALL"""

_BOX_STAT_COLUMNS = [
    "n",
    "q1",
    "median",
    "q3",
    "lower_whisker",
    "upper_whisker",
    "n_outliers",
]
PRICE_STUDY = f"""
    SELECT 'loaded' AS section, '' AS category, 'rows' AS item, count(*)::DOUBLE AS value FROM houses
    UNION ALL SELECT 'loaded', '', 'unpriced', count(*) FROM houses WHERE {missing("sale_price")}
    UNION ALL SELECT 'priced', '', 'rows', count(*) FROM {PRICED}
    UNION ALL SELECT unnest(['loaded', 'priced']), '', 'columns', count(*) FROM (DESCRIBE houses)
    UNION ALL SELECT 'histogram', '', bin::VARCHAR, n FROM ({PRICE_HISTOGRAM})
    UNION ALL SELECT 'corr', '', column_name, corr FROM ({PRICE_CORRELATIONS})
    UNION ALL SELECT 'box', central_air, {cells(_BOX_STAT_COLUMNS, number)} FROM ({PRICE_BOX_PER_AIR})
    UNION ALL SELECT 'expensive', '', 'rows', count(*) FROM ({EXPENSIVE_HOUSES_WITH_AIR})
    UNION ALL SELECT 'mean', ms_zoning, {cells(HOUSE_NUMERIC_COLUMNS)} FROM ({ZONE_MEANS})"""
