"""DuckDB reference queries for the reports in :mod:`tableloupe.reports.associations`."""

from collections.abc import Sequence

from tableloupe.reports.shared_sql import (
    CENTRAL_AIR_FENCES,
    FINITE_PRICE_HOUSES,
    HOUSE_CATEGORICAL_COLUMNS,
    HOUSE_NUMERIC_COLUMNS,
    ITEM_COLUMNS,
    PRICED,
    cells,
    corr,
    finite,
)

_PAIRS = f"(SELECT neighborhood, central_air, sale_price AS y, {cells(HOUSE_NUMERIC_COLUMNS, finite)} FROM {FINITE_PRICE_HOUSES})"


def _correlation_matrix_sql(table: str, names: Sequence[str]) -> str:
    return f"""
        SELECT column_x, column_y, {corr("x", "y")} AS corr, count(x + y) AS n_pairs
        FROM (SELECT column_x, x, unnest({list(names)}) AS column_y, unnest(row_values) AS y
              FROM (SELECT row_values, unnest({list(names)}) AS column_x, unnest(row_values) AS x
                    FROM (SELECT [{", ".join(map(finite, names))}] AS row_values FROM {table})))
        GROUP BY ALL"""


PRICE_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY corr NULLS LAST, column_name) AS position
    FROM (SELECT column_name, {corr("x", "y")} AS corr, count(x) AS n_pairs FROM {_PAIRS} GROUP BY ALL)"""

PRICE_CORRELATIONS_PER_NEIGHBORHOOD = f"""
    SELECT neighborhood, column_name, {corr("x", "y")} AS corr, count(x) AS n_pairs
    FROM {_PAIRS} WHERE neighborhood IS NOT NULL AND column_name <> 'sale_price' GROUP BY ALL"""

PRICE_CORRELATIONS_WITHOUT_OUTLIERS = f"""
    SELECT column_name, count(x) AS n_all, {corr("x", "y")} AS corr_all,
           count(x_inner) AS n_inner, {corr("x_inner", "y")} AS corr_inner
    FROM (SELECT *, if(y < lower_fence OR y > upper_fence, NULL, x) AS x_inner
          FROM {_PAIRS} LEFT JOIN ({CENTRAL_AIR_FENCES}) USING (central_air))
    WHERE column_name <> 'sale_price' GROUP BY ALL"""

PRICE_RANK_CORRELATIONS = f"""
    SELECT column_name, {corr("x_rank", "y_rank")} AS rank_corr, count(x_rank) AS n_pairs
    FROM (SELECT column_name,
                 if(x IS NULL, NULL, (rank() OVER by_x + count(*) OVER by_x) / 2) AS x_rank,
                 (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
          FROM {_PAIRS}
          WINDOW by_x AS (PARTITION BY column_name, x IS NULL ORDER BY x),
                 by_y AS (PARTITION BY column_name, x IS NULL ORDER BY y))
    WHERE column_name <> 'sale_price' GROUP BY ALL"""

PRICE_PER_DECILE = f"""
    SELECT column_name, 1 + 10 * smaller // m AS decile, count(*) AS n, min(x) AS min_value, max(x) AS max_value,
           avg(y) AS mean_price
    FROM (SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x) - 1 AS smaller,
                 count(*) OVER (PARTITION BY column_name) AS m
          FROM {_PAIRS} WHERE x IS NOT NULL AND column_name NOT IN ('house_id', 'sale_price', 'has_pool'))
    GROUP BY ALL"""

PRICE_VARIANCE_PER_CODE = f"""
    SELECT column_name, count(x) AS n, count(DISTINCT x) AS n_categories,
           if(min(y) < max(y), sum((own - overall) ** 2) / sum((y - overall) ** 2), NULL) AS eta_squared
    FROM (SELECT *, avg(y) OVER (PARTITION BY column_name, x) AS own, avg(y) OVER (PARTITION BY column_name) AS overall
          FROM (SELECT *, if(x IS NULL, NULL, sale_price) AS y
                FROM (SELECT sale_price, {cells(HOUSE_CATEGORICAL_COLUMNS)} FROM {FINITE_PRICE_HOUSES})))
    GROUP BY ALL"""

CODE_ASSOCIATIONS = f"""
    WITH codes AS MATERIALIZED (
        SELECT row_no, {cells(HOUSE_CATEGORICAL_COLUMNS, but=["block_code"])}
        FROM (SELECT *, row_number() OVER () AS row_no FROM houses)),
    observed AS (
        SELECT a.column_name AS column_x, b.column_name AS column_y, a.x, b.x AS y, count(*) AS n
        FROM codes a JOIN codes b ON a.row_no = b.row_no AND a.column_name < b.column_name
        WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
    SELECT column_x, column_y, sum(n)::BIGINT AS n_pairs,
           sqrt(greatest(sum(n * n / margins) - 1, 0) / nullif(least(count(DISTINCT x), count(DISTINCT y)) - 1, 0))
               AS cramers_v
    FROM (SELECT *, sum(n) OVER (PARTITION BY column_x, column_y, x) * sum(n) OVER (PARTITION BY column_x, column_y, y)
                        AS margins
          FROM observed)
    GROUP BY column_x, column_y"""

HOUSE_CORRELATION_MATRIX = _correlation_matrix_sql(PRICED, HOUSE_NUMERIC_COLUMNS)

INSPECTION_CORRELATION_PAIRS = f"""
    SELECT * FROM ({_correlation_matrix_sql("house_inspections", ["inspection_id", "house_id", *ITEM_COLUMNS])}) WHERE column_x < column_y"""

REDUNDANT_ITEMS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT column_x, column_y FROM ({_correlation_matrix_sql("house_inspections", ITEM_COLUMNS)})
        WHERE abs(corr) >= 0.8 OR column_x = column_y),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT reached.column_x, links.column_y FROM reached JOIN links ON reached.column_y = links.column_x)
    SELECT column_x AS column_name, min(column_y) AS group_name, count(*) AS group_size,
           (SELECT count(*) - 1 FROM links WHERE links.column_x = reached.column_x) AS n_links
    FROM reached GROUP BY column_x"""

ITEM_PRICE_CORRELATIONS = f"""
    WITH latest AS (
        SELECT * FROM house_inspections
        QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY inspected_at DESC, inspection_id DESC) = 1),
    prices AS (SELECT house_id, avg(sale_price) AS y FROM {FINITE_PRICE_HOUSES} GROUP BY ALL)
    SELECT column_name, {corr("x", "y")} AS corr, count(x + y) AS n_pairs
    FROM (SELECT y, {cells(ITEM_COLUMNS, finite)} FROM latest LEFT JOIN prices USING (house_id)) GROUP BY ALL"""
