"""DuckDB reference queries for the reports in :mod:`tableloupe.reports.gaps`."""

from tableloupe.reports.shared_sql import (
    FINITE_PRICE_HOUSES,
    HOUSE_COLUMNS,
    HOUSE_NUMERIC_COLUMNS,
    INSPECTION_COLUMNS,
    cells,
    finite,
    missing,
    number,
)

HOUSE_MISSING_FLAGS = f"""
    SELECT house_id, {", ".join(f"{missing(name)} AS {name}" for name in HOUSE_COLUMNS[1:])} FROM houses"""

MISSING_PRICE_COUNT = (
    f"SELECT count(*) AS missing_count FROM houses WHERE {missing('sale_price')}"
)

INSPECTION_MISSING_COUNTS = f"""
    SELECT column_name, count(*) FILTER (x) AS missing_count, count(*) AS n_rows
    FROM (SELECT {cells(INSPECTION_COLUMNS, missing)} FROM house_inspections) GROUP BY ALL"""

INSPECTION_COLUMNS_WITH_MISSING = f"SELECT * EXCLUDE (n_rows) FROM ({INSPECTION_MISSING_COUNTS}) WHERE missing_count > 0"

HOUSE_MISSING_COUNTS = f"""
    SELECT column_name, count(*) FILTER (x) AS missing_count
    FROM (SELECT {cells(HOUSE_COLUMNS, missing)} FROM houses) GROUP BY ALL"""

HOUSE_MISSING_REPORT = f"""
    SELECT *, missing_count / (SELECT count(*) FROM houses) * 100 AS missing_pct,
           row_number() OVER (ORDER BY missing_count DESC, column_name) AS position
    FROM ({HOUSE_MISSING_COUNTS}) WHERE missing_count > 0"""

MISSING_REPORT_PER_AGENCY = f"""
    SELECT *, row_number() OVER (PARTITION BY agency ORDER BY missing_count DESC, column_name) AS position
    FROM (SELECT agency, column_name, count(*) FILTER (x) AS missing_count, avg(x::INT) * 100 AS missing_pct
          FROM (SELECT agency, {cells(HOUSE_COLUMNS, missing)} FROM houses) GROUP BY ALL)
    WHERE agency IS NOT NULL AND missing_count > 0"""

_MISSING_COLUMN_EXPRS = ", ".join(
    f"if({missing(name)}, '{name}', NULL)" for name in sorted(HOUSE_COLUMNS)
)
HOUSE_MISSING_PATTERNS = f"""
    SELECT pattern, n_missing, count(*) AS n_rows, count(*) / (SELECT count(*) FROM houses) * 100 AS row_pct
    FROM (SELECT concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS pattern, list_count([{_MISSING_COLUMN_EXPRS}]) AS n_missing FROM houses)
    GROUP BY pattern, n_missing"""

ITEM_MISSING_COOCCURRENCE = f"""
    WITH gaps AS (
        SELECT *, count(*) OVER (PARTITION BY column_name) AS n
        FROM (SELECT inspection_id, {cells(INSPECTION_COLUMNS, missing)} FROM house_inspections) WHERE x)
    SELECT a.column_name AS column_x, b.column_name AS column_y, count(*) AS n_both, a.n + b.n - n_both AS n_either,
           n_both / n_either AS overlap
    FROM gaps a JOIN gaps b ON a.inspection_id = b.inspection_id AND a.column_name < b.column_name
    GROUP BY a.column_name, b.column_name, a.n, b.n"""

PRICE_BY_MISSINGNESS = f"""
    SELECT column_name, count(*) FILTER (x) AS n_missing, count(*) FILTER (NOT x) AS n_present,
           avg(sale_price) FILTER (x) AS mean_price_missing, avg(sale_price) FILTER (NOT x) AS mean_price_present
    FROM (SELECT sale_price, {cells(HOUSE_COLUMNS, missing, but=["sale_price"])} FROM {FINITE_PRICE_HOUSES})
    GROUP BY ALL"""

UNPRICED_ROWS_BIAS = f"""
    SELECT column_name, count(x) FILTER (NOT dropped) AS n_kept, count(x) FILTER (dropped) AS n_dropped,
           avg(x) FILTER (NOT dropped) AS mean_kept, avg(x) FILTER (dropped) AS mean_dropped,
           if(min(x) < max(x), (mean_dropped - mean_kept) / stddev_samp(x), NULL) AS std_diff
    FROM (SELECT {missing("sale_price")} AS dropped, {cells(HOUSE_NUMERIC_COLUMNS, finite, but=["sale_price"])} FROM houses)
    GROUP BY column_name"""

FILLED_FRONTAGE = f"""
    SELECT house_id, neighborhood, coalesce(own, nearby, overall) AS lot_frontage,
           CASE WHEN own IS NOT NULL THEN 'own' WHEN nearby IS NOT NULL THEN 'neighborhood'
                WHEN overall IS NOT NULL THEN 'table' ELSE 'none' END AS filled_from
    FROM (SELECT house_id, neighborhood, {number("lot_frontage")} AS own, median(x) OVER () AS overall,
                 if(neighborhood IS NULL, NULL, median(x) OVER (PARTITION BY neighborhood)) AS nearby
          FROM (SELECT *, {finite("lot_frontage")} AS x FROM houses))"""

COMPLETE_HOUSES_DROP_STATS = f"""
    WITH flags AS (
        SELECT *, avg(x::INT) OVER (PARTITION BY column_name) <= 0.5 AS is_kept
        FROM (SELECT row_no, {cells(HOUSE_COLUMNS, missing)}
              FROM (SELECT *, row_number() OVER () AS row_no FROM houses)))
    SELECT column_name, count(*) FILTER (x) AS missing_count, is_kept,
           count(*) FILTER (x AND is_kept AND n_gaps = 1) AS n_sole_gap, count(*) FILTER (n_gaps = 0) AS n_rows_written
    FROM (SELECT *, sum((x AND is_kept)::INT) OVER (PARTITION BY row_no) AS n_gaps FROM flags) GROUP BY ALL"""
