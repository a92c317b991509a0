"""DuckDB reference queries for the reports in :mod:`tableloupe.reports.rows`."""

from tableloupe.reports.shared_sql import (
    FINITE_PRICE_HOUSES,
    HOUSE_COLUMNS,
    PRICED,
    finite,
    missing,
    number,
)

_IS_EXPENSIVE = f"{number('sale_price')} > 600000"
_NAN_TO_NULL_EXPRS = {
    name: f"if({missing(name)}, NULL, {name})" for name in HOUSE_COLUMNS
}

PRICES = "SELECT sale_price FROM houses"

HOUSE_COUNT = "SELECT count(*) AS n_rows FROM houses"

PRICED_SHAPE = f"SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE houses)) AS n_columns FROM {PRICED}"

FIRST_HOUSES = (
    f"SELECT * FROM houses ORDER BY {', '.join(_NAN_TO_NULL_EXPRS.values())} LIMIT 5"
)

PRICE_PCT_OF_THRESHOLD = (
    f"SELECT *, {number('sale_price')} / 600000 * 100 AS price_pct FROM houses"
)

PRICED_HOUSES = f"SELECT * FROM {PRICED}"

EXPENSIVE_HOUSES = f"SELECT * FROM houses WHERE {_IS_EXPENSIVE}"

HOUSES_WITH_AIR = "SELECT * FROM houses WHERE central_air = 'Y'"

EXPENSIVE_HOUSES_WITH_AIR = (
    f"SELECT * FROM houses WHERE {_IS_EXPENSIVE} AND central_air = 'Y'"
)

FILTER_FLAGS = f"""
    SELECT house_id, ({_IS_EXPENSIVE}) IS TRUE AS is_expensive, (central_air = 'Y') IS TRUE AS has_air,
           is_expensive AND has_air AS is_match
    FROM houses"""

PRICE_SHARES = f"""
    SELECT house_id, neighborhood,
           if(neighborhood IS NULL, NULL, x / nullif(sum(x) OVER (PARTITION BY neighborhood), 0) * 100)
               AS neighborhood_pct,
           x / nullif(sum(x) OVER (), 0) * 100 AS total_pct
    FROM (SELECT *, {finite("sale_price")} AS x FROM houses)"""

CHEAPEST_FIRST = f"""
    SELECT row_number() OVER (ORDER BY sale_price NULLS LAST, house_id) AS position, *
    FROM (SELECT house_id, {number("sale_price")} AS sale_price FROM houses)"""

WIDEST_FRONTAGE_FIRST = f"""
    SELECT row_number() OVER (ORDER BY lot_frontage DESC NULLS LAST, house_id) AS position, *
    FROM (SELECT house_id, {number("lot_frontage")} AS lot_frontage FROM houses)"""

HOUSES_AND_LISTINGS = (
    "SELECT * FROM houses UNION ALL BY NAME SELECT * FROM house_listings"
)

TOP_SALES_PER_NEIGHBORHOOD = f"""
    SELECT neighborhood, row_number() OVER (PARTITION BY neighborhood ORDER BY sale_price DESC, house_id) AS position,
           house_id, sale_price, sale_price / nullif(avg(sale_price) OVER (PARTITION BY neighborhood), 0) AS times_mean
    FROM {FINITE_PRICE_HOUSES} WHERE neighborhood IS NOT NULL
    QUALIFY position <= 5"""

_DIFFERING_COLUMN_EXPRS = (
    f"if(len(list(DISTINCT {name})) > 1, '{name}', NULL)"
    for name in sorted(HOUSE_COLUMNS)
)
DUPLICATE_HOUSES = f"""
    SELECT house_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
           concat_ws(',', {", ".join(_DIFFERING_COLUMN_EXPRS)}) AS differing_columns
    FROM (SELECT *, count(*) AS copies
          FROM (SELECT {", ".join(f"{expr} AS {name}" for name, expr in _NAN_TO_NULL_EXPRS.items())} FROM houses)
          GROUP BY ALL)
    GROUP BY house_id HAVING n_rows > 1"""
