"""Shared SQL fragments for the DuckDB reference queries that define the expected report results."""

from collections.abc import Callable, Sequence

HOUSE_COLUMNS = """house_id agency ms_zoning neighborhood block_code lot_frontage lot_area lot_coverage alley
    building_type quality year_built floors rooms living_area basement_area garage_type garage_cars garage_area
    central_air has_pool yearly_tax fee_rate flood_score remarks recorded_at sale_price""".split()
HOUSE_CATEGORICAL_COLUMNS = "agency ms_zoning neighborhood block_code alley building_type garage_type central_air".split()
HOUSE_NUMERIC_COLUMNS = [
    name
    for name in HOUSE_COLUMNS
    if name not in (*HOUSE_CATEGORICAL_COLUMNS, "remarks", "recorded_at")
]

READING_COLUMNS = [f"reading_{i:02}" for i in range(1, 25)]
ITEM_COLUMNS = [
    *(f"score_{i:02}" for i in range(1, 61)),
    *READING_COLUMNS,
    *(f"defect_{i:02}" for i in range(1, 13)),
]
INSPECTION_COLUMNS = [
    "inspection_id",
    "house_id",
    "inspected_at",
    "agency",
    *ITEM_COLUMNS,
]

_DOUBLE_COLUMNS = {
    *"lot_frontage lot_coverage basement_area garage_area fee_rate flood_score sale_price".split(),
    *READING_COLUMNS,
}


def missing(name: str) -> str:
    return (
        f"({name} IS NULL OR isnan({name}))"
        if name in _DOUBLE_COLUMNS
        else f"({name} IS NULL)"
    )


def number(name: str) -> str:
    return f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"


def finite(name: str) -> str:
    return f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"


def cells(
    names: Sequence[str], to_expr: Callable[[str], str] = str, but: Sequence[str] = ()
) -> str:
    """Build SELECT expressions that unpivot ``names``, excluding ``but``, into ``column_name`` and value ``x``."""
    names = [name for name in names if name not in but]
    return f"unnest({names}) AS column_name, unnest([{', '.join(map(to_expr, names))}]) AS x"


def corr(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null if either column is constant over those pairs."""
    non_constant_checks = (
        f"count(DISTINCT {expr}) FILTER ({x} IS NOT NULL AND {y} IS NOT NULL) > 1"
        for expr in (x, y)
    )
    return f"if({' AND '.join(non_constant_checks)}, corr({x}, {y}), NULL)"


def fences(relation: str, group_keys: str) -> str:
    """Build a query for the count, quartiles and IQR fences of column ``x`` per group."""
    return f"""
        SELECT {group_keys}, count(x) AS n,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {relation} GROUP BY {group_keys}"""


def bin_edges_sql(relation: str, group_keys: str = "0 AS everything") -> str:
    """Build a query for the edges of 60 equal-width bins over column ``x`` per group."""
    return f"""
        SELECT *, lo + bin * ((hi - lo) / 60) AS lower_edge,
               if(bin = 59, hi, lo + (bin + 1) * ((hi - lo) / 60)) AS upper_edge
        FROM (SELECT *, unnest(range(60)) AS bin
              FROM (SELECT {group_keys},
                           coalesce(min(x) - if(min(x) = max(x), 0.5, 0), 0) AS lo,
                           coalesce(max(x) + if(min(x) = max(x), 0.5, 0), 1) AS hi
                    FROM {relation} GROUP BY ALL))"""


IN_BIN = "x >= lower_edge AND x < if(bin = 59, 'inf'::DOUBLE, upper_edge)"
PRICED = f"(SELECT * FROM houses WHERE NOT {missing('sale_price')})"
FINITE_PRICE_HOUSES = "(SELECT * FROM houses WHERE isfinite(sale_price))"
CENTRAL_AIR_FENCES = fences(
    f"(SELECT central_air, sale_price AS x FROM {FINITE_PRICE_HOUSES})", "central_air"
)
