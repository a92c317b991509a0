"""Profiling for categorical columns, which correlations and means do not cover."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    get,
    grouping_id,
    lit,
    posexplode,
    sqrt,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
)

from tableloupe.functions.arithmetic import percent, weighted_mean
from tableloupe.functions.cells import all_finite, category, finite, is_present, number
from tableloupe.functions.columns import ColumnError, column, lookup_column_name
from tableloupe.operators.reshape import reindex_by_columns, melt
from tableloupe.plans.checkpoints import checkpoint
from tableloupe.plans.lookup import Lookup


def category_profile(df: DataFrame, target: str, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``row_pct`` and the count and mean of finite target values per column and ``category``."""
    long_df = melt(df, names, category, target=finite(df, target)).filter(
        col("value").isNotNull()
    )
    stats = long_df.groupBy("column_no", "value").agg(
        count("*").alias("n_rows"),
        count("target").alias("n_target"),
        avg("target").alias("mean_target"),
    )
    return stats.select(
        lookup_column_name(names).alias("column_name"),
        col("value").alias("category"),
        "n_rows",
        percent("n_rows", df.agg(count("*")).scalar()).alias("row_pct"),
        "n_target",
        "mean_target",
    )


def category_strength(df: DataFrame, target: str, names: Sequence[str]) -> DataFrame:
    """Return ``n``, ``n_categories`` and ``eta_squared`` (fraction of target variance explained) per named column."""
    long_df = melt(
        df.filter(all_finite(df, target)), names, category, target=number(df, target)
    )
    category_stats = (
        long_df.filter(col("value").isNotNull())
        .groupBy("column_no", "value")
        .agg(
            count("*").alias("n"),
            avg("target").alias("mean"),
            (var_pop("target") * count("*")).alias("within"),
            F.min("target").alias("low"),
            F.max("target").alias("high"),
        )
    )
    category_stats = checkpoint(category_stats.drop("value"))
    grand_means = category_stats.groupBy("column_no").agg(
        weighted_mean(col("mean"), col("n")).alias("overall")
    )
    ss_between = expr("sum(n * (mean - overall) * (mean - overall))")
    stats = (
        category_stats.join(broadcast(grand_means), "column_no")
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_categories"),
            when(
                F.min("low") < F.max("high"),
                try_divide(ss_between, ss_between + F.sum("within")),
            ).alias("eta_squared"),
        )
    )
    return reindex_by_columns(stats, names, zero=["n", "n_categories"])


def threshold_crosstab(
    df: DataFrame, target: str, threshold: float, rows: str, columns: str
) -> DataFrame:
    """Cross-tabulate two categorical columns, with subtotals and a grand total.

    Returns ``n`` and ``mean_target``, plus ``n_above`` and ``above_pct`` for target values above ``threshold``.
    ``level`` is 'cell', 'row', 'column' or 'total', and a dimension that the level aggregates over is null. Totals are
    rolled up from the cells, so each input row is aggregated once.
    """
    value = number(df, target)
    valid_df = df.filter(
        all_finite(df, target) & is_present(df, rows) & is_present(df, columns)
    )
    cells = valid_df.groupBy(
        column(df, rows).alias("r"), column(df, columns).alias("c")
    ).agg(
        count("*").alias("size"),
        F.sum(value).alias("sum"),
        count_if(value > threshold).alias("above"),
    )
    stats = cells.cube("r", "c").agg(
        get(lit(["cell", "row", "column", "total"]), grouping_id().cast("int")).alias(
            "level"
        ),
        F.sum("size").alias("n"),
        (F.sum("sum") / F.sum("size")).alias("mean_target"),
        F.sum("above").alias("n_above"),
        percent(F.sum("above"), F.sum("size")).alias("above_pct"),
    )
    return stats.select(
        "level", col("r").alias(rows), col("c").alias(columns), *stats.columns[3:]
    )


def find_spelling_variants(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find categories that differ from a more frequent one only by case, surrounding spaces or Unicode form.

    These variants split groups and are missed by filters. Returns ``column_name``, ``spelling`` and its ``n_rows``,
    and the most frequent ``usual_spelling`` with its count ``n_usual``. Ties go to the spelling that sorts first.
    """
    long_df = melt(df, names, category).filter(col("value").isNotNull())
    counts = long_df.groupBy("column_no", col("value").alias("spelling")).agg(
        count("*").alias("n_rows")
    )
    normalized_key = collate(trim("spelling"), "UNICODE_CI")
    frequency_window = Window.partitionBy("column_no", normalized_key).orderBy(
        desc("n_rows"), "spelling"
    )
    return counts.select(
        lookup_column_name(names).alias("column_name"),
        "spelling",
        "n_rows",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        first("n_rows").over(frequency_window).alias("n_usual"),
    ).filter("spelling <> usual_spelling")


def category_associations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Cramer's V for each pair of named columns: 0 if they are independent, 1 if one determines the other.

    Returns ``column_x``, ``column_y``, ``n_pairs`` (rows with both values) and ``cramers_v``, which is null if either
    column has only one category. Pairs with no complete rows are omitted.
    """
    pairs = list(combinations(sorted(names), 2))
    if not pairs:
        raise ColumnError(
            f"An association needs at least two columns, not {list(names)}"
        )
    category_pairs = array(
        *(
            struct(category(df, x).alias("x"), category(df, y).alias("y"))
            for x, y in pairs
        )
    )
    pairs_df = (
        df.select(posexplode(category_pairs).alias("pair_no", "codes"))
        .select("pair_no", "codes.*")
        .dropna()
    )
    counts = with_margins = checkpoint(
        pairs_df.groupBy("pair_no", "x", "y").agg(count("*").alias("n"))
    )
    for side in "xy":
        margins = counts.groupBy("pair_no", side).agg(
            F.sum("n").alias(f"n_{side}"), count("*").alias("n_cells")
        )
        with_margins = (
            Lookup(margins, ["pair_no", side], weight="n_cells")
            .attach(with_margins)
            .drop("n_cells")
        )

    # Each category's cell proportions sum to 1, so the sum over all cells is the number of categories.
    min_cardinality = expr("round(least(sum(n / n_x), sum(n / n_y)))")
    phi_squared = expr("greatest(sum(n / n_x * n / n_y) - 1, 0)")
    stats = with_margins.groupBy("pair_no").agg(
        F.sum("n").alias("n_pairs"),
        sqrt(try_divide(phi_squared, min_cardinality - 1)).alias("cramers_v"),
    )
    column_x, column_y = (lookup_column_name(side, "pair_no") for side in zip(*pairs))
    return stats.select(
        column_x.alias("column_x"), column_y.alias("column_y"), "n_pairs", "cramers_v"
    )
