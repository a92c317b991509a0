"""Rank columns by their feature importance in a model of the target."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    rand,
    sequence,
    when,
)

from tableloupe.functions.cells import all_finite, number
from tableloupe.functions.columns import column
from tableloupe.models.features import (
    CATEGORY_PRIOR_ROWS,
    MAX_Z_SCORE,
    FeatureColumns,
    clip,
    fit_scales,
    assign_fold,
    asinh_transform,
)
from tableloupe.operators.reshape import reindex_by_columns
from tableloupe.plans.checkpoints import checkpoint, checkpoint_with_metrics
from tableloupe.plans.lookup import Lookup
from tableloupe.plans.small import rank_small_df, create_small_df

# Keys are hashed into five folds: two fit the target encoding, two train the forest and one tests it.
_FOLD_ROLES = ["encode", "encode", "train", "train", "test"]
# Replaces missing values. It is smaller than any real value, so that a tree can split on missingness.
_MISSING_SENTINEL = -1e300
# Test rows are permuted within random groups of about this size.
_PERMUTATION_GROUP_ROWS = 500
_PERMUTATION_GROUPS_PER_TASK = 200


def rank_columns(
    df: DataFrame,
    target: str,
    key: str,
    n_trees: int = 12,
    max_depth: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Rank the numeric, temporal and string columns by permutation importance in a random forest (Breiman 2001).

    ``importance`` is the drop in R-squared on held-out keys when a column is permuted; ``model_r_squared`` is the
    unpermuted baseline. The target is modelled on an asinh scale. Trees capture nonlinear effects and interactions,
    and string columns are target encoded regardless of cardinality. Both metrics are null if there are too few keys
    to train on.
    """
    features = FeatureColumns(df, [target, key])
    names = [*features.measures, *features.codes]
    role = get(lit(_FOLD_ROLES), assign_fold(column(df, key), len(_FOLD_ROLES))).alias(
        "role"
    )
    labelled_df = df.filter(all_finite(df, target)).select(
        role, number(df, target).alias("label"), *features.cells
    )
    labelled_df = checkpoint(
        labelled_df.withColumn("row_no", monotonically_increasing_id())
    )
    mean, stddev = fit_scales(labelled_df.select(lit(0), "label"), 1).ravel().tolist()
    labelled_df = labelled_df.withColumn(
        "label",
        clip(
            (asinh_transform(col("label")) - mean) / stddev, -MAX_Z_SCORE, MAX_Z_SCORE
        ),
    )

    exprs = [
        f"coalesce(measures[{i}], {_MISSING_SENTINEL}D)"
        for i in range(len(features.measures))
    ]
    exprs += [f"zeroifnull(means[{i}])" for i in range(len(features.codes))]
    encoded_df, split_sizes = checkpoint_with_metrics(
        _with_target_encoding(labelled_df, len(features.codes)).selectExpr(
            "role", "label", f"array({', '.join(exprs)}) AS inputs"
        ),
        n_train=count_if(col("role") == "train"),
        n_test=count_if(col("role") == "test"),
    )
    importances = []
    if names and min(split_sizes.values()) > 1:
        train_df = encoded_df.filter("role = 'train'").withColumn(
            "features", array_to_vector("inputs")
        )
        model = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=5, seed=seed
        ).fit(train_df)
        permuted_df = _with_permuted_features(
            encoded_df.filter("role = 'test'"), split_sizes["n_test"], len(names), seed
        )
        normalised_mse = expr(
            "try_divide(avg(pow(prediction - label, 2)), var_pop(label))"
        )
        losses = dict(
            model.transform(permuted_df)
            .groupBy("column_no")
            .agg(normalised_mse)
            .collect()
        )
        if (baseline := losses.pop(-1)) is not None:
            importances = [
                (column_no, loss - baseline, 1 - baseline)
                for column_no, loss in losses.items()
            ]
    importance_df = create_small_df(
        df.sparkSession,
        importances,
        "column_no int, importance double, model_r_squared double",
    )
    return rank_small_df(
        reindex_by_columns(importance_df, names), -col("importance"), "column_name"
    )


def _with_target_encoding(df: DataFrame, n_categorical: int) -> DataFrame:
    """Return the train and test rows with ``means``, each category's smoothed mean label from the encoding folds.

    All categorical columns are looked up in a single join, which shuffles only hashes and row numbers.
    """
    exploded_df = df.select(
        "row_no", "role", "label", posexplode("codes").alias("column_no", "code")
    )
    smoothed_mean = F.sum("label") / (count("*") + CATEGORY_PRIOR_ROWS)
    means_df = (
        exploded_df.filter("role = 'encode'")
        .groupBy("code")
        .agg(count("*").alias("n"), smoothed_mean.alias("mean"))
    )
    joined_df = Lookup(means_df, ["code"], weight="n").attach(
        exploded_df.filter("role <> 'encode'").drop("role", "label")
    )
    pivot_exprs = (
        F.max(when(col("column_no") == i, col("mean"))) for i in range(n_categorical)
    )
    encodings_df = joined_df.groupBy("row_no").agg(array(*pivot_exprs).alias("means"))
    return df.filter("role <> 'encode'").join(
        encodings_df.hint("merge"), "row_no", "left"
    )


def _with_permuted_features(
    df: DataFrame, n_rows: int, n_features: int, seed: int
) -> DataFrame:
    """Emit each row unchanged (``column_no`` -1), and once per feature with its value taken from another random row."""
    n_groups = n_rows // _PERMUTATION_GROUP_ROWS + 1
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        n_groups // _PERMUTATION_GROUPS_PER_TASK,
    )
    randomised_df = df.withColumn("draw", rand(seed) * n_groups).withColumn(
        "pile", floor("draw")
    )
    window = Window.partitionBy("pile").orderBy("draw")
    next_features = coalesce(lead("inputs").over(window), first("inputs").over(window))
    variants_df = randomised_df.repartition(n_partitions, "pile").withColumn(
        "donor", next_features
    )
    variants_df = variants_df.withColumn(
        "i", explode(sequence(lit(-1), lit(n_features - 1)))
    )
    permuted = array(
        *(expr(f"if(i = {i}, donor[{i}], inputs[{i}])") for i in range(n_features))
    )
    return variants_df.select(
        col("i").alias("column_no"),
        "label",
        array_to_vector(permuted).alias("features"),
    )
