"""Tests for models against NumPy reference implementations and on held-out keys."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tableloupe.models import estimates, importance, linear
from tableloupe.models.segments import segment
from tableloupe.reports import modelling
from tableloupe.reports.housing import read_houses
from tests.support import (
    INF,
    NAN,
    read_pandas_table,
    assert_ordered_rows,
    assert_rows,
    with_scan_counter,
    table,
)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return data_dir / request.param


def read_complete_cases(folder, names: list[str]) -> pd.DataFrame:
    pdf = read_pandas_table(folder, "houses").set_index("house_id")
    pdf = pdf.assign(central_air=pdf.central_air.map({"Y": 1, "N": 0}))[names].astype(
        float
    )
    return pdf[np.isfinite(pdf).all(axis=1)]


def least_squares(
    pdf: pd.DataFrame, names: list[str]
) -> tuple[np.ndarray, np.ndarray, float]:
    design = np.column_stack([pdf[names], np.ones(len(pdf))])
    y = pdf.sale_price.to_numpy()
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(
        rss / (len(y) - design.shape[1]) * np.square(np.linalg.pinv(design)).sum(axis=1)
    )
    return coefficients, std_errors, 1 - rss / (len(y) * y.var())


def test_linear_model(spark, folder):
    features = [
        "living_area",
        "lot_area",
        "quality",
        "year_built",
        "garage_cars",
        "central_air",
    ]
    pdf = read_complete_cases(folder, [*features, "sale_price"])
    coefficients, std_errors, r_squared = least_squares(pdf, features)
    expected = [
        (*term, r_squared, len(pdf))
        for term in zip([*features, "intercept"], coefficients, std_errors)
    ]
    assert_rows(modelling.price_coefficients(spark, str(folder)), expected)


def test_stepwise_selection(spark, folder):
    features = "lot_frontage lot_area quality year_built floors rooms living_area basement_area garage_cars yearly_tax"
    pdf = read_complete_cases(folder, [*features.split(), "sale_price"])
    selected = []
    expected = []
    for step in range(1, 6):
        r_squared, name = max(
            (least_squares(pdf, [*selected, name])[2], name)
            for name in set(features.split()) - set(selected)
        )
        selected.append(name)
        expected.append((step, name, r_squared, len(pdf)))
    assert_ordered_rows(modelling.best_price_predictors(spark, str(folder)), expected)


def test_principal_components(spark, folder):
    features = "lot_area living_area basement_area rooms garage_cars quality year_built sale_price".split()
    pdf = read_complete_cases(folder, features)
    _, singular_values, components = np.linalg.svd(
        (pdf - pdf.mean()) / pdf.std(), full_matrices=False
    )
    explained_variance_pct = 100 * singular_values**2 / np.sum(singular_values**2)
    expected = [
        (
            i + 1,
            name,
            loading * np.sign(max(components[i], key=abs)),
            explained_variance_pct[i],
        )
        for i in range(3)
        for name, loading in zip(features, components[i])
    ]
    assert_rows(modelling.house_principal_components(spark, str(folder)), expected)


def test_multivariate_outliers(spark, folder):
    pdf = read_complete_cases(
        folder, ["living_area", "lot_area", "quality", "year_built", "sale_price"]
    )
    centred = (pdf - pdf.mean()).to_numpy()
    squared_distances = (centred * np.linalg.solve(pdf.cov(), centred.T).T).sum(axis=1)
    expected = [
        row
        for row in zip(pdf.index, pdf.sale_price, squared_distances)
        if row[2] > 20.515
    ]
    assert_rows(modelling.multivariate_outlier_houses(spark, str(folder)), expected)


def test_constant_and_collinear_columns(spark):
    df = spark.range(30).selectExpr(
        "id AS a",
        "0.1D * id + 7 AS twin",
        "id * id AS b",
        "0.1D AS flat",
        "sin(id) + id AS y",
    )
    assert_rows(linear.linear_model(df, "y", ["a", "twin"]), [])
    assert_rows(linear.linear_model(df, "y", ["a", "flat"]), [])
    assert_rows(linear.linear_model(df.limit(3), "y", ["a", "b"]), [])
    assert_rows(
        linear.linear_model(df, "flat", ["a"]),
        [("a", 0, 0, None, 30), ("intercept", 0.1, 0, None, 30)],
    )
    assert [
        row[1]
        for row in linear.stepwise_selection(
            df, "y", ["twin", "flat", "b", "a"]
        ).collect()
    ] == ["a", "b"]
    for input_df in (df, df.limit(0)):
        assert_rows(linear.stepwise_selection(input_df, "flat", ["a"]), [])
        assert_rows(linear.principal_components(input_df, ["a", "flat"]), [])
        assert_rows(linear.multivariate_outliers(input_df, ["a", "twin"], 0), [])


def test_segments_have_lower_inertia_than_price_bands(spark, folder):
    features = ["living_area", "quality", "year_built", "sale_price"]
    result = modelling.house_segments(spark, str(folder)).toPandas()
    complete_cases = read_complete_cases(folder, features).reset_index()
    assert_rows(
        result[["house_id", *features]].to_numpy().tolist(),
        complete_cases.to_numpy().tolist(),
    )
    assert_compact_segments(result, features)


def test_segments_are_robust_to_extreme_outliers(spark, data_dir):
    outliers = {
        "living_area": 9_999_999,
        "quality": 5,
        "year_built": 19_990_101,
        "sale_price": 999_999_999,
    }
    complete_cases = read_complete_cases(
        data_dir / "sf0.1", list(outliers)
    ).reset_index(drop=True)
    for i, (name, value) in enumerate(outliers.items()):
        complete_cases.loc[20_000 * i + 7, name] = value
    segmentation = segment(
        spark.createDataFrame(pa.table(complete_cases)),
        list(outliers),
        order_by="sale_price",
    )
    assert_compact_segments(segmentation.rows.toPandas(), list(outliers))


def assert_compact_segments(result: pd.DataFrame, names: list[str]) -> None:
    points = (result[names] - result[names].mean()) / result[names].std()
    centroids = points.groupby(result.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.sale_price.is_monotonic_increasing
    )
    nearest_segment = (
        np.square(points.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
        + 1
    )
    assert (nearest_segment == result.segment).mean() >= 0.95

    def compute_inertia(labels: pd.Series) -> float:
        return (
            np.square(points - points.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert compute_inertia(result.segment) <= 0.8 * compute_inertia(
        (result.sale_price.rank(method="first") - 1) * 6 // len(result)
    )


def test_rare_points_get_own_segments_when_distinct_points_are_fewer_than_k(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 4, id + 1, 0) * 0.1D AS x", "3 AS flat"
    )
    segmentation = segment(df, ["x", "flat"], order_by="x")
    assert_rows(
        segmentation.summary,
        [(1, 199_996, 0, 3), *((i + 1, 1, i / 10, 3) for i in range(1, 5))],
    )
    assert_rows(segmentation.rows.distinct(), [(i / 10, 3, i + 1) for i in range(5)])
    assert_rows(segment(df.limit(0), ["x"], order_by="x").rows, [])


def test_price_estimates_outperform_median_baseline(spark, folder):
    result = modelling.estimated_prices(spark, str(folder))
    assert_rows(
        result.drop("estimate"),
        read_houses(spark, str(folder)).select("house_id", "sale_price").collect(),
    )
    pdf = result.toPandas()
    assert pdf.estimate.between(0, INF, inclusive="neither").all()
    labelled = pdf.dropna()
    model_error = (labelled.sale_price - labelled.estimate).abs().median()
    baseline_error = (labelled.sale_price - labelled.sale_price.median()).abs().median()
    assert model_error <= 0.7 * baseline_error
    assert_rows(
        estimates.evaluate_amount_estimates(result, "sale_price"),
        [(len(labelled), model_error, baseline_error)],
    )


def test_reported_error_is_exact_for_prices_in_thousands(spark, data_dir, tmp_path):
    sales = read_houses(spark, str(data_dir / "sf0.001")).withColumn(
        "sale_price", col("sale_price") / 1000
    )
    sales.write.parquet(str(tmp_path / "houses.parquet"))
    estimation = modelling.price_estimation(spark, str(tmp_path))
    _, prices, predictions = estimation.rows.toPandas().dropna().to_numpy().T
    errors = (
        np.median(np.abs(prices - predicted))
        for predicted in (predictions, np.median(prices))
    )
    assert_rows(estimation.quality, [(len(prices), *errors)])


def test_estimates_use_rare_categories_and_scan_input_twice(spark):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 1000) AS block", "if(id % 2 = 0, 'Y', 'N') AS air"
    )
    df, get_scan_count = with_scan_counter(df)
    predictions = estimates.estimate_probability(df, "air", "Y", "N", "id").toPandas()
    assert (
        (predictions.probability > 0.5) == (predictions.air == "Y")
    ).all() and get_scan_count() == 2


def test_central_air_estimates_meet_auc_and_calibration_thresholds(spark, folder):
    estimation = modelling.central_air_estimation(spark, str(folder))
    pdf = estimation.rows.toPandas()
    assert (
        len(pdf) == len(read_pandas_table(folder, "houses"))
        and pdf.probability.between(0, 1).all()
    )
    pos_scores, neg_scores = (
        pdf.probability[pdf.central_air == label].to_numpy() for label in "YN"
    )
    auc = (
        (pos_scores[:, None] > neg_scores).mean()
        + (pos_scores[:, None] >= neg_scores).mean()
    ) / 2
    n = len(pos_scores) + len(neg_scores)
    mean_score = np.concatenate([pos_scores, neg_scores]).mean()
    assert auc >= 0.78 and abs(mean_score - len(pos_scores) / n) <= 0.02
    assert_rows(estimation.quality, [(n, len(pos_scores) / n, mean_score, auc)])


def test_estimates_have_no_target_leakage(spark, data_dir):
    sales = read_houses(spark, str(data_dir / "sf0.001"))
    house_id = (
        sales.dropna(subset=["sale_price"])
        .where("central_air = 'Y'")
        .agg(F.min("house_id"))
        .first()[0]
    )
    is_test_house = col("house_id") == house_id
    repriced = sales.withColumn(
        "sale_price", when(is_test_house, 1e9).otherwise(col("sale_price"))
    )
    before, after = (
        estimates.estimate_amount(df, "sale_price", "house_id")
        for df in (sales, repriced)
    )
    assert_rows(
        after.where(is_test_house).select("estimate"),
        before.where(is_test_house).select("estimate").collect(),
    )
    relabelled = sales.withColumn(
        "central_air", when(is_test_house, "N").otherwise(col("central_air"))
    )
    before, after = (
        estimates.estimate_probability(df, "central_air", "Y", "N", "house_id")
        for df in (sales, relabelled)
    )
    assert_rows(
        after.where(is_test_house).select("probability"),
        before.where(is_test_house).select("probability").collect(),
    )


def test_estimates_with_little_or_no_training_data(spark):
    data = [
        (1, 50, "Y", INF),
        (1, None, "y", 2),
        (2, NAN, None, -1e300),
        (3, INF, "", None),
        (4, None, None, 1e300),
    ]
    df = table(spark, "id long, price double, air string, x double", data)
    amounts = estimates.estimate_amount(df, "price", "id").select("id", "estimate")
    assert_rows(amounts, [(1, None), (1, None), (2, 50), (3, 50), (4, 50)])
    probabilities = estimates.estimate_probability(df, "air", "Y", "N", "id").select(
        "id", "probability"
    )
    assert_rows(
        probabilities, [(1, None), (1, None), (2, 1), (3, 1), (4, 1)], tolerance=0.01
    )
    unlabelled_estimates = estimates.estimate_amount(df.where("id > 1"), "price", "id")
    assert_rows(unlabelled_estimates.select("estimate"), [(None,)] * 3)
    assert_rows(
        estimates.evaluate_amount_estimates(unlabelled_estimates, "price"),
        [(0, None, None)],
    )
    assert_rows(estimates.estimate_probability(df.limit(0), "air", "Y", "N", "id"), [])


def test_importance_detects_nonlinear_interaction_and_categorical_effects(
    spark, either_plan
):
    seeds = {"curved": 11, "a": 222, "b": 3333, "noise": 44444}
    features_df = spark.range(6000).selectExpr(
        "id", *(f"rand({seed}) - 0.5 AS {name}" for name, seed in seeds.items())
    )
    df = features_df.selectExpr(
        "*",
        "string(id % 50) AS code",
        "string(id) AS serial",
        "20 + 12 * curved * curved + 3 * int(a > 0 AND b > 0) + 2 * (id % 2) AS y",
    )
    ranked = importance.rank_columns(df, "y", "id").collect()
    assert {row.column_name for row in ranked[:4]} == {"curved", "a", "b", "code"}
    assert (
        ranked[3].importance > 0.1 > 0.02 > abs(ranked[4].importance)
        and ranked[0].model_r_squared > 0.8
    )
    assert {
        row.importance
        for row in importance.rank_columns(df.limit(1), "y", "id").collect()
    } == {None}


def test_living_area_ranks_among_top_price_features(spark, data_dir):
    ranked = modelling.price_feature_importances(
        spark, str(data_dir / "sf0.01")
    ).collect()
    assert [row.position for row in ranked] == list(range(1, 26))
    assert "living_area" in [row.column_name for row in ranked[:4]]
