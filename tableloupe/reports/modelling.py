"""Reports that fit models to the houses table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tableloupe.functions.predicates import equal_to
from tableloupe.models import estimates, importance, linear, segments
from tableloupe.reports.housing import PRICE_COLUMN, has_central_air, read_houses

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
_OUTLIER_DISTANCE_SQ = 20.515


def multivariate_outlier_houses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find multivariate outliers in size, quality, age and price, even where no single value is an outlier."""
    feature_cols = ["living_area", "lot_area", "quality", "year_built", PRICE_COLUMN]
    outliers_df = linear.multivariate_outliers(
        read_houses(spark, sf_dir), feature_cols, _OUTLIER_DISTANCE_SQ
    )
    return outliers_df.select("house_id", PRICE_COLUMN, "distance_sq")


def price_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a multiple linear regression for price and return its coefficients."""
    houses_df = read_houses(spark, sf_dir)
    air_indicator = when(has_central_air(houses_df), 1).when(
        equal_to(houses_df, "central_air", "N"), 0
    )
    feature_cols = [
        "living_area",
        "lot_area",
        "quality",
        "year_built",
        "garage_cars",
        "central_air",
    ]
    return linear.linear_model(
        houses_df.withColumn("central_air", air_indicator), PRICE_COLUMN, feature_cols
    )


def best_price_predictors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the top five price predictors by forward stepwise selection."""
    candidate_cols = [
        "lot_frontage",
        "lot_area",
        "quality",
        "year_built",
        "floors",
        "rooms",
        "living_area",
        "basement_area",
        "garage_cars",
        "yearly_tax",
    ]
    return linear.stepwise_selection(
        read_houses(spark, sf_dir), PRICE_COLUMN, candidate_cols
    )


def house_principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top three principal components from the correlation matrix of the main numeric features."""
    feature_cols = [
        "lot_area",
        "living_area",
        "basement_area",
        "rooms",
        "garage_cars",
        "quality",
        "year_built",
        PRICE_COLUMN,
    ]
    return linear.principal_components(read_houses(spark, sf_dir), feature_cols)


def house_segmentation(spark: SparkSession, sf_dir: str) -> segments.Segmentation:
    """Cluster houses into six segments by size, quality, age and price; return assignments, segment sizes and means."""
    feature_cols = ["living_area", "quality", "year_built", PRICE_COLUMN]
    return segments.segment(
        read_houses(spark, sf_dir).select("house_id", *feature_cols),
        feature_cols,
        order_by=PRICE_COLUMN,
    )


def house_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the segment assignments from :func:`house_segmentation`."""
    return house_segmentation(spark, sf_dir).rows


def price_estimation(spark: SparkSession, sf_dir: str) -> estimates.Estimates:
    """Predict a price for every row, including unpriced ones, and evaluate holdout error against a median baseline."""
    predictions_df = estimates.estimate_amount(
        read_houses(spark, sf_dir), PRICE_COLUMN, "house_id"
    ).select("house_id", PRICE_COLUMN, "estimate")
    return estimates.Estimates(
        predictions_df, lambda df: estimates.evaluate_amount_estimates(df, PRICE_COLUMN)
    )


def estimated_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predictions from :func:`price_estimation`."""
    return price_estimation(spark, sf_dir).rows


def central_air_estimation(spark: SparkSession, sf_dir: str) -> estimates.Estimates:
    """Predict the probability of central air for every row and evaluate the predictions on the holdout set."""
    label_args = ("central_air", "Y", "N")
    predictions_df = estimates.estimate_probability(
        read_houses(spark, sf_dir), *label_args, "house_id"
    )
    predictions_df = predictions_df.select("house_id", "central_air", "probability")
    return estimates.Estimates(
        predictions_df,
        lambda df: estimates.evaluate_probability_estimates(df, *label_args),
    )


def estimated_central_air(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predictions from :func:`central_air_estimation`."""
    return central_air_estimation(spark, sf_dir).rows


def price_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all columns, including categorical ones, by feature importance in a fitted price model."""
    return importance.rank_columns(read_houses(spark, sf_dir), PRICE_COLUMN, "house_id")
