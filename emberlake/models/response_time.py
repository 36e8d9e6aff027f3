"""Predict response time from alarm to arrival."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour, trim

from emberlake.functions.dates import timestamp_literal
from emberlake.functions.places import extract_leading_code
from emberlake.models.features import (
    fit_and_predict,
    aggregate_training_rows,
    feature_tokens,
)
from emberlake.reports.operations import with_response
from emberlake.schema import KEY
from emberlake.storage.scratch import ScratchSpace

MAX_RESPONSE_SECONDS = 3_600
# Regularization halves the coefficient of a category that has only this many training rows.
_PRIOR_ROWS = 5
# Truncate both coordinates to two decimal places, giving a grid cell about a kilometre wide.
_GRID_CELL_EXPR = r"regexp_extract_all(point, r'(-?\d+\.\d\d?)\d*')"


def score_response_times(incidents: DataFrame, score_from: date) -> DataFrame:
    """Train on alarms before `score_from` and return `predicted_seconds` for alarms from then on.

    Location, hour, situation and property are modelled as multiplicative effects. A ridge regression
    on log response time estimates them, so it predicts the typical rather than the mean time.
    Response times of zero or over an hour are recording errors and are excluded.
    """
    features = {
        "battalion": col("battalion"),
        "station": col("station_area"),
        "neighborhood": trim("neighborhood_district"),
        "square": expr(_GRID_CELL_EXPR),
        "hour": hour("alarm_dttm"),
        "situation": extract_leading_code("primary_situation"),
        "property": extract_leading_code("property_use"),
    }
    valid_df = with_response(incidents).filter(
        f"response_seconds BETWEEN 1 AND {MAX_RESPONSE_SECONDS}"
    )
    features_df = valid_df.select(
        KEY, "alarm_dttm", "response_seconds", feature_tokens(features)
    )
    is_scored = col("alarm_dttm") >= timestamp_literal(score_from)
    scoring_df = features_df.filter(is_scored)

    with ScratchSpace(incidents.sparkSession) as scratch:
        training_df = scratch.save(
            aggregate_training_rows(
                features_df.filter(~is_scored), "ln(response_seconds)"
            )
        )
        (total_weight,) = training_df.selectExpr("sum(weight)").first()
        if not total_weight:
            predictions = scoring_df.filter("false").selectExpr("*", "0D AS prediction")
        else:
            ridge_params = {
                "regParam": _PRIOR_ROWS / total_weight,
                "standardization": False,
            }
            regression = LinearRegression(
                solver="l-bfgs", weightCol="weight", tol=1e-5, **ridge_params
            )
            predictions = fit_and_predict(regression, training_df, scoring_df)
    seconds_expr = f"least(greatest(exp(prediction), 1), {MAX_RESPONSE_SECONDS}) AS predicted_seconds"
    return predictions.selectExpr(KEY, "response_seconds", seconds_expr)
