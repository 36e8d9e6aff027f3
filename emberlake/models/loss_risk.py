"""Predict whether an incident will cause a loss, using features known at dispatch."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trim

from emberlake.functions.dates import timestamp_literal
from emberlake.functions.places import extract_leading_code
from emberlake.models.features import (
    fit_and_predict,
    aggregate_training_rows,
    feature_tokens,
)
from emberlake.schema import KEY
from emberlake.storage.scratch import ScratchSpace

_HAD_LOSS = (
    "coalesce(estimated_property_loss > 0 OR estimated_contents_loss > 0, false)"
)
_UNIT_COUNT_CAP = 6
# L2 regularisation strength, in training rows. Shrinks each category's coefficient towards zero.
_PRIOR_ROWS = 3


def score_loss_risk(incidents: DataFrame, score_from: date) -> DataFrame:
    """Train on alarms before `score_from` and predict `loss_probability` for those on or after it.

    Uses logistic regression on the units dispatched, property use, area and time of day.
    """
    features = {
        "suppression": _capped_unit_count("suppression_units"),
        "ems": _capped_unit_count("ems_units"),
        "property": extract_leading_code("property_use"),
        "battalion": col("battalion"),
        "neighborhood": trim("neighborhood_district"),
        "watch": expr("hour(alarm_dttm) DIV 6"),
    }
    features_df = incidents.select(
        KEY, "alarm_dttm", expr(f"{_HAD_LOSS} AS had_loss"), feature_tokens(features)
    )
    in_scoring_period = col("alarm_dttm") >= timestamp_literal(score_from)
    scoring_df = features_df.filter(in_scoring_period)

    with ScratchSpace(incidents.sparkSession) as scratch:
        train_df = scratch.save(
            aggregate_training_rows(
                features_df.filter(~in_scoring_period), "int(had_loss)"
            )
        )
        totals = train_df.selectExpr("sum(weight)", "sum(label * weight) / sum(weight)")
        num_rows, loss_rate = totals.first()
        if loss_rate is None:
            predictions = scoring_df.filter("false").selectExpr("*", "0D AS prediction")
        elif loss_rate in (0, 1):
            predictions = scoring_df.withColumn("prediction", lit(loss_rate))
        else:
            outcomes = "stack(2, 1D, label * weight, 0D, (1 - label) * weight) AS (label, weight)"
            examples = train_df.selectExpr("traits", outcomes).filter("weight > 0")
            ridge_params = {
                "regParam": _PRIOR_ROWS / num_rows,
                "standardization": False,
            }
            regression = LogisticRegression(
                weightCol="weight", tol=1e-5, **ridge_params
            )
            predictions = fit_and_predict(regression, examples, scoring_df)
    return predictions.selectExpr(KEY, "had_loss", "prediction AS loss_probability")


def _capped_unit_count(column: str) -> Column:
    """Return the number of units dispatched, capped so that large responses share one category."""
    return expr(f"floor(if({column} > {_UNIT_COUNT_CAP}, {_UNIT_COUNT_CAP}, {column}))")
