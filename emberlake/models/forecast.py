"""Daily incident count forecasts per battalion."""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    expr,
    month,
    weekday,
    when,
)

from emberlake.functions.dates import is_holiday
from emberlake.functions.sql import literal
from emberlake.models.features import fit_and_predict, feature_tokens
from emberlake.operators.calendar import date_spine, join_calendar
from emberlake.operators.marts import count_by_day
from emberlake.storage.scratch import materialize


def forecast_daily_counts(
    incidents: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast daily counts for the date range from earlier rows and return them with the actuals.

    A Poisson regression on citywide daily counts fits weekday, month and per-holiday effects on all
    history, with a baseline offset per year, so that sparse years carry little weight. The latest
    baseline is carried forward and allocated by each battalion's share of the last twelve months.
    Citywide pooling keeps the effects stable for battalions with only a few incidents a day.
    """
    spark = incidents.sparkSession
    start = literal(first_day)
    train_end = first_day - timedelta(days=1)
    incident_filter = (
        f"CAST(incident_date AS date) <= {literal(last_day)} AND battalion IS NOT NULL"
    )
    counts = count_by_day(
        incidents.filter(incident_filter), areas=["battalion"], key="battalion"
    )
    counts = materialize(counts)
    history = counts.filter(f"incident_date < {start}")
    in_last_year = f"incident_date >= add_months({start}, -12)"
    train_start, last_year_total = history.selectExpr(
        "min(incident_date)", f"coalesce(sum(if({in_last_year}, incident_count, 0)), 0)"
    ).first()

    forecast_days = date_spine(spark, first_day, last_day)
    if last_year_total:
        city_counts = history.groupBy(col("incident_date").alias("date"))
        city_counts = city_counts.agg(expr("double(sum(incident_count)) AS label"))
        train_df = (
            date_spine(spark, train_start, train_end)
            .join(city_counts, "date", "left")
            .fillna(0.0)
        )
        train_df = _add_day_features(train_df, train_end)
        # One row per year. Years without incidents have no log baseline or signal, so drop them.
        baselines = (
            train_df.groupBy("years_back").agg(expr("ln(avg(label)) AS level")).dropna()
        )
        baselines = broadcast(materialize(baselines))
        train_df = materialize(train_df.join(baselines, "years_back"))
        regression = GeneralizedLinearRegression(
            family="poisson", offsetCol="level", regParam=0.05, tol=1e-3
        )
        forecast_days = _add_day_features(forecast_days, train_end).join(
            baselines, "years_back"
        )
        rates = fit_and_predict(regression, train_df, forecast_days)
    else:
        rates = forecast_days.selectExpr("date", "0D AS prediction")

    shares = history.filter(in_last_year).groupBy("battalion")
    shares = shares.agg(
        expr(f"try_divide(sum(incident_count), {last_year_total}) AS share")
    )
    days_expr = f"explode(sequence({start}, {literal(last_day)})) AS incident_date"
    return (
        join_calendar(
            shares.selectExpr("*", days_expr), rates.select("date", "prediction")
        )
        .join(counts, ["battalion", "incident_date"], "left")
        .selectExpr(
            "battalion",
            "incident_date",
            "coalesce(incident_count, 0) AS actual_count",
            "share * prediction AS forecast_count",
        )
    )


def _add_day_features(days: DataFrame, train_end: date) -> DataFrame:
    """Add `years_back` and feature tokens. Days after `train_end` fall in the last training year."""
    years_back = f"greatest(floor(months_between({literal(train_end)}, date) / 12), 0) AS years_back"
    features = {
        "weekday": weekday("date"),
        "month": month("date"),
        "holiday": when(is_holiday("date"), date_format("date", "MM-dd")),
    }
    return days.select("*", expr(years_back), feature_tokens(features))
