"""Tests for model accuracy against holdout baselines, edge cases and empty inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from emberlake.models.forecast import forecast_daily_counts
from emberlake.models.loss_risk import score_loss_risk
from emberlake.models.neighborhood_kinds import cluster_neighborhoods
from emberlake.models.neighborhoods import impute_neighborhoods
from emberlake.models.response_time import score_response_times
from emberlake.queries import incidents
from emberlake.sources.tables import read_table
from tests.support import make_incidents_df, read_rows, rows_of

HOLDOUT_START = datetime(2024, 1, 1)
SAMPLES = pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])


@pytest.fixture
def data_dir(request, data):
    return request.getfixturevalue(data)


@pytest.mark.parametrize(
    "data, bound", [("sample_dir", 1.1), ("large_sample_dir", 0.97)]
)
def test_forecast_mse_is_within_bound_of_prior_year_baseline(spark, data_dir, bound):
    rows = [
        row
        for row in read_rows(data_dir, "incidents")
        if row["incident_date"] and row["battalion"]
    ]
    actual_counts = Counter(
        (row["battalion"], row["incident_date"].date()) for row in rows
    )
    prior_year_counts = Counter(
        row["battalion"] for row in rows if row["incident_date"].year == 2024
    )
    result = rows_of(incidents.daily_count_forecast(spark, data_dir))
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(120)]
    assert [row[:3] for row in result] == [
        (battalion, day, actual_counts[battalion, day])
        for battalion in sorted(prior_year_counts)
        for day in days
    ]
    model_mse = mean((count - forecast) ** 2 for _, _, count, forecast in result)
    baseline_mse = mean(
        (count - prior_year_counts[battalion] / 366) ** 2
        for battalion, _, count, _ in result
    )
    assert model_mse <= bound * baseline_mse


def test_forecast_has_no_future_data_leakage(spark, awkward_dir):
    incidents_df = read_table(spark, awkward_dir, "incidents")
    horizon = (date(2025, 1, 1), date(2025, 1, 9))
    with_future, without_future = (
        [row[-1] for row in rows_of(forecast_daily_counts(df, *horizon))]
        for df in (incidents_df, incidents_df.where("year(incident_date) < 2025"))
    )
    assert with_future == pytest.approx(without_future)
    assert with_future and all(0 <= forecast < math.inf for forecast in with_future)


@SAMPLES
def test_response_time_model_beats_median_baseline(spark, data_dir):
    seconds_by_holdout = {True: {}, False: {}}
    for row in read_rows(data_dir, "incidents"):
        if row["alarm_dttm"] and row["arrival_dttm"]:
            seconds = (row["arrival_dttm"] - row["alarm_dttm"]) // timedelta(seconds=1)
            if 1 <= seconds <= 3600:
                seconds_by_holdout[row["alarm_dttm"] >= HOLDOUT_START][
                    row["id"]
                ] = seconds
    result = rows_of(incidents.response_time_model(spark, data_dir))
    assert [row[:2] for row in result] == sorted(seconds_by_holdout[True].items())
    train_median = median(seconds_by_holdout[False].values())
    model_mae = mean(abs(seconds - predicted) for _, seconds, predicted in result)
    baseline_mae = mean(abs(seconds - train_median) for _, seconds, _ in result)
    assert model_mae <= 0.85 * baseline_mae


@SAMPLES
def test_loss_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = incidents.loss_risk_model(spark, data_dir).toArrow().to_pandas()
    alarm_times = {
        row["id"]: row["alarm_dttm"] for row in read_rows(data_dir, "incidents")
    }
    assert sorted(result.id) == sorted(
        key for key, ts in alarm_times.items() if ts and ts >= HOLDOUT_START
    )
    positive_count = result.had_loss.sum()
    negative_count = (~result.had_loss).sum()
    positive_ranks = pd.Series.rank(result.loss_probability)[result.had_loss]
    assert (positive_ranks.mean() - (positive_count + 1) / 2) / negative_count >= 0.8
    assert abs(result.loss_probability.mean() - result.had_loss.mean()) <= 0.05


@SAMPLES
def test_neighborhoods_are_imputed_from_coordinates(spark, data_dir):
    result = rows_of(incidents.neighborhood_imputation(spark, data_dir))
    matches = [
        actual == predicted for _, actual, predicted in result if actual is not None
    ]
    assert mean(matches) >= 0.85
    points = {row["id"]: row["point"] for row in read_rows(data_dir, "incidents")}
    predictions = {(points[key], predicted) for key, _, predicted in result}
    assert (
        len(predictions) == len(dict(predictions))
        and None not in dict(predictions).values()
    )


@pytest.mark.parametrize(
    "data, bound", [("sample_dir", 0.4), ("large_sample_dir", 0.4), ("awkward_dir", 1)]
)
def test_neighborhood_clusters_converge_with_low_inertia(spark, data_dir, bound):
    digit_counts = defaultdict(lambda: np.zeros(10))
    for row in read_rows(data_dir, "incidents"):
        first_char = (row["primary_situation"] or "-")[0]
        if row["neighborhood_district"] is not None and first_char in "0123456789":
            digit_counts[row["neighborhood_district"]][int(first_char)] += 1
    names, counts, cluster_ids = zip(
        *rows_of(incidents.neighborhood_clusters(spark, data_dir))
    )
    assert dict(zip(names, counts)) == {
        name: histogram.sum()
        for name, histogram in digit_counts.items()
        if histogram.sum() >= 10
    }
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]

    profiles = np.array(
        [digit_counts[name] / digit_counts[name].sum() for name in names]
    )
    labels = np.array(cluster_ids) - 1
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(names)), labels]
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
    assert (assigned_distances**2).sum() <= bound * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_rows_with_null_and_unseen_values_are_scored(spark, awkward_dir):
    response_times = rows_of(incidents.response_time_model(spark, awkward_dir))
    risks = rows_of(incidents.loss_risk_model(spark, awkward_dir))
    neighborhoods = rows_of(incidents.neighborhood_imputation(spark, awkward_dir))
    assert response_times and all(0 < row[-1] < math.inf for row in response_times)
    assert risks and all(0 <= row[-1] <= 1 for row in risks)
    assert neighborhoods and all(row[-1] is not None for row in neighborhoods)


def make_callout(incident_id: str, year: int, **overrides) -> dict:
    timestamps = dict.fromkeys(("incident_date", "alarm_dttm"), datetime(year, 5, 1))
    return {
        "id": incident_id,
        **timestamps,
        "arrival_dttm": datetime(year, 5, 1, 0, 5),
        **overrides,
    }


def test_empty_training_set_produces_no_predictions(spark):
    holdout_df = make_incidents_df(
        spark, make_callout("new", 2025, point="POINT (1 2)", battalion="B01")
    )
    assert score_response_times(holdout_df, HOLDOUT_START).isEmpty()
    assert score_loss_risk(holdout_df, HOLDOUT_START).isEmpty()
    assert forecast_daily_counts(
        holdout_df, date(2025, 1, 1), date(2025, 6, 1)
    ).isEmpty()
    assert cluster_neighborhoods(holdout_df).isEmpty()
    assert rows_of(impute_neighborhoods(holdout_df, HOLDOUT_START)) == [
        ("new", None, None)
    ]


def test_models_fit_on_single_training_row(spark):
    train_row = make_callout(
        "old",
        2023,
        point="POINT (-50 -5)",
        neighborhood_district="Far",
        battalion="B01",
    )
    df = make_incidents_df(
        spark, train_row, make_callout("new", 2024, point="POINT (1 2)")
    )
    assert rows_of(score_response_times(df, HOLDOUT_START)) == [
        ("new", 300, pytest.approx(300))
    ]
    assert rows_of(score_loss_risk(df, HOLDOUT_START)) == [("new", False, 0.0)]
    assert rows_of(impute_neighborhoods(df, HOLDOUT_START)) == [("new", None, "Far")]
    ((*_, forecast),) = rows_of(
        forecast_daily_counts(df, date(2023, 5, 2), date(2023, 5, 2))
    )
    assert forecast == pytest.approx(1, abs=0.01)


def test_identical_profiles_share_a_cluster(spark):
    situation_codes = {"A": "1", "B": "2", "C": "1"}
    rows = (
        {"neighborhood_district": name, "primary_situation": code}
        for name, code in situation_codes.items()
    )
    clusters_df = cluster_neighborhoods(make_incidents_df(spark, *rows), min_rows=1)
    assert rows_of(clusters_df) == [("A", 1, 1), ("B", 1, 2), ("C", 1, 1)]


def test_models_learn_high_cardinality_categorical_feature(spark):
    """Odd-numbered neighborhoods have slow responses and losses. Each has 6 training rows and 1 holdout row."""
    df = spark.range(5_000 * 7).selectExpr(
        "string(id) AS id",
        "string(id % 5000) AS neighborhood_district",
        "make_timestamp_ntz(if(id < 5000, 2024, 2023), 5, 1, 0, 0, 0) AS alarm_dttm",
        "alarm_dttm + make_dt_interval(0, 0, 2 + 6 * (id % 2)) AS arrival_dttm",
        "id % 2 AS estimated_property_loss",
    )
    df = make_incidents_df(spark).unionByName(df, allowMissingColumns=True)
    for score_fn in (score_response_times, score_loss_risk):
        predictions = {
            int(key): value for key, _, value in score_fn(df, HOLDOUT_START).collect()
        }
        even_scores, odd_scores = (
            [predictions[key] for key in range(start, 5_000, 2)] for start in (0, 1)
        )
        assert max(even_scores) < min(odd_scores)


def test_forecast_trains_on_full_history(spark):
    recent_days = [datetime(2024, 1, 1) + timedelta(days) for days in range(366)]
    mondays = [
        datetime(2001, 1, 1) + timedelta(weeks=weeks) for weeks in range(52)
    ] * 20
    df = make_incidents_df(
        spark,
        *({"incident_date": day, "battalion": "B01"} for day in recent_days + mondays),
    )
    sunday, monday = rows_of(
        forecast_daily_counts(df, date(2025, 1, 5), date(2025, 1, 6))
    )
    assert monday[-1] > 3 * sunday[-1]


def test_clustering_isolates_three_outliers_among_thousands_of_profiles(spark):
    """All but three neighborhoods have slightly different distributions dominated by situation digit 1."""
    noise_expr = (
        "flatten(transform(sequence(0, 6), d -> array_repeat(d, int(id >> 2 * d & 3))))"
    )
    digits_expr = f"if(id < 3, array_repeat(int(7 + id), 10), concat(array_repeat(1, 400), {noise_expr}))"
    df = spark.range(6_000).selectExpr(
        "string(id) AS neighborhood_district", f"explode({digits_expr}) AS digit"
    )
    clusters_df = cluster_neighborhoods(
        df.selectExpr("*", "string(digit) AS primary_situation")
    )
    assert rows_of(clusters_df.groupBy("cluster_no").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (5_997,),
    ]
