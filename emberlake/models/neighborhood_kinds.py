"""Cluster neighborhoods by their distribution of incident situations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from emberlake.storage.scratch import materialize

_DIGITS = range(10)
_MAX_ITERATIONS = 1_000
_SEED_TRIALS = 20
_MEAN_PROFILE_EXPR = (
    f"array({', '.join(f'avg(profile[{digit}])' for digit in _DIGITS)}) AS mean"
)

Centroids = list[list[float]]


def cluster_neighborhoods(
    incidents: DataFrame, num_clusters: int = 4, min_rows: int = 10
) -> DataFrame:
    """Cluster neighborhoods by the distribution of their situation codes' first digits.

    Runs k-means over all profiles until the centroids converge. Unlike MLlib's implementation, it
    leaves no cluster empty while distinct profiles remain. Clusters are numbered from 1, ordered
    by their alphabetically first neighborhood.
    """
    profiles = materialize(
        _build_profiles(incidents).filter(f"incident_count >= {min_rows:d}")
    )
    centroids = _init_centroids(profiles, num_clusters)
    if not centroids:
        return profiles.selectExpr(
            "neighborhood_district", "incident_count", "1 AS cluster_no"
        )

    min_name = expr("min(neighborhood_district) AS first_name")
    for _ in range(_MAX_ITERATIONS):
        assignments = _nearest(profiles, [centroids])
        clusters = sorted(
            assignments.groupBy("group")
            .agg(expr(_MEAN_PROFILE_EXPR), min_name)
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        if len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=1e-9
        ):
            break
        while len(means) < len(centroids):
            # Reseed an empty cluster with the profile farthest from its nearest centroid.
            means.append(
                _nearest(profiles, [means]).orderBy(desc("distance")).first().profile
            )
        centroids = means
    else:
        raise RuntimeError(
            f"the groups were still moving after {_MAX_ITERATIONS} passes"
        )

    ordered_ids = (
        str(row.group) for row in sorted(clusters, key=lambda row: row.first_name)
    )
    cluster_no_expr = (
        f"int(array_position(array({', '.join(ordered_ids)}), group)) AS cluster_no"
    )
    return assignments.selectExpr(
        "neighborhood_district", "incident_count", cluster_no_expr
    )


def _build_profiles(incidents: DataFrame) -> DataFrame:
    shares = ", ".join(
        f"avg(int(primary_situation LIKE '{digit}%'))" for digit in _DIGITS
    )
    return (
        incidents.filter(
            "neighborhood_district IS NOT NULL AND primary_situation RLIKE '^[0-9]'"
        )
        .groupBy("neighborhood_district")
        .agg(expr("count(*) AS incident_count"), expr(f"array({shares}) AS profile"))
    )


def _nearest(profiles: DataFrame, trials: list[Centroids]) -> DataFrame:
    """Return each profile's nearest centroid (`group`) and squared `distance` for each `trial`."""

    def to_sql_array(values: list) -> str:
        return f"array({', '.join(to_sql_array(v) if isinstance(v, list) else f'{v!r}D' for v in values)})"

    squared_diffs = "zip_with(profile, centre, (own, its) -> (own - its) * (own - its))"
    distance = f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
    candidates = f"transform(centres, (centre, at) -> struct({distance} AS distance, at AS group))"
    trial_profiles = profiles.selectExpr(
        "*", f"posexplode({to_sql_array(trials)}) AS (trial, centres)"
    )
    return trial_profiles.selectExpr(
        "* EXCEPT (centres)", f"inline(array(array_min({candidates})))"
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Return the cluster means of the best of several k-means++ initializations.

    All trials sample their next centroid from all profiles in one aggregation. Sampling is weighted
    by squared distance to the trial's nearest centroid: each profile's exponential variate is
    divided by that distance, and the minimum is selected.
    """
    variate_template = "-ln((pmod(xxhash64(neighborhood_district, trial, {}), 1000003) + 0.5) / 1000003)"
    trial_numbers = f"explode(sequence(0, {_SEED_TRIALS - 1})) AS trial"
    candidates = profiles.selectExpr("*", trial_numbers, "1D AS distance")
    trials: list[Centroids] = [[] for _ in range(_SEED_TRIALS)]
    for index in range(num_clusters):
        next_centroid = expr(
            f"min_by(profile, struct({variate_template.format(index)} / distance, profile))"
        )
        for trial, profile in (
            candidates.filter("distance > 0")
            .groupBy("trial")
            .agg(next_centroid)
            .collect()
        ):
            trials[trial].append(profile)
        if not trials[0]:
            return []
        candidates = _nearest(profiles, trials)

    variance = " + ".join(f"var_pop(profile[{digit}])" for digit in _DIGITS)
    clusters = candidates.groupBy("trial", "group").agg(
        expr(_MEAN_PROFILE_EXPR), expr(f"count(*) * ({variance}) AS spread")
    )
    trial_results = clusters.groupBy("trial").agg(
        expr("round(sum(spread), 9) AS spread"),
        expr("sort_array(collect_list(mean)) AS means"),
    )
    return trial_results.orderBy("spread", "trial").first().means
