"""Nearest-neighbour search and playing-style clustering on team-season vectors of the five metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, bool_or, broadcast, col, count, expr, lit

from matchup_analytics.functions.numbers import is_finite
from matchup_analytics.operators.neighbours import (
    ROWS_PER_TILE,
    find_nearest_neighbours,
)
from matchup_analytics.operators.season import (
    METRICS,
    filter_season_totals,
    team_metrics,
)
from matchup_analytics.runtime import checkpoint, collect_aggregates

_SEEDING_STEPS = (2, 5, 10, 20)


@dataclass(frozen=True)
class TeamProfiles:
    """``size`` rows of ``season``, ``team`` and ``point``, an array of standardised metrics."""

    points: DataFrame
    size: int
    dimensions: int


def build_team_profiles(games: DataFrame, stats: DataFrame) -> TeamProfiles:
    """Standardise team-seasons that have all five metrics. Drop constant metrics, which do not affect distances."""
    metrics = team_metrics(games, filter_season_totals(stats)).select(
        "season", "team", *METRICS
    )
    agg_exprs = {"size": count("*")}
    for name in METRICS:
        metrics = metrics.where(is_finite(name))
        agg_exprs[f"{name}_mean"] = avg(name)
        agg_exprs[f"{name}_spread"] = expr(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
        )
    metrics = checkpoint(metrics)
    summary = collect_aggregates(metrics, **agg_exprs)
    z_scores = [
        (col(name) - summary[f"{name}_mean"]) / summary[f"{name}_spread"]
        for name in METRICS
        if summary[f"{name}_spread"]
    ] or [lit(0.0)]
    return TeamProfiles(
        metrics.select("season", "team", array(*z_scores).alias("point")),
        summary["size"],
        len(z_scores),
    )


def find_similar_seasons(
    profiles: TeamProfiles, k: int = 5, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Find each team-season's ``k`` nearest neighbours among other teams' seasons."""
    return find_nearest_neighbours(
        profiles.points, profiles.size, profiles.dimensions, k, rows_per_tile
    )


def cluster_team_styles(profiles: TeamProfiles, k: int = 4, seed: int = 1) -> DataFrame:
    """Return each team-season's k-means cluster and its distance to the centroid of that cluster's members."""
    if not profiles.size:
        return profiles.points.selectExpr(
            "season", "team", "0 AS cluster", "0D AS distance"
        )
    points = profiles.points.withColumn("features", array_to_vector("point"))
    dims = range(profiles.dimensions)
    centroid = array(*(avg(col("point")[dim]) for dim in dims)).alias("centre")
    # With many duplicate points, initialisation can miss a rare one and leave a cluster empty; retry with more steps.
    for init_steps in _SEEDING_STEPS:
        k_means = KMeans(
            k=k,
            seed=seed,
            initSteps=init_steps,
            maxIter=100,
            tol=2e-3,
            predictionCol="cluster",
        )
        members = k_means.fit(points).transform(points)
        centroids = checkpoint(
            members.groupBy("cluster").agg(
                centroid, expr("min(point) < max(point) AS varied")
            )
        )
        summary = collect_aggregates(
            centroids, clusters=count("*"), divisible=bool_or("varied")
        )
        if summary["clusters"] == k or not summary["divisible"]:
            break
    squared_distance = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    # Safe to broadcast: there are at most k centroids, regardless of data size.
    return members.join(broadcast(centroids), "cluster").selectExpr(
        "season", "team", "cluster", f"sqrt({squared_distance}) AS distance"
    )
