"""Isotonic calibration of bookmaker consensus probabilities against observed outcomes."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, get, lit

from matchup_analytics.operators.games import filter_completed
from matchup_analytics.operators.odds import BIN_EDGE_EPSILON, fair_consensus
from matchup_analytics.runtime import checkpoint
from matchup_analytics.settings import FIRST_TEST_SEASON

BUCKETS = 100


def recalibrate(
    odds: DataFrame, games: DataFrame, first_test_season: str = FIRST_TEST_SEASON
) -> DataFrame:
    """Calibrate each test-season game's consensus probability using home-win rates from earlier seasons."""
    priced_games = checkpoint(
        games.select("game_id", "season", "home_win")
        .join(fair_consensus(odds).where("consensus_prob IS NOT NULL"), "game_id")
        .withColumn(
            "bucket",
            floor(col("consensus_prob") * BUCKETS + BIN_EDGE_EPSILON).cast("int"),
        )
    )
    is_test = col("season") >= first_test_season
    curve = lit(
        _fit_calibration_curve(filter_completed(priced_games.where(~is_test)))
    ).cast("array<double>")
    return priced_games.where(is_test).select(
        "game_id",
        "consensus_prob",
        "bucket",
        get(curve, "bucket").alias("calibrated_prob"),
    )


def _fit_calibration_curve(training: DataFrame) -> list[float]:
    """Return the calibrated probability for each bucket, or an empty list if there are no training games.

    Unseen buckets are forward-filled from the nearest lower observed bucket. Fitting on bucket win rates
    weighted by game count is equivalent to fitting on the individual games.
    """
    buckets = training.groupBy(expr("double(bucket) AS bucket"))
    rates = checkpoint(
        buckets.agg(avg("home_win").alias("rate"), count("*").alias("games"))
    )
    if rates.isEmpty():
        return []
    model = IsotonicRegression(
        featuresCol="bucket", labelCol="rate", weightCol="games"
    ).fit(rates)
    boundaries = model.boundaries.tolist()
    predictions = model.predictions.tolist()
    return [
        predictions[max(0, bisect_right(boundaries, bucket) - 1)]
        for bucket in range(BUCKETS + 1)
    ]
