"""Test ML jobs against a reference optimiser, brute-force results and held-out games."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from matchup_analytics.models import (
    betting,
    goals,
    logistic,
    profiles,
    projection,
    win_models,
)
from matchup_analytics.models.logistic import TrainingSet
from matchup_analytics.operators.form import FORM_DIFFS
from matchup_analytics.operators.season import METRICS, SEASON_FEATURES
from matchup_analytics.plans import features_sql, markets_sql, modelling
from matchup_analytics.runtime import create_local_dataframe
from matchup_analytics.sources.inputs import read_inputs
from matchup_analytics.store.table import Table
from tests.builders import NOON, SEASON, day, directory, frame, game, quote
from tests.compare import assert_rows, query

FIRST_TEST_SEASON = "20242025"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def predict_with_gradient_descent(train, test, features):
    """Fit L2-regularised logistic regression by gradient descent and return probabilities for the test rows."""
    train_features = train[list(features)].astype(float)
    mean = train_features.mean()
    std = train_features.std(ddof=0).replace(0, np.nan)
    x_train, x_test = (
        ((split[list(features)].astype(float) - mean) / std).fillna(0).to_numpy()
        for split in (train, test)
    )
    labels = train.home_win.to_numpy(float)
    weights = np.zeros(len(features))
    intercept = 0.0
    for _ in range(3000):
        residuals = 1 / (1 + np.exp(-intercept - x_train @ weights)) - labels
        weights -= 0.6 * (residuals @ x_train / len(x_train) + 0.01 * weights)
        intercept -= 0.6 * residuals.mean()
    return 1 / (1 + np.exp(-intercept - x_test @ weights))


def mean_log_loss(probs, labels):
    return float(-np.log(np.where(labels == 1, probs, 1 - probs)).mean())


def test_season_baseline_matches_gradient_descent_reference(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "matchup_analytics")
    rows = query(data_dir, features_sql.SEASON_ROW_FEATURES)
    train = rows[rows.season < FIRST_TEST_SEASON]
    test = rows[rows.season >= FIRST_TEST_SEASON]
    expected = zip(
        test.game_id,
        test.season,
        test.home_win.tolist(),
        predict_with_gradient_descent(train, test, SEASON_FEATURES).tolist(),
    )
    assert_rows(modelling.home_win_logistic(spark, data_dir), expected, tolerance=1e-5)
    assert "ga_per_game_diff" in caplog.text and "accuracy" in caplog.text


def test_logistic_fit_matches_mllib(spark):
    train_df = (
        spark.range(0, 30_000, numPartitions=2)
        .selectExpr(
            "string(id % 3) AS season",
            "sin(id) AS a",
            "100 + 9 * cos(id * id) AS b",
            "7D AS flat",
        )
        .selectExpr("*", "int(4 * a + (b - 100) / 9 > 2 * sin(b * 1000)) AS home_win")
    )
    model = logistic.fit(train_df, TrainingSet(("a", "b", "flat")))
    scaled_features = array(
        *((col(term.feature) - term.mean) / term.spread for term in model.terms[:2])
    )
    estimator = LogisticRegression(
        labelCol="home_win", regParam=0.01, standardization=False, tol=1e-12
    )
    expected = estimator.fit(
        train_df.withColumn("features", array_to_vector(scaled_features))
    )
    actual = [model.intercept, *model.weights().values()]
    assert actual == pytest.approx(
        [expected.intercept, *expected.coefficients, 0], abs=1e-5
    )


def test_single_class_training_data_produces_no_forecasts(spark, tmp_path):
    games = frame(
        spark,
        "games",
        [
            game("1", 0, "A", "B", 2, 1),
            game("2", 1, "A", "B", 3, 1),
            game("3", 2, "A", "B"),
        ],
    )
    assert win_models.forecast_upcoming(games, str(tmp_path)).collect() == []


def test_upcoming_games_are_scored_by_saved_model(spark, data_dir, tmp_path):
    train = query(data_dir, features_sql.ROLLING_MATCHUP_FEATURES)
    upcoming = query(data_dir, features_sql.UPCOMING_GAME_FORM)
    forecasts = modelling.score_upcoming_games(spark, data_dir, str(tmp_path)).select(
        "game_id", "home_win_prob"
    )
    assert_rows(
        forecasts,
        zip(
            upcoming.game_id,
            predict_with_gradient_descent(train, upcoming, FORM_DIFFS).tolist(),
        ),
        tolerance=1e-5,
    )
    saved_model = logistic.from_frame(Table.load(spark, str(tmp_path), "form_model"))
    assert tuple(
        saved_model.weights()
    ) == FORM_DIFFS and saved_model.train_games == len(train)


def test_window_tuning_trains_on_earlier_seasons_only(spark, awkward_dir):
    folds = []
    for window in (5, 10, 20, 40):
        rows = query(
            awkward_dir, features_sql.MATCHUP_FORM_FOR_WINDOW.format(window=window)
        ).dropna(subset="home_win")
        for season, test in rows.groupby("season"):
            train = rows[rows.season < season]
            if train.home_win.nunique() == 2:
                probs = predict_with_gradient_descent(train, test, FORM_DIFFS)
                labels = test.home_win.to_numpy(float)
                brier = float(np.mean((probs - labels) ** 2))
                folds.append(
                    (
                        window,
                        season,
                        len(train),
                        len(test),
                        mean_log_loss(probs, labels),
                        brier,
                    )
                )
    best_window = min(
        (5, 10, 20, 40),
        key=lambda window: sum(
            fold[3] * fold[4] for fold in folds if fold[0] == window
        ),
    )
    expected = [(*fold, fold[0] == best_window) for fold in folds]
    assert_rows(
        modelling.walk_forward_window_tuning(spark, awkward_dir),
        expected,
        tolerance=1e-5,
    )


def test_pregame_model_beats_base_rate_on_held_out_seasons(spark, sample_dir):
    forecasts = (
        modelling.pregame_win_model(spark, sample_dir)
        .toPandas()
        .set_index("game_id")
        .sort_index()
    )
    statement = f"FROM games LEFT JOIN ({markets_sql.FAIR_CONSENSUS}) USING (game_id) WHERE home_win IS NOT NULL"
    games = query(sample_dir, statement).set_index("game_id").sort_index()
    train = games[games.season < FIRST_TEST_SEASON]
    test = games[games.season >= FIRST_TEST_SEASON]
    pd.testing.assert_series_equal(forecasts.consensus_prob, test.consensus_prob)
    baseline_loss = mean_log_loss(train.home_win.mean(), forecasts.home_win)
    assert (
        mean_log_loss(forecasts.home_win_prob, forecasts.home_win)
        < 0.99 * baseline_loss
    )


def test_pregame_forecasts_do_not_leak_same_day_or_future_results(spark, sample_dir):
    games, stats, odds = read_inputs(
        spark, sample_dir, "games", "team_game_stats", "odds"
    )
    on_or_after_cutoff = col("date") >= "2025-01-11"
    perturbed_games = games.withColumns(
        {
            "home_win": col("home_win") != on_or_after_cutoff,
            "home_score": col("home_score") + on_or_after_cutoff.cast("int"),
        }
    )
    perturbed_stats = stats.withColumn(
        "cf_pct", expr("if(season >= '20242025', 0.1D, cf_pct)")
    )
    games_through_cutoff = games.where("date <= '2025-01-11' AND season = '20242025'")
    original_forecasts, perturbed_forecasts = (
        win_models.pregame_forecasts(*tables, odds)
        .join(games_through_cutoff, "game_id", "semi")
        .drop("home_win")
        for tables in ((games, stats), (perturbed_games, perturbed_stats))
    )
    assert games_through_cutoff.where(on_or_after_cutoff).count() > 0
    assert_rows(perturbed_forecasts, original_forecasts.collect())


def test_feature_contributions_sum_to_forecast_log_odds(spark, data_dir):
    explanations = (
        modelling.forecast_explanations(spark, data_dir)
        .toPandas()
        .sort_values(["game_id", "rank_in_game"])
    )
    by_game = explanations.groupby("game_id")
    log_odds = by_game.base_log_odds.first() + by_game.contribution.sum()
    assert (by_game.size() == len(win_models.PREGAME_FEATURES)).all()
    assert np.allclose(1 / (1 + np.exp(-log_odds)), by_game.home_win_prob.first())
    assert (
        explanations.contribution.abs()
        .groupby(explanations.game_id)
        .is_monotonic_decreasing.all()
    )
    ranking = (
        explanations.assign(size=explanations.contribution.abs())
        .groupby("importance_rank")[["size", "importance"]]
        .mean()
    )
    assert (
        np.allclose(ranking["size"], ranking.importance)
        and ranking.importance.is_monotonic_decreasing
    )


def test_backtest_settles_bets_and_beats_constant_baseline(spark, sample_dir):
    bets = modelling.model_edge_backtest(spark, sample_dir)
    best_lines = query(
        sample_dir,
        """SELECT game_id, max(home_ml) FILTER (abs(home_ml) >= 100) AS home,
                  max(away_ml) FILTER (abs(away_ml) >= 100) AS away
           FROM odds JOIN games USING (game_id)
           WHERE fetched_at::DATE <= date AND home_win IS NOT NULL AND season >= '20222023'
           GROUP BY game_id HAVING home + away IS NOT NULL""",
    )
    assert_rows(
        bets.select("game_id", "best_home_ml", "best_away_ml"),
        best_lines.to_numpy().tolist(),
    )
    settled_bets = bets.toPandas()
    for bet in settled_bets.itertuples():
        home_net_odds, away_net_odds = (
            line / 100 if line > 0 else -100 / line
            for line in (bet.best_home_ml, bet.best_away_ml)
        )
        edges = {
            "none": 0,
            "home": bet.model_prob * (1 + home_net_odds) - 1,
            "away": (1 - bet.model_prob) * (1 + away_net_odds) - 1,
        }
        profits = {
            "none": 0,
            "home": home_net_odds if bet.home_win else -1,
            "away": -1 if bet.home_win else away_net_odds,
        }
        assert bet.bet_side == max(
            edges, key=edges.get
        ) and bet.profit == pytest.approx(profits[bet.bet_side])
    baseline_loss = mean_log_loss(settled_bets.home_win.mean(), settled_bets.home_win)
    assert mean_log_loss(settled_bets.model_prob, settled_bets.home_win) < baseline_loss


def test_upcoming_bets_select_stronger_team_only_with_positive_edge(spark):
    completed_games = [
        game(f"h{n}", n, "strong", "weak", 4, 1) for n in range(0, 40, 2)
    ]
    completed_games += [
        game(f"a{n}", n, "weak", "strong", 1, 4) for n in range(1, 40, 2)
    ]
    unplayed_games = [
        game(game_id, 50, "weak", "strong")
        for game_id in ("generous", "mean", "unpriced")
    ]
    offers = [
        ("generous", "first", -110, -110),
        ("generous", "second", -140, 120),
        ("mean", "first", 100, -(10**6)),
    ]
    odds = [
        dict(
            zip(("game_id", "bookmaker", "home_ml", "away_ml"), offer), fetched_at=NOON
        )
        for offer in offers
    ]
    (bet,) = betting.select_upcoming_bets(
        frame(spark, "games", completed_games + unplayed_games),
        frame(spark, "odds", odds),
    ).collect()
    assert (bet.game_id, bet.bet_side, bet.bookmaker, bet.line) == (
        "generous",
        "away",
        "second",
        120,
    )
    assert bet.model_prob < 0.1 and bet.edge == pytest.approx(
        (1 - bet.model_prob) * 2.2 - 1
    )


@pytest.mark.parametrize(
    "as_of, backed", [(None, ["next"]), (str(day(19)), ["g20", "next", "postponed"])]
)
def test_upcoming_bets_only_include_games_after_as_of_date(spark, as_of, backed):
    completed_games = [
        game(f"g{n}", n, *(("strong", "weak", 4, 1), ("weak", "strong", 1, 4))[n % 2])
        for n in range(30)
    ]
    unplayed_games = [
        game(game_id, n, "strong", "weak")
        for game_id, n in (("abandoned", 10), ("postponed", 29), ("next", 30))
    ]
    ids_with_odds = ["g19", "g20", "abandoned", "postponed", "next"]
    odds = [
        dict(
            game_id=game_id,
            bookmaker="book",
            home_ml=200,
            away_ml=-(10**6),
            fetched_at=NOON,
        )
        for game_id in ids_with_odds
    ]
    bets = betting.select_upcoming_bets(
        frame(spark, "games", completed_games + unplayed_games),
        frame(spark, "odds", odds),
        as_of,
    )
    assert sorted(bet.game_id for bet in bets.collect()) == backed


def test_closing_line_value_uses_closing_consensus(spark):
    # With no earlier season to train on, the model predicts 0.5 and bets on any line above +100.
    lines = {
        "1": (150, -200),
        "2": (-200, 150),
        "3": (-400, 300),
        "4": (-110, -110),
        "unquoted": (150, 100),
    }
    games = frame(
        spark, "games", [game(game_id, 0, "A", "B", 1, 0) for game_id in lines]
    )
    odds = [
        dict(game_id=game_id, bookmaker="b", home_ml=h, away_ml=a, fetched_at=NOON)
        for game_id, (h, a) in lines.items()
    ]
    quotes = [
        quote(i, 0, -300, 300, game_id=game_id)
        for i, game_id in enumerate(lines)
        if game_id != "unquoted"
    ]
    actual_df = betting.closing_line_value(
        games, frame(spark, "odds", odds), frame(spark, "odds_quotes", quotes)
    )
    assert_rows(
        actual_df.select("bet_side", "closing_value", "beat_close"),
        [
            ("home", 0.875, True),
            ("away", -0.375, False),
            ("away", 0.0, False),
            ("none", None, None),
        ],
    )


def test_season_projection_matches_exact_enumeration(spark):
    # Half the games went to overtime. A has 2 points and B has 1, so B finishes first if it beats A in regulation
    # and ties for first if it wins in overtime. X and Y are not in the team directory and have no remaining games.
    games = [
        game("1", 0, "A", "B", 2, 1, went_to_ot=True),
        game("2", 0, "X", "Y", 2, 1),
        game("3", 1, "A", "B"),
    ]
    games += [game("4", 1, "Z", "W"), game("5", 0, "A", "old", 0, 9, season="20202021")]
    forecasts = create_local_dataframe(
        spark, [("3", 0.2)], "game_id string, home_win_prob double"
    )
    teams = frame(spark, "team_directory", directory("A", "B"))
    actual_df = projection.project_season(
        frame(spark, "games", games), forecasts, teams, SEASON
    ).checkpoint()
    expected = [
        ("A", "L1", 2, 1, 2.8, 0.4),
        ("B", "L1", 1, 1, 2.7, 0.6),
        ("X", "unknown", 2, 0, 2.0, 0.5),
    ]
    expected += [
        ("Y", "unknown", 0, 0, 0.0, 0.0),
        *((team, "unknown", 0, 1, 1.25, 0.25) for team in "ZW"),
    ]
    assert_rows(actual_df, expected, tolerance=0.015)
    assert_rows(
        actual_df.groupBy("league").sum("first_place_prob"),
        [("L1", 1.0), ("unknown", 1.0)],
    )


def test_goal_forecasts_beat_mean_baseline_on_train_and_test_sets(
    spark, sample_dir, tmp_path
):
    forecasts = modelling.goal_rate_model(spark, sample_dir, str(tmp_path)).toPandas()
    games = query(sample_dir, "FROM games").merge(forecasts, validate="1:1")
    assert len(games) == len(forecasts)
    labelled = games.dropna(subset=["home_score", "away_score"])
    actual = labelled[["home_score", "away_score"]].to_numpy(float)
    predicted = labelled[["expected_home_goals", "expected_away_goals"]].to_numpy()
    is_test = labelled.is_test.to_numpy()
    for mask in (is_test, ~is_test):
        baseline_mse = np.mean((actual[mask] - actual[~is_test].mean(axis=0)) ** 2)
        assert np.mean((actual[mask] - predicted[mask]) ** 2) < 0.99 * baseline_mse
    assert Table.load(spark, str(tmp_path), "team_goal_rates").columns == [
        "team",
        "attack",
        "defence",
    ]


def test_goal_forecasts_ignore_test_scores_and_treat_unseen_teams_as_average(spark):
    train_games = [game("1", 0, "A", "B", 4, 0), game("2", 0, "B", "A", 2, 0)]
    models = [
        goals.fit_goal_model(
            frame(spark, "games", [*train_games, game("3", 500, "A", "B", score, 0)])
        )
        for score in (0, 9)
    ]
    assert_rows(models[0].teams, models[1].teams.collect())
    cold_start_forecast = (
        models[0].forecast(frame(spark, "games", [game("4", 501, "X", "Y")])).first()
    )
    assert (
        cold_start_forecast.expected_home_goals == pytest.approx(3)
        and 0 < cold_start_forecast.expected_away_goals < 0.01
    )


def standardised_metrics(data_dir):
    metrics = (
        query(data_dir, features_sql.SEASON_METRICS)
        .set_index(["season", "team"])[list(METRICS)]
        .dropna()
    )
    return (metrics - metrics.mean()) / metrics.std(ddof=0)


def assert_nearest_neighbours(actual_df, points):
    neighbours_by_key = {
        key: rows.sort_values("neighbour_no")
        for key, rows in actual_df.toPandas().groupby(["season", "team"])
    }
    teams = points.index.get_level_values("team")
    for (season, team), point in points.iterrows():
        distances = ((points[teams != team] - point) ** 2).sum(axis=1) ** 0.5
        rows = neighbours_by_key[season, team]
        neighbour_keys = list(zip(rows.neighbour_season, rows.neighbour_team))
        assert rows.neighbour_no.tolist() == list(
            range(1, len(set(neighbour_keys)) + 1)
        )
        assert rows.distance.tolist() == pytest.approx(distances.nsmallest(5).tolist())
        assert rows.distance.tolist() == pytest.approx(
            distances[neighbour_keys].tolist()
        )


def test_similar_seasons_match_brute_force_nearest_neighbours(spark, data_dir):
    assert_nearest_neighbours(
        modelling.similar_team_seasons(spark, data_dir), standardised_metrics(data_dir)
    )


def test_nearest_neighbours_are_exact_with_small_tiles_duplicates_ties_and_outliers(
    spark,
):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [
            np.zeros((150, 3)),
            rng.normal(size=(200, 3)),
            rng.integers(0, 3, (98, 3)),
            [[90, 0, 0]] * 2,
        ]
    )
    keys = [(f"s{i}", f"t{i % 40}") for i in range(len(vectors))]
    rows = [(*key, point) for key, point in zip(keys, vectors.tolist())]
    points = create_local_dataframe(
        spark, rows, "season string, team string, point array<double>"
    )
    actual_df = profiles.find_similar_seasons(
        profiles.TeamProfiles(points, len(vectors), 3), rows_per_tile=8
    )
    assert_nearest_neighbours(
        actual_df,
        pd.DataFrame(
            vectors, pd.MultiIndex.from_tuples(keys, names=["season", "team"])
        ),
    )


def test_style_clusters_have_low_inertia_and_consistent_assignments(spark, sample_dir):
    points = standardised_metrics(sample_dir)
    assignments = modelling.team_style_clusters(spark, sample_dir).toPandas()
    assignments = assignments.set_index(["season", "team"]).loc[points.index]
    centroids = points.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert np.allclose(
        assignments.distance, distances[np.arange(len(points)), assignments.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == assignments.cluster) >= 0.98
    assert (assignments.distance**2).sum() <= 0.45 * (points**2).sum().sum()


@pytest.mark.parametrize("rare", [[], [1.0], [1e-3, 1.0, 1e6]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, rare):
    rows = [
        ("s", f"t{i}", [coordinate]) for i, coordinate in enumerate([0.0] * 200 + rare)
    ]
    points = create_local_dataframe(
        spark, rows, "season string, team string, point array<double>"
    )
    assignments = profiles.cluster_team_styles(
        profiles.TeamProfiles(points, len(rows), 1)
    )
    assert_rows(
        assignments.select("cluster", "distance").distinct(),
        [(cluster_id, 0.0) for cluster_id in range(len(rare) + 1)],
    )
