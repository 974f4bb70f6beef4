"""Walk-forward validation: each season is predicted by a model trained only on earlier seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from matchup_analytics.functions.numbers import log_loss, squared_error
from matchup_analytics.models.logistic import (
    LogisticModel,
    TrainingSet,
    fit_all,
    score_by_key,
)
from matchup_analytics.operators.form import FORM_DIFFS, FORM_RATES, with_forms
from matchup_analytics.operators.games import get_team_results
from matchup_analytics.operators.matchups import (
    diff_columns,
    pivot_appearances,
    with_diffs,
)
from matchup_analytics.runtime import checkpoint, create_local_dataframe

CANDIDATE_WINDOWS = (5, 10, 20, 40)

_TUNING_SCHEMA = """window_size int, test_season string, train_games bigint, test_games bigint,
    log_loss double, brier double, is_best boolean"""


def fit_per_season(
    examples: DataFrame, feature_sets: Sequence[tuple[str, ...]], first_season: str = ""
) -> dict[TrainingSet, LogisticModel]:
    """Fit a model per feature set and season from ``first_season`` onward, each trained on the preceding seasons."""
    test_seasons = (
        examples.where(col("season") >= first_season).select("season").distinct()
    )
    seasons = sorted(season for (season,) in test_seasons.collect())
    return fit_all(
        examples,
        [
            TrainingSet(features, season)
            for features in feature_sets
            for season in seasons
        ],
    )


def tune_window(
    games: DataFrame, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Compute log loss and Brier score per form window and test season; ``is_best`` marks the best window overall."""
    examples = checkpoint(_diffs_for_all_windows(games, windows))
    window_by_features = {
        tuple(f"{rate}_{size}_diff" for rate in FORM_RATES): size for size in windows
    }
    models = {
        (window_by_features[train_set.features], train_set.before_season): model
        for train_set, model in fit_per_season(
            examples, list(window_by_features)
        ).items()
    }

    stack_args = ", ".join(
        f"{size}, {', '.join(features)}"
        for features, size in window_by_features.items()
    )
    stacked = examples.selectExpr(
        "season",
        "home_win",
        f"stack({len(window_by_features)}, {stack_args}) AS (size, {', '.join(FORM_DIFFS)})",
    )
    prob = col("home_win_prob")
    label = col("home_win")
    fold_metrics = (
        score_by_key(stacked, ["size", "season"], FORM_DIFFS, models)
        .groupBy("size", "season")
        .agg(
            count(prob).alias("games"),
            avg(log_loss(prob, label)).alias("loss"),
            avg(squared_error(prob, label)).alias("brier"),
        )
    )
    folds = sorted(fold_metrics.where("games > 0").collect())
    best_size = min(
        sorted(windows),
        key=lambda size: sum(
            fold.loss * fold.games for fold in folds if fold.size == size
        ),
    )
    rows = [
        (
            size,
            season,
            models[size, season].train_games,
            test_games,
            loss,
            brier,
            size == best_size,
        )
        for size, season, test_games, loss, brier in folds
    ]
    return create_local_dataframe(games.sparkSession, rows, _TUNING_SCHEMA)


def _diffs_for_all_windows(games: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Return each completed game's season, label and ``<rate>_<window>_diff`` columns in one pass over team history."""
    rates = {
        f"{rate}_{size}": f"forms[{i}].{rate}"
        for i, size in enumerate(windows)
        for rate in FORM_RATES
    }
    team_results = get_team_results(games)
    num_rows = team_results.count()
    forms = with_forms(team_results, windows, log_rows=num_rows).withColumns(
        {name: expr(sql) for name, sql in rates.items()}
    )
    matchups = pivot_appearances(
        forms, ("game_id", "season", "home_win"), list(rates), num_rows
    )
    return with_diffs(matchups, list(rates)).select(
        "season", "home_win", *diff_columns(list(rates))
    )
