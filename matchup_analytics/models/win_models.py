"""Home-win models: a season baseline, a pre-game model and forecasts for upcoming games."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from matchup_analytics.functions.numbers import log_loss, squared_error
from matchup_analytics.models import logistic
from matchup_analytics.models.logistic import LogisticModel, TrainingSet
from matchup_analytics.operators.form import (
    FORM_DIFFS,
    FORM_RATES,
    compute_matchup_form,
    with_form,
)
from matchup_analytics.operators.games import (
    explode_appearances,
    filter_completed,
    get_unfinished_games,
)
from matchup_analytics.operators.history import with_decayed_form
from matchup_analytics.operators.hot_keys import find_hot_keys, with_day
from matchup_analytics.operators.matchups import (
    attach_sides,
    diff_columns,
    pivot_appearances,
    with_diffs,
)
from matchup_analytics.operators.odds import fair_consensus
from matchup_analytics.operators.season import (
    SEASON_FEATURES,
    prior_season,
    season_features,
    filter_season_totals,
    with_chance_share,
)
from matchup_analytics.runtime import checkpoint, spread
from matchup_analytics.settings import FIRST_TEST_SEASON, FORM_WINDOW
from matchup_analytics.store.table import Table, save_table

log = logging.getLogger(__name__)

# Long-run form decays with this half-life, and its shrinkage factor reaches 0.5 after this many games.
LONG_HALF_LIFE_DAYS = 240
SHRINKAGE_GAMES = 15

_RESULT_METRICS = (*FORM_RATES, "long_win_pct", "long_goal_margin")
_SHARE_METRICS = ("cf_pct", "xgf_pct", "hdcf_pct")
_PRIOR_METRICS = tuple(f"prior_{name}" for name in _SHARE_METRICS)

RESULT_FEATURES = tuple(diff_columns(_RESULT_METRICS))
PREGAME_FEATURES = (*RESULT_FEATURES, *diff_columns(_PRIOR_METRICS))

_ID_AND_LABEL_COLUMNS = ("game_id", "season", "home_win")


def result_features(games: DataFrame) -> DataFrame:
    """Compute ten-game and long-run form for every game, finished or not, using only strictly earlier dates."""
    shrinkage_factor = f"history_games / (history_games + {SHRINKAGE_GAMES})"
    team_games = explode_appearances(games)
    hot_teams = find_hot_keys(team_games, ["team"])
    num_rows = team_games.count()
    hot_days = find_hot_keys(with_day(team_games), ["team", "day"]) if hot_teams else []
    recent_form = with_form(
        team_games, hot_teams=hot_teams, log_rows=num_rows, hot_days=hot_days
    )
    forms = with_decayed_form(
        recent_form, LONG_HALF_LIFE_DAYS, hot_teams, num_rows, hot_days
    ).selectExpr(
        "*",
        f"(decayed_win_pct - 0.5) * {shrinkage_factor} AS long_win_pct",
        f"(decayed_gf_per_game - decayed_ga_per_game) * {shrinkage_factor} AS long_goal_margin",
    )
    matchups = pivot_appearances(
        forms,
        (*_ID_AND_LABEL_COLUMNS, "date", "home_team", "away_team"),
        _RESULT_METRICS,
        num_rows,
    )
    return with_diffs(matchups, _RESULT_METRICS)


def build_pregame_features(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Build point-in-time features for completed games: form and the prior season's share metrics."""
    # Some sources report shares as percentages (0 to 100).
    shares = with_chance_share(filter_season_totals(stats)).selectExpr(
        "season AS prior_season",
        "team",
        *(
            f"if({name} > 1, {name} / 100, {name}) AS prior_{name}"
            for name in _SHARE_METRICS
        ),
    )
    features = result_features(filter_completed(games)).withColumn(
        "prior_season", prior_season()
    )
    matchups = attach_sides(
        features,
        shares,
        ["prior_season"],
        _PRIOR_METRICS,
        fixtures=filter_completed(games),
    )
    return with_diffs(matchups, _PRIOR_METRICS).select(
        *_ID_AND_LABEL_COLUMNS, *PREGAME_FEATURES
    )


def score_season_baseline(
    games: DataFrame, stats: DataFrame, first_test_season: str = FIRST_TEST_SEASON
) -> DataFrame:
    """Score the test seasons on the 15 season features. These leak future data, so the model is explanatory only."""
    features = season_features(games, filter_season_totals(stats))
    model, scored = _train_and_score(
        features, TrainingSet(SEASON_FEATURES, first_test_season)
    )
    if model:
        prob = col("home_win_prob")
        label = col("home_win")
        correct = ((prob >= 0.5) == (label == 1)).cast("int")
        loss, accuracy = scored.agg(avg(log_loss(prob, label)), avg(correct)).first()
        log.info(
            "Season baseline: intercept %s, weights %s",
            model.intercept,
            model.weights(),
        )
        log.info(
            "Season baseline on the test seasons: log loss %s, accuracy %s",
            loss,
            accuracy,
        )
    return scored.select(*_ID_AND_LABEL_COLUMNS, "home_win_prob")


def pregame_forecasts(
    games: DataFrame,
    stats: DataFrame,
    odds: DataFrame,
    first_test_season: str = FIRST_TEST_SEASON,
) -> DataFrame:
    """Forecast the test seasons from pre-game features and join the bookmaker consensus for comparison."""
    _, scored = _train_and_score(
        build_pregame_features(games, stats),
        TrainingSet(PREGAME_FEATURES, first_test_season),
    )
    consensus = fair_consensus(spread(odds, ["game_id"], odds.count() + games.count()))
    forecasts = checkpoint(
        scored.join(consensus.hint("merge"), "game_id", "left").select(
            *_ID_AND_LABEL_COLUMNS, "home_win_prob", "consensus_prob"
        )
    )
    metric_exprs = [
        avg(loss_fn(col(column), col("home_win"))).alias(f"{forecaster}_{name}")
        for forecaster, column in (
            ("model", "home_win_prob"),
            ("consensus", "consensus_prob"),
        )
        for name, loss_fn in (("log_loss", log_loss), ("brier", squared_error))
    ]
    comparison = forecasts.where("consensus_prob IS NOT NULL").agg(
        count("*").alias("games"), *metric_exprs
    )
    log.info("Pre-game model against the bookmakers: %s", comparison.first().asDict())
    return forecasts


def explain_forecasts(
    games: DataFrame, stats: DataFrame, first_test_season: str = FIRST_TEST_SEASON
) -> DataFrame:
    """Return one row per pre-game forecast and feature, with the feature's ``contribution`` to the log odds.

    A game's contributions and ``base_log_odds`` sum to the log odds of its forecast; in a linear model the
    contributions are Shapley values. ``importance`` is the feature's mean absolute contribution over all games.
    """
    train_set = TrainingSet(PREGAME_FEATURES, first_test_season)
    model, scored = _train_and_score(build_pregame_features(games, stats), train_set)
    contributions = (
        model.contributions() if model else dict.fromkeys(PREGAME_FEATURES, lit(0.0))
    )
    means = scored.agg(*(avg(F.abs(value)) for value in contributions.values())).first()
    importance = {name: mean or 0.0 for name, mean in zip(contributions, means)}
    feature_structs = [
        struct(
            (-F.abs(contributions[name])).alias("weakness"),
            lit(name).alias("feature"),
            col(name).alias("feature_value"),
            contributions[name].alias("contribution"),
            lit(importance[name]).alias("importance"),
            lit(rank).alias("importance_rank"),
        )
        for rank, name in enumerate(
            sorted(importance, key=importance.get, reverse=True), start=1
        )
    ]
    forecast_cols = ("game_id", "season", "home_win_prob", "base_log_odds")
    return (
        scored.withColumn("base_log_odds", lit(model.intercept if model else 0.0))
        .select(
            *forecast_cols,
            posexplode(sort_array(array(*feature_structs))).alias("position", "part"),
        )
        .selectExpr(*forecast_cols, "position + 1 AS rank_in_game", "part.*")
        .drop("weakness")
    )


def forecast_upcoming(
    games: DataFrame, root: str, window: int = FORM_WINDOW
) -> DataFrame:
    """Train on all completed games, save and reload the model, then write forecasts for unfinished games."""
    spark = games.sparkSession
    fixture_cols = ("game_id", "date", "home_team", "away_team")
    columns = (*fixture_cols, "season", "home_win")
    features = checkpoint(
        compute_matchup_form(explode_appearances(games), columns, window).select(
            *columns, *FORM_DIFFS
        )
    )
    model = logistic.fit(filter_completed(features), TrainingSet(FORM_DIFFS))
    if model:
        save_table(logistic.to_frame(spark, model), root, "form_model", ("place",))
        model = logistic.from_frame(Table.load(spark, root, "form_model"))
    forecasts = score(get_unfinished_games(features), model).select(
        *fixture_cols, "home_win_prob"
    )
    return save_table(forecasts, root, "forecasts", ("game_id",))


def score(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add ``home_win_prob``. If ``model`` is ``None``, return an empty DataFrame with the output schema."""
    if model is None:
        log.warning(
            "The training games do not hold both outcomes, so no model was fitted"
        )
        return df.withColumn("home_win_prob", lit(None).cast("double")).where(
            lit(False)
        )
    return df.withColumn("home_win_prob", model.probability())


def _train_and_score(
    features: DataFrame, train_set: TrainingSet
) -> tuple[LogisticModel | None, DataFrame]:
    examples = checkpoint(features.select(*_ID_AND_LABEL_COLUMNS, *train_set.features))
    model = logistic.fit(examples, train_set)
    return model, score(examples.where(col("season") >= train_set.before_season), model)
