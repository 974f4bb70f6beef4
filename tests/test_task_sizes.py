"""Test that task count scales with input size while task size stays bounded and results are unchanged."""

import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from matchup_analytics.ingest.diagnostics import find_conflicting_duplicates
from matchup_analytics.models import betting, projection, walk_forward, win_models
from matchup_analytics.operators import form, history, matchups, quotes
from matchup_analytics.operators.games import SIDES
from matchup_analytics.operators.season import prior_season_features, season_features
from matchup_analytics.plans.streams import stream_feed_sessions
from tests import builders
from tests.builders import frame, game
from tests.compare import assert_rows

TASK_ROWS = 160
SMALL_TASKS = {"spark.matchup.taskRows": TASK_ROWS, "spark.sql.shuffle.partitions": 2}
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
GAMES, PLAYED, TEAMS = 600, 540, 200


@pytest.fixture
def games(spark):
    def make_game(n):
        scores = (n % 5, n % 3) if n < PLAYED else ()
        season = ("20222023", "20232024", "20242025")[n // TEAMS]
        return game(
            str(n),
            n // 20,
            f"T{n % TEAMS}",
            f"T{(7 * n + 1) % TEAMS}",
            *scores,
            season=season,
        )

    return frame(spark, "games", map(make_game, range(GAMES))).coalesce(1)


@pytest.fixture
def odds(spark):
    prices = {"home_ml": 150, "away_ml": 130, "fetched_at": builders.NOON}
    rows = [
        {"game_id": str(n), "bookmaker": bookmaker, **prices}
        for n in range(GAMES)
        for bookmaker in "ab"
    ]
    return frame(spark, "odds", rows).coalesce(1)


@pytest.fixture
def in_small_tasks(spark, configured):
    """Provide a runner that asserts a job produces the same rows under SMALL_TASKS.

    The runner returns the maximum tasks per stage and the maximum output rows per task.
    """
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run(job):
        expected = job().collect()
        job_group_id = uuid.uuid4().hex
        assert expected
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            with configured(SMALL_TASKS):
                actual_df = job().withColumn("task", spark_partition_id()).checkpoint()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert_rows(actual_df.drop("task"), expected)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id)
            for job_info in jobs
            for stage_id in job_info.stageIds
        ]
        return (
            max(stage.numTasks for stage in stages if stage),
            actual_df.select("task").toPandas().value_counts().max(),
        )

    return run


def test_form_features_have_bounded_task_size(games, in_small_tasks):
    for job in (form.rolling_form, form.matchup_form, win_models.result_features):
        _, max_task_rows = in_small_tasks(lambda job=job: job(games))
        assert max_task_rows <= TASK_ROWS


def test_upcoming_bets_task_count_scales_with_history_size(games, odds, in_small_tasks):
    max_stage_tasks, _ = in_small_tasks(
        lambda: betting.select_upcoming_bets(games, odds)
    )
    assert max_stage_tasks >= 8 * GAMES / TASK_ROWS


def test_closing_consensus_and_line_value_have_bounded_task_size(
    spark, games, odds, in_small_tasks
):
    feed = frame(
        spark,
        "odds_quotes",
        [builders.quote(n, n % 7, 110 + n, -120, str(n % GAMES)) for n in range(1200)],
    )
    for job in (
        lambda: quotes.closing_consensus(feed, games),
        lambda: betting.closing_line_value(games, odds, feed),
    ):
        _, max_task_rows = in_small_tasks(job)
        assert max_task_rows <= TASK_ROWS


def test_forecast_explanation_task_count_scales_with_history_size(
    spark, games, in_small_tasks
):
    stats = frame(spark, "team_game_stats", [])
    max_stage_tasks, _ = in_small_tasks(
        lambda: win_models.explain_forecasts(games, stats)
    )
    assert max_stage_tasks >= 8 * PLAYED / TASK_ROWS


def test_backtest_has_bounded_task_size(games, odds, in_small_tasks):
    _, max_task_rows = in_small_tasks(
        lambda: betting.backtest_edge_strategy(games, odds)
    )
    assert max_task_rows <= TASK_ROWS


def test_forecast_consensus_join_has_bounded_task_size(
    spark, games, odds, in_small_tasks
):
    stats = frame(spark, "team_game_stats", [])
    filled_odds = odds.fillna({"home_implied_prob": 0.6, "away_implied_prob": 0.5})
    _, max_task_rows = in_small_tasks(
        lambda: win_models.pregame_forecasts(games, stats, filled_odds, "20232024")
    )
    assert max_task_rows <= TASK_ROWS


def test_find_conflicting_duplicates_bounds_task_size_and_handles_hot_keys(
    spark, in_small_tasks, hot_keys
):
    def make_fetch(fetch_id, home_score, game_ids):
        return builders.fetch(
            fetch_id,
            *(builders.entry(n, home_score) for n in game_ids),
            src_team=f"T{fetch_id}",
        )

    rows = [
        make_fetch(0, 3, range(GAMES)),
        make_fetch(1, 1, range(GAMES)),
        *(make_fetch(n, None, [0]) for n in range(2, 20)),
    ]
    fetches = frame(spark, "schedule_fetches", rows)
    _, max_task_rows = in_small_tasks(lambda: find_conflicting_duplicates(fetches))
    assert max_task_rows <= TASK_ROWS
    expected = [
        (1, "0", 20, 3, 20, True),
        *((1, str(n), 2, 2, 2, True) for n in range(1, GAMES)),
    ]
    for hot_key_threshold in (10, 100):
        with hot_keys(hot_key_threshold):
            assert_rows(find_conflicting_duplicates(fetches), expected)


def test_form_variants_have_bounded_task_size(games, in_small_tasks):
    windows = (5, 10, 20)
    _, max_task_rows = in_small_tasks(
        lambda: form.compute_form_variants(games, windows)
    )
    assert max_task_rows <= len(windows) * TASK_ROWS


def run_season_projection(spark, games):
    forecasts = games.selectExpr("game_id", "0.6D AS home_win_prob")
    team_rows = [
        {"list_pos": n, "abbr": f"T{n}", "league": f"L{n % 10}"} for n in range(TEAMS)
    ]
    return projection.project_season(
        games, forecasts, frame(spark, "team_directory", team_rows), builders.SEASON
    )


def test_projection_checkpoints_scheduled_games_not_simulations(spark, games):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/rdd-*"))
    projection_df = run_season_projection(spark, games)
    assert len(projection_df.collect()) == TEAMS
    bytes_written = sum(
        file.stat().st_size
        for rdd_dir in set(checkpoint_dir.glob("*/rdd-*")) - existing_dirs
        for file in rdd_dir.iterdir()
    )
    assert 0 < bytes_written < TEAMS * projection.PLAYOUTS / 4


def test_projection_is_independent_of_team_and_game_batch_sizes(
    spark, games, monkeypatch
):
    expected = run_season_projection(spark, games).collect()
    monkeypatch.setattr(projection, "_TEAMS_PER_LOT", 6)
    monkeypatch.setattr(projection, "_GAMES_PER_LOT", 1)
    assert any(team.games_left > 1 for team in expected)
    assert_rows(run_season_projection(spark, games), expected)


def test_window_tuning_task_count_scales_with_history_size(games, in_small_tasks):
    max_stage_tasks, _ = in_small_tasks(lambda: walk_forward.tune_window(games, (1, 3)))
    assert max_stage_tasks >= 8 * PLAYED / TASK_ROWS


def test_quote_backlog_is_logged_with_bounded_task_size(
    spark, configured, hot_keys, tmp_path
):
    quote_rows = [builders.quote(n, n, 110, -120) for n in range(1000)]
    data_dir = builders.write_input_tables(
        tmp_path / "in", odds_quotes=quote_rows * 2 + quote_rows[:1] * 300
    )
    with configured(SMALL_TASKS), hot_keys(100):
        sessions = stream_feed_sessions(spark, data_dir, str(tmp_path / "out"))
    assert_rows(
        sessions,
        [
            (
                "book",
                builders.minutes_after_noon(0),
                builders.minutes_after_noon(999),
                1000,
            )
        ],
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/feed_session_log/data/**/*.parquet")
    ]
    assert sum(row_counts) == 1000 and max(row_counts) <= TASK_ROWS


@pytest.fixture
def stats(spark):
    rows = [
        {
            "game_id": f"{season}_T{n}",
            "team": f"T{n}",
            "season": season,
            "goals_for": n,
            "cf_pct": 30.0 + (n + i) % 40,
        }
        for i, season in enumerate(("20222023", "20232024", "20242025"))
        for n in range(TEAMS - 10)
    ]
    return frame(spark, "team_game_stats", rows).coalesce(1)


@pytest.mark.parametrize(
    ("job", "rows_per_game"),
    [
        (
            partial(win_models.explain_forecasts, first_test_season="20232024"),
            len(win_models.PREGAME_FEATURES),
        ),
        (season_features, 1),
        (prior_season_features, 1),
    ],
    ids=["explanations", "season", "prior_season"],
)
def test_team_stats_join_has_bounded_task_size(
    games, stats, configured, in_small_tasks, job, rows_per_game
):
    with configured(NO_AUTOMATIC_BROADCAST):
        _, max_task_rows = in_small_tasks(lambda: job(games, stats))
    assert max_task_rows <= rows_per_game * TASK_ROWS


@pytest.mark.parametrize("hub", ["T0", None])
def test_skewed_team_join_has_bounded_task_size(
    games, stats, configured, hot_keys, in_small_tasks, hub
):
    skewed_df = games.withColumn(
        "away_team",
        when(F.expr("int(game_id) % 10 = 0"), col("away_team")).otherwise(hub),
    )
    lookup_df = stats.where("season = '20222023' OR team = 'T1'")
    expected_df = skewed_df
    for side in SIDES:
        expected_df = expected_df.join(
            matchups.rename_for_side(lookup_df, side, [], ["cf_pct"]),
            f"{side}_team",
            "left",
        )
    join_team_stats = partial(
        matchups.attach_sides, skewed_df, lookup_df, [], ["cf_pct"]
    )
    with configured(NO_AUTOMATIC_BROADCAST), hot_keys(100):
        _, max_task_rows = in_small_tasks(join_team_stats)
        with configured(SMALL_TASKS):
            assert join_team_stats().columns == expected_df.columns
            assert_rows(join_team_stats(), expected_df.collect())
    assert max_task_rows <= 2 * TASK_ROWS


def test_team_stats_are_broadcast_only_within_row_limits(
    games, stats, configured, capsys
):
    def get_query_plan(settings):
        with configured(settings):
            matchups.attach_sides(games, stats, ["season"], ["cf_pct"]).explain()
        return capsys.readouterr().out

    assert get_query_plan({}).count("BroadcastHashJoin") == 2
    assert "Broadcast" not in get_query_plan(SMALL_TASKS)
    assert "Broadcast" not in get_query_plan({"spark.matchup.broadcastRows": 100})


@pytest.fixture
def games_of_eight_teams(games):
    team_exprs = {
        "home_team": "int(game_id) % 8",
        "away_team": "(int(game_id) + 3) % 8",
    }
    return games.withColumns(
        {name: F.expr(f"concat('T', {expr})") for name, expr in team_exprs.items()}
    )


@pytest.mark.parametrize("job", [form.rolling_form, history.decayed_form])
def test_form_with_team_skew_has_bounded_task_size(
    games_of_eight_teams, configured, hot_keys, in_small_tasks, job
):
    with configured(NO_AUTOMATIC_BROADCAST), hot_keys(100):
        _, max_task_rows = in_small_tasks(lambda: job(games_of_eight_teams))
    assert max_task_rows <= 2 * TASK_ROWS


def test_team_and_date_skew_handling_preserves_result_features(
    games_of_eight_teams, configured, hot_keys
):
    is_skewed_row = F.expr("int(game_id) BETWEEN 200 AND 319")
    overrides = {
        "date": lit(games_of_eight_teams.where("game_id = '200'").first().date),
        "home_team": lit("T0"),
    }
    skewed_df = games_of_eight_teams.withColumns(
        {
            name: when(is_skewed_row, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    expected = win_models.result_features(skewed_df).collect()
    assert len(expected) == GAMES
    with configured({**SMALL_TASKS, "spark.matchup.broadcastRows": 10}), hot_keys(100):
        assert_rows(win_models.result_features(skewed_df), expected)
