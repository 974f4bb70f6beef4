"""Season standings, base rates and strength of schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from matchup_analytics.functions.numbers import safe_divide
from matchup_analytics.operators.games import (
    explode_appearances,
    filter_completed,
    get_valid_matchups,
    get_team_results,
)
from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.runtime import checkpoint
from matchup_analytics.sources.directory import with_league
from matchup_analytics.sources.summaries import LINE_ORDER

POINTS_PER_WIN = 2
POINTS_PER_OVERTIME_LOSS = 1

# Situation codes used in the summary data for even strength, the power play and the penalty kill.
EVEN_STRENGTH = "5on5"
POWER_PLAY = "5on4"
PENALTY_KILL = "4on5"


def standings(games: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each team's season record and rank it within its league by points, wins and goal difference."""
    team_records = (
        get_team_results(games)
        .groupBy("season", "team")
        .agg(
            count("*").alias("games_played"),
            F.sum("team_win").alias("wins"),
            expr("count_if(team_win = 0 AND went_to_ot) AS ot_losses"),
            zeroifnull(F.sum("goals_for")).alias("goals_for"),
            zeroifnull(F.sum("goals_against")).alias("goals_against"),
        )
        .selectExpr(
            "*",
            "games_played - wins - ot_losses AS losses",
            f"{POINTS_PER_WIN} * wins + {POINTS_PER_OVERTIME_LOSS} * ot_losses AS points",
            "goals_for - goals_against AS goal_difference",
        )
    )
    league_records = checkpoint(with_league(team_records, directory))

    # Ranking the distinct records keeps window partitions small even if most teams are in one league.
    league_cols = ["season", "league"]
    rank_cols = ["points", "wins", "goal_difference"]
    rank_window = Window.partitionBy(*league_cols).orderBy(*map(desc, rank_cols))
    teams_ahead = F.sum("count").over(rank_window) - col("count")
    ranks = (
        league_records.groupBy(*league_cols, *rank_cols)
        .count()
        .withColumn("league_rank", (teams_ahead + 1).cast("int"))
    )
    record_cols = (
        "games_played",
        "wins",
        "losses",
        "ot_losses",
        "points",
        "goals_for",
        "goals_against",
    )
    return league_records.join(ranks, [*league_cols, *rank_cols]).select(
        "season", "team", "league", *record_cols, "league_rank"
    )


def home_advantage(games: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute home win rate, overtime rate and mean goals by the home team's league and season, with all subtotals."""
    home_team_totals = (
        filter_completed(games)
        .groupBy("season", col("home_team").alias("team"))
        .agg(
            count("*").alias("hosted"),
            F.sum("home_win").alias("home_wins"),
            count_if("went_to_ot").alias("overtimes"),
            F.sum("home_score").alias("home_goals"),
            count("home_score").alias("home_scores"),
            F.sum("away_score").alias("away_goals"),
            count("away_score").alias("away_scores"),
        )
    )
    measures = {
        "games": F.sum("hosted"),
        "home_win_rate": safe_divide(F.sum("home_wins"), F.sum("hosted")),
        "overtime_rate": safe_divide(F.sum("overtimes"), F.sum("hosted")),
        "mean_home_goals": safe_divide(F.sum("home_goals"), F.sum("home_scores")),
        "mean_away_goals": safe_divide(F.sum("away_goals"), F.sum("away_scores")),
    }
    grouping_level = expr(
        "array('league_season', 'league', 'season', 'total')[int(grouping_id())] AS level"
    )
    return (
        with_league(home_team_totals, directory)
        .cube("league", "season")
        .agg(grouping_level, *(value.alias(name) for name, value in measures.items()))
        .fillna("all", ["league", "season"])
        .select("level", "league", "season", *measures)
    )


def schedule_strength(games: DataFrame) -> DataFrame:
    """Compute win rates for each team, its opponents (excluding games against it) and its opponents' opponents."""
    team_key_cols = ["season", "team"]
    opponent_key_cols = ["season", "opponent"]
    head_to_head = checkpoint(
        explode_appearances(get_valid_matchups(games))
        .groupBy(*team_key_cols, "opponent")
        .agg(count("*").alias("meetings"), F.sum("team_win").alias("won"))
    )
    opponent_totals = head_to_head.groupBy("season", col("team").alias("opponent")).agg(
        F.sum("meetings").alias("rival_games"), F.sum("won").alias("rival_wins")
    )
    win_pct_vs_others = expr(
        "try_divide(rival_wins - (meetings - won), rival_games - meetings)"
    )
    first_order = (
        head_to_head.join(opponent_totals, opponent_key_cols)
        .groupBy(*team_key_cols)
        .agg(
            F.sum("meetings").alias("games_played"),
            expr("sum(won) / sum(meetings) AS win_pct"),
            _meeting_weighted_mean(win_pct_vs_others).alias("opponent_win_pct"),
        )
    )
    second_order = (
        head_to_head.join(
            first_order.selectExpr("season", "team AS opponent", "opponent_win_pct"),
            opponent_key_cols,
        )
        .groupBy(*team_key_cols)
        .agg(
            _meeting_weighted_mean(col("opponent_win_pct")).alias(
                "second_order_win_pct"
            )
        )
    )
    return first_order.join(second_order, team_key_cols)


def situation_splits(summary_lines: DataFrame) -> DataFrame:
    """Pivot the latest summary line per season, team and situation into even-strength and special-teams columns."""
    filtered = summary_lines.where(
        isnotnull("team")
        & col("situation").isin(EVEN_STRENGTH, POWER_PLAY, PENALTY_KILL)
    )
    key_cols = ["season", "team", "situation"]
    latest = get_latest_per_key(
        filtered.select(
            *key_cols, *LINE_ORDER, "goals_for", "goals_against", "xgf_pct"
        ),
        key_cols,
        LINE_ORDER,
    )

    def pivot_measure(situation: str, measure: str) -> Column:
        return F.max(when(col("situation") == situation, col(measure)))

    return (
        latest.groupBy("season", "team")
        .agg(
            pivot_measure(EVEN_STRENGTH, "goals_for").alias("even_goals_for"),
            pivot_measure(EVEN_STRENGTH, "goals_against").alias("even_goals_against"),
            pivot_measure(EVEN_STRENGTH, "xgf_pct").alias("even_xgf_pct"),
            pivot_measure(POWER_PLAY, "goals_for").alias("power_play_goals"),
            pivot_measure(PENALTY_KILL, "goals_against").alias(
                "penalty_kill_goals_against"
            ),
        )
        .selectExpr(
            "*", "power_play_goals - penalty_kill_goals_against AS special_teams_net"
        )
    )


def _meeting_weighted_mean(value: Column) -> Column:
    meetings = col("meetings")
    return safe_divide(
        F.sum(value * meetings), F.sum(when(value.isNotNull(), meetings))
    )
