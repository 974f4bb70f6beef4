"""DuckDB reference queries for the feature jobs. Game history uses plain joins instead of window frames."""

from matchup_analytics.plans.markets_sql import CONSENSUS_ODDS
from matchup_analytics.plans.shared_sql import (
    APPEARANCES,
    COMPLETED,
    RESULTS,
    SEASON_TOTALS,
)

_METRICS = ("cf_pct", "xgf_pct", "hdcf_pct", "gf_per_game", "ga_per_game")
_RATES = ("rolling_win_pct", "rolling_gf_per_game", "rolling_ga_per_game")
_FORM = (*_RATES, "rolling_games_available")

_METRIC_SIDES = ", ".join(
    f"{side}.{name} AS {side}_{name}" for side in ("home", "away") for name in _METRICS
)
_METRIC_DIFFS = ", ".join(
    f"home.{name} - away.{name} AS {name}_diff" for name in _METRICS
)
_FORM_SIDES = ", ".join(
    f"{side}.{name} AS {side}_{name}" for side in ("home", "away") for name in _FORM
)
_FORM_DIFFS = ", ".join(f"home.{name} - away.{name} AS {name}_diff" for name in _RATES)

GAME_COUNTS = f"""
SELECT season, team, count(*) FILTER (perspective = 'home') AS home_games,
       count(*) FILTER (perspective = 'away') AS away_games, count(*) AS games_played
FROM ({RESULTS}) GROUP BY season, team
"""

TEAM_METRICS = f"""
SELECT game_id, team, season, home_games, away_games, games_played,
       goals_for / games_played AS gf_per_game, goals_against / games_played AS ga_per_game,
       if(isnan(cf_pct), NULL, cf_pct) AS cf_pct, if(isnan(xgf_pct), NULL, xgf_pct) AS xgf_pct,
       nullif(hdcf / nullif(hdcf + hdca, 0), 'NaN') AS hdcf_pct
FROM team_game_stats LEFT JOIN ({GAME_COUNTS}) USING (season, team)
"""

PER_GAME_RATES = f"SELECT * EXCLUDE (cf_pct, xgf_pct, hdcf_pct) FROM ({TEAM_METRICS})"

SEASON_METRICS = f"SELECT * FROM ({TEAM_METRICS}) WHERE game_id = season || '_' || team"

SEASON_FEATURES = f"""
WITH metrics AS ({TEAM_METRICS})
SELECT g.*, {_METRIC_SIDES}, {_METRIC_DIFFS}
FROM ({COMPLETED}) g
LEFT JOIN metrics home ON home.season = g.season AND home.team = g.home_team
LEFT JOIN metrics away ON away.season = g.season AND away.team = g.away_team
"""

SEASON_ROW_FEATURES = f"""
WITH totals AS ({SEASON_TOTALS}), team_game_stats AS (SELECT * FROM totals) SELECT * FROM ({SEASON_FEATURES})
"""

FEATURE_MATRIX = f"SELECT game_id, COLUMNS('_pct|_per_game') FROM ({SEASON_FEATURES})"

FEATURE_NULL_AUDIT = f"""
SELECT feature, count(*) AS null_count
FROM ({FEATURE_MATRIX})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (game_id, home_cf_pct, home_xgf_pct))))
WHERE value IS NULL OR isnan(value) GROUP BY feature
"""

PRIOR_SEASON_FEATURES = f"""
WITH metrics AS ({SEASON_METRICS}), g AS (
    SELECT *, CASE WHEN regexp_full_match(season, '[0-9]{{8}}')
              THEN (season::INT - 10001)::VARCHAR END AS prior_season FROM games)
SELECT g.game_id, g.season, prior_season, {_METRIC_DIFFS} FROM g
LEFT JOIN metrics home ON home.season = prior_season AND home.team = g.home_team
LEFT JOIN metrics away ON away.season = prior_season AND away.team = g.away_team
"""

# Pregame form for every appearance, completed or not, over the last `window` games matching the `among` predicate.
_PREGAME_FORM_TEMPLATE = f"""
SELECT game_id, team, perspective, finished, avg(team_win) AS rolling_win_pct,
       avg(goals_for) AS rolling_gf_per_game, avg(goals_against) AS rolling_ga_per_game,
       count(team_win) AS rolling_games_available
FROM (
    SELECT a.game_id, a.team, a.perspective, a.team_win IS NOT NULL AS finished,
           past.team_win, past.goals_for, past.goals_against
    FROM ({APPEARANCES}) a
    LEFT JOIN ({RESULTS}) past ON past.team = a.team AND past.date < a.date AND {{among}}
    QUALIFY row_number() OVER (PARTITION BY a.game_id, a.perspective
        ORDER BY past.date DESC, past.game_id DESC, past.perspective DESC) <= {{window}})
GROUP BY ALL
"""

_TEN_GAME_FORM = _PREGAME_FORM_TEMPLATE.format(window=10, among="true")

ROLLING_FORM = f"SELECT * EXCLUDE (finished) FROM ({_TEN_GAME_FORM}) WHERE finished"

ROLLING_FORM_VARIANTS = " UNION ALL ".join(
    f"""SELECT game_id, team, perspective, {window} AS window_size, '{scope}' AS scope, {", ".join(_FORM)}
        FROM ({_PREGAME_FORM_TEMPLATE.format(window=window, among=predicate)}) WHERE finished"""
    for window in (5, 10, 20)
    for scope, predicate in (
        ("all", "true"),
        ("same_side", "past.perspective = a.perspective"),
    )
)

MATCHUP_FORM_FOR_WINDOW = f"""
WITH form AS ({_PREGAME_FORM_TEMPLATE.format(window="{window}", among="true")})
SELECT g.game_id, season, date, home_team, away_team, home_win::INT AS home_win, {_FORM_SIDES}, {_FORM_DIFFS}
FROM games g
JOIN form home ON home.game_id = g.game_id AND home.perspective = 'home'
JOIN form away ON away.game_id = g.game_id AND away.perspective = 'away'
"""

_MATCHUP_FORM = MATCHUP_FORM_FOR_WINDOW.format(window=10)

ROLLING_MATCHUP_FEATURES = f"SELECT * FROM ({_MATCHUP_FORM}) WHERE home_win IS NOT NULL"

UPCOMING_GAME_FORM = (
    f"SELECT * EXCLUDE (season, home_win) FROM ({_MATCHUP_FORM}) WHERE home_win IS NULL"
)

SEASON_TO_DATE_FORM = f"""
WITH log AS ({RESULTS})
SELECT a.game_id, a.perspective, a.team, a.season, count(past.team) AS games_before,
       count(*) FILTER (past.team_win = 1) AS wins_before,
       avg(past.goals_for) AS gf_per_game, avg(past.goals_against) AS ga_per_game
FROM log a LEFT JOIN log past ON past.team = a.team AND past.season = a.season AND past.date < a.date
GROUP BY ALL
"""

DECAYED_FORM = f"""
WITH log AS ({RESULTS})
SELECT game_id, perspective, team, count(weight) AS history_games,
       sum(weight * team_win) / sum(weight) AS decayed_win_pct,
       sum(weight * goals_for) / sum(weight) FILTER (goals_for IS NOT NULL) AS decayed_gf_per_game,
       sum(weight * goals_against) / sum(weight) FILTER (goals_against IS NOT NULL) AS decayed_ga_per_game
FROM (
    SELECT a.game_id, a.perspective, a.team, past.team_win, past.goals_for, past.goals_against,
           pow(0.5, (a.date - past.date) / 30) AS weight
    FROM log a LEFT JOIN log past ON past.team = a.team AND past.date < a.date)
GROUP BY ALL
"""

REST_AND_CONGESTION = f"""
WITH log AS ({APPEARANCES})
SELECT game_id, perspective, team, (min(days) FILTER (days > 0))::INT AS rest_days,
       bool_or(days = 1) AS back_to_back, count(*) FILTER (days BETWEEN 1 AND 7) AS games_last_7_days,
       count(*) FILTER (days = 0) - 1 AS other_games_same_day
FROM (SELECT a.*, a.date - other.date AS days FROM log a JOIN log other USING (team))
GROUP BY ALL
"""

HEAD_TO_HEAD_HISTORY = f"""
SELECT g.game_id, g.home_team, g.away_team, count(past.team) AS meetings,
       count(*) FILTER (past.team_win = 1) AS home_team_wins,
       avg(past.goals_for::BIGINT - past.goals_against) AS mean_goal_margin, max(past.date) AS last_meeting
FROM games g
LEFT JOIN ({RESULTS}) past ON past.team = g.home_team AND past.opponent = g.away_team AND past.date < g.date
WHERE g.home_team <> g.away_team GROUP BY ALL
"""

GAME_MODEL_INPUTS = f"""
SELECT * REPLACE (coalesce(num_bookmakers, 0) AS num_bookmakers, coalesce(num_markets, 0) AS num_markets)
FROM (SELECT game_id, season, date, home_win, COLUMNS('_diff') FROM ({SEASON_ROW_FEATURES}))
JOIN (SELECT game_id, COLUMNS('_diff') FROM ({ROLLING_MATCHUP_FEATURES})) USING (game_id)
LEFT JOIN ({CONSENSUS_ODDS}) USING (game_id)
LEFT JOIN (SELECT game_id, avg(home_prob) AS market_home_prob, count(*) AS num_markets
           FROM market_odds WHERE home_prob BETWEEN 0 AND 1 GROUP BY game_id) USING (game_id)
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT game_id, home_win::DOUBLE AS home_win, COLUMNS('_pct|_per_game') FROM ({SEASON_ROW_FEATURES})
        UNION ALL BY NAME SELECT NULL::VARCHAR AS game_id)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (game_id)))))
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS games,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.game_id IS NOT DISTINCT FROM b.game_id AND a.name < b.name GROUP BY ALL
"""
