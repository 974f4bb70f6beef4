"""DuckDB SQL equivalents of the report jobs."""

from matchup_analytics.plans.loading_sql import SCAN_SEASON_CSV
from matchup_analytics.plans.shared_sql import (
    COMPLETED,
    LISTED_TEAMS,
    RESULTS,
    SEASON_TOTALS,
)

COMPLETED_GAMES = f"{COMPLETED} ORDER BY date"

TEAM_STATS = """
SELECT *, hdcf / nullif(hdcf + hdca, 0) AS hdcf_pct
FROM (SELECT * EXCLUDE (game_id) REPLACE (
          if(isnan(cf_pct), NULL, cf_pct) AS cf_pct, if(isnan(xgf_pct), NULL, xgf_pct) AS xgf_pct,
          if(isnan(hdcf), NULL, hdcf) AS hdcf, if(isnan(hdca), NULL, hdca) AS hdca) FROM team_game_stats)
ORDER BY season, team
"""

TEAM_GAME_LOG = (
    f"SELECT * EXCLUDE (opponent) REPLACE (home_win::INT AS home_win) FROM ({RESULTS})"
)

PARAMETERIZED_SQL = (
    f"SELECT * EXCLUDE (team) FROM ({TEAM_GAME_LOG}) WHERE team = 'OVK1' ORDER BY date"
)

ALL_TEAMS = "SELECT home_team AS team FROM games UNION SELECT away_team FROM games ORDER BY team"

GAME_LOOKUP = "SELECT * FROM games WHERE game_id = '2025020000019999'"

COVERAGE_SUMMARY = f"""
SELECT (SELECT count(*) FROM ({COMPLETED})) AS completed_games,
       (SELECT count(DISTINCT season) FROM ({COMPLETED})) AS game_seasons,
       count(*) AS stats_rows, count(DISTINCT season) AS stats_seasons, count(DISTINCT team) AS stats_teams,
       (SELECT count(DISTINCT game_id) FROM odds) AS odds_games
FROM team_game_stats
"""

STATS_RECONCILIATION = f"""
SELECT season, team, coalesce(played, 0) AS games_played, coalesce(scored, 0)::BIGINT AS game_goals_for,
       coalesce(conceded, 0)::BIGINT AS game_goals_against,
       goals_for AS stats_goals_for, goals_against AS stats_goals_against,
       CASE WHEN game_id IS NULL THEN 'no_stats' WHEN played IS NULL THEN 'no_games'
            WHEN game_goals_for = goals_for AND game_goals_against = goals_against THEN 'match'
            ELSE 'mismatch' END AS status
FROM (SELECT season, team, count(*) AS played, sum(goals_for) AS scored, sum(goals_against) AS conceded
      FROM ({RESULTS}) GROUP BY ALL)
FULL JOIN ({SEASON_TOTALS}) USING (season, team)
"""

STORED_INTEGRITY_AUDIT = """
WITH prices AS (
    SELECT 'odds' AS table_name, game_id, fetched_at FROM odds
    UNION ALL SELECT 'market_odds', game_id, fetched_at FROM market_odds)
SELECT *, count(*) AS bad_rows FROM (
    SELECT 'games' AS table_name, 'same_teams' AS rule, game_id FROM games WHERE home_team = away_team
    UNION ALL SELECT 'games', 'win_against_score', game_id FROM games
        WHERE home_win AND home_score <= away_score OR NOT home_win AND home_score > away_score
    UNION ALL SELECT 'games', 'win_without_score', game_id FROM games
        WHERE home_win IS NOT NULL AND (home_score IS NULL OR away_score IS NULL)
    UNION ALL (SELECT 'games', 'same_fixture', game_id FROM games
        QUALIFY count(*) OVER (PARTITION BY date, home_team, away_team) > 1)
    UNION ALL (SELECT 'team_game_stats', 'repeated_team_season', game_id FROM team_game_stats
        QUALIFY count(*) OVER (PARTITION BY season, team) > 1)
    UNION ALL SELECT table_name, 'unknown_game', game_id FROM prices ANTI JOIN games USING (game_id)
    UNION ALL SELECT table_name, 'after_game', game_id FROM prices JOIN games USING (game_id)
        WHERE fetched_at::DATE > date)
GROUP BY ALL
"""

SEASON_STANDINGS = f"""
SELECT *, (rank() OVER (PARTITION BY season, league
    ORDER BY points DESC, wins DESC, goals_for - goals_against DESC))::INT AS league_rank
FROM (
    SELECT season, team, coalesce(league, 'unknown') AS league, count(*) AS games_played,
           count(*) FILTER (team_win = 1) AS wins,
           count(*) FILTER (team_win = 0 AND went_to_ot IS NOT TRUE) AS losses,
           count(*) FILTER (team_win = 0 AND went_to_ot) AS ot_losses, 2 * wins + ot_losses AS points,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for,
           coalesce(sum(goals_against), 0)::BIGINT AS goals_against
    FROM ({RESULTS}) LEFT JOIN ({LISTED_TEAMS}) USING (team) GROUP BY 1, 2, 3)
"""

TEAM_STREAKS = f"""
WITH log AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, game_id, perspective) AS place,
           row_number() OVER (PARTITION BY team, team_win ORDER BY date, game_id, perspective) AS of_kind
    FROM ({RESULTS}))
SELECT team, (row_number() OVER (PARTITION BY team ORDER BY min(place)))::INT AS streak_no,
       team_win = 1 AS won, count(*) AS games, min(date) AS first_date, max(date) AS last_date,
       row_number() OVER (PARTITION BY team ORDER BY min(place) DESC) = 1 AS is_current
FROM log GROUP BY team, team_win, place - of_kind
"""

HOME_ADVANTAGE_TOTALS = f"""
WITH hosted AS (
    SELECT g.*, coalesce(league, 'unknown') AS league,
           unnest(['league_season', 'league', 'season', 'total']) AS level
    FROM ({COMPLETED}) g LEFT JOIN ({LISTED_TEAMS}) ON team = home_team)
SELECT level, if(level LIKE 'league%', league, 'all') AS league,
       if(level LIKE '%season', season, 'all') AS season, count(*) AS games,
       avg(home_win) AS home_win_rate, avg((went_to_ot IS TRUE)::INT) AS overtime_rate,
       avg(home_score) AS mean_home_goals, avg(away_score) AS mean_away_goals
FROM hosted GROUP BY 1, 2, 3
"""

STRENGTH_OF_SCHEDULE = f"""
WITH log AS (SELECT * FROM ({RESULTS}) WHERE team <> opponent),
rated AS (
    SELECT a.season, a.team, a.opponent, a.game_id, a.team_win, avg(other.team_win) AS rival_share
    FROM log a LEFT JOIN log other
      ON other.season = a.season AND other.team = a.opponent AND other.opponent <> a.team
    GROUP BY ALL),
rivals AS (SELECT season, team AS opponent, avg(rival_share) AS rival_schedule FROM rated GROUP BY 1, 2)
SELECT season, team, count(*) AS games_played, avg(team_win) AS win_pct,
       avg(rival_share) AS opponent_win_pct, avg(rival_schedule) AS second_order_win_pct
FROM rated JOIN rivals USING (season, opponent) GROUP BY ALL
"""

SITUATION_SPLITS = f"""
SELECT season, team, any_value(goals_for) FILTER (situation = '5on5') AS even_goals_for,
       any_value(goals_against) FILTER (situation = '5on5') AS even_goals_against,
       any_value(xgf_pct) FILTER (situation = '5on5') AS even_xgf_pct,
       any_value(goals_for) FILTER (situation = '5on4') AS power_play_goals,
       any_value(goals_against) FILTER (situation = '4on5') AS penalty_kill_goals_against,
       power_play_goals - penalty_kill_goals_against AS special_teams_net
FROM (
    SELECT * FROM ({SCAN_SEASON_CSV}) WHERE team IS NOT NULL AND situation IN ('5on5', '5on4', '4on5')
    QUALIFY row_number() OVER (
        PARTITION BY season, team, situation ORDER BY run_no DESC, file_id DESC, line_no DESC) = 1)
GROUP BY season, team
"""

_NORMALIZE_CODE = (
    "translate({0}, 'abcdefghijklmnopqrstuvwxyz. ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)

RECONCILE_TEAM_CODES = f"""
WITH sides AS (SELECT season, home_win, unnest([home_team, away_team]) AS code FROM games),
candidates AS (
    SELECT code, (SELECT list(DISTINCT abbr) FROM team_directory
                  WHERE {_NORMALIZE_CODE.format("abbr")} = {_NORMALIZE_CODE.format("code")}) AS abbrs
    FROM (SELECT code FROM sides UNION SELECT team FROM team_game_stats)),
codes AS (
    SELECT code, CASE WHEN abbrs IS NULL THEN {_NORMALIZE_CODE.format("code")} WHEN len(abbrs) = 1 THEN abbrs[1]
                      ELSE code END AS resolved_code,
           CASE WHEN list_contains(abbrs, code) THEN 'listed' WHEN len(abbrs) = 1 THEN 'matched'
                WHEN len(abbrs) > 1 THEN 'ambiguous' ELSE 'unlisted' END AS status
    FROM candidates),
stats AS (SELECT season, code, resolved_code FROM team_game_stats JOIN codes ON team = code),
recovered AS (
    SELECT code FROM (SELECT * FROM sides JOIN codes USING (code) WHERE home_win IS NOT NULL) side
    WHERE NOT EXISTS (FROM stats WHERE stats.season = side.season AND stats.code = side.code)
      AND EXISTS (FROM stats WHERE stats.season = side.season AND stats.resolved_code = side.resolved_code))
SELECT *, (SELECT count(*) FROM sides WHERE code = codes.code) AS game_sides,
       (SELECT count(*) FROM stats WHERE code = codes.code) AS stats_rows,
       (SELECT count(*) FROM recovered WHERE code = codes.code) AS recovered_sides
FROM codes
"""
