"""DuckDB SQL equivalents of the intermediate pipeline steps."""

from matchup_analytics.plans.features_sql import (
    GAME_COUNTS,
    SEASON_FEATURES,
    TEAM_METRICS,
)
from matchup_analytics.plans.loading_sql import (
    CONFIGURED_SEASONS,
    DEDUPLICATED_GAMES,
    SCAN_SCHEDULE_JSON,
    SCAN_SEASON_CSV,
    SCHEDULE_ENTRIES,
    STEP_COUNTS,
    STEP_FAULTS,
    TEAM_TOTALS,
)
from matchup_analytics.plans.shared_sql import (
    COMPLETED,
    GAME_COLUMNS,
    LISTED_TEAMS,
    LATEST_ODDS,
)

SCAN_TEAM_DIRECTORY = f"{LISTED_TEAMS} ORDER BY list_pos"

FILTER_FINAL_REGULAR = f"{SCAN_SCHEDULE_JSON} WHERE eligible"

NORMALIZE_GAMES = f"""
SELECT fetch_id, entry_no, {GAME_COLUMNS} FROM ({SCHEDULE_ENTRIES}) WHERE eligible AND fault IS NULL
"""

DEDUP_GAMES = f"SELECT run_no, src_season, {GAME_COLUMNS}, copies, fault FROM ({DEDUPLICATED_GAMES})"

FILTER_SITUATION = f"{SCAN_SEASON_CSV} WHERE situation = 'all'"

NORMALIZE_TEAM_STATS = (
    f"SELECT * EXCLUDE (src_season, fault) FROM ({TEAM_TOTALS}) WHERE fault IS NULL"
)

UPSERT_TEAM_STATS = f"""
SELECT * EXCLUDE (run_no, file_id, line_no)
FROM (SELECT * FROM team_game_stats UNION ALL BY NAME ({NORMALIZE_TEAM_STATS}))
QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY run_no DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""

INGEST_SUMMARY = f"""
SELECT run_no, target, src_season AS season, coalesce(fetched, 0) AS rows_fetched,
       coalesce(merged, 0) AS rows_merged, coalesce(skipped, 0) AS rows_skipped, fault AS first_fault
FROM (SELECT run_no, 'team_game_stats' AS target, src_season FROM summary_files
      UNION SELECT run_no, 'games', src_season FROM schedule_fetches SEMI JOIN team_directory ON abbr = src_team)
LEFT JOIN ({STEP_COUNTS}) USING (run_no, target, src_season)
LEFT JOIN ({STEP_FAULTS}) USING (run_no, target, src_season)
WHERE src_season IN ({CONFIGURED_SEASONS})
"""

LATEST_QUOTES = LATEST_ODDS

GAMES_PLAYED = GAME_COUNTS

HOME_GAME_COUNTS = f"SELECT season, home_team AS team, count(*) AS home_games FROM ({COMPLETED}) GROUP BY ALL"

AWAY_GAME_COUNTS = f"SELECT season, away_team AS team, count(*) AS away_games FROM ({COMPLETED}) GROUP BY ALL"

STATS_WITH_GAMES_PLAYED = f"""
SELECT stats.* REPLACE (metrics.cf_pct AS cf_pct, metrics.xgf_pct AS xgf_pct,
       if(isnan(hdcf), NULL, hdcf) AS hdcf, if(isnan(hdca), NULL, hdca) AS hdca), games_played
FROM team_game_stats stats JOIN ({TEAM_METRICS}) metrics USING (game_id, team)
"""

_SIDE_METRICS_TEMPLATE = f"""
SELECT season, team AS {{0}}_team, cf_pct AS {{0}}_cf_pct, xgf_pct AS {{0}}_xgf_pct, hdcf_pct AS {{0}}_hdcf_pct,
       gf_per_game AS {{0}}_gf_per_game, ga_per_game AS {{0}}_ga_per_game
FROM ({TEAM_METRICS})
"""

SIDE_PREFIXED_STATS = _SIDE_METRICS_TEMPLATE.format("home")

ATTACH_HOME_STATS = f"SELECT * FROM ({COMPLETED}) LEFT JOIN ({SIDE_PREFIXED_STATS}) USING (season, home_team)"

ATTACH_AWAY_STATS = f"""
SELECT * FROM ({COMPLETED}) LEFT JOIN ({_SIDE_METRICS_TEMPLATE.format("away")}) USING (season, away_team)
"""

MATCHUP_DIFFS = f"SELECT game_id, COLUMNS('_diff') FROM ({SEASON_FEATURES})"
