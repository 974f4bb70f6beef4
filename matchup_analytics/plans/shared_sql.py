"""DuckDB SQL queries and expressions shared by multiple jobs."""

GAME_COLUMNS = "game_id, season, date, home_team, away_team, home_score, away_score, home_win, went_to_ot"

COMPLETED = (
    "SELECT * REPLACE (home_win::INT AS home_win) FROM games WHERE home_win IS NOT NULL"
)

APPEARANCES = """
SELECT home_team AS team, *, 'home' AS perspective, away_team AS opponent,
       home_score AS goals_for, away_score AS goals_against, home_win::INT AS team_win FROM games
UNION ALL
SELECT away_team, *, 'away', home_team, away_score, home_score, 1 - home_win::INT FROM games
"""

RESULTS = f"SELECT * FROM ({APPEARANCES}) WHERE home_win IS NOT NULL"

SEASON_TOTALS = "SELECT * FROM team_game_stats WHERE game_id = season || '_' || team"

LISTED_TEAMS = """
SELECT abbr AS team, list_pos, league FROM team_directory WHERE abbr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY abbr ORDER BY list_pos) = 1
"""

HAS_REQUIRED_COLUMNS = """(game_id IS NOT NULL AND season IS NOT NULL AND date IS NOT NULL
    AND home_team IS NOT NULL AND away_team IS NOT NULL)"""

VALID_SUBMISSIONS = f"""
SELECT DISTINCT * REPLACE (coalesce(went_to_ot, false) AS went_to_ot)
FROM game_submissions WHERE {HAS_REQUIRED_COLUMNS}
"""

CORRECTED_GAMES = f"""
SELECT {GAME_COLUMNS} FROM (SELECT * FROM main.games UNION ALL BY NAME ({VALID_SUBMISSIONS}))
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
"""

LINE_PROBABILITY = """(CASE WHEN {0} <= -100 THEN -({0}::DOUBLE) / (100 - {0}::DOUBLE)
    WHEN {0} >= 100 THEN 100 / ({0}::DOUBLE + 100) END)"""

PRICED_QUOTES = f"""
SELECT *, {LINE_PROBABILITY.format("home_ml")} AS home_implied_prob,
       {LINE_PROBABILITY.format("away_ml")} AS away_implied_prob,
       home_implied_prob + away_implied_prob AS overround, home_implied_prob / overround AS fair_prob
FROM (SELECT DISTINCT * FROM odds_quotes)
"""

KEYED_QUOTES = f"SELECT * FROM ({PRICED_QUOTES}) WHERE game_id IS NOT NULL AND bookmaker IS NOT NULL"

VALID_QUOTES = f"SELECT * FROM ({KEYED_QUOTES}) WHERE fair_prob IS NOT NULL"

VALID_TICKS = """
SELECT DISTINCT * FROM market_quotes
WHERE game_id IS NOT NULL AND source IS NOT NULL AND home_prob BETWEEN 0 AND 1
"""

IS_LATEST_QUOTE = """row_number() OVER (
    PARTITION BY game_id, bookmaker ORDER BY fetched_at DESC, quote_id DESC) = 1"""

LATEST_ODDS = f"""
SELECT game_id, bookmaker, home_ml, away_ml, home_implied_prob, away_implied_prob, fetched_at
FROM ({KEYED_QUOTES}) QUALIFY {IS_LATEST_QUOTE}
"""
