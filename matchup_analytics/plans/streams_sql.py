"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from matchup_analytics.plans.loading_sql import REQUESTED_ENTRIES
from matchup_analytics.plans.shared_sql import (
    CORRECTED_GAMES,
    GAME_COLUMNS,
    LATEST_ODDS,
    PRICED_QUOTES,
    RESULTS,
    VALID_QUOTES,
    VALID_TICKS,
)

STREAM_INGEST_GAMES = f"""
WITH kept AS (
    SELECT * FROM ({REQUESTED_ENTRIES}) WHERE eligible
    QUALIFY row_number() OVER (PARTITION BY fetch_id, game_id ORDER BY entry_no) = 1),
sound AS (SELECT * FROM kept QUALIFY count(fault) OVER (PARTITION BY fetch_id) = 0)
SELECT {GAME_COLUMNS} FROM (SELECT * FROM games UNION ALL BY NAME SELECT * FROM sound)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
"""

STREAM_TEAM_FORM = f"""
WITH games AS ({CORRECTED_GAMES})
SELECT team, max(date) AS last_game_date, avg(team_win) AS rolling_win_pct,
       avg(goals_for) AS rolling_gf_per_game, avg(goals_against) AS rolling_ga_per_game,
       count(*) AS rolling_games_available
FROM (SELECT * FROM ({RESULTS})
      QUALIFY row_number() OVER (PARTITION BY team ORDER BY date DESC, game_id DESC, perspective DESC) <= 10)
GROUP BY team
"""

STREAM_QUOTE_ARCHIVE = f"""
SELECT fetched_at::DATE AS fetch_date,
       CASE WHEN game_id IS NULL OR bookmaker IS NULL THEN 'missing_key'
            WHEN coalesce(home_ml, away_ml) IS NULL THEN 'suspended'
            WHEN fair_prob IS NULL THEN 'bad_line' ELSE 'ok' END AS status,
       count(*) AS quotes, count(DISTINCT game_id) AS games,
       count(*) FILTER (received_at > fetched_at + INTERVAL 1 HOUR) AS late_quotes
FROM ({PRICED_QUOTES}) GROUP BY ALL
"""

STREAM_CONSENSUS_ODDS = f"""
SELECT game_id, avg(home_implied_prob) AS home_implied_prob, avg(away_implied_prob) AS away_implied_prob,
       count(*) AS num_bookmakers, max(fetched_at) AS last_fetched_at
FROM ({LATEST_ODDS}) GROUP BY game_id
"""

STREAM_LINE_MOVE_ALERTS = f"""
SELECT quote_id, game_id, bookmaker, fetched_at, lag(quote_id) OVER series AS previous_quote_id,
       lag(fair_prob) OVER series AS previous_prob, fair_prob
FROM ({VALID_QUOTES}) WHERE received_at <= fetched_at + INTERVAL 1 HOUR
WINDOW series AS (PARTITION BY game_id, bookmaker ORDER BY fetched_at, quote_id)
QUALIFY round(abs(fair_prob - previous_prob), 9) >= 0.03
"""

STREAM_FEED_SESSIONS = """
WITH polls AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY bookmaker ORDER BY fetched_at, quote_id)
              + INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM odds_quotes WHERE bookmaker IS NOT NULL))
SELECT bookmaker, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*) AS quotes
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY bookmaker ORDER BY fetched_at) AS gaps
      FROM polls)
GROUP BY bookmaker, gaps
"""

STREAM_MARKET_CANDLES = f"""
SELECT game_id, source, date_trunc('hour', fetched_at) AS hour_start,
       first(home_prob ORDER BY fetched_at, tick_id) AS open_prob, max(home_prob) AS high_prob,
       min(home_prob) AS low_prob, last(home_prob ORDER BY fetched_at, tick_id) AS close_prob,
       count(*) AS ticks
FROM ({VALID_TICKS}) GROUP BY ALL
"""

STREAM_BOOK_MARKET_GAP = f"""
SELECT game_id, hour_start, quotes, ticks, book_prob, market_prob, market_prob - book_prob AS gap
FROM (SELECT game_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS quotes,
             avg(fair_prob) AS book_prob FROM ({VALID_QUOTES}) GROUP BY ALL)
JOIN (SELECT game_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS ticks,
             avg(home_prob) AS market_prob FROM ({VALID_TICKS}) GROUP BY ALL) USING (game_id, hour_start)
"""
