"""DuckDB reference queries for the bookmaker and prediction-market jobs."""

from matchup_analytics.plans.shared_sql import (
    COMPLETED,
    KEYED_QUOTES,
    LINE_PROBABILITY,
    IS_LATEST_QUOTE,
    PRICED_QUOTES,
    VALID_QUOTES,
    VALID_TICKS,
)

CONSENSUS_ODDS = """
SELECT game_id, avg(if(isnan(home_implied_prob), NULL, home_implied_prob)) AS home_implied_prob,
       avg(if(isnan(away_implied_prob), NULL, away_implied_prob)) AS away_implied_prob,
       count(DISTINCT bookmaker) AS num_bookmakers
FROM odds GROUP BY game_id
"""

FAIR_CONSENSUS = f"""
SELECT game_id, num_bookmakers, CASE WHEN home_implied_prob > 0 AND away_implied_prob > 0
       THEN home_implied_prob / (home_implied_prob + away_implied_prob) END AS consensus_prob
FROM ({CONSENSUS_ODDS})
"""

_BEST_LINE = """
SELECT game_id, {0}_ml AS best_{0}_ml, bookmaker AS {0}_bookmaker FROM odds WHERE abs({0}_ml::BIGINT) >= 100
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY {0}_ml DESC, bookmaker) = 1
"""

BEST_PRICES = f"""
SELECT *, {LINE_PROBABILITY.format("best_home_ml")} + {LINE_PROBABILITY.format("best_away_ml")}
       AS combined_prob, round(combined_prob, 12) < 1 AS is_arbitrage
FROM ({_BEST_LINE.format("home")}) JOIN ({_BEST_LINE.format("away")}) USING (game_id)
"""

MARKET_VS_CONSENSUS = f"""
SELECT game_id, source,
       CASE WHEN home_prob BETWEEN 0 AND 1 AND away_prob BETWEEN 0 AND 1 AND home_prob + away_prob > 0
       THEN home_prob / (home_prob + away_prob) END AS market_prob,
       consensus_prob, coalesce(num_bookmakers, 0) AS num_bookmakers, market_prob - consensus_prob AS gap
FROM market_odds LEFT JOIN ({FAIR_CONSENSUS}) USING (game_id)
"""

FORECASTER_ACCURACY = f"""
WITH forecasts AS (
    SELECT 'bookmaker' AS kind, bookmaker AS forecaster, game_id, fetched_at,
           home_implied_prob AS home, away_implied_prob AS away FROM odds
    UNION ALL SELECT 'market', source, game_id, fetched_at, home_prob, away_prob FROM market_odds)
SELECT kind, forecaster, season, count(*) AS games, avg((p - home_win) ** 2) AS brier,
       avg(-ln(CASE home_win WHEN 1 THEN p ELSE 1 - p END)) AS log_loss
FROM (SELECT *, home / (home + away) AS p FROM forecasts
      WHERE home > 0 AND home < 1 AND away > 0 AND away < 1)
JOIN ({COMPLETED}) USING (game_id) WHERE fetched_at::DATE <= date GROUP BY ALL
"""

CONSENSUS_CALIBRATION = f"""
SELECT season, least(floor(10 * consensus_prob + 1e-9), 9)::INT AS bin, count(*) AS games,
       sum(home_win)::BIGINT AS home_wins, avg(consensus_prob) AS mean_prob, avg(home_win) AS home_win_rate
FROM ({COMPLETED}) JOIN ({FAIR_CONSENSUS}) USING (game_id) WHERE consensus_prob IS NOT NULL GROUP BY ALL
"""

FLAT_STAKE_RETURNS = """
WITH offers AS (
    SELECT *, unnest(['home', 'away', 'favourite', 'underdog']) AS strategy
    FROM odds JOIN games USING (game_id)
    WHERE abs(home_ml::BIGINT) >= 100 AND abs(away_ml::BIGINT) >= 100
      AND home_win IS NOT NULL AND fetched_at::DATE <= date),
bets AS (
    SELECT *, CASE strategy WHEN 'favourite' THEN home_ml < away_ml WHEN 'underdog' THEN home_ml > away_ml
              ELSE strategy = 'home' END AS on_home,
           if(on_home, home_ml, away_ml) AS line, on_home = home_win AS won
    FROM offers WHERE strategy IN ('home', 'away') OR home_ml <> away_ml)
SELECT season, bookmaker, strategy, count(*) AS bets, count(*) FILTER (won) AS wins,
       sum(CASE WHEN NOT won THEN 0 WHEN line > 0 THEN 1 + line / 100 ELSE 1 - 100 / line END) AS paid_back,
       paid_back / count(*) AS return_rate
FROM bets GROUP BY season, bookmaker, strategy
"""

IMPLIED_PROBABILITY = f"""
SELECT quote_id, game_id, bookmaker, home_implied_prob, away_implied_prob, overround,
       fair_prob AS fair_home_prob
FROM ({PRICED_QUOTES})
"""

CLOSING_CONSENSUS = f"""
SELECT game_id, count(*) AS num_bookmakers, avg(fair_prob) AS mean_home_prob,
       median(fair_prob) AS median_home_prob, max(fetched_at) AS last_fetched_at
FROM (SELECT * FROM ({VALID_QUOTES}) JOIN games USING (game_id)
      WHERE fetched_at::DATE <= date QUALIFY {IS_LATEST_QUOTE})
GROUP BY game_id
"""

LINE_MOVEMENT = f"""
SELECT game_id, bookmaker, count(*) AS quotes, count(*) FILTER (changed) AS price_changes,
       first(fair_prob ORDER BY fetched_at, quote_id) AS open_prob,
       last(fair_prob ORDER BY fetched_at, quote_id) AS close_prob,
       min(fair_prob) AS low_prob, max(fair_prob) AS high_prob,
       coalesce(sum(fair_prob * held) / nullif(sum(held), 0), close_prob) AS time_weighted_prob
FROM (
    SELECT *, home_ml <> lag(home_ml) OVER series OR away_ml <> lag(away_ml) OVER series AS changed,
           epoch_us(lead(fetched_at) OVER series) - epoch_us(fetched_at) AS held
    FROM ({VALID_QUOTES}) WINDOW series AS (PARTITION BY game_id, bookmaker ORDER BY fetched_at, quote_id))
GROUP BY game_id, bookmaker
"""

LINE_PRICE_PERIODS = f"""
WITH starts AS (
    SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY game_id, bookmaker) AS total
    FROM ({KEYED_QUOTES}) WINDOW series AS (PARTITION BY game_id, bookmaker ORDER BY fetched_at, quote_id)
    QUALIFY [home_ml, away_ml] IS DISTINCT FROM lag([home_ml, away_ml]) OVER series)
SELECT game_id, bookmaker, (row_number() OVER series)::INT AS period_no, home_ml, away_ml,
       fetched_at AS valid_from, lead(fetched_at) OVER series AS valid_to,
       coalesce(lead(place) OVER series, total + 1) - place AS polls
FROM starts WINDOW series AS (PARTITION BY game_id, bookmaker ORDER BY place)
"""

MARKET_ASOF_CONSENSUS = f"""
SELECT tick_id, game_id, source, fetched_at, home_prob,
       count(fair_prob) AS num_bookmakers, avg(fair_prob) AS consensus_prob
FROM (
    SELECT t.*, q.fair_prob FROM ({VALID_TICKS}) t
    LEFT JOIN ({VALID_QUOTES}) q ON q.game_id = t.game_id AND q.fetched_at <= t.fetched_at
    QUALIFY row_number() OVER (PARTITION BY tick_id, bookmaker ORDER BY q.fetched_at DESC, quote_id DESC) = 1)
GROUP BY ALL
"""
