"""DuckDB SQL equivalents of the modelling jobs that have a closed-form solution."""

from matchup_analytics.plans.markets_sql import FAIR_CONSENSUS
from matchup_analytics.plans.shared_sql import APPEARANCES

COMPETITION_GROUPS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT team, opponent FROM ({APPEARANCES})),
reach(team, other) AS (
    SELECT team, team FROM links
    UNION SELECT reach.team, links.opponent FROM reach JOIN links ON links.team = reach.other),
members AS (SELECT team, min(other) AS group_id, count(*) AS group_teams FROM reach GROUP BY team),
totals AS (SELECT group_id, count(*) AS group_games FROM games JOIN members ON team = home_team GROUP BY 1)
SELECT * FROM members JOIN totals USING (group_id)
"""

# Isotonic regression (max-min formula): among spans containing a bucket, take the min mean per start, then the max.
CONSENSUS_RECALIBRATION = f"""
WITH priced AS (
    SELECT *, floor(100 * consensus_prob + 1e-9)::INT AS bucket
    FROM games JOIN ({FAIR_CONSENSUS}) USING (game_id) WHERE consensus_prob IS NOT NULL),
buckets AS (
    SELECT bucket, count(*) AS games, count(*) FILTER (home_win) AS wins
    FROM priced WHERE season < '20242025' AND home_win IS NOT NULL GROUP BY bucket),
spans AS (
    SELECT low.bucket AS low, high.bucket AS high, sum(high.wins) OVER span / sum(high.games) OVER span AS rate
    FROM buckets low JOIN buckets high ON low.bucket <= high.bucket
    WINDOW span AS (PARTITION BY low.bucket ORDER BY high.bucket)),
fitted AS (
    SELECT bucket, max(rate) AS rate
    FROM (SELECT bucket, low, min(rate) AS rate FROM buckets JOIN spans ON bucket BETWEEN low AND high
          GROUP BY ALL)
    GROUP BY bucket)
SELECT game_id, consensus_prob, priced.bucket,
       coalesce(fitted.rate, (SELECT min(rate) FROM fitted)) AS calibrated_prob
FROM priced ASOF LEFT JOIN fitted ON priced.bucket >= fitted.bucket WHERE season >= '20242025'
"""
