"""DuckDB reference queries for the maintenance jobs."""

from matchup_analytics.operators.games import RESULT_COLUMNS
from matchup_analytics.plans.features_sql import ROLLING_FORM
from matchup_analytics.plans.shared_sql import (
    CORRECTED_GAMES,
    GAME_COLUMNS,
    HAS_REQUIRED_COLUMNS,
    LATEST_ODDS,
    VALID_SUBMISSIONS,
)
from matchup_analytics.schemas import STORED_TABLES

CREATE_TABLES = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
               '{data_type}' AS data_type, {name in spec.key} AS is_key, {name in spec.required} AS is_required,
               count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count FROM {spec.name}"""
    for spec in STORED_TABLES.values()
    for ordinal, (name, data_type) in enumerate(spec.columns.items(), start=1)
)

CONSTRAINED_INSERT = f"""
WITH offered AS (SELECT DISTINCT *, {HAS_REQUIRED_COLUMNS} AS complete FROM game_submissions),
decided AS (
    SELECT *, CASE WHEN NOT complete THEN 'missing_required'
                   WHEN game_id IN (SELECT game_id FROM games) THEN 'duplicate_key'
                   WHEN row_number() OVER (
                       PARTITION BY game_id, complete ORDER BY submitted_at, submission_id) > 1
                   THEN 'duplicate_key' ELSE 'inserted' END AS outcome
    FROM offered)
SELECT submission_id, game_id, outcome,
       if(outcome = 'inserted', went_to_ot IS TRUE, NULL) AS stored_went_to_ot
FROM decided
"""

UPSERT_GAMES = f"""
SELECT corrected.*, CASE WHEN stored.game_id IS NULL THEN 'inserted'
                         WHEN stored IS DISTINCT FROM corrected THEN 'updated' ELSE 'unchanged' END AS action
FROM ({CORRECTED_GAMES}) corrected LEFT JOIN games AS stored ON stored.game_id = corrected.game_id
"""

DELETE_BY_KEY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (doomed) AS rows_deleted,
               count(*) FILTER (NOT doomed) AS rows_after,
               count(DISTINCT game_id) FILTER (doomed) AS ids_deleted,
               count(DISTINCT game_id) FILTER (NOT doomed) AS ids_after
        FROM (SELECT *, (game_id IN (SELECT game_id FROM game_removals)) IS TRUE AS doomed FROM {name})"""
    for name in STORED_TABLES
)

UPSERT_LATEST_ODDS = f"""
SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM odds UNION ALL SELECT *, false FROM ({LATEST_ODDS}))
QUALIFY row_number() OVER (PARTITION BY game_id, bookmaker ORDER BY fetched_at DESC, is_stored) = 1
"""

UPSERT_LATEST_MARKET_ODDS = """
SELECT * EXCLUDE (tick_id, received_at) FROM (
    SELECT * FROM market_odds UNION ALL BY NAME
    SELECT * FROM market_quotes WHERE game_id IS NOT NULL AND source IS NOT NULL
       AND coalesce(home_prob, 0) BETWEEN 0 AND 1 AND coalesce(away_prob, 0) BETWEEN 0 AND 1)
QUALIFY row_number() OVER (PARTITION BY game_id, source ORDER BY fetched_at DESC, tick_id DESC NULLS LAST) = 1
"""

GAME_VERSION_HISTORY = f"""
WITH changes AS (
    SELECT *, row_number() OVER in_order AS place
    FROM (SELECT * FROM games UNION ALL BY NAME ({VALID_SUBMISSIONS}))
    WINDOW in_order AS (PARTITION BY game_id ORDER BY submitted_at NULLS FIRST, submission_id)
    QUALIFY struct_pack({GAME_COLUMNS}) IS DISTINCT FROM lag(struct_pack({GAME_COLUMNS})) OVER in_order)
SELECT {GAME_COLUMNS}, (row_number() OVER in_order)::INT AS version, submitted_at AS valid_from,
       lead(submitted_at) OVER in_order AS valid_to, lead(place) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY game_id ORDER BY place)
"""

GAMES_AS_OF_TEMPLATE = f"""
SELECT game_id, season, date, home_team, away_team,
       {", ".join(f"if(known, {name}, NULL) AS {name}" for name in RESULT_COLUMNS)}
FROM (SELECT *, date + (valid_from IS NULL)::INT <= TIMESTAMP '{{0}}' AS known FROM ({GAME_VERSION_HISTORY}))
WHERE (valid_from > '{{0}}') IS NOT TRUE AND (valid_to <= '{{0}}') IS NOT TRUE
"""

GAMES_AS_OF = GAMES_AS_OF_TEMPLATE.format("2026-03-01 00:00:00")

ROLLING_FORM_REFRESH = f"""
WITH earlier AS ({ROLLING_FORM}), later AS (WITH games AS ({CORRECTED_GAMES}) {ROLLING_FORM})
SELECT game_id, perspective, change, * EXCLUDE (game_id, perspective, change) FROM (
    SELECT *, 'added' AS change FROM later ANTI JOIN earlier USING (game_id, perspective)
    UNION ALL SELECT *, 'removed' FROM earlier ANTI JOIN later USING (game_id, perspective)
    UNION ALL SELECT *, 'changed' FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
              SEMI JOIN earlier USING (game_id, perspective))
"""
