"""DuckDB reference queries for the loading jobs."""

from matchup_analytics.plans.features_sql import SEASON_FEATURES
from matchup_analytics.plans.shared_sql import GAME_COLUMNS, LISTED_TEAMS
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources.schedules import ENTRY_COLUMNS
from matchup_analytics.sources.summaries import (
    COUNTS,
    FIELDS,
    LINE_COLUMNS,
    MEASURE_COLUMNS,
)

CONFIGURED_SEASONS = f"SELECT unnest({list(SEASONS)}) AS src_season"

_DOCUMENTS = """
SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
          THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
FROM (SELECT DISTINCT * FROM schedule_fetches)
"""

_INTEGER = "CASE WHEN json_type(entry, '{0}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(entry->>'{0}' AS INT) END"

SCHEDULE_ENTRIES = f"""
WITH elements AS (
    SELECT fetch_id, run_no, src_season, src_team, fetched_at,
           unnest(games) AS entry, generate_subscripts(games, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(document, '$.games[*]') AS games FROM ({_DOCUMENTS}))),
fields AS (
    SELECT *, entry->>'id' AS game_id, entry->>'season' AS season,
           {_INTEGER.format("$.gameType")} AS game_type, entry->>'gameState' AS game_state,
           entry->>'gameDate' AS game_date, entry->>'$.gameOutcome.lastPeriodType' AS last_period_type,
           entry->>'$.homeTeam.abbrev' AS home_team, {_INTEGER.format("$.homeTeam.score")} AS home_score,
           entry->>'$.awayTeam.abbrev' AS away_team, {_INTEGER.format("$.awayTeam.score")} AS away_score
    FROM elements)
SELECT *, (game_type = 2 AND game_state IN ('OFF', 'FINAL')) IS TRUE AS eligible,
       CASE WHEN regexp_full_match(game_date, '[0-9]{{4}}-[0-9]+-[0-9]+')
            THEN try_strptime(game_date, '%Y-%m-%d')::DATE END AS date,
       home_score > away_score AS home_win, (last_period_type IN ('OT', 'SO')) IS TRUE AS went_to_ot,
       CASE WHEN game_id IS NULL THEN 'missing_id' WHEN season IS NULL THEN 'missing_season'
            WHEN date IS NULL THEN 'bad_date' WHEN home_team || away_team IS NULL THEN 'missing_team'
            WHEN home_score IS NULL AND (entry->>'$.homeTeam.score') IS NOT NULL THEN 'bad_score'
            WHEN away_score IS NULL AND (entry->>'$.awayTeam.score') IS NOT NULL THEN 'bad_score' END AS fault
FROM fields
"""

SCAN_SCHEDULE_JSON = f"SELECT {', '.join(ENTRY_COLUMNS)} FROM ({SCHEDULE_ENTRIES})"

REQUESTED_ENTRIES = f"""
SELECT * FROM ({SCHEDULE_ENTRIES}) JOIN ({LISTED_TEAMS}) ON team = src_team
WHERE src_season IN ({CONFIGURED_SEASONS})
"""

DEDUPLICATED_GAMES = f"""
SELECT *, count(*) OVER (PARTITION BY run_no, src_season, game_id) AS copies
FROM ({REQUESTED_ENTRIES}) WHERE eligible
QUALIFY row_number() OVER (PARTITION BY run_no, src_season, game_id ORDER BY list_pos, fetch_id, entry_no) = 1
"""

_CELLS = """list_transform(regexp_extract_all(',' || {0}, ',("([^"]|"")*"|[^,]*)', 1),
    lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))"""

_FILES = f"""
SELECT *, coalesce(http_status = 200 AND list_has_all(header, {list(FIELDS)}), false) AS readable
FROM (SELECT *, {_CELLS.format("lines[1]")} AS header
      FROM (SELECT DISTINCT *, regexp_split_to_array(body, '\\r?\\n') AS lines FROM summary_files))
"""

_TEXTS = ", ".join(
    f"nullif(nullif(nullif(cells[list_position(header, '{field}')], ''), 'NA'), 'NaN') AS {name}_text"
    for field, name in FIELDS.items()
)
_NUMBERS = ", ".join(
    f"if(isfinite(TRY_CAST({name}_text AS DOUBLE)), TRY_CAST({name}_text AS DOUBLE), NULL) AS {name}"
    for name in MEASURE_COLUMNS
)

_SUMMARY_LINES = f"""
WITH lines AS (
    SELECT file_id, run_no, src_season, league, header,
           unnest(data) AS line, generate_subscripts(data, 1)::INT AS line_no
    FROM (SELECT *, list_filter(lines[2:], lambda line: line <> '') AS data FROM ({_FILES}) WHERE readable))
SELECT *, src_season AS season, team_text AS team, situation_text AS situation,
       CASE WHEN team_text IS NULL THEN 'missing_team'
            WHEN {" OR ".join(f"({name} IS NULL) <> ({name}_text IS NULL)" for name in MEASURE_COLUMNS)}
            THEN 'not_a_number' WHEN {" + ".join(COUNTS)} IS NULL THEN 'missing_count' END AS fault
FROM (SELECT *, {_NUMBERS} FROM (SELECT *, {_TEXTS}
      FROM (SELECT *, {_CELLS.format("line")} AS cells FROM lines)))
"""

SCAN_SEASON_CSV = f"SELECT {', '.join(LINE_COLUMNS)} FROM ({_SUMMARY_LINES})"

TEAM_TOTALS = f"""
SELECT run_no, src_season, fault, file_id, line_no, season || '_' || team AS game_id, team, season,
       NULL::BOOLEAN AS is_home, {", ".join(f"trunc({name})::INT AS {name}" for name in COUNTS)},
       cf_pct, xgf_pct, hdcf, hdca
FROM ({_SUMMARY_LINES}) WHERE situation = 'all' AND team IS NOT NULL
"""

_BEFORE_FIRST_FAULT = "count(fault) OVER (PARTITION BY run_no ORDER BY src_season) = 0"

_LOADED_GAMES = f"SELECT * FROM ({DEDUPLICATED_GAMES}) QUALIFY {_BEFORE_FIRST_FAULT}"

_IS_LATEST_GAME = "row_number() OVER (PARTITION BY game_id ORDER BY run_no DESC NULLS LAST, src_season DESC) = 1"

INGEST_GAMES = f"""
SELECT {GAME_COLUMNS} FROM (SELECT * FROM games UNION ALL BY NAME ({_LOADED_GAMES})) QUALIFY {_IS_LATEST_GAME}
"""

_LOADED_STATS = f"""
SELECT * FROM ({TEAM_TOTALS}) WHERE src_season IN ({CONFIGURED_SEASONS}) QUALIFY {_BEFORE_FIRST_FAULT}
"""

_IS_LATEST_LINE = """row_number() OVER (
    PARTITION BY game_id, team ORDER BY run_no DESC NULLS LAST, file_id DESC, line_no DESC) = 1"""

INGEST_TEAM_STATS = f"""
SELECT * EXCLUDE (run_no, src_season, fault, file_id, line_no)
FROM (SELECT * FROM team_game_stats UNION ALL BY NAME ({_LOADED_STATS})) QUALIFY {_IS_LATEST_LINE}
"""

SEASON_FEATURES_FROM_SOURCES = f"""
WITH games AS (SELECT {GAME_COLUMNS} FROM ({_LOADED_GAMES}) QUALIFY {_IS_LATEST_GAME}),
     team_game_stats AS (SELECT * FROM ({_LOADED_STATS}) QUALIFY {_IS_LATEST_LINE})
SELECT * FROM ({SEASON_FEATURES})
"""

INGEST_RESUME = f"""
WITH early AS (
    SELECT * FROM ({_LOADED_GAMES})
    WHERE run_no = (SELECT min(run_no) FROM schedule_fetches) AND src_season <= '20222023'),
stopped AS (
    SELECT {GAME_COLUMNS} FROM (SELECT * FROM games UNION ALL BY NAME SELECT * FROM early)
    QUALIFY {_IS_LATEST_GAME})
SELECT phase, season, count(*) AS games, count(home_win) AS completed_games,
       count(*) FILTER (home_win) AS home_wins, count(*) FILTER (went_to_ot) AS overtime_games,
       sum(coalesce(home_score, 0)::BIGINT + coalesce(away_score, 0))::BIGINT AS total_goals
FROM (SELECT 'stopped' AS phase, * FROM stopped UNION ALL SELECT 'finished', * FROM ({INGEST_GAMES}))
GROUP BY phase, season
"""

STEP_COUNTS = f"""
SELECT run_no, 'team_game_stats' AS target, src_season, count(*) AS fetched,
       count(team) FILTER (situation = 'all') AS merged,
       count(*) FILTER (situation = 'all' AND team IS NULL) AS skipped
FROM ({_SUMMARY_LINES}) GROUP BY ALL
UNION ALL
SELECT run_no, 'games', src_season, count(*), count(DISTINCT [game_id]) FILTER (eligible),
       count(*) FILTER (eligible) - count(DISTINCT [game_id]) FILTER (eligible)
FROM ({REQUESTED_ENTRIES}) GROUP BY ALL
"""

STEP_FAULTS = f"""
SELECT run_no, 'team_game_stats' AS target, src_season, first(fault ORDER BY file_id, line_no) AS fault
FROM ({TEAM_TOTALS}) WHERE fault IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT run_no, 'games', src_season, first(fault ORDER BY list_pos, fetch_id, entry_no)
FROM ({DEDUPLICATED_GAMES}) WHERE fault IS NOT NULL GROUP BY 1, 2, 3
"""

INGEST_ALL = f"""
WITH runs AS (SELECT run_no FROM schedule_fetches UNION SELECT run_no FROM summary_files),
steps AS (
    SELECT *, unnest({list(SEASONS)}) AS src_season
    FROM (SELECT run_no, unnest(['team_game_stats', 'games']) AS target FROM runs)),
decided AS (
    SELECT *, CASE WHEN count(fault) OVER (PARTITION BY run_no ORDER BY target DESC, src_season
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'not_reached'
                   WHEN fault IS NOT NULL THEN 'failed' ELSE 'committed' END AS outcome
    FROM steps LEFT JOIN ({STEP_COUNTS}) USING (run_no, target, src_season)
               LEFT JOIN ({STEP_FAULTS}) USING (run_no, target, src_season))
SELECT run_no, target, src_season AS season, outcome,
       if(outcome = 'committed', coalesce(fetched, 0), NULL) AS rows_fetched,
       if(outcome = 'committed', coalesce(merged, 0), NULL) AS rows_merged,
       if(outcome = 'committed', coalesce(skipped, 0), NULL) AS rows_skipped
FROM decided
"""

_RESPONSES_AND_EXPECTED = f"""
responses AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
                   WHEN NOT readable THEN 'unreadable' END AS reason,
           bool_or(readable) OVER (PARTITION BY kind, src_season, subject) AS recovered
    FROM (SELECT 'schedule' AS kind, 'games' AS target, run_no, src_season, src_team AS subject, http_status,
                 document IS NOT NULL AS readable FROM ({_DOCUMENTS})
          UNION ALL
          SELECT 'summary', 'team_game_stats', run_no, src_season, league, http_status, readable FROM ({_FILES}))
    WHERE src_season IN ({CONFIGURED_SEASONS})),
expected AS (
    SELECT *, unnest({list(SEASONS)}) AS src_season
    FROM (SELECT 'schedule' AS kind, abbr AS subject FROM team_directory
          UNION SELECT 'summary', league FROM team_directory)
    WHERE subject IS NOT NULL)
"""

SOURCE_FAILURES = f"""
WITH {_RESPONSES_AND_EXPECTED}
SELECT kind, src_season, subject, reason, count(*) AS failures, recovered
FROM responses WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT kind, src_season, subject, 'never_fetched', 0, false
FROM expected ANTI JOIN responses USING (kind, src_season, subject)
"""

INGEST_COMPLETENESS = f"""
WITH {_RESPONSES_AND_EXPECTED},
seen AS (
    SELECT kind, src_season, subject, bool_or(readable) AS any_good, max(run_no) AS last_run,
           max(run_no) FILTER (readable AND outcome = 'committed') AS loaded_run
    FROM responses JOIN (SELECT *, season AS src_season FROM ({INGEST_ALL})) USING (run_no, target, src_season)
    GROUP BY ALL)
SELECT kind, src_season, subject,
       CASE WHEN last_run IS NULL THEN 'never_fetched' WHEN NOT any_good THEN 'failed'
            WHEN loaded_run IS NULL THEN 'not_committed' WHEN loaded_run < last_run THEN 'stale'
            ELSE 'loaded' END AS status, last_run, loaded_run
FROM expected LEFT JOIN seen USING (kind, src_season, subject)
"""

INVALID_SOURCE_RECORDS = f"""
SELECT 'schedule' AS kind, fetch_id AS response_id, entry_no AS record_no, fault AS reason
FROM ({SCHEDULE_ENTRIES}) WHERE eligible AND fault IS NOT NULL
UNION ALL
SELECT 'summary', file_id, line_no, fault FROM ({_SUMMARY_LINES})
WHERE situation = 'all' AND fault IS NOT NULL
"""

SCHEDULE_COPY_CONFLICTS = f"""
SELECT run_no, game_id, count(*) AS copies,
       count(DISTINCT [home_score, away_score, went_to_ot::INT]) AS distinct_results,
       count(DISTINCT src_team) AS reporting_teams, count(DISTINCT home_win) = 2 AS winner_disputed
FROM ({SCHEDULE_ENTRIES}) WHERE eligible AND game_id IS NOT NULL GROUP BY ALL HAVING distinct_results > 1
"""
