"""Test helpers for building rows, documents and data directories."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchup_analytics.runtime import create_local_dataframe
from matchup_analytics.schemas import INPUT_COLUMNS
from matchup_analytics.sources.summaries import FIELDS
from matchup_analytics.store.spec import to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SEASON = "20242025"
OPENING_DAY = dt.date(2024, 10, 1)
NOON = dt.datetime(2024, 10, 1, 12)
HEADER = ",".join(FIELDS)


def day(offset):
    return OPENING_DAY + dt.timedelta(days=offset)


def minutes_after_noon(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def frame(spark, table_name, rows):
    """Create a DataFrame from dicts using an input table's schema; missing columns are null."""
    columns = INPUT_COLUMNS[table_name]
    return create_local_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def write_parquet_file(path, table_name, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in INPUT_COLUMNS[table_name].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_input_tables(folder, **tables):
    """Write each input table under ``folder`` as a single-file Parquet directory; omitted tables are empty."""
    for name in INPUT_COLUMNS:
        write_parquet_file(
            Path(folder, f"{name}.parquet", "first.parquet"), name, tables.get(name, ())
        )
    return str(folder)


def game(game_id, day_offset, home, away, home_score=None, away_score=None, **changes):
    """Build a games row. ``home_win`` is derived from the scores unless overridden."""
    has_scores = home_score is not None and away_score is not None
    return {
        "game_id": game_id,
        "season": SEASON,
        "date": day(day_offset),
        "home_team": home,
        "away_team": away,
        "home_score": home_score,
        "away_score": away_score,
        "home_win": home_score > away_score if has_scores else None,
        "went_to_ot": False,
        **changes,
    }


def quote(quote_id, minute_offset, home_ml, away_ml, game_id="g", bookmaker="book"):
    timestamps = {
        "fetched_at": minutes_after_noon(minute_offset),
        "received_at": minutes_after_noon(minute_offset),
    }
    return dict(
        quote_id=quote_id,
        game_id=game_id,
        bookmaker=bookmaker,
        home_ml=home_ml,
        away_ml=away_ml,
        **timestamps,
    )


def entry(game_id, home_score=3, away_score=2, **changes):
    """Build a schedule document entry for a final regular-season game."""
    return {
        "id": game_id,
        "season": int(SEASON),
        "gameType": 2,
        "gameState": "OFF",
        "gameDate": "2024-10-01",
        "homeTeam": {"abbrev": "AAA", "score": home_score},
        "awayTeam": {"abbrev": "BBB", "score": away_score},
        **changes,
    }


def fetch(fetch_id, *entries, **changes):
    request = {
        "fetch_id": fetch_id,
        "run_no": 1,
        "src_season": SEASON,
        "src_team": "AAA",
        "fetched_at": NOON,
    }
    return {
        **request,
        "http_status": 200,
        "body": json.dumps({"games": entries}),
        **changes,
    }


def summary(file_id, *lines, **changes):
    request = {
        "file_id": file_id,
        "run_no": 1,
        "src_season": SEASON,
        "league": "L1",
        "fetched_at": NOON,
    }
    return {
        **request,
        "http_status": 200,
        "body": "\n".join([HEADER, *lines]),
        **changes,
    }


def directory(*teams):
    return [
        {"list_pos": position, "abbr": team, "league": "L1"}
        for position, team in enumerate(teams, start=1)
    ]
