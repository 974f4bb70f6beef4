"""Read raw files from the landing zone as the response tables that load jobs expect.

The landing directory is laid out as follows::

    teams.json
    schedules/run_no=1/src_season=20242025/src_team=ABC/<any name>.json
    summaries/run_no=1/src_season=20242025/league=L1/<any name>.csv

File IDs are assigned in natural sort order of their paths, so ``10.csv`` supersedes ``9.csv``.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    ltrim,
    posexplode,
    substring_index,
)

from matchup_analytics.runtime import broadcast_if_small, create_local_dataframe
from matchup_analytics.schemas import INPUT_COLUMNS
from matchup_analytics.sources.responses import HTTP_OK
from matchup_analytics.store.files import HadoopDirectory
from matchup_analytics.store.spec import to_ddl

_DIRECTORY_SCHEMA = "array<struct<abbr: string, name: string, league: string>>"
# Number of segments in a file's relative path (``place``): three partition directories and the file name.
_PATH_DEPTH = 4


def landed_directory(spark: SparkSession, landing: str) -> DataFrame:
    """Read the JSON array of teams, numbered in order. Fails fast on errors because every load requires it."""
    teams = from_json("value", _DIRECTORY_SCHEMA, {"mode": "FAILFAST"})
    return (
        spark.read.text(f"{landing}/teams.json", wholetext=True)
        .select(posexplode(teams).alias("position", "team"))
        .selectExpr(
            "position + 1L AS list_pos",
            "team.abbr",
            "team.name AS team_name",
            "team.league",
        )
    )


def landed_schedules(spark: SparkSession, landing: str) -> DataFrame:
    """Read schedule files into the ``schedule_fetches`` schema."""
    return _responses(
        spark, landing, "schedules", "schedule_fetches", "fetch_id", "src_team"
    )


def landed_summaries(spark: SparkSession, landing: str) -> DataFrame:
    """Read season summary files into the ``summary_files`` schema."""
    return _responses(spark, landing, "summaries", "summary_files", "file_id", "league")


def _responses(
    spark: SparkSession,
    landing: str,
    folder: str,
    table: str,
    id_col: str,
    subject_col: str,
) -> DataFrame:
    """Read each file as a successful response. Spark scans skip empty files, so those are added from the listing."""
    columns = INPUT_COLUMNS[table]
    if not HadoopDirectory(spark, landing).contains(folder):
        return create_local_dataframe(spark, [], to_ddl(columns))
    text_df, binary_df = (
        spark.read.load(
            f"{landing}/{folder}", file_format, wholetext=True, recursiveFileLookup=True
        )
        for file_format in ("text", "binaryFile")
    )
    relative_paths = sorted(
        ("/".join(path.split("/")[-_PATH_DEPTH:]) for path in text_df.inputFiles()),
        key=_natural_sort_key,
    )
    requests = [
        (path, file_id, *_parse_request_path(path, subject_col))
        for file_id, path in enumerate(relative_paths, start=1)
    ]
    schema = f"place string, {id_col} bigint, run_no int, src_season string, {subject_col} string"
    file_listing = create_local_dataframe(spark, requests, schema).withColumn(
        "http_status", lit(HTTP_OK)
    )

    relative_path = substring_index("_metadata.file_path", "/", -_PATH_DEPTH).alias(
        "place"
    )
    non_empty_files = text_df.select(
        relative_path,
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("body"),
    ).join(broadcast_if_small(file_listing, len(relative_paths)), "place")
    empty_files = file_listing.join(
        binary_df.where("length > 0").select(relative_path), "place", "left_anti"
    )
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True).select(
        *columns
    )


def _parse_request_path(place: str, subject_col: str) -> tuple[int, str, str]:
    """Parse the run number, season and subject (team or league) from a file's relative path."""
    match = re.fullmatch(
        rf"run_no=([0-9]+)/src_season=([^/]*)/{subject_col}=([^/]*)/[^/]+",
        unquote(place),
    )
    if match is None:
        raise ValueError(
            f"The landed file {place} does not lie in run_no=N/src_season=S/{subject_col}=X."
        )
    return int(match[1]), unquote(match[2]), unquote(match[3])


def _natural_sort_key(place: str) -> tuple[list, str]:
    parts = re.split("([0-9]+)", unquote(place))
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], place
