"""Parse season summaries: CSV files with one line per team and situation. Column order varies by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    explode,
    get,
    lit,
    posexplode_outer,
    replace,
    split,
    transform,
    when,
)

from matchup_analytics.functions.text import split_csv_line, csv_value, to_number
from matchup_analytics.operators.repeats import deduplicate_by_key
from matchup_analytics.sources.responses import (
    successful_response_body,
    failure,
    filter_successful,
)

# Maps source CSV headers to target column names.
FIELDS = {
    "team": "team",
    "situation": "situation",
    "goalsFor": "goals_for",
    "goalsAgainst": "goals_against",
    "shotsOnGoalFor": "shots_for",
    "shotsOnGoalAgainst": "shots_against",
    "corsiPercentage": "cf_pct",
    "xGoalsPercentage": "xgf_pct",
    "highDangerShotsFor": "hdcf",
    "highDangerShotsAgainst": "hdca",
}
COUNTS = ("goals_for", "goals_against", "shots_for", "shots_against")
MEASURE_COLUMNS = (*COUNTS, "cf_pct", "xgf_pct", "hdcf", "hdca")
_FIELD_INDEXES = {name: index for index, name in enumerate(FIELDS.values())}

# The ``situation`` value of the line that holds a team's totals.
ALL_SITUATIONS = "all"

# Sort order for deduplicating lines; the latest takes precedence.
LINE_ORDER = ("run_no", "file_id", "line_no")

LINE_COLUMNS = (
    "file_id",
    "line_no",
    "run_no",
    "season",
    "league",
    "team",
    "situation",
    *MEASURE_COLUMNS,
)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each body into its data ``lines`` and the ``positions`` of the required fields in its header.

    Spark's CSV source applies one column order to all files and renames duplicate headers, so it would
    silently misalign columns. If a required header is missing, ``failure`` is set to ``unreadable``.
    """
    header = transform(split_csv_line(get("lines", 0)), csv_value)
    positions = array(*(array_position("header", name).cast("int") for name in FIELDS))
    has_required_fields = array_min("positions") > 0
    data_lines = F.expr("array_remove(slice(lines, 2, size(lines)), '')")
    return (
        files.withColumn(
            "lines",
            split(replace(successful_response_body(), lit("\r\n"), lit("\n")), "\n"),
        )
        .withColumn("header", header)
        .withColumn("positions", positions)
        .withColumns(
            {
                "failure": failure(has_required_fields),
                "lines": when(has_required_fields, data_lines),
            }
        )
        .drop("header", "body", "http_status")
    )


def flatten(parsed_files: DataFrame) -> DataFrame:
    """Explode data lines into typed rows. A file without data lines yields one row with a null ``line_no``.

    ``eligible`` flags season total lines, and ``fault`` holds the validation error for such a line, if any. A count
    that overflows the table's 32-bit column cannot be stored, so it is also reported as ``missing_count``.
    """
    passthrough_cols = [
        name for name in parsed_files.columns if name not in ("lines", "positions")
    ]
    field_values = transform(
        "positions", lambda position: csv_value(get("cells", position - 1))
    )
    return (
        parsed_files.select(
            *passthrough_cols,
            "positions",
            posexplode_outer("lines").alias("position", "line"),
        )
        .withColumn("cells", _evaluate_once(split_csv_line(col("line"))))
        .withColumn("texts", _evaluate_once(field_values))
        .withColumn("numbers", _evaluate_once(transform("texts", to_number)))
        .selectExpr(
            *passthrough_cols,
            "src_season AS season",
            "position + 1 AS line_no",
            "line",
            "texts",
            *(
                f"{'numbers' if name in MEASURE_COLUMNS else 'texts'}[{index}] AS {name}"
                for name, index in _FIELD_INDEXES.items()
            ),
        )
        .withColumn("eligible", col("situation").eqNullSafe(ALL_SITUATIONS))
        .withColumn("fault", _validation_error())
        .drop("texts")
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Return the data lines of all parseable files, deduplicating by ``file_id`` before parsing."""
    return flatten(
        parse_files(deduplicate_by_key(filter_successful(files), "file_id"))
    ).where("line_no IS NOT NULL")


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row by preventing the optimizer from inlining it into every filter that uses it."""
    return explode(array(expr))


def _validation_error() -> Column:
    has_non_numeric = " OR ".join(
        f"{name} IS NULL AND texts[{_FIELD_INDEXES[name]}] IS NOT NULL"
        for name in MEASURE_COLUMNS
    )
    has_missing_count = " OR ".join(
        f"try_cast({name} AS int) IS NULL" for name in COUNTS
    )
    return F.expr(f"""CASE
            WHEN NOT eligible THEN NULL
            WHEN team IS NULL THEN 'missing_team'
            WHEN {has_non_numeric} THEN 'not_a_number'
            WHEN {has_missing_count} THEN 'missing_count'
        END""")
