"""Load landed source data into the store by run and season.

A *step* is one season of one run. Each source is parsed once for all its steps, and each step is fully
validated before it is written. Failed responses are skipped and reported. An invalid record aborts its run:
nothing is written for that step or the run's remaining steps, but later runs are unaffected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, expr, lit

from matchup_analytics.ingest.staging import (
    COUNT_COLUMNS,
    STEP_KEY,
    stage_games,
    stage_team_stats,
    summarize_steps,
)
from matchup_analytics.runtime import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    snapshot,
)
from matchup_analytics.settings import SEASONS
from matchup_analytics.sources.directory import SOURCE_KEY, expected_sources
from matchup_analytics.sources.responses import filter_by_seasons
from matchup_analytics.store.database import Store
from matchup_analytics.store.table import Table

log = logging.getLogger(__name__)


class LoadStep(NamedTuple):
    """One season of one run, written atomically."""

    run_no: int
    season: str


class StepOutcome(NamedTuple):
    """Result of one step for one table: ``committed`` (with row counts), ``failed`` or ``not_reached``."""

    run_no: int
    target: str
    season: str
    outcome: str
    rows_fetched: int | None = None
    rows_merged: int | None = None
    rows_skipped: int | None = None


@dataclass(frozen=True)
class LoadReport:
    """Step outcomes, errors and source statuses for a load."""

    steps: Sequence[StepOutcome]
    _staged: DataFrame
    _responses: DataFrame
    _expected: DataFrame | None = None

    def outcomes(self) -> DataFrame:
        """Return one outcome row per run, table and season."""
        count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        schema = (
            f"run_no int, target string, season string, outcome string, {count_fields}"
        )
        return create_local_dataframe(self._staged.sparkSession, self.steps, schema)

    def skipped_responses(self) -> DataFrame:
        """Return all responses that failed or could not be parsed."""
        return self._staged.where("skipped IS NOT NULL").select(
            "target", *STEP_KEY, "skipped.*"
        )

    def invalid_records(self) -> DataFrame:
        """Return the invalid records that block a step from committing, including their content."""
        return (
            self._staged.where("fault IS NOT NULL")
            .select("target", *STEP_KEY, "fault.*")
            .drop("precedence")
        )

    def sources(self) -> DataFrame:
        """Return the ``status`` of each expected source, or each observed source if the report has no team directory.

        The status is ``never_fetched``, ``failed`` (no successful response), ``not_committed`` (no successful response
        in a committed step), ``stale`` (a run later than the loaded one has a response), or otherwise ``loaded``.
        """
        committed_steps = [
            (step.target, step.run_no, step.season, True)
            for step in self.steps
            if step.outcome == "committed"
        ]
        schema = "target string, run_no int, src_season string, committed boolean"
        failures = self.skipped_responses().select("target", "response_id", "reason")
        observed_df = (
            self._responses.join(failures, ["target", "response_id"], "left")
            .join(
                create_local_dataframe(
                    self._staged.sparkSession, committed_steps, schema
                ),
                ["target", *STEP_KEY],
                "left",
            )
            .groupBy(*SOURCE_KEY)
            .agg(
                F.max("run_no").alias("last_run"),
                expr(
                    "max(run_no) FILTER (WHERE reason IS NULL AND committed) AS loaded_run"
                ),
                expr("bool_and(reason IS NOT NULL) AS failed"),
            )
        )
        status = """CASE WHEN last_run IS NULL THEN 'never_fetched' WHEN failed THEN 'failed'
                         WHEN loaded_run IS NULL THEN 'not_committed' WHEN loaded_run < last_run THEN 'stale'
                         ELSE 'loaded' END AS status"""
        sources_df = (
            observed_df
            if self._expected is None
            else self._expected.distinct().join(observed_df, list(SOURCE_KEY), "left")
        )
        return sources_df.selectExpr(*SOURCE_KEY, status, "last_run", "loaded_run")


def load_all(
    summary_files: DataFrame,
    schedule_fetches: DataFrame,
    directory: DataFrame,
    store_dir: str,
    seasons: Sequence[str] = SEASONS,
) -> LoadReport:
    """Create the store if it does not exist, then load team statistics followed by games.

    An invalid record in a run's statistics also prevents that run's games from loading. The report's ``sources``
    method identifies every schedule and summary that was not loaded.
    """
    spark = directory.sparkSession
    store = Store(spark, store_dir)
    load_specs = [
        (store["team_game_stats"], summary_files, _SUMMARY_SOURCE),
        (store["games"], schedule_fetches, _make_schedule_source(directory)),
    ]
    report = _run_loads(
        run_concurrently(
            spark, lambda load_spec: _StagedLoad(*load_spec, seasons), load_specs
        )
    )
    return replace(report, _expected=expected_sources(directory, seasons))


def load_team_stats(
    table: Table, files: DataFrame, seasons: Sequence[str] = SEASONS
) -> LoadReport:
    """Upsert season totals from landed summary files."""
    return _run_loads([_StagedLoad(table, files, _SUMMARY_SOURCE, seasons)])


def load_games(
    table: Table,
    fetches: DataFrame,
    directory: DataFrame,
    seasons: Sequence[str] = SEASONS,
) -> LoadReport:
    """Upsert completed regular-season games from landed schedules.

    All valid steps are batched into one commit, which rewrites each partition once and produces the same table
    as committing them sequentially.
    """
    report = _run_loads(
        [_StagedLoad(table, fetches, _make_schedule_source(directory), seasons)]
    )
    return replace(
        report,
        _expected=expected_sources(directory, seasons).where("kind = 'schedule'"),
    )


def resume_games(
    table: Table,
    fetches: DataFrame,
    directory: DataFrame,
    seasons: Sequence[str] = SEASONS,
    stop_after: LoadStep | None = None,
) -> LoadReport:
    """Resume loading games from the table's saved progress, committing each step separately.

    Progress is committed atomically with each step's rows, so the load can safely resume after any stop or crash.
    Previously committed steps are filtered out before parsing.
    """
    seasons = list(dict.fromkeys(seasons))
    if table.progress:
        fetches = fetches.where(_is_after_step(LoadStep(*table.progress), seasons))
    if stop_after:
        fetches = fetches.where(~_is_after_step(stop_after, seasons))
    return _run_loads(
        [
            _StagedLoad(
                table,
                fetches,
                _make_schedule_source(directory),
                seasons,
                step_by_step=True,
            )
        ]
    )


class _Source(NamedTuple):
    """Configuration for a source type: its response ID column, subject column and staging function."""

    kind: str
    id_column: str
    subject: str
    stage: Callable[[DataFrame], DataFrame]


_SUMMARY_SOURCE = _Source("summary", "file_id", "league", stage_team_stats)


def _make_schedule_source(directory: DataFrame) -> _Source:
    return _Source(
        "schedule", "fetch_id", "src_team", partial(stage_games, directory=directory)
    )


class _StagedLoad:
    """A parsed source that has not been committed yet. ``tallies`` holds one summary row per step."""

    def __init__(
        self,
        table: Table,
        responses: DataFrame,
        source: _Source,
        seasons: Sequence[str],
        step_by_step: bool = False,
    ):
        self.table = table
        self.target = table.spec.name
        self.seasons = list(dict.fromkeys(seasons))
        self.commit = self._commit_each if step_by_step else self._commit_together
        filtered_df = filter_by_seasons(responses, self.seasons)
        self.responses = filtered_df.selectExpr(
            f"'{self.target}' AS target",
            f"'{source.kind}' AS kind",
            f"{source.id_column} AS response_id",
            f"{source.subject} AS subject",
            *STEP_KEY,
        )
        staged_df = source.stage(filtered_df)
        self.staged = (
            snapshot(staged_df, partition_by=STEP_KEY)
            if step_by_step
            else checkpoint(staged_df)
        )
        # Union in all run numbers so that runs with no data for the requested seasons are still reported.
        summary_df = summarize_steps(
            self.staged.unionByName(
                responses.select("run_no"), allowMissingColumns=True
            )
        )
        self.tallies: dict[LoadStep, Row] = {
            LoadStep(row.run_no, row.src_season): row for row in summary_df.collect()
        }

    def validate(self, step: LoadStep) -> StepOutcome:
        """Check whether the current step can be committed, logging skipped responses and the first invalid record."""
        make_outcome = partial(StepOutcome, step.run_no, self.target, step.season)
        summary = self.tallies.get(step)
        if summary is None:
            return make_outcome("committed", 0, 0, 0)
        log_prefix = f"Run {step.run_no}, {self.target}, season {step.season}"
        if summary.failures:
            log.warning(
                "%s: skipped %d responses, first %s",
                log_prefix,
                summary.failures,
                summary.first_failure.asDict(),
            )
        if summary.fault:
            log.error(
                "%s: the run ends at an invalid record, %s",
                log_prefix,
                summary.fault.asDict(),
            )
            return make_outcome("failed")
        return make_outcome("committed", *(summary[name] for name in COUNT_COLUMNS))

    def _commit_together(self, steps: Sequence[LoadStep]) -> None:
        """Upsert valid steps, given in order, in a single commit. Later steps take precedence on key conflicts."""
        if not steps:
            return
        spec = self.table.spec
        season_no = array_position(lit(self.seasons), col("src_season")).alias(
            "season_no"
        )
        updates_df = self._rows(steps).select("run_no", season_no, *spec.columns)
        self._upsert(updates_df, steps[-1], order=["run_no", "season_no"])

    def _commit_each(self, steps: Sequence[LoadStep]) -> None:
        """Commit each valid step separately from its staged partition, so a failure loses at most one step."""
        for step in steps:
            self._upsert(self._rows([step]), step)

    def _rows(self, steps: Sequence[LoadStep]) -> DataFrame:
        step_filter = concat_ws("/", *STEP_KEY).isin(
            [f"{run_no}/{season}" for run_no, season in steps]
        )
        return self.staged.where(step_filter).where("rows_merged > 0")

    def _upsert(
        self, updates_df: DataFrame, last_step: LoadStep, order: Sequence[str] = ()
    ) -> None:
        self.table.upsert(updates_df, progress=list(last_step), order=order)
        log.info("Committed %s up to run %d, season %s", self.target, *last_step)


def _run_loads(loads: Sequence[_StagedLoad]) -> LoadReport:
    outcomes = list(_iter_outcomes(loads))
    for load in loads:
        load.commit(
            [
                LoadStep(row.run_no, row.season)
                for row in outcomes
                if row.target == load.target and row.rows_merged
            ]
        )
    diagnostics = [
        load.staged.select(
            lit(load.target).alias("target"), *STEP_KEY, "fault", "skipped"
        )
        for load in loads
    ]
    responses = [load.responses for load in loads]
    return LoadReport(
        outcomes,
        reduce(DataFrame.union, diagnostics),
        reduce(DataFrame.union, responses),
    )


def _iter_outcomes(loads: Sequence[_StagedLoad]) -> Iterator[StepOutcome]:
    """Yield outcomes by run, table and season. After a failure, the run's remaining steps are ``not_reached``."""
    for run_no in sorted({step.run_no for load in loads for step in load.tallies}):
        run_aborted = False
        for load in loads:
            for season in load.seasons:
                if run_aborted:
                    yield StepOutcome(run_no, load.target, season, "not_reached")
                else:
                    outcome = load.validate(LoadStep(run_no, season))
                    run_aborted = outcome.outcome == "failed"
                    yield outcome


def _is_after_step(step: LoadStep, seasons: list[str]) -> Column:
    """Build a predicate for responses after ``step`` that can be pushed down to skip earlier runs."""
    later_seasons = (
        seasons[seasons.index(step.season) + 1 :] if step.season in seasons else seasons
    )
    run_no = col("run_no")
    return (run_no > step.run_no) | (
        (run_no == step.run_no) & col("src_season").isin(later_seasons)
    )
