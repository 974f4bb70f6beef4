"""Solve for season ratings at which each team's expected outcomes match its observed outcomes.

The expected outcome of a game is ``response(own rating - opponent's rating)``. As a prior, each team also has two
tied pseudo-games against an opponent rated 0. With the identity as response this is ridge regression on
goal margins; with tanh it is the Bradley-Terry model. Both are strictly convex problems, solved here by conjugate
gradients with a diagonal preconditioner, using one pass over the pairings per iteration. The working columns are:

- ``residual``: a team's observed outcome minus its expected outcome under the current ratings;
- ``stiffness``: the Hessian diagonal, i.e. the derivative of a team's expected outcome with respect to its rating;
- ``anchor``: the curvature contributed by the prior, so ``residual / anchor`` bounds the rating error;
- ``nudge``: the preconditioned residual, ``residual / stiffness``, i.e. the Newton step with other ratings fixed;
- ``drift``: the previous rating update;
- ``nudge_pull``, ``drift_pull``: Hessian-vector products, i.e. how much each direction reduces the residual.

Each iteration steps along the optimal combination of the two search directions, ``nudge`` and ``drift``. Connected
components of teams are independent, so those within the size limit are solved in batches inside tasks, and larger
ones with Spark joins. Both paths use the same step rule, convergence check and iteration limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, struct

from matchup_analytics.operators.components import batch_groups, split_by_group_size
from matchup_analytics.runtime import (
    broadcast_if_small,
    register_module_by_value,
    snapshot,
    temporary_snapshots,
)

register_module_by_value(__name__)

# Maximum number of pairings in a connected component that is solved within a single task.
PAIRINGS_PER_TASK = 1_000_000

PRIOR_MEETINGS = 2.0
MAX_ITERATIONS = 50_000

# A rating has converged once its error is within the tolerance or its residual is only floating-point noise.
_TOLERANCE = 1e-7
_ROUNDOFF_PER_MEETING = 1e-13

_TEAM_KEY = ["season", "team"]
_SEARCH_DIRECTIONS = ("nudge", "drift")


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge. No approximate ratings are returned."""


def solve(
    pairings: DataFrame,
    outcome_cols: Sequence[str],
    saturating: bool,
    pairings_per_task: int = PAIRINGS_PER_TASK,
) -> DataFrame:
    """Compute an ``<outcome>_rating`` per ``season`` and ``team`` for each outcome column.

    ``pairings`` has one row per season and pair of teams, with their ``meetings`` and each outcome summed from the
    perspective of ``team`` (negated for ``opponent``). ``saturating`` selects tanh as the response function.
    """
    small_df, count, large_df = split_by_group_size(
        pairings, ["season"], pairings_per_task
    )
    schema = ", ".join(
        [
            "season string",
            "team string",
            *(f"{name}_rating double" for name in outcome_cols),
        ]
    )
    batches = batch_groups(small_df, ["season"], count)
    ratings = batches.applyInPandas(
        lambda batch: _solve_batch(batch, outcome_cols, saturating), schema
    )
    return (
        ratings
        if large_df is None
        else ratings.unionByName(_solve_with_joins(large_df, outcome_cols, saturating))
    )


def _is_unconverged(residual, prior_curvature, meetings):
    """Return whether a team's residual exceeds the tolerance. Accepts Spark columns or NumPy arrays."""
    threshold = _TOLERANCE * prior_curvature + _ROUNDOFF_PER_MEETING * meetings
    return (residual > threshold) | (residual < -threshold)


def _damped_newton_step(
    slopes: np.ndarray, hessian: np.ndarray, max_diffs: np.ndarray, saturating: bool
) -> np.ndarray:
    """Compute Newton step sizes along the two search directions, damped to avoid overshooting when tanh saturates.

    The damping follows Sun and Tran-Dinh (2019) for generalised self-concordant functions.
    """
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    steps = (
        np.linalg.lstsq(hessian / np.outer(scale, scale), slopes / scale, rcond=1e-10)[
            0
        ]
        / scale
    )
    step_bound = 2 * np.abs(steps) @ max_diffs
    return (
        steps * math.log1p(step_bound) / step_bound
        if saturating and step_bound
        else steps
    )


def _solve_batch(
    pairings: pd.DataFrame, outcome_cols: Sequence[str], saturating: bool
) -> pd.DataFrame:
    team_keys = pd.concat(
        pairings[["season", side]].set_axis(_TEAM_KEY, axis=1)
        for side in ("team", "opponent")
    )
    team, opponent = np.split(
        team_keys.groupby(_TEAM_KEY, sort=False).ngroup().to_numpy(), 2
    )
    ratings = team_keys.drop_duplicates().reset_index(drop=True)
    for name in outcome_cols:
        meetings, outcome = pairings[["meetings", name]].to_numpy(float).T
        ratings[f"{name}_rating"] = _solve_arrays(
            team, opponent, meetings, outcome, saturating
        )
    return ratings


def _solve_arrays(
    team: np.ndarray,
    opponent: np.ndarray,
    meetings: np.ndarray,
    outcome: np.ndarray,
    saturating: bool,
) -> np.ndarray:
    num_teams = max(team.max(), opponent.max()) + 1

    def sum_by_team(values: np.ndarray, opponent_sign: int = 1) -> np.ndarray:
        return np.bincount(team, values, num_teams) + opponent_sign * np.bincount(
            opponent, values, num_teams
        )

    def compute_expected_and_slope(
        rating_diff: np.ndarray, count: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        if not saturating:
            return count * rating_diff, count * np.ones_like(rating_diff)
        response = np.tanh(rating_diff)
        return count * response, count * (1 - response**2)

    rating = np.zeros(num_teams)
    directions = np.zeros((len(_SEARCH_DIRECTIONS), num_teams))
    team_meetings = sum_by_team(meetings)
    for _ in range(MAX_ITERATIONS):
        expected, curvature = compute_expected_and_slope(
            rating[team] - rating[opponent], meetings
        )
        prior_expected, prior_curvature = compute_expected_and_slope(
            rating, PRIOR_MEETINGS
        )
        residual = sum_by_team(outcome - expected, opponent_sign=-1) - prior_expected
        if not _is_unconverged(residual, prior_curvature, team_meetings).any():
            return rating

        diffs = directions[:, team] - directions[:, opponent]
        hessian_products = (
            np.array(
                [sum_by_team(curvature * diff, opponent_sign=-1) for diff in diffs]
            )
            + prior_curvature * directions
        )
        steps = _damped_newton_step(
            directions @ residual,
            directions @ hessian_products.T,
            np.abs(np.hstack([diffs, directions])).max(axis=1),
            saturating,
        )
        directions = np.array(
            [
                (residual - steps @ hessian_products)
                / (sum_by_team(curvature) + prior_curvature),
                steps @ directions,
            ]
        )
        rating = rating + directions[1]
    raise ConvergenceError(f"Ratings did not settle within {MAX_ITERATIONS} iterations")


def _solve_with_joins(
    pairings: DataFrame, outcome_cols: Sequence[str], saturating: bool
) -> DataFrame:
    """Solve all outcomes together as ``problem`` rows. Pairings are not shuffled if the teams fit in a broadcast."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in outcome_cols)
    stack_expr = f"stack({len(outcome_cols)}, {stack_args}) AS (problem, outcome)"
    with temporary_snapshots(pairings.sparkSession) as temp_snapshot:
        edges = temp_snapshot(
            pairings.selectExpr(*_TEAM_KEY, "opponent", "meetings", stack_expr)
        )
        teams = temp_snapshot(
            edges.selectExpr(
                "problem", "season", "explode(array(team, opponent)) AS team"
            ).distinct()
        )
        state, state_count = (
            teams.selectExpr("*", "0D AS rating", "0D AS nudge", "0D AS drift"),
            teams.count(),
        )
        for _ in range(MAX_ITERATIONS):
            metrics = Observation()
            aggregated = temp_snapshot(
                _aggregate_pairings(edges, state, state_count, saturating).observe(
                    metrics, *_iteration_aggregates()
                )
            )
            if not metrics.get["unsettled"]:
                rating_exprs = (
                    expr(f"max(if(problem = '{name}', rating, NULL)) AS {name}_rating")
                    for name in outcome_cols
                )
                return snapshot(aggregated.groupBy(*_TEAM_KEY).agg(*rating_exprs))

            direction_stats = np.array(
                [
                    [
                        metrics.get[f"{direction}_{stat}"]
                        for stat in ("slope", *_SEARCH_DIRECTIONS, "widest")
                    ]
                    for direction in _SEARCH_DIRECTIONS
                ]
            )
            alpha, beta = _damped_newton_step(
                direction_stats[:, 0],
                direction_stats[:, 1:3],
                direction_stats[:, 3],
                saturating,
            ).tolist()
            update = alpha * col("nudge") + beta * col("drift")
            preconditioned_residual = (
                col("residual") - alpha * col("nudge_pull") - beta * col("drift_pull")
            ) / col("stiffness")
            state = aggregated.withColumns(
                {
                    "rating": col("rating") + update,
                    "nudge": preconditioned_residual,
                    "drift": update,
                }
            )
    raise ConvergenceError(f"Ratings did not settle within {MAX_ITERATIONS} iterations")


def _aggregate_pairings(
    edges: DataFrame, state: DataFrame, state_count: int, saturating: bool
) -> DataFrame:
    """Return each team's state and pairing aggregates, treating the prior as a pairing without an opponent."""
    state_cols = ("rating", *_SEARCH_DIRECTIONS)
    key_cols = ["problem", *_TEAM_KEY]
    team_lookup = broadcast_if_small(
        state.select(*key_cols, struct(*state_cols).alias("own")), state_count
    )
    opponent_lookup = team_lookup.withColumnsRenamed(
        {"team": "opponent", "own": "rival"}
    )
    # Expand each pairing into one row per team only after the joins, so Spark can split skewed join partitions.
    observed_df = (
        edges.join(team_lookup, key_cols)
        .join(opponent_lookup, ["problem", "season", "opponent"])
        .selectExpr(
            "* EXCEPT (team)", "stack(2, team, 1, opponent, -1) AS (team, sign)"
        )
        .selectExpr(
            *key_cols,
            "meetings",
            "sign * outcome AS outcome",
            *(f"sign * (own.{c} - rival.{c}) AS {c}_gap" for c in state_cols),
        )
    )
    prior_df = state.selectExpr(
        *key_cols,
        *state_cols,
        f"{PRIOR_MEETINGS}D AS meetings",
        "0D AS outcome",
        *(f"{c} AS {c}_gap" for c in state_cols),
    )
    response, slope = (
        ("tanh(rating_gap)", "(1 - pow(tanh(rating_gap), 2))")
        if saturating
        else ("rating_gap", "1")
    )
    agg_exprs = [
        *(f"max({name}) AS {name}" for name in state_cols),
        f"sum(outcome - meetings * {response}) AS residual",
        f"sum(meetings * {slope}) AS stiffness",
        f"sum(nvl2(rating, meetings * {slope}, 0)) AS anchor",
        "sum(nvl2(rating, 0, meetings)) AS meetings",
        *(
            f"sum(meetings * {slope} * {direction}_gap) AS {direction}_pull"
            for direction in _SEARCH_DIRECTIONS
        ),
        *(
            f"max(abs({direction}_gap)) AS {direction}_widest"
            for direction in _SEARCH_DIRECTIONS
        ),
    ]
    return (
        observed_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*map(expr, agg_exprs))
    )


def _iteration_aggregates() -> list[Column]:
    agg_exprs = [
        *(
            f"sum({direction} * residual) AS {direction}_slope"
            for direction in _SEARCH_DIRECTIONS
        ),
        *(
            f"sum({direction} * {other}_pull) AS {direction}_{other}"
            for direction in _SEARCH_DIRECTIONS
            for other in _SEARCH_DIRECTIONS
        ),
        *(
            f"max({direction}_widest) AS {direction}_widest"
            for direction in _SEARCH_DIRECTIONS
        ),
    ]
    unconverged = _is_unconverged(col("residual"), col("anchor"), col("meetings"))
    return [count_if(unconverged).alias("unsettled"), *map(expr, agg_exprs)]
