"""Ridge logistic regression for home wins, fitted on many training sets at once.

Tuning and backtests need one model per season and feature set. Fitted separately, each would scan the games
a dozen times. Instead, the games are packed once into dense blocks, and each scan of the blocks takes one Newton
step for all models, converging in about four scans. Tasks reduce their blocks to gradients and Hessians;
only their sums, a few hundred numbers, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    isnotnull,
    posexplode,
    when,
)

from matchup_analytics.runtime import (
    checkpoint,
    register_module_by_value,
    create_local_dataframe,
)

register_module_by_value(__name__)

LABEL = "home_win"

# L2 penalty: the loss is the mean log loss plus this times the sum of squared weights. The intercept is unpenalised.
PENALTY = 0.005

# Newton's method converges quadratically, so this tolerance gives coefficients accurate to about 1e-6.
_STEP_TOLERANCE = 1e-3
_MAX_SCANS = 100

_BLOCK_SCHEMA = """season string, matrix binary,
    moments array<struct<name: string, n: bigint, mean: double, variance: double, low: double, high: double>>"""


class TrainingSet(NamedTuple):
    """A model's feature columns and exclusive season cutoff; a cutoff of ``None`` trains on all seasons."""

    features: tuple[str, ...]
    before_season: str | None = None

    def includes(self, season: str) -> bool:
        return self.before_season is None or season < self.before_season


class FeatureTerm(NamedTuple):
    """A model feature, standardised by ``mean`` and ``spread`` (standard deviation); zero spread contributes 0."""

    feature: str
    mean: float
    spread: float
    weight: float = 0.0

    @property
    def slope(self) -> float:
        """The change in log odds per unit of the feature."""
        return self.weight / self.spread if self.spread else 0.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model together with its scaling and feature order."""

    terms: tuple[FeatureTerm, ...]
    intercept: float
    train_games: int

    def contributions(self) -> dict[str, Column]:
        """Return each feature's log-odds contribution relative to an average game; missing values contribute 0."""
        return {
            term.feature: expr(term_sql)
            for term, term_sql in zip(self.terms, self._shifts())
        }

    def probability(self) -> Column:
        """Return the home-win probability as a column expression."""
        return _sigmoid([f"{self.intercept!r}D", *self._shifts()])

    def weights(self) -> dict[str, float]:
        """Return the weight of each standardised feature."""
        return {term.feature: term.weight for term in self.terms}

    def _shifts(self) -> list[str]:
        return [
            _log_odds_term_sql(term.feature, f"{term.mean!r}D", f"{term.slope!r}D")
            for term in self.terms
        ]


def score_by_key(
    df: DataFrame,
    join_keys: Sequence[str],
    features: Sequence[str],
    models: Mapping[tuple, LogisticModel],
) -> DataFrame:
    """Add ``home_win_prob`` using the model that matches each row's ``join_keys``, or null if none matches.

    The models are broadcast as a lookup table, so the generated code does not grow with the number of models.
    """
    model_rows = [
        (
            *key,
            model.intercept,
            [term.mean for term in model.terms],
            [term.slope for term in model.terms],
        )
        for key, model in models.items()
    ]
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.select(*join_keys).dtypes
    )
    schema = (
        f"{key_schema}, intercept double, means array<double>, slopes array<double>"
    )
    term_exprs = [
        _log_odds_term_sql(name, f"means[{i}]", f"slopes[{i}]")
        for i, name in enumerate(features)
    ]
    return df.join(
        broadcast(create_local_dataframe(df.sparkSession, model_rows, schema)),
        list(join_keys),
        "left",
    ).select(
        *df.columns,
        when(isnotnull("intercept"), _sigmoid(["intercept", *term_exprs])).alias(
            "home_win_prob"
        ),
    )


def to_frame(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Serialise a model to a DataFrame with one row per feature."""
    rows = [
        (i, *term, model.intercept, model.train_games)
        for i, term in enumerate(model.terms)
    ]
    schema = "place int, feature string, mean double, spread double, weight double"
    return create_local_dataframe(
        spark, rows, f"{schema}, intercept double, train_games bigint"
    )


def from_frame(model_df: DataFrame) -> LogisticModel:
    """Deserialise a model from the output of ``to_frame``."""
    rows = sorted(model_df.collect(), key=lambda row: row.place)
    terms = tuple(
        FeatureTerm(*(row[name] for name in FeatureTerm._fields)) for row in rows
    )
    return LogisticModel(terms, rows[0].intercept, rows[0].train_games)


def fit(
    examples: DataFrame, train_set: TrainingSet, penalty: float = PENALTY
) -> LogisticModel | None:
    """Fit one model, or return ``None`` if the training data does not contain both classes."""
    if train_set.before_season is not None:
        examples = examples.where(col("season") < train_set.before_season)
    return fit_all(examples, [train_set], penalty).get(train_set)


def fit_all(
    examples: DataFrame, train_sets: Collection[TrainingSet], penalty: float = PENALTY
) -> dict[TrainingSet, LogisticModel]:
    """Fit a model for each training set containing both classes, using ``season``, the 0/1 label and the features."""
    columns = [
        LABEL,
        *sorted({name for train_set in train_sets for name in train_set.features}),
    ]
    numeric_examples = examples.selectExpr(
        "season", *(f"double({name}) AS {name}" for name in columns)
    )
    blocks = checkpoint(
        numeric_examples.mapInPandas(_pack_season_blocks, _BLOCK_SCHEMA)
    )
    moments = _collect_season_moments(blocks)
    initial_models = {
        train_set: _build_intercept_only_model(moments, train_set)
        for train_set in train_sets
    }
    solvers = {
        train_set: _NewtonSolver(model, columns, penalty)
        for train_set, model in initial_models.items()
        if model
    }
    for _ in range(_MAX_SCANS):
        active = {
            train_set: solver
            for train_set, solver in solvers.items()
            if not solver.done
        }
        if not active:
            return {train_set: solver.model() for train_set, solver in solvers.items()}
        for solver, sums in zip(
            active.values(), _scan(blocks, active, len(columns)), strict=True
        ):
            solver.advance(sums)
    raise RuntimeError(
        f"Logistic regression did not converge within {_MAX_SCANS} scans"
    )


class _NewtonSolver:
    """Newton's method for one model, with step halving whenever a step increases the loss."""

    def __init__(self, start: LogisticModel, columns: Sequence[str], penalty: float):
        self.start = start
        self.places = [columns.index(term.feature) for term in start.terms]
        self.means = np.array([[term.mean] for term in start.terms])
        self.spreads = np.array([[term.spread or np.inf] for term in start.terms])
        self.ridge = np.array([0.0] + [2 * penalty] * len(start.terms))
        self.coefficients = np.array([start.intercept] + [0.0] * len(start.terms))
        self.step = np.zeros_like(self.coefficients)
        self.loss = np.inf
        self.done = False

    def sums_over(self, block: np.ndarray) -> np.ndarray:
        """Return the log loss, gradient and Hessian summed over a block's games, as one flat array."""
        label = block[0]
        design = np.vstack(
            [np.ones_like(label), (block[self.places] - self.means) / self.spreads]
        )
        design[np.isnan(design)] = 0
        log_odds = self.coefficients @ design
        normaliser = np.logaddexp(0, log_odds)
        prob = np.exp(log_odds - normaliser)
        hessian = (design * (prob * (1 - prob))) @ design.T
        return np.concatenate(
            [
                [np.sum(normaliser - label * log_odds)],
                design @ (prob - label),
                hessian.ravel(),
            ]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Update the coefficients from the loss, gradient and Hessian summed over all training games."""
        size = len(self.coefficients)
        (loss,), gradient, hessian = np.split(
            sums / self.start.train_games, [1, 1 + size]
        )
        loss += self.ridge @ self.coefficients**2 / 2
        if loss > self.loss + 1e-12:
            self.step /= 2
            self.coefficients = self.coefficients - self.step
            return
        ridge_hessian = hessian.reshape(size, size) + np.diag(self.ridge)
        self.loss, self.step = loss, -np.linalg.solve(
            ridge_hessian, gradient + self.ridge * self.coefficients
        )
        self.coefficients = self.coefficients + self.step
        self.done = np.abs(self.step).max() < _STEP_TOLERANCE

    def model(self) -> LogisticModel:
        intercept, *weights = self.coefficients.tolist()
        terms = tuple(
            term._replace(weight=weight)
            for term, weight in zip(self.start.terms, weights)
        )
        return replace(self.start, terms=terms, intercept=intercept)


def _pack_season_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack each batch into one row per season: a column-major matrix (NaN for missing values) and column moments."""
    for batch in batches:
        names, blocks = batch.columns[1:], []
        matrix = batch[names].to_numpy().T
        for season, row_indices in batch.groupby("season").indices.items():
            block = matrix.take(row_indices, axis=1)
            block[np.isinf(block)] = np.nan
            finite_values = {
                name: values[~np.isnan(values)] for name, values in zip(names, block)
            }
            moments = [
                {
                    "name": name,
                    "n": len(x),
                    "mean": x.mean(),
                    "variance": x.var(),
                    "low": x.min(),
                    "high": x.max(),
                }
                for name, x in finite_values.items()
                if len(x)
            ]
            blocks.append(
                {"season": season, "matrix": block.tobytes(), "moments": moments}
            )
        yield pd.DataFrame(blocks)


def _scan(
    blocks: DataFrame, searches: Mapping[TrainingSet, _NewtonSolver], width: int
) -> list[np.ndarray]:
    """Sum each solver's loss, gradient and Hessian over its training set, in one pass over the blocks."""
    element_sums = (
        blocks.select("season", "matrix")
        .mapInArrow(
            partial(_partial_sums, searches, width), "search bigint, sums array<double>"
        )
        .select("search", posexplode("sums").alias("cell", "value"))
        .groupBy("search", "cell")
        .sum("value")
    )
    sums = [[] for _ in searches]
    for solver_index, _, value in sorted(element_sums.collect()):
        sums[solver_index].append(value)
    return [np.array(values) for values in sums]


def _partial_sums(
    searches: Mapping[TrainingSet, _NewtonSolver],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for season, matrix in zip(batch["season"].to_pylist(), batch["matrix"]):
            block = np.frombuffer(matrix.as_buffer()).reshape(width, -1)
            for solver_index, (train_set, solver) in enumerate(searches.items()):
                if train_set.includes(season):
                    totals[solver_index] = totals.get(
                        solver_index, 0
                    ) + solver.sums_over(block)
    if totals:
        yield pa.record_batch({"search": list(totals), "sums": list(totals.values())})


def _collect_season_moments(blocks: DataFrame) -> list[Row]:
    """Collect moments per season and column, from which the scaling for any range of seasons can be derived."""
    merged = (
        blocks.select("season", inline("moments"))
        .groupBy("season", "name")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * mean) AS total"),
            expr("sum(n * (variance + mean * mean)) AS squares"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return sorted(merged.collect())


def _build_intercept_only_model(
    moments: Sequence[Row], train_set: TrainingSet
) -> LogisticModel | None:
    """Build a model that always predicts the training home-win rate, or return ``None`` if a class is missing."""
    rows = [row for row in moments if train_set.includes(row.season)]
    label, *terms = (
        _fit_scaling(name, [row for row in rows if row.name == name])
        for name in (LABEL, *train_set.features)
    )
    if not label.spread:
        return None
    num_games = sum(row.n for row in rows if row.name == LABEL)
    return LogisticModel(
        tuple(terms), float(np.log(label.mean / (1 - label.mean))), num_games
    )


def _fit_scaling(name: str, moments: Sequence[Row]) -> FeatureTerm:
    if not moments or min(row.low for row in moments) == max(
        row.high for row in moments
    ):
        return FeatureTerm(name, 0.0, 0.0)
    n, total, sum_squares = (
        sum(row[field] for row in moments) for field in ("n", "total", "squares")
    )
    return FeatureTerm(
        name, total / n, max(0.0, sum_squares / n - (total / n) ** 2) ** 0.5
    )


def _log_odds_term_sql(feature: str, mean: str, slope: str) -> str:
    return f"if(abs({feature}) < double('inf'), ({feature} - {mean}) * {slope}, 0D)"


def _sigmoid(log_odds_terms: Sequence[str]) -> Column:
    """Apply the logistic function to the summed terms, clipped so the result is strictly between 0 and 1."""
    return expr(
        f"1 / (1 + exp(-greatest(-700, least(35, {' + '.join(log_odds_terms)}))))"
    )
