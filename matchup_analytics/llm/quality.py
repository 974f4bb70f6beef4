"""Quality rules: two fixed ones, then an isolation forest on the rules' statistics.

The forest learns what the statistics of good documents look like, so it also rejects kinds of junk that nobody
labelled. The labels decide how odd is too odd.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, xxhash64

from matchup_analytics.llm.arrays import map_texts, to_struct_array
from matchup_analytics.llm.isolation_forest import IsolationForest
from matchup_analytics.llm.text_statistics import (
    COUNT_FIELDS,
    count_in_texts,
    text_statistics,
)
from matchup_analytics.runtime import snapshot, temporary_snapshots

_THRESHOLD_GRID_STEPS = 1000
_MIN_GOOD_DOCUMENTS = 32


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules' limits and the forest's shape.

    The forest is grown on at most ``sample_documents`` rows. ``default_threshold`` applies unless both good and
    bad documents among those that pass the fixed rules are labelled.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    trees: int = 100
    documents_per_tree: int = 256
    sample_documents: int = 10_000
    default_threshold: float = 0.8

    def fails(self, n_words, n_repeat_words):
        """Whether a text is too short or too repetitive, for columns and arrays alike."""
        return (n_words < self.least_words) | (
            100 * n_repeat_words > self.most_repeated_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """A document is kept if it passes the fixed rules and its anomaly score stays below the threshold."""

    rules: QualityRules
    forest: IsolationForest
    threshold: float

    def judge(self, counts: pa.Array) -> pa.Array:
        failed = self.rules.fails(
            np.asarray(counts.field("n_words")),
            np.asarray(counts.field("n_repeat_words")),
        )
        scores = self.forest.scores(_build_features(counts))
        return to_struct_array(
            base_failed=failed,
            kept=~failed & (scores < self.threshold),
            anomaly_score=scores,
        )


def assess_quality(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row its ``doc_id``, the counts of its whole ``text``, ``base_failed``, ``kept`` and ``anomaly_score``.

    A null or empty text has no words and so fails the fixed rules. Repeated rows and rows without an id are
    judged like any other.
    """
    counted = snapshot(_compute_text_counts(documents))
    judged = counted.withColumn(
        "verdict", _predict_quality(_fit(counted, labels, rules))
    )
    return judged.select("doc_id", "counts.*", "verdict.*")


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> QualityModel:
    """Grow the forest on documents labelled good, and calibrate its threshold on all labelled ones.

    ``labels`` holds ``doc_id`` and ``quality``, which is 0 for a bad document. Null labels are ignored, and a
    document that is labelled both ways counts as bad. While only a handful of good documents are labelled,
    unlabelled ones fill the sample.
    """
    with temporary_snapshots(documents.sparkSession) as keep:
        return _fit(keep(_compute_text_counts(documents)), labels, rules)


def apply_quality_filter(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows, unchanged, whose ``text`` the model keeps. They are judged where they are read, without a shuffle."""
    return documents.where(
        map_texts(
            lambda texts: model.judge(count_in_texts(texts)).field("kept"),
            "boolean",
            "text",
        )
    )


def _compute_text_counts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_statistics().alias("counts"))


def _predict_quality(model: QualityModel) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.judge, batches)

    return arrow_udf(run, "base_failed boolean, kept boolean, anomaly_score double")(
        "counts"
    )


def _fit(counted: DataFrame, labels: DataFrame, rules: QualityRules) -> QualityModel:
    known = labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("int") == 0).alias("bad")
    )
    passing = counted.where(
        ~rules.fails(col("counts.n_words"), col("counts.n_repeat_words"))
    )
    labelled = passing.join(known.dropna(), "doc_id")

    sample = _sample_counts(labelled.where("NOT bad"), rules.sample_documents)
    if len(sample) < _MIN_GOOD_DOCUMENTS:
        sample = _sample_counts(
            passing.join(known.where("bad"), "doc_id", "left_anti"),
            rules.sample_documents,
        )
    forest = IsolationForest.grow(
        _build_features(sample, blurred=True), rules.trees, rules.documents_per_tree
    )
    model = QualityModel(rules, forest, rules.default_threshold)

    step = floor(
        _predict_quality(model)["anomaly_score"] * _THRESHOLD_GRID_STEPS
    ).alias("step")
    good, bad = tallies = np.zeros((2, _THRESHOLD_GRID_STEPS + 1))
    for is_bad, at, number in (
        labelled.select("bad", step).groupBy("bad", "step").count().collect()
    ):
        tallies[int(is_bad), at] = number
    return (
        replace(model, threshold=_find_best_threshold(good, bad))
        if good.any() and bad.any()
        else model
    )


def _sample_counts(counted: DataFrame, size: int) -> pa.Array:
    """The counts of the rows with the lowest hashes, which do not depend on how the rows are partitioned."""
    return (
        counted.orderBy(xxhash64("doc_id", "counts"))
        .limit(size)
        .select("counts")
        .toArrow()[0]
        .combine_chunks()
    )


def _find_best_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The middle one of the steps that misjudge the fewest labelled documents."""
    mistakes = good.sum() + np.concatenate([[0], np.cumsum(bad - good)])
    best = np.flatnonzero(mistakes == mistakes.min())
    return float(best[len(best) // 2] / _THRESHOLD_GRID_STEPS)


def _build_features(counts: pa.Array, blurred: bool = False) -> np.ndarray:
    """The rules' statistics as ratios, so that no document is odd for its length alone.

    A count stands for the middle of its unit. For growing trees it is blurred over that unit, since otherwise no
    tree could split on what good documents never have.
    """
    n = {name: np.asarray(counts.field(name)) for name in COUNT_FIELDS}
    signs = n["word_chars"] - n["n_letters"] - n["n_digits"]
    parts, wholes = np.transpose(
        [
            (n["n_symbols"], n["n_words"]),
            (n["n_symbols"], signs),
            (signs, n["word_chars"]),
            (n["n_letterless_words"], n["n_words"]),
            (n["word_chars"], n["n_words"]),
            (n["n_capitals"], n["n_letters"]),
            (n["n_repeat_words"], n["n_words"]),
            (n["n_dup_lines"], n["n_lines"]),
        ],
        (1, 2, 0),
    )
    return (
        parts + (np.random.default_rng(0).random(parts.shape) if blurred else 0.5)
    ) / np.maximum(wholes, 1)
