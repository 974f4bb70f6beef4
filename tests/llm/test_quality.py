"""Test quality rule statistics against SQL and hand-computed values, and isolation forest filtering."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchup_analytics.llm.isolation_forest import IsolationForest
from matchup_analytics.llm.jobs import document_quality
from matchup_analytics.llm.jobs_sql import RULE_STATISTICS_SQL
from matchup_analytics.llm.quality import (
    QualityRules,
    assess_quality,
    fit_quality_model,
    apply_quality_filter,
)
from matchup_analytics.llm.text_statistics import count_in_texts
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import documents, prose, query_duckdb

SQL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_counts_match_hand_computed_values():
    (counts,) = count_in_texts(
        pa.array(["a b c\n \n \na b c\nÉ #1\xa0| 42 a b c\r\n"])
    ).to_pylist()
    assert list(counts.values()) == [12, 16, 2, 1, 9, 3, 10, 1, 3, 2]


def test_fixed_rules_at_boundary_values():
    fails = QualityRules().fails
    assert [fails(49, 0), fails(50, 0), fails(50, 25), fails(50, 26)] == [
        True,
        False,
        False,
        True,
    ]


def test_counts_match_sql_for_unlabelled_edge_case_rows(spark):
    rng, alphabet = random.Random(0), [*"ab  \n\n\t\r\x0b\x0c\x1c\xa0#é😀"]
    rows = list(
        enumerate(
            "".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(300)
        )
    )
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "a b"),
        (-4, "c a b c"),
        (-5, prose(1, 5000) * 30),
        (None, prose(2)),
    ]
    expected = query_duckdb(RULE_STATISTICS_SQL, documents=documents(spark, rows))
    quality_df = assess_quality(documents(spark, rows * 2), labels(spark, []))
    assert_rows(quality_df.select(*SQL_COLUMNS), expected * 2)
    assert quality_df.where("base_failed AND kept OR kept IS NULL").collect() == []


def test_sample_document_predictions_match_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    assert quality_df.columns[:8] == [*SQL_COLUMNS, "kept"]
    assert_rows(
        quality_df.select(*SQL_COLUMNS),
        query_duckdb(RULE_STATISTICS_SQL, documents=f"{sample_dir}/documents.parquet"),
    )
    passing_pdf = (
        quality_df.toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
        .query("not base_failed")
    )
    assert (passing_pdf.kept == (passing_pdf.quality == 1)).mean() >= 0.99


def test_filter_handles_unlabelled_documents_and_unseen_anomalies(spark):
    clean_rows = [(doc_id, prose(doc_id, 60 + doc_id)) for doc_id in range(400)]
    low_quality_rows = [
        (doc_id, prose(doc_id).replace(" ", " | ")) for doc_id in range(400, 440)
    ]
    unseen_anomalies = [
        (500, prose(500).upper().replace(" ", "!! ")),
        (501, " ".join(f"{n}.{n}%" for n in range(90))),
    ]
    label_rows = [
        (doc_id, int(doc_id < 400)) for doc_id in range(440) if doc_id % 4
    ] + [(401, 1), (0, None), (None, 0)]
    docs_df = documents(
        spark, [*clean_rows, *low_quality_rows, *unseen_anomalies, (502, None)]
    )
    model = fit_quality_model(docs_df, labels(spark, label_rows))
    assert model.threshold != QualityRules().default_threshold
    assert_rows(apply_quality_filter(docs_df, model), docs_df.collect()[:400])


def test_empty_input(spark):
    assert assess_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []


def test_anomaly_score_increases_with_distance_from_mean():
    forest = IsolationForest.grow(
        np.random.default_rng(0).normal(size=(1000, 3)), trees=50, points_per_tree=256
    )
    scores = forest.scores(np.outer([0, 1.5, 3, 10, 1e6], np.ones(3)))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5
    assert scores[-1] == pytest.approx(2 ** (-1 / forest.usual_length), abs=1e-4)


def test_path_lengths_match_recursive_traversal():
    points = np.random.default_rng(0).random((40, 2))
    forest = IsolationForest.grow(points, trees=5, points_per_tree=40)

    def get_path_length(tree, point, node=1):
        if forest.remaining[tree, node] >= 0:
            return forest.remaining[tree, node]
        return 1 + get_path_length(
            tree,
            point,
            2 * node + (point[forest.feature[tree, node]] > forest.cut[tree, node]),
        )

    lengths = np.array(
        [
            np.mean([get_path_length(tree, point) for tree in range(5)])
            for point in points
        ]
    )
    assert forest.scores(points) == pytest.approx(2 ** (-lengths / forest.usual_length))


@pytest.mark.parametrize("count", [0, 1, 30])
def test_identical_points_have_neutral_anomaly_scores(count):
    forest = IsolationForest.grow(np.ones((count, 2)), trees=3, points_per_tree=16)
    assert forest.scores(np.ones((2, 2))) == pytest.approx([0.5, 0.5])
