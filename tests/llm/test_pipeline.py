"""Test the pipeline end to end on a small corpus with cases targeting each stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchup_analytics.llm.pieces import resolve_tokenizer_path
from matchup_analytics.runtime import create_local_dataframe, snapshot
from tests.llm.corpus import documents, replace_random_words, prose, split_words

CLEAN_DOCS = [
    (
        n,
        prose(n, 300, ("aa", "bb")[n % 2]),
        ("aa", "bb")[n % 2],
        ("x", "y", None)[n % 3],
    )
    for n in range(90)
]
CLEAN_DOCS += [
    (90, prose(90, 300), None, "x"),
    (None, prose(91, 300), "aa", "x"),
    (92, prose(92, 4000), "aa", "x"),
]
LOW_QUALITY_DOCS = [
    (100, None),
    (101, ""),
    (102, "too short"),
    (103, "again and " * 99),
    (104, prose(104).replace(" ", "### ")),
]
OTHER_LANGUAGE_DOCS = [(110, prose(110, 300, "cc"))]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (120, *CLEAN_DOCS[1][1:]),
    (121, replace_random_words(CLEAN_DOCS[2][1], 0, 1), "aa", "y"),
]


def write_data_folder(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the collected input rows, followed by the output rows of each stage."""
    labels = [(104, 0), *((doc_id, 1) for doc_id in range(40))]
    data_dir = write_data_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + OTHER_LANGUAGE_DOCS + DUPLICATE_DOCS,
        labels,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(snapshot(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_drops_only_expected_documents(results):
    dropped = [ids(before) - ids(after) for before, after in zip(results, results[1:4])]
    assert dropped == [
        ids(LOW_QUALITY_DOCS),
        ids(OTHER_LANGUAGE_DOCS),
        ids(DUPLICATE_DOCS),
    ]


def test_rows_are_unchanged_before_tokenization(results):
    assert all(
        set(rows) <= set(results[0]) and rows[0].__fields__ == results[0][0].__fields__
        for rows in results[1:5]
    )


def test_mix_meets_targets_within_half_a_document(results):
    word_counts = Counter()
    for row in results[4]:
        word_counts[row.source] += len(split_words(row.text))
    # The budget is 1.5 * 31,600 words. Source x is capped at 2 * 13,600, and the others split the remainder 2:1.
    assert word_counts == pytest.approx(
        {"x": 27_200, "y": 20_200 * 2 / 3, None: 20_200 / 3}, abs=150
    )


def test_every_mixed_row_is_tokenized(results):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = {row.doc_id: row.text for row in results[4]}
    assert ids(results[5]) == ids(results[4])
    assert all(
        row.ids == tokenizer.encode(texts[row.doc_id]).ids
        and row.n_tokens == len(row.ids)
        for row in results[5]
    )


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    assert corpus_pipeline.filter_by_language(spark, docs_df, "unused").count() == 2


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
