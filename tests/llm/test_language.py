"""Test language identification: held-out accuracy, scores against a set-based reference, and edge cases."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchup_analytics.llm import language
from matchup_analytics.llm.jobs import document_languages
from matchup_analytics.llm.language import (
    LanguageFilters,
    identify_language,
    filter_known_languages,
    fit_language_filters,
)
from tests.compare import assert_rows
from tests.llm.corpus import SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (doc_id, prose(doc_id, 200, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(20)
    ]
    mislabelled_rows = [(99, prose(99, 200, "bb"), "aa")]
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, "word", None)]
    return fit_language_filters(
        documents(spark, rows + mislabelled_rows + invalid_rows)
    )


def predictions(filters, *texts):
    return [
        tuple(prediction.values())
        for prediction in filters.predict(pa.array(texts)).to_pylist()
    ]


def ngrams(text):
    padded = f" {' '.join(text.lower().split())} "
    return [
        padded[i : i + order]
        for order in (2, 3, 4)
        for i in range(len(padded) - order + 1)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    result_pdf = document_languages(spark, sample_dir).toPandas()
    joined_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        result_pdf, validate="1:1"
    )
    assert list(result_pdf.columns) == [
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    ] and len(result_pdf) == len(joined_pdf)
    assert joined_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang == joined_pdf.lang_pred)[joined_pdf.held_out].mean() >= 0.99
    assert joined_pdf.score.between(0, 1).all()


def test_scores_match_exact_ngram_hit_rates_with_more_than_eight_languages(spark):
    alphabets = {
        f"l{i:02}": [chr(0x4E00 + 3 * i + offset) for offset in range(3)]
        for i in range(11)
    }
    train_texts = {lang: f"{a}{b}{c} {b}{a}" for lang, (a, b, c) in alphabets.items()}
    test_texts = {lang: f"{a}{b} {c}{c}{b}{a}" for lang, (a, b, c) in alphabets.items()}
    model = fit_language_filters(
        documents(spark, [(0, text, lang) for lang, text in train_texts.items()])
    )
    hit_rates = [
        np.mean([gram in ngrams(train_texts[lang]) for gram in ngrams(text)])
        for lang, text in test_texts.items()
    ]
    assert predictions(model, *test_texts.values()) == list(
        zip(test_texts, map(pytest.approx, hit_rates))
    )


def test_prediction_corrects_for_false_positives_of_saturated_filter(filters):
    saturated_planes = (
        np.random.default_rng(0).random(filters.planes.shape) < 0.9
    ).astype(np.uint8)
    false_positive_rates = np.array([0.9**3, filters.false_positive_rates[1]])
    model = LanguageFilters(
        ("crowded", "bb"),
        filters.orders,
        filters.planes & 2 | saturated_planes,
        false_positive_rates,
    )
    ((predicted_lang, score),) = predictions(
        model, prose(1, 300, "bb") + prose(1, 300, "cc")
    )
    assert predicted_lang == "bb" and score < 0.9**3


def test_ties_resolve_to_first_language(filters):
    tied_model = LanguageFilters(
        ("first", "second"),
        filters.orders,
        (filters.planes & 1) * np.uint8(3),
        np.zeros(2),
    )
    assert predictions(tied_model, prose(1))[0][0] == "first"


def test_prediction_uses_full_text_and_is_independent_of_batching(filters):
    long_text = prose(1, 2000, "aa") + " " + prose(2, 2000, "bb") * 100
    texts = ["ba", long_text, "", "ка", prose(3, 9, "cc").upper()]
    assert [lang for lang, _ in predictions(filters, *texts)] == [
        "aa",
        "bb",
        "und",
        "cc",
        "cc",
    ]
    assert predictions(filters, *texts) == [
        predictions(filters, text)[0] for text in texts
    ]


def test_edge_case_rows(spark, filters):
    assert filters.languages == ("aa", "bb", "cc")
    known_text = prose(7, 40, "bb")
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 !?"),
            (4, "ひらがな"),
            (None, known_text),
            (5, known_text),
            (5, known_text),
        ],
    )
    actual = [
        result for (result,) in docs_df.select(identify_language(filters)).collect()
    ]
    assert (
        actual[:3] == [("und", 0.0)] * 3
        and actual[4:] == [("bb", pytest.approx(1, abs=0.1))] * 3
    )
    assert actual[3].lang_pred in filters.languages and actual[3].score < 0.25
    assert_rows(filter_known_languages(docs_df, filters), docs_df.collect()[4:])


def test_empty_training_set_yields_no_known_languages(spark):
    model = fit_language_filters(documents(spark, []))
    assert predictions(model, "word") == [("und", 0.0)]
    assert filter_known_languages(documents(spark, []), model).collect() == []


def test_ngram_totals_are_independent_of_flush_frequency(monkeypatch):
    batches = [
        pa.record_batch({"lang": ["aa", "bb"], "text": [prose(n), prose(n, lang="bb")]})
        for n in range(5)
    ]

    def aggregate_counts():
        partial_counts = pa.Table.from_batches(
            language._count_ngrams(iter(batches), (2, 3))
        ).to_pandas()
        return (
            len(partial_counts),
            partial_counts.groupby(["lang", "gram"]).n.sum().to_dict(),
        )

    single_flush_rows, single_flush_totals = aggregate_counts()
    monkeypatch.setattr(language, "_COUNTS_IN_MEMORY", 300)
    multi_flush_rows, multi_flush_totals = aggregate_counts()
    assert (
        multi_flush_totals == single_flush_totals
        and multi_flush_rows > single_flush_rows
    )
