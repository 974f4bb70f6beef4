"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchup_analytics.llm import bpe, pieces
from matchup_analytics.llm.arrays import RaggedArray
from matchup_analytics.llm.pieces import (
    Vocabulary,
    load_library_encoder,
    resolve_tokenizer_path,
)
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import documents, prose

# Edge cases for the pre-tokenization split pattern.
FRAGMENTS = [
    *"abst'  \n\t1é日!²\x00\x1c\x85\xa0\u0301😀",
    "re",
    "ll",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module", params=["tree", "library"])
def encoder(request, vocabulary):
    return (
        bpe.build_tree_encoder(vocabulary)
        if request.param == "tree"
        else load_library_encoder()
    )


def assert_encoding_matches_library(encoder, library, texts):
    ids = encoder(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.vocabulary.decode(ids).to_pylist() == texts


def test_split_pattern_edge_cases_match_library(encoder, library):
    rng = random.Random(0)
    assert_encoding_matches_library(
        encoder,
        library,
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)],
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_arbitrary_text_matches_library(encoder, library, texts):
    assert_encoding_matches_library(encoder, library, texts)


def test_equal_ranks_merge_left_to_right_for_single_and_batched_input(encoder, library):
    assert_encoding_matches_library(encoder, library, ["a" * 7])
    assert_encoding_matches_library(
        encoder,
        library,
        [unit * n for unit in ("a", "ab", "=", "0", ".") for n in range(1, 130)],
    )


def test_very_long_word_matches_library(encoder, library):
    assert_encoding_matches_library(
        encoder,
        library,
        ["".join(random.Random(0).choices("etaoinsh", k=60_000)), " " * 5000],
    )


def test_encoding_matches_library_after_cache_eviction(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 1000)
    small_cache_encoder = bpe.build_tree_encoder(vocabulary)
    for seed in range(3):
        assert_encoding_matches_library(
            small_cache_encoder, library, [prose(seed) + "<|endoftext|>"]
        )


def test_decoding_invalid_utf8_sequences_matches_library(vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(6)]
        for _ in range(500)
    ]
    decoded = vocabulary.decode(RaggedArray.of_lists(pa.array(id_lists))).to_pylist()
    assert decoded == library.decode_batch(id_lists, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(1, 4000) * 100),
    ]
    encoded_df = documents(spark, rows).withColumn("ids", bpe.encode(vocabulary))
    expected = [
        (doc_id, len(library.encode(text or "").ids), True) for doc_id, text in rows
    ]
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(vocabulary))
    assert_rows(
        decoded_df.selectExpr("doc_id", "size(ids)", "decoded = coalesce(text, '')"),
        expected,
    )
    assert documents(spark, []).select(bpe.round_trip(vocabulary)).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([None, -1, 64, 10**6],)], "ids array<int>"
    )
    assert_rows(ids_df.select(bpe.decode(vocabulary)), [("",), ("",), ("a",)])


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert_rows(
        invalid_utf8_df.select(bpe.round_trip(vocabulary)["decoded"]), [("a\ufffdb",)]
    )
