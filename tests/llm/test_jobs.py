"""Validate job checksums on the sample data against the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from matchup_analytics.llm import jobs
from matchup_analytics.llm.pieces import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import get_query_plan


@pytest.fixture(scope="module")
def encoded(sample_dir):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    encodings = Tokenizer.from_file(resolve_tokenizer_path()).encode_batch(
        docs_pdf.text.tolist(), add_special_tokens=False
    )
    return list(
        zip(
            docs_pdf.doc_id.tolist(),
            docs_pdf.text,
            (encoding.ids for encoding in encodings),
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_round_trip(spark, sample_dir, encoded):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows(jobs.token_round_trip(spark, sample_dir), expected)


def test_token_file_export(spark, sample_dir, encoded):
    expected, start = [], 0
    for doc_id, _, ids in encoded:
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, jobs.END_OF_DOCUMENT], "<u4")),
            )
        )
        start += len(ids) + 1
    assert_rows(jobs.token_file_export(spark, sample_dir), expected)


def test_chat_round_trip(spark, sample_dir):
    pdf = pd.read_parquet(f"{sample_dir}/conversations.parquet").sort_values("turn")
    pdf = pdf.assign(
        line=pdf.role + "\n" + pdf.text + "\n",
        loss=pdf.text.str.len() * (pdf.role == "assistant"),
    )
    expected = [
        (conv_id, sha256("".join(turns.line)), turns.loss.sum())
        for conv_id, turns in pdf.groupby("conv_id")
    ]
    result_df = jobs.chat_round_trip(spark, sample_dir).select(
        "conv_id", "turns_sha256", "loss_chars"
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    "job", [jobs.token_round_trip, jobs.url_verdicts, jobs.page_texts]
)
def test_row_wise_jobs_use_one_python_eval_and_no_shuffle(
    spark, sample_dir, capsys, job
):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
