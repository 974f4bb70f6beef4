"""Test token files: lossless round trips, on-disk layout, and random access to documents."""

import io
import shutil

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from matchup_analytics.llm.pieces import load_library_encoder, resolve_tokenizer_path
from matchup_analytics.llm.token_files import TokenFiles, write_token_files
from tests.compare import assert_rows
from tests.llm.corpus import documents, prose

EOS_TOKEN_ID = 2
ORDERED_DOCS = [
    (None, "no id"),
    (-5, None),
    (-4, ""),
    *[(-3, "twice <|endoftext|>")] * 2,
    *((7 * i, prose(i, 25)) for i in range(600)),
    (2**62, prose(0, 3000) * 40),
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    rows = []
    start = 0
    for doc_id, text in ORDERED_DOCS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
            "<u4",
        )
        rows.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_files(
        documents(spark, ORDERED_DOCS[::-1]).repartition(3),
        str(path),
        load_library_encoder(),
        EOS_TOKEN_ID,
    )
    return path


def test_reads_all_rows_with_token_offsets(spark, folder, expected):
    assert_rows(TokenFiles(spark, str(folder)).read(), expected)


def test_reads_selected_documents_via_index(spark, folder, expected):
    doc_ids = [7, 14, 700, 4193]
    assert_rows(
        TokenFiles(spark, str(folder)).read(doc_ids),
        [row for row in expected if row[0] in doc_ids],
    )


def test_shards_form_one_zstandard_stream_in_id_order(folder, expected):
    shards = sorted((folder / "shards").iterdir())
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    compressed = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shards) > 1
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        row[-1] for row in expected
    )


def test_dictionary_compresses_short_documents(spark, folder):
    short_docs_df = TokenFiles(spark, str(folder)).index().where("n_tokens < 200")
    (bytes_per_token,) = short_docs_df.selectExpr("sum(length) / sum(n_tokens)").first()
    assert bytes_per_token < 1.7


def test_rejects_mismatched_dictionary(spark, folder, tmp_path):
    copy_dir = shutil.copytree(
        folder, tmp_path / "copy", ignore=shutil.ignore_patterns(".*.crc")
    )
    (copy_dir / "dictionary.zdict").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFiles(spark, str(copy_dir))


def test_does_not_overwrite_completed_output(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(folder), load_library_encoder())


def test_single_document_with_eos_id_exceeding_16_bits(spark, tmp_path):
    files = write_token_files(
        documents(spark, [(1, "a")]),
        str(tmp_path),
        load_library_encoder(),
        end_id=70_000,
    )
    assert_rows(files.read(), [(1, 0, 2, np.array([64, 70_000], "<u4").tobytes())])


def test_null_and_duplicate_ids_spread_across_shards_in_deterministic_order(
    spark, tmp_path
):
    docs_df = documents(
        spark, [((None, 600, i)[i % 3], prose(i, 10)) for i in range(1200)]
    )
    small_shards, large_shards = (
        write_token_files(
            docs_df,
            str(tmp_path / str(size)),
            load_library_encoder(),
            EOS_TOKEN_ID,
            documents_per_shard=size,
        )
        for size in (100, 1200)
    )
    assert (
        max(
            row["count"]
            for row in small_shards.index().groupBy("shard").count().collect()
        )
        < 200
    )
    written_rows = small_shards.read().orderBy("start").collect()
    assert [row.doc_id for row in written_rows] == [
        row.doc_id for row in docs_df.orderBy("doc_id").collect()
    ]
    assert_rows(large_shards.read(), written_rows)


def test_empty_input(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), load_library_encoder())
        .read()
        .collect()
        == []
    )
