"""Counts and SHA-256 digests for comparing tokenised data without transferring it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, sha2, size

from matchup_analytics.llm.chat import ChatCodec, decode_conversations
from matchup_analytics.runtime import snapshot

_CONVERSATION_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def token_digests(round_trip_col: str) -> list[Column]:
    """Return the token count and digests of the comma-joined ids and decoded text of a ``bpe.round_trip`` column."""
    ids = col(round_trip_col)["ids"]
    decoded = col(round_trip_col)["decoded"]
    return [
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(decoded, 256).alias("decoded_sha256"),
    ]


def compute_conversation_digests(
    formatted_df: DataFrame, codec: ChatCodec
) -> DataFrame:
    """Decode each conversation and hash its transcript (role and text lines) and the text included in the loss.

    Partial digests cannot be combined, so multi-part conversations are hashed incrementally in part order.
    """
    decoded_df = decode_conversations(formatted_df, codec).selectExpr(
        "*",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS transcript",
        "array_join(turns.learned, '') AS learned",
    )
    parts_df = snapshot(
        decoded_df.selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(transcript, 256) AS turns_sha256",
            "bigint(length(learned)) AS loss_chars",
            "sha2(learned, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "if(parts > 1, struct(part, transcript, learned), NULL) AS piece",
        )
    )
    multipart_df = (
        parts_df.where("piece IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece.part")
    )
    return (
        parts_df.where("piece IS NULL")
        .drop("piece")
        .union(
            multipart_df.mapInArrow(
                _digest_conversation_parts, _CONVERSATION_DIGEST_SCHEMA
            )
        )
    )


def _digest_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["piece"]["transcript"].encode())
            loss_hash.update(part["piece"]["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
