"""Encode conversations as token ids with a loss mask, and decode them back to turns.

Each text is encoded separately, so no token crosses a turn boundary. Template markers are inserted as reserved ids
that no text can produce, and the mask is computed from prefix sums of the segment lengths. Control strings within a
text are also escaped, so a conversation stays unambiguous when rendered as a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from matchup_analytics.llm.arrays import (
    RaggedArray,
    concat_ranges,
    sanitize_text,
    slice_by_size,
    to_struct_array,
)
from matchup_analytics.llm.pieces import TextEncoder
from matchup_analytics.runtime import broadcast_if_small, snapshot

TURNS_PER_PART = 1024

_PART_SCHEMA = "conv_id long, part long, parts long"
_PART_COLUMNS = ["conv_id", "part", "parts"]
# A turn has five segments: opening marker, role name, end-of-name marker, text and closing marker.
# The role name and end-of-name marker are empty when the opening marker identifies the role.
_TEXT, _CLOSING = 3, 4


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers for each known role, plus fallback markers that delimit the name and text of any other role.

    The loss mask covers the text of the ``learned`` role, and also its closing marker if ``learn_to_stop`` is set.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    named_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned: str = "assistant"
    learn_to_stop: bool = False

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or "\\" in c for c in self.controls
        ):
            raise ValueError(
                "Markers must differ from each other, have two characters or more, and no backslash."
            )

    @property
    def controls(self) -> list[str]:
        """All markers, ordered by reserved id."""
        return [*chain(*self.markers.values()), *self.named_markers]


class ChatCodec:
    """Encodes and decodes conversations with a chat template. Reserved ids start right after the vocabulary ids."""

    def __init__(self, encoder: TextEncoder, template: ChatTemplate = ChatTemplate()):
        self._encoder, self._template = encoder, template
        self._first_reserved = len(encoder.vocabulary.tokens)
        self.reserved_ids = {
            marker: self._first_reserved + i
            for i, marker in enumerate(template.controls)
        }
        pairs = [*template.markers.values(), template.named_markers[::2]]
        self._openings, self._closings = np.array(
            [[self.reserved_ids[m] for m in pair] for pair in pairs], np.int32
        ).T
        controls = [
            *template.controls,
            *(token.decode() for token in encoder.vocabulary.added),
        ]
        self._inside_control = "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in controls
        )

    def escape(self, text: str) -> str:
        r"""Escape control strings with a backslash, as in ``[\INST]``. Already escaped ones get another backslash."""
        return re.sub(self._inside_control, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(rf"({self._inside_control})\\", r"\1", text)

    def assemble(self, conversations: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the token ids and loss mask for each list of turns."""
        roles, texts = conversations.flatten().flatten()
        role_indices = pc.index_in(roles, pa.array(self._template.markers, roles.type))
        is_custom_role = np.asarray(role_indices.is_null())
        role_indices = np.asarray(role_indices.fill_null(-1))
        name_end_id = self.reserved_ids[self._template.named_markers[1]]
        segments = [
            RaggedArray.of_rows(self._openings[role_indices, None]),
            self._encode(pc.if_else(is_custom_role, roles, "")),
            RaggedArray.of_lengths(
                np.full(is_custom_role.sum(), name_end_id), is_custom_role
            ),
            self._encode(texts),
            RaggedArray.of_rows(self._closings[role_indices, None]),
        ]
        lengths = np.column_stack([segment.lengths for segment in segments])
        ends = lengths.cumsum().reshape(lengths.shape)
        starts = ends - lengths

        ids = np.empty(lengths.sum(), np.int32)
        for i, segment in enumerate(segments):
            ids[concat_ranges(starts[:, i], lengths[:, i])] = segment.values
        is_target = np.asarray(pc.equal(roles, self._template.learned))
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[starts[is_target, _TEXT]] += 1
        mask_deltas[
            ends[is_target, _CLOSING if self._template.learn_to_stop else _TEXT]
        ] -= 1
        turn_lengths = RaggedArray.of_lengths(
            lengths.sum(axis=1), np.asarray(conversations.value_lengths())
        )
        n_tokens = turn_lengths.sums(turn_lengths.values)
        return RaggedArray.of_lengths(ids, n_tokens), RaggedArray.of_lengths(
            mask_deltas[:-1].cumsum() > 0, n_tokens
        )

    def turns_in(self, ids: RaggedArray, mask: RaggedArray) -> pa.Array:
        """Decode token ids into turns with ``role``, ``text`` and ``learned`` (the text included in the loss)."""
        marker_pos = np.flatnonzero(ids.values >= self._first_reserved)
        openings = np.flatnonzero(np.isin(ids.values[marker_pos], self._openings))
        role_indices = np.searchsorted(self._openings, ids.values[marker_pos[openings]])
        is_custom_role = role_indices == len(self._template.markers)

        def slice_after(
            markers: np.ndarray, values: np.ndarray, include: np.ndarray | bool = True
        ) -> RaggedArray:
            lengths = (marker_pos[markers + 1] - marker_pos[markers] - 1) * include
            return RaggedArray.of_lengths(
                values[concat_ranges(marker_pos[markers] + 1, lengths)], lengths
            )

        names = self._decode(slice_after(openings, ids.values, is_custom_role))
        text_ids = slice_after(openings + is_custom_role, ids.values)
        turns = to_struct_array(
            role=pc.coalesce(
                pa.array([*self._template.markers, None], pa.string()).take(
                    role_indices
                ),
                names,
            ),
            text=self._decode(text_ids),
            learned=self._decode(
                text_ids.where(
                    slice_after(openings + is_custom_role, mask.values).values
                )
            ),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(marker_pos[openings], ids.offsets).astype(np.int32), turns
        )

    def spell(self, ids: RaggedArray) -> pa.Array:
        """Render each conversation as a single string, including markers and leaving its content escaped."""
        return self._encoder.vocabulary.extended(self._template.controls).decode(ids)

    def _encode(self, texts: pa.Array) -> RaggedArray:
        return self._encoder(pa.array(map(self.escape, texts.to_pylist()), pa.string()))

    def _decode(self, ids: RaggedArray) -> pa.Array:
        return pa.array(
            map(self.unescape, self._encoder.vocabulary.decode(ids).to_pylist()),
            pa.string(),
        )


def format_conversations(
    turns_df: DataFrame, codec: ChatCodec, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` for each conversation from rows of ``conv_id, turn, role, text``.

    To bound row and task size, each conversation is split into ``parts`` rows of at most ``turns_per_part`` turns.
    Concatenating them by ``part`` (zero-based) gives the full conversation. Null roles and texts become empty strings.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are retained. Rows with a null
    ``conv_id`` are grouped into one conversation.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_size(batch["size"])
        ):
            ids, mask = codec.assemble(chunk["turns"])
            yield _build_parts_batch(
                chunk, input_ids=ids.to_lists(), loss_mask=mask.to_lists()
            )

    assigned_df = _assign_turns_to_parts(turns_df, turns_per_part)
    part_keys = ["conversation", "place"]
    part_numbers_df = (
        assigned_df.select(*part_keys)
        .distinct()
        .withColumn(
            "part",
            expr("row_number() OVER (PARTITION BY conversation ORDER BY place) - 1L"),
        )
        .withColumn("parts", expr("count(*) OVER (PARTITION BY conversation)"))
    )
    return (
        assigned_df.repartition(*part_keys)
        .groupBy(*part_keys)
        .agg(
            expr("sort_array(collect_list(turn)) AS turns"),
            expr("sum(octet_length(turn.text) + 16) AS size"),
        )
        .join(part_numbers_df.where("parts > 1"), part_keys, "left")
        .selectExpr(
            "conversation.conv_id",
            "coalesce(part, 0) AS part",
            "coalesce(parts, 1) AS parts",
            "arrays_zip(turns.role, turns.text) AS turns",
            "size",
        )
        .mapInArrow(
            encode_batches,
            f"{_PART_SCHEMA}, input_ids array<int>, loss_mask array<boolean>",
        )
    )


def decode_conversations(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each part's ``turns`` and ``formatted`` text using only its token ids and loss mask."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["input_ids"].value_lengths())
        ):
            ids = RaggedArray.of_lists(chunk["input_ids"])
            mask = RaggedArray.of_lists(chunk["loss_mask"])
            yield _build_parts_batch(
                chunk, turns=codec.turns_in(ids, mask), formatted=codec.spell(ids)
            )

    schema = f"{_PART_SCHEMA}, turns array<struct<role string, text string, learned string>>, formatted string"
    return formatted_df.select(*_PART_COLUMNS, "input_ids", "loss_mask").mapInArrow(
        decode_batches, schema
    )


def _assign_turns_to_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``turn`` with its ``conversation`` and ``place``, the sort key of its part.

    Turns are bucketed by turn number. Buckets that are oversized because of ties or nulls are globally sorted and
    split. Their rows are first salted to spread duplicates, and materialised to keep the salt stable on task retries.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(np.iinfo(np.int64).max))
    assigned_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        struct(
            turn_number.alias("number"),
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        ).alias("turn"),
    ).withColumn(
        "place",
        expr(f"struct(turn.number DIV {turns_per_part} AS stretch, 0L AS piece)"),
    )
    part_keys = ["conversation", "place"]
    hot_keys_df = (
        assigned_df.groupBy(*part_keys).count().where(col("count") > turns_per_part)
    )
    if (n_hot_keys := hot_keys_df.count()) == 0:
        return assigned_df
    regular_df, skewed_df = (
        assigned_df.join(broadcast_if_small(hot_keys_df, n_hot_keys), part_keys, how)
        for how in ("anti", "semi")
    )
    sorted_df = snapshot(
        skewed_df.withColumn("salt", monotonically_increasing_id())
    ).sort("conversation", "turn", "salt")
    split_id = expr(f"monotonically_increasing_id() DIV {turns_per_part}")
    split_df = snapshot(
        sorted_df.withColumn("place", col("place").withField("piece", split_id))
    )
    return regular_df.unionByName(split_df.drop("salt"))


def _build_parts_batch(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({**{name: batch[name] for name in _PART_COLUMNS}, **columns})
