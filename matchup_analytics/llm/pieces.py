"""Shared byte-level BPE utilities: vocabulary loading and pre-tokenization into independently encoded pieces."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchup_analytics.llm.arrays import (
    RaggedArray,
    to_python_list,
    to_code_points,
    map_code_points,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer pattern matches after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Python treats these four separators as whitespace; Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 120


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer file in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}."
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token bytes by id, ids by byte, and (left, right, merged) ids by merge rank."""

    tokens: RaggedArray
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processing settings."""
        with open(resolve_tokenizer_path(path), encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        symbol_to_byte = _bytes_by_symbol()
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in added.items()}
        id_to_bytes |= {
            token_id: bytes(map(symbol_to_byte.get, token))
            for token, token_id in token_to_id.items()
            if token_id not in id_to_bytes
        }
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        return cls(
            tokens=RaggedArray.of_binary(
                pa.array(
                    [
                        id_to_bytes.get(token_id, b"")
                        for token_id in range(max(id_to_bytes) + 1)
                    ]
                )
            ),
            byte_ids=np.array(
                [
                    token_to_id[symbol]
                    for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)
                ],
                np.int32,
            ),
            merges=np.array(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merge_pairs
                ],
                np.int32,
            ).reshape(-1, 3),
            added=added,
        )

    def extended(self, tokens: list[str]) -> Vocabulary:
        """Return a copy with ``tokens`` appended as decode-only tokens, which encoding never produces."""
        token_bytes = pa.concat_arrays(
            [self.tokens.to_binary(), pa.array(tokens, pa.binary())]
        )
        return replace(self, tokens=RaggedArray.of_binary(token_bytes))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < len(self.tokens))
        text_bytes = self.tokens.spliced(
            ids if is_known.all() else ids.where(is_known)
        ).to_binary()
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


class TextEncoder:
    """Encodes texts piece by piece. Most pieces are recurring words, so each task caches their token ids."""

    def __init__(
        self, vocabulary: Vocabulary, encode_pieces: Callable[[pa.Array], RaggedArray]
    ):
        self.vocabulary = vocabulary
        self._encode_pieces = encode_pieces
        self._forget()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        pieces, text_offsets = pretokenize(texts, list(self.vocabulary.added))
        dict_encoded = pieces.dictionary_encode()
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        ids = pa.array(
            list(map(self._cache.get, to_python_list(dict_encoded.dictionary))),
            pa.binary(),
        )
        if ids.null_count:
            ids = pc.replace_with_mask(
                ids,
                ids.is_null(),
                self._learn(dict_encoded.dictionary.filter(ids.is_null())),
            )
        return RaggedArray.of_binary(ids, np.int32).spliced(
            RaggedArray(np.asarray(dict_encoded.indices), text_offsets)
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        ids = self._encode_pieces(pieces).to_binary()
        self._cache.update(zip(to_python_list(pieces), to_python_list(ids)))
        self._cached_bytes += (
            pieces.nbytes + ids.nbytes + _BYTES_PER_CACHE_ENTRY * len(pieces)
        )
        return ids

    def _forget(self) -> None:
        self._cache = {
            content: np.int32(token_id).tobytes()
            for content, token_id in self.vocabulary.added.items()
        }
        self._cached_bytes = 0


def load_library_encoder(path: str | None = None) -> TextEncoder:
    """Load an encoder that uses the ``tokenizers`` library to encode each distinct piece."""
    vocabulary = Vocabulary.read(path)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: pa.Array) -> RaggedArray:
        words = to_python_list(pieces.cast(pa.string()))
        (encoding,) = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_end_offsets = np.cumsum(vocabulary.tokens.lengths[ids])
        return RaggedArray(
            ids,
            np.searchsorted(
                token_end_offsets, RaggedArray.of_binary(pieces).offsets, side="right"
            ),
        )

    return TextEncoder(vocabulary, encode_pieces)


def pretokenize(texts: pa.Array, added: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning all pieces in order and the offset of each text's first piece.

    Each added token is its own piece. Any other piece is a contraction; a run of letters, of numbers or of other
    symbols with at most one leading space; or a run of whitespace, excluding its last character when ordinary
    text follows.
    """
    code_points = to_code_points(texts)
    utf8_bytes = RaggedArray.of_binary(texts).values
    chars = code_points.values
    char_classes = map_code_points(code_points.values, _classify_chars)
    spans = _find_added_token_spans(added, texts, code_points.offsets)
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[code_points.offsets] = True
    is_boundary[spans.ravel()] = True

    starts = is_boundary.copy()
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (chars[:-1] != ord(" "))
    starts[:-2] |= is_last_space
    _split_contractions(chars, starts, is_boundary)
    for start, end in spans.tolist():
        starts[start + 1 : end] = False

    split_indices = np.flatnonzero(starts)
    byte_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    return RaggedArray(
        utf8_bytes, byte_offsets[split_indices]
    ).to_binary(), np.searchsorted(split_indices, code_points.offsets)


def _split_contractions(
    chars: np.ndarray, starts: np.ndarray, edge: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~edge[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True


def _find_added_token_spans(
    added: list[bytes], texts: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Return the character spans of added tokens in the concatenated texts, using leftmost-longest matching."""
    spans = []
    if added:
        pattern = re.compile(
            "|".join(
                re.escape(token.decode())
                for token in sorted(added, key=len, reverse=True)
            )
        )
        for start, text in zip(offsets.tolist(), texts.to_pylist()):
            spans += [
                (start + match.start(), start + match.end())
                for match in pattern.finditer(text)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_chars(chars: list[str]) -> np.ndarray:
    masks = [
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        [c.isspace() and c not in _SEPARATORS for c in chars],
    ]
    return np.select(
        list(map(np.asarray, masks)), [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype(np.uint8)


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible bytes use their own character; the rest use U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "a split of another kind": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "dropout or ignored merges": model.get("dropout") or model.get("ignore_merges"),
        "marks for word parts": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "added tokens with conditions": any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in added
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"Only plain byte-level BPE is supported, but the tokenizer has {', '.join(found)}."
        )
