"""Allow or block URLs using glob rules, all matched in a single pass by a bit-parallel automaton.

Globs match the entire canonical URL: the lowercased host followed by the path. ``?`` matches one character and ``*``
matches zero or more, both excluding ``/``. ``**`` matches any sequence of characters, and a backslash escapes the
next character.

Each position in each glob is one bit of a state vector that spans as many 64-bit words as needed. Each character
applies the Shift-And step ``state = (state << 1) & accepts[character] | state & loops[character]``, where a star is a
self-loop on the preceding position. Matching time is linear in the URL length, regardless of how the globs overlap.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from matchup_analytics.llm.arrays import (
    RaggedArray,
    to_code_points,
    map_texts,
    to_struct_array,
    map_code_points,
)

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"(?P<stars>\*+)|(?P<any>\?)|\\?(?P<literal>.)", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 16
_UNNAMED, _SLASH = 0, 1


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs matching any of its globs."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")


def build_site_rules(*rules: tuple[str, str]) -> list[UrlRule]:
    """Rules such as ``("block", "example.com/en/")``, for a host, its subdomains and the paths that start so.

    They come longest first, and of equally long ones those that block.
    """
    site_rules = []
    for verdict, name in sorted(
        rules, key=lambda rule: (-len(rule[1]), rule[0] != BLOCK, rule[1])
    ):
        host, slash, path = name.partition("/")
        if not slash:
            raise ValueError(
                f"The rule {name!r} needs a path; write {name}/ for a whole site."
            )
        escaped = re.sub(
            r"[*?\\]", r"\\\g<0>", f"{host.encode().lower().decode()}/{path}"
        )
        site_rules.append(UrlRule(name, verdict, (f"{escaped}**", f"*.{escaped}**")))
    return site_rules


def build_host_word_rules(verdict: str, *words: str) -> list[UrlRule]:
    """Build rules for host words delimited by dots or hyphens, so ``bets`` does not match ``alphabets``."""
    affixes = [
        (prefix, suffix, path)
        for prefix in ("", "*.", "*-")
        for suffix in ".-"
        for path in ("", "/**")
    ]
    return [
        UrlRule(word, verdict, tuple(f"{a}{word}{b}*{path}" for a, b, path in affixes))
        for word in words
    ]


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the first matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is
    null and the verdict defaults to ``otherwise``. Existing columns with these four names are overwritten.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    rule_by_glob = [rule for rule in rules for _ in rule.globs]
    outcomes = to_struct_array(
        rule=pa.array([*(rule.name for rule in rule_by_glob), None], pa.string()),
        verdict=pa.array([*(rule.verdict for rule in rule_by_glob), otherwise]),
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls))

    host, path = _extract_host_and_path(col("url"))
    outcome = map_texts(
        match_rules, "rule string, verdict string", concat("host", "path")
    )
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": outcome["rule"], "verdict": outcome["verdict"]}
    )


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


class GlobAutomaton:
    """Bit-parallel glob matcher. Each glob has a start bit, which no shift can set, and one bit per character."""

    def __init__(self, globs: Sequence[str]):
        self._symbols = {"/": _SLASH}
        for char in "".join(globs):
            self._symbols.setdefault(char, len(self._symbols) + 1)
        literals: list[list[int]] = [[] for _ in range(len(self._symbols) + 1)]
        starts, ends, wildcards, stars, double_stars, bit = [], [], [], [], [], -1
        for glob in globs:
            starts.append(bit := bit + 1)
            for token in _GLOB_TOKEN.finditer(glob):
                if token["stars"]:
                    (stars if token["stars"] == "*" else double_stars).append(bit)
                else:
                    (
                        wildcards
                        if token["any"]
                        else literals[self._symbols[token["literal"]]]
                    ).append(bit := bit + 1)
            ends.append(bit)

        def to_bitmask(bits: list[int]) -> np.ndarray:
            flags = np.zeros(64 * (max(bit, 0) // 64 + 1), bool)
            flags[bits] = True
            return np.packbits(flags, bitorder="little").view("<u8")

        self._start = to_bitmask(starts)
        self._ends = np.array(ends, np.uint64)
        self._accepts = np.array([to_bitmask(bits + wildcards) for bits in literals])
        self._loops = np.array([to_bitmask(stars + double_stars)] * len(literals))
        self._accepts[_SLASH], self._loops[_SLASH] = to_bitmask(
            literals[_SLASH]
        ), to_bitmask(double_stars)
        self._undecided = ~(to_bitmask(ends) & to_bitmask(double_stars))

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
        results = [np.empty(0, np.int64)]
        for start in range(0, len(texts), batch_size):
            states = self._final_states(
                to_code_points(texts[start : start + batch_size])
            )
            matched = (states[:, self._ends >> 6] >> (self._ends & 63) & 1).astype(bool)
            results.append(
                np.column_stack([matched, np.ones(len(states), bool)]).argmax(axis=1)
            )
        return np.concatenate(results)

    def _final_states(self, texts: RaggedArray) -> np.ndarray:
        """Advance all texts one character at a time, stopping each at its end or once its state cannot change."""
        symbols = map_code_points(
            texts.values,
            lambda chars: np.array([self._symbols.get(c, _UNNAMED) for c in chars]),
        )
        final_states = np.tile(self._start, (len(texts), 1))
        rows = np.flatnonzero(texts.lengths)
        state = final_states[rows]
        positions = texts.offsets[rows]
        while len(rows):
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (
                shifted & self._accepts[symbols[positions]]
                | state & self._loops[symbols[positions]]
            )
            positions += 1
            is_active = (positions < texts.offsets[rows + 1]) & (
                state & self._undecided
            ).any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = state[~is_active]
                rows = rows[is_active]
                state = state[is_active]
                positions = positions[is_active]
        return final_states
