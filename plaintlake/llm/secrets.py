"""Detect credentials in text by matching known patterns and flagging high-entropy strings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from plaintlake.llm.batches import sizes_to_offsets, apply_text_udf
from plaintlake.llm.windows import window_entropy


class SecretPattern(NamedTuple):
    """Flags capture ``group`` of each leftmost, non-overlapping match if it has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


class CharacterClass(NamedTuple):
    """Flags a run of ``characters`` if any sliding ``window`` has an entropy of at least ``bits`` per character."""

    kind: str
    characters: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Twenty random hex digits have about 3.4 bits of entropy each, and twenty random Base64 characters about 4.0.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 20, 3.0),
    CharacterClass("entropy_token", "A-Za-z0-9+/_-", 20, 3.9),
)
# Common false positives: strings that may look random but are not credentials.
ALLOW_LIST = (
    r"[0-9]+",  # numbers
    r"[A-Z/_-]+",  # uppercase words
    r"[a-z/_-]+",  # words, slugs and paths
    r"(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]{0,4}+)++[0-9]{0,4}",  # camel-case names, dated paths
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",  # samples from documentation, alphabets
)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans whole texts. Patterns are ASCII, and must be valid in both Python and RE2, used as a cheap prefilter.

    ``allow_list`` suppresses an entropy finding that one of its patterns matches in full; it never suppresses a
    known-pattern match. The results are column expressions, so ids, duplicate rows and other columns have no effect.
    """

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return findings (``kind``, ``start``, exclusive ``end``, in code points), sorted by start, then rule order.

        Findings of different kinds may overlap. A null or empty text has none. With ``whole_matches``, a pattern
        finding spans the full match, such as the name that a secret is assigned to, rather than the secret alone.
        """
        return_type = "array<struct<kind: string, start: int, end: int>>"
        return apply_text_udf(
            text,
            return_type,
            lambda: lambda texts: pa.array(self._scan(texts, whole_matches), _SPANS),
        )

    def redact(self, text: Column | str, replacement: str = "[REDACTED]") -> Column:
        """Replace each finding, or group of overlapping findings, with ``replacement``. A null text becomes empty."""

        def redact_text(original: str, spans: list[tuple[str, int, int]]) -> str:
            parts, cursor = [], 0
            for _, start, end in spans:
                if start >= cursor:
                    parts += [original[cursor:start], replacement]
                cursor = max(cursor, end)
            return "".join([*parts, original[cursor:]])

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(redact_text, texts.to_pylist(), self._scan(texts)), pa.string()
            )

        return apply_text_udf(text, "string", lambda: redact_batch)

    def _scan(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        findings = [[] for _ in range(len(texts))]
        for rule in self.forms:
            for row, match in _find_matches(texts, rule.pattern):
                if len(match[rule.group]) >= rule.shortest:
                    findings[row].append(
                        (rule.kind, *match.span(0 if whole_matches else rule.group))
                    )
        for char_class in self.classes:
            for row, match in _find_high_entropy_runs(texts, char_class):
                if not any(
                    re.fullmatch(pattern, match[0], re.ASCII)
                    for pattern in self.allow_list
                ):
                    findings[row].append((char_class.kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in findings]


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from (
            (row, match) for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
        )


def _find_high_entropy_runs(
    texts: pa.Array, char_class: CharacterClass
) -> list[tuple[int, re.Match]]:
    """Return the runs of ``char_class`` with a high-entropy window. Runs are concatenated and scored in one pass."""
    runs = list(
        _find_matches(texts, f"[{char_class.characters}]{{{char_class.window},}}")
    )
    run_bytes = np.frombuffer(
        "".join(match[0] for _, match in runs).encode("ascii"), np.uint8
    )
    high_entropy_cumsum = sizes_to_offsets(
        window_entropy(run_bytes, char_class.window) >= char_class.bits
    )
    offsets = sizes_to_offsets([len(match[0]) for _, match in runs])
    is_high_entropy = (
        high_entropy_cumsum[offsets[1:] - char_class.window + 1]
        > high_entropy_cumsum[offsets[:-1]]
    )
    return [runs[run_index] for run_index in np.flatnonzero(is_high_entropy)]
