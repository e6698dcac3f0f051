"""Licence detection using prioritized signature rules.

Texts are tokenized into words, so line wrapping, comment markers and punctuation do not affect
matching. A signature is a regular expression over those words, and runs only if the text contains
one of its keywords. Overlapping detections are resolved by priority: a Lesser GPL notice does not
also count as a GPL mention, and "not under the GPL" yields no licence.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from marquee.llm.arrays import map_texts
from marquee.llm.documents import with_struct_fields

# Confidence for each kind of detection, ordered from highest to lowest priority.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "link": 0.9,
    "version": 0.85,
    "name": 0.7,
    "notice": 0.6,
    "mention": 0.4,
}
NO_LICENSE = "none"

_PRIORITY = {kind: len(CONFIDENCE) - index for index, kind in enumerate(CONFIDENCE)}
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class Signature(NamedTuple):
    """A regex rule over whole, space-separated words. Every match must contain a keyword."""

    kind: str
    label: str
    keywords: tuple[str, ...]
    pattern: str


def parse_signatures(lines: Iterable[str]) -> list[Signature]:
    """Parse signatures in input order. See ``license_signatures.txt`` for the format."""
    signatures, macros, kind = [], {}, None
    for line in map(str.strip, lines):
        line = re.sub(r"<([a-z]+)>", lambda match: f"(?:{macros[match[1]]})", line)
        if section := re.fullmatch(r"\[(\w+)]", line):
            kind = section[1]
        elif macro := re.fullmatch(r"(\w+) = (.+)", line):
            macros[macro[1]] = macro[2]
        elif line and not line.startswith("#"):
            if kind not in CONFIDENCE:
                raise ValueError(f"a signature of the unknown kind {kind}: {line}")
            label, keywords, pattern = line.split(maxsplit=2)
            signatures.append(
                Signature(kind, label, tuple(keywords.split(",")), pattern)
            )
    return signatures


def load_builtin_signatures() -> list[Signature]:
    """Load the bundled signatures for common software, content, data and model licences."""
    text = (
        resources.files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
    )
    return parse_signatures(text.splitlines())


class LicenseScanner:
    """Applies signatures to one text at a time."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        self._gated = defaultdict(list)
        for index, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._gated[keyword.encode()].append(index)
        self._compiled: dict[int, re.Pattern] = {}

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and all detections, sorted by start position.

        Overlaps are resolved by priority, then length, then signature order. A detection is
        suppressed if an unsuppressed one contains it, or overlaps it and has a higher priority.
        """
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_indices = {
            index
            for keyword in self._gated.keys() & words
            for index in self._gated[keyword]
        }
        if not candidate_indices:
            return len(words), []
        max_priority, max_end = np.zeros((2, len(words)), np.int64)
        detections = []
        for *_, start, end, signature in sorted(
            self._matches(words, candidate_indices)
        ):
            kind, span = signature.kind, slice(start, end)
            suppressed = bool(
                max_end[start] >= end or max_priority[span].max() > _PRIORITY[kind]
            )
            if not suppressed:
                max_priority[span], max_end[span] = _PRIORITY[kind], np.maximum(
                    max_end[span], end
                )
            detections.append(
                (signature.label, kind, start, end, CONFIDENCE[kind], suppressed)
            )
        return len(words), sorted(detections, key=lambda detection: detection[2])

    def _matches(
        self, words: list[bytes], candidate_indices: set[int]
    ) -> Iterable[tuple]:
        joined = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        for index in candidate_indices:
            signature = self._signatures[index]
            if index not in self._compiled:
                self._compiled[index] = re.compile(
                    f" (?:{signature.pattern})(?= )".encode()
                )
            for match in self._compiled[index].finditer(joined):
                start, end = space_offsets.searchsorted(match.span()).tolist()
                yield -_PRIORITY[
                    signature.kind
                ], start - end, index, start, end, signature


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``n_words``, ``detections``, and the ``labels`` and top ``score`` of unsuppressed ones.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    detection has a label, kind, confidence, zero-based word range from ``start`` (inclusive) to
    ``end`` (exclusive), and a ``suppressed`` flag.

    Each row is scanned independently and in full, regardless of id. A null or empty text has no
    words, and a text without a licence has no labels and a score of 0.
    """
    scanner = LicenseScanner(
        load_builtin_signatures() if signatures is None else signatures
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], _RESULT_TYPE
        )

    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["label"] != NO_LICENSE)
    )
    score = coalesce(array_max(accepted["confidence"]), lit(0.0))
    scanned = with_struct_fields(docs, map_texts(scan_batch, _RESULT_TYPE))
    return scanned.withColumns(
        {"labels": distinct_sorted(accepted["label"]), "score": score}
    )


def distinct_sorted(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return sort_array(array_distinct(labels))
