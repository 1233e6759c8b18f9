"""Detect license statements in text using a prioritized list of signatures.

A single Aho-Corasick pass finds keywords, and only the signatures for those keywords are evaluated. A detection
contained in another is suppressed. For partial overlaps, the lower-priority detection is suppressed.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.frames import utf8_text
from tallyhouse.llm.license_rules import CORE_PHRASE_KIND, SIGNATURES, Signature

SCAN_SCHEMA = """
    doc_id bigint, n_words bigint,
    detections array<struct<
        label: string, kind: string, confidence: double, first_word: bigint, end_word: bigint, suppressed: boolean>>"""
# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps every other byte to a space.
BYTE_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


class _Match(NamedTuple):
    priority: int
    first_word: int
    end_word: int


def _resolve_overlaps(matches: list[_Match], n_words: int) -> set[_Match]:
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.first_word, -match.end_word, match.priority)
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word
    selected = set()
    is_covered = np.zeros(n_words, bool)
    for match in sorted(outermost):
        if not is_covered[match.first_word : match.end_word].any():
            is_covered[match.first_word : match.end_word] = True
            selected.add(match)
    return selected


class LicenseScanner:
    """A reusable text scanner built from signatures in descending priority order."""

    def __init__(self, signatures: Sequence[Signature]):
        self.signatures = signatures
        self.keywords = ahocorasick.Automaton()
        priorities_by_keyword = defaultdict(list)
        for priority, signature in enumerate(signatures):
            priorities_by_keyword[signature.keyword].append(priority)
        for keyword, priorities in priorities_by_keyword.items():
            self.keywords.add_word(keyword, tuple(priorities))
        self.keywords.make_automaton()

    def _matches(self, normalized_text: str) -> Iterator[_Match]:
        candidates = (
            {priorities for _, priorities in self.keywords.iter(normalized_text)}
            if self.signatures
            else ()
        )
        for priority in (
            priority for priorities in candidates for priority in priorities
        ):
            position = first_word = 0
            for match in re.finditer(
                f" (?:{self.signatures[priority].pattern})(?= )", normalized_text
            ):
                first_word += normalized_text.count(" ", position, match.start())
                position = match.start()
                yield _Match(priority, first_word, first_word + match[0].count(" "))

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the detections, ordered by position in the text."""
        words = text.translate(BYTE_NORMALIZATION_TABLE).split()
        matches = list(
            self._matches(b" ".join([b"", *words, b""]).decode(errors="replace"))
        )
        selected = _resolve_overlaps(matches, len(words))
        detections = []
        for match in sorted(
            matches, key=lambda match: (match.first_word, match.priority)
        ):
            label, _, kind, confidence = self.signatures[match.priority]
            detections.append(
                (
                    label,
                    kind,
                    confidence,
                    match.first_word,
                    match.end_word,
                    match not in selected,
                )
            )
        return len(words), detections


def scan_licenses(
    documents_df: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full ``text`` of each document for license statements.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Returns one row per input row: ``doc_id``, ``n_words``, all ``detections`` with their word spans (zero-based,
    end-exclusive), the sorted ``labels``, and ``score`` (the highest confidence for any label, or 0 if there are
    none). Labels come from unsuppressed detections and from all core phrase matches, which always warrant review.

    Null or empty text has no words and no detections. Rows are scanned independently, so duplicate rows and null
    ids pass through. When detections have the same span, the earlier signature takes precedence.
    """
    scanner = LicenseScanner(signatures)
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, detections = zip(
                *(scanner.scan(text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch([batch["doc_id"], n_words, detections], schema)

    reported = F.filter(
        "detections",
        lambda d: d.label.isNotNull() & (~d.suppressed | (d.kind == CORE_PHRASE_KIND)),
    )
    summary_columns = {
        "labels": array_sort(array_distinct(reported.label)),
        "score": coalesce(array_max(reported.confidence), lit(0.0)),
    }
    texts_df = documents_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), utf8_text()
    )
    return texts_df.mapInArrow(scan_batches, SCAN_SCHEMA).withColumns(summary_columns)
