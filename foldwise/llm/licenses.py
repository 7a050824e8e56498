"""Detect license notices in documents using prioritized signature rules.

A vectorized prefilter checks every token in a batch against the rule keywords, so each regex only runs on
texts that contain its keywords. When detections overlap, the more specific one suppresses the other, so
"lesser general public license version 3" does not also count as plain GPL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.arrays import slice_text_batches
from foldwise.llm.documents import select_texts
from foldwise.llm.license_signatures import SIGNATURES, Signature
from foldwise.llm.words import PUNCTUATION_DELIMITED_WORD, TokenizedTexts
from foldwise.sources.tables import repartition_small_scan

_PREFILTER_SLOTS = 1 << 20
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<"
    "struct<rule: bigint, label: string, start: bigint, end: bigint, confidence: double, suppressed: boolean>>"
)
_DETECTION_TYPE = pa.struct(
    {
        "rule": "int64",
        "label": "string",
        "start": "int64",
        "end": "int64",
        "confidence": "double",
        "suppressed": "bool",
    }
)


class Match(NamedTuple):
    """A token span ``[start, end)`` matched by the signature at index ``rule``."""

    start: int
    end: int
    rule: int


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full text of each row and return ``doc_id``, ``n_words`` and ``detections``, without a shuffle.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased, so line breaks and comment markers
    do not prevent a match. Each detection has its ``rule`` index, ``label``, token span ``[start, end)``,
    ``confidence`` and a ``suppressed`` flag. Null or empty texts have no detections.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(signatures)
        for batch in slice_text_batches(batches):
            tokens = TokenizedTexts.split(batch["text"], PUNCTUATION_DELIMITED_WORD)
            detections = pa.array(scanner.scan(tokens), pa.list_(_DETECTION_TYPE))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": tokens.per_text,
                    "detections": detections,
                }
            )

    return repartition_small_scan(select_texts(documents), "doc_id").mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )


class LicenseScanner:
    """Signature matcher with a keyword prefilter. Each pattern is compiled lazily, once a text has its keywords."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures, self._patterns = signatures, {}
        self._gates = [signature.gate for signature in signatures]
        self._rules_by_keyword = defaultdict(list)
        for rule, keyword_groups in enumerate(self._gates):
            for keyword in keyword_groups[0]:
                self._rules_by_keyword[keyword].append(rule)
        keywords = sorted(
            {
                keyword
                for keyword_groups in self._gates
                for group in keyword_groups
                for keyword in group
            }
        )
        hashes = TokenizedTexts.split(
            pa.array(keywords, pa.string()), PUNCTUATION_DELIMITED_WORD
        ).hashes()
        self._keywords = dict(zip(hashes.tolist(), keywords, strict=True))
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[hashes % _PREFILTER_SLOTS] = True

    def scan(self, tokens: TokenizedTexts) -> list[list[tuple]]:
        """Return the detections for each text."""
        hashes = tokens.hashes()
        keywords_by_text = defaultdict(set)
        hit_positions = np.flatnonzero(
            self._sieve[hashes.view(np.int64) & (_PREFILTER_SLOTS - 1)]
        )
        for text_idx, token_hash in zip(
            tokens.text_of(hit_positions).tolist(), hashes[hit_positions].tolist()
        ):
            keywords_by_text[text_idx].add(self._keywords.get(token_hash))
        detections = [[] for _ in tokens.per_text]
        for text_idx, keywords in keywords_by_text.items():
            candidate_rules = {
                rule
                for keyword in keywords
                for rule in self._rules_by_keyword.get(keyword, ())
            }
            if rules := [
                rule
                for rule in candidate_rules
                if all(keywords & group for group in self._gates[rule])
            ]:
                detections[text_idx] = self.detect(
                    tokens.phrase(*tokens.bounds[text_idx : text_idx + 2]), rules
                )
        return detections

    def detect(self, text: str, rules: Sequence[int]) -> list[tuple]:
        """Apply ``rules`` to tokens separated by single spaces and resolve overlapping matches in one pass."""
        matches = sorted(match for rule in rules for match in self._find(rule, text))
        suppressed, overlapping = set(), []
        for match in matches:
            overlapping = [
                previous for previous in overlapping if previous.end > match.start
            ]
            for previous in overlapping:
                weaker, stronger = sorted((previous, match), key=self._strength)
                if self._suppresses(stronger, weaker):
                    suppressed.add(weaker)
            overlapping.append(match)
        pairs = ((match, self._signatures[match.rule]) for match in matches)
        return [
            (m.rule, sig.label, m.start, m.end, sig.priority / 100, m in suppressed)
            for m, sig in pairs
        ]

    def _find(self, rule: int, text: str) -> Iterator[Match]:
        if rule not in self._patterns:
            self._patterns[rule] = re.compile(
                f"(?<![^ ])(?:{self._signatures[rule].pattern})(?![^ ])"
            )
        token_offset, char_offset = 0, 0
        for match in self._patterns[rule].finditer(text):
            token_offset = token_offset + text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Match(token_offset, token_offset + match[0].count(" ") + 1, rule)

    def _strength(self, match: Match) -> tuple[int, int, int]:
        return (
            self._signatures[match.rule].priority,
            match.end - match.start,
            -match.rule,
        )

    def _suppresses(self, stronger: Match, weaker: Match) -> bool:
        """Return whether the stronger of two overlapping matches contains the weaker or has a higher priority."""
        contains = stronger.start <= weaker.start and weaker.end <= stronger.end
        return (
            contains
            or self._signatures[stronger.rule].priority
            > self._signatures[weaker.rule].priority
        )
