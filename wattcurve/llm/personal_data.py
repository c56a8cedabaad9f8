"""Detect plain and obfuscated PII: email addresses, IP addresses, card and phone numbers.

Each text is scanned twice: before and after :mod:`deobfuscation`. Matches from the second pass are
mapped back to offsets in the original text, so obfuscated values can be redacted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wattcurve.llm.batches import select_id_and_text, id_field, map_chunks
from wattcurve.llm.deobfuscation import deobfuscate, build_ascii_folding_map

Span = tuple[int, int, int]


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not affect the results. They prevent a failed match from being retried at each
# of its characters, which would take quadratic time.
_DETECTORS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(_DETECTORS)
_PATTERNS = [
    (regex.compile(pattern), is_valid) for pattern, is_valid in _DETECTORS.values()
]
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, disguised boolean>>"
)


def find_personal_data(documents: DataFrame, redact: bool = False) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, plus the redacted ``text`` if ``redact`` is set.

    A span is (kind, start, end, disguised), with end-exclusive code point offsets. Spans are sorted
    by start, kind and end. Matches are leftmost and non-overlapping within a kind; those that fail
    validation are dropped. ``disguised`` marks spans found only after deobfuscation. Redaction
    replaces each span with its kind in brackets, using one placeholder for overlapping spans.

    Null and empty texts have no spans, long texts are not truncated, and duplicate rows get the
    same result. Other columns are ignored, and empty input produces an empty result.
    """
    folding_map = build_ascii_folding_map()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [_find_all_spans(text, folding_map) for text in texts]
            redacted = [list(map(_redact_spans, texts, spans))] if redact else []
            yield [batch["doc_id"], spans, *redacted]

    output_fields = _SPANS_SCHEMA + (", text string" if redact else "")
    return map_chunks(
        select_id_and_text(documents),
        process_batches,
        f"{id_field(documents)}, {output_fields}",
    )


def _detect_spans(text: str) -> set[Span]:
    if not any(character in text for character in "@0123456789"):
        return set()
    return {
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(_PATTERNS)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    }


def _find_all_spans(
    text: str, folding_map: dict[int, str]
) -> list[tuple[str, int, int, bool]]:
    plain_spans = _detect_spans(text)
    deobfuscated_spans = set()
    steps = deobfuscate(text, folding_map)
    if steps[-1].text != text:
        for start, kind, end in _detect_spans(steps[-1].text):
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            deobfuscated_spans.add((start, kind, end))
    return [
        (KINDS[kind], start, end, (start, kind, end) not in plain_spans)
        for start, kind, end in sorted(plain_spans | deobfuscated_spans)
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
