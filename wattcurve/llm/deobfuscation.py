"""Normalize obfuscated PII in text while tracking offsets back to the source.

Three passes run in order: homoglyphs, spelled-out digits, and obfuscated "at" and "dot" symbols.
Each pass records its edits, so a span in the output can be mapped back to the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

Edit = tuple[int, int, str]

# Cyrillic and Greek letters and the ideographic full stop, mapped to their ASCII look-alikes.
_HOMOGLYPHS = {
    "авекмнорстухѕіј": "abekmhopctyxsij",
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "αεικνορτυχ": "aeikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。": ".",
}
# Digit names in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
# Words for "@" and "." in German, French and Spanish.
_FOREIGN_AT = "klammeraffe|arobase|arroba"
_FOREIGN_DOT = "punkt|point|punto"
# Common top-level domains (TLDs) that are not also ordinary words.
_TLDS = "biz|ca|ch|co|com|de|edu|es|eu|fr|gov|info|io|net|nl|org|ru|uk"
# TLDs that are also ordinary words match only if no other word follows.
_AMBIGUOUS_TLDS = "at|be|in|is|it|me|no|to|us"
# A pronoun before a bare "at" introduces a website and is not the local part of an email address.
_PRONOUNS = ("her", "him", "it", "me", "them", "us", "you")

_UNUSUAL_CHAR = re.compile(r"[^\x00-\x9f\xc0-ž]")
_INVISIBLE_CHARS = re.compile(r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+")

# A lookahead on the first letter rejects most words without trying every digit name.
_DIGIT_INITIALS = "".join(sorted({name[0] for name in _DIGITS}))
_DIGIT_NAME_PATTERN = rf"(?=[{_DIGIT_INITIALS}])(?:{'|'.join(_DIGITS)})\b"
_OPENING = r" {0,2}[\[({<] ?"
_CLOSING = r" ?[\])}>] {0,2}"
# The non-English names are ordinary words, so unless bracketed they must precede a TLD or digit.
_OBFUSCATED_DOT = (
    rf"{_OPENING}(?:dot|{_FOREIGN_DOT}|\.){_CLOSING}|_dot_| dot "
    rf"| (?:{_FOREIGN_DOT}) (?=(?:{_TLDS})\b|[0-9]|{_DIGIT_NAME_PATTERN})"
)
_SPELLED_NUMBER = re.compile(
    rf"\b{_DIGIT_NAME_PATTERN}(?:(?:{_OBFUSCATED_DOT}|[ ().0-9-]){{1,24}}?\b{_DIGIT_NAME_PATTERN})+"
)
_SPELLED_DIGIT = re.compile(
    rf"\b({_DIGIT_NAME_PATTERN})(?:[ -](?={_DIGIT_NAME_PATTERN}))?"
)

_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_OBFUSCATED_DOMAIN = rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL}){{0,4}}(?:{_OBFUSCATED_DOT})"
_NOT_AFTER_PRONOUN = "".join(rf"(?<!\b{word} )" for word in _PRONOUNS)
_TLD_PATTERN = rf"(?:{_TLDS})\b|(?:{_AMBIGUOUS_TLDS})\b(?!['’ -]?[a-z])"
_OBFUSCATED_SYMBOL = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<dot>{_OBFUSCATED_DOT}|&(?:#0*46|#x0*2e|period);)"
    rf"|(?P<at>{_OPENING}(?:at|{_FOREIGN_AT}|@){_CLOSING}|_at_| (?:{_FOREIGN_AT}) "
    rf"|(?: @ |(?-i:(?<=[a-z]) AT ))(?=(?:{_DOMAIN_LABEL}\.){{1,5}}[a-z])"
    rf"| (?:{_NOT_AFTER_PRONOUN}at|@) (?={_OBFUSCATED_DOMAIN}(?:{_TLD_PATTERN}))|&(?:#0*64|#x0*40|commat);"
    r"))(?=[a-z0-9])|\b(?P<plus>plus ?)(?=[0-9])",
    re.I,
)
_SYMBOLS = {"dot": ".", "at": "@", "plus": "+"}
# Prefilter for obfuscated symbols. Checking for these substrings is much faster than the regex.
_SYMBOL_MARKERS = f"dot|plus|_at_| @ |[|(|{{|<|&|{_FOREIGN_AT}|{_FOREIGN_DOT}".split(
    "|"
)


class EditedText:
    """The result of applying sorted, non-overlapping (start, end, replacement) edits to a text."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, read_pos, write_pos = [], 0, 0
        for start, end, replacement in edits:
            parts += source[read_pos:start], replacement
            self._starts.append(write_pos + start - read_pos)
            read_pos = end
            write_pos = self._starts[-1] + len(replacement)
            self._edits.append((start, end, write_pos))
        self.text = "".join([*parts, source[read_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``position``."""
        num_edits = bisect_right(self._starts, position)
        start, end, output_end = self._edits[num_edits - 1] if num_edits else (0, 0, 0)
        if position < output_end:
            return start, end
        return end + position - output_end, end + position - output_end + 1


def build_ascii_folding_map() -> dict[int, str]:
    """Map homoglyphs, styled letters, and non-ASCII digits and dashes to ASCII equivalents."""
    folding_map = {}
    for character in filter(_UNUSUAL_CHAR.match, map(chr, range(0x20000))):
        code_point = ord(character)
        if character.isdecimal():
            folding_map[code_point] = str(int(character))
        elif unicodedata.category(character) == "Pd":
            folding_map[code_point] = "-"
        elif (
            len(normalized := unicodedata.normalize("NFKC", character)) == 1
            and normalized.isascii()
        ):
            folding_map[code_point] = normalized
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        folding_map.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return folding_map


def deobfuscate(text: str, folding_map: dict[int, str]) -> list[EditedText]:
    """Return the output of each pass in order. The last one holds the deobfuscated text."""
    deletions = []
    if _UNUSUAL_CHAR.search(text):
        text = text.translate(folding_map)
        deletions = [(*match.span(), "") for match in _INVISIBLE_CHARS.finditer(text)]
    steps = [EditedText(text, deletions)]
    for find_edits in (_spelled_digit_edits, _obfuscated_symbol_edits):
        steps.append(EditedText(steps[-1].text, find_edits(steps[-1].text)))
    return steps


def _spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert runs of two or more digit names to digits, skipping isolated ones."""
    # Dotted capital I is the only letter that gets longer when lowercased, which would shift offsets.
    lowered = text.replace("İ", "I").lower()
    for number_match in _SPELLED_NUMBER.finditer(lowered):
        for digit_match in _SPELLED_DIGIT.finditer(lowered, *number_match.span()):
            yield *digit_match.span(), _DIGITS[digit_match[1]]


def _obfuscated_symbol_edits(text: str) -> Iterator[Edit]:
    lowered = text.lower()
    if " AT " in text or any(marker in lowered for marker in _SYMBOL_MARKERS):
        for match in _OBFUSCATED_SYMBOL.finditer(text):
            yield *match.span(), _SYMBOLS[match.lastgroup]
