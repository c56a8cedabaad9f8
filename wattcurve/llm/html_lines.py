"""Extract text lines from a web page, using its markup to remove boilerplate.

Semantic tags and roles such as ``nav`` are trusted. Forms, nested articles, and classes or ids with
words like "sidebar" are only boilerplate candidates, since sites also wrap their main content in
them. Each candidate is scored by its text, and the best one and its ancestors are kept as content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags and ARIA roles, grouped by how they affect text extraction.
_BLOCK_TAGS = _word_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""")
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set("""
    audio button canvas iframe label noscript object script select style svg template textarea
    title video""")
_BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _word_set("""
    alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""")
_PROSE_TAGS = _word_set("h1 h2 h3 h4 h5 h6 p")
_IMPLICITLY_CLOSED_TAGS = _word_set("dd dt li td th tr")

# Words commonly found in the class or id of boilerplate elements.
_BOILERPLATE_WORDS = _word_set("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsored subscribe toolbar
    widget""")
# Neutral words in a class or id, and prefixes that cancel a boilerplate match (e.g. "has-sidebar").
_FILLER_WORDS = _word_set(
    "area bar block box buttons container links list posts section site wrapper"
)
_QUALIFIERS = _word_set("category has is no tag with")
_NAME_WORD = re.compile("[a-z]+")
_HEADER_NAME = re.compile(r"(?<!\S)(?:(?:page|site|top)[-_])?header(?!\S)")
_LONG_CHARREF = re.compile(r"&#([0-9]{8,});?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Text length ratio needed to override the content that the markup favours.
_DOMINANCE_RATIO = 3


class Region(IntEnum):
    """Page regions, ordered by how likely they are to contain the main content."""

    UNSEEN = 0
    FURNITURE = 1
    PLAIN = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(eq=False)
class _BoilerplateCandidate:
    """Text statistics for a possible boilerplate element or the page root.

    Text inside nested candidates is not counted. ``credit`` is the weight applied to the text
    length, and is zero under a class or id that unambiguously indicates boilerplate.
    """

    outer: _BoilerplateCandidate | None
    credit: int
    has_title: bool = False
    chars: int = 0
    declared_chars: int = 0

    def likelihood(self) -> tuple:
        """Return a sort key for main content likelihood. A titled article or main ranks highest."""
        is_main_content = self.has_title and self.declared_chars > 0
        return (
            is_main_content,
            max(self.credit, self.has_title) * self.chars,
            self.declared_chars,
        )


class _Element(NamedTuple):
    tag: str
    region: Region
    hint: _BoilerplateCandidate
    block: str
    first_line: int


class _TextFragment(NamedTuple):
    text: str
    element: _Element
    is_link: bool


class _Line(NamedTuple):
    text: str
    region: Region
    is_title: bool


def page_lines(html: str) -> tuple[list[str], bool]:
    """Return the text blocks of the main content region and whether it is marked up as an article.

    If one element contains both the title and most of the remaining text, lines outside it are
    also dropped. This never truncates an article.
    """
    parser = _LineParser()
    markup, bracket, tail = _LONG_CHARREF.sub(_normalize_charref, html).rpartition(">")
    # No tag can end in the tail, so escape "<" to stop the parser rescanning the tail for each one.
    parser.feed(markup + bracket + tail.replace("<", "&lt;"))
    parser.close()
    parser.end_line()

    content_candidates = set()
    candidate = max(parser.hints, key=_BoilerplateCandidate.likelihood)
    while candidate:
        content_candidates.add(candidate)
        candidate = candidate.outer
    lines = [
        _build_line([f for f in fragments if f.element.hint in content_candidates])
        for fragments in parser.lines
    ]
    main_region = _select_main_region(lines)
    is_article = main_region == Region.ARTICLE
    element_spans = [
        span for tag, span in parser.elements if tag == "article" or not is_article
    ]
    lines = lines[_find_titled_element(lines, element_spans, main_region)]
    return [line.text for line in lines if line.region == main_region], is_article


def _normalize_charref(reference: re.Match) -> str:
    """Shorten a numeric character reference to an equivalent one that the parser can handle."""
    return f"&#{reference[1].lstrip('0')[:8] or 0};"


def _build_line(fragments: list[_TextFragment]) -> _Line:
    """Merge text fragments into a line and assign its region.

    A line that is mostly links is boilerplate, unless it is in an article or is prose in main.
    """
    text = " ".join("".join(f.text for f in fragments).split())
    if not text:
        return _Line("", Region.UNSEEN, False)
    region = max(f.element.region for f in fragments)
    block = fragments[0].element.block
    is_trusted = region == Region.ARTICLE or (
        region == Region.MAIN and block in _PROSE_TAGS
    )
    link_chars = sum(len(f.text.strip()) for f in fragments if f.is_link)
    is_menu = not is_trusted and 2 * link_chars > len(text)
    return _Line(text, Region.FURNITURE if is_menu else region, block == "h1")


def _select_main_region(lines: list[_Line]) -> Region:
    """Prefer article, then main, then plain text, skipping regions that are only short teasers."""
    char_counts: Counter = Counter()
    for line in lines:
        char_counts[line.region] += len(line.text)
    is_teaser = (
        _DOMINANCE_RATIO * char_counts[Region.ARTICLE] <= char_counts[Region.MAIN]
    )
    semantic_region = Region.MAIN if is_teaser else Region.ARTICLE
    has_title = any(line.is_title and line.region >= Region.MAIN for line in lines)
    plain_dominates = (
        _DOMINANCE_RATIO * char_counts[semantic_region] <= char_counts[Region.PLAIN]
    )
    return Region.PLAIN if plain_dominates and not has_title else semantic_region


def _find_titled_element(
    lines: list[_Line], element_spans: list[slice], region: Region
) -> slice:
    title_indices = [
        i for i, line in enumerate(lines) if line.is_title and line.region == region
    ]
    lengths = (
        len(line.text) * (line.region == region and not line.is_title) for line in lines
    )
    prefix_sums = [0, *accumulate(lengths)]
    for span in element_spans if title_indices else ():
        has_most_text = (
            2 * (prefix_sums[span.stop] - prefix_sums[span.start]) > prefix_sums[-1]
        )
        if (
            has_most_text
            and span.start <= title_indices[0]
            and title_indices[-1] < span.stop
        ):
            return span
    return slice(None)


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region
) -> Region:
    role = attributes.get("role")
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        is_hidden
        or tag in _IGNORED_TAGS
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return Region.UNSEEN
    if parent_region == Region.UNSEEN or tag in ("html", "body"):
        return parent_region
    if "main" in (tag, role):
        return max(parent_region, Region.MAIN)

    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    is_header = parent_region < Region.MAIN and (
        tag == "header" or _HEADER_NAME.search(names)
    )
    if (
        is_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or parent_region == Region.FURNITURE
    ):
        return Region.FURNITURE
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    return Region.ARTICLE if is_article else parent_region


def _name_weights(names: str) -> list[int]:
    """Return a weight for each class or id that suggests boilerplate: 0 if unambiguous, else 1."""
    return [
        int(not set(words) <= _BOILERPLATE_WORDS | _FILLER_WORDS)
        for words in map(_NAME_WORD.findall, names.split())
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _QUALIFIERS
    ]


def _candidate_weight(
    tag: str, attributes: dict[str, str], parent_region: Region
) -> int | None:
    """Return the element's weight, or None if it is not a boilerplate candidate.

    Ambiguous ids are ignored inside main content, where they just repeat a heading.
    """
    weights = (
        [1]
        if tag == "form" or (tag == "article" and parent_region == Region.ARTICLE)
        else []
    )
    if attributes and tag not in ("html", "body"):
        id_weights = _name_weights(attributes.get("id", ""))
        if parent_region >= Region.MAIN:
            id_weights = [
                weight
                for weight in id_weights
                if weight == 0 and tag not in _PROSE_TAGS
            ]
        weights += _name_weights(attributes.get("class", "")) + id_weights
    return min(weights, default=None)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.hints = [_BoilerplateCandidate(None, _DOMINANCE_RATIO)]
        self.lines: list[list[_TextFragment]] = []
        # Tag and line span of each closed block element, innermost first.
        self.elements: list[tuple[str, slice]] = []
        self._open = [_Element("", Region.PLAIN, self.hints[0], "", 0)]
        self._open_tags: Counter = Counter()
        self._parts: list[_TextFragment] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if self._open[-1].block == "p":
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._enter(tag, {name: (value or "").lower() for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region < Region.PLAIN:
            return
        self._parts.append(_TextFragment(data, element, self._open_tags["a"] > 0))
        candidate = element.hint
        num_chars = len(data.strip())
        if element.block == "h1":
            candidate.has_title |= num_chars > 0
        elif not self._open_tags["a"]:
            candidate.chars += num_chars
            candidate.declared_chars += num_chars * (element.region >= Region.MAIN)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of raising on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self._parts:
            self.lines.append(self._parts)
            self._parts = []

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        candidate = parent.hint
        weight = _candidate_weight(tag, attributes, parent.region)
        if "main" in (tag, attributes.get("role")):
            candidate = self.hints[0]
        elif weight is not None:
            candidate = _BoilerplateCandidate(candidate, min(weight, candidate.credit))
            self.hints.append(candidate)
        block = tag if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else parent.block
        region = _classify_region(tag, attributes, parent.region)
        self._open.append(_Element(tag, region, candidate, block, len(self.lines)))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, *_, first_line = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.elements.append((closed_tag, slice(first_line, len(self.lines))))
