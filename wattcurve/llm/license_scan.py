"""Detect licence names and notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Each template bigram is
weighted by the sum of its words' inverse document frequencies (IDF). Only the words of the rarest
bigrams are indexed, just enough that every match must contain at least one indexed bigram.

The second pass looks up those words in each text. Each posting implies a start position for its
template, so hits that agree on template and start are words at the expected relative offsets. Only
these candidates are verified against the mandatory key phrases and the minimum score.

The index grows only with the templates and is embedded in the query plan, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.expressions import array_sum, ascii_lower, bind, text_or_empty
from wattcurve.llm.license_templates import TEMPLATES, LicenseTemplate

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_KEY_PHRASE = re.compile(r"\{(.*?)\}", re.S)
# Weights are scaled to integers so that a complete notice scores exactly 1.
_IDF_SCALE = 1000

_POSTINGS_SCHEMA = "map<string, array<struct<template int, position int>>>"
_VERIFICATION_SPECS_SCHEMA = """array<struct<
    label string, size int, slack int, key_phrases array<string>, weight long,
    pairs array<struct<text string, weight long>>>>"""


@dataclass(frozen=True)
class MatchTolerance:
    """Limits on how much a notice may differ from its template outside the key phrases.

    A match must cover at least ``min_score`` of the template's total bigram weight. The match
    window extends at both ends by ``slack_per_word`` words for each word outside the key phrases.
    """

    min_score: float = 0.7
    slack_per_word: float = 0.5


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` (sorted by template, then start).

    Each match has a ``template`` index, a zero-based ``start`` word offset, a ``label`` and a
    ``score`` of at most 1. Text is split on non-alphanumeric ASCII characters and ASCII letters are
    lowercased, so line breaks and comment markers are ignored. A template that is a single key
    phrase matches wherever its words occur consecutively. If a modified notice matches at several
    nearby offsets, only the first is reported.

    Null and empty texts have no words or matches, and long texts are never truncated. Null ids are
    passed through. Duplicate rows get the same result, and each counts towards the IDF. Equally
    rare bigrams are indexed in template order. Extra columns are ignored, and empty input produces
    an empty result.
    """
    template_words = [tokenize_template(template.text) for template in templates]
    if any(len(words) < 2 for words in template_words):
        raise ValueError("A template needs at least two words.")
    idf = inverse_document_frequencies(
        documents_df, {word for words in template_words for word in words}
    )

    postings = defaultdict(list)
    for template_index, words in enumerate(template_words):
        for position in sorted(
            set(rare_bigram_positions(words, idf, tolerance.min_score))
        ):
            postings[words[position]].append(
                {"template": template_index, "position": position}
            )
    specs = _typed_literal(
        [_build_verification_spec(template, idf, tolerance) for template in templates],
        _VERIFICATION_SPECS_SCHEMA,
    )

    def scan_words(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            return bind(
                specs[candidate.template],
                lambda spec: _score_candidate(words, candidate, spec),
            )

        matches = F.transform(
            _repeated_hits(_lookup_postings(words, postings)), verify_candidate
        )
        valid_matches = F.filter(
            matches, lambda match: match.score >= tolerance.min_score
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            bind(valid_matches, _deduplicate_matches).alias("matches"),
        )

    scanned_df = documents_df.select(
        "doc_id", bind(_tokenize_text(), scan_words).alias("scan")
    )
    return scanned_df.select("doc_id", "scan.*")


def tokenize_template(text: str) -> list[str]:
    """Split a template into words using the same rules as for documents."""
    return [
        word for word in re.split(_SEPARATORS, text.encode().lower().decode()) if word
    ]


def inverse_document_frequencies(
    documents_df: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Compute each vocabulary word's smoothed IDF over all documents, scaled by ``_IDF_SCALE``."""
    doc_words = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(sorted(vocabulary)))
    )
    # Add an empty-string sentinel to every document, so its count is the total document count.
    words_df = documents_df.select(
        F.explode(F.array_append(doc_words, "")).alias("word")
    )
    counts = dict(words_df.groupBy("word").count().collect())
    return {
        word: round(
            _IDF_SCALE * math.log1p((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        )
        for word in vocabulary
    }


def rare_bigram_positions(
    words: Sequence[str], idf: Mapping[str, int], min_score: float
) -> Iterator[int]:
    """Yield the word positions of the rarest bigrams until the rest cannot reach ``min_score``."""
    bigram_idfs = [(idf[first], idf[second]) for first, second in pairwise(words)]
    remaining_weight = total_weight = sum(map(sum, bigram_idfs))
    for position in sorted(range(len(bigram_idfs)), key=lambda i: -min(bigram_idfs[i])):
        if remaining_weight / total_weight < min_score:
            return
        remaining_weight -= sum(bigram_idfs[position])
        yield from (position, position + 1)


def _tokenize_text() -> Column:
    return F.transform(
        F.array_remove(F.split(text_or_empty(), _SEPARATORS), ""), ascii_lower
    )


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _build_verification_spec(
    template: LicenseTemplate, idf: Mapping[str, int], tolerance: MatchTolerance
) -> dict:
    """Build the template metadata needed to verify a candidate match."""
    words = tokenize_template(template.text)
    key_phrases = [
        tokenize_template(phrase) for phrase in _KEY_PHRASE.findall(template.text)
    ]
    bigrams = [
        {"text": _join_padded(bigram), "weight": sum(map(idf.get, bigram))}
        for bigram in pairwise(words)
    ]
    return {
        "label": template.label,
        "size": len(words),
        "slack": math.ceil(
            tolerance.slack_per_word * (len(words) - sum(map(len, key_phrases)))
        ),
        "key_phrases": list(map(_join_padded, key_phrases)),
        "weight": sum(bigram["weight"] for bigram in bigrams),
        "pairs": bigrams,
    }


def _lookup_postings(words: Column, postings: Mapping[str, list]) -> Column:
    """Return a (template, start) hit for every posting of every indexed word in the text."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)

    def lookup_word(word: Column, position: Column) -> Column:
        def build_hit(posting: Column) -> Column:
            start = position - posting.position
            return F.struct(posting.template.alias("template"), start.alias("start"))

        return F.when(word.isin(sorted(postings)), F.transform(index[word], build_hit))

    return F.flatten(F.array_compact(F.transform(words, lookup_word)))


def _repeated_hits(hits: Column) -> Column:
    """Return the distinct hits that occur at least twice, in sorted order."""

    def find_duplicates(sorted_hits: Column) -> Column:
        def is_run_start(hit: Column, i: Column) -> Column:
            return (hit == F.get(sorted_hits, i + 1)) & ~hit.eqNullSafe(
                F.get(sorted_hits, i - 1)
            )

        return F.filter(sorted_hits, is_run_start)

    return bind(F.sort_array(hits), find_duplicates)


def _score_candidate(words: Column, candidate: Column, spec: Column) -> Column:
    """Score the word window around a candidate. The score is null if any key phrase is missing."""
    window_start = F.greatest(candidate.start - spec.slack, F.lit(0))
    window = F.slice(
        words,
        window_start + 1,
        candidate.start + spec["size"] + spec.slack - window_start,
    )

    def score_window(text: Column) -> Column:
        matched_bigrams = F.filter(
            spec.pairs, lambda bigram: F.contains(text, bigram.text)
        )
        has_key_phrases = F.forall(
            spec.key_phrases, lambda phrase: F.contains(text, phrase)
        )
        return F.when(
            has_key_phrases, array_sum(matched_bigrams["weight"]) / spec.weight
        )

    return F.struct(
        candidate.template.alias("template"),
        F.greatest(candidate.start, F.lit(0)).cast("long").alias("start"),
        spec.label.alias("label"),
        bind(F.concat_ws(" ", F.lit(""), window, F.lit("")), score_window).alias(
            "score"
        ),
        spec.slack.alias("slack"),
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Drop matches that start within ``slack`` words of the same template's previous match.

    Inserted words shift a notice's later bigrams, which produces a second start for that notice.
    """

    def is_distinct(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        exceeds_slack = match.start - previous.start > match.slack
        return ~previous.template.eqNullSafe(match.template) | exceeds_slack

    return F.transform(
        F.filter(matches, is_distinct), lambda match: match.dropFields("slack")
    )
