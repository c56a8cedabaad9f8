"""Quality rules based on per-document text metrics and per-host boilerplate detection.

A line shared by many documents on the same host is boilerplate. It is removed, and documents with
too little remaining text are rejected. Only line hashes are counted and shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.corpus import DOCUMENT_KEY_COL, document_key
from wattcurve.llm.expressions import (
    WHITESPACE_CLASS,
    array_sum,
    bind,
    text_or_empty,
    remove_lines,
)
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize

REPEAT_WINDOW_WORDS = 8
_WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate if it appears in more than ``line_share`` of its host's documents. That
    document count is clamped between ``line_documents_floor`` and ``line_documents_ceiling``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    line_share: float = 0.001
    line_documents_floor: int = 10
    line_documents_ceiling: int = 1000
    min_remaining_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate and flag the documents to keep.

    Returns one row per input row: ``doc_id``, the :func:`text_metrics` fields, ``base_failed`` (too
    few words or too much repetition), ``n_removed_lines``, ``n_removed_words``, ``depleted`` (the
    count or fraction of words left after removal is too low), ``kept`` and the cleaned ``text``.

    Lines are compared after lowercasing, collapsing whitespace and replacing each number with 0.
    Null text is treated as empty and fails; long texts are not truncated. Null hosts and ids are
    treated as ordinary values. A line exactly at the threshold is kept. Duplicate rows count as one
    document and get the same result, other columns are ignored, and empty input produces an empty
    result.
    """
    host = F.xxhash64(host).alias("host")
    texts = documents.select("doc_id", text_or_empty().alias("text"), host)
    keyed = texts.select(document_key("host"), "*")
    metrics = keyed.select(
        DOCUMENT_KEY_COL, "doc_id", "text", F.inline(F.array(text_metrics("text")))
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    min_remaining = F.greatest(
        F.lit(limits.min_words), limits.min_remaining_share * n_words
    )
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
    return metrics.join(
        _find_boilerplate(keyed, limits), DOCUMENT_KEY_COL, "left"
    ).select(
        *metrics.drop(DOCUMENT_KEY_COL, "text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size("removed_lines"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        depleted.alias("depleted"),
        remove_lines(F.col("text"), F.col("removed_lines")).alias("text"),
    )


def text_metrics(column: str) -> Column:
    """Return a struct of metrics computed independently for each document.

    The fields are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by an 8-gram that occurs more than once in the text.
    """
    lines = F.filter(F.split(column, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = bind(
        lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(column, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(F.regexp_extract_all(column, F.lit(_WORD_PATTERN), 0), compute_metrics)


def _count_repeated_ngram_words(words: Column) -> Column:
    ngram_size = REPEAT_WINDOW_WORDS

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - ngram_size + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, ngram_size))
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            before = F.get(sorted_ngrams, index - 1)
            after = F.get(sorted_ngrams, index + 1)
            return (ngram["hash"] == before["hash"]) | (ngram["hash"] == after["hash"])

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(ngram_size))

        return array_sum(F.transform(starts, count_until_next))

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = bind(
            bind(F.sort_array(indexed), find_repeated_starts), count_covered_words
        )
        # Most texts have no repeated n-grams, and checking for that is much cheaper than sorting.
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    ngrams = bind(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(
        F.size(words) > ngram_size, bind(ngrams, count_repeated_words)
    ).otherwise(0)


def _normalise_line(line: Column) -> Column:
    collapsed = F.regexp_replace(line, rf"[{WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]", " ")
    return F.regexp_replace(F.lower(F.trim(collapsed)), "[0-9]+", "0")


def _hash_lines(documents: DataFrame) -> DataFrame:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        )
        fields = (
            F.xxhash64(line).alias("line"),
            line_number.alias("number"),
            word_count.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    lines = F.transform(
        F.transform(F.split("text", "\n"), _normalise_line), to_line_struct
    )
    return documents.select(DOCUMENT_KEY_COL, "host", F.inline(F.array_compact(lines)))


def _find_boilerplate(documents: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return boilerplate line numbers and their total word count for each affected document."""
    lines = materialize(_hash_lines(documents), "host-lines")
    document_count = F.count_distinct(DOCUMENT_KEY_COL)
    host_counts = lines.groupBy("host").agg(document_count.alias("host_documents"))
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(document_count.alias("documents"))
        .filter(F.col("documents") > limits.line_documents_floor)
    )
    max_documents = F.least(
        limits.line_share * F.col("host_documents"),
        F.lit(limits.line_documents_ceiling),
    )
    boilerplate = (
        skew_safe_join(
            materialize(frequent_lines, "common-lines"), host_counts, ["host"], "line"
        )
        .filter(F.col("documents") > max_documents)
        .select("host", "line")
    )
    matched_lines = F.collect_set(F.struct("number", "words"))
    return (
        skew_safe_join(
            lines,
            materialize(boilerplate, "boilerplate"),
            ["host", "line"],
            DOCUMENT_KEY_COL,
        )
        .groupBy(DOCUMENT_KEY_COL)
        .agg(
            matched_lines["number"].alias("removed_lines"),
            array_sum(matched_lines["words"]).alias("n_removed_words"),
        )
    )
