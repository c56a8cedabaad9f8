"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of consecutive lines is *long* if it meets the minimum line count or word count.

1. The shortest long run starting at each line forms a window, whose minimum line hash is a
   fingerprint. Two copies of a long run share a window, so they always share a fingerprint.
2. Positions are joined on fingerprint, keeping only fingerprints that occur more than once.
3. Each position is extended in both directions into the long runs of up to ``min_lines`` lines
   that contain it. A longer match has fingerprints throughout, so a chain of these runs covers it.
4. Each candidate run is compared with its first occurrence, and later occurrences are removed.
   There is no pairwise comparison, so the cost stays linear even for very frequent lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.corpus import DOCUMENT_KEY_COL, document_key
from wattcurve.llm.expressions import (
    WHITESPACE_CLASS,
    WHITESPACE,
    array_sum,
    bind,
    remove_lines,
)
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size at which a repeated run is removed; meeting either limit is sufficient."""

    min_lines: int = 3
    min_words: int = 50

    def is_met_by(self, run: Column) -> Column:
        return (F.size(run) >= self.min_lines) | (
            array_sum(run["words"]) >= self.min_words
        )


def remove_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove long runs of lines that already occurred in the same or an earlier document.

    Returns all rows and columns, with ``text`` deduplicated and the zero-based numbers of the
    removed lines in ``removed_lines``, which overwrites any input column of that name. Occurrences
    are ordered by ``doc_id`` (nulls first, ties broken by text hash), then line number, so the
    first occurrence of a line is always kept. Duplicate rows count as one document and get the
    same result.

    Lines are trimmed before comparison. Blank lines are ignored for matching and preserved. Null
    and empty texts are returned unchanged, long texts are not truncated, and empty input produces
    an empty result.
    """
    annotated = F.col("row").withField(
        "removed_lines", F.coalesce("removed_lines", F.array())
    )
    return (
        _with_removed_lines(documents, threshold)
        .select(annotated.alias("row"))
        .select("row.*")
    )


def deduplicate_lines(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_runs`, but return only the input columns.

    Documents left blank by deduplication are dropped. If an ``n_chars`` column exists, it is
    recomputed for modified texts.
    """
    is_unchanged = F.col("removed_lines").isNull()
    row = F.col("row")
    if "n_chars" in documents.columns:
        char_count = F.length("row.text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(char_count)
        )
    has_word = F.col("row.text").rlike(f"[^{WHITESPACE_CLASS}]")
    remaining = _with_removed_lines(documents, threshold).filter(
        is_unchanged | has_word
    )
    return remaining.select(row.alias("row")).select("row.*")


def winnow(documents: DataFrame, threshold: RunThreshold = RunThreshold()) -> DataFrame:
    """Return one row per fingerprint, with its ``nearby`` lines and ``centre`` index among them."""
    radius = threshold.min_lines - 1

    def select_fingerprints(lines: Column) -> Column:
        def find_min_hash_position(_: Column, start: Column) -> Column:
            runs = [
                F.slice(lines, start + 1, size + 1)
                for size in range(threshold.min_lines)
            ]
            hashes = F.coalesce(
                *(F.when(threshold.is_met_by(run), run["hash"]) for run in runs)
            )
            min_position = bind(
                hashes, lambda window: F.array_position(window, F.array_min(window))
            )
            return start + min_position.cast("int") - 1

        def with_context(position: Column) -> Column:
            n_before = F.least(position, F.lit(radius))
            return F.struct(
                lines[position]["hash"].alias("fingerprint"),
                n_before.alias("centre"),
                F.slice(lines, position - n_before + 1, n_before + 1 + radius).alias(
                    "nearby"
                ),
            )

        positions = F.array_distinct(
            F.array_compact(F.transform(lines, find_min_hash_position))
        )
        return F.transform(positions, with_context)

    fingerprints = bind(_hashed_lines(F.col("text"), threshold), select_fingerprints)
    return documents.select(document_key(), "text").select(
        DOCUMENT_KEY_COL, F.inline(fingerprints)
    )


def _with_removed_lines(documents: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return ``removed_lines`` and each deduplicated ``row``, nested to avoid name collisions."""
    removals = _find_duplicate_lines(
        _candidate_runs(_shared_fingerprints(documents, threshold), threshold)
    )
    text = remove_lines(F.col("row.text"), F.col("removed_lines"))
    return (
        documents.select(document_key(), F.struct("*").alias("row"))
        .join(removals, DOCUMENT_KEY_COL, "left")
        .select(F.col("row").withField("text", text).alias("row"), "removed_lines")
    )


def _hashed_lines(text: Column, threshold: RunThreshold) -> Column:
    """Return the number, hash and word count (capped at ``min_words``) of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.size(
            F.split(line, f"[{WHITESPACE_CLASS}]+", threshold.min_words)
        )
        fields = (
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.array_compact(F.transform(trimmed, to_line_struct))


def _shared_fingerprints(documents: DataFrame, threshold: RunThreshold) -> DataFrame:
    positions = materialize(winnow(documents, threshold), "line-fingerprints")
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return skew_safe_join(positions, shared, ["fingerprint"], DOCUMENT_KEY_COL)


def _candidate_runs(positions: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return every long run of at most ``min_lines`` lines that contains one of the positions."""
    centre = F.col("centre")
    slices = [
        F.when(
            centre >= n_before,
            F.slice("nearby", centre - n_before + 1, n_before + 1 + n_after),
        )
        for n_before in range(threshold.min_lines)
        for n_after in range(threshold.min_lines - n_before)
    ]
    run = F.col("run")
    runs = positions.select(DOCUMENT_KEY_COL, F.explode(F.array(*slices)).alias("run"))
    long_runs = runs.filter(threshold.is_met_by(run)).select(
        DOCUMENT_KEY_COL,
        F.xxhash64(run["hash"]).alias("run_hash"),
        run["number"].alias("numbers"),
    )
    return materialize(long_runs, "line-runs")


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    position = F.struct(DOCUMENT_KEY_COL, F.col("numbers")[0].alias("line"))
    first_seen = runs.groupBy("run_hash").agg(F.min(position).alias("first"))
    duplicates = skew_safe_join(
        runs, first_seen, ["run_hash"], DOCUMENT_KEY_COL
    ).filter(position > F.col("first"))
    line_numbers = F.array_distinct(F.flatten(F.collect_set("numbers")))
    return duplicates.groupBy(DOCUMENT_KEY_COL).agg(
        F.sort_array(line_numbers).alias("removed_lines")
    )
