"""Column expressions over texts."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate words, as text and as the inside of a pattern's character class.
WHITESPACE = " \t\n\v\f\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that is used inside a lambda is otherwise computed again for every element,
    which makes the work on a text quadratic in its length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def ascii_lower(word: Column) -> Column:
    """The word with A to Z in lower case, and all other letters as they are."""
    # For plain ASCII, lower() gives the same and is many times faster.
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda total, number: total + number
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """The text without the lines of these numbers, counted from 0. Null removes nothing."""

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), remaining)
    )


def format_spans(spans: Column) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    written = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(written, ",")
