"""Strict JSON parsing and null-preserving JSON serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcurve.functions.basic import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_document(text: ColumnOrName, fields: str) -> Column:
    """Parse JSON into a struct of ``fields``; return null unless the text is exactly one valid object.

    On its own, ``from_json`` returns partial results for truncated documents and ignores anything
    after the first value. To detect both, the text is wrapped in an array and followed by its own
    checksum. The text cannot contain its own checksum, so the parser finds it in the second element
    only if the text is a single complete object.
    """
    checksum = F.sha2(text, 256)
    envelope = F.concat(
        F.lit('{"content":['), text, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )
    schema = f"content array<struct<{fields}, seal string>>, corrupt string"

    def extract_valid_content(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            F.get(parsed["content"], 1)["seal"] == checksum
        )
        return F.when(is_valid, F.get(parsed["content"], 0).dropFields("seal"))

    # Binding the result to a lambda variable parses the text once, not once per condition.
    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        extract_valid_content,
    )[0]


def to_pretty_json(document: Column) -> Column:
    """Serialise a struct as indented JSON, keeping null fields."""
    return F.to_json(document, {"ignoreNullFields": "false", "pretty": "true"})
