"""Small synthetic corpora for tests."""

import random

from wattcurve.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """document row key content fingerprint count line host removed_lines spans score _salt
    owner repository start end kind order page lines hashes record archive token_ids""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a sequence of synthetic words that other seeds are unlikely to produce."""
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu pa re si to vu ñe schö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark, texts, sources=None):
    """Build a documents DataFrame from texts (assigned ids from 0) or (id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    sources = sources or ["site"] * len(pairs)
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for (doc_id, text), source in zip(pairs, sources, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def edge_case_texts() -> list[tuple]:
    """Return (id, text) pairs covering nulls, blanks, very long text, a tie and a duplicate row."""
    long_text = "\n".join(random_text(line_no, 12) for line_no in range(20_000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\v\f"),
        (4, long_text),
        (5, random_text(-5_000_000, 60)),
        (5, random_text(-5_000_000, 60)),
        (6, random_text(-5_000_000, 60)),
        (None, "😀 ÄÖ İ\x00 no\u00a0id here"),
    ]


def edge_case_documents(spark):
    docs = make_documents(
        spark, edge_case_texts(), [None, "a", None, "a", "b", "b", None, None]
    )
    return with_conflicting_columns(docs)


def collect_sorted(df) -> list[dict]:
    """Collect all rows as dicts, sorted by the first column with nulls first."""
    sort_col = df.columns[0]
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row[sort_col] is not None, row[sort_col] or 0))
