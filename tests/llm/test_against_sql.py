"""Check that operators expressible in SQL match their reference SQL queries."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text, collect_sorted
from wattcurve.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory) -> str:
    """Write synthetic documents sharing many lines in varying case and spacing, plus edge cases."""
    rng = random.Random(3)
    shared_lines = [
        random_text(n, rng.choice([1, 4, 9, 25, 49, 50])) for n in range(25)
    ]
    shared_lines += ["", " \t", "#1 <&>"]
    formatters = [str, str, str, str.title, " {}\r".format, "{} ".format]
    texts = [None, "", "\n\n", "\v\f"]
    for page_no in range(200):
        lines = [
            rng.choice(formatters)(line)
            for line in rng.choices(shared_lines, k=rng.randint(0, 9))
        ]
        lines.insert(
            rng.randint(0, 5), random_text(1000 + page_no, rng.randint(0, 150))
        )
        texts.append(
            "\n".join([*lines, f"Page {page_no}", *shared_lines[: rng.randint(0, 4)]])
        )
    sources = rng.choices(["large", "small", None], [8, 1, 3], k=len(texts))
    output_dir = tmp_path_factory.mktemp("repetitive")
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "source": sources})
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def connect_with_documents(data_dir):
    connection = duckdb.connect()
    return connection.register(
        "documents", pq.read_table(f"{data_dir}/documents.parquet")
    )


def assert_matches_sql(spark, query, data_dir):
    connection = connect_with_documents(data_dir)
    expected = connection.sql(SQL_BY_QUERY[query]).order("doc_id")
    rows = collect_sorted(query(spark, data_dir))
    assert any(
        row["n_removed_lines"] for row in rows
    ), "the table gives this job nothing to do"
    assert list(rows[0]) == expected.columns
    assert [tuple(row.values()) for row in rows] == expected.fetchall()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(spark, query, sample_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_duplicate_lines_without_broadcasts(
    spark, no_broadcasts, repetitive_dir, query
):
    assert_matches_sql(spark, query, repetitive_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_labels, queries_sql.LICENSE_NAME_POSITIONS),
        (queries.spelling_variants, queries_sql.SPELLING_VARIANTS),
    ],
    ids=["license_labels", "spelling_variants"],
)
def test_word_operators_match_sql_on_sample_tables(spark, sample_dir, query, statement):
    connection = connect_with_documents(sample_dir)
    expected = connection.sql(statement)
    actual = query(spark, sample_dir).select(expected.columns).collect()
    assert actual and Counter(map(tuple, actual)) == Counter(expected.fetchall())
