import hashlib
import html
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import (
    test_personal_data,
    test_quality_rules,
    test_secret_scan,
    test_simhash,
)
from tests.llm.corpora import collect_sorted
from tests.llm.test_line_dedup import duplicate_lines_by_brute_force
from tests.llm.test_whitening import (
    assert_close_up_to_sign,
    whiten_by_eigendecomposition,
)
from wattcurve.llm import cli, personal_data, queries
from wattcurve.llm.line_dedup import RunThreshold

NATIVE_QUERIES = [
    queries.deduplicated_lines,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.license_labels,
]


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "text")


def test_deduplicated_lines(spark, sample_dir, texts):
    rows = collect_sorted(queries.deduplicated_lines(spark, sample_dir))
    assert [row["removed_lines"] for row in rows] == duplicate_lines_by_brute_force(
        texts, RunThreshold()
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    rows = collect_sorted(queries.near_duplicate_groups(spark, sample_dir))
    fingerprints = list(map(test_simhash.plain_fingerprint, texts))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    groups = test_simhash.groups_by_brute_force(fingerprints, 4)
    assert [row["component_id"] for row in rows] == [
        rows[group]["doc_id"] for group in groups
    ]


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.secret_spans, test_secret_scan.plain_spans),
        (queries.personal_data_spans, test_personal_data.plain_spans),
    ],
)
def test_span_summaries(spark, sample_dir, texts, query, plain_spans):
    for row, text in zip(collect_sorted(query(spark, sample_dir)), texts, strict=True):
        spans = plain_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized))
        assert set(serialized) <= set(row["spans"].split(","))
        for kind, _, _ in spans:
            assert row[f"n_{kind}"] == sum(
                span_kind == kind for span_kind, _, _ in spans
            )


def test_benchmark_leaks(spark, sample_dir, texts):
    items = (
        pq.read_table(f"{sample_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    rows = collect_sorted(queries.benchmark_leaks(spark, sample_dir))
    for row, text in zip(rows, texts, strict=True):
        assert {item["item_id"] for item in items if item["text"] in text} <= set(
            row["item_ids"]
        )
    assert 0 < sum(row["contaminated"] for row in rows) < 0.05 * len(rows)


def test_main_texts(spark, sample_dir):
    rows = collect_sorted(queries.main_texts(spark, sample_dir))
    for row, page in zip(rows, column(sample_dir, "pages", "html"), strict=True):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected = "\n\n".join(filter(None, lines))
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_token_digests(spark, sample_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for row, text in zip(
        collect_sorted(queries.token_digests(spark, sample_dir)), texts, strict=True
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert tuple(row.values())[1:] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


def test_supports_string_doc_ids(spark):
    df = spark.sql("SELECT 'page/1' AS doc_id, 'Write to jo@example.com' AS text")
    for result in (
        queries.tokenize_documents(df),
        personal_data.find_personal_data(df),
    ):
        assert result.first()["doc_id"] == "page/1"


def test_quality_verdicts(spark, sample_dir, texts):
    rows = collect_sorted(queries.quality_verdicts(spark, sample_dir))
    test_quality_rules.assert_metrics_match(
        rows, dict(zip((r["doc_id"] for r in rows), texts))
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert sum(row["kept"] for row in rows) > 0.98 * sum(
        not row["base_failed"] for row in rows
    )


def test_license_labels(spark, sample_dir, texts):
    labels_by_line = {
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "MIT License.": {"mit"},
        "All rights reserved.": {"all-rights-reserved"},
    }
    for row, text in zip(
        collect_sorted(queries.license_labels(spark, sample_dir)), texts, strict=True
    ):
        expected = set().union(
            *(
                labels
                for line, labels in labels_by_line.items()
                if line.lower() in text.lower()
            )
        )
        assert (row["labels"], row["score"]) == (
            ",".join(sorted(expected)),
            bool(expected),
        )


def test_whitened_embeddings(spark, sample_dir):
    vectors = np.array(column(sample_dir, "embeddings", "embedding"))
    expected, explained_variance = whiten_by_eigendecomposition(vectors, 8)
    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert_close_up_to_sign(actual.whitened.to_numpy().reshape(-1, 8), expected)
    assert actual.explained[:8].tolist() == pytest.approx(explained_variance)
    assert set(actual.n) == {len(vectors)} and actual.identity_error.max() < 1e-12


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_run_no_python_on_executors(tiny_dir, executed_plans, query):
    plans = executed_plans(query, tiny_dir)
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )


@pytest.mark.parametrize("name", queries.JOBS)
def test_empty_tables_give_empty_results(spark, empty_corpus_dir, name):
    assert queries.JOBS[name](spark, empty_corpus_dir).collect() == []


def test_cli_writes_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "personal_data_spans",
            "--data",
            tiny_dir,
            "--result",
            f"{tmp_path}/spans.parquet",
        ]
    )
    assert column(tmp_path, "spans", "doc_id") == column(
        tiny_dir, "documents", "doc_id"
    )
