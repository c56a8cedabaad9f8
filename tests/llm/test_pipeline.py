import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_documents, collect_sorted
from tests.llm.test_line_dedup import duplicate_lines_by_brute_force
from tests.llm.test_simhash import groups_by_brute_force, plain_fingerprint
from wattcurve.llm.corpus import read_table
from wattcurve.llm.line_dedup import RunThreshold
from wattcurve.session import materialize


def collect_stage_outputs(spark, docs, data_dir):
    """Return the input rows followed by the output rows of each pipeline stage."""
    results = [collect_sorted(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, docs, data_dir), name)
        assert stage is corpus_pipeline.tokenize or stage_df.dtypes == docs.dtypes
        docs = stage_df
        results.append(collect_sorted(docs))
    return results


def ids(rows):
    return [row["doc_id"] for row in rows]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return collect_stage_outputs(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, results):
    labels = read_table(spark, sample_dir, "labels").toPandas()
    retention_rate = labels.doc_id.isin(ids(results[1])).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.2


def test_removes_repeated_runs(results):
    before, after = results[1:3]
    removals = duplicate_lines_by_brute_force(
        [row["text"] for row in before], RunThreshold()
    )
    texts = [
        "\n".join(
            line for n, line in enumerate(row["text"].split("\n")) if n not in removed
        )
        for row, removed in zip(before, removals, strict=True)
    ]
    assert [row["text"] for row in after] == [text for text in texts if text.strip()]
    assert len(after) < len(before)


def test_keeps_one_document_per_near_duplicate_group(results):
    before, after = results[2:4]
    groups = groups_by_brute_force(
        [plain_fingerprint(row["text"]) for row in before], 4
    )
    assert after == [before[first_index] for first_index in sorted(set(groups))]


def test_removes_benchmark_contamination(spark, sample_dir, results):
    before, after = results[3:5]
    items = [
        item["text"]
        for item in collect_sorted(read_table(spark, sample_dir, "benchmark"))
    ]
    assert not any(item in row["text"] for row in after for item in items)
    assert 0.95 * len(before) < len(after) < len(before)


def test_tokenization_round_trips_remaining_documents(spark, sample_dir, results):
    before, after = results[4:6]
    digests = [hashlib.sha256(row["text"].encode()).hexdigest() for row in before]
    assert [row["decoded_sha256"] for row in after] == digests
    assert collect_sorted(corpus_pipeline.run_pipeline(spark, sample_dir)) == after


def test_edge_case_rows(spark, empty_corpus_dir):
    results = collect_stage_outputs(spark, edge_case_documents(spark), empty_corpus_dir)
    assert list(map(ids, results[1:])) == [
        [None, 1, 2, 3, 4, 5, 5, 6],
        [None, 1, 2, 3, 4, 5, 5],
        *[[None, 1, 4, 5]] * 3,
    ]
    assert {row[name] for row in results[4] for name in CONFLICTING_COLUMNS} == {
        "theirs"
    }


def test_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []
