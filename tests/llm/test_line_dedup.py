import random

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm.line_dedup import (
    RunThreshold,
    remove_repeated_runs,
    winnow,
    deduplicate_lines,
)


def duplicate_lines_by_brute_force(texts, threshold):
    """Return duplicate line numbers per text by comparing every run of lines with all earlier runs."""
    seen, removed = set(), []
    for text in texts:
        lines = [
            (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
        ]
        line_numbers = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                word_count = sum(len(line.split()) for line in run)
                if run in seen and (
                    len(run) >= threshold.min_lines or word_count >= threshold.min_words
                ):
                    line_numbers.update(n for n, _ in lines[start:end])
                seen.add(run)
        removed.append(sorted(line_numbers))
    return removed


@pytest.mark.parametrize(
    "length", [RunThreshold(), RunThreshold(5, 70), RunThreshold(1, 50)], ids=str
)
def test_removed_lines_match_brute_force(spark, no_broadcasts, length):
    rng = random.Random(1)
    line_pool = [
        random_text(n, rng.choice([2, 5, 20, 30, 49, 50])) for n in range(40)
    ] + ["", "  "]
    texts = []
    for _ in range(80):
        lines = rng.choices(line_pool, k=rng.randint(1, 12))
        if texts:
            lines[3:3] = rng.choice(texts).split("\n")[
                rng.randint(0, 4) : rng.randint(2, 12)
            ]
        texts.append("\n".join(lines))

    rows = collect_sorted(remove_repeated_runs(make_documents(spark, texts), length))

    assert [row["removed_lines"] for row in rows] == duplicate_lines_by_brute_force(
        texts, length
    )
    for row, text in zip(rows, texts, strict=True):
        retained_lines = [
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row["removed_lines"]
        ]
        assert row["text"] == "\n".join(retained_lines)


def test_detects_duplicate_run_when_its_lines_first_occur_separately(spark):
    texts = ["c\nx\nb\ny\na", "p\na\nb\nc\nq", "r\n a\n\nb\r\nc\ns\na"]
    rows = collect_sorted(remove_repeated_runs(make_documents(spark, texts)))
    assert [row["text"] for row in rows] == [*texts[:2], "r\n\ns\na"]


def test_winnowing_selects_subset_of_lines(spark):
    text = "\n".join(f"line {n}" for n in range(1000))
    assert (
        125
        <= winnow(make_documents(spark, [text]), RunThreshold(min_lines=8)).count()
        <= 300
    )


def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(
    spark, no_broadcasts
):
    texts = [f"own {n}\n{random_text(0, 51)}" for n in range(600)]
    rows = collect_sorted(remove_repeated_runs(make_documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        texts[0],
        *(f"own {n}" for n in range(1, 600)),
    ]


def test_edge_case_rows(spark):
    rows = collect_sorted(remove_repeated_runs(edge_case_documents(spark)))
    expected = dict(edge_case_texts()) | {6: ""}
    assert [row["doc_id"] for row in rows] == [None, 1, 2, 3, 4, 5, 5, 6]
    assert all(row["text"] == expected[row["doc_id"]] for row in rows)
    assert [row["removed_lines"] for row in rows] == [[]] * 7 + [[0]]


def test_deduplicate_lines_preserves_columns_and_drops_emptied_documents(spark):
    df = edge_case_documents(spark)
    rows = collect_sorted(deduplicate_lines(df))
    assert list(rows[0]) == df.columns
    assert [row["doc_id"] for row in rows] == [None, 1, 2, 3, 4, 5, 5]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}


def test_deduplicate_lines_updates_n_chars(spark):
    rows = collect_sorted(deduplicate_lines(make_documents(spark, ["x\n" * 9 + "énd"])))
    assert [(row["text"], row["n_chars"]) for row in rows] == [("x\nénd", 5)]
