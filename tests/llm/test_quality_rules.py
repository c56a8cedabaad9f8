import random
import re
from collections import Counter

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm.quality_rules import QualityLimits, apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        s + n for s, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_metrics_match(rows, texts):
    for row in rows:
        expected = reference_metrics(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected


def test_metrics_match_reference(spark):
    rng = random.Random(5)
    parts = [
        "a",
        "b ",
        "a ",
        "😀#",
        "<|",
        "\n",
        "\n",
        "\r",
        "\u00a0",
        random_text(0, 9) + " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [
        "x " * 8,
        "x " * 9,
        "x " * 100_000,
        random_text(1, 19),
        random_text(1, 20),
    ]
    assert_metrics_match(
        collect_sorted(apply_quality_rules(make_documents(spark, texts))), texts
    )


def test_removes_lines_above_host_frequency_limit_and_rejects_depleted_documents(
    spark, no_broadcasts
):
    notice = random_text(0, 30)
    cases = [
        *(
            (f"{random_text(n, 40)}\n Page {n}  OF 99\n{notice}", "busy")
            for n in range(1, 11)
        ),
        (f"{notice.upper()}\npage 7\tof 8\n{random_text(11, 25)}", "busy"),
        *((f"{random_text(n, 25)}\n{notice}", "calm") for n in range(20, 30)),
    ]
    rows = collect_sorted(
        apply_quality_rules(make_documents(spark, *zip(*cases, strict=True)))
    )
    assert [row["text"] for row in rows[:10]] == [
        random_text(n, 40) for n in range(1, 11)
    ]
    removed_counts = [(row["n_removed_lines"], row["n_removed_words"]) for row in rows]
    assert removed_counts == [(2, 34)] * 11 + [(0, 0)] * 10
    assert [(row["doc_id"], row["depleted"]) for row in rows if not row["kept"]] == [
        (10, True)
    ]


def test_line_frequency_limit_scales_with_host_size_up_to_ceiling(spark):
    limits = QualityLimits(
        line_share=0.1, line_documents_floor=2, line_documents_ceiling=6
    )
    hosts = {"small": (10, 3), "middling": (50, 5), "large": (200, 7)}
    cases = [
        (f"{random_text(n, 30)}\n" + "menu\n" * (3 if n < n_menu_docs else 0), host)
        for host, (n_docs, n_menu_docs) in hosts.items()
        for n in range(n_docs)
    ]
    df = make_documents(spark, *zip(*cases, strict=True))
    rows = collect_sorted(apply_quality_rules(df.union(df), limits=limits))
    trimmed_by_host = Counter(
        cases[row["doc_id"]][1] for row in rows if row["n_removed_lines"] == 3
    )
    assert trimmed_by_host == {"small": 2 * 3, "large": 2 * 7}


def test_edge_case_rows(spark):
    rows = collect_sorted(apply_quality_rules(edge_case_documents(spark)))
    assert_metrics_match(rows, dict(edge_case_texts()))
    assert [row["kept"] for row in rows] == [False] * 4 + [True] * 4
