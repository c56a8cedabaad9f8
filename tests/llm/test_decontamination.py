import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm.decontamination import (
    ItemIndex,
    MatchSettings,
    Shingles,
    find_leaks,
    leaks_per_document,
    shard_benchmark,
    drop_leaked_documents,
)
from wattcurve.llm.words import build_character_roles
from wattcurve.sources.tables import create_small_dataframe

BENCHMARK_ITEMS = [
    random_text(100 + n, num_words)
    for n, num_words in enumerate([5, 14, 30, 30, 60, 90, 120])
]


def make_benchmark(spark, texts):
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "item_id long, text string")


def edited_leaks():
    """Generate texts that each contain a benchmark item with up to three words replaced."""
    rng, texts = random.Random(6), []
    for n in range(60):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for position in rng.sample(range(len(words)), n % 4):
            words[position] = "other"
        texts.append(
            " ".join(
                [random_text(n, n % 3 * 10), *words, random_text(-n - 1000, n % 5 * 5)]
            )
        )
    return texts


def best_windows_by_brute_force(texts, settings):
    """Return the best similarity per matching (document, item) pair by checking every window."""
    char_roles = build_character_roles()
    size = settings.shingle_words

    def get_shingles_and_votes(text):
        words = re.findall(r"[^\W_]+", text.lower())
        hashes = Shingles(pa.array([text]), char_roles, size).hashes
        shingles = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        signs = (
            2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
        )
        return shingles, signs * np.array([len("".join(s)) for s in shingles])[:, None]

    def get_weights(shingles):
        return Counter(
            {s: count * len("".join(s)) for s, count in Counter(shingles).items()}
        )

    best_scores = {}
    items = list(map(get_shingles_and_votes, BENCHMARK_ITEMS))
    for doc_id, (shingles, votes) in enumerate(map(get_shingles_and_votes, texts)):
        for item_id, (item_shingles, item_votes) in enumerate(items):
            for start in range(max(len(shingles) - len(item_shingles) + 1, 1)):
                window = slice(start, start + len(item_shingles))
                hamming_distance = (
                    (votes[window].sum(axis=0) > 0) != (item_votes.sum(axis=0) > 0)
                ).sum()
                if hamming_distance <= settings.max_bits:
                    window_weights = get_weights(shingles[window])
                    item_weights = get_weights(item_shingles)
                    similarity = (window_weights & item_weights).total() / (
                        window_weights | item_weights
                    ).total()
                    best_scores[doc_id, item_id] = max(
                        similarity, best_scores.get((doc_id, item_id), 0)
                    )
    return {
        pair: score
        for pair, score in best_scores.items()
        if score >= settings.min_similarity
    }


@pytest.mark.parametrize(
    "matching",
    [
        MatchSettings(),
        MatchSettings(shingle_words=5),
        MatchSettings(max_bits=6, items_per_pass=3),
    ],
)
def test_leaks_match_brute_force(spark, matching):
    texts = edited_leaks()
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, BENCHMARK_ITEMS)
    rows = collect_sorted(find_leaks(docs, benchmark, matching))
    expected = best_windows_by_brute_force(texts, matching)
    assert {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in rows
    } == expected
    clean_ids = {
        row["doc_id"]
        for row in collect_sorted(drop_leaked_documents(docs, benchmark, matching))
    }
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


def test_default_hamming_radius_has_high_recall():
    texts = edited_leaks()
    all_matches = best_windows_by_brute_force(texts, MatchSettings(max_bits=64))
    assert min(all_matches.values()) < 0.85
    assert len(best_windows_by_brute_force(texts, MatchSettings())) >= 0.95 * len(
        all_matches
    )


def test_index_returns_all_items_within_hamming_radius():
    items = pa.table(
        {"item_id": range(50), "text": [random_text(n, 20) for n in range(50)]}
    )
    index = ItemIndex(items, MatchSettings())
    rng = random.Random(7)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 12 + n % 5)) for n in range(5000)
    ]
    probes = np.tile(index.fingerprints, 100) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ index.fingerprints) <= 14)
    np.testing.assert_array_equal(
        index.near(probes, np.tile(index.sizes, 100))[:, :2], expected
    )


def test_ignores_case_and_punctuation_and_reports_offsets(spark):
    reformatted = BENCHMARK_ITEMS[2].upper().replace(" ", ",\n “")
    halves = (
        BENCHMARK_ITEMS[3][: len(BENCHMARK_ITEMS[3]) // 2],
        BENCHMARK_ITEMS[3][len(BENCHMARK_ITEMS[3]) // 2 :],
    )
    docs = make_documents(spark, [f"😀 é: {reformatted}! More.", *halves]).coalesce(1)
    (row,) = collect_sorted(find_leaks(docs, make_benchmark(spark, BENCHMARK_ITEMS)))
    assert tuple(row.values()) == (0, 2, 1.0, 0, 5, 5 + len(reformatted))


def test_detects_truncated_items(spark):
    texts = [
        " ".join(item.split()[offset:])
        for item in BENCHMARK_ITEMS[1:]
        for offset in (1, 3, 8, 50)
    ]
    rows = collect_sorted(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS))
    )
    expected = best_windows_by_brute_force(texts, MatchSettings())
    assert {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in rows
    } == expected
    assert len(rows) >= 12
    assert all(
        (row["start"], row["end"]) == (0, len(texts[row["doc_id"]])) for row in rows
    )


@pytest.mark.parametrize("replaced", [0, 1], ids=["word inserted", "word replaced"])
def test_recall_is_at_least_90_percent_for_single_word_edits(
    spark, sample_dir, replaced
):
    items = pq.read_table(f"{sample_dir}/../sf0.1/benchmark.parquet")[
        "text"
    ].to_pylist()
    rng, texts = random.Random(9), []
    for item_id, words in enumerate(map(str.split, items)):
        position = rng.randrange(len(words))
        words[position : position + replaced] = ["other"]
        texts.append(
            " ".join(
                [random_text(item_id, 30), *words, random_text(item_id + 1000, 30)]
            )
        )
    rows = collect_sorted(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert all(row["doc_id"] == row["item_id"] for row in rows)
    assert len(rows) >= 0.9 * len(items)


def test_detects_short_items(spark):
    benchmark = make_benchmark(spark, ["Who wrote Moby Dick?", "Melville"])
    texts = [
        "who wrote moby dick",
        "Melville!",
        "Ask who wrote Moby Dick: Melville",
        "Who wrote?",
    ]
    docs = make_documents(spark, texts).coalesce(1)
    for shingle_words, expected in {
        2: [(0, 0), (1, 1), (2, 0)],
        5: [(0, 0), (1, 1)],
    }.items():
        rows = collect_sorted(
            find_leaks(docs, benchmark, MatchSettings(shingle_words=shingle_words))
        )
        assert [(row["doc_id"], row["item_id"]) for row in rows] == expected
        assert [row["end"] for row in rows[:2]] == [19, 8]


@pytest.mark.parametrize("matching", [MatchSettings(), MatchSettings(items_per_pass=4)])
def test_rows_with_duplicate_ids_are_checked_independently(spark, matching):
    texts = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (" ".join(BENCHMARK_ITEMS), random_text(1, 50))
    ]
    rows = leaks_per_document(
        make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS), matching
    ).collect()
    assert Counter((row["doc_id"], len(row["leaks"])) for row in rows) == Counter(
        (doc_id, num_leaks)
        for doc_id in (1, None)
        for num_leaks in (len(BENCHMARK_ITEMS), 0)
    )


def test_benchmark_shards_respect_item_and_character_limits(spark):
    texts = ["x" * (n % 7 * 30 + 1) for n in range(24)] + ["x" * 5000]
    shards = shard_benchmark(
        make_benchmark(spark, texts),
        MatchSettings(items_per_pass=6, chars_per_pass=500),
    )
    lengths_by_shard = [
        sorted(len(row["text"]) for row in shard.collect()) for shard in shards
    ]
    assert all(
        len(lengths) <= 6 and sum(lengths[:-1]) <= 500 for lengths in lengths_by_shard
    )
    assert sorted(sum(lengths_by_shard, [])) == sorted(map(len, texts))


def test_reports_each_item_once_in_fully_contaminated_document(spark):
    docs = make_documents(
        spark, [" ".join([BENCHMARK_ITEMS[4]] * 300 + BENCHMARK_ITEMS)]
    )
    rows = collect_sorted(find_leaks(docs, make_benchmark(spark, BENCHMARK_ITEMS)))
    assert sorted(row["item_id"] for row in rows) == list(range(len(BENCHMARK_ITEMS)))


def test_handles_edge_case_rows(spark):
    texts = dict(edge_case_texts())
    suffix = " ".join(texts[4].split()[-40:])
    items = [(1, None), (2, ""), (3, "ba"), (4, suffix), (4, suffix), (None, texts[5])]
    rows = collect_sorted(
        find_leaks(edge_case_documents(spark), make_benchmark(spark, items))
    )
    assert [(r["doc_id"], r["item_id"]) for r in rows] == [
        (4, 4),
        (5, None),
        (5, None),
        (6, None),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = edge_case_documents(spark)
    assert collect_sorted(
        drop_leaked_documents(docs, make_benchmark(spark, []))
    ) == collect_sorted(docs)


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # Synthetic questions written for this test.
    items = [
        "一年之中哪个月的白天最长",
        "日本でいちばん長い川はどれですか",
        "แม่น้ำสายใดยาวที่สุดในโลก",
    ]
    texts = [
        f"老师问{items[0]}没有人知道",
        f"Q1{items[1]}と聞いた",
        f"ครูถาม{items[2]}นะ",
        "一年有十二个月",
    ]
    rows = collect_sorted(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert [(row["doc_id"], row["item_id"]) for row in rows] == [(0, 0), (1, 1), (2, 2)]
    assert [texts[row["doc_id"]][row["start"] : row["end"]] for row in rows] == items
