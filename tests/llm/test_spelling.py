import random
from collections import Counter
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    with_conflicting_columns,
)
from wattcurve.llm import batches, spelling
from wattcurve.sources.tables import create_small_dataframe


def is_one_edit(left: str, right: str) -> bool:
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(right[:i] + right[i + 1 :] == left for i in range(len(right)))


def variants_by_brute_force(counts: dict[str, int]) -> set[tuple]:
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and is_one_edit(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        w: parent
        for w, parent in top_neighbours.items()
        if parent and counts[parent] >= 2 * counts[w]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return {
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    }


def table(spark, counts) -> DataFrame:
    return create_small_dataframe(spark, counts, "word string, n long")


def collect_variant_groups(spark, counts, **options) -> set[tuple]:
    rows = spelling.group_variants(table(spark, counts), **options).collect()
    assert len(rows) == len({row["word"] for row in rows})
    return set(map(tuple, rows))


@pytest.fixture(scope="module")
def dense() -> dict[str, int]:
    """Synthetic small-alphabet words with many anagrams and ties; a and á share a letter count."""
    rng = random.Random(1)
    words = ("".join(rng.choices("aabá😀", k=rng.randint(1, 8))) for _ in range(1_500))
    return {word: rng.choice([1, 2, 3, 4, 8, 16, 40, 100]) for word in words}


@pytest.mark.parametrize("block_words", [10_000, 25])
def test_groups_match_brute_force(spark, dense, block_words):
    assert collect_variant_groups(
        spark, dense.items(), block_words=block_words
    ) == variants_by_brute_force(dense)


def test_pairs_are_not_lost_or_duplicated_across_chunks(
    spark, dense, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(batches, "PIECE_BYTES", 100)
    pairs = spelling.find_near_pairs(
        table(spark, dense.items()), block_words=60
    ).collect()
    expected = [sorted(pair) for pair in combinations(dense, 2) if is_one_edit(*pair)]
    assert sorted(sorted([row["word"], row["other"]]) for row in pairs) == sorted(
        expected
    )


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words_df = table(spark, [(f"commonbeginning{i:04d}", 1) for i in range(5_000)])
    blocks_df = reduce(DataFrame.union, spelling.build_candidate_blocks(words_df, 150))
    assert blocks_df.groupBy("block").count().agg({"count": "max"}).first()[0] <= 150


def test_preferred_forms_require_twice_the_count_and_resolve_transitively(spark):
    chain = [("a" * (5 + step), 3 * 2**step) for step in range(12)]
    other_counts = [
        ("house", 10),
        ("mouse", 20),
        ("louse", 20),
        ("horse", 19),
        ("shore", 99),
    ]
    actual = {
        row[0]: row[1:] for row in collect_variant_groups(spark, chain + other_counts)
    }
    assert actual["aaaaa"] == ("aaaaaa", "a" * 16, 3, 1, 6)
    assert actual["house"] == ("louse", "louse", 10, 3, 20)
    assert actual["horse"] == (None, "horse", 19, 1, None)
    assert actual["shore"] == (None, "shore", 99, 0, None)
    with pytest.raises(ValueError, match="circle"):
        collect_variant_groups(spark, other_counts, min_ratio=1)


def test_handles_edge_case_words(spark):
    long_word = "ab" * 50_000
    counts = [
        (None, 5),
        ("", 5),
        ("x", None),
        ("y", 1),
        ("y", 1),
        (long_word, 9),
        (long_word[1:], 1),
    ]
    words_df = with_conflicting_columns(table(spark, counts)).selectExpr(
        "*", "1 AS block", "1 AS root"
    )
    assert set(map(tuple, spelling.group_variants(words_df).collect())) == {
        ("y", None, "y", 2, 0, None),
        (long_word, None, long_word, 9, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 9),
    }
    assert collect_variant_groups(spark, []) == set()


def test_vocabulary_preserves_accented_capitals_and_counts_duplicate_ids(spark):
    texts = [
        (1, "École ÉCOLE,école STRAßE x×y 4you"),
        (1, "École"),
        (None, "Ünder_ΩSTRAßE"),
    ]
    words_df = spelling.extract_words(make_documents(spark, texts))
    assert dict(spelling.vocabulary(words_df, 3, 1).collect()) == {
        **{"École": 3, "straße": 2},
        **dict.fromkeys(["école", "x×y", "you", "Ünder"], 1),
    }
    assert dict(spelling.vocabulary(words_df).collect()) == {"École": 3}


def test_handles_edge_case_documents(spark):
    counts = Counter(
        word for _, text in edge_case_texts()[:-1] for word in (text or "").split()
    )
    actual = spelling.vocabulary(
        spelling.extract_words(edge_case_documents(spark))
    ).collect()
    assert dict(actual) == {
        word: n for word, n in counts.items() if len(word) >= 5 and n >= 3
    }
