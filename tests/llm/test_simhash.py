import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm import simhash
from wattcurve.llm.components import connected_components
from wattcurve.sources.tables import create_small_dataframe


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[s : s + 4]).encode(), 42).intdigest()
        for s in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups_by_brute_force(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def flip_random_bits(value, rng, num_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def clustered_fingerprints():
    """Return shuffled fingerprints: near-threshold chains, a dense cluster, duplicates and noise."""
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(600):
        values.append(
            flip_random_bits(rng.choice(values[-20:]), rng, rng.choice([3, 4, 4, 5]))
        )
    values += [
        flip_random_bits(values[0], rng, rng.randint(0, 9), among=30)
        for _ in range(500)
    ]
    values += [values[1]] * 500
    rng.shuffle(values)
    return values


@pytest.mark.parametrize("tile_rows", [2048, 24])
def test_groups_match_brute_force(spark, no_broadcasts, tile_rows):
    values = clustered_fingerprints()
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    df = create_small_dataframe(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    rows = collect_sorted(simhash.group_fingerprints(df, 4, tile_rows))
    assert [row["component_id"] for row in rows] == groups_by_brute_force(values, 4)


def test_skewed_cell_is_repartitioned_without_losing_close_pairs(spark):
    # All values share one mask's cell; splitting it into 125 slices would replicate each 124 times.
    rng = random.Random(4)
    mask = simhash.cell_masks(4, 0)[0] % 2**64
    values = [rng.getrandbits(64) & ~mask for _ in range(2_000)]
    values += [flip_random_bits(value, rng, 4) & ~mask for value in values]
    values = np.unique(np.array(values, np.uint64))
    df = create_small_dataframe(
        spark, zip(values.view(np.int64).tolist()), "fingerprint long"
    )
    assignments = simhash.assign_tiles(df, 4, tile_rows=64).toPandas()

    assert (
        len(assignments) <= 20 * len(values)
        and assignments["tile"].value_counts().max() <= 64
    )
    tile_sets = assignments.groupby(
        assignments["fingerprint"].to_numpy().view(np.uint64)
    )["tile"].agg(set)
    close_pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)
    )
    assert len(close_pairs) > 1_900
    assert all(
        tile_sets.iloc[left] & tile_sets.iloc[right] for left, right in close_pairs
    )


def test_pivot_filter_keeps_all_close_pairs_and_prunes_most_distant_pairs():
    values = np.unique(np.array(clustered_fingerprints(), np.uint64))
    pairs = simhash.find_close_pairs(np.zeros(len(values), int), values, 4)
    actual = {
        frozenset(pair)
        for left, right in pairs
        for pair in zip(left, right, strict=True)
    }
    distances = np.bitwise_count(values[:, None] ^ values)
    assert actual == set(map(frozenset, np.argwhere(np.triu(distances <= 4, 1))))

    pivot_distances = simhash.pivot_distances(values)
    is_candidate = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2) <= 4
    assert is_candidate[distances > 20].mean() < 0.001


@pytest.mark.parametrize("size", [0, 10**9, 10**12])
def test_any_four_bit_flips_leave_at_least_one_cell_key_unchanged(size):
    masks = [mask % 2**64 for mask in simhash.cell_masks(4, size)]
    assert size <= 64 * 2 ** max(mask.bit_count() for mask in masks)
    for bits in combinations(range(12), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(3).sample(range(-100, 100), 200)
    edges_df = create_small_dataframe(
        spark, [*zip(nodes, nodes[1:]), (500, 500)], "left long, right long"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (n, -100) for n in range(-99, 100)
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "One",
        "a B\tc",
        "a b c d",
        "A  b c d e",
        "É é\u00a0É x y z",
        "x " * 9,
        random_text(1, 500),
    ]
    rows = collect_sorted(simhash.fingerprints(make_documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


def test_handles_edge_case_documents(spark):
    rows = collect_sorted(simhash.find_near_duplicates(edge_case_documents(spark)))
    texts = dict(edge_case_texts())
    assert [row["component_id"] for row in rows] == [None, 1, 1, 1, 4, 5, 5, 5]
    assert all(
        r["fingerprint"] % 2**64 == plain_fingerprint(texts[r["doc_id"]]) for r in rows
    )


def test_deduplication_keeps_one_row_per_group(spark):
    df = edge_case_documents(spark)
    rows = collect_sorted(simhash.without_near_duplicates(df))
    assert list(rows[0]) == df.columns
    assert [row["doc_id"] for row in rows] == [None, 1, 4, 5]


def test_deduplication_handles_duplicate_and_null_ids(spark, no_broadcasts):
    a, b, c, d = (random_text(seed, 40) for seed in range(4))
    input_rows = [
        (1, a),
        (2, a),
        (2, b),
        (None, b),
        (None, c),
        (3, d),
        (3, d + " "),
        *[(1, a)] * 50,
    ]
    rows = collect_sorted(
        simhash.without_near_duplicates(make_documents(spark, input_rows))
    )
    actual = [(row["doc_id"], row["text"].strip()) for row in rows]
    assert actual == [(None, c), (1, a), (2, b), (3, d)]


def test_deduplication_shuffles_text_only_once(spark, tiny_dir, no_broadcasts, capsys):
    documents_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    simhash.without_near_duplicates(documents_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(text|row|first)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_supports_string_ids(spark):
    input_rows = [
        ("b", random_text(1, 30)),
        ("a", random_text(1, 30)),
        ("c", random_text(2, 30)),
    ]
    rows = collect_sorted(
        simhash.find_near_duplicates(
            create_small_dataframe(spark, input_rows, "doc_id string, text string")
        )
    )
    assert [row["component_id"] for row in rows] == ["a", "a", "c"]
