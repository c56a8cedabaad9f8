from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpora import collect_sorted, with_conflicting_columns
from wattcurve.llm import whitening
from wattcurve.models import blocks
from wattcurve.sources.tables import create_small_dataframe


def table(spark, vectors):
    embeddings = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_small_dataframe(
        spark, enumerate(embeddings), "vec_id long, embedding array<double>"
    )


def make_vectors_with_stddevs(
    stddevs, num_rows: int = 300, seed: int = 0
) -> np.ndarray:
    """Generate zero-mean vectors with exactly these standard deviations along random axes."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(num_rows, len(stddevs)))
    orthonormal_noise, _ = np.linalg.qr(noise - noise.mean(axis=0))
    axes, _ = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs))))
    return np.sqrt(num_rows) * orthonormal_noise * stddevs @ axes


def whiten_by_eigendecomposition(vectors: np.ndarray, num_components: int):
    """Return whitened vectors (up to sign) and explained variance ratios from the full covariance."""
    centred = vectors - vectors.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_indices = np.argsort(-eigvals)[:num_components]
    return (
        centred @ eigvecs[:, top_indices] / np.sqrt(eigvals[top_indices]),
        eigvals[top_indices] / eigvals.sum(),
    )


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-8)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record one entry per bidiagonalisation step."""
    calls = []
    original_summed = blocks.CachedBlocks.summed
    monkeypatch.setattr(
        blocks.CachedBlocks,
        "summed",
        lambda *args: calls.append(1) or original_summed(*args),
    )
    return calls


def test_matches_eigendecomposition_for_flat_spectrum_with_large_mean(spark):
    vectors = np.rint(100 * np.random.default_rng(1).normal(size=(2_000, 24))) + 1e8
    vectors = np.vstack([vectors, *[vectors[:1]] * 1_000])
    df = table(spark, vectors).repartition(5)
    model = whitening.fit(df)
    whitened_df = model.apply(df)

    expected, variance_ratios = whiten_by_eigendecomposition(vectors, 8)
    assert_close_up_to_sign(
        np.array([row["whitened"] for row in collect_sorted(whitened_df)]), expected
    )
    assert model.explained == pytest.approx(variance_ratios, rel=1e-12)
    assert (model.count, model.sums.tolist()) == (3_000, vectors.sum(axis=0).tolist())
    assert whitening.identity_error(whitened_df) < 1e-12
    assert (model.components.max(axis=1) == np.abs(model.components).max(axis=1)).all()


def test_high_dimensional_decaying_spectrum_converges_in_few_passes(spark, passes):
    stddevs = 0.5 ** np.arange(200)
    model = whitening.fit(
        table(spark, make_vectors_with_stddevs(stddevs)), components=3
    )
    assert model.deviations == pytest.approx(stddevs[:3], rel=1e-12)
    assert len(passes) < 25


@pytest.mark.parametrize(
    "deviations",
    [[2.0] * 5, [9, 9, 9, *np.linspace(1, 0.1, 60)], [1, 1e-3, 1e-6, 1e-9]],
    ids=["all equal", "largest repeated", "far apart"],
)
def test_handles_degenerate_and_ill_conditioned_spectra(spark, deviations):
    df = table(spark, make_vectors_with_stddevs(np.array(deviations)))
    model = whitening.fit(df, components=3)
    assert model.deviations == pytest.approx(deviations[:3], rel=1e-8)
    assert whitening.identity_error(model.apply(df)) < 1e-8


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None, [], [nan]], 0),
        ([[0.1, 0.7, 0.3]] * 7, 0),
        (make_vectors_with_stddevs(np.arange(1, 31))[:4].tolist(), 3),
        ([[1.0, 5.0, 2.0], [2.0, 5.0, 4.0], [4.0, 5.0, 8.0]], 1),
    ],
    ids=["no rows", "none usable", "all equal", "four rows", "on a line"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = table(spark, vectors)
    model = whitening.fit(df)
    whitened_df = model.apply(df)
    assert len(model.deviations) == len(model.explained) == components
    assert [len(row["whitened"]) for row in collect_sorted(whitened_df)] == [
        components
    ] * model.count
    assert whitening.identity_error(whitened_df) < 1e-12


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    valid_vectors = [[3.0, 0.0], [-3.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
        [1.0],
        [1.0] * 50_000,
    ]
    df = with_conflicting_columns(
        table(spark, valid_vectors + invalid_vectors)
    ).replace(0, None, "vec_id")
    actual = collect_sorted(whitening.fit(df).apply(df))
    assert [row["vec_id"] for row in actual] == [None, 1, 2, 3]
    assert {row["count"] for row in actual} == {"theirs"}
    expected = np.sqrt(2) * np.sign(valid_vectors)
    np.testing.assert_allclose(
        [row["whitened"] for row in actual], expected, atol=1e-12
    )


@pytest.mark.parametrize(
    "vectors",
    [
        make_vectors_with_stddevs(np.array([3.0, 2.0, 1.0])) + 1e6,
        [[1.0, 2.0, 3.0]] * 2,
        [],
    ],
    ids=["sound", "no variance", "no rows"],
)
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, vectors):
    model = whitening.fit(table(spark, vectors), components=2)
    path = f"{tmp_path}/model"
    model.save(spark, path)
    loaded = whitening.Whitening.load(spark, path)
    new_df = table(spark, [[1e6, 0.1, -7.0], None])
    assert collect_sorted(loaded.apply(new_df)) == collect_sorted(model.apply(new_df))
    np.testing.assert_equal(vars(loaded), vars(model))
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, path)


def test_fit_is_unaffected_by_cache_eviction(spark, monkeypatch):
    df = table(spark, make_vectors_with_stddevs(np.linspace(2, 1, 20)))
    expected = whitening.fit(df)

    def evict_cache_and_sum(*args, original_summed=blocks.CachedBlocks.summed):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_summed(*args)

    monkeypatch.setattr(blocks.CachedBlocks, "summed", evict_cache_and_sum)
    np.testing.assert_array_equal(whitening.fit(df).components, expected.components)


def test_identity_error_uses_empirical_covariance(spark):
    df = table(spark, [[6.0, 1.0], [2.0, -1.0]]).withColumnRenamed(
        "embedding", "whitened"
    )
    assert whitening.identity_error(df) == 3.0
