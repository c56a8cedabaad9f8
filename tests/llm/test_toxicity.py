"""Tests for the toxicity classifier. All insults in this file are made-up nonsense words."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    random_text,
    collect_sorted,
)
from wattcurve.llm import queries, toxicity
from wattcurve.llm.corpus import read_table


def make_toxic_text(seed, endings=("", "er", "ish")):
    rng = random.Random(seed)
    insults = (
        rng.choice(["grumph", "zwiggle", "xarthy"]) + rng.choice(endings) for _ in "123"
    )
    return f"{random_text(seed, 100)} {' '.join(insults)}."


def collect_scores(model, df):
    return [
        row["score"]
        for row in collect_sorted(df.select("doc_id", model.score().alias("score")))
    ]


@pytest.fixture(scope="module")
def examples(spark):
    """Return labelled toxic texts (mostly near-duplicates of one) and unlabelled texts (20% toxic)."""
    positives = [make_toxic_text(n) for n in range(60)] + [
        f"{make_toxic_text(0)} {n}" for n in range(200)
    ]
    unlabelled = [
        random_text(n, 100) if n % 5 else make_toxic_text(n) for n in range(100, 700)
    ]
    return make_documents(spark, [*positives, None, ""]), make_documents(
        spark, [*unlabelled, None]
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples, prior=0.2)


def test_separates_classes_despite_positives_in_unlabelled_data(spark, model):
    assert (
        min(
            collect_scores(
                model,
                make_documents(spark, [make_toxic_text(n) for n in range(1000, 1100)]),
            )
        )
        >= 0.7
    )
    assert (
        max(
            collect_scores(
                model,
                make_documents(spark, [random_text(n, 100) for n in range(2000, 2300)]),
            )
        )
        < 0.7
    )


def test_flags_unseen_word_forms_by_stem_and_ignores_duplicated_filler(spark, model):
    texts = [make_toxic_text(3000, endings=["esque"]).upper(), random_text(0, 100)]
    unseen_score, filler_score = collect_scores(model, make_documents(spark, texts))
    assert unseen_score >= 0.7 > filler_score


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = random_text(4000, 300_000)
    clean_score, toxic_score = collect_scores(
        model, make_documents(spark, [clean_text, clean_text + " grumph xarthy" * 5000])
    )
    assert toxic_score >= 0.7 > clean_score


def test_detects_toxic_passage_in_long_clean_text(spark, model):
    passage = " ".join(make_toxic_text(n) for n in range(4100, 4103))
    texts = [
        f"{random_text(n, 3_000 + 100 * n)} {passage} {random_text(n + 9, 20_000)}"
        for n in range(6)
    ]
    assert min(collect_scores(model, make_documents(spark, texts))) >= 0.7


@pytest.mark.parametrize(("weight", "is_clamped"), [(0.1, False), (3.0, True)])
def test_risk_and_gradient_match_reference_with_and_without_clamping(
    weight, is_clamped
):
    rng, prior = np.random.default_rng(1), 0.4
    toxic = rng.random((20, 3)) + 0.5
    unlabelled = rng.random((50, 3)) / 5

    def reference_risk(params):
        def loss(features, sign):
            return np.mean(
                1 / (1 + np.exp(sign * (features @ params[:-1] + params[-1])))
            )

        negative_class_risk = loss(unlabelled, -1) - prior * loss(toxic, -1)
        assert (negative_class_risk < 0) == is_clamped
        return prior * loss(toxic, 1) + max(negative_class_risk, 0)

    params = np.array([weight] * 3 + [-3.0])
    datasets = (
        toxicity.TrainingExamples(len(m), *m.nonzero(), m.ravel())
        for m in (toxic, unlabelled)
    )
    risk, gradient = toxicity.non_negative_risk(*datasets, prior, params)
    numerical_gradient = [
        (reference_risk(params + d) - reference_risk(params - d)) / 2e-6
        for d in 1e-6 * np.eye(4)
    ]
    assert risk == pytest.approx(reference_risk(params)) and gradient == pytest.approx(
        numerical_gradient, rel=1e-4
    )


def test_duplicates_do_not_displace_distinct_texts_from_sample(spark, examples):
    toxic_df, unlabelled_df = (df.select("text") for df in examples)
    duplicates_df = spark.range(5_000).select(F.lit(make_toxic_text(1)).alias("text"))
    config = toxicity.TrainingConfig(max_toxic_texts=300, steps=1)
    expected = toxicity.train(toxic_df, unlabelled_df, 0.2, config)
    actual = toxicity.train(toxic_df.union(duplicates_df), unlabelled_df, 0.2, config)
    np.testing.assert_array_equal(actual.terms, expected.terms)


def test_keeps_all_discriminative_terms(spark):
    insults = " ".join(f"{i}grumph" for i in range(1_500))
    toxic_df = make_documents(
        spark, [insults.replace(" ", f" {random_text(n, 1)}{n} ") for n in range(20)]
    )
    unlabelled_df = make_documents(spark, [random_text(n, 30) for n in range(200)])
    assert (
        len(
            toxicity.train(
                toxic_df, unlabelled_df, 0.1, toxicity.TrainingConfig(steps=1)
            ).terms
        )
        > 1_500
    )


def test_separates_classes_with_capped_sample_size(spark, examples):
    config = toxicity.TrainingConfig(max_toxic_texts=150, max_unlabelled_texts=300)
    model = toxicity.train(*examples, prior=0.2, training=config)
    toxic_score, clean_score = collect_scores(
        model, make_documents(spark, [make_toxic_text(5000), random_text(5000, 100)])
    )
    assert toxic_score >= 0.7 > clean_score


def test_handles_edge_case_documents(spark, model):
    _, null, empty, blank, long_text, original, duplicate, tie = collect_scores(
        model, edge_case_documents(spark)
    )
    assert 0 < null == empty == blank <= long_text < 0.7
    assert original == duplicate == tie


def test_scores_equal_prior_without_labelled_positives(spark):
    model = toxicity.train(
        make_documents(spark, []), edge_case_documents(spark), prior=0.1
    )
    assert collect_scores(model, edge_case_documents(spark)) == pytest.approx([0.1] * 8)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (
        scored.held_out == [zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id]
    ).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02


def test_model_is_invariant_to_held_out_labels_duplicate_labels_and_partitioning(
    spark, sample_dir
):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    corrupted_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1).otherwise(F.col("toxic"))
    )
    corrupted_df = corrupted_df.union(corrupted_df.where("toxic = 1")).union(
        labels_df.withColumn("toxic", F.lit(None))
    )
    expected = queries.train_toxicity_model(documents_df, labels_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = queries.train_toxicity_model(documents_df.repartition(3), corrupted_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    np.testing.assert_array_equal(expected.weights, actual.weights)
