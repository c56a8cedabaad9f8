"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no clean examples.

Unlabelled text is a mixture with a known fraction ``prior`` of toxic text, so the loss on clean
text can be estimated as the loss on the mixture minus ``prior`` times the loss on toxic text. A
flexible model drives this estimate below zero by overfitting, so it is clamped at zero: the
non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

The model is linear in the densities of selected words and word stems. Spark selects those terms,
the weights are fitted in NumPy on a bounded sample, and executors score every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.batches import map_chunks, apply_text_udf, offsets
from wattcurve.llm.expressions import text_or_empty
from wattcurve.llm.words import Words, build_character_roles
from wattcurve.session import materialize

_BUCKET_BITS = 22
_STEM_CHARS = (4, 5, 6, 7)
# Smoothing added to a text's word count, so one word in a very short text has a limited density.
_PADDING_WORDS = 50
_COPY_SHINGLE_WORDS = 5
_COUNTING_TASKS = 8
# Quantisation step: sums of its integer multiples are exact, and therefore order-independent.
_SUM_STEP = 2.0**-20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    A term is selected if it occurs in at least ``min_term_documents`` toxic texts and its density
    there is higher by at least ``min_term_z`` standard errors. The prior is scaled up by
    ``prior_margin``, because an underestimate forces false negatives while a slight overestimate
    does little harm.
    """

    max_toxic_texts: int = 10_000
    max_unlabelled_texts: int = 30_000
    min_term_documents: int = 3
    min_term_z: float = 3.5
    prior_margin: float = 1.2
    ridge: float = 1e-5
    steps: int = 300
    step_size: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, window_words: int = 256) -> Column:
        """Return a column scoring each row's ``text`` from 0 to 1. Filtering on it needs no shuffle.

        The score is the maximum over all sliding windows and the full text. Windows overlap by
        half, so a toxic passage is not diluted by a long clean text. The score depends only on the
        full text, so duplicate rows tie. Null and empty texts get the minimum score.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
            vectorizer = _DensityVectorizer(self.terms)
            for texts in batches:
                row, position, column, word_counts = vectorizer.uses(texts)
                max_margins = np.zeros(len(texts))
                max_words = word_counts.max(initial=1)
                for span, shift in (
                    (max_words, 0),
                    (window_words, 0),
                    (window_words, window_words // 2),
                ):
                    window_row, window, window_sizes = _windows(
                        row, position, word_counts, span, shift
                    )
                    window, term, density = _density_entries(
                        window, column, window_sizes
                    )
                    margins = np.bincount(
                        window, density * self.weights[term], len(window_row)
                    )
                    np.maximum.at(max_margins, window_row, margins)
                yield _sigmoid(max_margins + self.bias)

        return apply_text_udf(score_batches, "double")


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of both DataFrames; ``prior`` is the toxic fraction of unlabelled text.

    Texts are sampled by hash, and exact and near duplicates are dropped, so the model does not
    depend on row order and a heavily duplicated text cannot dominate it. Texts without words carry
    no signal and are excluded. If either DataFrame is then empty, or no term is discriminative, the
    model scores every text as the prior. Other columns are ignored.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    limits = {True: training.max_toxic_texts, False: training.max_unlabelled_texts}
    combined_df = _drawn(toxic_df, True, limits[True]).union(
        _drawn(unlabelled_df, False, limits[False])
    )
    sample_df = materialize(
        _drop_near_duplicates(combined_df), "toxicity-sample"
    ).coalesce(_COUNTING_TASKS)

    adjusted_prior = min(prior * training.prior_margin, (1 + prior) / 2)
    terms, z_scores = _select_discriminative_terms(sample_df, adjusted_prior, training)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), _logit(prior))
    toxic_examples, unlabelled_examples = (
        TrainingExamples.of(sample_df.filter(F.col("is_toxic") == label), terms, limit)
        for label, limit in limits.items()
    )
    penalties = training.ridge * (z_scores.max() / z_scores) ** 2
    params = _minimise_risk(
        toxic_examples, unlabelled_examples, adjusted_prior, penalties, training
    )
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


class _DensityVectorizer:
    """Converts texts to a sparse density matrix with one column per term (default: all terms)."""

    def __init__(self, terms: np.ndarray | None = None) -> None:
        self._characters = build_character_roles()
        self._column = None
        if terms is not None:
            self._column = np.full(
                1 << _BUCKET_BITS, -1, np.min_scalar_type(-1 - len(terms))
            )
            self._column[terms] = np.arange(len(terms))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        row, _, column, word_counts = self.uses(texts)
        return _density_entries(row, column, word_counts)

    def uses(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each term occurrence's row, word position and column, and per-row word counts."""
        words = Words(texts, self._characters)
        # Invert whole-word hashes to distinguish them from stems with the same spelling.
        forms = [
            (~words.hashes(), 0),
            *((words.hashes(chars), chars) for chars in _STEM_CHARS),
        ]
        matches = []
        for hashes, chars in forms:
            term = (hashes >> 64 - _BUCKET_BITS).view(np.int64)
            column = term if self._column is None else self._column[term]
            word_indices = np.flatnonzero((column >= 0) & (words.chars >= chars))
            matches.append((word_indices, column[word_indices]))
        word_indices, column = map(np.concatenate, zip(*matches, strict=True))
        row = words.row[word_indices]
        return row, word_indices - offsets(words.per_row)[row], column, words.per_row


def _density_entries(
    row: np.ndarray, column: np.ndarray, word_counts: np.ndarray
) -> tuple:
    """Return each distinct (row, column) pair with its length-normalised term density."""
    cells, counts = np.unique(row << _BUCKET_BITS | column, return_counts=True)
    row, column = np.divmod(cells, 1 << _BUCKET_BITS)
    return row, column, np.sqrt(100 * counts / (word_counts[row] + _PADDING_WORDS))


def _windows(
    row: np.ndarray,
    position: np.ndarray,
    word_counts: np.ndarray,
    span: int,
    shift: int,
) -> tuple:
    """Return each window's row, each occurrence's window index, and each window's word count.

    A partial window at the end of a text counts as full, so a few words cannot inflate its density.
    """
    window_keys, window = np.unique(
        row << 32 | (position + shift) // span, return_inverse=True
    )
    return window_keys >> 32, window, np.minimum(word_counts[window_keys >> 32], span)


def _drawn(df: DataFrame, is_toxic: bool, sample_size: int) -> DataFrame:
    [distinct_count] = df.agg(F.approx_count_distinct("text", 0.02)).first()
    fraction = sample_size / max(distinct_count, 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    labelled_df = df.select(
        text_or_empty().alias("text"), F.lit(is_toxic).alias("is_toxic")
    )
    return labelled_df.filter(uniform_hash < fraction)


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one text per label and shingle MinHash, which near duplicates usually share."""

    def compute_min_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        roles = build_character_roles()
        for batch in batches:
            words = Words(batch["text"], roles)
            starts, shingles = words.shingles(_COPY_SHINGLE_WORDS)
            min_hash = np.zeros(len(batch), np.uint64)
            np.add.at(min_hash, words.row, words.hashes())
            min_hash[words.row[starts]] = shingles
            np.minimum.at(min_hash, words.row[starts], shingles)
            columns = (
                batch["is_toxic"],
                pa.array(min_hash.view(np.int64)),
                batch["text"],
            )
            yield [column.filter(words.per_row > 0) for column in columns]

    hashed_df = map_chunks(
        sample_df, compute_min_hashes, "is_toxic boolean, family long, text string"
    )
    return hashed_df.groupBy("is_toxic", "family").agg(F.min("text").alias("text"))


def _select_discriminative_terms(
    sample_df: DataFrame, prior: float, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that occur mostly in toxic text, with their z-scores."""
    label_counts = dict(sample_df.groupBy("is_toxic").count().collect())
    if len(label_counts) < 2:
        return np.zeros(0, np.int64), np.zeros(0)

    def aggregate_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vectorizer = _DensityVectorizer()
        sums = np.zeros((4, 1 << _BUCKET_BITS))
        for batch in batches:
            row, term, density = vectorizer(batch["text"])
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[row]
            stats = is_toxic, density * is_toxic, density * ~is_toxic, density**2
            for total, stat in zip(sums, stats, strict=True):
                np.add.at(total, term, np.ceil(stat / _SUM_STEP) * _SUM_STEP)
        observed_terms = np.flatnonzero(sums[-1])
        yield [observed_terms, *(total[observed_terms] for total in sums)]

    names = "documents", "toxic", "unlabelled", "squares"
    partials_df = map_chunks(
        sample_df,
        aggregate_term_stats,
        "term long, " + ", ".join(f"{n} double" for n in names),
    )
    toxic_mean = F.col("toxic") / label_counts[True]
    unlabelled_mean = F.col("unlabelled") / label_counts[False]
    std_error = F.sqrt(
        (F.col("squares") + 1) / (label_counts[True] * label_counts[False])
    )
    selected_terms = (
        partials_df.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in names))
        .filter(F.col("documents") >= training.min_term_documents)
        .filter(prior * toxic_mean >= unlabelled_mean / 2)
        .select("term", ((toxic_mean - unlabelled_mean) / std_error).alias("z"))
        .filter(F.col("z") >= training.min_term_z)
        .orderBy(F.desc("z"), "term")
        .toArrow()
    )
    return selected_terms["term"].to_numpy(), selected_terms["z"].to_numpy()


@dataclass(frozen=True)
class TrainingExamples:
    """Term densities of ``size`` training texts, as a sparse matrix in coordinate (COO) format."""

    size: int
    row: np.ndarray
    column: np.ndarray
    density: np.ndarray

    @classmethod
    def of(
        cls, sample_df: DataFrame, terms: np.ndarray, max_texts: int
    ) -> TrainingExamples:
        """Collect the densities of ``terms`` for at most ``max_texts`` texts."""

        def vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            vectorizer = _DensityVectorizer(terms)
            for batch in batches:
                row, *entries = vectorizer(batch["text"])
                row_offsets = offsets(np.bincount(row, minlength=len(batch)))
                yield [
                    batch["family"],
                    *(pa.ListArray.from_arrays(row_offsets, e) for e in entries),
                ]

        features_df = map_chunks(
            sample_df,
            vectorize_batches,
            "family long, columns array<long>, values array<double>",
        )
        _, *entries = features_df.orderBy("family").limit(max_texts).toArrow().columns
        row = np.repeat(np.arange(len(entries[0])), pc.list_value_length(entries[0]))
        return cls(
            len(entries[0]),
            row,
            *(pc.list_flatten(lists).to_numpy() for lists in entries),
        )

    def mean_score(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient; ``params`` holds the weights, then the bias."""
        margins = np.bincount(self.row, self.density * params[self.column], self.size)
        scores = _sigmoid(margins + params[-1])
        margin_grad = scores * (1 - scores) / self.size
        weight_grad = np.bincount(
            self.column, self.density * margin_grad[self.row], len(params) - 1
        )
        return scores.mean(), np.append(weight_grad, margin_grad.sum())


def non_negative_risk(
    toxic: TrainingExamples,
    unlabelled: TrainingExamples,
    prior: float,
    params: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the sigmoid-loss risk, with its clean-text term clamped at zero, and its gradient."""
    toxic_mean, toxic_grad = toxic.mean_score(params)
    unlabelled_mean, unlabelled_grad = unlabelled.mean_score(params)
    risk = prior * (1 - toxic_mean)
    gradient = -prior * toxic_grad
    if (clean_risk := unlabelled_mean - prior * toxic_mean) > 0:
        return risk + clean_risk, gradient + unlabelled_grad - prior * toxic_grad
    return risk, gradient


def _minimise_risk(
    toxic: TrainingExamples,
    unlabelled: TrainingExamples,
    prior: float,
    penalties: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative risk plus a ridge penalty with Adam, clipping weights at zero."""
    params = np.append(np.zeros(len(penalties)), _logit(prior))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, training.steps + 1):
        _, gradient = non_negative_risk(toxic, unlabelled, prior, params)
        gradient += np.append(penalties * params[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9
        params -= training.step_size * first_moment / (1 - 0.9**step) / scale
        params[:-1] = params[:-1].clip(min=0)
    return params
