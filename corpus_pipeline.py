"""Corpus pipeline: toxicity filtering, line dedup, near-dedup, decontamination, BPE tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns, regardless of
column names.

In every stage, text is never truncated, null text is treated as empty, and empty input produces
empty output. Duplicate rows are treated identically until near-dedup keeps one of them, ties are
broken by the smallest id, and nulls in other columns pass through.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattcurve.llm import decontamination, line_dedup, queries, simhash
from wattcurve.llm.corpus import read_table
from wattcurve.session import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all if there are no confirmed toxic examples."""
    model = queries.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < queries.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first, and drop documents that become blank.

    ``n_chars`` is updated for shortened text. Documents that were already null or blank are kept.
    """
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Documents without words form one cluster."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaked_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    steps = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
