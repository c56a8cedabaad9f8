"""Jobs that run each corpus operator on the full tables in a data directory with standard settings."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.llm import (
    decontamination,
    license_scan,
    line_dedup,
    page_differencing,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    spelling,
    toxicity,
    whitening,
)
from wattcurve.llm.corpus import read_table
from wattcurve.llm.expressions import format_spans
from wattcurve.llm.license_templates import BASE_NAMES
from wattcurve.llm.tokenizing import CorpusTokenizer
from wattcurve.session import materialize

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of texts and labels from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    scores = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long runs of lines that occur earlier in the corpus from each document."""
    deduplicated = line_dedup.remove_repeated_runs(
        read_table(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed, "removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(documents, shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a separate repository owned by its source."""
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(documents, repository="doc_id", owner="source")
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.BASE_KINDS)
    )
    result_cols = scanned.drop("doc_id", "spans").columns
    return scanned.select(
        "doc_id", *_span_summary(base_spans, secret_scan.BASE_KINDS), *result_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and max similarity."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.leaks_per_document(*tables).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(F.array_compact("leaks.item_id"))).alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = page_differencing.extract_main_text(read_table(spark, data_dir, "pages"))
    char_count = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", char_count, "n_shared_lines")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using ``source`` as the host."""
    documents = read_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(documents, host="source").drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect plain and obfuscated PII in each document."""
    scanned = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    n_obfuscated = (
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised")
    )
    has_pii = (F.size("spans") > 0).alias("has_personal_data")
    return scanned.select(
        "doc_id",
        *_span_summary(plain_spans, personal_data.KINDS),
        n_obfuscated,
        has_pii,
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, top score and positions of the four most common names."""
    scanned = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(BASE_NAMES))

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(license_matches.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to its more common spelling, if any."""
    words = spelling.extract_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.vocabulary(words))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top eight principal components."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(embeddings)
    return explode_components(
        model.apply(embeddings).select("vec_id", "whitened"), model
    )


def explode_components(whitened: DataFrame, model: whitening.Whitening) -> DataFrame:
    """Return one row per vector and component, with explained variance and overall whitening error."""
    whitened = materialize(whitened, "whitened")
    coordinates = whitened.select(
        "*", F.posexplode("whitened").alias("index", "coordinate")
    )
    return coordinates.select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        *whitened.drop("vec_id", "whitened").columns,
        F.col("coordinate").alias("whitened"),
        F.lit(model.explained)[F.col("index")].alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train on the documents that are not held out.

    Only toxic labels produce labelled examples; the rest are used only to estimate the class prior.
    Null labels are ignored, and a document with multiple labels is toxic if any of them is positive.
    """
    by_document = labels.filter(~_is_held_out()).groupBy("doc_id")
    document_labels = by_document.agg(F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
    prior = document_labels.agg(F.avg(F.col("is_toxic").cast("int"))).first()[0] or 0.0
    unlabelled = documents.select("doc_id", "text").filter(~_is_held_out())
    toxic_ids = materialize(
        document_labels.filter("is_toxic").select("doc_id"), "confirmed-toxic"
    )
    positives = materialize(
        unlabelled.join(toxic_ids, "doc_id", "left_semi"), "toxic-texts"
    )
    return toxicity.train(positives, unlabelled, prior)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token ids, counts and digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = CorpusTokenizer.compiled_for(documents, path).encode(
        documents, round_trip=True
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _span_summary(base_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans formatted as text."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        deduplicated_lines,
        near_duplicate_groups,
        secret_spans,
        benchmark_leaks,
        main_texts,
        token_digests,
        quality_verdicts,
        personal_data_spans,
        license_labels,
        spelling_variants,
        whitened_embeddings,
    )
}
