"""Secret scanning that classifies each candidate by how many owners in the corpus share it.

A key copied from documentation appears under many owners, while a leaked key belongs to a single
owner, however many of that owner's repositories contain it. Values are hashed during extraction,
so no plaintext secret is shuffled, stored or returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.llm.corpus import DOCUMENT_KEY_COL, document_key
from wattcurve.llm.expressions import bind, text_or_empty
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule: a match of ``pattern`` that ends in a value of at least ``min_chars``.

    If ``may_be_digest`` is set, the value counts as a secret only when a secret keyword precedes it.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_chars: int = 0
    may_be_digest: bool = False


# Matches of these rules are always reported.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}", may_be_digest=True),
)
# These rules are prone to false positives, so their matches are reported only if classified as live.
LOOSE_RULES = (
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", value_group=1),
    Rule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]++",
    ),
)
RULES = BASE_RULES + LOOSE_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

VERDICTS = "live", "shared", "example", "placeholder", "digest"
LIVE, SHARED, EXAMPLE, PLACEHOLDER, DIGEST = VERDICTS

# Common markers of placeholder values.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx"
)
# Keywords that typically appear shortly before a real secret.
_SECRET_KEYWORD_PATTERN = r"(?i)auth|bearer|credential|key|pass|secret|token"
_CONTEXT_CHARS = 40
_MIN_DISTINCT_CHARS = 5
# A value without a digit needs more entropy than ordinary words have.
_MIN_ALPHA_ENTROPY_BITS = 60


@dataclass(frozen=True)
class OwnershipThresholds:
    """Owner and repository count thresholds for classifying a value as an example or as live."""

    max_live_owners: int = 1
    min_example_owners: int = 3
    min_example_repositories: int = 5


def scan_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Scan each document for secrets and return ``doc_id``, ``spans`` and a count per verdict.

    ``spans`` holds (kind, start, end) in code points, end exclusive, ordered by start and then by
    rule. It contains each full match of a base rule, plus a span of kind ``live`` for every
    plausible secret that belongs to one owner. The counts are of values, grouped by the verdicts of
    :func:`classify_candidates`.

    Returns one row per input row. Null and empty texts have no spans, and texts are never
    truncated. Duplicate rows count once and get the same result, other columns are ignored,
    and an empty input gives an empty result.
    """
    keyed_df = _with_document_key(documents, repository, owner)
    verdict = F.col("verdict")

    def build_span(start_col: str, rule_index: Column, kind: Column) -> Column:
        return F.struct(
            F.col(start_col).alias("start"),
            rule_index.alias("rule"),
            kind.alias("kind"),
            "end",
        )

    base_span = F.when(
        F.col("kind").isin(*BASE_KINDS),
        build_span("start", F.col("rule"), F.col("kind")),
    )
    live_span = F.when(
        verdict == LIVE, build_span("value_start", F.lit(len(RULES)), F.lit(LIVE))
    )
    findings_df = (
        _assign_verdicts(keyed_df, thresholds)
        .groupBy(DOCUMENT_KEY_COL)
        .agg(
            F.sort_array(
                F.concat(F.collect_list(base_span), F.collect_set(live_span))
            ).alias("spans"),
            F.collect_set(F.struct("value_start", "end", verdict))["verdict"].alias(
                "verdicts"
            ),
        )
    )

    def count_verdict(name: str) -> Column:
        verdict_count = F.array_size(F.filter("verdicts", lambda x: x == name))
        return F.coalesce(verdict_count, F.lit(0)).cast("long").alias(f"n_{name}")

    def to_output_span(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return keyed_df.join(findings_df, DOCUMENT_KEY_COL, "left").select(
        "doc_id",
        F.coalesce(F.transform("spans", to_output_span), F.array()).alias("spans"),
        *map(count_verdict, VERDICTS),
    )


def classify_candidates(
    documents: DataFrame,
    repository: str,
    owner: str,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return one row per candidate: offsets, ``value_sha256``, ownership counts and ``verdict``.

    The verdict is the first that applies: ``example`` (enough owners and repositories have the
    value), ``placeholder`` (low entropy or a placeholder marker), ``digest`` (hex digits with no
    preceding secret keyword, such as a commit hash), ``live`` (few enough owners), ``shared``.
    ``repository`` and ``owner`` are column names. Null counts as one repository or owner like any
    other, and repositories with the same name under different owners are distinct.
    """
    return _assign_verdicts(
        _with_document_key(documents, repository, owner), thresholds
    ).select(
        F.col(DOCUMENT_KEY_COL)["doc_id"].alias("doc_id"),
        *("kind", "start", "value_start", "end", "value_sha256"),
        *("n_repositories", "n_owners", "verdict"),
    )


def _with_document_key(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    normalized_df = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
    )
    return normalized_df.select(document_key("repository", "owner"), "*")


def _is_plausible_secret(value: Column) -> Column:
    distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    is_random = value.rlike("[0-9]") | (
        F.length(value) * F.log2(distinct_chars) >= _MIN_ALPHA_ENTROPY_BITS
    )
    return (
        (distinct_chars >= _MIN_DISTINCT_CHARS)
        & is_random
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _rule_matches(rule_index: int, rule: Rule) -> Column:
    """Return the rule's matches in ``text``; ``advance`` is the distance between match ends."""

    def describe_match(match: Column, gap: Column) -> Column:
        context = F.right(gap, F.lit(_CONTEXT_CHARS))

        def build_match_struct(value: Column) -> Column:
            is_digest = F.lit(rule.may_be_digest) & ~context.rlike(
                _SECRET_KEYWORD_PATTERN
            )
            return F.struct(
                F.lit(rule_index).alias("rule"),
                F.lit(rule.kind).alias("kind"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(match).alias("match_chars"),
                F.length(value).alias("value_chars"),
                (F.length(value) >= rule.min_chars).alias("passes"),
                F.sha2(value, 256).alias("value_sha256"),
                _is_plausible_secret(value).alias("looks_real"),
                is_digest.alias("is_digest"),
            )

        if not rule.value_group:
            return build_match_struct(match)
        # Append "@" because a pattern may look ahead for one that is not part of its match.
        padded = F.concat(match, F.lit("@"))
        return bind(
            F.regexp_extract(padded, rule.pattern, rule.value_group), build_match_struct
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        return F.when(F.size(matches) > 0, F.zip_with(matches, gaps, describe_match))

    return bind(F.regexp_extract_all("text", F.lit(rule.pattern), 0), zip_with_gaps)


def _extract_candidates(keyed_df: DataFrame) -> DataFrame:
    matches_by_rule = F.array(
        *(_rule_matches(rule_index, rule) for rule_index, rule in enumerate(RULES))
    )
    indexed_matches = F.posexplode(F.flatten(F.array_compact(matches_by_rule))).alias(
        "order", "match"
    )
    matches_df = (
        keyed_df.select(DOCUMENT_KEY_COL, "repository", "owner", indexed_matches)
        .select(DOCUMENT_KEY_COL, "repository", "owner", "order", "match.*")
        .dropDuplicates([DOCUMENT_KEY_COL, "order"])
    )
    cumulative_window = Window.partitionBy(DOCUMENT_KEY_COL, "rule").orderBy("order")
    end = F.col("end")
    return (
        matches_df.withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("passes")
        .withColumn("start", end - F.col("match_chars"))
        .withColumn("value_start", end - F.col("value_chars"))
        .drop("order", "advance", "passes", "match_chars", "value_chars")
    )


def _assign_verdicts(keyed_df: DataFrame, thresholds: OwnershipThresholds) -> DataFrame:
    candidates_df = materialize(_extract_candidates(keyed_df), "secret-candidates")
    ownership_df = (
        candidates_df.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    n_owners = F.col("n_owners")
    is_widely_copied = (n_owners >= thresholds.min_example_owners) & (
        F.col("n_repositories") >= thresholds.min_example_repositories
    )
    verdict = (
        F.when(is_widely_copied, EXAMPLE)
        .when(~F.col("looks_real"), PLACEHOLDER)
        .when(F.col("is_digest"), DIGEST)
        .when(n_owners <= thresholds.max_live_owners, LIVE)
        .otherwise(SHARED)
    )
    return skew_safe_join(
        candidates_df, ownership_df, ["value_sha256"], DOCUMENT_KEY_COL
    ).withColumn("verdict", verdict)
