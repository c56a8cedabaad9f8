"""All keys, tokens and passwords in this file are synthetic test data."""

import random
import re

from tests.llm.corpora import make_documents, edge_case_documents, collect_sorted
from wattcurve.llm.secret_scan import BASE_KINDS, classify_candidates, scan_secrets

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def plain_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    for rule_index, (pattern, min_length) in enumerate(
        [("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24)], 1
    ):
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), rule_index, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [
        (BASE_KINDS[rule_index], start, end) for start, rule_index, end in sorted(spans)
    ]


def scan_and_collect(df):
    return collect_sorted(scan_secrets(df, repository="doc_id", owner="source"))


def get_spans(row, kinds):
    return [tuple(span.values()) for span in row["spans"] if span["kind"] in kinds]


def test_base_spans_match_reference(spark):
    rng = random.Random(4)
    parts = [
        *("Token", "api_key", "APIKEY", "passwd", "secret", "ſecret", "to\u212aen"),
        *(
            "=",
            ": ",
            " = ",
            '"',
            "'",
            " ",
            "\n",
            "😀",
            "é",
            "AKIA",
            "Q7" * 8,
            "ab12" * 3,
            "xyz",
        ),
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    texts += [
        "token: token: abcdefgh",
        "AKIA" + "1" * 24,
        "f" * 23,
        "😀 secret=" + "a1" * 12,
    ]
    rows = scan_and_collect(make_documents(spark, texts))
    assert [get_spans(row, BASE_KINDS) for row in rows] == list(map(plain_spans, texts))
    assert {span["kind"] for row in rows for span in row["spans"]} == {
        *BASE_KINDS,
        "live",
    }


def test_owner_count_distinguishes_examples_from_live_secrets(spark, no_broadcasts):
    cases = [
        *(("token=k3y0fth3manual", f"owner{n % 7}") for n in range(300)),
        *[("password: own3d9by1", "one")] * 40,
        *(("secret=pa55ed4round", owner) for owner in ("one", "two")),
        ("api_key=your_key_123", "one"),
    ]
    df = make_documents(spark, *zip(*cases, strict=True))
    rows = collect_sorted(classify_candidates(df, repository="doc_id", owner="source"))
    assert [
        (row["verdict"], row["n_owners"], row["n_repositories"]) for row in rows
    ] == [
        *[("example", 7, 300)] * 300,
        *[("live", 1, 40)] * 40,
        *[("shared", 2, 2)] * 2,
        ("placeholder", 1, 1),
    ]


def test_verdicts_match_reference_owner_and_repository_counts(spark):
    rng = random.Random(8)
    cases = [
        (f"v4lue{int(rng.expovariate(0.03))}", rng.choice("aaaabcd"))
        for _ in range(300)
    ]
    df = make_documents(
        spark, [f"token={value}" for value, _ in cases], [owner for _, owner in cases]
    )

    def get_expected_verdict(value: str) -> str:
        owners = [owner for candidate, owner in cases if candidate == value]
        if len(set(owners)) >= 3 and len(owners) >= 5:
            return "example"
        return "live" if len(set(owners)) == 1 else "shared"

    actual = [
        row["verdict"]
        for row in collect_sorted(classify_candidates(df, "doc_id", "source"))
    ]
    assert (
        actual == [get_expected_verdict(value) for value, _ in cases]
        and len(set(actual)) == 3
    )


def test_classifies_candidates_by_entropy_and_preceding_context(spark):
    cases = {
        "password=CorrectHorseBatteryStaple": "live",
        "token: authentication": "placeholder",
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567": "digest",
        "Our signing key is fedcba9876543210fedcba9876543210": "live",
        f"db://{'u' * 300}:{'pw1x2' * 100}@host": "live",
    }
    adversarial_text = "://a:" * 100_000 + " ://" + "u:" * 200_000
    rows = collect_sorted(
        classify_candidates(
            make_documents(spark, [*cases, adversarial_text]), "doc_id", "source"
        )
    )
    assert [row["verdict"] for row in rows] == list(cases.values())


def test_heuristic_candidates_add_spans_only_when_live(spark):
    live_key = "Zx81kQp0Lm42VbN7tYr5Ew93Hs"
    example_key = "Ab12Cd34Ef56Gh78Ij90Kl12Mn"
    texts = [f"é {live_key} {example_key} db://me:s3cr3tpw9@host", *[example_key] * 5]
    first, *others = scan_and_collect(make_documents(spark, texts, list("abcdef")))
    assert [texts[0][start:end] for _, start, end in get_spans(first, ["live"])] == [
        live_key,
        "s3cr3tpw9",
    ]
    assert (first["n_live"], first["n_example"]) == (2, 1)
    assert not any(row["spans"] for row in others)


def test_scans_duplicate_long_documents_with_many_secrets(spark):
    text = "".join(f"é token=v{n:06d}\n" for n in range(30_000)) + "x" * 500_000
    first, second = scan_and_collect(make_documents(spark, [(1, text), (1, text)]))
    assert get_spans(first, BASE_KINDS) == plain_spans(text)
    assert first == second


def test_edge_case_rows(spark):
    rows = scan_and_collect(edge_case_documents(spark))
    assert [(row["spans"], row["n_live"]) for row in rows] == [([], 0)] * 8
    null_owner_df = make_documents(
        spark, [(None, "token=n0b0dys1"), (None, "nothing")], [None, None]
    )
    assert sorted(row["n_live"] for row in scan_and_collect(null_owner_df)) == [0, 1]
