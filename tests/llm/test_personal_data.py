"""All addresses and numbers in this file are synthetic test data."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents, edge_case_documents, collect_sorted
from wattcurve.llm.deobfuscation import EditedText
from wattcurve.llm.personal_data import find_personal_data

OBFUSCATED_PII = [
    ("email", "jane at example dot it"),
    ("email", "jane&#64;example&#x2E;com"),
    ("phone", "plus four nine three oh five five five oh one two"),
    ("email", "jane [at] example [dot] org"),
    ("email", "jane(AT)mail.example.com"),
    ("email", "jane dot roe at mail dot example dot com"),
    ("email", "jane @ example.com"),
    ("email", "jаne@exаmple.cоm"),
    ("email", "ja\u200bne＠example。com"),
    ("email", "jane AT example.com"),
    ("email", "juana arroba example punto com"),
    ("email", "jeanne (arobase) example (point) org"),
    ("email", "jana at example Punkt net"),
    ("ip", "uno nueve dos punto cero punto dos punto 7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("card", "four one one one " + "one-" * 11 + "one"),
    ("card", "４１１１\u00a0１１１１\u2011١١١١ 1111"),
    ("phone", "plus one 555 zero one zero 0199"),
    ("phone", "+49 drei null FÜNF fünf fünf null eins neun"),
]
NON_PII_TEXTS = [
    "Find us at booking dot com",
    "Oh, look at that dot it is red",
    "Look at the dot in the middle, or at example.com; one or two of us meet at five.",
    "Two plus two is four (at least), un deux trois. Привет, мир!",
    "SEE US AT EXAMPLE.COM, at one point two miles off, or look at the point in time.",
]


def plain_spans(text):
    def extract_digits(candidate):
        return re.sub("[^0-9]", "", candidate)

    def is_valid_card(candidate):
        number = extract_digits(candidate)
        luhn_terms = (
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(number))
        )
        return 12 <= len(number) <= 19 and sum(map(int, "".join(luhn_terms))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row, disguised):
    return [
        (s["kind"], s["start"], s["end"])
        for s in row["spans"]
        if s["disguised"] == disguised
    ]


def test_unobfuscated_spans_match_reference(spark):
    rng = random.Random(8)
    parts = [*"0129...@@++- (é😀_", "255", "256", "0000", "4111", "ab", "c.d", "1.2"]
    texts = ["".join(rng.choices(parts, k=50)) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "4111 1111-1111 1111", "0" * 12, "1.2.3.256.1.2.3.4"]
    rows = collect_sorted(find_personal_data(make_documents(spark, texts)))
    assert [get_spans(row, disguised=False) for row in rows] == list(
        map(plain_spans, texts)
    )


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        f"😀 İ\u200b two three, see {obfuscated}, thanks"
        for _, obfuscated in OBFUSCATED_PII
    ]
    texts += NON_PII_TEXTS
    return list(
        zip(
            texts,
            collect_sorted(
                find_personal_data(make_documents(spark, texts), redact=True)
            ),
        )
    )


@pytest.mark.parametrize("case", range(len(OBFUSCATED_PII)))
def test_obfuscated_pii_maps_to_source_offsets(results, case):
    text, row = results[case]
    assert [(k, text[start:end]) for k, start, end in get_spans(row, True)] == [
        OBFUSCATED_PII[case]
    ]
    assert (
        row["text"] == f"😀 İ\u200b two three, see [{OBFUSCATED_PII[case][0]}], thanks"
    )


def test_non_pii_text_is_unchanged(results):
    actual = [(row["spans"], row["text"]) for _, row in results[len(OBFUSCATED_PII) :]]
    assert actual == [([], text) for text in NON_PII_TEXTS]


@given(
    st.lists(st.tuples(st.text("ab", max_size=3), st.integers(1, 4), st.integers(0, 3)))
)
def test_every_character_maps_to_its_source_span(segments):
    source, edits, expected_spans = "", [], []
    for unchanged, old_length, new_length in segments:
        expected_spans += [
            (pos, pos + 1) for pos in range(len(source), len(source) + len(unchanged))
        ]
        source += unchanged + "x" * old_length
        edits.append((len(source) - old_length, len(source), "y" * new_length))
        expected_spans += [edits[-1][:2]] * new_length
    edited = EditedText(source, edits)
    assert [
        edited.source_span(pos, pos + 1) for pos in range(len(edited.text))
    ] == expected_spans


def test_long_non_matching_runs_avoid_catastrophic_backtracking(spark):
    fragments = "a", "1", " ", "one ", "a.", "a at ", "[", "+1"
    texts = [fragment * 100_000 + "! dot 0.0.0." + "0" * 5000 for fragment in fragments]
    rows = collect_sorted(find_personal_data(make_documents(spark, texts)))
    assert [[span["kind"] for span in row["spans"]] for row in rows] == [["ip"]] * len(
        fragments
    )


def test_edge_case_rows(spark):
    assert [
        row["spans"]
        for row in collect_sorted(find_personal_data(edge_case_documents(spark)))
    ] == [[]] * 8
