import math
import random
import re
import time
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm.license_scan import (
    MatchTolerance,
    inverse_document_frequencies,
    rare_bigram_positions,
    scan_licenses,
)
from wattcurve.llm.license_templates import (
    BASE_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)

NOTICE_TEXT_BY_LABEL = {
    template.label: re.sub("[{}]", "", template.text) for template in NOTICES
}


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def best_scores_by_brute_force(texts, templates, tolerance=MatchTolerance()):
    """Return each template's best passing score per text, trying every offset without an index."""
    tokenized = list(map(plain_words, texts))
    scores_by_text = [{} for _ in texts]
    for template_id, template in enumerate(templates):
        template_words = plain_words(template.text)
        phrases = [
            plain_words(phrase) for phrase in re.findall(r"\{([^}]*)", template.text)
        ]
        slack = math.ceil(
            tolerance.slack_per_word * (len(template_words) - sum(map(len, phrases)))
        )
        doc_freq = {
            word: sum(word in words for words in tokenized) for word in template_words
        }
        idf = {
            word: math.log(1 + (len(tokenized) + 1) / (count + 1))
            for word, count in doc_freq.items()
        }
        weights = [
            (bigram, idf[bigram[0]] + idf[bigram[1]])
            for bigram in pairwise(template_words)
        ]
        for best_scores, words in zip(scores_by_text, tokenized):
            for start in range(-len(template_words), len(words)):
                window = words[
                    max(start - slack, 0) : start + len(template_words) + slack
                ]
                if all(
                    f" {' '.join(phrase)} " in f" {' '.join(window)} "
                    for phrase in phrases
                ):
                    matched_weight = sum(
                        weight
                        for bigram, weight in weights
                        if bigram in pairwise(window)
                    )
                    score = matched_weight / sum(weight for _, weight in weights)
                    if score >= tolerance.min_score:
                        best_scores[template_id] = max(
                            score, best_scores.get(template_id, 0)
                        )
    return scores_by_text


def scan_matches(spark, texts, *options):
    return [
        row["matches"]
        for row in collect_sorted(scan_licenses(make_documents(spark, texts), *options))
    ]


def scan_labels(spark, texts, *options):
    return [
        {match["label"] for match in matches}
        for matches in scan_matches(spark, texts, *options)
    ]


def test_edited_notice_scores_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(150):
        words = rng.choice(list(NOTICE_TEXT_BY_LABEL.values())).split()
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["acme"], k=rng.randint(0, 1)
            )
        prefix = random_text(seed, rng.choice([0, 30]))
        suffix = random_text(-seed, rng.choice([0, 9]))
        texts.append(" ".join([prefix, *words, suffix]))

    expected = best_scores_by_brute_force(texts, NOTICES)
    assert 40 < sum(map(bool, expected)) < 130
    for matches, expected_scores in zip(
        scan_matches(spark, texts, NOTICES), expected, strict=True
    ):
        assert len(matches) == len(expected_scores)
        assert {
            match["template"]: match["score"] for match in matches
        } == pytest.approx(expected_scores, abs=1e-3)


def test_license_names_match_at_exact_word_offsets(spark):
    rng = random.Random(2)
    vocab = (
        "GNU general-Public license\tLicense cc CC_BY by mit MİT apache écc 0".split(
            " "
        )
    )
    texts = [" ".join(rng.choices(vocab, k=rng.randint(0, 300))) for _ in range(60)]
    names = [plain_words(name.text) for name in BASE_NAMES]
    for text, matches in zip(
        texts, scan_matches(spark, texts, BASE_NAMES), strict=True
    ):
        words = plain_words(text)
        assert [
            (match["template"], match["start"], match["score"]) for match in matches
        ] == [
            (template_id, start, 1.0)
            for template_id, name in enumerate(names)
            for start in range(len(words))
            if words[start : start + len(name)] == name
        ]


def test_every_template_matches_its_own_text_in_source_comment(spark):
    texts = [
        "/*\n * " + "\n * ".join(template.text.upper().split())
        for template in TEMPLATES
    ]
    for template_id, matches in enumerate(scan_matches(spark, texts)):
        assert (
            dict(
                template=template_id,
                start=0,
                label=TEMPLATES[template_id].label,
                score=1,
            )
            in matches
        )


def test_notice_match_requires_key_phrases_and_min_score(spark):
    texts = [
        NOTICE_TEXT_BY_LABEL["mit"].replace(
            "this\n        software", "the Acme rocket toolkit"
        ),
        NOTICE_TEXT_BY_LABEL["mit"].replace("hereby granted", "not granted"),
        "Permission is hereby granted, free of charge, to park here without restriction.",
        NOTICE_TEXT_BY_LABEL["gpl-3.0"].replace("GNU General", "GNU Lesser General"),
        NOTICE_TEXT_BY_LABEL["gpl-2.0"],
        "Licensed under CC BY-NC 4.0. Sent by cc to a general public that has no license.",
    ]
    expected = [
        {"mit"},
        set(),
        set(),
        {"lgpl"},
        {"gpl", "gpl-2.0"},
        {"cc-by", "cc-by-nc"},
    ]
    assert scan_labels(spark, texts) == expected


def test_matches_abbreviations_and_british_spellings_without_false_positives(spark):
    expected = {
        "Published under the MIT Licence.": {"mit"},
        "GNU General Public Licence v3.0 or later": {"gpl", "gpl-3.0"},
        "Use it under the GNU GPLv2, or the 3-clause BSD terms.": {
            "gpl-2.0",
            "bsd-3-clause",
        },
        "GNU Lesser General Public License v3": {"lgpl"},
        "Map data: Open Database License (ODbL)": {"odbl"},
        "The server side of a business needs an open database, BSD and a driving licence.": set(),
    }
    assert scan_labels(spark, list(expected)) == list(expected.values())


def test_corpus_idf_determines_indexed_words(spark):
    words = "you may freely sublicense this work".split()
    corpus = make_documents(
        spark, ["This work, this WORK!", "you may work", "you may", "freely", None]
    )
    idf = inverse_document_frequencies(corpus, set(words))
    assert (idf["sublicense"], idf["this"], idf["work"]) == (1946, 1386, 1099)
    assert {words[pos] for pos in rare_bigram_positions(words, idf, 0.8)} == {
        "freely",
        "sublicense",
    }
    assert len(set(rare_bigram_positions(words, idf, 0.1))) == len(words)


def test_custom_templates_replace_defaults(spark):
    custom_templates = [
        LicenseTemplate("intern", "Nur für den {internen Gebrauch} bestimmt")
    ]
    texts = ["nur für den internen Gebrauch bestimmt", "MIT License"]
    assert scan_labels(spark, texts, custom_templates) == [{"intern"}, set()]
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents(spark, texts), [LicenseTemplate("short", "{GPL}")])


def test_scans_dense_matches_in_linear_time(spark):
    start_time = time.monotonic()
    [matches] = scan_matches(spark, ["cc by " * 150_000])
    assert len(matches) == 150_000 and time.monotonic() - start_time < 60


def test_edge_case_rows(spark):
    rows = collect_sorted(scan_licenses(edge_case_documents(spark)))
    texts = sorted(edge_case_texts(), key=lambda pair: pair[0] or 0)
    assert [tuple(row.values()) for row in rows] == [
        (n, len(plain_words(t)), []) for n, t in texts
    ]
    assert scan_labels(spark, [(1, "MIT license"), (1, "MIT license")]) == [
        {"mit"},
        {"mit"},
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_scan_avoids_shuffle_and_tokenizes_once(spark, tiny_dir):
    scan_df = scan_licenses(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan and "from_json" not in plan and plan.count("split(") == 1
    )
