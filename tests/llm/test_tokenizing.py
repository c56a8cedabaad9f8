import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_texts,
    random_text,
    collect_sorted,
)
from wattcurve.llm.byte_pairs import Vocabulary
from wattcurve.llm.lexicon import Lexicon, compile_lexicon
from wattcurve.llm.queries import TOKENIZER_FILE
from wattcurve.llm.tokenizing import CorpusTokenizer, word_counts
from wattcurve.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return CorpusTokenizer.compiled_for(edge_case_documents(spark), path)


def reference_token_ids(reference_tokenizer, texts):
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


def edge_case_tokenizer_texts():
    rng = random.Random(9)
    fragments = [
        *"''' \n\t\r\x1c\x85\xa0\u3000stmdS1²!é😀中\x00",
        "  ",
        "re",
        "ve",
        "ll",
        " the",
    ]
    fragments += ["<|endoftext|>", "<|endoftext|", "e\u0301"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    code_points = [code for code in range(0, 0x32400, 7) if not 0xD800 <= code < 0xE000]
    texts.append("".join(f"{chr(code)}'s1{chr(code)} " for code in code_points))
    texts += [char * length for char in "a =" for length in (47, 48, 49, 50, 1001)]
    return [*texts, random_text(1, 3000), random_text(2, 10_000).replace(" ", "")]


@pytest.mark.parametrize("lexicon_words", [0, 300, 65_536])
def test_encode_matches_reference_tokenizer_for_any_lexicon_size(
    spark, path, library, lexicon_words
):
    texts = edge_case_tokenizer_texts()
    df = make_documents(spark, texts)
    rows = collect_sorted(
        CorpusTokenizer.compiled_for(df, path, lexicon_words).encode(df, True)
    )
    assert [row["token_ids"] for row in rows] == reference_token_ids(library, texts)
    assert [row["decoded"] for row in rows] == texts


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, tokenizer, library
):
    rng = random.Random(10)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 50_257, 99_999], k=8) for _ in range(2000)
    ]
    rows = enumerate([*id_sequences, [], None, [None, -1, 64]])
    decoded_df = tokenizer.decode(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    )
    expected = library.decode_batch(id_sequences, skip_special_tokens=False)
    assert [row["text"] for row in collect_sorted(decoded_df)] == [
        *expected,
        "",
        "",
        "a",
    ]


def build_lexicon(tmp_path, ids_by_word):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(ids_by_word))
    return Lexicon(str(tmp_path / "lexicon"))


def test_lexicon_lookup_matches_only_compiled_words(tmp_path):
    rng = random.Random(11)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(3000)}
    )
    ids_by_word = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    actual = (
        build_lexicon(tmp_path, ids_by_word)
        .look_up(pa.array([b"", *words]))
        .to_pylist()
    )
    assert actual == [list(ids_by_word.get(word, ())) for word in [b"", *words]]


def test_lexicon_shares_suffix_states(tmp_path):
    stems = {b"b": 1, b"c": 2, b"d": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    ids_by_word = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    expected_states = "stem", "ing or ed", "ng", "g", "d", "the end", "nothing"
    assert build_lexicon(tmp_path, ids_by_word).states == len(expected_states)


def test_counts_words_across_documents(spark, tokenizer):
    counts_df = word_counts(
        make_documents(spark, ["a b b", "a's b", "x" * 49]), tokenizer.vocabulary
    )
    assert {bytes(word): n for word, n in counts_df.collect()} == {
        b"a": 2,
        b" b": 3,
        b"'s": 1,
    }


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_documents(spark, tokenizer, library):
    rows = collect_sorted(tokenizer.encode(edge_case_documents(spark)))
    texts = dict(edge_case_texts())
    expected = reference_token_ids(
        library, [texts[row["doc_id"]] or "" for row in rows]
    )
    assert len(rows) == 8 and [row["token_ids"] for row in rows] == expected
