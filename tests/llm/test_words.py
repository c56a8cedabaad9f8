import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattcurve.llm.words import Words, build_character_roles

CHAR_CLASSES = build_character_roles()
UNSPACED_SCRIPT_CHARS = "山川かカก\U00020000"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(f"aBñ7한 \n.。😀{UNSPACED_SCRIPT_CHARS}", max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_word_spans_match_regex_and_hashes_match_only_for_equal_words(texts):
    expected = [
        (row, match.start(), match[0])
        for row, text in enumerate(texts)
        for match in re.finditer(f"[{UNSPACED_SCRIPT_CHARS}]|[abñ7한]+", text.lower())
    ]
    words = Words(pa.array(texts), CHAR_CLASSES)

    spans = zip(
        words.row.tolist(), words.start.tolist(), words.chars.tolist(), strict=True
    )
    assert list(spans) == [(row, start, len(word)) for row, start, word in expected]
    tokens = [word for _, _, word in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
