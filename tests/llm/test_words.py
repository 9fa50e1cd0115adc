import re
from itertools import product

from hypothesis import example, given, settings
from hypothesis import strategies as st

from coursepulse.llm.string_tiling import window_hashes
from coursepulse.llm.words import build_character_role_table, split_words

CHARACTER_ROLES = build_character_role_table()
CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = re.compile(rf"[^\W_{CJK_RANGES}]+|[{CJK_RANGES}]")


@settings(max_examples=500, deadline=None, database=None)
@given(st.text() | st.text("aAbİi1 _-\n\x00語の😀"))
@example("")
def test_split_words_matches_regex_reference(text):
    matches = list(WORD_PATTERN.finditer(text.replace("İ", "I").lower()))
    hashes, starts, ends = (
        column.tolist() for column in split_words(text, CHARACTER_ROLES)
    )
    assert list(zip(starts, ends)) == [match.span() for match in matches]
    words = [match[0] for match in matches]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_window_hashes_do_not_collide_for_phrases_with_same_letters():
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("ab", repeat=length)
    ]
    phrases = [" ".join(phrase) for phrase in product(words, repeat=4)]
    phrase_hashes = window_hashes(
        split_words(" ".join(phrases), CHARACTER_ROLES).hashes, 4
    )[::4]
    assert len(set(phrase_hashes.tolist())) == len(phrases)
