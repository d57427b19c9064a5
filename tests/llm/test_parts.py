"""Words of a text, with and without the pattern for ASCII."""

from hypothesis import given
from hypothesis import strategies as st

from chainframe.llm.parts import SPLIT, words_of


@given(st.text(st.sampled_from([*map(chr, range(128)), "é", "漢", " ", "\u0085", "²"]), min_size=1) | st.text(st.sampled_from(" 'stdrelvm09aA\n\x1c."), min_size=1))
def test_words_are_those_of_the_split_pattern(text):
    assert words_of(text) == SPLIT.findall(text)
