import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    WHITESPACE_WORD_PATTERN,
    words_of,
)
from trefoil.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    TokenizedTexts,
    block_ranges,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB z9_.\t\n\x00é 日😀", max_size=40), max_size=8
)


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (WHITESPACE_TABLE, WHITESPACE_WORD_PATTERN),
        (ALPHANUMERIC_TABLE, ALPHANUMERIC_WORD_PATTERN),
    ],
    ids=["spaced", "plain"],
)
@given(texts=TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_reference_regex(folding, pattern, texts):
    tokenized = TokenizedTexts(
        pa.array(["cut off", *texts], pa.large_string())[1:], folding
    )
    words = tokenized.strings().to_pylist()
    assert [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == [words_of(text, pattern) for text in texts]
    assert tokenized.joined()[0].decode() == "".join(f"{word} " for word in words)


@given(texts=st.lists(st.text("ab ", max_size=60), max_size=8))
@settings(deadline=None)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC_TABLE)
    words = tokenized.strings().to_pylist()
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(texts=TEXTS_STRATEGY, size=st.integers(1, 50))
@settings(deadline=None)
def test_blocks_cover_every_row_once(texts, size):
    assert [
        text
        for row_slice in block_ranges(pa.array(texts, pa.string()), size)
        for text in texts[row_slice]
    ] == texts
