from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.words import (
    PUNCTUATION_DELIMITED_WORD,
    WHITESPACE_DELIMITED_WORD,
    TokenizedTexts,
)
from tests.llm.samples import lowercase_ascii, plain_words, split_on_whitespace

SPLITTERS = {
    WHITESPACE_DELIMITED_WORD: lambda text: split_on_whitespace(lowercase_ascii(text)),
    PUNCTUATION_DELIMITED_WORD: plain_words,
}
TEXTS = st.none() | st.text() | st.text("aaaaaaA\x00 ", max_size=80)


@pytest.mark.parametrize("pattern", SPLITTERS)
@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_tokens_match_reference_and_map_one_to_one_to_hashes(pattern, texts):
    tokenized = TokenizedTexts.split(pa.array(texts, pa.string()), pattern)
    expected = [SPLITTERS[pattern](text) for text in texts]
    assert [tokenized.phrase(*bounds) for bounds in pairwise(tokenized.bounds)] == [
        " ".join(tokens) for tokens in expected
    ]
    all_tokens = [token for tokens in expected for token in tokens]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(all_tokens))
        == len(set(hashes))
        == len(set(zip(all_tokens, hashes, strict=True)))
    )
