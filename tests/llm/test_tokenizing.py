"""Tests that chunked tokenization matches full-text tokenization."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from budgetweave.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\r\t\x1c\x85\u00a0\u2003\u3000\u0301.,!#'sdaZΣé1<|"
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    encoder = DocumentEncoder(spark, resolve_tokenizer_file(name), end_id=7)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
    @example([text or "" for text in EDGE_CASE_TEXTS])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected

    assert_matches_reference()


def test_rejects_tokenizer_that_requires_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="word by word"):
        DocumentEncoder(spark, tmp_path / "prefixed.json", end_id=0)
