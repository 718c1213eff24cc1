"""Tests for byte-level BPE, using tiktoken as the reference."""

import random
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from budgetweave.llm.byte_bpe import WORD_PATTERN, decode, encode, read_ranks
from budgetweave.llm.tokenizing import resolve_tokenizer_file
from tests.llm.corpora import make_edge_case_rows, make_documents_df


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("remembered_bytes", [5000, 32 << 20])
def test_encode_matches_tiktoken_and_round_trips(spark, ranks, remembered_bytes):
    rng = random.Random(0)
    alphabets = ["ab", "etaoin", "=-", " \n", "01", "ao日本", " .a'sé\n\u00a09"]
    random_texts = [
        "".join(rng.choices(chars, k=size))
        for chars in alphabets
        for size in (9, 65, 700)
    ]
    rows = make_edge_case_rows() + list(enumerate([*random_texts, "z" * 200_000], 100))
    tokenizer = tiktoken.Encoding(
        "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    encoded_df = encode(
        make_documents_df(spark, rows), ranks, remembered_bytes=remembered_bytes
    )
    actual = encoded_df.withColumn("decoded", decode("ids", ranks)).collect()
    assert Counter((row.doc_id, *row.ids, row.decoded) for row in actual) == Counter(
        (doc_id, *tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    ranks = {b"\xc3": 0, b"a": 2}
    assert spark.range(1).select(decode(lit([2, 0]), ranks)).first()[0] == b"a\xc3"
    with pytest.raises(SparkRuntimeException, match="not in the vocabulary"):
        spark.range(1).select(decode(lit([1]), ranks)).first()


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode(make_documents_df(spark, []), {b"a": 0})


def test_encode_handles_partitions_without_words(spark, ranks):
    encoded_df = encode(make_documents_df(spark, [(1, None), (2, "")]), ranks)
    assert dict(encoded_df.collect()) == {1: [], 2: []}


def test_empty_input_returns_no_token_ids(spark, ranks):
    assert encode(make_documents_df(spark, []), ranks).collect() == []
