"""Tests for passage deduplication, using a brute-force substring index as the reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from budgetweave.llm.suffix_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from budgetweave.llm.suffix_sort import multikey_quicksort
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


def brute_force(rows, min_length):
    """Yield the ID, size in bytes, removed spans and retained bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - min_length + 1):
            min_doc_ids.setdefault(data[pos : pos + min_length], doc_id)
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[pos : pos + min_length]] < doc_id
            ):
                mask[pos : pos + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, mask) if not removed
        )


def _assert_matches_brute_force(spark, rows, min_length, bucket_suffixes):
    results = find_repeated_passages(
        make_documents_df(spark, rows), min_length, bucket_suffixes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force(rows, min_length))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=3, max_size=3)
    )
)
def test_rank_equals_number_of_smaller_keys(keys):
    ranks = multikey_quicksort(np.array(keys, np.uint64).reshape(-1, 3))
    assert ranks.tolist() == [sum(other < key for other in keys) for key in keys]


@pytest.mark.parametrize("bucket_suffixes", [128, 150_000])
def test_handles_edge_cases_and_varying_passage_lengths(spark, bucket_suffixes):
    source = generate_text(400, 5)
    common = generate_text(30, 6)
    excerpt_rows = [
        (100 + n, f"{generate_text(9, n)}|{source[7 * n : 8 * n + 30]}|")
        for n in range(60)
    ]
    boilerplate_rows = [
        (500 - n, f"{generate_text(n % 9, n)} {common} {generate_text(n % 7, -n)}")
        for n in range(150)
    ]
    repetitive_rows = [
        (30, "a" * 50),
        (31, "a" * 49),
        (32, "b" + "a" * 70 + "b"),
        (33, generate_text(20, 7) * 3),
    ]
    rows = [
        *make_edge_case_rows(),
        (130, source),
        *excerpt_rows,
        *boilerplate_rows,
        *repetitive_rows,
        (25, generate_text(30, 3)),
    ]
    _assert_matches_brute_force(spark, rows, 50, bucket_suffixes)


@pytest.mark.parametrize("length", [1, 12, 21])
def test_handles_frequent_repeats_in_random_text(spark, length):
    rng = random.Random(length)
    rows = [
        (n // 2, "".join(rng.choices("a\0", k=rng.randint(0, 150)))) for n in range(120)
    ]
    _assert_matches_brute_force(spark, rows, length, 64)


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = "x" * 30 + "y" * 30
    # The characters around the passage differ in only one of their two UTF-8 bytes.
    rows = [
        (1, f"é{passage}é"),
        (2, f"<©{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, rows[0][1], 62), (2, "<>", 2), (4, None, None), (5, "", 0)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).collect() == []
