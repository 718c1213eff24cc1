"""Tests for the full-table queries on the sample corpus, using reference implementations."""

import re
import zlib
from hashlib import sha256
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from budgetweave.llm import queries
from budgetweave.llm.byte_bpe import WORD_PATTERN, read_ranks
from budgetweave.llm.tokenizing import resolve_tokenizer_file
from budgetweave.plans.definitions import build_definition_sql
from tests.comparing import assert_same_rows
from tests.llm.test_license_scan import find_phrase_positions
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import brute_force


def _read_column_by_id(data_dir, table_name, id_col, value_col) -> dict:
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(sorted(zip(columns[id_col], columns[value_col], strict=True)))


def _crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def _tokenize_texts(texts, tokenizer_file, end_id) -> dict:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(tokenizer_file)))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*enc.ids, end_id] for doc_id, enc in zip(texts, encodings, strict=True)
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return _read_column_by_id(sample_dir, "documents", "doc_id", "text")


def test_nearest_neighbours_meet_recall_threshold(spark, sample_dir):
    vectors = _read_column_by_id(sample_dir, "embeddings", "vec_id", "embedding")
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == 10 * sum(vec_id % 100 == 0 for vec_id in vectors)

    def get_kth_distance(query_id):
        return np.sort(
            np.linalg.norm(np.array([*vectors.values()]) - vectors[query_id], axis=1)
        )[10]

    assert (
        mean(
            bool(row.score <= get_kth_distance(row.query_id) + 1e-12) for row in actual
        )
        >= 0.9
    )


def test_highest_inner_products_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            build_definition_sql("highest_inner_products")
        ).fetchall()
    assert_same_rows(queries.highest_inner_products(spark, sample_dir), expected)


def test_secret_findings_match_credential_spans_exactly(spark, sample_dir, texts):
    pattern = re.compile(r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    rows = queries.secret_findings(spark, sample_dir).collect()
    actual = {
        (row.doc_id, s.start, s.start + s.length) for row in rows for s in row.secrets
    }
    assert actual == {
        (n, *m.span()) for n, text in texts.items() for m in pattern.finditer(text)
    }


def test_toxicity_scores_meet_holdout_accuracy_threshold(spark, sample_dir, texts):
    labels = _read_column_by_id(sample_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert dict(row[:2] for row in rows) == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in texts
    }
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in held_out) > 0.92


def test_bpe_round_trip_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokenizer = tiktoken.Encoding(
        "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text):
        ids = tokenizer.encode_ordinary(text)
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_stored_tokens_have_expected_offsets_and_checksums(spark, sample_dir, texts):
    expected, start = [], 0
    for doc_id, ids in _tokenize_texts(texts, "word_bpe_49k.json", 2).items():
        expected.append((doc_id, start, len(ids), _crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_passage_removals_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(texts.items(), 50)
    ]
    assert_same_rows(queries.passage_removals(spark, sample_dir), expected)


def test_packed_pieces_contain_all_token_ids(spark, sample_dir, texts):
    ids = _tokenize_texts(texts, "byte_bpe_50k.json", 1)
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == _crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    end = max(
        2048 * piece.sequence_id + piece.offset + piece.length for piece in pieces
    )
    assert end == sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_simhash_groups_return_unsigned_hex_fingerprints(spark, sample_dir, texts):
    expected = [
        (n, f"{reference_simhash(text) % 2**64:016x}") for n, text in texts.items()
    ]
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir).drop("component_id"), expected
    )


def test_license_labels_include_phrase_and_notice_matches(spark, sample_dir, texts):
    rows = queries.license_labels(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, *matches = find_phrase_positions(texts[row.doc_id])
        starts = [pos for _, pos in matches]
        base_labels = {label for label, _ in matches}
        span = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (n_words, len(matches), *span, ",".join(sorted(base_labels)))
        labels = row.labels.split(",")
        assert base_labels <= set(labels) and ("mit" in labels) == (
            "MIT License" in texts[row.doc_id]
        )
