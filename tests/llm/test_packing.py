"""Tests for sequence packing in Hilbert curve order."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from budgetweave.llm.packing import hilbert_keys, pack_documents, assemble_sequences
from budgetweave.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_file("byte_bpe_50k.json"), end_id=1)


def _unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


@pytest.mark.usefixtures("many_partitions")
def test_packs_every_token_once_without_gaps(spark, encoder):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n, n)) for n in range(80)]
    pieces = (
        pack_documents(make_documents_df(spark, rows), encoder, 64)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    reconstructed, global_offset = [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 64)
        assert (
            0 < piece.length == len(_unpack_token_ids(piece.ids)) <= 64 - piece.offset
        )
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += _unpack_token_ids(piece.ids)
        global_offset += piece.length
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert Counter(map(tuple, reconstructed)) == Counter(
        (doc_id, len(ids) + 1, *ids, 1) for doc_id, ids in expected
    )
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(pieces))


def test_clusters_documents_by_topic(spark, encoder):
    topics = [
        "ship sea wave sail",
        "tax law court fee",
        "cat dog fur paw",
        "code bug test run",
    ]
    rng = np.random.default_rng(0)
    rows = [(n, " ".join(rng.choice(topics[n % 4].split(), 200))) for n in range(200)]
    first_pieces_df = pack_documents(make_documents_df(spark, rows), encoder).filter(
        "start = 0"
    )
    topic_ids = [
        row.doc_id % 4
        for row in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(prev != curr for prev, curr in pairwise(topic_ids)) < 20


@pytest.mark.parametrize(
    ("count", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, encoder, count, last):
    pieces_df = pack_documents(
        make_documents_df(spark, [(n, "") for n in range(count)]), encoder, 8
    )
    first, second = (
        assemble_sequences(pieces_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert first.doc_ids == first.offsets == list(range(8))
    assert (_unpack_token_ids(first.ids), _unpack_token_ids(second.ids)) == (
        [1] * 8,
        last,
    )


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), encoder)
        ).collect()
        == []
    )
