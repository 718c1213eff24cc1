"""Tests for SimHash near-duplicate grouping, using all-pairs comparison as the reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from budgetweave.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return _to_signed_int64(sum(1 << bit for bit in set_bits))


def _find_near_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def _find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _make_near_duplicate_chain():
    """Yield rows with small cumulative edits, so the last text differs widely from the first."""
    words = generate_text(600, 9).split()
    for step in range(40):
        words[15 * step : 15 * step + 2] = ["changed", f"{step}"]
        yield 200 - step, " ".join(words)


@pytest.mark.parametrize(
    ("segments", "distance"), [(2, 4), (3, 4), (5, 4), (3, 7), (None, 0)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(spark, segments, distance):
    rng = random.Random(segments)
    values = set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for flips in (0, distance, distance + 1):
            values.add(
                _to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(range(64), flips))
                )
            )
    dense_cluster = {12345 << 20 | rng.getrandbits(20) for _ in range(300)}
    values |= dense_cluster

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, segments, tile_size=64
    ).collect()
    assert _find_connected_components(values, edges) == _find_connected_components(
        values, _find_near_pairs(values, distance)
    )
    assert len(edges) < 8 * len(values)


def test_groups_match_connected_components(spark):
    rows = [
        *make_edge_case_rows(),
        *_make_near_duplicate_chain(),
        (300, "WORD"),
        (None, "only without an id"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = _find_connected_components(
        fingerprints, _find_near_pairs(fingerprints, 4)
    )
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids = [
            n
            for (n, _), other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        expected.append((doc_id, fingerprint, min(set(ids) - {None}, default=None)))
    assert max(map(len, components.values())) > 5
    assert_same_rows(group_near_duplicates(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(900, 1)
    other_text = generate_text(50, 2)
    rows = [
        (3, text),
        (3, text),
        (5, text + " end"),
        (None, text),
        (3, other_text),
        (7, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "only without an id")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, text), (3, other_text), (7, None), (None, "only without an id")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
