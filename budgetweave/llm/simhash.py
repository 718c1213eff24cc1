"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Fingerprints are split into segments, each with its own hash table. Two
fingerprints within a small Hamming distance are very close in at least one segment, so probing a
small Hamming ball around each segment finds every matching pair.

Exact duplicates share a fingerprint and are searched once. Skewed buckets are split into tiles of
bounded size, and tasks return a spanning forest of their verified edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from budgetweave.llm import corpus
from budgetweave.llm.arrays import sizes_to_offsets, iter_batch_ranges, concat_ranges
from budgetweave.llm.expressions import nested_literal, text_or_empty
from budgetweave.operators.graphs import connected_components
from budgetweave.operators.joins import null_safe_join
from budgetweave.operators.ordered import top_n_per_group
from budgetweave.sources.workspace import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20
_EDGES_PER_TASK = 1 << 20
# Shuffling one probe costs about as much as verifying this many candidates.
_LOOKUP_COST = 50


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    hash of more than half of the shingles. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text that is null or has no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hash_bytes = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(hash_bytes, np.int64))

    return simhash(text_or_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near duplicates, returning each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words form
    one group. Rows, including duplicates, are grouped by text alone; ``component_id`` is null if
    every ``doc_id`` in the group is null.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest ``doc_id``, per :func:`group_near_duplicates` group."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(col("identity") == col("leader")).select("identity")
    keyed_docs = corpus.wrap_in_struct(docs).withColumn(
        "identity", _document_key("doc.doc_id", "doc.text")
    )
    distinct_docs = top_n_per_group(keyed_docs, ["identity"], ["identity"], 1, "copy")
    # Spark would push a semi join below the deduplication, sending all duplicates to one task.
    return distinct_docs.join(canonical_keys.distinct(), "identity").select("doc.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all pairs within ``max_distance``.

    The ``fingerprint`` column of ``fingerprints`` must be distinct. ``num_segments`` only affects
    performance and defaults to the cheapest value for the number of fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_segments = num_segments or _choose_segment_count(
        fingerprints.count(), max_distance
    )
    probes = _generate_probes(fingerprints, _build_segments(num_segments, max_distance))
    bucket_grids = probes.groupBy("segment", "value").agg(
        ceil(count_if("listed") / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    matched_probes = null_safe_join(
        probes, bucket_grids.filter(col("rows") > 0), ["segment", "value"]
    )

    # A bucket's tiles form a grid. Each indexed entry is replicated across one row and each probe
    # across one column, so every entry-probe pair is compared exactly once.
    def assign_tile(row: Column, column: Column, role: str) -> Column:
        return struct(row.alias("row"), column.alias("column"), lit(role).alias("role"))

    row, column = (
        pmod(xxhash64("fingerprint"), col(axis)) for axis in ("rows", "columns")
    )
    rows, columns = (sequence(lit(0), col(axis) - 1) for axis in ("rows", "columns"))
    probe_tiles = transform(rows, lambda index: assign_tile(index, column, "visitors"))
    entry_tiles = transform(columns, lambda index: assign_tile(row, index, "entries"))
    tile_assignments = when(col("listed"), concat(probe_tiles, entry_tiles)).otherwise(
        probe_tiles
    )
    tiles = (
        matched_probes.select(
            "segment", "value", "fingerprint", inline(tile_assignments)
        )
        .repartition("segment", "value", "row", "column")
        .groupBy("segment", "value", "row", "column")
        .agg(
            *(
                collect_list(when(col("role") == role, col("fingerprint"))).alias(role)
                for role in ("entries", "visitors")
            )
        )
    )
    candidate_tiles = tiles.filter(size(array_union("entries", "visitors")) > 1)
    verify = partial(_verify_candidate_pairs, max_distance)
    return candidate_tiles.select("entries", "visitors").mapInArrow(
        verify, "node long, other long"
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    # The declared type matches the stored type, so joins on this key can reuse the partitioning.
    key = struct(isnull(id_column), id_column, xxhash64(text_column))
    return key.cast("struct<unnumbered boolean, doc_id long, digest long>")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and group's minimum key (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    doc_fingerprints = materialize(
        docs.select(
            _document_key("doc_id", "text").alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        _compress_edges_per_partition(
            find_hamming_edges(distinct_fingerprints, max_distance)
        )
    )
    members = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).drop("node")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("leader"))
    fingerprint_groups = null_safe_join(members, canonical_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return null_safe_join(doc_fingerprints, fingerprint_groups, ["fingerprint"])


def _compress_edges_per_partition(edges: DataFrame) -> DataFrame:
    """Reduce each partition's edges to star graphs to save join iterations later."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.stack([batch["node"], batch["other"]]) for batch in batches]
        yield _to_edge_batch(edge_arrays)

    edges = materialize(edges)
    return edges.repartition(edges.count() // _EDGES_PER_TASK + 1).mapInArrow(
        compress_partition, edges.schema
    )


class _Segment(NamedTuple):
    shift: int
    width: int
    radius: int


def _build_segments(num_segments: int, max_distance: int) -> list[_Segment]:
    """Build segments with the smallest search radii that cover all pairs within ``max_distance``."""
    if not 2 <= num_segments <= 64:
        raise ValueError("need 2 to 64 segments")
    widths = [len(range(index, 64, num_segments)) for index in range(num_segments)]
    return [
        _Segment(
            sum(widths[:index]), widths[index], (max_distance - index) // num_segments
        )
        for index in range(min(num_segments, max_distance + 1))
    ]


def _choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the segment count with the lowest estimated cost.

    Wide segments need more probes, while narrow ones yield more false positives per probe.
    """

    def estimate_cost(num_segments: int) -> float:
        return sum(
            comb(width, num_flips) * (_LOOKUP_COST + num_fingerprints / 2**width)
            for _, width, radius in _build_segments(num_segments, max_distance)
            for num_flips in range(radius + 1)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _generate_probes(fingerprints: DataFrame, segments: list[_Segment]) -> DataFrame:
    """Return the buckets each fingerprint probes; ``listed`` marks those it is also indexed in."""
    probe_specs = [
        {
            "segment": index,
            "shift": shift,
            "mask": 2**width - 1,
            "flip": sum(2**b for b in bits),
        }
        for index, (shift, width, radius) in enumerate(segments)
        for num_flips in range(radius + 1)
        for bits in combinations(range(width), num_flips)
    ]
    probe_specs_col = nested_literal(
        probe_specs, "array<struct<segment int, shift int, mask long, flip long>>"
    )
    segment_value = expr("shiftrightunsigned(fingerprint, shift) & mask")
    probe_value = segment_value.bitwiseXOR(col("flip"))
    # Edges are undirected, so only the larger of two segment values probes the other.
    return (
        fingerprints.select("fingerprint", inline(probe_specs_col))
        .filter(probe_value <= segment_value)
        .select(
            "segment",
            probe_value.alias("value"),
            "fingerprint",
            (probe_value == segment_value).alias("listed"),
        )
    )


def _verify_candidate_pairs(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the full 64-bit Hamming distance of every entry-probe pair in each tile."""
    for batch in tiles:
        entries, probes = (
            batch[role].flatten().to_numpy() for role in ("entries", "visitors")
        )
        tile_sizes = batch["entries"].value_lengths().to_numpy()
        tile_indices = np.repeat(
            np.arange(len(batch)), batch["visitors"].value_lengths().to_numpy()
        )
        entry_offsets = sizes_to_offsets(tile_sizes)[tile_indices]
        entry_counts = tile_sizes[tile_indices]
        forests = []
        for start, stop in iter_batch_ranges(
            sizes_to_offsets(entry_counts), _COMPARISON_BATCH_SIZE, len(entry_counts)
        ):
            src = np.repeat(probes[start:stop], entry_counts[start:stop])
            dst = entries[
                concat_ranges(entry_offsets[start:stop], entry_counts[start:stop])
            ]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            forests.append(_spanning_forest(np.stack([src[is_match], dst[is_match]])))
        yield _to_edge_batch(forests)


def _to_edge_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    src, dst = _spanning_forest(np.hstack([np.empty((2, 0), np.int64), *edge_arrays]))
    return pa.record_batch({"node": src, "other": dst})


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return np.stack([nodes[is_non_root], nodes[parent][is_non_root]])
