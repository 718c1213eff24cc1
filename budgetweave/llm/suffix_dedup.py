"""Exact substring deduplication across documents, using a distributed suffix array.

1. Sample the suffixes uniformly to compute splitters, the range bounds between buckets.
2. Range-partition the suffixes by prefix. See :mod:`suffixes` for why a sparse set of suffixes
   finds every duplicate. Suffixes whose prefix equals a splitter are salted across the buckets on
   both sides of it, so even a passage shared by a third of the corpus causes no skew.
3. Sort each bucket with multikey quicksort, which makes duplicates adjacent.
4. Compare the salted suffixes across buckets, after each bucket has reduced them to the
   occurrences in its earliest document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from budgetweave.llm import corpus
from budgetweave.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    concat_ranges,
)
from budgetweave.llm.expressions import bind, concat_bytes, text_or_empty
from budgetweave.llm.suffix_sort import (
    to_sort_keys,
    min_per_rank,
    multikey_quicksort,
    longest_common_prefix_lengths,
)
from budgetweave.llm.suffixes import (
    ContextLayout,
    Suffixes,
    find_anchor_runs,
    find_anchors,
    pack_suffixes,
    unpack_suffixes,
)
from budgetweave.operators.joins import null_safe_join
from budgetweave.operators.ordered import with_running_sums
from budgetweave.sources.workspace import materialize, shuffles_released

_SAMPLES_PER_BUCKET = 64
_MAX_RANGE_BOUNDS = 1 << 22
_BATCH_BYTES = 8 << 20
_SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]
_MATCHES_SCHEMA = "doc_id long, variant long, start long, end long, window binary"
_SPANS_SCHEMA = "array<struct<start long, end long>>"


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 150_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    in a document with a smaller ``doc_id``. ``spans`` holds the maximal removed byte ranges
    ``[start, end)`` in ascending order. They may begin or end inside a multi-byte character.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each
    other. Rows with a null ``doc_id`` are excluded from matching and left intact.
    ``bucket_suffixes`` is the approximate number of suffixes a task sorts at once, at roughly
    600 bytes of memory each.
    """
    data = text_or_empty("doc.text").cast("binary")
    return _with_spans(docs, min_bytes, bucket_suffixes).select(
        "doc_id",
        octet_length(data).cast("long").alias("n_bytes"),
        "spans",
        bind(data, partial(_remove_spans, col("spans"))).alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 150_000
) -> DataFrame:
    """Remove the spans reported by :func:`find_repeated_passages` from each document.

    Partially covered characters are removed too, so the text remains valid UTF-8. Documents whose
    entire text is removed are dropped; those with null or empty input text are retained.
    """
    docs_with_spans = _with_spans(docs, min_bytes, bucket_suffixes)
    first_span = get("spans", 0)
    is_fully_removed = first_span["end"] - first_span["start"] == octet_length(
        "doc.text"
    )
    remaining_bytes = bind(
        col("doc.text").cast("binary"),
        lambda data: bind(
            _expand_to_char_boundaries(col("spans"), data),
            partial(_remove_spans, data=data),
        ),
    )
    text = when(first_span.isNull(), col("doc.text")).otherwise(
        remaining_bytes.cast("string")
    )
    return corpus.unwrap_with_text(
        docs_with_spans.filter(first_span.isNull() | ~is_fully_removed), text
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), octet_length(data))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return concat_bytes(gaps)


def _expand_to_char_boundaries(spans: Column, data: Column) -> Column:
    def is_char_boundary(offset: Column) -> Column:
        return ~substring(data, offset.cast("int") + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )

    def align_offset(offset: Column, max_shift: int) -> Column:
        boundaries = F.filter(sequence(offset, offset + max_shift), is_char_boundary)
        return coalesce(get(boundaries, 0), offset)

    return transform(
        spans,
        lambda span: struct(
            align_offset(span["start"], -3).alias("start"),
            align_offset(span["end"], 3).alias("end"),
        ),
    )


def _with_spans(docs: DataFrame, min_bytes: int, bucket_suffixes: int) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``doc_id`` and duplicate ``spans``."""
    if min_bytes < 1 or bucket_suffixes < _SAMPLES_PER_BUCKET:
        raise ValueError(
            f"need min_bytes >= 1 and bucket_suffixes >= {_SAMPLES_PER_BUCKET}"
        )
    shape = ContextLayout(min_bytes)
    keyed_docs = _with_variants(docs)
    texts = keyed_docs.select(
        "doc_id", "variant", col("doc.text").cast("binary").alias("text")
    )
    texts = texts.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )

    splitters = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts, shape, bucket_suffixes)
    )
    partition_fn = partial(_partition_suffixes, shape, splitters)
    blocks = texts.mapInArrow(partition_fn, "bucket long, fields binary, filled binary")

    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(shape, splitters.value, bucket)

    with shuffles_released(docs.sparkSession):
        matches = materialize(
            blocks.groupBy("bucket").applyInArrow(search, _MATCHES_SCHEMA)
        )
    local_matches = matches.filter(col("window").isNull()).select(_SPAN_COLUMNS)
    spans = _merge_spans(
        local_matches.union(
            _find_cross_bucket_duplicates(matches.filter(col("window").isNotNull()))
        )
    )
    joined = keyed_docs.join(spans, ["doc_id", "variant"], "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add ``variant``, a hash that distinguishes texts sharing an id. It is 0 for unique ids."""
    wrapped_docs = corpus.wrap_in_struct(docs).withColumn(
        "doc_id", col("doc.doc_id").cast("long")
    )
    duplicate_ids = materialize(
        wrapped_docs.groupBy("doc_id").count().filter(col("count") > 1)
    )
    variant = when(col("count") > 1, xxhash64("doc.text")).otherwise(0)
    return wrapped_docs.join(duplicate_ids, "doc_id", "left").select(
        "doc", "doc_id", variant.alias("variant")
    )


def _compute_range_bounds(
    texts: DataFrame, shape: ContextLayout, bucket_suffixes: int
) -> np.ndarray:
    """Return evenly spaced prefixes from a sorted sample. Frequent prefixes may repeat."""
    stride = bucket_suffixes // _SAMPLES_PER_BUCKET
    last_window_start = octet_length("text") - shape.window

    def sample_offset(index: Column) -> Column:
        return index * stride + pmod(F.hash("doc_id", "variant", index), lit(stride))

    def sample_excerpts(text: Column) -> Column:
        offsets = transform(
            sequence(lit(0), (last_window_start / stride).cast("int")), sample_offset
        )
        return transform(
            offsets, lambda start: substring(text, start + 1, shape.window + 1)
        )

    excerpts = texts.select(
        explode(bind(col("text"), sample_excerpts)).alias("excerpt")
    )
    excerpts = excerpts.filter(octet_length("excerpt") >= shape.window)
    sample = excerpts.mapInArrow(partial(_sample_prefixes, shape), "lead binary")
    sample = materialize(sample.withColumn("draw", monotonically_increasing_id()))
    numbered = with_running_sums(sample, [], ["lead", "draw"], {"number": lit(1)})
    bounds = numbered.filter(col("number") % _SAMPLES_PER_BUCKET == 0).select("lead")
    if sample.count() // _SAMPLES_PER_BUCKET > _MAX_RANGE_BOUNDS:
        raise ValueError(
            f"more than {_MAX_RANGE_BOUNDS} buckets; raise bucket_suffixes"
        )
    return np.sort(np.array(bounds.toArrow()["lead"].to_pylist(), f"S{shape.lead}"))


def _sample_prefixes(
    shape: ContextLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor prefixes of the sampled windows.

    Only the last window of each anchor counts, so every suffix is equally likely to be sampled.
    """
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["excerpt"])
        anchors = find_anchors(np.pad(data, (0, 1)), shape)
        starts = offsets[:-1]
        is_last = (np.diff(offsets) == shape.window) | (
            anchors[starts] != anchors[starts + 1]
        )
        prefixes = shape.leads(data, anchors[starts[is_last]])
        yield pa.record_batch(
            {"lead": build_binary_array(prefixes, np.arange(len(prefixes) + 1))}
        )


def _partition_suffixes(
    shape: ContextLayout, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition the suffixes into one packed block per bucket and slice of input text."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        context_view = sliding_window_view(
            np.pad(data, (shape.anchor, shape.window)), shape.width
        )
        num_windows = len(data) - shape.window + 1
        for start in range(0, num_windows, _BATCH_BYTES):
            end = min(start + _BATCH_BYTES, num_windows)
            text_indices, anchors, first, last = find_anchor_runs(
                data, offsets, start, end, shape
            )
            context_starts = anchors - shape.anchor
            origins = context_starts - offsets[text_indices]
            suffixes = Suffixes(
                doc_ids[text_indices],
                variants[text_indices],
                origins,
                first - context_starts,
                last - context_starts,
            )
            buckets = _assign_buckets(
                shape.leads(data, anchors), suffixes, splitters.value
            )
            order = np.argsort(buckets, kind="stable")
            bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
            blocks = [
                pack_suffixes(suffixes.take(rows), context_view[anchors[rows]], shape)
                for rows in np.split(order, bucket_starts)[1:]
            ]
            if blocks:
                yield pa.record_batch(
                    [bucket_ids, *zip(*blocks)], ["bucket", "fields", "filled"]
                )


def _assign_buckets(
    prefixes: np.ndarray, suffixes: Suffixes, splitters: np.ndarray
) -> np.ndarray:
    buckets = np.searchsorted(splitters, prefixes)
    if len(splitters):
        boundary_rows = np.flatnonzero(splitters.take(buckets, mode="clip") == prefixes)
        bucket_counts = (
            np.searchsorted(splitters, prefixes[boundary_rows], "right")
            - buckets[boundary_rows]
            + 1
        )
        salt = (
            suffixes.doc_id[boundary_rows] + suffixes.variant[boundary_rows]
        ) * 1_000_003 + suffixes.origin[boundary_rows]
        buckets[boundary_rows] += (salt * 0x2545F4914F6CDD1D >> 32) % bucket_counts
    return buckets


def _search_bucket(
    shape: ContextLayout, splitters: np.ndarray, blocks: pa.Table
) -> pa.Table:
    """Return the bucket's duplicate spans, plus cross-bucket candidates with ``window`` set."""
    packed = zip(blocks["fields"].to_pylist(), blocks["filled"].to_pylist())
    fields, contexts = zip(*(unpack_suffixes(*block, shape) for block in packed))
    suffixes = Suffixes(*map(np.concatenate, zip(*fields)))
    contexts = np.concatenate(contexts)
    first = suffixes.first
    last = suffixes.last
    doc_ids = suffixes.doc_id
    window_view = sliding_window_view(contexts, shape.window, axis=1)

    def build_spans(
        rows: np.ndarray, first_column: np.ndarray, last_column: np.ndarray
    ) -> pa.Table:
        doc_id, variant, origin, _, _ = suffixes.take(rows)
        return pa.table(
            [
                doc_id,
                variant,
                origin + first_column,
                origin + last_column + shape.window,
            ],
            _SPAN_COLUMNS,
        )

    def explode_windows(
        mask: np.ndarray, last_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.where(mask, np.maximum(last_column - first + 1, 0), 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(first, counts)

    # Break ties between suffixes by their preceding bytes, so that exact duplicates share a rank.
    extent = (
        np.stack([first, last], axis=1)
        .astype(np.min_scalar_type(shape.anchor))
        .view(np.uint8)
    )
    keys = to_sort_keys(
        contexts[:, shape.anchor :], contexts[:, : shape.anchor], extent
    )
    ranks = multikey_quicksort(keys)
    is_earliest = doc_ids == min_per_rank(ranks, doc_ids)
    duplicate_rows = np.flatnonzero(~is_earliest)
    matches = [build_spans(duplicate_rows, first[duplicate_rows], last[duplicate_rows])]

    bucket = blocks["bucket"][0].as_py()
    prefixes = shape.leads(
        contexts.ravel(), np.arange(len(contexts)) * shape.width + shape.anchor
    )
    on_boundary = np.isin(prefixes, splitters[max(bucket - 1, 0) : bucket + 1])
    rows, columns = explode_windows(is_earliest & on_boundary, last)
    windows = window_view[rows, columns].view(f"S{shape.window}").ravel()
    candidates = build_spans(rows, columns, columns)
    matches.append(
        candidates.append_column(
            "window", build_binary_array(windows, np.arange(len(rows) + 1))
        )
    )

    # Any other window can be a duplicate only if it ends within the longest common prefix of its
    # suffix and an adjacent suffix in sort order.
    last_shared_column = np.minimum(
        last, longest_common_prefix_lengths(keys, ranks) - shape.lead
    )
    rows, columns = explode_windows(is_earliest & ~on_boundary, last_shared_column)
    window_doc_ids = doc_ids[rows]
    is_duplicate = window_doc_ids > min_per_rank(
        multikey_quicksort(to_sort_keys(window_view[rows, columns])), window_doc_ids
    )
    matches.append(
        build_spans(rows[is_duplicate], columns[is_duplicate], columns[is_duplicate])
    )
    return pa.concat_tables(matches, promote_options="default")


def _find_cross_bucket_duplicates(candidates: DataFrame) -> DataFrame:
    min_doc_ids = candidates.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    joined = null_safe_join(candidates, min_doc_ids, ["window"])
    return joined.filter(col("doc_id") > col("earliest")).select(_SPAN_COLUMNS)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into maximal ``spans``.

    A text has at most as many matches as bytes. Starts and ends are sorted independently, and a
    new span begins at each start greater than the previous end.
    """
    bounds = collect_set(struct("start", "end")).alias("bounds")
    grouped = (
        matches.repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(bounds)
    )

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_SCHEMA)

    starts = sort_array("bounds.start")
    ends = sort_array("bounds.end")
    merged = bind(
        starts,
        lambda sorted_starts: bind(ends, partial(merge_intervals, sorted_starts)),
    )
    return grouped.select("doc_id", "variant", merged.alias("spans"))
