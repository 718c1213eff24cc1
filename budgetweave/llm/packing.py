"""Pack documents into training sequences, placing similar documents next to each other.

Each document's token counts are feature-hashed into a vector and randomly projected to a few
dimensions. Documents are then range-sorted by Hilbert curve index in that space, concatenated and
split into fixed-length sequences, so only the final sequence can need padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from budgetweave.llm import corpus
from budgetweave.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    iter_batch_ranges,
    concat_ranges,
    split_batches,
)
from budgetweave.llm.expressions import concat_bytes
from budgetweave.llm.tokenizing import DocumentEncoder
from budgetweave.operators.ordered import with_running_sums
from budgetweave.sources.workspace import materialize

_NUM_HASH_FEATURES = 512
_KEY_BITS = 60
_KEYED_DOCS_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece.

    A piece contains ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``,
    and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds its token ids as
    little-endian 32-bit integers, and ``curve_key`` is the document's Hilbert curve index.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Ties on ``curve_key`` are broken by ``doc_id``.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"need a positive sequence length and 2 to {_KEY_BITS} dimensions"
        )
    stored_type = np.dtype("<u2" if encoder.id_count <= 1 << 16 else "<u4")
    assign_keys = partial(_assign_hilbert_keys, encoder, stored_type, dimensions, seed)
    keyed_docs = corpus.select_texts(docs).mapInArrow(assign_keys, _KEYED_DOCS_SCHEMA)
    keyed_docs = materialize(
        keyed_docs.withColumn("row", monotonically_increasing_id()), "zstd"
    )

    # Sort only a few numeric columns per document. Token ids are shuffled once and never sorted.
    sort_keys = ["curve_key", "doc_id", "row"]
    end_offsets = with_running_sums(
        keyed_docs.drop("ids"), [], sort_keys, {"end": col("doc_tokens")}
    )
    docs_with_offsets = keyed_docs.join(
        end_offsets.select("row", "end").hint("shuffle_hash"), "row"
    )
    return docs_with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, stored_type, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. ``ids`` is padded
    to ``sequence_length``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    padding = array_repeat(lit(pad_id.to_bytes(4, "little")), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        concat_bytes(concat("parts.ids", padding)).alias("ids"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates in ``[0, 2 ** bits)``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes now gives the Gray code of the key.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _assign_hilbert_keys(
    encoder: DocumentEncoder,
    stored_type: np.dtype,
    dimensions: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(seed)
    token_to_bucket = rng.integers(_NUM_HASH_FEATURES, size=encoder.id_count)
    projection = rng.standard_normal((_NUM_HASH_FEATURES, dimensions))
    bits = _KEY_BITS // dimensions
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        buckets = np.repeat(
            np.arange(len(batch)) * _NUM_HASH_FEATURES, doc_lengths
        ) + token_to_bucket.take(token_ids)
        counts = np.bincount(
            buckets, minlength=len(batch) * _NUM_HASH_FEATURES
        ).reshape(len(batch), -1)
        # Square roots of relative frequencies form a unit vector, so its projections are roughly
        # standard normal. The logistic function then spreads them evenly over the grid.
        projected = np.sqrt(counts / doc_lengths[:, None]) @ projection
        coordinates = ((1 << bits) - 1) / (1 + np.exp(-1.7 * projected))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(coordinates, bits),
                "doc_tokens": doc_lengths,
                "ids": build_binary_array(token_ids.astype(stored_type), offsets),
            }
        )


def _split_at_sequence_boundaries(
    stored_type: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start, stop in iter_batch_ranges(
            get_bytes_and_offsets(input_batch["ids"])[1], 4 << 20, len(input_batch)
        ):
            batch = input_batch.slice(start, stop - start)
            doc_lengths = batch["doc_tokens"].to_numpy()
            doc_ends = batch["end"].to_numpy()
            doc_starts = doc_ends - doc_lengths
            piece_counts = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
            piece_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * sequence_length
            )
            piece_ends = np.minimum(
                doc_ends[doc_indices], (sequence_ids + 1) * sequence_length
            )
            token_ids = (
                get_bytes_and_offsets(batch["ids"])[0].view(stored_type).astype("<u4")
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": piece_ends - piece_starts,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % sequence_length,
                    "curve_key": batch["curve_key"].take(doc_indices),
                    "ids": build_binary_array(
                        token_ids, sizes_to_offsets(piece_ends - piece_starts)
                    ),
                }
            )
