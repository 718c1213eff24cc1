"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_ranges(
    offsets: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges of at most ``max_rows`` rows and ``max_size`` elements.

    ``offsets`` delimits each row's elements. A row larger than ``max_size`` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def split_batches(
    batches: Iterator[pa.RecordBatch],
    max_text_bytes: int = 2 << 20,
    max_rows: int = 2048,
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit their row count and ``text`` size. Text must not be null."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch["text"])
        for start, end in iter_batch_ranges(offsets, max_text_bytes, max_rows):
            yield batch.slice(start, end - start)
