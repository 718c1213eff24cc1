"""Selection of a sparse set of suffixes that covers every fixed-length substring of a corpus.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is the
position within it whose *prefix* (``lead``), the next few bytes, has the smallest hash (a
minimizer: Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Equal windows have the same anchor offset, and adjacent windows usually share an anchor. It
is therefore enough to sort the suffixes that start at anchors, each with the bytes of the windows
anchored there. The hash only selects positions; equality is always checked by comparing bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ContextLayout:
    """Dimensions of a suffix's *context*: a row of bytes with the anchor in a fixed column."""

    window: int

    @property
    def lead(self) -> int:
        """The length in bytes of the anchor's prefix, which all of its windows contain."""
        return min(16, (self.window + 1) // 2)

    @property
    def anchor(self) -> int:
        """The anchor's column, which is also the last column in which a window can start."""
        return self.window - self.lead

    @property
    def width(self) -> int:
        """The number of columns."""
        return self.anchor + self.window

    def filled(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the columns covered by windows starting from ``first`` to ``last``."""
        start_masks = ~np.tri(self.width + 1, self.width, -1, bool)
        return start_masks[first] ^ start_masks[last + self.window]

    def leads(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the prefix at each anchor as a byte string."""
        return (
            sliding_window_view(data, self.lead)[anchors].view(f"S{self.lead}").ravel()
        )


class Suffixes(NamedTuple):
    """Source locations of suffixes, stored as one array per field.

    ``origin`` is the document offset of column 0 of the context. Each suffix represents the
    windows that start in columns ``first`` through ``last``.
    """

    doc_id: np.ndarray
    variant: np.ndarray
    origin: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given indices."""
        return self._make(field[indices] for field in self)


def find_anchors(data: np.ndarray, shape: ContextLayout) -> np.ndarray:
    """Return the anchor position of each window of ``data``, using the leftmost on hash ties."""
    num_prefixes = len(data) - shape.lead + 1
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = np.zeros(num_prefixes, np.uint64)
    for offset in range(0, shape.lead, 8):
        excess_bits = 8 * max(offset + 8 - shape.lead, 0)
        hashes += words[offset : offset + num_prefixes] << np.uint64(excess_bits)
        hashes *= _HASH_MULTIPLIER
    minimizers = hashes & ~_POSITION_MASK | np.arange(num_prefixes, dtype=np.uint64)
    num_covered = 1
    while step := min(num_covered, shape.anchor + 1 - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return (minimizers & _POSITION_MASK).view(np.int64)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int, shape: ContextLayout
) -> np.ndarray:
    """Find runs of windows that share an anchor, among those starting in ``[start, end)``.

    ``data`` holds concatenated texts that begin at ``offsets``. The four rows of the result are
    each run's text index, anchor, first window and last window. Windows that cross a text boundary
    are excluded.
    """
    start_limits = np.maximum(offsets[1:] - shape.window + 1, offsets[:-1])
    text_bounds = np.union1d(offsets, start_limits)
    runs = []
    for batch_start in range(start, end, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, end)
        anchors = find_anchors(data[batch_start : batch_end + shape.window - 1], shape)
        is_boundary = np.ones(batch_end - batch_start + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            text_bounds[slice(*np.searchsorted(text_bounds, [batch_start, batch_end]))]
            - batch_start
        ] = True
        run_bounds = np.flatnonzero(is_boundary) + batch_start
        first_windows = run_bounds[:-1]
        last_windows = run_bounds[1:] - 1
        text_indices = np.searchsorted(offsets, first_windows, "right") - 1
        batch_runs = np.stack(
            [
                text_indices,
                anchors[first_windows - batch_start] + batch_start,
                first_windows,
                last_windows,
            ]
        )
        runs.append(
            batch_runs.compress(first_windows < start_limits[text_indices], axis=1)
        )
    return np.hstack(runs)


def pack_suffixes(
    suffixes: Suffixes, contexts: np.ndarray, shape: ContextLayout
) -> tuple[bytes, bytes]:
    """Serialize and compress the suffix fields and covered context bytes for the shuffle."""
    # Group bytes of equal significance, which are mostly alike and so compress well.
    field_bytes = (
        np.stack(suffixes).astype("<i8").view(np.uint8).reshape(len(suffixes), -1, 8)
    )
    context_bytes = contexts[shape.filled(suffixes.first, suffixes.last)]
    compress = zstandard.ZstdCompressor(level=1).compress
    return compress(field_bytes.transpose(0, 2, 1).tobytes()), compress(context_bytes)


def unpack_suffixes(
    packed_fields: bytes, packed_contexts: bytes, shape: ContextLayout
) -> tuple[Suffixes, np.ndarray]:
    """Deserialize the output of :func:`pack_suffixes`, zero-filling uncovered context columns."""
    byte_planes = np.frombuffer(zstandard.decompress(packed_fields), np.uint8)
    byte_planes = byte_planes.reshape(len(Suffixes._fields), 8, -1)
    suffixes = Suffixes(*byte_planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0])
    contexts = np.zeros((byte_planes.shape[2], shape.width), np.uint8)
    context_bytes = np.frombuffer(zstandard.decompress(packed_contexts), np.uint8)
    contexts[shape.filled(suffixes.first, suffixes.last)] = context_bytes
    return suffixes, contexts
