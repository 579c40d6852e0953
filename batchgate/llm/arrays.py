"""NumPy views of Arrow string arrays for vectorized document processing within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for arrays with eight bytes per byte of text to stay in the CPU cache.
SLICE_BYTES = 256 << 10


class WordSpans(NamedTuple):
    """Byte ranges of the words in a ``TextBuffer``; the words of text i start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """Concatenated texts followed by eight zero bytes of padding; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
        data = np.zeros(offsets[-1] + 8, np.uint8)
        if offsets[-1]:
            _, offset_buf, data_buf = column.buffers()
            data[:-8] = np.frombuffer(
                data_buf,
                np.uint8,
                offsets[-1],
                np.frombuffer(offset_buf, np.int64)[column.offset],
            )
        return cls(data, offsets)

    def eights(self) -> np.ndarray:
        """Return a sliding-window view of the eight bytes at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def words(self) -> WordSpans:
        """Return the word spans of all texts."""
        data = self.data[:-8]
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        same_word = np.zeros(len(data) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(in_word & ~same_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        n_chunks = (ends - starts + 7) >> 3
        chunk_offsets = lengths_to_offsets(n_chunks)
        chunk_indices = np.arange(chunk_offsets[-1]) - np.repeat(
            chunk_offsets[:-1], n_chunks
        )
        chunks = self.eights()[np.repeat(starts, n_chunks) + (chunk_indices << 3)]
        chunks[chunk_offsets[1:] - 1] <<= (((starts - ends) & 7) << 3).view(np.uint64)
        sums = segment_sum(
            mix(mix(chunks) + chunk_indices.view(np.uint64)), chunk_offsets
        )
        return mix(sums + (ends - starts).view(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets; empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a ``run_starts`` mask, mark every element in a run longer than one."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per segment. Segments must be contiguous and ordered."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = run_starts(segment_ids[order])
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per segment, with ``start`` and ``end`` relative to that segment."""
    list_offsets = np.searchsorted(starts, offsets)
    segment_starts = offsets[parent_indices(list_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about ``n_bytes`` of data in ``column``."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = np.append(
            np.flatnonzero(run_starts(row_offsets // n_bytes)), len(batch)
        )
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield batch.slice(start, end - start)
