"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. The groups
that are still tied at that depth are exactly the duplicate windows.

Shuffling every suffix would shuffle the corpus ``window`` times. Instead, the leading digit, which is
the partition key, is the window's *anchor*: the minimum hash of its short substrings (a minimizer;
Roberts et al., Bioinformatics 2004). Equal windows have equal anchors, and a *segment* of about forty
consecutive windows shares one anchor and is shuffled as a single row. As in any radix sort, singleton
buckets need no further passes, so only segments with a recurring anchor are shuffled. Hashes are used
only for partitioning; windows are compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm import arrays
from batchgate.llm.arrays import TextBuffer
from batchgate.llm.documents import (
    deduplicate_by_id,
    stage_table,
    get_texts_by_id,
    unique_column_name,
    select_columns_like,
)
from batchgate.operators.joins import join_dimension

_HASH_SLICE_BYTES = 64 << 10
_MAX_CACHED_SEGMENTS = 200_000
_SEGMENTS_PER_BATCH = 2048

_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "content": pa.binary(),
    }
)


def remove_duplicate_bytes(
    docs: DataFrame, window: int = 100, stretches_per_bucket: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte sequence of UTF-8 that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences
    may overlap but never cross documents. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``removed`` (maximal spans, as ``start`` and ``end`` byte offsets) and ``kept``, which is binary because
    a span may start or end inside a character. Nothing is removed from null, empty or short texts. Rows
    with a null id are ignored, rows with the same id count as one document, and other columns are dropped.

    To limit skew, an anchor with more than ``stretches_per_bucket`` segments is split into individual
    windows, each partitioned by a hash of all its bytes. This threshold does not affect the result.
    """
    texts = get_texts_by_id(docs)
    return texts.join(
        _find_duplicate_spans(texts, window, stretches_per_bucket).hint("merge"),
        "doc_id",
        "left",
    ).mapInArrow(
        _remove_byte_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = 100, stretches_per_bucket: int = 4096
) -> DataFrame:
    """Remove the characters that ``remove_duplicate_bytes`` removes in full, so texts remain valid UTF-8.

    Other columns and unaffected texts, including nulls, are unchanged. Documents that become empty are kept.
    """
    docs = deduplicate_by_id(docs)
    text = F.col("text")
    spans_column = unique_column_name(docs, "repeats")
    repeats = _find_duplicate_spans(
        get_texts_by_id(docs), window, stretches_per_bucket
    ).toDF("doc_id", spans_column)
    cleaned = F.when(
        text.isNotNull(),
        F.arrow_udf(_remove_character_spans, "string")(text, F.col(spans_column)),
    )
    return select_columns_like(
        docs,
        docs.join(repeats.hint("merge"), "doc_id", "left").withColumn("text", cleaned),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, stretches_per_bucket: int
) -> DataFrame:
    """Return one row per ``doc_id`` with duplicates, listing their possibly overlapping byte spans in ``repeats``."""
    if window < 1:
        raise ValueError("The window must have at least one byte.")
    anchors = texts.mapInArrow(
        partial(_count_anchors, window), "anchor long, doc_id long, n int"
    )
    recurring = (
        anchors.groupBy("anchor").agg(F.sum("n").alias("total")).filter("total > 1")
    )
    is_hot = F.col("total") > stretches_per_bucket
    candidates = (
        join_dimension(anchors, recurring, ["anchor"])
        .groupBy("doc_id")
        .agg(
            F.collect_set("anchor").alias("recurring"),
            F.collect_set(F.when(is_hot, F.col("anchor"))).alias("hot"),
        )
    )
    segments = texts.join(
        stage_table(candidates, "anchors").hint("merge"), "doc_id"
    ).mapInArrow(
        partial(_emit_segments, window),
        "anchor long, doc_id long, start int, end int, content binary",
    )
    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(
            partial(_find_bucket_duplicates, window),
            "doc_id long, start long, end long",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )


def group_by_prefix(
    texts: TextBuffer, suffixes: np.ndarray, is_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine suffix groups by their first ``depth`` bytes, eight bytes per pass, dropping singleton groups.

    ``is_start`` marks the first suffix of each group. Returns the remaining suffixes and their updated mask.
    """
    uint64_view = texts.eights()
    for offset in range(0, depth, 8):
        digits = uint64_view[offset:][suffixes].byteswap() >> 8 * max(
            0, offset + 8 - depth
        )
        is_split = arrays.run_starts(digits) & ~is_start
        if offset and not is_split.any():
            continue
        group_ids = np.cumsum(is_start)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[is_split]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        by_digit = indices[np.argsort(digits[indices])]
        order = by_digit[
            np.sort(group_ids[by_digit] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
        ]
        suffixes[indices], digits[indices] = suffixes[order], digits[order]
        is_start = is_start | arrays.run_starts(digits)
        is_tied = arrays.duplicate_mask(is_start)
        suffixes = suffixes[is_tied]
        is_start = is_start[is_tied]
    return suffixes, is_start


class _Segments(NamedTuple):
    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _split_by_anchor(texts: TextBuffer, window: int) -> _Segments:
    """Group consecutive windows into segments by anchor position. No segment contains the same window twice."""
    n_windows = int(texts.offsets[-1]) - window + 1
    if n_windows < 1:
        return _Segments(*np.empty((4, 0), np.int64))
    width = min(window, max(8, window // 32 * 8))
    hashes = np.full(n_windows + window - width, width, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= texts.eights()[offset : offset + len(hashes)] << 8 * max(0, 8 - width)
        hashes ^= hashes >> 32
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    minimizers, n_covered = hashes, 1
    while len(minimizers) > n_windows:
        step = min(n_covered, len(minimizers) - n_windows)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    is_start = arrays.run_starts(minimizers)
    is_start[1:] |= hashes[: n_windows - 1] == minimizers[:-1]
    is_start[texts.offsets[texts.offsets < n_windows]] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], n_windows) + window - 1, texts.offsets[rows + 1]
    )
    fits_window = ends - starts >= window
    return _Segments(
        minimizers[starts[fits_window]].view(np.int64),
        rows[fits_window],
        starts[fits_window],
        ends[fits_window],
    )


def _count_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, n_bytes=_HASH_SLICE_BYTES):
        anchors, rows, _, _ = _split_by_anchor(TextBuffer.of(batch["text"]), window)
        run_starts = np.flatnonzero(
            arrays.run_starts(anchors) | arrays.run_starts(rows)
        )
        counts = np.diff(run_starts, append=len(anchors)).astype(np.int32)
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "n": counts,
            }
        )


class _MapSideCombiner:
    """Deduplicates within a task before the shuffle, so a heavily repeated passage cannot overload a bucket.

    Content the task has already seen at an earlier corpus position is a known duplicate. It is emitted
    as a span without content, partitioned by document id.
    """

    def __init__(self) -> None:
        self._earliest: dict[bytes, tuple[int, int]] = {}
        self._spans: list[list[int]] = []

    def absorbs(self, doc_id: int, start: int, content: bytes) -> bool:
        """Record an occurrence and return whether it is a known duplicate. Call in offset order for each document."""
        if self._earliest.get(content, (doc_id, start)) >= (doc_id, start):
            if len(self._earliest) >= _MAX_CACHED_SEGMENTS:
                self._earliest.clear()
            self._earliest[content] = doc_id, start
            return False
        if (
            not self._spans
            or self._spans[-1][0] != doc_id
            or self._spans[-1][2] < start
        ):
            self._spans.append([doc_id, start, start])
        self._spans[-1][2] = start + len(content)
        return True

    def take_spans(self) -> list[tuple]:
        """Return and clear the buffered duplicate spans, as ``_SEGMENT_SCHEMA`` rows."""
        spans, self._spans = self._spans, []
        return [(doc_id, doc_id, start, end, None) for doc_id, start, end in spans]


def _emit_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    combiner = _MapSideCombiner()
    rows = (
        row
        for batch in arrays.slice_batches(batches, n_bytes=_HASH_SLICE_BYTES)
        for row in _cut(batch, window, combiner)
    )
    while chunk := list(islice(rows, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_SEGMENT_SCHEMA)


def _cut(
    batch: pa.RecordBatch, window: int, combiner: _MapSideCombiner
) -> Iterator[tuple]:
    """Yield segments for recurring anchors, individual windows for hot anchors, and the combiner's duplicate spans."""
    texts = TextBuffer.of(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    data = texts.data.tobytes()
    doc_offsets = texts.offsets.tolist()
    hot_anchors = set(batch["hot"].flatten().to_pylist())
    segments = _split_by_anchor(texts, window)
    recurring = np.transpose(segments)[
        np.isin(segments.anchors, batch["recurring"].flatten().to_numpy())
    ]
    for anchor, row, start, end in map(np.ndarray.tolist, recurring):
        doc_id = doc_ids[row]
        doc_offset = doc_offsets[row]
        content = data[start:end]
        if combiner.absorbs(doc_id, start - doc_offset, content):
            continue
        if anchor not in hot_anchors:
            yield anchor, doc_id, start - doc_offset, end - doc_offset, content
            continue
        window_starts = np.arange(start, end - window + 1)
        for pos, key in enumerate(
            texts.hashes(window_starts, window_starts + window).view(np.int64).tolist(),
            start,
        ):
            if not combiner.absorbs(doc_id, pos - doc_offset, data[pos : pos + window]):
                yield key, doc_id, pos - doc_offset, pos + window - doc_offset, data[
                    pos : pos + window
                ]
    yield from combiner.take_spans()


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by anchor into small tables, keeping each anchor's rows together."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        )
        run_starts = np.flatnonzero(arrays.run_starts(table["anchor"].to_numpy()))
        boundaries = run_starts[arrays.run_starts(run_starts // _SEGMENTS_PER_BATCH)]
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            yield table.slice(start, end - start)
        remainder = table.slice(boundaries[-1])
    if remainder:
        yield remainder


def _find_bucket_duplicates(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans for all but the first occurrence of each window. Rows in a bucket must be in corpus order."""
    for table in _rebatch_by_anchor(batches):
        anchors, doc_ids, starts, ends = (
            table[name].to_numpy() for name in ("anchor", "doc_id", "start", "end")
        )
        texts = TextBuffer.of(table["content"])
        n_windows = np.maximum(np.diff(texts.offsets) - window + 1, 0)
        is_bucket_start = arrays.run_starts(np.repeat(anchors, n_windows))
        suffixes, is_group_start = group_by_prefix(
            texts,
            arrays.concat_ranges(texts.offsets[:-1], n_windows),
            is_bucket_start,
            window,
        )

        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[suffixes] = True
        is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = (
            False
        )
        boundaries = arrays.run_starts(is_duplicate)
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        run_starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
        run_ends = boundaries[1:][is_duplicate[boundaries[:-1]]]
        rows = np.searchsorted(texts.offsets, run_starts, "right") - 1
        shift = starts[rows] - texts.offsets[rows]
        is_known_duplicate = n_windows == 0
        yield pa.record_batch(
            {
                "doc_id": np.append(doc_ids[rows], doc_ids[is_known_duplicate]),
                "start": np.append(run_starts + shift, starts[is_known_duplicate]),
                "end": np.append(
                    run_ends + shift + window - 1, ends[is_known_duplicate]
                ),
            }
        )


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, n_bytes=1 << 20):
        texts = TextBuffer.of(batch["text"])
        starts, ends = _merge_duplicate_spans(texts, batch["repeats"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "removed": arrays.to_span_lists(starts, ends, texts.offsets),
                "kept": _bytes_outside_spans(texts, starts, ends),
            }
        )


def _remove_character_spans(text: pa.Array, repeats: pa.Array) -> pa.Array:
    cleaned_chunks = []
    for batch in arrays.slice_batches(
        [pa.record_batch({"text": text, "repeats": repeats})], n_bytes=1 << 20
    ):
        texts = TextBuffer.of(batch["text"])
        starts, ends = _merge_duplicate_spans(texts, batch["repeats"])
        # Shrink spans to character boundaries. A UTF-8 character has up to three continuation bytes (10xxxxxx).
        for _ in range(3):
            starts = starts + (texts.data[starts] >> 6 == 0b10)
            ends = ends - (texts.data[ends] >> 6 == 0b10)
        cleaned_chunks.append(
            _bytes_outside_spans(texts, starts[starts < ends], ends[starts < ends])
        )
    return pa.concat_arrays(cleaned_chunks).cast(pa.string())


def _merge_duplicate_spans(
    texts: TextBuffer, repeats: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    spans = repeats.flatten()
    rows = repeats.value_parent_indices().to_numpy()
    starts, ends = (
        spans.field(name).to_numpy() + texts.offsets[rows] for name in ("start", "end")
    )
    return arrays.merge_spans(starts, ends, rows)


def _bytes_outside_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return the bytes of each text with the given spans removed."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), texts.offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offsets = (
        texts.offsets
        - arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, texts.offsets)
        ]
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(texts.data[:-8][keep_mask]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
