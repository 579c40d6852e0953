"""A quality filter for repetitive text, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the array and form a longest common prefix (LCP) interval.
The deepest interval containing a suffix gives the longest repeat starting at that position. That repeat
is maximal unless the repeat starting at the previous word extends as far. Repeat coverage is the union
of the maximal repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm import arrays
from batchgate.llm.arrays import TextBuffer
from batchgate.llm.expressions import let, split_lines, null_to_empty, strip_whitespace

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long, "
    "repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds on repeats: runs of at least ``repeat_words`` words that recur in a text, overlapping or not.

    A text fails the base rule if it has fewer than ``min_words`` words, or if repeats cover more than
    ``max_word_percent`` of its words. It is also rejected if repeats cover more than
    ``max_char_percent`` of the characters in its words, or if any repeat exceeds ``max_repeat`` words.

    Each row is evaluated independently, including duplicate rows and rows with a null id.
    Null and empty texts have no words and fail. Words are compared without normalization, by 64-bit hash.
    """

    repeat_words: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat: int = 200

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, metrics, ``base_failed`` and ``kept`` per row; ``repeat_spans`` uses word offsets."""
        text = null_to_empty(F.col("text"))
        non_blank_lines = F.filter(
            split_lines(text), lambda line: strip_whitespace(line) != ""
        )
        n_dup_lines = let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )
        with_metrics = docs.select(
            "doc_id",
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            self._measures(F.col("text")).alias("measures"),
        )
        metrics = F.col("measures")
        flags = self._base_failed(metrics).alias("base_failed"), self._kept(
            metrics
        ).alias("kept")
        return with_metrics.select(
            "doc_id", "n_symbols", "n_dup_lines", "measures.*", *flags
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass, with all their columns. Requires no shuffle."""
        return docs.filter(let(self._measures(F.col("text")), self._kept))

    def _base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_word_percent * n_words
        )

    def _kept(self, metrics: Column) -> Column:
        within_char_limit = (
            100 * metrics["repeat_chars"]
            <= self.max_char_percent * metrics["word_chars"]
        )
        return (
            ~self._base_failed(metrics)
            & within_char_limit
            & (metrics["longest_repeat"] <= self.max_repeat)
        )

    def _measures(self, text: Column) -> Column:
        repeat_words = self.repeat_words

        def measure_repeats(column: pa.Array) -> pa.Array:
            batches = arrays.slice_batches([pa.record_batch({"text": column})])
            return pa.concat_arrays(
                [
                    _measure_repetition(TextBuffer.of(b["text"]), repeat_words)
                    for b in batches
                ]
            )

        return F.arrow_udf(measure_repeats, _METRICS_SCHEMA)(text.cast("string"))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next.

    Prefix doubling re-sorts only the suffixes that are still tied (Larsson and Sadakane, 2007). The LCP
    lengths are then recovered bit by bit from the ranks at each doubling level.
    """
    n = len(symbols)
    suffix_array = np.argsort(symbols)
    positions = np.arange(n)
    keys = symbols[suffix_array]
    ranks = []
    while len(positions):
        is_run_start = arrays.run_starts(keys)
        rank = ranks[-1].copy() if ranks else np.zeros(n + 1, np.int32)
        rank[suffix_array[positions]] = (
            np.maximum.accumulate(positions * is_run_start) + 1
        )
        positions = positions[arrays.duplicate_mask(is_run_start)]
        tied = suffix_array[positions]
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(ranks))]
        key_order = np.argsort(keys)
        suffix_array[positions], keys = tied[key_order], keys[key_order]
        ranks.append(rank)

    lcp = np.zeros(n, np.int64)
    pairs = np.flatnonzero(symbols[suffix_array[:-1]] == symbols[suffix_array[1:]])
    left = suffix_array[pairs]
    right = suffix_array[pairs + 1]
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        matches = np.flatnonzero(rank[left] == rank[right])
        left[matches] += 1 << level
        right[matches] += 1 << level
    lcp[pairs] = left - suffix_array[pairs]
    return suffix_array, lcp


def _measure_repetition(texts: TextBuffer, repeat_words: int) -> pa.StructArray:
    words = texts.words()
    rows = arrays.parent_indices(words.offsets)
    # Salt word hashes with the row index so one suffix array covers all texts without matching across them.
    suffix_array, lcp = build_suffix_array(
        texts.hashes(words.starts, words.ends) + rows.view(np.uint64)
    )
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))

    maximal_idx = np.flatnonzero(
        (repeat_lengths >= repeat_words)
        & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    starts, ends = arrays.merge_spans(
        maximal_idx, maximal_idx + repeat_lengths[maximal_idx], rows[maximal_idx]
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    longest_repeat = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(longest_repeat, rows[maximal_idx], repeat_lengths[maximal_idx])

    word_byte_offsets = arrays.lengths_to_offsets(words.ends - words.starts)
    continuation_idx = np.flatnonzero(texts.data >> 6 == 0b10)
    word_starts = np.append(words.starts, len(texts.data))

    def count_chars_before(word_idx: np.ndarray) -> np.ndarray:
        return word_byte_offsets[word_idx] - np.searchsorted(
            continuation_idx, word_starts[word_idx]
        )

    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(count_chars_before(words.offsets)),
        "n_repeat_words": arrays.segment_sum(ends - starts, span_offsets),
        "repeat_chars": arrays.segment_sum(
            count_chars_before(ends) - count_chars_before(starts), span_offsets
        ),
        "longest_repeat": longest_repeat,
        "repeat_spans": arrays.to_span_lists(starts, ends, words.offsets),
    }
    return pa.record_batch(metrics).to_struct_array()
