"""Count 64-bit keys extracted from texts, such as words or byte n-grams, and sum their values per document.

A corpus has about as many keys as words or bytes, far too many for one row each. Tasks therefore
pre-aggregate counts before the shuffle and look up the most frequent keys in a size-limited broadcast
table. The remaining rare keys are resolved by a join, so any vocabulary size works without pruning.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm import arrays

MAX_BROADCAST_KEYS = 1_000_000

_KEYS_PER_MERGE = 1 << 20

# Maps a text column to a flat array of keys and each text's offset into that array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the texts with its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_keys = [], 0
        for batch in arrays.slice_batches(batches, n_bytes=1 << 20):
            keys = np.sort(extract_keys(batch["text"])[0])
            run_starts = np.flatnonzero(arrays.run_starts(keys))
            partial_counts.append(
                (keys[run_starts], np.diff(run_starts, append=len(keys)))
            )
            n_keys += len(run_starts)
            if n_keys > 2 * _KEYS_PER_MERGE:
                partial_counts = [_merge_counts(partial_counts)]
                if (n_keys := len(partial_counts[0][0])) > _KEYS_PER_MERGE:
                    yield pa.record_batch(list(partial_counts.pop()), ["key", "n"])
                    n_keys = 0
        if partial_counts:
            yield pa.record_batch(list(_merge_counts(partial_counts)), ["key", "n"])

    return (
        texts.select("text")
        .mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return, per ``doc_id``, the key count (``n_keys``), match count (``n_found``) and sum of matched values (``total``).

    ``lookup`` has one row per ``key`` with a ``value`` and its frequency ``n``, and is scanned three times. At most
    ``broadcast_keys`` rows of three numbers are collected to the driver. This limit does not affect the result.
    """
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(lookup, broadcast_keys)
    )

    def look_up_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, values = broadcast_lookup.value
        index = pd.Index(keys)
        values = np.append(values, 0.0)
        for batch in arrays.slice_batches(batches):
            keys, offsets = extract_keys(batch["text"])
            lookup_indices = index.get_indexer(keys)
            doc_ids = batch["doc_id"].to_numpy()
            rare_indices = np.flatnonzero(lookup_indices < 0)
            n_keys = np.diff(offsets)
            n_rare = np.diff(np.searchsorted(rare_indices, offsets))
            zeros = np.zeros(len(rare_indices), np.int32)
            # Each document's subtotal row uses its doc_id as a placeholder join key, only to avoid skew.
            yield pa.record_batch(
                {
                    "doc_id": np.append(doc_ids, np.repeat(doc_ids, n_rare)),
                    "key": np.append(doc_ids, keys[rare_indices]),
                    "n_keys": np.append(n_keys, zeros),
                    "n_found": np.append(n_keys - n_rare, zeros),
                    "total": np.append(
                        arrays.segment_sum(values[lookup_indices], offsets), zeros
                    ),
                }
            )

    partial_sums = texts.mapInArrow(
        look_up_frequent_keys,
        "doc_id long, key long, n_keys long, n_found long, total double",
    )
    rare_value = F.when(F.col("n_keys") == 0, F.col("value"))
    return (
        partial_sums.join(lookup.select("key", "value").hint("merge"), "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_keys").alias("n_keys"),
            (F.sum("n_found") + F.count(rare_value)).alias("n_found"),
            F.sum(F.coalesce(rare_value, "total")).alias("total"),
        )
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(arrays.run_starts(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _collect_most_frequent(
    lookup: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` of the most frequent keys and their values, taking only whole frequency buckets."""
    frequency_bucket = F.floor(4 * F.log2("n"))
    n_rows, cutoff_bucket = 0, -1
    for bucket, size in sorted(
        lookup.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (n_rows := n_rows + size) > limit:
            cutoff_bucket = bucket
            break
    rows = (
        lookup.where(frequency_bucket > cutoff_bucket)
        .select("key", "value", "n")
        .toArrow()
        .sort_by([("n", "descending")])
    )
    return rows["key"].to_numpy(), rows["value"].to_numpy()
