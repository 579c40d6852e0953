"""Sample a source and block for each slot in the shards of a data mix."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchgate.llm import arrays

_SHARDS_PER_BATCH = 64
_FEISTEL_ROUNDS = 6


class SlotSampler:
    """Assigns source blocks to slots, given the source ``sizes`` and sampling ``targets`` in words.

    Each batch of shards gets its exact share of every source's draws, so tasks need no coordination.
    A source's partial final block comes last in each epoch, and its last draw is truncated to meet the target.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_words: int,
        blocks_per_shard: int,
        seed: int,
    ):
        self._sizes = sizes
        self._wanted = targets
        self._block_words = block_words
        self._seed = seed
        self._n_blocks = -(-sizes // block_words)
        n_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self._n_draws = n_epochs * self._n_blocks - (-remainder // block_words)
        self._n_shards = math.ceil(self._n_draws.sum() / blocks_per_shard)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``source_number``, ``pass``, ``block`` and ``n_words`` to use per ``shard`` and ``slot``."""
        n_batches = max(1, math.ceil(self._n_shards / _SHARDS_PER_BATCH))
        slots = spark.range(0, self._n_shards, _SHARDS_PER_BATCH, n_batches).mapInArrow(
            self._fill_batches,
            "shard long, slot long, source_number long, pass long, block long, n_words long",
        )
        # Force a sort-merge join: the planner estimates one row per batch and would broadcast the slots.
        return slots.hint("merge")

    def _fill_batches(
        self, start_shards: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for start in (
            shard for batch in start_shards for shard in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([self._seed, start])
            end = min(start + _SHARDS_PER_BATCH, self._n_shards)
            draw_offsets = self._draws_before(start)
            draw_ends = self._draws_before(end)
            for shard in range(start, end):
                counts = sample_counts(
                    rng,
                    (draw_ends - draw_offsets).sum() // (end - shard),
                    draw_ends - draw_offsets,
                )
                slot_columns = {
                    "shard": np.full(counts.sum(), shard),
                    "slot": rng.permutation(counts.sum()),
                }
                yield pa.record_batch(slot_columns | self._blocks(draw_offsets, counts))
                draw_offsets = draw_offsets + counts

    def _draws_before(self, shard: int) -> np.ndarray:
        return (self._n_draws.astype(object) * shard // self._n_shards).astype(np.int64)

    def _blocks(
        self, draw_offsets: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the next ``counts`` blocks of each source, after the ``draw_offsets`` blocks already drawn."""
        source = arrays.parent_indices(arrays.lengths_to_offsets(counts))
        epoch, position = np.divmod(
            arrays.concat_ranges(draw_offsets, counts), self._n_blocks[source]
        )
        keys = arrays.mix(
            arrays.mix((source << 32 | epoch).view(np.uint64)) + np.uint64(self._seed)
        )
        remaining_words = (
            self._wanted[source]
            - epoch * self._sizes[source]
            - position * self._block_words
        )
        return {
            "source_number": source,
            "pass": epoch,
            "block": permute(position, self._sizes[source] // self._block_words, keys),
            "n_words": np.minimum(remaining_words, self._block_words),
        }


def sample_counts(rng: np.random.Generator, n: int, quotas: np.ndarray) -> np.ndarray:
    """Draw a multinomial sample of size ``n`` weighted by ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while n_missing := n - counts.sum():
        remaining = quotas - counts
        counts = np.minimum(
            counts + rng.multinomial(n_missing, remaining / remaining.sum()), quotas
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, leaving out-of-range indices unchanged.

    A Feistel network permutes the range up to the next power of four, with cycle walking until the result is in range
    (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ arrays.mix(keys[pending] + (right << 3 | round_idx)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)
