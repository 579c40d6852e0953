"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010), for use within tasks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchgate.llm import arrays
from batchgate.llm.arrays import TextBuffer

_BITS_PER_HASH = 2
_HASHES_PER_INTEGER = 64 // _BITS_PER_HASH
_COLLISION_PROBABILITY = 0.5**_BITS_PER_HASH
_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """What counts as a near copy, and how hard to look for one.

    Two texts are near copies if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent``. The number of bands and the least estimate worth confirming are derived so that
    each overlooks a pair exactly at that threshold with a chance under ``miss_rate``; closer pairs far less.
    """

    shingle_words: int = 5
    min_percent: int = 80
    rows_per_band: int = 6
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """How many chances a pair gets to share a bucket."""
        shared = (self.min_percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-shared))
            if shared < 1
            else 1
        )

    @property
    def n_hashes(self) -> int:
        """The minima of a signature: those of the bands, and as many more as fill its last integer."""
        return (
            math.ceil(self.n_bands * self.rows_per_band / _HASHES_PER_INTEGER)
            * _HASHES_PER_INTEGER
        )

    @property
    def least_estimate(self) -> float:
        """The estimate below which a pair is not looked at, from the binomial tail of differing values."""
        n = self.n_hashes
        differs = (1 - self.min_percent / 100) * (1 - _COLLISION_PROBABILITY)
        n_differing, chance = 0, (1 - differs) ** n
        beyond = 1 - chance
        while beyond > self.miss_rate and n_differing < n:
            n_differing += 1
            chance *= (n - n_differing + 1) / n_differing * differs / (1 - differs)
            beyond -= chance
        return 1 - (n_differing + 0.5) / (n * (1 - _COLLISION_PROBABILITY))

    def shingle_sets(self, column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Per text its distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        texts = TextBuffer.of(pc.ascii_lower(column))
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        sets = []
        shingles = hashes.copy()
        words_left = words.offsets[
            arrays.parent_indices(words.offsets) + 1
        ] - np.arange(len(hashes))
        for extra in range(1, min(self.shingle_words, len(hashes))):
            longer = arrays.mix(shingles[:-extra]) + hashes[extra:]
            np.copyto(shingles[:-extra], longer, where=words_left[:-extra] > extra)
        for first, beyond in zip(
            words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
        ):
            ordered = np.sort(
                shingles[
                    first : min(beyond, max(first + 1, beyond - self.shingle_words + 1))
                ]
            )
            sets.append(ordered[arrays.run_starts(ordered)])
        return sets

    def sketch(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Per set a row of band keys, from its whole minima, and a row of their low bits packed into integers."""
        lanes = np.arange(self.n_hashes, dtype=np.uint64)
        multipliers = arrays.mix(lanes).astype(np.uint32) | 1
        minima = np.full((len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32)
        for least, shingles in zip(minima, sets, strict=True):
            narrow = shingles.astype(np.uint32)[:, None]
            for first in range(0, len(narrow), _SHINGLES_PER_STEP):
                np.minimum(
                    least,
                    (narrow[first : first + _SHINGLES_PER_STEP] * multipliers).min(
                        axis=0
                    ),
                    out=least,
                )

        # A product's own low bits are far from random, so the minima are scrambled first.
        minima = arrays.mix(lanes << 32 | minima)
        bands = (
            minima[:, : self.n_bands * self.rows_per_band]
            .reshape(len(sets), self.n_bands, -1)
            .sum(axis=2)
        )
        low_bits = (
            minima & (1 << _BITS_PER_HASH) - 1
        ) << lanes % _HASHES_PER_INTEGER * _BITS_PER_HASH
        return bands.view(np.int64), low_bits.reshape(
            len(sets), -1, _HASHES_PER_INTEGER
        ).sum(axis=2, dtype="<u8")

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The similarity of each left signature to each right one, less the values that agree by chance."""
        n_differing = np.zeros((len(left), len(right)), np.uint16)
        for ours, theirs in zip(left.T, right.T, strict=True):
            differences = ours[:, None] ^ theirs
            n_differing += np.bitwise_count(
                (differences | differences >> 1) & np.uint64(0x5555555555555555)
            )
        return 1 - n_differing / (self.n_hashes * (1 - _COLLISION_PROBABILITY))

    def confirmed(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Which of the other sets truly reach the threshold with this one, which is not empty."""
        sizes = np.array([len(other) for other in others])
        joined = np.concatenate(others)
        found = shingles.take(np.searchsorted(shingles, joined), mode="clip") == joined
        shared = arrays.segment_sum(found, arrays.lengths_to_offsets(sizes))
        return 100 * shared >= self.min_percent * (len(shingles) + sizes - shared)
