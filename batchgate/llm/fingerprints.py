"""Compact document fingerprints using one-permutation MinHash, implemented with built-in Spark functions only.

Each word shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum (Li,
Owen and Zhang, NeurIPS 2012). An empty bin takes the value of the first non-empty bin in its own probe sequence
(optimal densification; Shrivastava, ICML 2017). Only a few low bits of each bin are stored, which causes
random collisions that ``similarity`` corrects for (Li and König, WWW 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgate.llm.expressions import WORD_PATTERN, let, lower_ascii, null_to_empty

_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds column expressions that compute and compare fingerprints without a shuffle.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words is a single
    shingle, so null texts and texts with no words share a fingerprint. Duplicate rows get identical fingerprints.
    """

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.n_bins.bit_count() != 1
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits must be powers of two, with at most 16 bits and at least 64 in all."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the low bits of each bin, packed into an array of 64-bit integers."""
        words = F.regexp_extract_all(
            lower_ascii(null_to_empty(text)), F.lit(WORD_PATTERN), 0
        )
        min_hashes = let(let(words, self._sorted_hashes), self._bin_minima)
        return let(let(min_hashes, self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("long")

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, n: acc + n
        )
        return F.greatest(
            1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits)), F.lit(0.0)
        )

    def _bin(self, shingle_hash: Column) -> Column:
        return F.shiftright(shingle_hash, 64 - self.n_bins.bit_length()).cast("int")

    def _sorted_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, self.shingle_words)), 1
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(F.transform(starts, hash_shingle))

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if it is empty. Trailing empty bins are omitted."""

        def backfill_bins(value: Column, index: Column) -> Column:
            return F.array_repeat(
                value,
                self._bin(value)
                - F.coalesce(self._bin(F.get(hashes, index - 1)), F.lit(-1)),
            )

        backfilled = F.flatten(F.transform(hashes, backfill_bins))
        return F.transform(
            backfilled, lambda value, bin_id: F.when(self._bin(value) == bin_id, value)
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Densify the signature so that every bin has a value.

        The probe sequence is the bin itself, a few bins chosen by hash, and then all bins in hash order. That
        last step finds the first non-empty bin without probing each one. Each value is rehashed with its bin
        index, so bins filled from the same value do not have correlated collisions.
        """

        def densify_bin(candidates: Column, bin_id: Column) -> Column:
            probes = (
                F.get(min_hashes, F.pmod(F.hash(bin_id, F.lit(attempt)), self.n_bins))
                for attempt in range(_PROBES)
            )
            ranked = F.transform(
                candidates,
                lambda value: F.struct(
                    F.hash(self._bin(value), bin_id), value.alias("least")
                ),
            )
            return F.xxhash64(
                F.coalesce(
                    F.get(min_hashes, bin_id), *probes, F.array_min(ranked)["least"]
                ),
                bin_id,
            )

        bin_ids = F.sequence(F.lit(0), F.lit(self.n_bins - 1))
        non_empty_bins = F.filter(min_hashes, lambda value: value.isNotNull())
        return let(
            non_empty_bins,
            lambda candidates: F.transform(
                bin_ids, lambda bin_id: densify_bin(candidates, bin_id)
            ),
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        bins_per_long = 64 // self.bits
        starts = F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(bins_per_long))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long), zero, append_bits
            ),
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )
