"""Fuzzy matching for file names that normalization cannot match: id suggestions and character substitution counts.

Both public functions take the output of ``reconcile.compare_names`` and compare a batch's *unmatched*
files and ids: those whose match key has no counterpart. Every file in a large batch may be misnamed,
so both avoid a cross join of files and ids for such batches.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.functions.text import format_codepoint
from batchgate.operators.joins import (
    join_dimension,
    tiled_join,
    union_all,
    with_group_aggregates,
)
from batchgate.operators.reconcile import is_nonblank_id
from batchgate.sources.scratch import materialize

MAX_DISTANCE = 3

# Up to this many unmatched ids per batch, brute-force comparison is cheaper than building an index.
BRUTE_FORCE_THRESHOLD = 256

# Generating and shuffling one deletion variant costs about as much as parity-filtering this many pairs.
VARIANT_COST = 30

_CHUNK_LENGTH = 4
_PARITY_WORDS = 4


def _filter_unmatched_names(names: DataFrame) -> DataFrame:
    return names.filter(
        (F.col("n_ids") == 0) | (is_nonblank_id() & (F.col("n_files") == 0))
    )


def suggest_ids(
    names: DataFrame,
    brute_force_threshold: int = BRUTE_FORCE_THRESHOLD,
    variant_cost: int = VARIANT_COST,
) -> DataFrame:
    """Return each unmatched file with the nearest unmatched id within ``MAX_DISTANCE`` edits and its distance.

    Levenshtein distance is computed on match keys. Ties are broken by the smallest id.
    """
    unmatched = with_group_aggregates(
        _filter_unmatched_names(names), ["batch_id"], n_candidates=F.count_if("is_id")
    )
    unmatched = materialize(unmatched, "strays")
    is_small_batch = F.col("n_candidates") <= brute_force_threshold

    files, candidates = _split_files_and_candidates(unmatched.filter(is_small_batch))
    matches = [
        _find_nearest_candidates(files.join(candidates, "batch_id"), MAX_DISTANCE)
    ]
    matches += _search_index(
        *_split_files_and_candidates(unmatched.filter(~is_small_batch)), variant_cost
    )

    suggestions = join_dimension(
        unmatched.filter("is_file"), union_all(*matches), ["batch_id", "key"], "left"
    )
    return suggestions.select(
        "batch_id", F.col("name").alias("filename_id"), "suggested_id", "distance"
    )


def _split_files_and_candidates(unmatched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return file keys and candidate ids, deduplicated by batch and key, keeping the smallest id for each key."""
    candidates = unmatched.filter(F.col("name") == F.col("first_id"))
    return (
        unmatched.filter("is_file").select("batch_id", "key").distinct(),
        candidates.select(
            "batch_id",
            F.col("key").alias("candidate_key"),
            F.col("name").alias("suggested_id"),
        ),
    )


def _find_nearest_candidates(pairs: DataFrame, max_distance: int) -> DataFrame:
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("key", "candidate_key", max_distance)
    )
    return (
        scored_pairs.filter(F.col("distance") >= 0)
        .groupBy("batch_id", "key")
        .agg(F.min(F.struct("distance", "suggested_id")).alias("best"))
        .select("batch_id", "key", "best.*")
    )


def _search_index(
    files: DataFrame, candidates: DataFrame, variant_cost: int
) -> list[DataFrame]:
    """Run an exact nearest-neighbour search using an inverted index of candidate key chunks.

    Each key is split into chunks. Given any d + 1 chunks, d edits leave at least one intact and shift it
    by at most d positions. A file is therefore compared only with candidates that contain one of its d + 1
    rarest chunks near the same position. Most files match at d = 1, the most selective pass. When names
    are so similar that even the rarest chunks are common, a bigram parity filter prunes most pairs. When
    they are very common, as in serial numbers, matching falls back to ``_join_on_deletion_variants``.
    """
    if files.isEmpty():
        return []
    files = _add_bigram_parities(files, "key")
    candidates = _add_bigram_parities(candidates, "candidate_key")
    index_keys = ["batch_id", "place", "chunk"]
    index = materialize(
        _explode_chunks(candidates, "candidate_key", MAX_DISTANCE), "chunk-index"
    )
    frequencies = index.groupBy(index_keys).agg(F.count("*").alias("frequency"))
    frequency_window = Window.partitionBy("batch_id", "key").orderBy(
        F.zeroifnull("frequency"), "place"
    )
    probes = join_dimension(
        _explode_chunks(files, "key", 0), frequencies, index_keys, "left"
    )
    probes = probes.withColumn("choice", F.row_number().over(frequency_window))
    probes = materialize(probes.filter(F.col("choice") <= MAX_DISTANCE + 1), "probes")

    matches = []
    for distance in range(1, MAX_DISTANCE + 1):
        active_probes = probes.filter(F.col("choice") <= distance + 1)
        n_index_hits = F.sum(F.zeroifnull("frequency")).over(
            Window.partitionBy("batch_id", "key")
        )
        n_variants = F.pow(F.length("key"), distance) / math.factorial(distance)
        active_probes = materialize(
            active_probes.withColumn(
                "is_crowded", n_index_hits > variant_cost * n_variants
            ),
            "probes",
        )
        pairs = tiled_join(
            active_probes.filter(~F.col("is_crowded")), index, index_keys
        ).filter(_passes_parity_filter(distance))
        high_fanout_files = active_probes.filter(
            F.col("is_crowded") & (F.col("choice") == 1)
        )
        if not high_fanout_files.isEmpty():
            pairs = union_all(
                pairs,
                _join_on_deletion_variants(high_fanout_files, candidates, distance),
            )
        matches.append(
            materialize(_find_nearest_candidates(pairs, distance), "suggestions")
        )
        probes = probes.join(matches[-1], ["batch_id", "key"], "left_anti")
    return matches


def _join_on_deletion_variants(
    files: DataFrame, candidates: DataFrame, distance: int
) -> DataFrame:
    """Return the pairs whose keys are equal after deleting up to ``distance`` characters from each.

    This includes every pair within ``distance`` edits. Join fan-out depends on key length, not batch size.
    """

    def explode_deletion_variants(df: DataFrame, key_column: str) -> DataFrame:
        variants = df.withColumns({"variant": F.col(key_column), "gap": F.lit(1)})
        for _ in range(distance):
            # Delete from left to right. Deleting one position past the end is a no-op.
            variants = variants.withColumn(
                "gap", F.explode(F.sequence("gap", F.length("variant") + 1))
            )
            variants = variants.withColumn(
                "variant", F.overlay("variant", F.lit(""), "gap", 1)
            )
        return variants.drop("gap")

    candidates = candidates.join(
        files.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    candidate_variants = explode_deletion_variants(
        candidates.select("batch_id", "candidate_key", "suggested_id"), "candidate_key"
    )
    return tiled_join(
        explode_deletion_variants(files.select("batch_id", "key"), "key"),
        candidate_variants,
        ["batch_id", "variant"],
    )


def _add_bigram_parities(df: DataFrame, key_column: str) -> DataFrame:
    """Add a parity signature, stored as 64-bit words, in which each bigram of the key toggles one bit."""
    bigram_hashes = F.expr(
        f"transform(sequence(1, length({key_column})), place -> hash(substr({key_column}, place, 2)))"
    )
    xor_template = "(bits, h) -> if(pmod(h >> 6, {n_words}) = {word}, bits ^ (1L << (h & 63)), bits)"
    parity_columns = {
        f"{key_column}_bits{word}": F.expr(
            f"aggregate(hashes, 0L, {xor_template.format(n_words=_PARITY_WORDS, word=word)})"
        )
        for word in range(_PARITY_WORDS)
    }
    repartitioned = df.repartition("batch_id", key_column)
    return (
        repartitioned.withColumn("hashes", bigram_hashes)
        .withColumns(parity_columns)
        .drop("hashes")
    )


def _passes_parity_filter(distance: int) -> Column:
    """Check that signatures differ by at most four bits per edit: an edit removes up to two bigrams and adds up to two."""
    hamming_distances = (
        F.expr(f"bit_count(key_bits{word} ^ candidate_key_bits{word})")
        for word in range(_PARITY_WORDS)
    )
    return sum(hamming_distances) <= 4 * distance


def _explode_chunks(df: DataFrame, key_column: str, max_shift: int) -> DataFrame:
    """Explode each key into one row per position (``place``) and ``chunk`` starting within ``max_shift`` of it.

    Chunks past the end of a key are truncated or empty, so even the shortest key yields enough chunks.
    """
    last_position = F.greatest(
        F.length(key_column) + max_shift, F.lit(MAX_DISTANCE * _CHUNK_LENGTH + 1)
    )
    positions = df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), last_position, F.lit(_CHUNK_LENGTH)))
    )
    starts = F.sequence(
        F.greatest(F.col("place") - max_shift, F.lit(1)), F.col("place") + max_shift
    )
    chunks = F.transform(
        starts, lambda start: F.substr(key_column, start, F.lit(_CHUNK_LENGTH))
    )
    return positions.withColumn("chunk", F.explode(F.array_distinct(chunks)))


def count_substitutions(names: DataFrame) -> DataFrame:
    """Count unmatched file/id pairs whose keys differ by a single substitution, grouped by character pair.

    Such keys are equal once the differing position is deleted. Keys are exploded by position and
    pre-aggregated by character before the join, so counts are multiplied without enumerating the pairs.
    """
    unmatched = _filter_unmatched_names(names).select(
        "batch_id", "key", "is_file", F.length("key").alias("length")
    )
    has_files_and_ids = F.bool_or("is_file") & ~F.bool_and("is_file")
    unmatched = with_group_aggregates(
        unmatched, ["batch_id", "length"], can_pair=has_files_and_ids
    ).filter("can_pair")

    position = F.col("place")
    deletions = materialize(unmatched, "strays").withColumn(
        "place", F.explode(F.sequence(F.lit(1), "length"))
    )
    deletions = deletions.withColumns(
        {
            "rest": F.overlay("key", F.lit(""), position, 1),
            "character": F.substring("key", position, 1),
        }
    )
    join_keys = ["batch_id", "place", "rest"]

    def count_by_character(condition: Column, side: str) -> DataFrame:
        by_character = deletions.filter(condition).groupBy(
            *join_keys, F.col("character").alias(f"{side}_character")
        )
        return by_character.agg(F.count("*").alias(f"{side}_count"))

    return (
        count_by_character(F.col("is_file"), "file")
        .join(count_by_character(~F.col("is_file"), "manifest"), join_keys)
        .groupBy(
            *(
                format_codepoint(f"{side}_character").alias(f"{side}_codepoint")
                for side in ("file", "manifest")
            )
        )
        .agg(
            F.sum(F.col("file_count") * F.col("manifest_count")).alias("n_pairs"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
    )
