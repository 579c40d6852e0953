"""Detect datasets duplicated under different ids, which id checks cannot catch.

The *content* of an experiment or a file is the set of its ``(gene_id, log2fc)`` pairs, its *members*.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.values import set_fingerprint
from batchgate.operators.joins import (
    PAIRS_PER_TASK,
    join_dimension,
    tiled_join,
    with_group_aggregates,
)
from batchgate.operators.ranking import with_rank
from batchgate.operators.staging import get_complete_rows
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)

# Sets at the similarity threshold share an LSH band with probability 1 - (1 - 0.8**4)**16 = 0.9998.
_NUM_BANDS = 16
_HASHES_PER_BAND = 4

# LSH buckets larger than this use prefix filtering instead of generating all pairs.
SMALL_BUCKET_SIZE = 32

_MEMBER_COLUMNS = ("gene_id", "log2fc")
_MEMBERS_PER_SLICE = 10_000


def _members(rows: DataFrame, *keys: Column | str) -> DataFrame:
    # Adding zero normalises -0.0 to 0.0.
    return rows.select(*keys, "gene_id", (F.col("log2fc") + 0.0).alias("log2fc"))


def find_duplicate_files(result_rows: DataFrame, de_results: DataFrame) -> DataFrame:
    """Match each pending file to every stored experiment with identical content and a different id.

    The minimum and maximum row hashes are unaffected by duplicate rows, so they identify candidate
    files without shuffling the rows. Only the candidates' rows are then deduplicated.
    """
    fingerprint = set_fingerprint(*_MEMBER_COLUMNS).alias("content")
    hash_bounds = F.array(
        F.min(F.xxhash64(*_MEMBER_COLUMNS)), F.max(F.xxhash64(*_MEMBER_COLUMNS))
    ).alias("extremes")
    stored = _members(de_results, F.col("experiment_id").alias("stored_id")).groupBy(
        "stored_id"
    )
    stored = materialize(
        stored.agg(fingerprint, hash_bounds, F.count("*").alias("n_pairs")), "contents"
    )

    file_key = ["batch_id", "file_name"]
    files = (
        _members(get_complete_rows(result_rows), *file_key)
        .groupBy(file_key)
        .agg(hash_bounds)
    )
    candidates = materialize(
        files.join(stored, "extremes", "left_semi"), "suspect-files"
    )
    members = _members(
        get_complete_rows(result_rows.join(candidates, file_key, "left_semi")),
        *SUBMISSION_KEY,
    ).distinct()
    return (
        tiled_join(
            materialize(members.groupBy(*SUBMISSION_KEY).agg(fingerprint), "contents"),
            stored,
            ["content"],
        )
        .filter(F.col("experiment_id") != F.col("stored_id"))
        .select(
            "batch_id",
            F.col("experiment_id").alias("file_experiment_id"),
            "stored_id",
            "n_pairs",
        )
    )


def find_near_duplicate_experiments(
    de_results: DataFrame, small_bucket_size: int = SMALL_BUCKET_SIZE
) -> DataFrame:
    """Return pairs of stored ids whose contents have a Jaccard similarity of at least ``MIN_SIMILARITY``.

    Exact duplicates are always found, and are collapsed before the search. For distinct contents,
    MinHash LSH generates candidate pairs and may miss about 1 in 5,000 at the threshold. Each
    candidate pair is then verified by computing its exact similarity.
    """
    sketches = materialize(_compute_sketches(de_results), "sketches")
    contents = sketches.groupBy("content", "size", "bands").agg(
        F.min("experiment_id").alias("experiment_id"), F.count("*").alias("n_copies")
    )
    contents = materialize(contents, "contents")

    similar = _verify_candidate_pairs(
        _generate_candidate_pairs(contents, de_results, small_bucket_size),
        contents,
        de_results,
    )
    identical = contents.filter(F.col("n_copies") > 1).select(
        "content", "content", "size", F.lit(1.0)
    )
    ids = sketches.select("content", "experiment_id")
    pairs = materialize(similar.union(identical), "similar").join(
        ids.toDF("content_a", "id_a"), "content_a"
    )
    pairs = tiled_join(pairs, ids.toDF("content_b", "id_b"), ["content_b"])
    return pairs.filter(
        (F.col("content_a") != F.col("content_b")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("experiment_a"),
        F.greatest("id_a", "id_b").alias("experiment_b"),
        "n_shared",
        "similarity",
    )


def _compute_sketches(de_results: DataFrame) -> DataFrame:
    """Compute each stored id's content fingerprint, size and MinHash band keys in a single aggregation."""
    members = _members(de_results, "experiment_id").withColumn(
        "member", F.xxhash64(*_MEMBER_COLUMNS)
    )
    seeds = (
        range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        for band in range(_NUM_BANDS)
    )
    bands = (
        F.xxhash64(*(F.expr(f"min(xxhash64(member, {seed}))") for seed in band))
        for band in seeds
    )
    return members.groupBy("experiment_id").agg(
        set_fingerprint(*_MEMBER_COLUMNS).alias("content"),
        F.count("*").alias("size"),
        F.array(*bands).alias("bands"),
    )


def _get_content_members(
    fingerprints: DataFrame, contents: DataFrame, de_results: DataFrame
) -> DataFrame:
    """Return ``(content, gene_id, log2fc)`` rows from one representative experiment per fingerprint."""
    representatives = contents.join(
        fingerprints.distinct(), "content", "left_semi"
    ).select("experiment_id", "content")
    return materialize(
        _members(
            join_dimension(de_results, representatives, ["experiment_id"]), "content"
        ),
        "members",
    )


def _generate_candidate_pairs(
    contents: DataFrame, de_results: DataFrame, small_bucket_size: int
) -> DataFrame:
    """Return the ``(content_a, content_b)`` candidate pairs to verify."""
    buckets = contents.select("content", F.explode("bands").alias("bucket"))
    buckets = with_group_aggregates(buckets, ["bucket"], n_contents=F.count("*"))
    buckets = materialize(buckets.filter(F.col("n_contents") > 1), "buckets")

    small_buckets = buckets.filter(F.col("n_contents") <= small_bucket_size).select(
        "bucket", "content"
    )
    pairs = (
        small_buckets.toDF("bucket", "content_a")
        .join(small_buckets.toDF("bucket", "content_b"), "bucket")
        .drop("bucket")
    )
    large_bucket_contents = buckets.filter(
        F.col("n_contents") > small_bucket_size
    ).select("content")
    if not large_bucket_contents.isEmpty():
        pairs = pairs.unionByName(
            _prefix_filter_pairs(
                _get_content_members(large_bucket_contents, contents, de_results)
            )
        )
    return pairs.filter(F.col("content_a") < F.col("content_b")).distinct()


def _prefix_filter_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate pairs by prefix filtering: similar sets must overlap in their rarest 20% of members.

    This has no false negatives, and avoids pairing the many sets that share only frequent members.
    """
    members = with_group_aggregates(members, _MEMBER_COLUMNS, frequency=F.count("*"))
    ranked = with_rank(members, ["content"], ["frequency", *_MEMBER_COLUMNS])
    suffix_length = F.col("group_size") - F.col("rank") + 1
    prefixes = ranked.filter(
        _meets_min_similarity(suffix_length, F.col("group_size"))
        & (F.col("frequency") > 1)
    )
    left, right = (
        prefixes.select(*_MEMBER_COLUMNS, F.col("content").alias(name))
        for name in ("content_a", "content_b")
    )
    return tiled_join(left, right, _MEMBER_COLUMNS).drop(*_MEMBER_COLUMNS)


def _verify_candidate_pairs(
    pairs: DataFrame, contents: DataFrame, de_results: DataFrame
) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``n_shared`` and ``similarity``.

    Pairs are first pruned by set size. The rest are compared by intersecting member arrays in chunks
    of bounded size, with the partition count scaled to the number of members to compare.
    """
    sizes = contents.select("content", "size")
    pairs = pairs.join(sizes.toDF("content_a", "size_a"), "content_a")
    pairs = pairs.join(sizes.toDF("content_b", "size_b"), "content_b")
    smaller_size = F.least("size_a", "size_b")
    larger_size = F.greatest("size_a", "size_b")
    pairs = materialize(
        pairs.filter(_meets_min_similarity(smaller_size, larger_size)), "proposed"
    )
    max_size, n_compared = (
        pairs.agg(F.max(larger_size), F.sum(larger_size)).fillna(1).first()
    )
    n_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_compared / PAIRS_PER_TASK),
    )

    fingerprints = pairs.select(
        F.explode(F.array("content_a", "content_b")).alias("content")
    )
    member = F.concat_ws(" ", "gene_id", F.col("log2fc").cast("string"))
    chunks = (
        _get_content_members(fingerprints, contents, de_results)
        .groupBy(
            "content",
            F.pmod(F.xxhash64(member), math.ceil(max_size / _MEMBERS_PER_SLICE)).alias(
                "slice"
            ),
        )
        .agg(F.collect_list(member))
    )
    overlaps = (
        pairs.join(
            chunks.toDF("content_a", "slice", "members_a").hint("merge"), "content_a"
        )
        .repartition(n_partitions, "content_b", "slice")
        .join(
            chunks.toDF("content_b", "slice", "members_b").hint("merge"),
            ["content_b", "slice"],
        )
        .groupBy(*pairs.columns)
        .agg(
            F.sum(F.size(F.array_intersect("members_a", "members_b"))).alias("n_shared")
        )
    )
    n_shared = F.col("n_shared")
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    return overlaps.filter(_meets_min_similarity(n_shared, union_size)).select(
        "content_a",
        "content_b",
        "n_shared",
        (n_shared / union_size).alias("similarity"),
    )


def _meets_min_similarity(numerator: Column, denominator: Column) -> Column:
    return (
        numerator * MIN_SIMILARITY.denominator >= denominator * MIN_SIMILARITY.numerator
    )
