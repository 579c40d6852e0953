"""Near-duplicate clustering with b-bit MinHash, verifying every match against the full shingle sets.

LSH banding assigns likely duplicates to a shared bucket, packed signatures filter the candidate pairs, and
the shingle sets verify them. Only the clusters are needed, so two documents already known to be in the same
cluster (they have the same *label*) are never compared, and the list of pairs is never materialized:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each document that shares a bucket is assigned to one *home* group of bounded size, keyed by the smallest
   id in its buckets, and a task links all near duplicates within that group. This finds most matches.
3. A large cluster spans many home groups. While a bucket holds too many of its partial clusters, their
   representatives are compared, which reduces their number by a factor of the home group size per iteration.
4. The remaining pairs, which share a bucket but differ in home group and label, are all filtered by
   signature, in tiles. One document of each candidate pair is then sent as a *probe* to the other's home
   group, once regardless of how many candidates it has there, and compared with them. No cap is applied.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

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
    select_columns_like,
)
from batchgate.llm.minhash import MinHash
from batchgate.operators.components import with_component
from batchgate.operators.joins import join_dimension, union_all, with_group_aggregates

_BYTES_PER_MEMBER = 64 << 10
_HOMES_PER_TILE = 2

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), home_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` per document.

    Words are compared with A-Z lowercased. Null texts and texts without words have no shingles and match
    nothing. Rows with a null id are ignored, rows that share an id count as one document, and other
    columns are dropped. ``home_size`` is the approximate number of texts a task compares at a time.
    """
    texts = get_texts_by_id(docs)
    sketches = stage_table(
        texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCH_SCHEMA),
        "sketches",
    )
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    id_map = stage_table(
        with_group_aggregates(digests, ["digest"], first=F.min("doc_id")).drop(
            "digest"
        ),
        "equal-sets",
    )
    unique_sketches = sketches.join(
        id_map.filter("doc_id = first").hint("shuffle_hash"), "doc_id", "left_semi"
    )

    banded = unique_sketches.select("doc_id", F.explode("bands").alias("bucket"))
    collisions = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = stage_table(
        join_dimension(banded, collisions.drop("n"), ["bucket"]), "buckets"
    )
    pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
    candidates = pivots.join(
        sketches.select("doc_id", "signature").hint("merge"), "doc_id"
    )
    candidates = (
        candidates.hint("merge")
        .join(texts, "doc_id")
        .withColumn("n_bytes", F.octet_length("text"))
    )
    candidates = stage_table(candidates, "candidates")

    labels = _CandidateLinker(
        minhash, home_size, members.drop("pivot"), candidates
    ).labels()
    labelled = id_map.join(
        labels.select(F.col("doc_id").alias("first"), "label").hint("merge"),
        "first",
        "left",
    )
    labelled = labelled.select("doc_id", F.coalesce("label", "first").alias("label"))
    clusters = with_group_aggregates(labelled, ["label"], component_id=F.min("doc_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(clusters.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = stage_table(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id"),
        "copies",
    )
    return select_columns_like(
        docs, docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    )


class _CandidateLinker:
    """Runs steps 2 to 4 on the ``members`` of shared buckets and the texts and signatures in ``candidates``."""

    def __init__(
        self,
        minhash: MinHash,
        home_size: int,
        members: DataFrame,
        candidates: DataFrame,
    ):
        self._minhash = minhash
        self._home_size = home_size
        self._members = members
        self._candidates = candidates

    def labels(self) -> DataFrame:
        """Return the ``doc_id``, ``home`` and final ``label`` of every candidate."""
        homes = self._dealt(
            self._candidates.select("pivot", "doc_id", F.col("doc_id").alias("label")),
            "pivot",
        )
        nodes = stage_table(
            self._link(homes, side="label").toDF("doc_id", "home", "label"), "labels"
        )
        members = self._members.join(nodes.hint("merge"), "doc_id")
        partials = _parts(
            members.withColumns(
                {"n": F.lit(1), "min_home": F.col("home"), "max_home": F.col("home")}
            )
        )
        buckets = _find_unresolved_buckets(partials)
        while not (
            oversized := buckets.filter(F.col("n_in_other_groups") > self._home_size)
        ).isEmpty():
            reps = (
                partials.filter("n > 1")
                .join(oversized, "bucket", "left_semi")
                .select("bucket", "doc_id", "label")
            )
            merges = _compute_label_merges(
                self._link(self._dealt(reps, "bucket"), side="label")
            )
            if merges is None:
                break
            nodes = stage_table(_apply_label_merges(nodes, merges), "labels")
            partials = _parts(
                _apply_label_merges(
                    partials.join(buckets.hint("merge"), "bucket", "left_semi"), merges
                )
            )
            buckets = _find_unresolved_buckets(partials)
        if buckets.isEmpty():
            return nodes

        probes = stage_table(
            self._dealt(stage_table(self._visits(nodes, buckets), "visits"), "home"),
            "guests",
        )
        targets = join_dimension(
            nodes, probes.select("home", "group").distinct(), ["home"]
        )
        combined = union_all(
            probes.withColumn("is_guest", F.lit(True)),
            targets.withColumn("is_guest", F.lit(False)),
        )
        merges = _compute_label_merges(self._link(combined, side="is_guest"))
        return nodes if merges is None else _apply_label_merges(nodes, merges)

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        """Add a salted ``group`` that splits each key's rows into bounded groups. Long texts count as several rows."""
        df = df.join(
            self._candidates.select("doc_id", "n_bytes").hint("merge"), "doc_id"
        )
        total_weight = F.sum(F.ceil(F.col("n_bytes") / _BYTES_PER_MEMBER))
        with_counts = with_group_aggregates(
            df, [key], n_groups=F.ceil(total_weight / self._home_size)
        )
        return with_counts.withColumn(
            "group", F.xxhash64(key, F.pmod(F.xxhash64(key, "doc_id"), "n_groups"))
        )

    def _link(self, grouped: DataFrame, side: str) -> DataFrame:
        """Link a group's matches that differ in ``side``; return each row's label, group and smallest linked label."""
        minhash = self._minhash
        return (
            grouped.select("group", "doc_id", "label", F.col(side).alias("side"))
            .join(
                self._candidates.select("doc_id", "signature", "text").hint("merge"),
                "doc_id",
            )
            .groupBy("group")
            .applyInArrow(
                lambda group: _link_group(minhash, group),
                "label long, group long, least long",
            )
        )

    def _visits(self, nodes: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the probes: the ``doc_id`` and ``label`` of documents that may have a new match in another ``home``.

        Each bucket is split into blocks of whole home groups, with the main label's blocks last. A tile is a pair of
        blocks, at most one from the main label, so the cost of a large cluster with few outliers is linear in its size.
        """
        minhash = self._minhash
        tile_size = _HOMES_PER_TILE * self._home_size
        n_other_blocks, n_main_blocks = (
            F.ceil(F.col(column) / tile_size) for column in ("n_others", "n_main")
        )
        is_main = F.col("label") == F.col("main")
        salt = F.xxhash64("bucket", "home")
        block = F.when(is_main, n_other_blocks + F.pmod(salt, n_main_blocks)).otherwise(
            F.pmod(salt, n_other_blocks)
        )
        peer_ids = F.sequence(
            F.lit(0),
            F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
            - 1,
        )
        node_signatures = nodes.join(
            self._candidates.select("doc_id", "signature").hint("merge"), "doc_id"
        )
        tiled = (
            self._members.join(buckets.hint("merge"), "bucket")
            .join(node_signatures.hint("merge"), "doc_id")
            .withColumns({"is_main": is_main, "block": block})
            .select(
                "bucket",
                "doc_id",
                "home",
                "label",
                "signature",
                "is_main",
                "block",
                F.explode(peer_ids),
            )
            .withColumn(
                "tile", F.xxhash64(F.least("block", "col"), F.greatest("block", "col"))
            )
        )
        probes = tiled.groupBy("bucket", "tile").applyInArrow(
            lambda tile: _screen_tile(minhash, tile),
            "doc_id long, label long, home long",
        )
        return probes.distinct()


def _parts(members: DataFrame) -> DataFrame:
    """Aggregate by bucket and label: member count ``n``, range of home groups, and a representative ``doc_id``."""
    agg_funcs = {"n": F.sum, "min_home": F.min, "max_home": F.max, "doc_id": F.min}
    partials = members.groupBy("bucket", "label").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    return stage_table(partials, "bucket-parts")


def _find_unresolved_buckets(partials: DataFrame) -> DataFrame:
    """Return buckets spanning several labels and home groups, with the ``main`` label and main/other member counts."""
    largest = F.max(F.struct("n", "label"))
    buckets = partials.groupBy("bucket").agg(
        largest["label"].alias("main"),
        largest["n"].alias("n_main"),
        (F.sum("n") - largest["n"]).alias("n_others"),
        (F.sum("n") - largest["n"] - F.count_if(F.col("n") == 1)).alias(
            "n_in_other_groups"
        ),
        (F.min("min_home") != F.max("max_home")).alias("spans_homes"),
    )
    return stage_table(
        buckets.filter("spans_homes AND n_others > 0").drop("spans_homes"),
        "open-buckets",
    )


def _compute_label_merges(linked: DataFrame) -> DataFrame | None:
    """Map each ``label`` linked to another to its connected ``component``; return None if there are no links."""
    edges = stage_table(
        linked.filter("label != least").select("label", "least").distinct(), "links"
    )
    if edges.isEmpty():
        return None
    star_edges = edges.select(
        F.explode(F.array("label", "least")).alias("label"), "least"
    )
    return with_component(star_edges.select("label").distinct(), star_edges, "label")


def _apply_label_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = join_dimension(df, merges, ["label"], "left")
    return merged.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"])
        bands, signatures = minhash.sketch(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
                "bands": pa.FixedSizeListArray.from_arrays(
                    bands.ravel(), minhash.n_bands
                ).cast(pa.list_(pa.int64())),
            }
        )


def _decode_signatures(table: pa.Table) -> np.ndarray:
    return (
        TextBuffer.of(table["signature"]).data[:-8].view("<u8").reshape(len(table), -1)
    )


def _screen_tile(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Return probes for a tile's candidate pairs, targeting the main label's side or else the smaller ``home`` id."""
    homes, labels, blocks, is_main = (
        tile[name].to_numpy() for name in ("home", "label", "block", "is_main")
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    signatures = _decode_signatures(tile)
    left_idx, right_idx = np.nonzero(
        minhash.estimates(signatures[left], signatures[right]) >= minhash.least_estimate
    )
    probes = np.append(left[left_idx], right[right_idx])
    targets = np.append(right[right_idx], left[left_idx])
    is_new = (homes[probes] != homes[targets]) & (labels[probes] != labels[targets])
    is_probe = (
        is_new
        & ~is_main[probes]
        & (is_main[targets] | (homes[probes] > homes[targets]))
    )
    distinct_homes, home_idx = np.unique(homes, return_inverse=True)
    probes, dest_idx = np.divmod(
        np.unique(probes[is_probe] * len(tile) + home_idx[targets[is_probe]]), len(tile)
    )
    return (
        tile.select(["doc_id", "label"])
        .take(probes)
        .append_column("home", pa.array(distinct_homes[dest_idx]))
    )


def _link_group(minhash: MinHash, group: pa.Table) -> pa.Table:
    roots = group["label"].to_numpy().copy()
    sides = group["side"].to_numpy()
    signatures = _decode_signatures(group)
    is_candidate = (
        minhash.estimates(signatures, signatures) >= minhash.least_estimate
    ) & (sides[:, None] != sides)
    is_candidate = np.triu(is_candidate, 1)
    if is_candidate.any():
        batches = arrays.slice_batches(group.to_batches())
        shingle_sets = [
            shingles
            for batch in batches
            for shingles in minhash.shingle_sets(batch["text"])
        ]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[row] & (roots != roots[row]))
            if len(candidates):
                is_match = minhash.confirmed(
                    shingle_sets[row],
                    [shingle_sets[candidate] for candidate in candidates],
                )
                linked_roots = roots[np.append(candidates[is_match], row)]
                roots[(roots[:, None] == linked_roots).any(axis=1)] = linked_roots.min()
    return pa.table({"label": group["label"], "group": group["group"], "least": roots})
