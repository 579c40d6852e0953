"""Weighted mixing of data sources by sampling blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard
samples how many blocks to take from each source. A source's n-th sample is mapped through a keyed
permutation of its block indices, with a new permutation for each pass, so blocks are sampled without
replacement within a pass. Only sizes and block indices are shuffled until the texts are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.documents import (
    deduplicate_by_id,
    stage_table,
    unique_column_name,
    select_columns_like,
)
from batchgate.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_words,
    let,
    strip_whitespace,
)
from batchgate.llm.slots import SlotSampler

Source = str | None

MAX_SOURCES = 100_000

_DOCUMENTS_PER_SLICE = 256
_MAX_SLICE_BITS = 20


@dataclass(frozen=True)
class Mixer:
    """Samples a weighted mix of sources into blocks and shards.

    A budget of ``share`` times the corpus word count is allocated to the sources by weight. Each source is capped
    at ``max_passes`` times its own word count, and any excess is redistributed. Each source then contributes
    exactly its target word count. The mix is deterministic for a given ``seed``, regardless of input partitioning.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 512
    blocks_per_shard: int = 4096
    seed: int = 0

    def mix(
        self, docs: DataFrame, weight_fn: Callable[[Sequence[Source]], Sequence[float]]
    ) -> Mix:
        """Sample a mix. ``weight_fn`` maps the ``source`` values (sorted by code point, null last) to their weights.

        A null source is treated like any other, and documents with no words are never sampled. Rows with a
        null id are ignored, and rows with the same id count as one document. One row per source is
        collected to the driver, so more than ``MAX_SOURCES`` sources raises ``ValueError``.
        """
        spark = docs.sparkSession
        docs = deduplicate_by_id(docs)
        sizes = docs.select(
            "doc_id",
            F.col("source").cast("string"),
            count_words(F.col("text")).alias("size"),
        )
        sizes = stage_table(sizes, "sizes")
        totals = (
            sizes.groupBy("source")
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"There are more than {MAX_SOURCES} sources; group them first."
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        source_names = [row.source for row in totals]
        source_sizes = [row.size for row in totals]
        targets = self.targets(source_sizes, weight_fn(source_names))
        columns = {
            "source": pa.array(source_names, pa.string()),
            "source_number": np.arange(len(source_names)),
            "source_size": np.array(source_sizes, np.int64),
            "target": np.array(targets, float),
        }
        sources = F.broadcast(spark.createDataFrame(pa.table(columns)))
        doc_stats = sizes.join(
            sources, sizes["source"].eqNullSafe(sources["source"])
        ).drop(sources["source"])

        blocks = self._blocks(doc_stats, max((row.n for row in totals), default=0))
        target_words = np.rint(columns["target"]).astype(np.int64)
        sampler = SlotSampler(
            columns["source_size"],
            target_words,
            self.block_words,
            self.blocks_per_shard,
            self.seed,
        )
        segments = (
            sampler.table(spark)
            .join(blocks, ["source_number", "block"])
            .withColumn("length", F.least("length", F.col("n_words") - F.col("offset")))
            .filter("length > 0")
        )
        return Mix(
            docs,
            doc_stats,
            segments.select(
                "shard", "slot", "offset", "doc_id", "pass", "start", "length"
            ),
        )

    def targets(self, sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
        """Compute the target word count for each source."""
        if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
            raise ValueError("Every source needs a weight that is not negative.")
        targets = [0.0] * len(sizes)
        remaining_words = Fraction(self.share) * sum(sizes)
        remaining_weight = sum(map(Fraction, weights))
        nonzero_indices = (i for i, weight in enumerate(weights) if weight)
        # Process sources in the order they hit their cap, so their excess is redistributed to the remaining ones.
        for i in sorted(nonzero_indices, key=lambda i: sizes[i] / Fraction(weights[i])):
            target = min(
                remaining_words * Fraction(weights[i]) / remaining_weight,
                self.max_passes * sizes[i],
            )
            targets[i] = float(target)
            remaining_words = remaining_words - target
            remaining_weight = remaining_weight - Fraction(weights[i])
        return targets

    def _blocks(self, doc_stats: DataFrame, max_docs_per_source: int) -> DataFrame:
        """Split documents into block segments: ``start`` in the document, ``offset`` in the block, and ``length``.

        Each source is partitioned into slices by the leading bits of the sort hash. Cumulative word counts are
        computed within each slice and then across slice totals, so no task has to process an entire source.
        """
        slice_bits = min(
            max(1, (max_docs_per_source // _DOCUMENTS_PER_SLICE).bit_length()),
            _MAX_SLICE_BITS,
        )
        hashed_docs = doc_stats.filter("size > 0").select(
            "doc_id",
            "size",
            "source_number",
            F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("long")).alias("lot"),
        )
        hashed_docs = hashed_docs.withColumn(
            "slice", F.shiftright("lot", 64 - slice_bits)
        )

        def count_preceding_words(
            *order_by: str, partition_by: Sequence[str]
        ) -> Column:
            return F.sum("size").over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            ) - F.col("size")

        slice_keys = ["source_number", "slice"]
        slices = hashed_docs.groupBy(*slice_keys).agg(F.sum("size").alias("size"))
        slices = slices.select(
            *slice_keys,
            count_preceding_words("slice", partition_by=slice_keys[:1]).alias(
                "slice_start"
            ),
        )
        offset_in_slice = count_preceding_words(
            "lot", "doc_id", partition_by=slice_keys
        )
        doc_offsets = hashed_docs.join(slices, slice_keys).withColumn(
            "first", F.col("slice_start") + offset_in_slice
        )

        doc_start = F.col("first")
        doc_end = F.col("first") + F.col("size")
        block_start = F.col("block") * self.block_words
        block_ids = F.sequence(
            *(
                F.call_function("div", offset, F.lit(self.block_words))
                for offset in (doc_start, doc_end - 1)
            )
        )
        segment_start = F.greatest(doc_start, block_start)
        segment_end = F.least(doc_end, block_start + self.block_words)
        return doc_offsets.withColumn("block", F.explode(block_ids)).select(
            "source_number",
            "block",
            "doc_id",
            (segment_start - doc_start).alias("start"),
            (segment_start - block_start).alias("offset"),
            (segment_end - segment_start).alias("length"),
        )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    Each row of ``segments`` maps ``length`` words of ``doc_id``, beginning at word ``start``, to an output position
    (``shard``, ``slot``, ``offset``). ``pass`` is the zero-based pass over the source in which they were sampled.
    """

    docs: DataFrame
    sizes: DataFrame
    segments: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size`` in words, ``source_size``, ``target`` and total sampled words (``taken``)."""
        sampled_counts = self.segments.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot`` as ordered ``parts``, each with a ``doc_id`` and ``text``."""
        runs = self.segments.select(
            "doc_id",
            F.struct("start", "length", "shard", "slot", "offset").alias("run"),
        )
        parts = self._with_texts(
            self.docs.select("doc_id", "text"), runs, "part"
        ).select("doc_id", "part.*")
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return parts.groupBy("shard", "slot").agg(
            F.transform(sorted_parts, lambda part: part.dropFields("offset")).alias(
                "parts"
            )
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous run of a document's words in each pass.

        A fully sampled document keeps its original text; otherwise ``text`` holds the run. Other columns are unchanged.
        """
        end = F.col("start") + F.col("length")
        pass_window = Window.partitionBy("doc_id", "pass").orderBy("start")
        words_skipped = end - F.sum("length").over(pass_window)
        runs = (
            self.segments.repartition("doc_id")
            .withColumn("skipped", words_skipped)
            .groupBy("doc_id", "pass", "skipped")
            .agg(
                F.struct(
                    F.min("start").alias("start"), F.sum("length").alias("length")
                ).alias("run")
            )
        )
        part_col = unique_column_name(self.docs, "part")
        mixed_docs = self._with_texts(self.docs, runs, part_col).withColumn(
            "text", F.col(part_col)["text"]
        )
        return select_columns_like(self.docs, mixed_docs)

    def _with_texts(
        self, docs: DataFrame, runs: DataFrame, output_col: str
    ) -> DataFrame:
        """Return one row of ``docs`` per ``run`` of words, with the run and its ``text`` in ``output_col``.

        Runs are grouped by document before the join, so each document is tokenized at most once.
        """
        runs = (
            runs.groupBy("doc_id")
            .agg(F.collect_list("run").alias("runs"))
            .join(self.sizes, "doc_id")
        )
        runs = runs.select("doc_id", F.struct("runs", "size").alias(output_col))
        doc_info, text = F.col(output_col), F.col("text")

        def is_full_doc(run: Column) -> Column:
            return run["length"] == doc_info["size"]

        def extract_run_texts(words: Column) -> Column:
            def add_text(run: Column) -> Column:
                run_text = F.array_join(
                    F.slice(
                        words, run["start"].cast("int") + 1, run["length"].cast("int")
                    ),
                    "",
                )
                return run.withField(
                    "text",
                    F.when(is_full_doc(run), text).otherwise(
                        strip_whitespace(run_text)
                    ),
                )

            return F.transform(doc_info["runs"], add_text)

        words = F.when(
            ~F.forall(doc_info["runs"], is_full_doc),
            F.regexp_extract_all(
                text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        return docs.join(runs.hint("merge"), "doc_id").withColumn(
            output_col, F.explode(let(words, extract_run_texts))
        )


def weights_by_name(
    weights: Mapping[Source, float],
) -> Callable[[Sequence[Source]], list[float]]:
    """Return a weight function that looks up sources by name. Unlisted sources are excluded from the mix."""
    return lambda sources: [weights.get(source, 0) for source in sources]


def round_robin_weights(*weights: float) -> Callable[[Sequence[Source]], list[float]]:
    """Return a weight function that assigns ``weights`` to the sources in round-robin order."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]
