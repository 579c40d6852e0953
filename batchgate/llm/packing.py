"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm import arrays
from batchgate.llm.bin_completion import pack_sizes
from batchgate.llm.documents import stage_table, unique_column_name
from batchgate.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, ids_to_binary


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize each row into chunks: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and binary ``ids``.

    A document longer than ``capacity`` is split so that all chunks but the first are full. A null or empty
    text yields only the end token. Every row is processed, including rows with a null id and duplicates,
    such as those from an upsampled source. Other columns are dropped.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode(batches):
            chunk_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // capacity))
            rows = arrays.parent_indices(chunk_offsets)
            chunk_idx = np.arange(chunk_offsets[-1])
            bounds = np.append(
                0,
                offsets[rows + 1]
                - capacity * (chunk_offsets[rows + 1] - 1 - chunk_idx),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": (chunk_idx - chunk_offsets[rows]).astype(np.int32),
                    "start": bounds[:-1] - offsets[rows],
                    "length": np.diff(bounds),
                    "ids": ids_to_binary(ids, bounds),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    pieces_per_group: int = 50_000,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, using the fewest sequences the search finds.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; all columns are preserved.
    Chunks are hash-partitioned into groups of about ``pieces_per_group``, so each group reflects the length
    distribution of the corpus. A task packs a group by bin completion, using only the lengths, and never
    does worse than best-fit decreasing, however small the ``steps_per_piece`` search budget is.
    """
    id_col = unique_column_name(chunks, "row")
    # Materialize the row ids so they stay stable across retries.
    chunks = stage_table(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    n_groups = max(1, math.ceil(chunks.count() / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("length", "lot", "row")]
        )
        lengths = group["length"].fill_null(0).to_numpy()
        if lengths[0] < 1 or lengths[-1] > capacity:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
        counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        bins = pack_sizes(counts, steps_per_piece * max(len(group), 1000))
        sizes = np.concatenate(bins)
        bin_offsets = arrays.lengths_to_offsets([len(items) for items in bins])
        sequence_idx = arrays.parent_indices(bin_offsets)
        token_offsets = arrays.lengths_to_offsets(sizes)
        size_order = np.argsort(sizes, kind="stable")
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": (sequence_idx * n_groups + key[0].as_py())[size_order],
                "offset": (
                    token_offsets[:-1] - token_offsets[bin_offsets[sequence_idx]]
                )[size_order],
            }
        )

    hashed = chunks.select(
        F.col(id_col).alias("row"),
        "length",
        F.xxhash64("doc_id", "piece", "length").alias("lot"),
    )
    assignments = (
        hashed.withColumn("group", F.pmod(F.xxhash64("lot", "row"), F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    return chunks.join(
        assignments.withColumnRenamed("row", id_col).hint("shuffle_hash"), id_col
    ).drop(id_col)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Build training sequences from chunks that have ``ids`` and were packed with the same ``capacity``.

    Each row has ``sequence_id``, ``n_tokens``, binary ``ids`` padded with ``pad_id``, and the ordered
    ``pieces``, whose ``offset`` and ``length`` define the attention mask boundaries.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids,
        capacity * np.dtype(TOKEN_ID_DTYPE).itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    overflow_error = F.raise_error(f"A sequence has more than {capacity} tokens.")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .withColumn(
            "ids",
            F.when(F.col("n_tokens") > capacity, overflow_error).otherwise(padded),
        )
        .withColumn(
            "pieces", F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
        )
    )
