"""A compact binary format for tokenized corpora, written and read on the executors.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so that common tokens
take one byte in ``stream_vbyte``. A folder contains:

``ranks.json``
    The token id for each rank. It is written last, so a folder without it is incomplete.
``<start>.tokens``
    Consecutive documents in ascending ``doc_id`` order, where ``start`` is the number of preceding tokens.
    Layout (little-endian): the magic bytes ``TOKENS01``; ``start``, the document count and the token count as
    64-bit integers; the 64-bit document ids; the 32-bit document lengths; the control bytes; the data bytes.
"""

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm import arrays, stream_vbyte
from batchgate.llm.documents import stage_table, get_texts_by_id
from batchgate.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    ids_to_binary,
    binary_to_ids,
)
from batchgate.sources.files import Directory
from batchgate.sources.locations import Location
from batchgate.sources.tables import literal_path

_MAGIC = b"TOKENS01"
_HEADER_FORMAT = "<8sqqq"
_RANKS_FILE = "ranks.json"


def write_tokens(
    docs: DataFrame, encoder: Encoder, folder: str, ids_per_file: int = 4 << 20
) -> int:
    """Tokenize all documents, write them to a new or empty folder, and return the number of token files.

    A null or empty text encodes to just the end token, and empty input produces a valid folder with no token
    files. Rows with a null id are ignored, rows with the same id count as one document, and other columns are
    dropped. Texts are shuffled once, to sort by id. A file rolls over once it reaches ``ids_per_file`` tokens.
    """
    spark = docs.sparkSession
    target = Directory.vacant(spark, folder)
    sorted_texts = (
        get_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokens = stage_table(
        sorted_texts.withColumn("part", F.spark_partition_id()).mapInArrow(
            partial(_tokenize, encoder),
            "part int, start long, doc_id long, n_tokens long, ids binary",
        ),
        "tokens",
    )

    # The driver collects only one row per vocabulary id and one per partition.
    partial_counts = tokens.select("ids").mapInArrow(
        partial(_count_ids, encoder.n_ids), "id long, n long"
    )
    id_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    rank_to_id = id_counts.sort_by([("n", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()
    partition_sizes = dict(sorted(tokens.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = np.zeros(max(partition_sizes, default=0) + 1, np.int64)
    partition_offsets[list(partition_sizes)] = list(
        accumulate(partition_sizes.values(), initial=0)
    )[:-1]
    id_to_rank = np.zeros(encoder.n_ids, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    write_partition = partial(
        _write_files,
        target,
        spark.sparkContext.broadcast((id_to_rank, partition_offsets)),
        ids_per_file,
    )
    n_files = tokens.mapInArrow(write_partition, "start long").count()
    (Location(spark, folder) / _RANKS_FILE).write_text(json.dumps(rank_to_id.tolist()))
    return n_files


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``."""
    rank_to_id = np.array(
        json.loads((Location(spark, folder) / _RANKS_FILE).read_text()), TOKEN_ID_DTYPE
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                decode_file(content.as_buffer(), rank_to_id)
                for content in batch["content"]
            )

    files = spark.read.load(
        literal_path(folder), "binaryFile", pathGlobFilter="*.tokens"
    )
    return files.select("content").mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_file(content: bytes | pa.Buffer, rank_to_id: np.ndarray) -> pa.RecordBatch:
    """Decode one token file into a record batch with the same schema as ``read_tokens``."""
    magic, start, n_documents, n_ids = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("This is not a token file.")
    section_sizes = (
        struct.calcsize(_HEADER_FORMAT),
        8 * n_documents,
        4 * n_documents,
        stream_vbyte.count_control_bytes(n_ids),
    )
    _, doc_ids, lengths, control, data = np.split(
        np.frombuffer(content, np.uint8), np.cumsum(section_sizes)
    )
    offsets = arrays.lengths_to_offsets(lengths.view("<u4"))
    ids = ids_to_binary(
        rank_to_id.take(stream_vbyte.decode(control, data, n_ids)), offsets
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.view("<i8").copy(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
    )


def _tokenize(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_offset = 0
    for batch, ids, offsets in encoder.encode(batches):
        yield pa.record_batch(
            {
                "part": batch["part"],
                "start": batch_offset + offsets[:-1],
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_binary(ids, offsets),
            }
        )
        batch_offset += len(ids)


def _count_ids(
    n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in arrays.slice_batches(batches, "ids", 1 << 20):
        counts += np.bincount(binary_to_ids(batch["ids"]), minlength=n_ids)
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _iter_contiguous_runs(
    batches: Iterator[pa.RecordBatch], partition_offsets: np.ndarray, ids_per_file: int
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Yield contiguous runs of documents with their start offsets, even if the scan split or coalesced partitions."""
    run, start, end = [], 0, 0
    for batch in arrays.slice_batches(batches, "ids", min(1 << 20, ids_per_file)):
        starts = partition_offsets[batch["part"].to_numpy()] + batch["start"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        boundaries = [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(batch)]
        for start_row, end_row in zip(boundaries[:-1], boundaries[1:], strict=True):
            if run and (starts[start_row] != end or end - start >= ids_per_file):
                yield start, run
                run = []
            start = start if run else starts[start_row]
            end = ends[end_row - 1]
            run.append(batch.slice(start_row, end_row - start_row))
    if run:
        yield start, run


def _write_files(
    target: Directory,
    tables: Broadcast,
    ids_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token files. Idempotent: a retried task writes the same files under the same names."""
    id_to_rank, partition_offsets = tables.value
    for start, run in _iter_contiguous_runs(batches, partition_offsets, ids_per_file):
        documents = pa.Table.from_batches(run)
        ranks = np.concatenate(
            [id_to_rank.take(binary_to_ids(batch["ids"])) for batch in run]
        )
        sections = (
            struct.pack(_HEADER_FORMAT, _MAGIC, start, len(documents), len(ranks)),
            documents["doc_id"].to_numpy().astype("<i8"),
            documents["n_tokens"].to_numpy().astype("<u4"),
            *stream_vbyte.encode(ranks),
        )
        with target.create(f"{start:018d}.tokens") as stream:
            stream.writelines(sections)
        yield pa.record_batch({"start": [start]})
