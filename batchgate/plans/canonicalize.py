"""Copy batch folders, replacing every delta variant with the Greek capital delta."""

import hashlib
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchgate.functions.filenames import CSV_SUFFIX
from batchgate.functions.text import DELTA_VARIANTS, replace_variants, variant_pattern
from batchgate.operators.joins import with_group_aggregates
from batchgate.sources.files import READ_BYTES, Directory, ReadPlan
from batchgate.sources.folders import BatchFolders
from batchgate.sources.scratch import materialize

_VARIANT_PATTERN = re.compile(variant_pattern())

_COPIED_FILE_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_path": pa.string(),
        "new_path": pa.string(),
        "name_clash": pa.bool_(),
        "n_replaced": pa.int64(),
        "content_sha256": pa.string(),
        "size": pa.int64(),
    }
)


@dataclass(frozen=True)
class CanonicalCopy:
    """The output folders and report produced by ``copy_canonical``."""

    folders: BatchFolders

    report: DataFrame
    """One row per input file, with ``new_path``, ``name_clash``, ``n_replaced`` and the copy's ``content_sha256``."""


def canonicalize_folders(
    spark: SparkSession, input_folder: str, output_folder: str
) -> CanonicalCopy:
    """Run ``copy_canonical`` on ``input_folder``, which is either a batch folder or a parent of batch folders."""
    return copy_canonical(BatchFolders.at(spark, input_folder), output_folder)


def copy_canonical(source_folders: BatchFolders, output_folder: str) -> CanonicalCopy:
    """Copy batch folders into a new ``output_folder``, canonicalizing delta characters.

    Variants are replaced in the contents and paths of CSV files. All other bytes and files are copied
    unchanged, including invalid UTF-8. Files whose new paths would collide all keep their original paths.
    """
    target = Directory.vacant(source_folders.listing.sparkSession, output_folder)

    files = source_folders.listing.where(F.isnotnull("file_path"))
    plan = _plan_paths(files).repartition(
        ReadPlan.of(files).n_tasks, "folder", "file_path"
    )
    copy_partition = partial(_copy_files, source_folders.root, target)
    copied = materialize(
        plan.mapInArrow(copy_partition, from_arrow_schema(_COPIED_FILE_SCHEMA)),
        "copied-files",
    )

    empty_folders = source_folders.listing.where(F.isnull("file_path"))
    listing = empty_folders.union(copied.select("folder", "new_path", "size"))
    return CanonicalCopy(
        BatchFolders(target, listing),
        copied.withColumnRenamed("folder", "batch_id").drop("size"),
    )


def _plan_paths(files: DataFrame) -> DataFrame:
    path = F.col("file_path")
    candidate_paths = files.withColumn(
        "wished_path",
        F.when(path.endswith(CSV_SUFFIX), replace_variants("file_path")).otherwise(
            path
        ),
    )
    flagged_paths = with_group_aggregates(
        candidate_paths, ["folder", "wished_path"], name_clash=F.count("*") > 1
    )
    new_path = F.when(F.col("name_clash"), path).otherwise(F.col("wished_path"))
    return flagged_paths.select(
        "folder", "file_path", new_path.alias("new_path"), "name_clash"
    )


def _copy_files(
    source: Directory, target: Directory, plan: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record_batch in plan:
        copied = [
            file | _copy_file(source, target, file) for file in record_batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(copied, _COPIED_FILE_SCHEMA)


def _copy_file(source: Directory, target: Directory, file: dict) -> dict:
    digest, n_replaced, size = hashlib.sha256(), 0, 0
    # Text mode never splits a character across reads; "surrogateescape" preserves invalid bytes.
    input_stream = source.open(f"{file['folder']}/{file['file_path']}")
    reader = io.TextIOWrapper(input_stream, "utf-8", "surrogateescape", newline="")
    with reader, target.create(f"{file['folder']}/{file['new_path']}") as writer:
        while text := reader.read(READ_BYTES):
            if file["file_path"].endswith(CSV_SUFFIX):
                text, n_matches = _VARIANT_PATTERN.subn(
                    lambda match: DELTA_VARIANTS[match[0]], text
                )
                n_replaced += n_matches
            content = text.encode("utf-8", "surrogateescape")
            digest.update(content)
            size += writer.write(content)
    return {
        "n_replaced": n_replaced,
        "content_sha256": digest.hexdigest(),
        "size": size,
    }
