"""Compact the small files that repeated loads leave in a store into fewer, larger files."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from batchgate.session import run_concurrently
from batchgate.sources.store import Snapshot, Store, StoreError

TARGET_FILE_BYTES = 256 << 20

_REPORT_SCHEMA = "table string, rows_before bigint, files_before bigint, rows_after bigint, files_after bigint"


def compact(store: Store, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each table's files smaller than half of ``file_bytes`` in a single commit, without changing any rows.

    Larger files are not rewritten, so the cost scales with the data loaded since the last compaction.
    Each experiment's rows are colocated in one file, which keeps later corrections small. Returns each
    table's row and file counts before and after. Replaced files are not deleted, since readers of older
    versions may still need them; ``Store.unused_folders`` lists what can be removed once they finish.
    """
    before = remaining = store.snapshot()
    if not before.version:
        raise StoreError(f"There is no store at {store.location}")
    compacted = {}
    for table_name in before.schemas:
        small_files = {
            file: size
            for file, size in before.file_sizes(table_name).items()
            if 2 * size < file_bytes
        }
        n_output_files = max(1, math.ceil(sum(small_files.values()) / file_bytes))
        if len(small_files) > n_output_files:
            rows, remaining = remaining.take_files(table_name, set(small_files))
            compacted[table_name] = _repartition_for_compaction(rows, n_output_files)
    after = store.publish(remaining, append=compacted) if compacted else before

    counts_before, counts_after = run_concurrently(
        store.spark,
        lambda: _count_rows_and_files(before, before.schemas),
        lambda: _count_rows_and_files(after, compacted),
    )
    rows = [
        (table_name, *counts, *counts_after.get(table_name, counts))
        for table_name, counts in counts_before.items()
    ]
    return store.spark.createDataFrame(rows, _REPORT_SCHEMA)


def _repartition_for_compaction(df: DataFrame, n_files: int) -> DataFrame:
    if "experiment_id" not in df.columns:
        return df.repartition(n_files)
    # Skip sorting so rows stream to the writer. A sort would buffer them all uncompressed, at about 20x the file size.
    return df.repartition(n_files, "experiment_id")


def _count_rows_and_files(
    snapshot: Snapshot, table_names: Iterable[str]
) -> dict[str, tuple[int, int]]:
    return {
        name: (n_rows, len(snapshot.files(name)))
        for name, n_rows in snapshot.row_counts(table_names).items()
    }
