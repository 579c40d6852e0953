"""A versioned store of Parquet tables with atomic multi-table commits.

Data is written to new directories under ``data/`` and is immutable. A commit becomes visible when
the next numbered file appears in ``versions/``, listing the paths that make up each table. Files left
by an interrupted job are not referenced by any version, so readers never see them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchgate.schema import JOURNAL_SCHEMAS, STORE_SCHEMAS
from batchgate.session import run_concurrently
from batchgate.sources.locations import Location
from batchgate.sources.tables import Tables, literal_path, read_parquet

# Ingestion never reads these columns, so adopted external tables may omit them.
_OPTIONAL_COLUMNS = {"gene_name"}

# Only the DataSource V2 Parquet reader can push down a count and avoid scanning the rows.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class StoreError(Exception):
    """Raised when the store is not in the state that an operation requires."""


@dataclass(frozen=True)
class Snapshot:
    """All tables in a store as of one version. Version 0 represents an uninitialized store."""

    store: Store
    version: int
    schemas: Mapping[str, dict]
    paths: Mapping[str, list[str]]
    """Managed paths are relative so the store can be moved; external (adopted) paths have a URI scheme."""

    adopted: Mapping[str, str] = field(default_factory=dict)
    """The base path of each external table. Its subdirectories may encode partition columns."""

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def __getitem__(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self._read(name, self.paths.get(name, []))

    def since(self, previous: Snapshot, name: str) -> DataFrame:
        """Return the rows appended to a table since the ``previous`` snapshot."""
        previous_paths = set(previous.paths.get(name, ()))
        return self._read(
            name, [path for path in self.paths[name] if path not in previous_paths]
        )

    def files(self, name: str) -> set[str]:
        """Return a table's Parquet files, using only the listing that Spark needs to plan a scan."""
        return set(self._named(self[name].inputFiles()))

    def file_sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each file in ``files``, from file system metadata. No file is opened."""
        files = self.files(name)
        if not files:
            return {}
        paths = [
            literal_path(path if ":" in path else f"{self.store.location}/{path}")
            for path in self.paths[name]
        ]
        listing_df = self.store.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        sizes_by_uri = dict(
            listing_df.select("_metadata.file_path", "length").collect()
        )
        sizes = dict(zip(self._named(sizes_by_uri), sizes_by_uri.values(), strict=True))
        return {file: sizes.get(file, 0) for file in files}

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named table, computed from Parquet footers in a single query."""
        # Use a separate session so these settings do not affect concurrent jobs.
        spark = self.store.spark.newSession()
        for key, value in _AGGREGATE_PUSHDOWN_CONF.items():
            spark.conf.set(key, value)
        totals = dict.fromkeys(names, 0)
        count_dfs = [
            df.agg(F.count("*")).withColumn("name", F.lit(name))
            for name in totals
            if self.paths[name]
            for df in self._parts(spark, name, self.paths[name])
        ]
        for n_rows, name in (
            reduce(DataFrame.union, count_dfs).collect() if count_dfs else ()
        ):
            totals[name] += n_rows or 0
        return totals

    def take_out(self, name: str, keys_df: DataFrame) -> tuple[DataFrame, Snapshot]:
        """Call ``take_files`` on the table's files that contain any of the given keys."""
        rows_df = self._read(name, self.paths.get(name, []), "_metadata.file_path")
        file_keys_df = rows_df.select(*keys_df.columns, "file_path").distinct()
        matched_df = (
            file_keys_df.join(
                keys_df.distinct().hint("merge"), keys_df.columns, "left_semi"
            )
            .select("file_path")
            .distinct()
        )
        return self.take_files(
            name, set(self._named(row.file_path for row in matched_df.collect()))
        )

    def take_files(self, name: str, files: set[str]) -> tuple[DataFrame, Snapshot]:
        """Return the rows in a subset of a table's ``files`` and a snapshot that excludes those files.

        Appending the modified rows to that snapshot updates the table without rewriting its other files.
        Only directories that lose some of their files are tracked as individual files from then on.
        """
        affected_paths = {
            prefix for file in files for prefix in _list_path_prefixes(file)
        }.intersection(self.paths[name])
        retained_files = (
            set(self._named(self._read(name, sorted(affected_paths)).inputFiles()))
            - files
        )
        remaining_paths = [
            path for path in self.paths[name] if path not in affected_paths
        ] + sorted(retained_files)
        return self._read(name, sorted(files)), replace(
            self, paths={**self.paths, name: remaining_paths}
        )

    def without(self, name: str, keys_df: DataFrame) -> Snapshot:
        """Return a snapshot without the table's rows that match the keys. Readers see it only once published."""
        affected_df, pruned = self.take_out(name, keys_df)
        if pruned == self:
            return self
        staged_paths = self.store.stage(
            {
                name: affected_df.join(
                    keys_df.hint("merge"), keys_df.columns, "left_anti"
                )
            }
        )
        return replace(
            pruned,
            paths={**pruned.paths, name: [*pruned.paths[name], staged_paths[name]]},
        )

    def _named(self, uris: Iterable[str]) -> list[str]:
        root = f"{Location(self.store.spark, self.store.location)}/"
        return [_normalize_uri(uri).removeprefix(root) for uri in uris]

    def _read(self, name: str, paths: list[str], *metadata_columns: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            self._parts(self.store.spark, name, paths, *metadata_columns),
        )

    def _parts(
        self, spark: SparkSession, name: str, paths: list[str], *metadata_columns: str
    ) -> list[DataFrame]:
        if name not in self:
            raise StoreError(f"No table {name} in a store at {self.store.location}")
        schema = StructType.fromJson(self.schemas[name])
        external_paths = [path for path in paths if ":" in path]
        managed_paths = [
            f"{self.store.location}/{path}" for path in paths if ":" not in path
        ]
        dfs = (
            [read_parquet(spark, schema, *managed_paths)]
            if managed_paths or not external_paths
            else []
        )
        if external_paths:
            base = self.adopted.get(name)
            dfs.append(
                read_parquet(
                    spark,
                    schema,
                    *external_paths,
                    base=None if external_paths == [base] else base,
                )
            )
        return [df.select(*schema.names, *metadata_columns) for df in dfs]


def _validate_table_schema(spark: SparkSession, name: str, path: str) -> None:
    try:
        actual_columns = {
            column.lower() for column in spark.read.parquet(literal_path(path)).columns
        }
    except AnalysisException as error:
        raise StoreError(f"There is no Parquet table at {path}") from error
    if (
        missing_columns := set(StructType.fromDDL(STORE_SCHEMAS[name]).names)
        - actual_columns
        - _OPTIONAL_COLUMNS
    ):
        raise StoreError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )


def _list_path_prefixes(path: str) -> list[str]:
    segments = path.split("/")
    return ["/".join(segments[: depth + 1]) for depth in range(len(segments))]


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"


@dataclass(frozen=True)
class Store:
    """A versioned table store that supports concurrent readers and one writer at a time."""

    spark: SparkSession
    location: str

    def create(self, genes_df: DataFrame) -> Snapshot:
        """Initialize a store with the known genes and empty experiment, result and log tables."""
        if "gene_id" not in genes_df.columns:
            raise StoreError("A store needs a gene list with a gene_id column")
        valid_genes_df = genes_df.to(StructType.fromDDL(STORE_SCHEMAS["genes"])).filter(
            "gene_id IS NOT NULL"
        )
        return self.publish(
            self._empty_tables(),
            append={"genes": valid_genes_df.dropDuplicates(["gene_id"])},
        )

    def adopt(self, tables: Tables) -> Snapshot:
        """Initialize a store from external tables, partitioned or not. They are read in place and never modified."""
        empty = self._empty_tables()
        external_paths = {
            name: str(Location(self.spark, tables.path(name))) for name in STORE_SCHEMAS
        }
        run_concurrently(
            self.spark,
            *(
                partial(_validate_table_schema, self.spark, *table)
                for table in external_paths.items()
            ),
        )
        paths = {
            **empty.paths,
            **{name: [path] for name, path in external_paths.items()},
        }
        return self._commit(
            Snapshot(self, empty.version + 1, empty.schemas, paths, external_paths)
        )

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self._version_file(version).read_text())
        )

    def publish(
        self,
        base: Snapshot,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Atomically commit table appends and overwrites as one new version.

        ``base`` is the snapshot the changes were computed from. If another version has been committed
        since then, nothing becomes visible and ``StoreError`` is raised. Appended rows may add
        columns, which are null for existing rows.
        """
        replace = replace or {}
        changes = {**(append or {}), **replace}
        staged_paths = self.stage(changes)
        schemas = dict(base.schemas)
        paths = dict(base.paths)
        for name, df in changes.items():
            is_new = name in replace or name not in base
            if is_new or len(df.schema) > len(schemas[name]["fields"]):
                schemas[name] = df.schema.jsonValue()
            paths[name] = (
                [staged_paths[name]] if is_new else [*paths[name], staged_paths[name]]
            )
        return self._commit(
            Snapshot(self, base.version + 1, schemas, paths, base.adopted)
        )

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write tables without committing them and return their paths relative to the store."""
        target = Tables(self.spark, f"{self.location}/data/{uuid.uuid4().hex}")
        target.write(tables)
        return {
            name: target.path(name).removeprefix(f"{self.location}/") for name in tables
        }

    def unused_folders(self) -> list[str]:
        """List data directories the latest version does not reference, left by older versions or interrupted jobs.

        The result also includes directories staged by jobs that are still running.
        """
        root = Location(self.spark, self.location)
        table_paths = self.snapshot().paths.values()
        referenced = {
            prefix
            for paths in table_paths
            for path in paths
            for prefix in _list_path_prefixes(path)
        }
        staging_dirs = (f"data/{staging_id}" for staging_id in (root / "data").names())
        table_dirs = (
            f"{staging_dir}/{table}"
            for staging_dir in staging_dirs
            for table in (root / staging_dir).names()
        )
        return [
            str(root / table_dir)
            for table_dir in table_dirs
            if table_dir not in referenced
        ]

    def _commit(self, snapshot: Snapshot) -> Snapshot:
        temp_file = Location(
            self.spark, f"{self.location}/versions/draft-{uuid.uuid4().hex}"
        )
        metadata = {
            "schemas": snapshot.schemas,
            "paths": snapshot.paths,
            "adopted": snapshot.adopted,
        }
        temp_file.write_text(json.dumps(metadata))
        try:
            temp_file.rename(self._version_file(snapshot.version))
        except FileExistsError as error:
            raise StoreError(
                f"Another job changed {self.location} meanwhile; run this one again"
            ) from error
        return snapshot

    def _empty_tables(self) -> Snapshot:
        if self._latest_version():
            raise StoreError(f"There is already a store at {self.location}")
        ddl_schemas = STORE_SCHEMAS | JOURNAL_SCHEMAS
        schemas = {
            name: StructType.fromDDL(schema).jsonValue()
            for name, schema in ddl_schemas.items()
        }
        return Snapshot(self, 0, schemas, {name: [] for name in schemas})

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.location}/versions/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
