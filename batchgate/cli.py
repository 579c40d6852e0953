"""Validate and load batches of gene-expression experiments, and maintain the experiment store."""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from batchgate.plans.audit import audit_store
from batchgate.plans.canonicalize import canonicalize_folders
from batchgate.plans.compact import compact
from batchgate.plans.diagnose import diagnose_folders
from batchgate.plans.export import export_store
from batchgate.plans.ingest import (
    BatchRejected,
    IngestRun,
    check_folders,
    ingest_folder,
    ingest_folders,
    ingest_waiting,
    retry_rejected,
)
from batchgate.plans.rebuild import rebuild_store
from batchgate.plans.repair import repair_store
from batchgate.plans.withdraw import roll_back_ingests
from batchgate.session import create_session
from batchgate.sources.folders import BatchFolders
from batchgate.sources.store import Store, StoreError
from batchgate.sources.tables import Tables

Command = Callable[[SparkSession, argparse.Namespace], Mapping[str, DataFrame]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print a preview of its reports. Return 1 if it was rejected, otherwise 0."""
    args = _build_parser().parse_args(argv)
    exit_message = (
        f"The whole report is in {args.reports}" if "reports" in args else "Done"
    )
    try:
        _show_reports(
            args.command(SparkSession.getActiveSession() or create_session(), args)
        )
    except BatchRejected as rejection:
        _show_reports({"drop_report": rejection.drop_report})
        print(f"Nothing was loaded. {rejection}\n{exit_message}", file=sys.stderr)
        return 1
    except (StoreError, FileNotFoundError, FileExistsError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    print(exit_message)
    return 0


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for name, report_df in reports.items():
        print(name)
        report_df.show(truncate=False)


def _summarize_run(run: IngestRun) -> Mapping[str, DataFrame]:
    return {
        "outcomes": run["receipts"].groupBy("outcome").count(),
        "rejections": run["rejections"],
    }


def _create(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Create an empty store from a Parquet table of genes."""
    Store(spark, args.store).create(spark.read.parquet(args.genes))
    return {}


def _adopt(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Create a store from a folder of existing Parquet tables, without copying them."""
    Store(spark, args.store).adopt(Tables(spark, args.tables))
    return {}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Load one batch folder atomically."""
    report_path = Tables(spark, args.reports).path("intake")
    run = ingest_folder(
        Store(spark, args.store), args.batch, args.run_date, args.clean, report_path
    )
    return {
        "drop_report": run["drop_report"].orderBy("experiment"),
        "receipt": run["receipts"],
    }


def _ingest_all(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    """Load every batch folder under a parent folder; rejections are also recorded in the store."""
    report_path = Tables(spark, args.reports).path("intake")
    return _summarize_run(
        ingest_folders(
            Store(spark, args.store),
            args.batches,
            args.run_date,
            args.clean,
            report_path,
        )
    )


def _ingest_pending(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    """Load pending batches from a folder of Parquet tables; rejections are recorded in the store."""
    ingest_fn = retry_rejected if args.retry else ingest_waiting
    pending_dfs = (
        Tables(spark, args.tables)[name]
        for name in ("batches", "manifest_rows", "result_rows")
    )
    return _summarize_run(
        ingest_fn(Store(spark, args.store), *pending_dfs, args.run_date)
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Validate a batch folder, or a folder of batches, and report all violations without loading any data."""
    violations_df = check_folders(Store(spark, args.store), args.batches)
    return Tables(spark, args.reports).write({"violations": violations_df})


def _canonicalize(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    """Copy a batch folder, or a folder of batches, canonicalizing delta characters in CSV contents and file names."""
    report_df = canonicalize_folders(spark, args.batches, args.output).report
    files_df = Tables(spark, args.reports).write({"files": report_df})["files"]
    return {
        "changed": files_df.filter(
            "n_replaced > 0 OR new_path <> file_path OR name_clash"
        )
    }


def _diagnose(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Report code point mismatches between a batch folder's file names and manifest ids."""
    folders_factory = BatchFolders.inside if args.all else BatchFolders.single
    return diagnose_folders(folders_factory(spark, args.batch), args.reports)


def _audit(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Find stored rows that contain a homoglyph of the delta character."""
    return audit_store(Store(spark, args.store), args.reports)


def _repair(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Canonicalize delta characters in the store, merging experiments stored under multiple spellings."""
    merged_df = repair_store(Store(spark, args.store))["merged_experiments"]
    return {"merged_experiments": merged_df.select("experiment_id")}


def _export(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Export the store as batch folders."""
    return {"skipped": export_store(Store(spark, args.store), args.output, args.report)}


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Export the store, load the export into a new store, and report experiments that failed to round-trip."""
    outcomes_df = rebuild_store(
        Store(spark, args.store), args.output, Store(spark, args.new_store)
    )
    experiments_df = Tables(spark, args.reports).write({"experiments": outcomes_df})[
        "experiments"
    ]
    return {
        "outcomes": experiments_df.groupBy("outcome").count(),
        "at_fault": experiments_df.filter("at_fault"),
    }


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Roll back each of the given ingests in full."""
    ingest_ids_df = spark.createDataFrame(
        [(ingest_id,) for ingest_id in args.ingest_ids], "ingest_id bigint"
    )
    roll_back_ingests(Store(spark, args.store), ingest_ids_df)
    return {}


def _compact(spark: SparkSession, args: argparse.Namespace) -> Mapping[str, DataFrame]:
    """Compact the store's small files and list unused data folders."""
    store = Store(spark, args.store)
    tables_df = compact(store)
    unused_df = spark.createDataFrame(
        [(folder,) for folder in store.unused_folders()], "folder string"
    )
    return Tables(spark, args.reports).write(
        {"tables": tables_df, "unused_folders": unused_df}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *path_args: str, reports: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if reports:
            default = f"batchgate-reports/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
            subparser.add_argument(
                "reports",
                nargs="?",
                default=default,
                help="a new folder (default: %(default)s)",
            )
        return subparser

    add_command("create", _create, "store", "genes", reports=False)
    add_command("adopt", _adopt, "store", "tables", reports=False)
    ingest_parser = add_command("ingest", _ingest, "store", "batch")
    ingest_all_parser = add_command("ingest-all", _ingest_all, "store", "batches")
    pending_parser = add_command(
        "ingest-waiting", _ingest_pending, "store", "tables", reports=False
    )
    add_command("check", _check, "store", "batches")
    add_command("canonicalize", _canonicalize, "batches", "output")
    diagnose_parser = add_command("diagnose", _diagnose, "batch")
    add_command("audit", _audit, "store")
    add_command("repair", _repair, "store", reports=False)
    add_command("export", _export, "store", "output", "report", reports=False)
    add_command("rebuild", _rebuild, "store", "output", "new_store")
    add_command("withdraw", _withdraw, "store", reports=False).add_argument(
        "ingest_ids", nargs="+", type=int
    )
    add_command("compact", _compact, "store")

    for load_parser in (ingest_parser, ingest_all_parser, pending_parser):
        load_parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="for experiments without a date",
        )
    for load_parser in (ingest_parser, ingest_all_parser):
        load_parser.add_argument(
            "--clean",
            action="store_true",
            help="make deltas canonical first, in a copy",
        )
    pending_parser.add_argument(
        "--retry",
        action="store_true",
        help="load the rejected batches again, instead of new ones",
    )
    diagnose_parser.add_argument(
        "--all",
        action="store_true",
        help="diagnose every batch folder inside the folder",
    )
    return parser
