"""Test the data written by repair, corrections, export and triage, beyond the rows their queries return."""

import shutil
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from batchgate.operators.merging import preview_merges
from batchgate.operators.staging import filter_result_files
from batchgate.operators.validation import check_batches
from batchgate.plans.audit import audit_store
from batchgate.plans.compact import compact
from batchgate.plans.corrections import upsert_corrections
from batchgate.plans.export import export_store
from batchgate.plans.ingest import ingest_folders, ingest_waiting, retry_rejected
from batchgate.plans.rebuild import rebuild_store
from batchgate.plans.repair import repair_store
from batchgate.plans.triage import quarantine_rows, salvage_experiments
from batchgate.queries.rehearsal import RUN_DATE, create_scratch_store
from batchgate.schema import JOURNAL_SCHEMAS, SCHEMAS
from batchgate.sources.store import Store, StoreError
from batchgate.sources.tables import Tables
from tests import brute_force
from tests.brute_force import fold
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    manifest_row,
    read_folder,
    read_table,
    write_tables,
)

PENDING_TABLES = ("batches", "manifest_rows", "result_rows")


@pytest.fixture
def tables(spark, odd_dir):
    original_files = read_folder(odd_dir)
    yield Tables(spark, odd_dir)
    assert read_folder(odd_dir) == original_files


def test_repair_is_lossless_and_idempotent(tables, tmp_path):
    store = create_scratch_store(tables)
    repaired = repair_store(store)
    for name in ("experiments", "de_results"):
        removed_rows = to_multiset(repaired[f"merged_{name}"])
        assert removed_rows and removed_rows <= to_multiset(tables[name])
        assert repaired[name].count() + removed_rows.total() == tables[name].count()
    preview_df = preview_merges(tables["experiments"], tables["de_results"])
    removed_ids_df = repaired["merged_experiments"].select("experiment_id")
    assert_same_rows(
        preview_df.filter("loses_experiment").select("experiment_id"), removed_ids_df
    )
    normalized_log = [
        (*fields, ids and fold(ids))
        for *fields, ids in to_multiset(tables["ingest_log"])
    ]
    assert_same_rows(repaired["ingest_log"], normalized_log)

    reports = audit_store(store, str(tmp_path))
    assert (
        reports["experiment_variants"].isEmpty()
        and reports["result_variants"].isEmpty()
    )
    repaired_twice = repair_store(store)
    assert all(
        to_multiset(repaired_twice[name]) == to_multiset(repaired[name])
        for name in repaired.schemas
    )


def test_merge_preview_includes_experiments_without_results(spark, tmp_path):
    id_variants = ["aΔ", "a\N{INCREMENT}"]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, experiments=[{"experiment_id": name} for name in id_variants]
        ),
    )
    expected = [(name, "aΔ", 0, 0, 0, name != "aΔ") for name in id_variants]
    assert_same_rows(
        preview_merges(tables["experiments"], tables["de_results"]), expected
    )


@pytest.mark.parametrize("key", ["gene_id", "experiment_id"])
def test_repair_and_corrections_are_independent_of_partitioning(
    spark, tables, tmp_path, key
):
    # Partition directory names cannot hold empty or very long values.
    results_df = tables["de_results"].filter("length(experiment_id) BETWEEN 1 AND 50")
    outputs = []
    for partition_cols in ([], [key]):
        folder = shutil.copytree(
            tables.folder,
            tmp_path / f"by {partition_cols}",
            ignore=shutil.ignore_patterns("de_*"),
        )
        results_df.write.partitionBy(partition_cols).parquet(
            f"{folder}/de_results.parquet"
        )
        store = create_scratch_store(Tables(spark, str(folder)))
        repair_store(store)
        outputs.append(
            upsert_corrections(store, *(tables[name] for name in PENDING_TABLES))[
                "de_results"
            ]
        )
    assert_same_rows(*outputs)


def test_adopt_rejects_missing_tables_and_columns(spark, tables, tmp_path):
    folder = shutil.copytree(
        tables.folder, tmp_path / "tables", ignore=shutil.ignore_patterns("de_*")
    )
    with pytest.raises(StoreError, match="no Parquet table at .*de_results"):
        create_scratch_store(Tables(spark, str(folder)))
    Tables(spark, str(folder)).write(
        {"de_results": tables["de_results"].drop("gene_id")}
    )
    with pytest.raises(StoreError, match="lacks the columns gene_id"):
        create_scratch_store(Tables(spark, str(folder)))


def test_older_correction_does_not_overwrite_newer(spark, tmp_path):
    updates = [(2, "g1"), (1, "g1"), (1, "g2")]
    folder = write_tables(
        tmp_path,
        genes=[{"gene_id": "g1"}, {"gene_id": "g2"}],
        experiments=[{"experiment_id": "e"}],
        batches=[
            {"batch_id": -month, "received_at": datetime(2024, month, 1, tzinfo=UTC)}
            for month in (1, 2)
        ],
        manifest_rows=[manifest_row("e") | {"batch_id": -month} for month in (1, 2)],
        result_rows=[
            {"batch_id": -n, "file_name": "e.csv", "gene_id": gene, "log2fc": str(n)}
            for n, gene in updates
        ],
    )
    store, (batches_df, *row_dfs) = create_scratch_store(Tables(spark, folder)), (
        Tables(spark, folder)[n] for n in PENDING_TABLES
    )
    for month in (2, 1):
        merged = upsert_corrections(
            store, batches_df.filter(f"month(received_at) = {month}"), *row_dfs
        )
    assert_same_rows(
        merged["de_results"].select("gene_id", "log2fc"), [("g1", 2.0), ("g2", 1.0)]
    )


def test_compaction_preserves_rows_and_merges_only_small_files(spark, tables):
    store = create_scratch_store(tables)
    for _ in range(3):
        before = store.publish(
            store.snapshot(), append={"de_results": tables["de_results"].repartition(2)}
        )
    store.stage({"de_results": tables["de_results"]})
    assert (
        compact(store, file_bytes=100).filter("files_after != files_before").isEmpty()
    )
    assert (store.snapshot(), len(store.unused_folders())) == (before, 1)

    n_rows = 4 * tables["de_results"].count()
    assert_same_rows(
        compact(store).filter("files_after != files_before"),
        [("de_results", n_rows, 7, n_rows, 1)],
    )
    assert_same_rows(store.snapshot()["de_results"], before["de_results"])
    assert len(store.unused_folders()) == 4


def test_compaction_handles_nulls_duplicates_partitions_and_empty_files(
    spark, empty_dir, tmp_path
):
    rows = [("g1", "a b%41", 1.0, None)] * 2 + [
        (None, None, None, None),
        ("g2", "c", float("nan"), 0.5),
    ]
    results_df = spark.createDataFrame(rows, SCHEMAS["de_results"])
    folder = shutil.copytree(
        empty_dir, tmp_path / "tables %41", ignore=shutil.ignore_patterns("de_*")
    )
    results_df.coalesce(1).write.partitionBy("experiment_id").parquet(
        f"{folder}/de_results.parquet"
    )
    store = Store(spark, str(tmp_path / "store [1] %41"))
    adopted = store.adopt(Tables(spark, str(folder)))
    before = store.publish(
        adopted,
        append={"de_results": results_df.coalesce(1), "genes": adopted["genes"]},
    )

    file_sizes = [
        path.stat().st_size for path in tmp_path.glob("**/de_results.parquet/**/part-*")
    ]
    assert sorted(before.file_sizes("de_results").values()) == sorted(file_sizes)
    compacted = [("de_results", 8, 4, 8, 1), ("genes", 0, 2, 0, 1)]
    unchanged = [(name, 0, 1, 0, 1) for name in ("experiments", "ingest_log")]
    assert_same_rows(
        compact(store),
        compacted + unchanged + [(name, 0, 0, 0, 0) for name in JOURNAL_SCHEMAS],
    )
    assert_same_rows(store.snapshot()["de_results"], rows * 2)


def test_rebuild_reports_outcome_for_every_experiment(spark, tables, tmp_path):
    report_df = rebuild_store(
        create_scratch_store(tables),
        str(tmp_path / "export"),
        Store(spark, str(tmp_path / "new")),
    )
    batch_dirs = sorted(
        (tmp_path / "export" / "batches").iterdir(),
        key=lambda path: (len(path.name), path.name),
    )
    batches = {
        path.name: brute_force.read_batch(read_folder(path)) for path in batch_dirs
    }
    genes = brute_force.read_distinct_values(tables.folder, "genes", "gene_id")
    expected = {}
    for _, batch, outcome, ingest_id in brute_force.ingest(batches, genes):
        for row in batch.manifest:
            name = row["experiment_id"]
            matching_ids = [
                other
                for other in batch.ids
                if brute_force.match_key(other) == brute_force.match_key(name)
            ]
            violated_rules = set(
                brute_force.Batch([row], {name: batch.files[name]}).broken_rules(
                    genes, set()
                )
            )
            caused_rejection = (
                len(matching_ids) > 1
                if outcome == "ambiguous_id"
                else outcome in violated_rules
            )
            restored = ("restored", False, ingest_id, len(batch.kept(name)))
            expected[name] = (
                restored if ingest_id else (outcome, caused_rejection, None, 0)
            )

    old_ingest_ids, n_results = {}, defaultdict(
        int, tables["de_results"].groupBy("experiment_id").count().collect()
    )
    for entry in sorted(
        read_table(tables.folder, "ingest_log"), key=lambda entry: entry["ingest_id"]
    ):
        if entry["experiment_ids"] is not None:
            old_ingest_ids |= dict.fromkeys(
                entry["experiment_ids"].split(";"), entry["ingest_id"]
            )
    assert_same_rows(
        report_df,
        [
            (name, old_ingest_ids.get(name), *outcome_fields, n_results[name], n_after)
            for name in brute_force.read_distinct_values(
                tables.folder, "experiments", "experiment_id"
            )
            for *outcome_fields, n_after in [
                expected.get(name, ("not_exported", True, None, 0))
            ]
        ],
    )


def test_upsert_corrections_is_idempotent(tables):
    store = create_scratch_store(tables)
    pending_dfs = [tables[name] for name in PENDING_TABLES]
    first_run = upsert_corrections(store, *pending_dfs)
    second_run = upsert_corrections(store, *pending_dfs)
    assert_same_rows(second_run["de_results"], first_run["de_results"])
    reasons = {row.reason for row in second_run["unusable_corrections"].collect()}
    assert reasons == {
        "bad_number",
        "missing_gene_id",
        "missing_log2fc",
        "duplicate_pair",
        "unknown_gene",
    }


def test_export_reports_skipped_ids(tables, tmp_path):
    skipped_df = export_store(
        create_scratch_store(tables),
        str(tmp_path / "export"),
        str(tmp_path / "skipped"),
    )
    missing = "reads_as_missing"
    invalid_name = "cannot_name_a_file"
    assert_same_rows(
        skipped_df,
        [
            ("NA", missing),
            ("", missing),
            ("a/b", invalid_name),
            ("Δ" * 126, invalid_name),
        ],
    )


def test_export_and_ingest_round_trip(spark, tables, tmp_path):
    original, rebuilt = (
        Store(spark, str(tmp_path / name)) for name in ("original", "rebuilt")
    )
    for store in (original, rebuilt):
        store.create(tables["genes"])
    ingest_waiting(
        original,
        tables["batches"],
        tables["manifest_rows"],
        tables["result_rows"],
        date(2025, 1, 1),
    )
    export_store(original, str(tmp_path / "export"), str(tmp_path / "skipped"))
    ingest_folders(rebuilt, str(tmp_path / "export"), date(2030, 1, 1))
    for name in ("experiments", "de_results"):
        assert not original.snapshot()[name].isEmpty()
        assert_same_rows(rebuilt.snapshot()[name], original.snapshot()[name])


def test_each_row_is_either_quarantined_or_valid(tables, tmp_path):
    outputs = quarantine_rows(
        tables["result_rows"], tables["manifest_rows"], tables["genes"], str(tmp_path)
    )
    valid_df = outputs["passed"]
    assert (
        valid_df.count() + outputs["quarantined"].count()
        == filter_result_files(tables["result_rows"]).count()
    )
    assert set(
        to_multiset(valid_df.select("batch_id", "experiment_id", "gene_id")).values()
    ) == {1}
    assert valid_df.join(tables["genes"], "gene_id", "left_anti").isEmpty()
    assert valid_df.filter("log2fc IS NULL OR isnan(log2fc)").isEmpty()


def test_salvage_is_lossless_and_output_loads_after_backlog_ingest(
    spark, tables, tmp_path
):
    reference_dfs = tables["genes"], tables["experiments"]
    salvage_experiments(
        *(tables[name] for name in PENDING_TABLES), *reference_dfs, str(tmp_path)
    )
    valid = Tables(spark, f"{tmp_path}/sound")
    rejected = Tables(spark, f"{tmp_path}/held_back")
    for name in ("manifest_rows", "result_rows"):
        assert not valid[name].isEmpty()
        assert to_multiset(valid[name]) + to_multiset(rejected[name]) == to_multiset(
            tables[name]
        )
    assert check_batches(
        valid["manifest_rows"], valid["result_rows"], *reference_dfs
    ).offences.isEmpty()

    store = create_scratch_store(tables)
    first_run = ingest_waiting(
        store, *(tables[name] for name in PENDING_TABLES), RUN_DATE
    )
    retry_run = retry_rejected(
        store, *(valid[name] for name in PENDING_TABLES), RUN_DATE
    )
    stored_ids = {row.experiment_id for row in first_run.after["experiments"].collect()}
    genes = brute_force.read_distinct_values(tables.folder, "genes", "gene_id")
    outcomes = brute_force.ingest(
        brute_force.read_pending_batches(valid.folder), genes, stored_ids
    )
    expected = [
        (name,)
        for _, batch, _, ingest_id in outcomes
        if ingest_id
        for name in batch.ids
    ]
    assert expected
    assert_same_rows(retry_run["experiments"].select("experiment_id"), expected)
    assert retry_run["ingest_log"].filter("n_experiments = 0").isEmpty()
