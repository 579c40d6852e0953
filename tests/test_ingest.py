"""Tests for batch ingestion: stored data, rejections and recovery from interrupted runs."""

import math
from datetime import UTC, date, datetime

import pytest

from batchgate.plans.ingest import (
    BatchRejected,
    ingest_folder,
    ingest_folders,
    ingest_waiting,
    retry_rejected,
)
from batchgate.plans.withdraw import roll_back_ingests
from batchgate.queries import loading
from batchgate.queries.sql import load_statement
from batchgate.sources import folders
from batchgate.sources.csv_files import scan_csv
from batchgate.sources.store import Store, StoreError
from batchgate.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    manifest_csv,
    manifest_row,
    read_folder,
    run_sql,
    write_folder,
    write_tables,
)

TODAY = date(2025, 1, 1)
LOOKALIKE = "heat_\N{INCREMENT}abc"

WILD_TYPE = manifest_row(
    "heat_wt", date_added="3/14/25", ref_strain=" NA1000", geo_id="G1", notes="a note"
)
MUTANT = manifest_row("heat_Δabc")
HEADER = "gene_id,log2fc,stat_value\n"
BATCH = {
    "experiments.csv": manifest_csv(WILD_TYPE, MUTANT)
    .replace("\n", "\r\n")
    .rstrip()
    .encode("utf-8-sig"),
    "results/heat_wt.csv": HEADER
    + "g1,1.5,0.01\ng2,-0.25,NA\nNA,2.0,0.5\ng3,nan,0.5\n,NaN,0.5\n",
    "results/heat_Δabc.csv": "log2fc,comment,gene_id\n0.75,x,g1\ninf,x,g4\nNA,x,g1\nn/a,x,g999\n",
}


def make_batch_with_manifest(*rows):
    return BATCH | {"experiments.csv": manifest_csv(*rows)}


def make_batch_with_wild_type_rows(lines):
    return BATCH | {"results/heat_wt.csv": HEADER + lines}


# Maps each validation rule to a variant of BATCH that fails that rule first, and the expected offending values.
INVALID_BATCHES = {
    "bad_layout": ({"experiments.csv": "no manifest"}, ["results/ (no_results_files)"]),
    "bad_manifest_file": (
        BATCH | {"experiments.csv": "experiment_id\nNA\n"},
        ["experiments.csv (wrong_header)"],
    ),
    "bad_date": (
        make_batch_with_manifest(WILD_TYPE | {"date_added": "2/30/25"}, MUTANT),
        ["2/30/25"],
    ),
    "missing_required": (
        make_batch_with_manifest(WILD_TYPE | {"data_type": ""}, manifest_row("NA")),
        ["heat_wt", "<null id>"],
    ),
    "duplicate_id": (
        make_batch_with_manifest(WILD_TYPE, WILD_TYPE, MUTANT),
        ["heat_wt"],
    ),
    "semicolon_in_id": (
        make_batch_with_manifest(WILD_TYPE, MUTANT, manifest_row("a;b")),
        ["a;b"],
    ),
    "ambiguous_id": (
        make_batch_with_manifest(WILD_TYPE, MUTANT, manifest_row(LOOKALIKE)),
        ["heat_Δabc", LOOKALIKE],
    ),
    "bad_results_file": (
        BATCH | {"results/other.csv": HEADER + "g1,high\n"},
        ["results/other.csv (malformed)"],
    ),
    "bad_number": (make_batch_with_wild_type_rows("g1,high,1\n"), ["high"]),
    "orphan_file": (
        make_batch_with_manifest(WILD_TYPE, manifest_row(LOOKALIKE)),
        ["heat_Δabc (Δ=U+0394)"],
    ),
    "no_results": (make_batch_with_wild_type_rows(""), ["heat_wt"]),
    "no_usable_rows": (make_batch_with_wild_type_rows("g1,NA,1\n"), ["heat_wt"]),
    "duplicate_pair": (
        make_batch_with_wild_type_rows("g9,1,1\ng9,1,1\n"),
        ["g9/heat_wt"],
    ),
    "unknown_gene": (make_batch_with_wild_type_rows("g9,1,1\n"), ["g9"]),
}


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create(
        spark.createDataFrame(
            [(f"g{number}",) for number in range(1, 5)], "gene_id string"
        )
    )
    return store


def test_valid_batch_is_ingested_exactly_once(store, tmp_path):
    batch_dir = write_folder(tmp_path / "batch", BATCH)
    run = ingest_folder(store, batch_dir, TODAY)

    snapshot = store.snapshot()
    assert_same_rows(
        snapshot["experiments"].select(
            "experiment_id", "ref_strain", "notes", "geo_id", "date_added"
        ),
        [
            ("heat_wt", " NA1000", "a note", "G1", date(2025, 3, 14)),
            ("heat_Δabc", None, None, None, TODAY),
        ],
    )
    assert_same_rows(
        snapshot["de_results"],
        [
            ("g1", "heat_wt", 1.5, 0.01),
            ("g2", "heat_wt", -0.25, None),
            ("g1", "heat_Δabc", 0.75, None),
            ("g4", "heat_Δabc", math.inf, None),
        ],
    )
    assert_same_rows(snapshot["ingest_log"], [(1, 2, 4, 5, "heat_wt;heat_Δabc")])
    assert_same_rows(
        run["drop_report"].drop("batch_id", "source"),
        [("heat_wt", 3, 2, 2), ("heat_Δabc", 2, 0, 2)],
    )

    files_before = read_folder(store.location)
    with pytest.raises(BatchRejected, match="^already_stored: heat_wt, heat_Δabc$"):
        ingest_folder(store, batch_dir, TODAY)
    assert read_folder(store.location) == files_before


def test_each_rule_rejects_only_the_batch_that_violates_it(store, tmp_path):
    uploads_dir = tmp_path / "uploads"
    for rule, (files, _) in INVALID_BATCHES.items():
        write_folder(uploads_dir / rule, files)
    write_folder(uploads_dir / "valid", BATCH | {"results/unused.csv": HEADER})
    write_folder(uploads_dir / "valid again", BATCH)
    (uploads_dir / "void").mkdir()
    run = ingest_folders(store, str(uploads_dir), TODAY)

    expected = [
        (rule, rule, offender)
        for rule, (_, offenders) in INVALID_BATCHES.items()
        for offender in offenders
    ]
    expected += [
        ("valid again", "already_stored", experiment_id)
        for experiment_id in ("heat_wt", "heat_Δabc")
    ]
    expected += [("void", "bad_layout", "experiments.csv (no_manifest)")]
    expected += [("void", "bad_layout", "results/ (no_results_files)")]
    assert_same_rows(run["rejections"].select("batch_id", "rule", "offender"), expected)
    assert_same_rows(
        run["receipts"].select("batch_id", "ingest_id").dropna(), [("valid", 1)]
    )
    assert [
        store.snapshot()[name].count()
        for name in ("experiments", "de_results", "ingest_log")
    ] == [2, 4, 1]


def test_results_files_are_not_read_when_manifest_is_invalid(
    store, tmp_path, monkeypatch
):
    scanned_paths = []

    def scan_csv_spy(files_df, *args):
        scanned_paths.extend(row.file_path for row in files_df.collect())
        return scan_csv(files_df, *args)

    monkeypatch.setattr(folders, "scan_csv", scan_csv_spy)
    with pytest.raises(BatchRejected, match="^duplicate_id") as exc_info:
        ingest_folder(
            store,
            write_folder(tmp_path / "batch", INVALID_BATCHES["duplicate_id"][0]),
            TODAY,
        )
    assert scanned_paths == ["experiments.csv"]
    assert exc_info.value.drop_report.isEmpty()


def test_retry_reprocesses_only_rejected_and_rolled_back_batches(
    spark, store, tmp_path
):
    experiment_by_batch = {1: "sound", 2: "misnamed", 3: "hopeless"}
    received_at = datetime(2024, 1, 1, tzinfo=UTC)
    result_row = {"gene_id": "g1", "log2fc": "1"}
    input_dir = write_tables(
        tmp_path,
        batches=[
            {"batch_id": batch_id, "received_at": received_at}
            for batch_id in (*experiment_by_batch, 4)
        ],
        manifest_rows=[
            manifest_row(experiment_id) | {"batch_id": batch_id}
            for batch_id, experiment_id in experiment_by_batch.items()
        ],
        result_rows=[
            result_row | {"batch_id": 1, "file_name": "sound.csv"},
            result_row | {"batch_id": 2, "file_name": "x.csv"},
        ],
    )
    batches_df, manifests_df, results_df = (
        Tables(spark, input_dir)[name]
        for name in ("batches", "manifest_rows", "result_rows")
    )
    ingest_waiting(store, batches_df, manifests_df, results_df, TODAY)
    after_rollback = roll_back_ingests(
        store, spark.createDataFrame([(1,)], "ingest_id bigint")
    )
    assert [
        after_rollback[name].count()
        for name in ("experiments", "de_results", "ingest_log")
    ] == [0, 0, 1]

    snapshot = retry_rejected(
        store,
        batches_df,
        manifests_df,
        results_df.replace("x.csv", "misnamed.csv"),
        TODAY,
    ).after
    assert_same_rows(
        snapshot["ingest_log"],
        [(2, 0, 0, 0, None), (3, 1, 1, 0, "sound"), (4, 1, 1, 0, "misnamed")],
    )
    assert_same_rows(
        snapshot["receipts"].select("batch_id", "outcome", "ingest_id"),
        [
            ("1", "accepted", 3),
            ("2", "accepted", 4),
            ("3", "no_results", None),
            ("4", "accepted", 2),
        ],
    )
    assert_same_rows(
        snapshot["rejections"].select("batch_id", "offender"), [("3", "hopeless")]
    )


def test_retry_after_renames_matches_sequential_ingest(spark, odd_dir):
    gene_ids = brute_force.read_distinct_values(odd_dir, "genes", "gene_id")
    experiment_ids = brute_force.read_distinct_values(
        odd_dir, "experiments", "experiment_id"
    )
    ingest_ids = brute_force.read_distinct_values(odd_dir, "ingest_log", "ingest_id")
    batches = brute_force.read_pending_batches(odd_dir)
    expected = {}
    for batch_id, batch, outcome, ingest_id in list(
        brute_force.ingest(batches, gene_ids, experiment_ids, ingest_ids)
    ):
        expected[batch_id] = (
            batch_id,
            outcome,
            None,
            ingest_id,
            ingest_id and batch.counts()[1],
        )
        if ingest_id:
            experiment_ids.update(batches.pop(batch_id).ids)
            ingest_ids.add(ingest_id)
    for rename in run_sql(odd_dir, load_statement("file_rename_plan")).to_pylist():
        if rename["new_file_name"] and rename["batch_id"] in batches:
            files = batches[rename["batch_id"]].files
            files[rename["new_file_name"][:-4]] += files.pop(
                rename["file_name"][:-4], []
            )
    for batch_id, batch, outcome, ingest_id in brute_force.ingest(
        batches, gene_ids, experiment_ids, ingest_ids
    ):
        expected[batch_id] = (
            *expected[batch_id][:2],
            outcome,
            ingest_id,
            ingest_id and batch.counts()[1],
        )
    assert any(row[2] == "accepted" for row in expected.values())
    assert_same_rows(loading.retry_rejected_batches(spark, odd_dir), expected.values())


def test_ingest_fails_when_store_is_missing(spark, tmp_path):
    with pytest.raises(StoreError, match="genes"):
        ingest_folder(
            Store(spark, str(tmp_path / "nowhere")),
            write_folder(tmp_path / "batch", BATCH),
            TODAY,
        )


class CrashBeforeCommitStore(Store):
    """Store that simulates a crash after all tables are staged but before they are committed."""

    def stage(self, tables):
        super().stage(tables)
        raise InterruptedError


def test_rerun_completes_interrupted_ingest(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = Store(spark, str(tmp_path))
    store.create(tables["genes"])
    batches_df = tables["batches"]
    raw_dfs = (tables["manifest_rows"], tables["result_rows"])

    first_run = ingest_waiting(
        store, batches_df.orderBy("received_at", "batch_id").limit(40), *raw_dfs, TODAY
    )
    with pytest.raises(InterruptedError):
        ingest_waiting(
            CrashBeforeCommitStore(spark, store.location), batches_df, *raw_dfs, TODAY
        )
    assert store.snapshot() == first_run.after
    final_snapshot = ingest_waiting(store, batches_df, *raw_dfs, TODAY).after
    assert ingest_waiting(store, batches_df, *raw_dfs, TODAY)["receipts"].isEmpty()

    expected_outcomes = list(
        brute_force.ingest(
            brute_force.read_pending_batches(odd_dir),
            brute_force.read_distinct_values(odd_dir, "genes", "gene_id"),
        )
    )
    assert_same_rows(
        final_snapshot["receipts"].select("batch_id", "outcome", "ingest_id"),
        [
            (str(batch_id), outcome, ingest_id)
            for batch_id, _, outcome, ingest_id in expected_outcomes
        ],
    )
    assert_same_rows(
        final_snapshot["de_results"],
        [
            (
                row["gene_id"],
                experiment_id,
                brute_force.number(row["log2fc"]),
                brute_force.number(row["stat_value"]),
            )
            for _, batch, _, ingest_id in expected_outcomes
            if ingest_id
            for experiment_id in batch.ids
            for row in batch.kept(experiment_id)
        ],
    )
