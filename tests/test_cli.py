"""End-to-end CLI tests covering the lifecycle of a batch with a misnamed results file."""

import pytest

from batchgate.cli import main
from batchgate.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    manifest_csv,
    manifest_row,
    read_folder,
    write_folder,
)


@pytest.fixture
def store(spark, odd_dir, tmp_path):
    assert main(["create", f"{tmp_path}/store", f"{odd_dir}/genes.parquet"]) == 0
    return f"{tmp_path}/store"


def test_reject_diagnose_canonicalize_ingest_and_export(spark, store, tmp_path, capsys):
    results_csv = "gene_id,log2fc,stat_value\ng1,1.5,\n"
    files = {
        "experiments.csv": manifest_csv(manifest_row("Δx")),
        "results/\N{INCREMENT}x.csv": results_csv,
    }
    batch_dir = write_folder(tmp_path / "uploads" / "first", files)

    assert main(["ingest", store, batch_dir, f"{tmp_path}/rejected"]) == 1
    assert "orphan_file" in capsys.readouterr().err

    assert main(["diagnose", batch_dir, f"{tmp_path}/diagnosis"]) == 0
    assert "U+2206" in capsys.readouterr().out
    assert tuple(
        spark.read.parquet(f"{tmp_path}/diagnosis/summary.parquet").first()
    ) == ("first", 1, 1, 0, 1)

    assert (
        main(["canonicalize", batch_dir, f"{tmp_path}/cleaned", f"{tmp_path}/cleaning"])
        == 0
    )
    assert set(read_folder(tmp_path / "cleaned")) == {
        "first/experiments.csv",
        "first/results/Δx.csv",
    }
    assert spark.read.parquet(f"{tmp_path}/cleaning/files.parquet").count() == 2

    assert main(["ingest", store, batch_dir, f"{tmp_path}/rejected", "--clean"]) == 1
    assert "FileExistsError" in capsys.readouterr().err
    assert (
        main(
            [
                "ingest",
                store,
                batch_dir,
                f"{tmp_path}/accepted",
                "--clean",
                "--run-date",
                "2025-06-01",
            ]
        )
        == 0
    )
    assert main(["export", store, f"{tmp_path}/export", f"{tmp_path}/skipped"]) == 0
    exported = read_folder(tmp_path / "export")
    assert exported["1/results/Δx.csv"] == results_csv.encode()
    assert exported["1/experiments.csv"].endswith(b",2025-06-01\n")

    assert main(["withdraw", store, "1", "7"]) == 0
    assert main(["compact", store, f"{tmp_path}/compaction"]) == 0
    assert Store(spark, store).snapshot()["de_results"].isEmpty()
    assert not spark.read.parquet(
        f"{tmp_path}/compaction/unused_folders.parquet"
    ).isEmpty()


def test_rejection_writes_full_report_and_leaves_store_unchanged(
    spark, store, tmp_path, capsys
):
    ids = [f"e{number}" for number in range(30)]
    files = {
        f"results/{experiment_id}.csv": f"gene_id,log2fc,stat_value\nnew-{experiment_id},1,1\nNA,1,1\n"
        for experiment_id in ids
    }
    batch_dir = write_folder(
        tmp_path / "batch",
        files | {"experiments.csv": manifest_csv(*map(manifest_row, ids))},
    )
    files_before = read_folder(store)

    assert main(["ingest", store, batch_dir, f"{tmp_path}/reports"]) == 1
    assert f"{tmp_path}/reports" in capsys.readouterr().err
    assert read_folder(store) == files_before
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/intake.parquet").drop("batch_id"),
        [
            ("outcome", "unknown_gene", 0, None, None),
            *(
                ("offender", f"new-{experiment_id}", 1, None, None)
                for experiment_id in ids
            ),
            *(("dropped", experiment_id, 1, 1, 0) for experiment_id in ids),
        ],
    )


def test_missing_store_prints_error(spark, tmp_path, capsys):
    assert main(["audit", f"{tmp_path}/nowhere", f"{tmp_path}/reports"]) == 1
    assert "StoreError" in capsys.readouterr().err
