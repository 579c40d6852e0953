"""Tests for reading and writing files inside Spark tasks."""

import random
from dataclasses import replace
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from batchgate.plans.canonicalize import canonicalize_folders
from batchgate.schema import MANIFEST_COLUMNS, RESULT_COLUMNS, SCHEMAS
from batchgate.sources import csv_files
from batchgate.sources.csv_files import scan_csv
from batchgate.sources.files import READ_BYTES, Directory, ReadPlan
from batchgate.sources.folders import BatchFolders, unpack_uploads, write_batch_folders
from tests.brute_force import VARIANTS, parse_csv
from tests.helpers import assert_same_rows, csv_text, read_folder, write_folder


def generate_csv_files(n_files):
    """Yield synthetic CSV files as (name, content) pairs: half well-formed, half fuzzed."""
    rng = random.Random(0)
    fragments = [
        b"a",
        b"b",
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\\",
        b"\0",
        b" ",
        b"\xef\xbb\xbf",
    ]
    for number in range(n_files):
        if number % 2:
            content = b"".join(
                rng.choices(fragments, k=rng.randrange(12))
            ) + rng.choice([b""] * 9 + [b"\xce"])
        else:
            records = [
                rng.choices(["", "Δ", "x\ny", 'q"q', "1,5", "\r"], k=2)
                for _ in range(rng.randrange(8))
            ]
            content = csv_text(
                rng.sample("abc", 2), records, rng.choice(["\n", "\r\n"])
            ).encode()
        yield f"{number}.csv", content


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_scan_matches_brute_force_for_any_split_size(spark, tmp_path, piece_bytes):
    files = dict(generate_csv_files(400))
    folders = BatchFolders.single(spark, write_folder(tmp_path, files))
    read_plan = replace(ReadPlan.of(folders.listing), piece_bytes=piece_bytes)
    scan = scan_csv(folders.listing, folders.root, ["a", "b"], read_plan)

    parsed = {path: parse_csv(content) for path, content in files.items()}
    assert len({error for error, _, _ in parsed.values()}) == 5
    assert_same_rows(
        scan.files.select("file_path", "fault"),
        [(path, error) for path, (error, _, _) in parsed.items()],
    )
    assert_same_rows(
        scan.records.select("file_path", "a", "b"),
        [
            (path, row.get("a"), row.get("b"))
            for path, (_, _, rows) in parsed.items()
            for row in rows
        ],
    )


def read_in_one_task(root_dir, files, columns):
    write_folder(root_dir / "b", files)
    splits = [
        {"folder": "b", "file_path": path, "size": len(content), "start": 0}
        for path, content in files.items()
    ]
    reader = csv_files._CsvSplitReader(
        Directory(root_dir.as_uri()), READ_BYTES, columns
    )
    return [
        row
        for batch in reader.read([pa.RecordBatch.from_pylist(splits)])
        for row in batch.to_pylist()
    ]


def test_small_files_with_same_header_are_parsed_together(tmp_path):
    files = {f"{number}.csv": f"a,b\n{number},x\n".encode() for number in range(40)}
    with patch.object(
        csv_files.arrow_csv, "read_csv", wraps=csv_files.arrow_csv.read_csv
    ) as read_csv_spy:
        rows = read_in_one_task(tmp_path, files, ["a"])
    assert read_csv_spy.call_count == 2
    assert [
        (row["file_path"], f"{row['a']}.csv") for row in rows if row["is_record"]
    ] == [(path, path) for path in files]


@pytest.mark.parametrize("columns", [["b", "a", "absent"], None, ()])
def test_batched_small_file_reads_match_per_file_reads(tmp_path, monkeypatch, columns):
    # Synthetic data: mostly valid lines, plus a few that are blank, ragged, quoted or not UTF-8.
    rng = random.Random(0)
    headers = [b"a,b\n"] * 30 + [
        b"\xef\xbb\xbfa,b\r\n",
        b"b,a\n",
        b"a,a\n",
        b"a\n",
        b",\n",
        b"\na,b\n",
        b"",
    ]
    valid_lines = [b"1,2\n", b",\n", b" x,NA\r\n", b"\xef\xbb\xbf,\xce\x94\n"]
    lines = valid_lines * 20 + [
        b"\n",
        b"\r\n",
        b" \n",
        b"1,2,3\n",
        b'"q",1\n',
        b"\r,1\r\r\n",
        b"\0,1\n",
        b"\xce,1\n",
    ]
    files = {
        f"{number}.csv": b"".join(
            [
                rng.choice(headers),
                *rng.choices(lines, k=number % 5),
                rng.choice([b"", b"3,4"]),
            ]
        )
        for number in range(1500)
    }
    batched_rows = read_in_one_task(tmp_path, files, columns)
    monkeypatch.setattr(csv_files, "_read_if_simple", lambda stream, split: None)
    assert batched_rows == read_in_one_task(tmp_path, files, columns)
    assert len({row["fault"] for row in batched_rows}) == 5


def test_file_with_quoted_newlines_is_split_across_partitions(spark, tmp_path):
    records = [(str(number), "a note\nof several\nlines", "x") for number in range(500)]
    folders = BatchFolders.single(
        spark, write_folder(tmp_path, {"notes.csv": csv_text("abc", records)})
    )
    read_plan = replace(ReadPlan.of(folders.listing), piece_bytes=1000)
    scan = scan_csv(folders.listing, folders.root, ["a", "b", "c"], read_plan)
    assert_same_rows(scan.records.select("a", "b", "c"), records)
    assert scan.records.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("columns", [["c", "a"], None])
def test_quoted_and_unquoted_chunks_parse_consistently(spark, tmp_path, columns):
    cells = ["", "NA", "1.50", " x ", "\ufeff", "\0", "\\", "Δ", "null"]
    unquoted_records = [
        [str(number), *random.Random(number % 97).choices(cells, k=2)]
        for number in range(200_000)
    ]
    records = [
        ["\ufeff", "", ""],
        *unquoted_records,
        ["quoted", 'a "b"\n' * 200_000, ""],
        *unquoted_records,
    ]
    folders = BatchFolders.single(
        spark, write_folder(tmp_path, {"mixed.csv": csv_text("abc", records, "\r\n")})
    )
    read_plan = replace(ReadPlan.of(folders.listing), piece_bytes=1 << 30)
    actual_df = scan_csv(
        folders.listing, folders.root, columns, read_plan
    ).records.drop("folder", "file_path")
    assert_same_rows(
        actual_df,
        [(record[2], record[0]) if columns else (record,) for record in records],
    )


def test_scan_reads_large_files_and_cells_without_truncation(spark, tmp_path):
    long_cell = "line\n" * READ_BYTES
    files = {
        "cell.csv": csv_text(["a"], [[long_cell]]),
        "rows.csv": csv_text(["a"], [["x"]] * 25_000),
        # Synthetic data: a ragged row near the start and invalid UTF-8 only in the last byte.
        "late.csv": b"a\n1,2\n" + b"1\n" * READ_BYTES + b"\xff",
    }
    folders = BatchFolders.single(spark, write_folder(tmp_path, files))
    scan = scan_csv(folders.listing, folders.root, ["a"])
    assert_same_rows(scan.records.select("a"), [(long_cell,), *[("x",)] * 25_000])
    assert_same_rows(
        scan.files.select("file_path", "fault").dropna(), [("late.csv", "bad_encoding")]
    )


def test_writes_special_characters_without_per_row_paths_or_regexes(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: every kind of value that requires quoting, plus some that do not.
    cells = {
        f"e{number}": cell
        for number, cell in enumerate([None, "", "Δ", " x", "1,5", 'q"q', "x\ny", "\r"])
    }
    rows = [
        (7, experiment_id, cell, cell, None) for experiment_id, cell in cells.items()
    ] * 2
    schema = "batch_id bigint, experiment_id string, gene_id string, log2fc string, stat_value string"
    results_df = spark.createDataFrame(rows, schema)
    files_df = spark.createDataFrame(
        [(7, experiment_id) for experiment_id in (*cells, "bare")],
        "batch_id bigint, experiment_id string",
    )
    plans = []
    original_map_in_arrow = type(results_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        if "content" not in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(results_df), "mapInArrow", map_in_arrow_spy)
    write_batch_folders(
        spark.createDataFrame([], SCHEMAS["manifest_rows"]),
        files_df,
        results_df,
        str(tmp_path),
    )
    expected = {
        f"results/{experiment_id}": csv_text(RESULT_COLUMNS, [(cell, cell, None)] * 2)
        for experiment_id, cell in cells.items()
    }
    expected |= {
        "results/bare": csv_text(RESULT_COLUMNS, []),
        "experiments": csv_text(MANIFEST_COLUMNS, []),
    }
    assert read_folder(tmp_path) == {
        f"7/{name}.csv": text.encode() for name, text in expected.items()
    }
    assert plans and not any("RLIKE" in plan or "results/" in plan for plan in plans)


def test_unpack_preserves_file_names(spark, tmp_path):
    names = [
        "_u.csv",
        ".h.csv",
        "a:b.csv",
        "a b+%20[1]#?.csv",
        "packed.csv.gz",
        "x" * 251 + ".csv",
        "deep/er/Δ",
    ]
    rows = [(7, name, name.encode()) for name in names] + [(8, "empty", b"")]
    output_dir = tmp_path / "up loads %41 [Δ]"
    assert unpack_uploads(
        spark.createDataFrame(rows, SCHEMAS["upload_files"]), str(output_dir)
    ) == len(rows)
    assert read_folder(output_dir) == {
        f"{upload_id}/{path}": content for upload_id, path, content in rows
    }
    listing_df = BatchFolders.inside(spark, str(output_dir)).listing
    assert_same_rows(
        listing_df,
        [(str(upload_id), path, len(content)) for upload_id, path, content in rows],
    )


def test_unpack_rejects_path_traversal(spark, tmp_path):
    uploads_df = spark.createDataFrame(
        [(1, "../../escaped", b"")], SCHEMAS["upload_files"]
    )
    with pytest.raises(PythonException, match="leads out of"):
        unpack_uploads(uploads_df, str(tmp_path / "uploads"))
    assert read_folder(tmp_path) == {}


def test_unpack_rejects_non_empty_output_dir(spark, tmp_path):
    uploads_df = spark.createDataFrame([(1, "a", b"new")], SCHEMAS["upload_files"])
    with pytest.raises(FileExistsError):
        unpack_uploads(uploads_df, write_folder(tmp_path, {"1/a": b"old"}))
    assert read_folder(tmp_path) == {"1/a": b"old"}


def test_canonicalize_preserves_input_and_is_idempotent(spark, tmp_path):
    variant = VARIANTS[1]
    padding = b"x" * (READ_BYTES - 2)
    files = {
        f"b/results/{variant}.csv": padding + variant.encode() * 2,
        f"b/{variant}.txt": variant.encode(),
    }
    input_dir, first_output_dir, second_output_dir = (
        str(tmp_path / name) for name in ("original", "once", "twice")
    )
    canonicalize_folders(spark, write_folder(input_dir, files), first_output_dir)
    second_run = canonicalize_folders(spark, first_output_dir, second_output_dir)

    assert read_folder(input_dir) == files
    assert read_folder(first_output_dir) == {
        "b/results/Δ.csv": padding + "ΔΔ".encode(),
        f"b/{variant}.txt": variant.encode(),
    }
    assert read_folder(second_output_dir) == read_folder(first_output_dir)
    assert second_run.report.filter("n_replaced > 0").isEmpty()
