"""Test the batch folder queries against a reference implementation that reads and ingests sequentially."""

import hashlib
from collections import defaultdict

import pytest

from batchgate.operators.rules import Rule
from batchgate.queries import uploads
from tests import brute_force
from tests.brute_force import (
    codepoints,
    read_distinct_values,
    match_key,
    number,
    parse_csv,
    read_batch,
    stem,
    text,
)
from tests.helpers import answered_ahead, assert_same_rows, to_multiset

QUERIES = [
    uploads.folder_faults,
    uploads.read_manifest_files,
    uploads.read_result_files,
    uploads.read_manifest_ids,
    uploads.diagnose_batch_folders,
    uploads.upload_match_summary,
    uploads.upload_violations,
    uploads.canonicalize_batch_folders,
    uploads.ingest_batch_folders,
    uploads.canonicalize_then_ingest,
    uploads.write_intake_reports,
]


@pytest.fixture(scope="module")
def answer(spark, tables_dir):
    with answered_ahead(spark, tables_dir, QUERIES) as get_result:
        yield get_result


def read_upload_batches(tables_dir):
    return {
        upload_id: read_batch(files)
        for upload_id, files in brute_force.read_uploads(tables_dir).items()
    }


def ingest_sequentially(tables_dir, batches):
    return brute_force.ingest(
        batches,
        read_distinct_values(tables_dir, "genes", "gene_id"),
        read_distinct_values(tables_dir, "experiments", "experiment_id"),
        read_distinct_values(tables_dir, "ingest_log", "ingest_id"),
    )


def iter_readable_ids(tables_dir):
    for upload_id, files in brute_force.read_uploads(tables_dir).items():
        _, header, records = parse_csv(files.get("experiments.csv", b""))
        if "experiment_id" in (header or ()):
            yield upload_id, {record["experiment_id"] for record in records}, set(
                filter(None, map(stem, files))
            )


def test_edge_case_uploads_cover_every_rule(odd_dir):
    outcomes = {
        outcome
        for _, _, outcome, _ in ingest_sequentially(
            odd_dir, read_upload_batches(odd_dir)
        )
    }
    assert outcomes == {"accepted", *(rule.label for rule in Rule)}


def test_folder_faults(answer, tables_dir):
    expected = [
        (upload_id, *fault)
        for upload_id, batch in read_upload_batches(tables_dir).items()
        for fault in batch.faults.items()
    ]
    assert_same_rows(answer("folder_faults"), expected)


def test_read_manifest_files(answer, tables_dir):
    staged = {
        upload_id: list(map(brute_force.stored_row, batch.manifest))
        for upload_id, batch in read_upload_batches(tables_dir).items()
    }
    expected = [
        (upload_id, *row)
        for upload_id, rows in staged.items()
        if all(row[-1] for row in rows)
        for row in rows
    ]
    assert_same_rows(answer("read_manifest_files"), expected)


def test_read_result_files(answer, tables_dir):
    expected = [
        (
            upload_id,
            name,
            text(row.get("gene_id")),
            number(row.get("log2fc")),
            number(row.get("stat_value")),
        )
        for upload_id, batch in read_upload_batches(tables_dir).items()
        for name, rows in batch.files.items()
        if not any(map(brute_force.is_unreadable, rows))
        for row in rows
    ]
    assert_same_rows(answer("read_result_files"), expected)


def test_read_manifest_ids(answer, tables_dir):
    expected = [
        (upload_id, raw_id or None)
        for upload_id, raw_ids, _ in iter_readable_ids(tables_dir)
        for raw_id in raw_ids
    ]
    assert_same_rows(answer("read_manifest_ids"), expected)


def test_diagnose_batch_folders(answer, tables_dir):
    expected = []
    for upload_id, raw_ids, stems in iter_readable_ids(tables_dir):
        ids = raw_ids - {""}
        typos = {
            name for name in stems if match_key(name) not in set(map(match_key, ids))
        }
        for section, unmatched_names in enumerate(
            (stems - ids, ids - stems, typos), start=1
        ):
            expected += [
                (
                    upload_id,
                    section,
                    name,
                    codepoints(name) or "(all ASCII)",
                    name not in typos if section == 1 else None,
                )
                for name in unmatched_names
            ]
    assert_same_rows(answer("diagnose_batch_folders"), expected)


def test_upload_match_summary(answer, tables_dir):
    expected = [
        (
            upload_id,
            len(stems),
            len(raw_ids),
            len(stems & raw_ids),
            sum(match_key(name) in id_keys for name in stems),
        )
        for upload_id, raw_ids, stems in iter_readable_ids(tables_dir)
        for id_keys in [set(map(match_key, raw_ids))]
    ]
    assert_same_rows(answer("upload_match_summary"), expected)


def test_upload_violations(answer, tables_dir):
    genes = read_distinct_values(tables_dir, "genes", "gene_id")
    stored_ids = read_distinct_values(tables_dir, "experiments", "experiment_id")
    violations = defaultdict(set)
    for upload_id, rule, value, _ in to_multiset(answer("upload_violations")):
        violations[upload_id].add((rule, value))
    for upload_id, batch, outcome, ingest_id in ingest_sequentially(
        tables_dir, read_upload_batches(tables_dir)
    ):
        expected_rules = set(batch.broken_rules(genes, stored_ids))
        folder_fault = batch.faults.get("results/")
        readable_ids = [
            name for name in batch.ids if f"results/{name}.csv" not in batch.faults
        ]
        if "experiments.csv" in batch.faults:
            expected_rules.discard("orphan_file")
        if folder_fault == "no_results_files" or all(
            batch.files.get(name) for name in readable_ids
        ):
            expected_rules.discard("no_results")
        if folder_fault or all(map(batch.kept, readable_ids)):
            expected_rules.discard("no_usable_rows")
        assert {rule for rule, _ in violations[upload_id]} == expected_rules
        assert outcome in {"accepted", *expected_rules}
        assert {value for _, value in violations[upload_id]} >= {
            f"{path} ({reason})" for path, reason in batch.faults.items()
        }
        stored_ids.update(batch.ids if ingest_id else ())


def test_canonicalize_batch_folders(answer, tables_dir):
    expected = [
        (upload_id, *report, hashlib.sha256(content).hexdigest())
        for upload_id, files in brute_force.read_uploads(tables_dir).items()
        for *report, content in brute_force.clean_folder(files)
    ]
    assert_same_rows(answer("canonicalize_batch_folders"), expected)


def test_ingest_batch_folders(answer, tables_dir):
    expected = [
        (upload_id, outcome, ingest_id, *(batch.counts() if ingest_id else [None] * 3))
        for upload_id, batch, outcome, ingest_id in ingest_sequentially(
            tables_dir, read_upload_batches(tables_dir)
        )
    ]
    assert_same_rows(answer("ingest_batch_folders"), expected)


def read_cleaned_batches(tables_dir):
    return {
        upload_id: read_batch(
            {
                new_path: content
                for _, new_path, _, _, content in brute_force.clean_folder(files)
            }
        )
        for upload_id, files in brute_force.read_uploads(tables_dir).items()
    }


def test_write_intake_reports(answer, tables_dir):
    expected = []
    rejected_ids = set()
    files_by_upload = brute_force.read_uploads(tables_dir)
    for upload_id, batch, outcome, ingest_id in ingest_sequentially(
        tables_dir, read_cleaned_batches(tables_dir)
    ):
        expected.append(
            (
                upload_id,
                "outcome",
                outcome,
                batch.counts()[1] if ingest_id else 0,
                None,
                None,
            )
        )
        rejected_ids |= set() if ingest_id else {upload_id}
        for path, new_path, has_collision, n_replaced, _ in brute_force.clean_folder(
            files_by_upload[upload_id]
        ):
            sections = {
                "cleaned": n_replaced or new_path != path,
                "name_clash": has_collision,
            }
            expected += [
                (upload_id, section, path, n_replaced, None, None)
                for section in sections
                if sections[section]
            ]
        if outcome in (
            "accepted",
            "no_results",
            "no_usable_rows",
            "duplicate_pair",
            "unknown_gene",
        ):
            for name, rows in batch.files.items():
                n_missing_gene = sum(text(row.get("gene_id")) is None for row in rows)
                n_missing_log2fc = sum(
                    not brute_force.is_complete(row | {"gene_id": "g"}) for row in rows
                )
                if n_dropped := len(rows) - len(batch.kept(name)):
                    expected.append(
                        (
                            upload_id,
                            "dropped",
                            name,
                            n_dropped,
                            n_missing_gene,
                            n_missing_log2fc,
                        )
                    )
    actual = list(to_multiset(answer("write_intake_reports")).elements())
    assert_same_rows([row for row in actual if row[1] != "offender"], expected)
    assert {row[0] for row in actual if row[1] == "offender"} == rejected_ids


def test_canonicalize_then_ingest(answer, tables_dir):
    cleaned_batches = read_cleaned_batches(tables_dir)
    expected = [
        (
            row["experiment_id"],
            upload_id,
            ingest_id,
            text(row["display_label"]),
            text(row["genetic_background"]),
            brute_force.parse_date(row["date_added"]),
            len(batch.kept(row["experiment_id"])),
        )
        for upload_id, batch, _, ingest_id in ingest_sequentially(
            tables_dir, cleaned_batches
        )
        if ingest_id
        for row in batch.manifest
    ]
    assert_same_rows(answer("canonicalize_then_ingest"), expected)


def test_no_uploads_returns_empty_result(spark, empty_dir):
    assert uploads.canonicalize_then_ingest(spark, empty_dir).isEmpty()
