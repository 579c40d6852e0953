"""Tests for queries that validate each pending batch more than once, or against an incrementally loaded store."""

from collections import Counter

import pytest

from batchgate.queries import loading, sql, validation
from tests import brute_force
from tests.brute_force import read_distinct_values
from tests.helpers import answered_ahead, assert_same_rows, to_multiset, run_sql

QUERIES = [
    validation.canonicalization_impact,
    validation.rename_impact,
    loading.create_store,
]


@pytest.fixture(scope="module")
def answer(spark, tables_dir):
    with answered_ahead(spark, tables_dir, QUERIES) as get_result:
        yield get_result


def test_canonicalization_impact(answer, tables_dir):
    gene_ids = read_distinct_values(tables_dir, "genes", "gene_id")
    stored_ids = read_distinct_values(tables_dir, "experiments", "experiment_id")
    batch_variants = [
        brute_force.read_pending_batches(tables_dir, normalize)
        for normalize in (str, brute_force.fold, brute_force.match_key)
    ]
    expected = [
        (
            batch_id,
            *(
                batches[batch_id].outcome(gene_ids, stored_ids)
                for batches in batch_variants
            ),
        )
        for batch_id in batch_variants[0]
    ]
    assert any(len(set(outcomes)) > 1 for _, *outcomes in expected)
    assert_same_rows(answer("canonicalization_impact"), expected)


def test_rename_impact(answer, tables_dir):
    batches = brute_force.read_pending_batches(tables_dir)
    rename_counts = Counter()
    for batch_id, old_name, _, new_name in to_multiset(
        run_sql(tables_dir, sql.load_statement("file_rename_plan"))
    ):
        if new_name and batch_id in batches:
            files = batches[batch_id].files
            files[new_name.removesuffix(".csv")] += files.pop(
                old_name.removesuffix(".csv"), []
            )
            rename_counts[batch_id] += 1
    gene_ids = read_distinct_values(tables_dir, "genes", "gene_id")
    stored_ids = read_distinct_values(tables_dir, "experiments", "experiment_id")
    expected = [
        (batch_id, count, batches[batch_id].outcome(gene_ids, stored_ids))
        for batch_id, count in rename_counts.items()
    ]
    assert "accepted" in {outcome for _, _, outcome in expected}
    assert_same_rows(
        (
            row
            for row in to_multiset(answer("rename_impact")).elements()
            if row[0] in batches
        ),
        expected,
    )


def test_create_store(answer, tables_dir):
    ingest_results = brute_force.ingest(
        brute_force.read_pending_batches(tables_dir),
        read_distinct_values(tables_dir, "genes", "gene_id"),
    )
    expected = [
        (*brute_force.stored_row(row), ingest_id)
        for _, batch, _, ingest_id in ingest_results
        if ingest_id
        for row in batch.manifest
    ]
    assert_same_rows(answer("create_store"), expected)
