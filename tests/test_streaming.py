"""Test that streaming output tables are correct after every micro-batch, including replayed ones."""

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from batchgate.queries.rehearsal import create_scratch_store
from batchgate.queries.sql import prepend_shared_ctes
from batchgate.schema import SCHEMAS
from batchgate.sources.store import Store
from batchgate.sources.tables import Tables
from batchgate.streaming import monitors
from batchgate.streaming.feed import InboxStream
from batchgate.streaming.ingest import start_ingest_stream
from batchgate.streaming.live_table import LiveTable
from tests.helpers import assert_same_rows, read_table, run_sql

MONDAY, TUESDAY, LAST_YEAR = (
    datetime(*day, 23, tzinfo=UTC) for day in ((2024, 1, 1), (2024, 1, 2), (2023, 1, 1))
)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return InboxStream(spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


def append_to_inbox(feed, table_name, rows):
    feed.spark.createDataFrame(rows, SCHEMAS[table_name]).write.mode("append").parquet(
        feed.inbox
    )


def delete_last_commit(feed):
    """Delete the latest checkpoint commit to simulate a crash right after writing the last micro-batch."""
    last_commit = max(Path(feed.checkpoint, "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def drain_and_read(monitor):
    monitor.query.awaitTermination()
    return monitor.table.read()


def test_dropped_rows_are_counted_exactly_once(feed, tmp_path):
    report_dir = str(tmp_path / "report")
    append_to_inbox(
        feed,
        "result_rows",
        [(1, "a.csv", "g1", "1", None, MONDAY), (1, "a.txt", "g1", "1", None, MONDAY)],
    )
    assert_same_rows(
        drain_and_read(monitors.watch_dropped_rows(feed, report_dir)),
        [(1, "a", 1, 1, 0, 0)],
    )
    delete_last_commit(feed)
    append_to_inbox(
        feed,
        "result_rows",
        [
            (1, "a.csv", "NA", "nan", None, LAST_YEAR),
            (2, "a.csv", "g1", "1,5", None, MONDAY),
        ],
    )
    assert_same_rows(
        drain_and_read(monitors.watch_dropped_rows(feed, report_dir)),
        [(1, "a", 2, 1, 1, 1), (2, "a", 1, 0, 0, 1)],
    )


def test_duplicate_gene_alerts_once_on_second_occurrence(feed, tmp_path):
    micro_batches = {
        ("g1", "g2", "g2"): ["g2"],
        ("g1", "g2", "g3"): ["g1", "g2"],
        ("g1",): ["g1", "g2"],
    }
    for genes, expected_genes in micro_batches.items():
        append_to_inbox(
            feed,
            "result_rows",
            [(1, "a.csv", gene, "1", None, MONDAY) for gene in genes],
        )
        monitor = monitors.watch_duplicate_pairs(feed, str(tmp_path / "alerts"))
        assert_same_rows(
            drain_and_read(monitor), [(1, "a", gene) for gene in expected_genes]
        )
        assert monitor.table.store.snapshot()["rows"].count() == len(expected_genes)
        delete_last_commit(feed)


def test_duplicate_monitor_scales_partitions_then_micro_batches(
    spark, feed, tmp_path, monkeypatch
):
    def write_input_files(indices):
        for index in indices:
            rows = [
                (1, "a.csv", "hot", "1"),
                (None, "a.csv", "g", "1"),
                (1, "a.csv", f"g{index % 6}", "1"),
            ]
            ignored = [
                (1, None, "g", "1"),
                (1, "a.csv", None, "1"),
                (1, "a.csv", "", "1"),
                (1, "a.csv", "g", "nan"),
            ]
            df = spark.createDataFrame(
                [(*row, None, MONDAY) for row in rows + ignored], SCHEMAS["result_rows"]
            )
            df.coalesce(1).write.mode("append").parquet(feed.inbox)

    def run_and_get_partition_counts(expected_alerts):
        monitor = monitors.watch_duplicate_pairs(
            replace(feed, state_partitions=1), str(tmp_path / "alerts")
        )
        assert_same_rows(drain_and_read(monitor), expected_alerts)
        appended_df = (
            monitor.table.store.snapshot()["rows"]
            .filter("batch_id = 1")
            .drop("_portion")
        )
        assert_same_rows(
            appended_df, [alert for alert in expected_alerts if alert[0] == 1]
        )
        return [
            progress.stateOperators[0].numShufflePartitions
            for progress in monitor.query.recentProgress
        ]

    write_input_files(range(2))
    file_bytes = max(path.stat().st_size for path in Path(feed.inbox).glob("*.parquet"))
    monkeypatch.setattr(monitors, "PAIR_BYTES_PER_TASK", file_bytes * 3 // 2)
    expected_alerts = [(1, "a", "hot"), (None, "a", "g")]
    assert run_and_get_partition_counts(expected_alerts) == [3]
    write_input_files(range(2, 7))
    assert run_and_get_partition_counts([*expected_alerts, (1, "a", "g0")]) == [3, 3]


def test_duplicate_monitor_handles_empty_inbox(feed, tmp_path):
    assert drain_and_read(
        monitors.watch_duplicate_pairs(feed, str(tmp_path / "alerts"))
    ).isEmpty()


def test_late_rows_update_counts_for_their_event_date(spark, feed, tmp_path):
    genes_df = spark.createDataFrame([("g1",)], "gene_id string")
    report_dir = str(tmp_path / "report")
    append_to_inbox(
        feed,
        "result_rows",
        [
            (1, "a.csv", "g1", "1", None, LAST_YEAR),
            (1, "a.csv", "g9", "NA", None, MONDAY),
        ],
    )
    drain_and_read(monitors.watch_daily_intake(feed, genes_df, report_dir))
    append_to_inbox(
        feed, "result_rows", [(1, "\N{INCREMENT}.csv", "g9", "1", None, LAST_YEAR)]
    )
    assert_same_rows(
        drain_and_read(monitors.watch_daily_intake(feed, genes_df, report_dir)),
        [(LAST_YEAR.date(), 2, 2, 1, 1), (MONDAY.date(), 1, 0, 0, 0)],
    )


def test_batch_is_ready_when_all_expected_files_arrive(spark, feed, tmp_path):
    ids = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "NA")]
    manifest_df = spark.createDataFrame(ids, "batch_id bigint, experiment_id string")

    def refresh_status():
        return drain_and_read(
            monitors.watch_readiness(feed, manifest_df, str(tmp_path / "status"))
        )

    assert_same_rows(refresh_status(), [(1, 2, 0, 0, None), (2, 1, 0, 0, None)])
    append_to_inbox(
        feed, "result_files", [(1, "a.csv", None, MONDAY), (1, "c.csv", None, TUESDAY)]
    )
    append_to_inbox(feed, "result_files", [(3, "NA.csv", None, MONDAY)])
    assert_same_rows(refresh_status(), [(1, 2, 1, 1, None), (2, 1, 0, 0, None)])
    delete_last_commit(feed)
    append_to_inbox(feed, "result_files", [(1, "b.csv", None, LAST_YEAR)])
    assert_same_rows(refresh_status(), [(1, 2, 2, 1, MONDAY), (2, 1, 0, 0, None)])


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = LiveTable(Store(spark, str(tmp_path)), key=["id"], max_appends=2)
    for micro_batch_id in range(4):
        table.upsert(
            spark.range(micro_batch_id, 4).selectExpr(
                "id", f"{micro_batch_id} AS portion"
            ),
            micro_batch_id,
        )
    assert len(table.store.snapshot().paths["rows"]) == 2
    assert_same_rows(table.read(), [(number, number) for number in range(4)])


def test_streaming_ingest_matches_batch_ingest(spark, odd_dir, feed):
    tables = Tables(spark, odd_dir)
    store = create_scratch_store(tables)
    batches = sorted(
        read_table(odd_dir, "batches"),
        key=lambda row: (row["received_at"], row["batch_id"]),
    )
    for micro_batch in (batches[:50], batches[50:] + batches[-1:]):
        append_to_inbox(feed, "batches", micro_batch)
        start_ingest_stream(
            feed, store, tables, today=lambda: date(2025, 1, 1)
        ).awaitTermination()
        delete_last_commit(feed)

    snapshot = store.snapshot()
    actual_by_sql = {
        "SELECT batch_id::VARCHAR, outcome FROM in_line": snapshot["receipts"].select(
            "batch_id", "outcome"
        ),
        "FROM ingest_log UNION ALL SELECT * EXCLUDE batch_id FROM new_log": snapshot[
            "ingest_log"
        ],
    }
    for reference_sql, actual_df in actual_by_sql.items():
        assert_same_rows(
            actual_df, run_sql(odd_dir, prepend_shared_ctes(reference_sql))
        )
