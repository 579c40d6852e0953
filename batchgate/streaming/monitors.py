"""Streaming reports on result files and their rows that handle out-of-order and arbitrarily late data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.text import has_variant
from batchgate.functions.values import utc_day
from batchgate.operators.screening import add_known_gene_flag
from batchgate.operators.staging import (
    get_complete_rows,
    count_file_rows,
    filter_result_files,
    is_complete,
    get_manifest_ids,
)
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.scratch import materialize
from batchgate.sources.store import Store
from batchgate.sources.tables import read_parquet
from batchgate.streaming.feed import InboxStream
from batchgate.streaming.live_table import LiveTable

# Nearly every row is a distinct pair, and its in-memory counter is many times larger than the row in Parquet.
PAIR_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class Monitor:
    """A started streaming query and the table it maintains."""

    query: StreamingQuery
    table: LiveTable


def watch_dropped_rows(source: InboxStream, report_path: str) -> Monitor:
    """Maintain complete and incomplete row counts per file from a ``result_rows`` stream."""
    counts_df = count_file_rows(source.read("result_rows")).withColumnRenamed(
        "experiment_id", "experiment"
    )
    report = _init_live_table(
        source, report_path, counts_df, key=["batch_id", "experiment"]
    )
    return Monitor(source.start(counts_df, report.upsert), report)


def watch_duplicate_pairs(source: InboxStream, alerts_path: str) -> Monitor:
    """Monitor a ``result_rows`` stream and alert once when a gene has more than one complete row in a file."""
    source = source.spread(PAIR_BYTES_PER_TASK)
    complete_df = get_complete_rows(source.read("result_rows"))
    pair_counts_df = complete_df.groupBy(
        "batch_id", F.col("experiment_id").alias("experiment"), "gene_id"
    ).count()
    duplicates_df = pair_counts_df.filter(F.col("count") > 1).drop("count")
    alerts = _init_live_table(
        source, alerts_path, duplicates_df, key=duplicates_df.columns
    )
    return Monitor(source.start(duplicates_df, alerts.insert_new), alerts)


def watch_daily_intake(
    source: InboxStream, genes: DataFrame, report_path: str
) -> Monitor:
    """Aggregate a ``result_rows`` stream by UTC file modification date, updating past days for late rows."""
    rows_df = add_known_gene_flag(
        filter_result_files(source.read("result_rows")), genes
    ).withColumn("is_complete", is_complete())
    daily_totals_df = rows_df.groupBy(utc_day("modified_at").alias("intake_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_complete").alias("n_complete"),
        F.count_if(F.col("is_complete") & ~F.col("is_known")).alias("n_unknown_gene"),
        F.count_if(has_variant("file_name")).alias("n_variant_name"),
    )
    report = _init_live_table(source, report_path, daily_totals_df, key=["intake_day"])
    return Monitor(source.start(daily_totals_df, report.upsert), report)


def watch_readiness(
    source: InboxStream, manifest_rows: DataFrame, status_path: str
) -> Monitor:
    """Monitor a ``result_files`` stream and record when all files listed in a batch's manifest have arrived."""
    expected_df = materialize(
        get_manifest_ids(manifest_rows).withColumn("is_expected", F.lit(True)),
        "expected-files",
    )
    totals_df = expected_df.groupBy("batch_id").agg(F.count("*").alias("n_expected"))

    files_df = filter_result_files(source.read("result_files")).join(
        expected_df, list(SUBMISSION_KEY), "left"
    )
    progress_df = files_df.groupBy("batch_id").agg(
        F.count("is_expected").alias("n_arrived"),
        F.count_if(F.isnull("is_expected")).alias("n_unexpected"),
        F.max(F.when(F.col("is_expected"), F.col("modified_at"))).alias("last_arrival"),
    )

    def compute_status(arrivals_df: DataFrame, how: str) -> DataFrame:
        ready_at = F.when(
            F.col("n_arrived") == F.col("n_expected"), F.col("last_arrival")
        )
        return (
            totals_df.join(arrivals_df, "batch_id", how)
            .fillna(0)
            .withColumn("ready_at", ready_at)
            .drop("last_arrival")
        )

    status = LiveTable(Store(source.spark, status_path), key=["batch_id"])
    status.create_if_absent(
        compute_status(read_parquet(source.spark, progress_df.schema), "left")
    )
    query = source.start(
        progress_df,
        lambda df, micro_batch_id: status.upsert(
            compute_status(df, "inner"), micro_batch_id
        ),
    )
    return Monitor(query, status)


def _init_live_table(
    source: InboxStream, path: str, stream_df: DataFrame, key: list[str]
) -> LiveTable:
    table = LiveTable(Store(source.spark, path), key)
    table.create_if_absent(read_parquet(source.spark, stream_df.schema))
    return table
