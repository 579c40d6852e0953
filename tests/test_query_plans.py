"""Test that queries over the largest tables produce scalable physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from batchgate.operators import dealing, joins
from batchgate.operators.screening import add_rejection_reason
from batchgate.plans import ingest
from batchgate.plans.compact import compact
from batchgate.plans.triage import quarantine_rows
from batchgate.queries import loading, names, plausibility, store, validation
from batchgate.queries.rehearsal import create_scratch_store
from batchgate.session import session_settings
from batchgate.sources.tables import Tables

# Columns each query should read from its results table after column pruning.
COLUMNS_READ = {
    loading.drop_report: {"batch_id", "file_name", "gene_id", "log2fc"},
    loading.keep_complete_results: {
        "batch_id",
        "file_name",
        "gene_id",
        "log2fc",
        "stat_value",
    },
    names.experiment_file_coverage: {"batch_id", "file_name", "gene_id", "log2fc"},
    plausibility.detect_swapped_contrasts: {
        "batch_id",
        "file_name",
        "gene_id",
        "log2fc",
    },
    store.read_published_results: {"gene_id", "experiment_id", "log2fc", "stat_value"},
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("query", COLUMNS_READ)
def test_results_are_scanned_once_pruned_and_never_broadcast(spark, sample_dir, query):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(query(spark, sample_dir))
    scans = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert [columns for columns in scans if "log2fc" in columns] == [
        COLUMNS_READ[query]
    ]
    # The results are the left side of every join, so BuildLeft would make them the build side.
    assert not re.search("BuildLeft|CartesianProduct|NestedLoop|EvalPython", plan)


def nodes(plan):
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    children = plan.children()
    return [
        plan,
        *(
            node
            for index in range(children.size())
            for node in nodes(children.apply(index))
        ),
    ]


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan nodes of every DataFrame written to Parquet during the test."""
    plan_nodes = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plan_nodes.extend(nodes(writer._df._jdf.queryExecution().executedPlan()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plan_nodes


@pytest.mark.parametrize(
    "query", [loading.ingest_backlog, validation.canonicalization_impact]
)
def test_result_rows_are_never_shuffled_by_batch_alone(
    spark, odd_dir, written, monkeypatch, query
):
    monkeypatch.setattr(ingest, "BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, odd_dir)
    exchanges = (node for node in written if node.nodeName() == "Exchange")
    shuffle_keys = [
        str(node.outputPartitioning())
        for node in exchanges
        if "log2fc" in node.schema().fieldNames()
    ]
    assert shuffle_keys
    assert all("file_name" in key or "experiment_id" in key for key in shuffle_keys)


def test_quarantine_scans_rows_once_to_count_and_once_to_validate(
    spark, odd_dir, written
):
    validation.quarantine_result_rows(spark, odd_dir)
    scans = (
        node.relation().inputFiles()
        for node in written
        if node.nodeName().startswith("Scan parquet")
    )
    assert (
        sum(
            any(file.endswith("result_rows.parquet") for file in files)
            for files in scans
        )
        == 2
    )


def test_many_invalid_pairs_in_small_file_are_not_broadcast_by_default(spark):
    results_df = spark.range(300_000).selectExpr(
        "id % 2 AS batch_id",
        "'e' || (id div 1000) AS experiment_id",
        "'unknown' || (id % 1000) AS gene_id",
        "'1' AS log2fc",
        "'1' AS stat_value",
        "true AS in_manifest",
    )
    with session_settings(spark, {"spark.sql.sources.fileCompressionFactor": "1"}):
        validated_df = add_rejection_reason(
            results_df, spark.createDataFrame([("g1",)], "gene_id string")
        )
        assert (
            "Broadcast"
            not in validated_df._jdf.queryExecution().executedPlan().toString()
        )


def test_compaction_clusters_by_experiment_without_sorting(spark, odd_dir, written):
    tables = Tables(spark, odd_dir)
    target = create_scratch_store(tables)
    before = target.publish(
        target.snapshot(), append={"de_results": tables["de_results"].repartition(8)}
    )
    written.clear()
    compact(target, file_bytes=sum(before.file_sizes("de_results").values()) * 3 // 4)
    assert written
    assert "Sort" not in {
        node.nodeName() for node in written
    }  # Sorting would buffer a whole file in memory.
    files_df = (
        target.snapshot()
        .since(before, "de_results")
        .selectExpr("experiment_id", "input_file_name()")
        .distinct()
    )
    assert (
        files_df.count()
        == tables["de_results"].select("experiment_id").distinct().count()
    )


def test_compaction_reads_sizes_and_row_counts_from_metadata(
    spark, odd_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)
    target = create_scratch_store(tables)
    target.publish(
        target.snapshot(), append={"de_results": tables["de_results"].repartition(2)}
    )
    dataframe_cls = type(tables["de_results"])
    scans = []
    original_collect = dataframe_cls.collect

    def recording_collect(df):
        plan = df._jdf.queryExecution().executedPlan()
        scans.extend(
            node.toString() for node in nodes(plan) if "Scan" in node.nodeName()
        )
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", recording_collect)
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: df.groupBy().count().collect()[0][0]
    )
    compact(target)
    assert scans
    assert all(
        "binaryFile" in scan or "PushedAggregation: [COUNT(*)]" in scan
        for scan in scans
    )


def test_validation_partitions_scale_with_row_count(
    spark, odd_dir, written, monkeypatch
):
    monkeypatch.setattr(
        dealing, "ROWS_PER_TASK", Tables(spark, odd_dir)["result_rows"].count() // 16
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validation.canonicalization_impact(spark, odd_dir)
    exchanges = (node for node in written if node.nodeName() == "Exchange")
    partitionings = (
        node.outputPartitioning()
        for node in exchanges
        if {"log2fc", "no_gene"} & {*node.schema().fieldNames()}
    )
    partition_counts = [
        partitioning.numPartitions()
        for partitioning in partitionings
        if "batch_id" in str(partitioning)
    ]
    assert len(partition_counts) == 2
    assert min(partition_counts) > 12


def test_quarantine_shuffles_rows_once_regardless_of_invalid_count(
    spark, odd_dir, written, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    tables = Tables(spark, odd_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        genes_df = tables["genes"].hint("broadcast")
        quarantine_rows(
            tables["result_rows"], tables["manifest_rows"], genes_df, str(tmp_path)
        )
    assert (
        sum(
            node.nodeName() == "Exchange" and "gene_id" in node.schema().fieldNames()
            for node in written
        )
        == 1
    )
