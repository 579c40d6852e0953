"""Tests for sketches and models. Their output is approximate, so tests use error bounds and accuracy thresholds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, quantiles

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from batchgate.models.data_type import predict_data_types
from batchgate.models.unusual_files import score_files
from batchgate.operators.profiles import QUANTILES, estimate_cardinalities
from batchgate.queries import plausibility, profiling
from batchgate.queries.sql import prepend_shared_ctes
from batchgate.schema import RESULT_COLUMNS
from batchgate.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    read_table,
    run_sql,
    write_tables,
)


def test_cardinality_estimates_are_within_tolerance(spark, tables_dir):
    count_exprs = (
        "count(*), count(DISTINCT gene_id), count(DISTINCT (file_name, gene_id))"
    )
    exact_counts = run_sql(
        tables_dir,
        prepend_shared_ctes(
            f"SELECT batch_id, {count_exprs} FROM resolved WHERE is_complete GROUP BY ALL"
        ),
    )
    estimates_df = profiling.approx_batch_cardinalities(spark, tables_dir)
    for estimate, expected in zip(
        sorted(to_multiset(estimates_df)),
        sorted(to_multiset(exact_counts)),
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_cardinality_estimates_are_within_tolerance_for_large_batch(spark):
    results_df = spark.range(400_000).selectExpr(
        "1 AS batch_id",
        "(id % 2) || '.csv' AS file_name",
        "'g' || (id div 4) AS gene_id",
        "'1' AS log2fc",
        "'' AS stat_value",
    )
    assert tuple(estimate_cardinalities(results_df).first()) == pytest.approx(
        (1, 400_000, 100_000, 200_000), rel=0.05
    )


def test_quantile_estimates_are_within_rank_error(spark, tables_dir):
    values_by_gene = defaultdict(list)
    for row in read_table(tables_dir, "de_results"):
        if math.isfinite(row["log2fc"]):
            values_by_gene[row["gene_id"]].append(row["log2fc"])
    estimates = profiling.approx_log2fc_quantiles(spark, tables_dir).collect()
    assert {row.gene_id: row.n_values for row in estimates} == {
        gene: len(values) for gene, values in values_by_gene.items()
    }
    for row in estimates:
        sorted_values = sorted(values_by_gene[row.gene_id])
        for column, probability in QUANTILES.items():
            ranks = range(
                bisect_left(sorted_values, row[column]) + 1,
                bisect_right(sorted_values, row[column]) + 1,
            )
            assert (
                min(abs(rank - probability * row.n_values) for rank in ranks)
                <= 0.01 * row.n_values + 1
            )


def test_finds_near_duplicate_experiments(spark, tables_dir):
    all_pairs_sql = """
        SELECT a.experiment_id, b.experiment_id, count(*), count(*) / (a.n_stored + b.n_stored - count(*)) AS similarity
        FROM (de_results NATURAL JOIN stored_counts) a
        JOIN (de_results NATURAL JOIN stored_counts) b USING (gene_id, log2fc)
        WHERE a.experiment_id < b.experiment_id
        GROUP BY a.experiment_id, b.experiment_id, a.n_stored, b.n_stored HAVING similarity >= 0.8
    """
    assert_same_rows(
        plausibility.near_copy_experiments(spark, tables_dir),
        run_sql(tables_dir, prepend_shared_ctes(all_pairs_sql)),
    )


def test_every_file_with_finite_values_gets_a_finite_score(spark, tables_dir):
    scores_df = plausibility.score_unusual_files(spark, tables_dir)
    counts_sql = """SELECT batch_id, experiment_id, count(*), count(*) FILTER (log2fc < 0)
                FROM resolved WHERE is_complete AND isfinite(log2fc) GROUP BY ALL"""
    assert_same_rows(
        scores_df.drop("score"), run_sql(tables_dir, prepend_shared_ctes(counts_sql))
    )
    assert all(math.isfinite(row.score) for row in scores_df.collect())


def test_files_without_log_transform_score_highest(spark, sample_dir):
    scored_files = plausibility.score_unusual_files(spark, sample_dir).collect()
    linear_scale_scores = [
        row.score for row in scored_files if row.n_values >= 20 and row.n_negative == 0
    ]
    assert (
        min(linear_scale_scores)
        > quantiles((row.score for row in scored_files if row.n_negative), n=10)[-1]
    )


@pytest.mark.parametrize("factor", [10, 0.01])
def test_incorrectly_scaled_files_score_high(spark, sample_dir, factor):
    stored_df, results_df = (
        Tables(spark, sample_dir)[name] for name in ("de_results", "result_rows")
    )
    scaled_df = results_df.withColumn(
        "log2fc", (F.col("log2fc").try_cast("double") * factor).cast("string")
    )
    baseline_scores, scaled_scores = (
        [
            row.score
            for row in score_files(stored_df, df)
            .filter("n_values >= 20 AND n_negative > 0")
            .collect()
        ]
        for df in (results_df, scaled_df)
    )
    assert quantiles(scaled_scores, n=10)[0] > quantiles(baseline_scores, n=10)[-1]


def test_predictive_token_is_kept_among_many_more_frequent_tokens(spark, tmp_path):
    common_tokens = " ".join(f"word{number}" for number in range(3000))
    rows = [
        {"data_type": data_type, "notes": f"{common_tokens} about_{data_type}"}
        for data_type in ("proteome", "transcriptome")
    ] * 10
    input_dir = write_tables(tmp_path, experiments=rows, manifest_rows=rows[:2])
    predictions_df = plausibility.predict_data_type(spark, input_dir)
    assert predictions_df.filter("predicted_data_type = stated_data_type").count() == 2


def test_features_exclude_singleton_tokens_but_keep_rare_predictive_token(
    spark, tmp_path, monkeypatch
):
    models, original_fit = [], LogisticRegression.fit

    def fit_spy(estimator, training_df):
        models.append(original_fit(estimator, training_df))
        return models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    rows = [
        {
            "data_type": data_type,
            "notes": " ".join(
                [
                    f"about_{data_type}",
                    *(f"word{row_index}_{token_index}" for token_index in range(25)),
                ]
            ),
        }
        for row_index, data_type in enumerate(
            ["proteome"] * 10 + ["transcriptome"] * 390
        )
    ]
    predictions_df = plausibility.predict_data_type(
        spark, write_tables(tmp_path, experiments=rows, manifest_rows=rows)
    )
    assert predictions_df.filter(
        "predicted_data_type = stated_data_type"
    ).count() == len(rows)
    assert models[0].numFeatures < 1000


def test_data_type_prediction_beats_stat_method_baseline(spark, sample_dir):
    counts_by_method = defaultdict(Counter)
    for row in read_table(sample_dir, "experiments"):
        counts_by_method[brute_force.text(row["stat_method"])][row["data_type"]] += 1
    overall_counts = sum(counts_by_method.values(), Counter())

    rows = [
        row
        for row in plausibility.predict_data_type(spark, sample_dir).collect()
        if row.stated_data_type
    ]
    baseline_accuracy = mean(
        counts_by_method.get(row.stat_method, overall_counts).most_common(1)[0][0]
        == row.stated_data_type
        for row in rows
    )
    assert (
        mean(row.predicted_data_type == row.stated_data_type for row in rows)
        > baseline_accuracy
    )
    assert all(
        row.predicted_data_type in overall_counts and 0 <= row.confidence <= 1
        for row in rows
    )


def test_stated_data_type_does_not_leak_into_prediction(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    data_types = ["proteome", "transcriptome"]
    manifests_df = tables["manifest_rows"].withColumn(
        "data_type", F.explode(F.lit(data_types))
    )
    predictions_df = predict_data_types(tables["experiments"], manifests_df)
    assert_same_rows(
        *(
            predictions_df.filter(F.col("stated_data_type") == data_type).drop(
                "stated_data_type"
            )
            for data_type in data_types
        )
    )


@pytest.mark.parametrize("kinds", [["proteome"], []])
def test_data_type_prediction_with_fewer_than_two_classes(spark, odd_dir, kinds):
    tables = Tables(spark, odd_dir)
    predictions_df = predict_data_types(
        tables["experiments"].filter(F.col("data_type").isin(kinds)),
        tables["manifest_rows"],
    )
    assert set(
        to_multiset(predictions_df.select("predicted_data_type", "confidence"))
    ) == {("proteome", 1.0) if kinds else (None, 0.0)}


def test_every_column_gets_a_role_and_result_roles_are_unique_per_file(
    spark, tables_dir
):
    predictions_by_file = defaultdict(list)
    for row in (
        plausibility.map_foreign_headers(spark, tables_dir)
        .orderBy("column_position")
        .collect()
    ):
        predictions_by_file[row.upload_id, row.file_path].append(row)

    for upload_id, files in brute_force.read_uploads(tables_dir).items():
        for path in filter(brute_force.stem, files):
            _, header, records = brute_force.parse_csv(files[path])
            predictions = predictions_by_file.pop((upload_id, path), [])
            names_by_position = {
                row.column_position: row.header_name for row in predictions
            }
            assert names_by_position == dict(
                enumerate(header if records else [], start=1)
            )
            assert len(names_by_position) == len(predictions)
            roles = [row.predicted_role for row in predictions]
            assert all(roles.count(role) <= 1 for role in RESULT_COLUMNS)
    assert not predictions_by_file


def test_column_roles_are_recognized_in_unseen_uploads(spark, sample_dir):
    predictions = plausibility.map_foreign_headers(spark, sample_dir).collect()
    known_column_counts = Counter(
        (row.upload_id, row.file_path)
        for row in predictions
        if row.header_name in RESULT_COLUMNS
    )
    is_correct = [
        row.predicted_role
        == (row.header_name if row.header_name in RESULT_COLUMNS else "other")
        for row in predictions
        if known_column_counts[row.upload_id, row.file_path] == len(RESULT_COLUMNS)
    ]
    assert mean(is_correct) >= 0.85


@pytest.mark.parametrize(
    "query",
    [
        plausibility.map_foreign_headers,
        plausibility.score_unusual_files,
        plausibility.near_copy_experiments,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
