"""Test each stage of the corpus pipeline, and run every query on an empty table."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from batchgate.llm import queries
from tests.llm import test_mixing, test_near_dedup, test_packing, test_repetition
from tests.llm.corpora import generate_corpus, create_corpus_df, add_noise_rows, words

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

QUERIES = [
    item
    for item in vars(queries).values()
    if inspect.isfunction(item) and item.__module__ == queries.__name__
]


def test_each_stage_transforms_previous_stage_output(spark, made_up_dir, tmp_path):
    docs = create_corpus_df(spark, add_noise_rows(generate_corpus()))
    columns, outputs = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, made_up_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs.collect())
    raw, filtered, line_deduped, near_deduped, mixed, packed = outputs

    assert Counter(filtered) == Counter(
        row for row in raw if test_repetition.brute_force(row.text)["kept"]
    )
    assert sorted(row.doc_id for row in line_deduped) == sorted(
        {row.doc_id for row in filtered} - {None}
    )
    assert sum("made-up newsletter" in row.text.lower() for row in line_deduped) == 1
    clusters = test_near_dedup.brute_force(
        {row.doc_id: row.text for row in line_deduped}, 5
    )
    assert sorted(near_deduped) == sorted(
        row for row in line_deduped if clusters[row.doc_id]["kept"]
    )

    sizes, sampled_sizes = Counter(), Counter()
    for rows, counts in ((near_deduped, sizes), (mixed, sampled_sizes)):
        for row in rows:
            assert row.n_chars == len(row.text)
            counts[row.source] += len(words(row.text))
    assert sampled_sizes == pytest.approx(test_mixing.reference_targets(sizes), abs=0.5)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert test_packing.count_sequences(packed, 1024) < len(packed)


def test_pipeline_end_to_end(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert all(len(row.ids) == 4 * row.length for row in rows)
    assert (
        test_packing.count_sequences(rows, 1024)
        < 1.02 * sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_documents_dir, query):
    assert query(spark, no_documents_dir).collect() == []
