"""Test line-level deduplication against a reference SQL query in DuckDB."""

import duckdb

from batchgate.llm import queries
from batchgate.llm.line_dedup import LineDedup
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    add_noise_rows,
)

FOOTER = "a made-up footer"


def test_query_matches_reference(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, corpus_dir), expected)


def test_removes_only_long_lines_duplicated_across_documents(spark):
    texts = {
        1: f"{FOOTER}\nshort\n{FOOTER}\nÉCOLE PRIMAIRE",
        2: f"own line here\n \t{FOOTER.upper()}\r\nshort\n\nécole primaire\nown line here",
        3: FOOTER,
        4: None,
    }
    docs = create_corpus_df(spark, texts)
    cleaned_df = LineDedup().apply(docs)
    expected = texts | {
        2: "own line here\nshort\n\nécole primaire\nown line here",
        3: "",
    }
    assert cleaned_df.columns == docs.columns
    assert collect_by_id(cleaned_df) == {
        doc_id: row | {"text": expected[doc_id]}
        for doc_id, row in collect_by_id(docs).items()
    }


def test_document_frequency_threshold_with_keep_first_disabled(spark):
    texts = {
        1: f"{FOOTER}\nin two documents",
        2: f"{FOOTER}\nin two documents\nin two documents",
        3: FOOTER,
    }
    actual = collect_by_id(
        LineDedup(min_documents=3, keep_first=False).report(
            create_corpus_df(spark, texts)
        )
    )
    assert [actual[doc_id]["n_dropped"] for doc_id in texts] == [1, 1, 1]


def test_noise_rows_do_not_affect_report(spark):
    texts = generate_corpus(seed=2)
    assert_same_rows(
        *(
            LineDedup().report(create_corpus_df(spark, rows))
            for rows in (add_noise_rows(texts), texts)
        )
    )


def test_deduplicates_documents_with_many_lines(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    actual = collect_by_id(
        LineDedup().report(
            create_corpus_df(spark, {1: "\n".join(lines[::2]), 2: "\n".join(lines)})
        )
    )
    assert actual[2] == {
        "n_lines": 60_000,
        "n_dropped": 30_000,
        "text": "\n".join(lines[1::2]),
    }
