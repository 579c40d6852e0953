"""Test exact substring deduplication against a brute-force sliding-window implementation."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm import queries
from batchgate.llm.arrays import TextBuffer
from batchgate.llm.suffix_dedup import (
    group_by_prefix,
    remove_duplicate_bytes,
    remove_duplicate_passages,
)
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    add_noise_rows,
)


def brute_force(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        result[doc_id] = {
            "n_bytes": len(data),
            "removed": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"x+", removed_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_removed in zip(data, removed_mask, strict=True)
                if not is_removed
            ),
        }
    return result


def test_query_matches_reference(spark, corpus_dir, texts):
    assert collect_by_id(queries.suffix_dedup(spark, corpus_dir)) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force(texts, 100).items()
    }


def test_bucket_splitting_and_noise_rows_do_not_affect_result(spark):
    texts = generate_corpus(seed=1)
    result_df = remove_duplicate_bytes(
        create_corpus_df(spark, add_noise_rows(texts)), stretches_per_bucket=2
    )
    assert collect_by_id(result_df) == brute_force(texts, 100)


@pytest.mark.parametrize("window", [1, 7, 13, 70])
def test_overlapping_repeats_with_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", (30, 1 + doc_id), k=rng.randint(0, 300)))
        for doc_id in range(40)
    }
    assert collect_by_id(
        remove_duplicate_bytes(
            create_corpus_df(spark, texts), window, stretches_per_bucket=50
        )
    ) == brute_force(texts, window)


def test_long_periodic_text_keeps_only_first_period(spark):
    (row,) = remove_duplicate_bytes(
        create_corpus_df(spark, {1: "again " * 400_000})
    ).collect()
    assert (row.kept, row.removed) == (b"again ", [(6, 2_400_000)])


def test_matches_do_not_cross_document_boundaries(spark):
    texts = {1: "abcdef", 2: "ghijkl", 3: "defghi"}
    assert not any(
        row["removed"]
        for row in collect_by_id(
            remove_duplicate_bytes(create_corpus_df(spark, texts, 1), window=4)
        ).values()
    )


def test_radix_sort_groups_repeated_prefixes_in_order():
    text = "".join(random.Random(3).choices("ab", k=3000))
    suffixes = np.arange(len(text) - 11)
    suffixes, is_group_start = group_by_prefix(
        TextBuffer.of(pa.array([text])), suffixes, suffixes == 0, depth=12
    )
    windows = [text[start : start + 12] for start in range(len(text) - 11)]
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[start] for start in suffixes] == repeated
    assert [windows[start] for start in suffixes[is_group_start]] == sorted(
        set(repeated)
    )


def test_plan_reuses_shuffle_exchange(spark, made_up_dir):
    result_df = remove_duplicate_bytes(
        spark.read.parquet(f"{made_up_dir}/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def remaining_text(text, removed_spans):
    removed_offsets = {
        i for span in removed_spans for i in range(span["start"], span["end"])
    }
    start = 0
    retained_chars = []
    for char in text:
        end = start + len(char.encode())
        if not removed_offsets.issuperset(range(start, end)):
            retained_chars.append(char)
        start = end
    return "".join(retained_chars)


@pytest.mark.parametrize("window", [2, 9, 100])
def test_deduplication_preserves_utf8_boundaries_and_columns(spark, window):
    rng = random.Random(window)
    texts = generate_corpus(seed=2, n_plain=8, long_words=50)
    texts |= {
        doc_id: "".join(rng.choices("éè©日旦😀😁", k=60))
        for doc_id in range(6000, 6010)
    }
    docs = create_corpus_df(spark, add_noise_rows(texts))
    expected = brute_force(texts, window)
    cleaned_df = remove_duplicate_passages(docs, window)
    assert cleaned_df.columns == docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(cleaned_df).items()
    } == {
        doc_id: text and remaining_text(text, expected[doc_id]["removed"])
        for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_corpus_df(spark, {})).collect() == []
