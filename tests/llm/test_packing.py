"""Test bin completion against exhaustive search, and packed chunks against the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException, PythonException

from batchgate.llm import queries
from batchgate.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from batchgate.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from batchgate.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import generate_corpus, create_corpus_df, add_noise_rows
from tests.llm.test_tokens import BYTE_BPE, as_bytes, reference_token_ids


def size_histogram(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def min_bin_count(sizes, capacity):
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = (
            (size, *best[mask ^ 1 << i])
            for i, size in enumerate(sizes)
            if mask >> i & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for size, n, used in prev_states
            )
        )
    return best[-1][0]


def expected_chunks(doc_id, ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    starts = [0, *ends]
    return [(doc_id, i, starts[i], ids[starts[i] : end]) for i, end in enumerate(ends)]


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return len(lengths)


def test_small_instances_are_solved_optimally():
    rng, n_improved = random.Random(1), 0
    for _ in range(600):
        capacity = rng.choice([1, 2, 7, 20, 33, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6 + 1, capacity // 2 + 1)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        counts = size_histogram(sizes, capacity)
        bins = pack_sizes(counts, max_steps=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert lower_bound(counts) <= len(bins) == min_bin_count(sizes, capacity)
        n_improved += len(bins) < len(best_fit_decreasing(counts))
    assert n_improved > 5


def test_zero_search_steps_returns_initial_solution():
    counts = size_histogram([4, 4, 3, 3, 3, 3] * 500, 10)
    assert (len(pack_sizes(counts, 0)), len(pack_sizes(counts, 10**5))) == (1167, 1000)


def test_query_matches_reference(spark, corpus_dir, texts, tokenizer_dir):
    rows = queries.sequence_packing(spark, corpus_dir).collect()
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == [
        (*chunk_key, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, doc_tokens in reference_token_ids(
            texts, get_tokenizer_path(BYTE_BPE), 2
        ).items()
        for *chunk_key, ids in expected_chunks(doc_id, doc_tokens, 1024)
    ]
    assert count_sequences(rows, 1024) <= len(
        best_fit_decreasing(size_histogram([row.length for row in rows], 1024))
    )


def test_packs_all_rows_across_multiple_groups(spark, tokenizer_dir):
    rows = add_noise_rows(generate_corpus(seed=6))
    path = get_tokenizer_path(BYTE_BPE)
    chunks_df = chunk_documents(
        create_corpus_df(spark, rows), Encoder(spark, path, end_id=2), capacity=64
    )
    packed = pack_chunks(
        chunks_df.withColumn("row", chunks_df["piece"]),
        capacity=64,
        pieces_per_group=200,
    ).collect()
    ids = reference_token_ids({i: text for i, (_, text) in enumerate(rows)}, path, 2)
    assert Counter(
        (row.doc_id, row.row, row.start, row.ids) for row in packed
    ) == Counter(
        (*chunk_key, as_bytes(chunk))
        for i, (doc_id, _) in enumerate(rows)
        for *chunk_key, chunk in expected_chunks(doc_id, ids[i], 64)
    )
    assert count_sequences(packed, 64) < 1.02 * sum(row.length for row in packed) / 64


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        ).collect()


def test_sequences_are_assembled_in_offset_order_and_padded(spark):
    chunks = [
        (7, 0, [9, 2], 3, 0),
        (None, 1, [70_000, 5, 2], 0, 0),
        (7, 0, [1] * 6, 0, 4),
    ]
    packed_df = spark.createDataFrame(
        [
            (doc_id, chunk_index, as_bytes(ids), len(ids), *placement)
            for doc_id, chunk_index, ids, *placement in chunks
        ],
        "doc_id long, piece int, ids binary, length long, offset long, sequence_id long",
    )
    assert sorted(assemble_sequences(packed_df, pad_id=300, capacity=6).collect()) == [
        (0, 5, [(0, 3, None, 1), (3, 2, 7, 0)], as_bytes([70_000, 5, 2, 9, 2, 300])),
        (4, 6, [(0, 6, 7, 0)], as_bytes([1] * 6)),
    ]
    assert assemble_sequences(packed_df.limit(0), pad_id=0).collect() == []
    with pytest.raises(PySparkException, match="more than 5 tokens"):
        assemble_sequences(packed_df, pad_id=0, capacity=5).collect()
