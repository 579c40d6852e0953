"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm import queries
from batchgate.llm.minhash import MinHash
from batchgate.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    perturb_text,
    create_corpus_df,
    generate_prose,
    shingles,
    add_noise_rows,
)


def brute_force(texts, shingle_words):
    shingle_sets = {
        doc_id: shingles(text, shingle_words) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            set_a
            and 5 * len(set_a) >= 4 * len(set_b)
            and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(cluster),
            "kept": doc_id == min(cluster),
        }
        for doc_id, cluster in clusters.items()
    }


def test_query_matches_reference(spark, corpus_dir, texts):
    assert collect_by_id(queries.near_dedup(spark, corpus_dir)) == brute_force(texts, 2)


def test_finds_dense_sparse_and_chained_clusters_with_small_home_size(spark):
    rng = random.Random(5)
    dense_base = generate_prose(rng, 200)
    sparse_base = generate_prose(rng, 150)
    chain = [generate_prose(rng, 200)]
    while len(chain) < 40:
        chain.append(perturb_text(rng, chain[-1], 0.04))
    texts = [
        *(perturb_text(rng, dense_base, 0.01) for _ in range(120)),
        *(perturb_text(rng, sparse_base, 0.045) for _ in range(80)),
        *chain,
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    expected = brute_force(texts, 2)
    assert 5 < sum(row["kept"] for row in expected.values()) < 80
    assert (
        collect_by_id(
            find_near_duplicates(
                create_corpus_df(spark, texts), MinHash(shingle_words=2), home_size=6
            )
        )
        == expected
    )


def test_similarity_threshold_is_exact(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 1))

    texts = {
        1: make_text("a", 100),
        2: make_text("a", 80),
        3: make_text("b", 100),
        4: make_text("b", 79),
        5: make_text("c", 5),
        6: make_text("c", 4),
    }
    actual = collect_by_id(
        find_near_duplicates(create_corpus_df(spark, texts), MinHash(shingle_words=2))
    )
    assert [actual[doc_id]["component_id"] for doc_id in texts] == [1, 1, 3, 4, 5, 5]


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    texts = generate_corpus(seed=3)
    expected = brute_force(texts, 5)
    rows = {
        doc_id: row
        for doc_id, row in collect_by_id(create_corpus_df(spark, texts)).items()
        if expected[doc_id]["kept"]
    }
    assert (
        collect_by_id(
            drop_near_duplicates(create_corpus_df(spark, add_noise_rows(texts)))
        )
        == rows
    )


@pytest.mark.parametrize("n_shared", [4, 40, 400])
def test_pairs_at_threshold_share_an_lsh_band_and_have_unbiased_estimates(n_shared):
    minhash, n_pairs = MinHash(shingle_words=1), 500
    larger, smaller = (
        minhash.sketch(
            minhash.shingle_sets(
                pa.array(" ".join(f"{i}-{j}" for j in range(n)) for i in range(n_pairs))
            )
        )
        for n in (n_shared * 5 // 4, n_shared)
    )
    estimates = minhash.estimates(larger[1], smaller[1])
    assert (larger[0] == smaller[0]).any(axis=1).all()
    assert (larger[0] == smaller[0]).mean() == pytest.approx(0.8**6, abs=0.02)
    assert estimates.diagonal().min() >= minhash.least_estimate
    assert estimates.diagonal().mean() == pytest.approx(0.8, abs=0.01)
    assert estimates[~np.eye(n_pairs, dtype=bool)].mean() == pytest.approx(0, abs=0.01)
