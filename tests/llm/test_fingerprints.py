"""Test one-permutation hashing fingerprints against exact Jaccard similarity."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from batchgate.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    perturb_text,
    create_corpus_df,
    generate_prose,
    shingles,
)


def jaccard(a, b):
    a, b = shingles(a, 5), shingles(b, 5)
    return len(a & b) / len(a | b)


def estimates(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    left, right = (fingerprinter.fingerprint(pairs_df[name]) for name in "ab")
    return [
        row[0]
        for row in pairs_df.select(fingerprinter.similarity(left, right)).collect()
    ]


@pytest.mark.parametrize(
    ("n_words", "bits"), [(12, 4), (60, 4), (1500, 4), (300, 1), (300, 16)]
)
def test_estimates_are_accurate_and_unbiased_regardless_of_empty_bins(
    spark, n_words, bits
):
    rng = random.Random(n_words)
    pairs = [
        (
            text := generate_prose(rng, n_words),
            perturb_text(rng, text, rng.uniform(0.01, 0.12)),
        )
        for _ in range(80)
    ]
    similarities = estimates(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(similarities, pairs, strict=True)
    ]
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < (0.2 if bits == 1 else 0.13)


def test_unrelated_single_shingle_texts_do_not_collide(spark):
    assert (
        max(estimates(spark, Fingerprinter(), [(f"a{n}", f"b{n}") for n in range(100)]))
        < 0.1
    )


def test_equivalent_and_blank_texts_have_similarity_one(spark):
    pairs = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (None, ""),
        (None, " \n"),
        ("Two  Words", "two\nwords"),
    ]
    assert set(estimates(spark, Fingerprinter(), pairs)) == {1.0}


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    prefix = generate_prose(rng, 30_000)
    (similarity,) = estimates(
        spark,
        Fingerprinter(),
        [
            (
                f"{prefix} {generate_prose(rng, 30_000)}",
                f"{prefix} {generate_prose(rng, 30_000)}",
            )
        ],
    )
    assert similarity == pytest.approx(1 / 3, abs=0.1)


def test_every_row_gets_a_fingerprint_of_the_configured_size(spark):
    docs = create_corpus_df(spark, [(1, "same text"), (1, "same text"), (None, None)])
    hex_col = to_hex(Fingerprinter(n_bins=64, bits=2).fingerprint(F.col("text")))
    fingerprints = [row[0] for row in docs.select(hex_col).collect()]
    assert [len(fingerprint) for fingerprint in fingerprints] == [32] * 3
    assert len(set(fingerprints)) == 2
    assert create_corpus_df(spark, {}).select(hex_col).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(n_bins=100)
