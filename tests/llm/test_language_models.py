"""Test the PPM and unigram models against pure-Python reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from batchgate.llm import queries
from batchgate.llm.ppm import PPM
from batchgate.llm.unigram import compute_unigram_scores
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    lower_ascii,
    generate_prose,
    add_noise_rows,
    words,
)


def byte_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return [data[start : start + order + 1] for start in range(len(data) - order)]


def train_reference_ppm(train_texts, order):
    context_counts = defaultdict(Counter)
    for ngram, n in Counter(
        ngram for text in train_texts for ngram in byte_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += n

    @cache
    def probability(ngram):
        prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[ngram[start:-1]].items()
                if symbol not in excluded
            }
            if counts:
                prob *= counts.get(ngram[-1], len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if ngram[-1] in counts:
                    return prob
                excluded |= set(counts)
        return prob / (256 - len(excluded))

    return probability


def ppm_scores(texts, train_texts, order):
    probability = train_reference_ppm(train_texts, order)
    return {
        i: sum(math.log10(probability(ngram)) for ngram in byte_ngrams(text, order))
        for i, text in texts.items()
    }


def reference_unigram_scores(texts, train_texts):
    def tokenize(text):
        return [*words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return {
        doc_id: {
            "n_tokens": len(tokens := tokenize(text)),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "score": pytest.approx(
                sum(
                    math.log10(
                        (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
                    )
                    for token in tokens
                ),
                rel=1e-9,
            ),
        }
        for doc_id, text in texts.items()
    }


def test_query_matches_reference(spark, corpus_dir, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    actual = collect_by_id(queries.lm_scores(spark, corpus_dir).drop("bits_per_byte"))
    scores = ppm_scores(texts, train_texts, 4)
    assert actual == {
        i: row
        | {
            "held_out": held_out[i],
            "base_score": row["score"],
            "score": pytest.approx(scores[i], rel=1e-9),
        }
        for i, row in reference_unigram_scores(texts, train_texts).items()
    }


@pytest.mark.parametrize(("order", "n_training"), [(0, 30), (6, 30), (2, 0)])
def test_ppm_escapes_with_few_broadcast_keys_and_noise_rows(spark, order, n_training):
    texts = generate_corpus(seed=4, long_words=500)
    train_texts = dict(list(texts.items())[12 : 12 + n_training])
    model = PPM.train(create_corpus_df(spark, train_texts), order)
    actual = collect_by_id(
        model.score(create_corpus_df(spark, add_noise_rows(texts)), broadcast_keys=9)
    )
    expected = ppm_scores(texts, train_texts.values(), order)
    assert {doc_id: row["score"] for doc_id, row in actual.items()} == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("n_training", [0, 50])
def test_unigram_scores_with_few_broadcast_keys_and_noise_rows(spark, n_training):
    texts = generate_corpus(seed=4)
    train_texts = dict(list(texts.items())[:n_training])
    scores_df = compute_unigram_scores(
        create_corpus_df(spark, add_noise_rows(texts)),
        create_corpus_df(spark, train_texts),
        broadcast_keys=9,
    )
    assert collect_by_id(scores_df) == reference_unigram_scores(
        texts, train_texts.values()
    )


@pytest.mark.parametrize("context", [b"kal", b"\xff\xff\xff", b"qqa", b"qqq"])
def test_reference_ppm_probabilities_sum_to_one(context):
    probability = train_reference_ppm([generate_prose(random.Random(1), 300)], 3)
    assert sum(
        probability(context + bytes([symbol])) for symbol in range(256)
    ) == pytest.approx(1)


def test_unseen_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(2)
    model = PPM.train(
        create_corpus_df(
            spark, {doc_id: generate_prose(rng, 500) for doc_id in range(20)}
        )
    )
    text = generate_prose(rng, 200)
    scores = collect_by_id(
        model.score(
            create_corpus_df(spark, {1: text, 2: "".join(rng.sample(text, len(text)))})
        )
    )
    assert scores[1]["bits_per_byte"] < 3 < 6 < scores[2]["bits_per_byte"]
