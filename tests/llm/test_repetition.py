"""Test repetition metrics against brute-force window counts and naive suffix sorting."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from batchgate.llm import queries
from batchgate.llm.repetition import RepetitionRule, build_suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    add_noise_rows,
    words,
)


def find_repeated_window_starts(tokens, length):
    windows = [
        hash(tuple(tokens[start : start + length]))
        for start in range(len(tokens) - length + 1)
    ]
    counts = Counter(windows)
    return [start for start, window in enumerate(windows) if counts[window] > 1]


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_indices = {
        start + offset
        for start in find_repeated_window_starts(tokens, 5)
        for offset in range(5)
    }
    longest = 0
    for bit in reversed(range(len(repeated_indices).bit_length())):
        longest += (
            bool(find_repeated_window_starts(tokens, longest + (1 << bit))) << bit
        )
    word_chars = sum(map(len, tokens))
    repeat_chars = sum(len(tokens[i]) for i in repeated_indices)
    base_failed = len(tokens) < 10 or 5 * len(repeated_indices) > len(tokens)
    return {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": base_failed,
        "kept": not base_failed
        and 5 * repeat_chars <= word_chars
        and longest <= RepetitionRule.max_repeat,
        "repeat_chars": repeat_chars,
        "longest_repeat": longest,
    }


def make_numbered_words(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


def test_query_matches_reference(spark, corpus_dir, texts):
    actual = collect_by_id(queries.repetition_quality(spark, corpus_dir))
    assert actual == {doc_id: brute_force(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize(
    ("n", "n_symbols"), [(0, 1), (1, 1), (64, 1), (300, 2), (300, 40)]
)
def test_suffix_array(n, n_symbols):
    symbols = random.Random(n).choices(range(n_symbols), k=n)
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.uint64))
    suffixes = sorted(symbols[start:] for start in range(n))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip(suffixes, [*suffixes[1:], []], strict=False)
    ]


def test_each_threshold_rejects_independently(spark):
    texts = {
        1: f"{make_numbered_words('a', 6)} {make_numbered_words('b', 100)} {make_numbered_words('a', 6)}",
        2: f"{make_numbered_words('a', 21)} {make_numbered_words('b', 400)} {make_numbered_words('a', 21)}",
        3: f"{make_numbered_words('a' * 30, 5)} {make_numbered_words('b', 100)} {make_numbered_words('a' * 30, 5)}",
    }
    actual = collect_by_id(
        RepetitionRule(max_repeat=20).report(create_corpus_df(spark, texts))
    )
    assert not any(row["base_failed"] for row in actual.values())
    assert [actual[doc_id]["kept"] for doc_id in texts] == [True, False, False]
    assert actual[1]["repeat_spans"] == [
        {"start": 0, "end": 6},
        {"start": 106, "end": 112},
    ]


def test_filter_evaluates_rows_independently_and_preserves_columns(spark):
    rows = [*add_noise_rows(generate_corpus(seed=9)), (9001, "again " * 200_000)]
    expected = [row for row in rows[:-1] if brute_force(row[1])["kept"]]
    assert_same_rows(
        RepetitionRule().apply(create_corpus_df(spark, rows)),
        create_corpus_df(spark, expected),
    )
