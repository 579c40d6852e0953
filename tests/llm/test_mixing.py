"""Test source mixing against target word counts and the input documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from batchgate.llm import queries
from batchgate.llm.mixing import Mixer, weights_by_name, round_robin_weights
from batchgate.llm.slots import sample_counts, permute
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    add_noise_rows,
    words,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_query_matches_reference(spark, corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    sizes = Counter()
    sampled_sizes = Counter()
    actual = collect_by_id(queries.source_mix(spark, corpus_dir))
    for document in documents:
        sizes[document["source"]] += len(words(document["text"]))
        sampled_sizes[document["source"]] += actual[document["doc_id"]]["taken"]
    targets = reference_targets(sizes)
    assert len(actual) == len(documents)
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    for document in documents:
        row = actual[document["doc_id"]]
        source = document["source"]
        assert (row["size"], row["source_size"]) == (
            len(words(document["text"])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        full_epochs = round(targets[source]) // sizes[source]
        assert (
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 3) * row["size"]
        )


def test_excess_from_capped_sources_is_redistributed_iteratively():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {
            f"s{i}": rng.choice([0, 1, 30, 200, 5000]) for i in range(rng.randint(1, 9))
        }
        expected = reference_targets(sizes)
        actual = Mixer().targets(
            list(sizes.values()), round_robin_weights(1, 2, 3)(sizes)
        )
        assert actual == pytest.approx([expected[source] for source in sizes])


def test_shards_contain_single_source_blocks_in_varying_proportions(spark):
    docs = create_corpus_df(spark, generate_corpus(seed=7))
    mix = Mixer(block_words=8, blocks_per_shard=20).mix(
        docs, weights_by_name({"web": 3, "books": 1})
    )
    sources = {doc_id: row["source"] for doc_id, row in collect_by_id(docs).items()}
    blocks = defaultdict(list)
    for row in sorted(mix.segments.collect(), key=lambda row: row.offset):
        assert row.offset == len(blocks[row.shard, row.slot])
        blocks[row.shard, row.slot] += [sources[row.doc_id]] * row.length
    assert {frozenset(block) for block in blocks.values()} == {
        frozenset({"web"}),
        frozenset({"books"}),
    }
    assert sum(len(block) != 8 for block in blocks.values()) <= 2 * 3
    shard_sizes = Counter(shard for shard, _ in blocks)
    assert len(shard_sizes) > 64
    assert set(blocks) == {
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    }
    assert set(shard_sizes.values()) <= {19, 20, 21}
    assert (
        len(
            set(
                Counter(
                    shard for (shard, _), block in blocks.items() if block[0] == "web"
                ).values()
            )
        )
        > 4
    )


def test_mixed_documents_match_sampled_segments_regardless_of_partitioning(spark):
    texts = generate_corpus(seed=8)
    mixer = Mixer(block_words=64)
    weight_fn = round_robin_weights(1, 2, 3)
    docs = create_corpus_df(spark, texts, 1)
    mix = mixer.mix(docs, weight_fn)
    repartitioned_mix = mixer.mix(
        create_corpus_df(spark, add_noise_rows(texts), 7), weight_fn
    )
    expected = defaultdict(Counter)
    actual = defaultdict(Counter)
    for row in mix.segments.collect():
        expected[row.doc_id].update(
            words(texts[row.doc_id])[row.start : row.start + row.length]
        )
    mixed_df = repartitioned_mix.documents()
    for row in mixed_df.collect():
        assert row.text in texts[row.doc_id]
        assert row.text == texts[row.doc_id] or len(words(row.text)) < len(
            words(texts[row.doc_id])
        )
        assert (row.taken, row["size"]) == ("taken", "size")
        actual[row.doc_id].update(words(row.text))
    assert mixed_df.columns == docs.columns
    assert actual == expected


def test_block_contents_match_segments(spark):
    texts = generate_corpus(seed=8)
    expected = defaultdict(list)
    mix = Mixer(block_words=64, blocks_per_shard=50).mix(
        create_corpus_df(spark, texts), round_robin_weights(1, 2, 3)
    )
    for row in sorted(mix.segments.collect(), key=lambda row: row.offset):
        expected[row.shard, row.slot].append(
            (row.doc_id, words(texts[row.doc_id])[row.start : row.start + row.length])
        )
    assert expected == {
        (shard, slot): [(segment.doc_id, words(segment.text)) for segment in segments]
        for shard, slot, segments in mix.blocks().collect()
    }


def test_blank_corpus_produces_empty_mix(spark):
    mix = Mixer().mix(
        create_corpus_df(spark, {1: None, 2: " "}), round_robin_weights(1)
    )
    assert_same_rows(
        mix.report().drop("source"), [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    )
    assert mix.documents().isEmpty()


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_is_a_keyed_bijection(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute(indices, sizes, np.full(size + 1, key, np.uint64)) for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size + 1))
    assert first[-1] == size
    assert size < 16 or (first != second).mean() > 0.5


def test_sampled_counts_are_multinomial_and_respect_quotas():
    rng = np.random.default_rng(1)
    draws = np.array(
        [sample_counts(rng, 100, np.array([3000, 1000, 0])) for _ in range(2000)]
    )
    assert (draws[:, 0].mean(), draws[:, 0].var()) == pytest.approx(
        (75, 18.75), rel=0.1
    )
    assert sample_counts(rng, 6, np.array([1, 0, 5])).tolist() == [1, 0, 5]
