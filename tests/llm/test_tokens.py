"""Test token IDs and token files against the `tokenizers` library's output for unsplit texts."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from batchgate.llm import queries, stream_vbyte, tokenizing
from batchgate.llm.token_files import decode_file, read_tokens, write_tokens
from batchgate.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_corpus,
    create_corpus_df,
    add_noise_rows,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def reference_token_ids(texts, path, end_id):
    inputs = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        inputs, add_special_tokens=False
    )
    return dict(
        sorted(
            (doc_id, [*encoding.ids, end_id])
            for doc_id, encoding in zip(texts, encodings, strict=True)
        )
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(spark, path, by_word=True):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0  　́'sStdaΣéÜßµªÿ1.,<語😀",
        " ",
        " ",
        "'re",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)),
    ]
    encoder = Encoder(spark, path, end_id=7)
    assert encoder.by_word == by_word
    batches = encoder.encode(pa.table({"text": texts}).to_batches(500))
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in batches
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == list(reference_token_ids(dict(enumerate(texts)), path, 7).values())


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_word_splitting_preserves_token_ids(spark, name):
    assert_matches_reference_tokenizer(spark, get_tokenizer_path(name))


def test_word_caching_and_eviction_preserve_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_GATHERED_BYTES", 1)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 40_000)
    assert_matches_reference_tokenizer(spark, get_tokenizer_path(BYTE_BPE))


def test_falls_back_to_full_text_when_word_splitting_is_unsafe(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert_matches_reference_tokenizer(spark, path, by_word=False)


@pytest.mark.parametrize("count", [0, 1, 4, 7, 1001])
def test_stream_vbyte_round_trip(count):
    boundary_values = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
    values = np.random.default_rng(count).choice(boundary_values, count)
    control, data = stream_vbyte.encode(values)
    assert len(control) == -(-count // 4)
    assert len(data) == sum(
        max(1, -(-value.bit_length() // 8)) for value in values.tolist()
    )
    assert stream_vbyte.decode(control, data, count).tolist() == values.tolist()


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0], list(range(1, 12)))


def test_query_matches_reference(spark, corpus_dir, texts):
    ids = reference_token_ids(texts, get_tokenizer_path(WORD_BPE), 1)
    starts = dict(zip(ids, accumulate(map(len, ids.values()), initial=0), strict=False))
    assert collect_by_id(queries.token_files(spark, corpus_dir)) == {
        i: {
            "start": starts[i],
            "n_tokens": len(ids[i]),
            "ids_crc32": zlib.crc32(as_bytes(ids[i])),
        }
        for i in ids
    }


def test_token_files_store_frequency_ranked_ids_in_document_order(spark, tmp_path):
    texts = generate_corpus(seed=5)
    output_dir = tmp_path / "tokens [1]"
    tokenizer_path = get_tokenizer_path(BYTE_BPE)
    encoder = Encoder(spark, tokenizer_path, end_id=70_000)
    ids = reference_token_ids(texts, tokenizer_path, 70_000)
    n_files = write_tokens(
        create_corpus_df(spark, add_noise_rows(texts)),
        encoder,
        str(output_dir),
        ids_per_file=3000,
    )

    counts = Counter(token for doc_tokens in ids.values() for token in doc_tokens)
    ranks = json.loads((output_dir / "ranks.json").read_text())
    assert ranks == sorted(counts, key=lambda token: (-counts[token], token))
    files = [path.read_bytes() for path in sorted(output_dir.glob("*.tokens"))]
    assert len(files) == n_files > 8
    assert sum(map(len, files)) < 1.4 * counts.total()
    rows = [
        row
        for content in files
        for row in decode_file(content, np.array(ranks)).to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in rows] == [
        (i, as_bytes(doc_tokens)) for i, doc_tokens in ids.items()
    ]
    assert (
        sorted(
            read_tokens(spark, str(output_dir)).toArrow().to_pylist(),
            key=lambda row: row["start"],
        )
        == rows
    )
    with pytest.raises(FileExistsError):
        write_tokens(create_corpus_df(spark, texts), encoder, str(output_dir))
