"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

The library takes microseconds per word, and most words recur. Each task therefore splits its texts into
words, encodes only those missing from its worker's cache, and concatenates the ids.
In tables, a list of ids is stored as a binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from batchgate.llm import arrays
from batchgate.llm.arrays import TextBuffer

TOKEN_ID_DTYPE = np.dtype("<u4")

_GATHERED_BYTES = 24 << 20
_REMEMBERED_BYTES = 24 << 20
_PIECES_PER_STEP = 4096

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """A broadcast tokenizer, so executors do not need a local copy of the tokenizer file.

    Encodes word by word (``by_word``) only if that matches the library's ids on a test string.
    Otherwise it falls back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.end_id = end_id
        self.n_ids = max(*tokenizer.get_vocab().values(), end_id) + 1
        self.by_word = (
            tokenizer.pre_tokenizer is not None
            and _CachedWordEncoder(tokenizer).passes_trial()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with their flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        for buffered in _buffer_batches(arrays.slice_batches(batches)):
            # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
            worker_state = self._shared.value
            if "way" not in worker_state:
                worker_state["way"] = (
                    _CachedWordEncoder if self.by_word else _FullTextEncoder
                )(_load_tokenizer(worker_state["definition"]))
            encoded = worker_state["way"].encode([batch["text"] for batch in buffered])
            for batch, (ids, offsets) in zip(buffered, encoded, strict=True):
                yield batch, np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token ids into a binary column, with one value per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_to_ids(column: pa.Array) -> np.ndarray:
    """Unpack a binary column into a flat array of token ids."""
    return TextBuffer.of(column).data[:-8].view(TOKEN_ID_DTYPE)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _buffer_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _GATHERED_BYTES:
            yield buffered
            buffered, n_bytes = [], 0
    if buffered:
        yield buffered


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


class _FullTextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(
        self, columns: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each column."""
        for column in columns:
            ids, lengths = _flatten_ids(
                [
                    self._ids(text or b"")
                    for text in column.cast(pa.binary()).to_pylist()
                ]
            )
            yield ids, arrays.lengths_to_offsets(lengths)

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


class _CachedWordEncoder(_FullTextEncoder):
    """Caches the ids of each distinct piece. A full cache keeps only its older half, which holds the common words.

    Most tokenizer time goes to normalization and pre-tokenization, which amount to a per-character mapping
    for plain Latin words. Those words are translated with a lookup table and passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        self._spelling = {
            ord(character): self._prepared(character)
            for character in f" {_LATIN_LETTERS}"
        }
        self._known = pa.array([], pa.binary()), *_flatten_ids([])

    def passes_trial(self) -> bool:
        """Return whether word-level and full-text encoding agree on a string with every boundary type and letter."""
        samples = (
            "of",
            "The",
            "it's",
            "12",
            ".",
            "so,",
            "etc...",
            "é",
            "語",
            "camelCase",
        )
        separators = (" ", "  ", "\n", " \n\n", "\r\n", "\t", "\xa0 ")
        test_text = "".join(
            f"{left}{separator}{right} "
            for left, separator, right in product(samples, separators, samples)
        )
        test_text += " ".join([*self._added, *_LATIN_LETTERS, _LATIN_LETTERS])
        ((ids, _),) = self.encode([pa.array([test_text])])
        return ids.tolist() == self._ids(test_text.encode())

    def encode(
        self, columns: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pieces, offsets_by_column = zip(
            *(self._cut(TextBuffer.of(column)) for column in columns), strict=True
        )
        pieces = (
            pa.chunked_array([self._known[0], *pieces])
            .dictionary_encode()
            .chunks[-len(columns) :]
        )
        ids, id_offsets = self._learn(pieces[-1].dictionary)
        pa.default_memory_pool().release_unused()
        for chunk, text_offsets in zip(pieces, offsets_by_column, strict=True):
            piece_indices = chunk.indices.to_numpy()
            starts = id_offsets.take(piece_indices)
            n_ids = id_offsets.take(piece_indices + 1) - starts
            yield ids.take(
                arrays.concat_ranges(starts, n_ids)
            ), arrays.lengths_to_offsets(n_ids)[text_offsets]

    def _prepared(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(normalized))

    def _cut(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces. Return the pieces, plus a trailing empty one, and each text's offset into them.

        A word includes its leading space, but not a leading newline or a trailing period or comma.
        """
        data = texts.data[:-7]
        next_bytes = texts.data[1:-6].copy()
        # Do not treat a text's trailing whitespace as preceding the first word of the next text.
        next_bytes[texts.offsets - 1] = 0
        whitespace, punctuation = (
            np.flatnonzero((data == byte_a) | (data == byte_b))
            for byte_a, byte_b in (b" \n", b".,")
        )
        whitespace = whitespace[self._opens_word[next_bytes[whitespace]]]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[punctuation] = np.isin(
            data[punctuation - 1], list(ascii_letters.encode()), kind="table"
        )
        is_boundary[
            np.concatenate(
                [
                    whitespace,
                    whitespace[data[whitespace] == ord("\n")] + 1,
                    texts.offsets,
                ]
            )
        ] = True
        boundaries = np.append(np.flatnonzero(is_boundary), texts.offsets[-1]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, texts.offsets)

    def _learn(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Update the cache and return flattened ids and offsets for ``distinct``, which must list cached pieces first."""
        chunk_starts = range(len(self._known[0]), len(distinct), _PIECES_PER_STEP)
        encoded = [
            self._known[1:],
            *(
                self._encode_pieces(distinct.slice(start, _PIECES_PER_STEP))
                for start in chunk_starts
            ),
        ]
        ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
        offsets = arrays.lengths_to_offsets(lengths)
        n_cached = len(distinct)
        while distinct.slice(0, n_cached).nbytes > _REMEMBERED_BYTES:
            n_cached //= 2
        self._known = (
            distinct.slice(0, n_cached),
            ids[: offsets[n_cached]],
            lengths[:n_cached],
        )
        return ids, offsets

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        latin_word_mask = pc.match_substring_regex(
            pieces.view(pa.string()), f"^ ?[{_LATIN_LETTERS}]+$"
        )
        return _flatten_ids(
            [
                (
                    [
                        token.id
                        for token in tokenize(
                            piece.decode().translate(translation_table)
                        )
                    ]
                    if is_latin_word
                    else self._ids(piece)
                )
                for piece, is_latin_word in zip(
                    pieces.to_numpy(False),
                    latin_word_mask.to_numpy(False).tolist(),
                    strict=True,
                )
            ]
        )
