"""Score texts with prediction by partial matching (Cleary and Witten, 1984), pretrained on a corpus.

Each byte is predicted from the longest context seen in training. If the byte never followed that context, the
model escapes to the next shorter one, excluding the bytes already ruled out, and finally falls back to a
uniform distribution over the remaining bytes. Escape probabilities use method C (Moffat, 1990): one count for
each distinct, non-excluded byte seen after the context.

The trie is stored in two tables and is never pruned. A byte string is encoded as an integer with a leading 1, so
an edge's context is its key without the last byte, and backing off to a shorter context drops the first byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.arrays import TextBuffer
from batchgate.llm.documents import stage_table, get_texts_by_id
from batchgate.llm.tallies import MAX_BROADCAST_KEYS, count_keys, sum_values

MAX_ORDER = 6

# This byte never occurs in UTF-8. It marks the end of each text and left-pads the initial context.
_BOUNDARY = 0xFF


@dataclass(frozen=True)
class PPM:
    """A trie of byte contexts up to ``order`` bytes long.

    ``edges`` holds the count ``n`` of each ``key`` (a context plus the next byte). ``nodes`` holds, per
    ``context``, the ``total`` count and number (``n_symbols``) of its edges, and how much of the next shorter
    context's total is ``excluded`` after an escape from it. Both tables can be saved and reused.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PPM:
        """Train by counting every context in every text. An empty corpus gives a uniform distribution over bytes."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
        ngram_counts = count_keys(
            get_texts_by_id(docs), partial(_extract_ngrams, order)
        )
        by_order = ngram_counts.select(
            "key", "n", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("order")
        )
        edges = by_order.groupBy("order", _suffix(F.col("order")).alias("key")).agg(
            F.sum("n").alias("n")
        )
        edges = stage_table(edges, "ppm-edges")

        backoff_edges = edges.select(
            F.col("key").alias("shorter"), F.col("n").alias("n_shorter")
        ).hint("merge")
        nodes = (
            edges.withColumn("shorter", _suffix(F.col("order") - 1))
            .join(backoff_edges, "shorter", "left")
            .groupBy(_context().alias("context"))
            .agg(
                F.sum("n").alias("total"),
                F.count("*").alias("n_symbols"),
                F.sum("n_shorter").alias("excluded"),
            )
        )
        return cls(order, edges.drop("order"), stage_table(nodes, "ppm-nodes"))

    def score(
        self, docs: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return ``n_bytes``, ``score`` and ``bits_per_byte`` (counting the end marker as a byte) per document.

        The score is the log10 probability of the text's UTF-8 bytes and end marker; a null or empty text has only
        the marker. Rows with a null id are ignored, rows that share an id count as one document, and other columns
        are dropped. The trie is traversed once per distinct n-gram, regardless of how often it occurs.
        """
        texts = get_texts_by_id(docs)
        extract_ngrams = partial(_extract_ngrams, self.order)
        log_probs = stage_table(
            self._log_probabilities(count_keys(texts, extract_ngrams)), "ppm-costs"
        )
        return sum_values(texts, extract_ngrams, log_probs, broadcast_keys).select(
            "doc_id",
            (F.col("n_keys") - 1).alias("n_bytes"),
            F.col("total").alias("score"),
            (-F.col("total") * math.log2(10) / F.col("n_keys")).alias("bits_per_byte"),
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add ``value``, the log10 probability of the last byte of each ``key`` given the preceding bytes."""
        edges = self.edges.select("key", F.col("n").alias("seen")).hint("merge")
        nodes = self.nodes.hint("merge")
        lowest_order = F.when(F.col("seen").isNull(), 0).otherwise(self.order)
        backoff_steps = (
            ngrams.join(edges, "key", "left")
            .select(
                "key",
                "n",
                F.explode(F.sequence(lowest_order, F.lit(self.order))).alias("order"),
            )
            .select(
                F.col("key").alias("gram"),
                "n",
                "order",
                _suffix(F.col("order")).alias("key"),
            )
            .join(edges, "key", "left")
            .withColumn("context", _context())
            .join(nodes, "context", "left")
        )

        def get_higher_order_value(column: str) -> Column:
            return F.coalesce(
                F.lag(column).over(Window.partitionBy("gram").orderBy(F.desc("order"))),
                F.lit(0),
            )

        # Any byte seen after a longer context was also seen after this one, so only the last escape's exclusions apply.
        n_symbols = F.col("n_symbols") - get_higher_order_value("n_symbols")
        denominator = F.col("total") - get_higher_order_value("excluded") + n_symbols
        uses_context = (get_higher_order_value("seen") == 0) & (n_symbols > 0)
        prob = F.when(
            uses_context, F.coalesce("seen", n_symbols) / denominator
        ).otherwise(1.0)
        is_unseen = (F.col("order") == 0) & F.col("seen").isNull()
        n_choices = F.when(
            is_unseen, 256 - F.coalesce("n_symbols", F.lit(0))
        ).otherwise(1)
        step_log_probs = backoff_steps.select(
            F.col("gram").alias("key"), "n", F.log10(prob / n_choices).alias("value")
        )
        return step_log_probs.groupBy("key", "n").agg(F.sum("value").alias("value"))


def _context() -> Column:
    return F.shiftright("key", 8)


def _suffix(order: Column) -> Column:
    """Truncate ``key`` to its last ``order`` context bytes and the predicted byte."""
    leading_one = F.call_function("shiftleft", F.lit(256).cast("long"), 8 * order)
    leading_one = F.when(order >= 0, leading_one).otherwise(1)
    return F.col("key").bitwiseAND(leading_one - 1).bitwiseOR(leading_one)


def _extract_ngrams(order: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every byte and end marker with ``order`` bytes of context, and the offsets of each text."""
    texts = TextBuffer.of(column)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    symbols = np.insert(
        texts.data[:-8], np.append(np.zeros(7, np.int64), texts.offsets[1:]), _BOUNDARY
    )
    leading_one = 256 << 8 * order
    keys = np.ndarray(offsets[-1], ">i8", symbols, strides=(1,)).astype(np.int64)
    keys &= leading_one - 1
    keys |= leading_one
    for position in range(order):
        indices = offsets[:-1] + position
        keys[indices[indices < offsets[1:]]] |= leading_one - (256 << 8 * position)
    return keys, offsets
