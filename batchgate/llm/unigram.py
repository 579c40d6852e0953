"""A unigram language model, used as a baseline for ``ppm``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import TextBuffer
from batchgate.llm.documents import stage_table, get_texts_by_id
from batchgate.llm.tallies import MAX_BROADCAST_KEYS, count_keys, sum_values

_END_TOKEN = 0
_PSEUDOCOUNT = 0.5


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known`` and log10 probability ``score``, plus the model's ``train_tokens``.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, followed by one end token. A null or empty
    text has only the end token. Additive smoothing adds 0.5 to the count of each distinct training token and of
    a single out-of-vocabulary token. Rows with a null id are ignored, and rows with the same id count as one document.
    """
    counts = stage_table(
        count_keys(get_texts_by_id(train_docs), _extract_tokens), "word-counts"
    )
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    log_ratios = counts.withColumn("value", F.log10(F.col("n") / _PSEUDOCOUNT + 1))
    oov_log_prob = float(
        np.log10(_PSEUDOCOUNT / (n_tokens + _PSEUDOCOUNT * (vocab_size + 1)))
    )
    return sum_values(
        get_texts_by_id(docs), _extract_tokens, log_ratios, broadcast_keys
    ).select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_found").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("total") + F.col("n_keys") * oov_log_prob).alias("score"),
    )


def _extract_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(pc.ascii_lower(column))
    words = texts.words()
    tokens = np.insert(
        texts.hashes(words.starts, words.ends).view(np.int64),
        words.offsets[1:],
        _END_TOKEN,
    )
    return tokens, words.offsets + np.arange(len(words.offsets))
