"""Predefined reports on the ``documents`` table in a directory, with digests in place of long outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.documents import read_documents
from batchgate.llm.licenses import scan_licenses
from batchgate.llm.line_dedup import LineDedup
from batchgate.llm.minhash import MinHash
from batchgate.llm.mixing import Mixer, round_robin_weights
from batchgate.llm.near_dedup import find_near_duplicates
from batchgate.llm.packing import chunk_documents, pack_chunks
from batchgate.llm.ppm import PPM
from batchgate.llm.repetition import RepetitionRule
from batchgate.llm.suffix_dedup import remove_duplicate_bytes
from batchgate.llm.token_files import read_tokens, write_tokens
from batchgate.llm.tokenizing import Encoder, get_tokenizer_path
from batchgate.llm.unigram import compute_unigram_scores
from batchgate.sources.scratch import scratch_path


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-document results of removing every 100-byte window that occurred earlier in the corpus."""
    return remove_duplicate_bytes(read_documents(spark, tables_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-document results of dropping lines of ten or more characters that occur in an earlier document."""
    deduplicated = LineDedup().report(read_documents(spark, tables_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 80% similarity threshold on word bigrams."""
    return find_near_duplicates(
        read_documents(spark, tables_dir), MinHash(shingle_words=2)
    )


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each text with a byte-level PPM model and a unigram baseline, holding out 20% from training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    baseline = compute_unigram_scores(docs, docs.filter(~held_out)).withColumnRenamed(
        "score", "base_score"
    )
    scores = baseline.join(PPM.train(docs.filter(~held_out)).score(docs), "doc_id")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "bits_per_byte"
    )


def token_files(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    encoder = Encoder(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    output_dir = scratch_path(spark, "token-files")
    write_tokens(read_documents(spark, tables_dir), encoder, output_dir)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    return (
        Mixer()
        .mix(read_documents(spark, tables_dir), round_robin_weights(1, 2, 3))
        .report()
    )


def sequence_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    encoder = Encoder(
        spark, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    chunks = chunk_documents(read_documents(spark, tables_dir), encoder, capacity=1024)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    report = RepetitionRule().report(read_documents(spark, tables_dir))
    return report.select(
        "doc_id", *base_columns, "kept", "repeat_chars", "longest_repeat"
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the known license matching each whole document, and those found in its paragraphs and lines."""
    return scan_licenses(read_documents(spark, tables_dir))
