"""Transform raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve their input columns, including extra ones, and keep ``n_chars`` consistent with the text. Empty
input produces empty output. See ``batchgate.llm`` for how nulls and duplicate IDs are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from batchgate.llm.documents import (
    read_documents,
    recompute_n_chars,
    repartition_if_small,
    stage_table,
)
from batchgate.llm.line_dedup import LineDedup
from batchgate.llm.mixing import Mixer, round_robin_weights
from batchgate.llm.near_dedup import drop_near_duplicates
from batchgate.llm.packing import chunk_documents, pack_chunks
from batchgate.llm.repetition import RepetitionRule
from batchgate.llm.tokenizing import Encoder, get_tokenizer_path
from batchgate.session import create_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return RepetitionRule().apply(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping them in the first document. Emptied documents are retained."""
    return recompute_n_chars(LineDedup().apply(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per cluster linked by 80% five-word shingle similarity, and all without words."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight sources 1, 2, 3 round-robin. A document appears up to three times under its ID, whole or excerpted."""
    return recompute_n_chars(
        Mixer().mix(docs, round_robin_weights(1, 2, 3)).documents()
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates; return each chunk's token IDs and position in a 1,024-token sequence."""
    return pack_chunks(
        chunk_documents(
            docs, Encoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    output_df = None
    for name, stage in STAGES:
        docs = (
            read_documents(spark, sf_dir)
            if output_df is None
            else repartition_if_small(output_df)
        )
        output_df = stage_table(stage(spark, docs, sf_dir), name)
    return output_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables).write.parquet(arguments.output)
