"""Run a corpus operator on a Parquet table of documents and write the full output to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.documents import recompute_n_chars, repartition_if_small
from batchgate.llm.fingerprints import Fingerprinter
from batchgate.llm.licenses import builtin_catalog, read_catalog, scan_licenses
from batchgate.llm.line_dedup import LineDedup
from batchgate.llm.minhash import MinHash
from batchgate.llm.mixing import Mixer, weights_by_name
from batchgate.llm.near_dedup import drop_near_duplicates
from batchgate.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from batchgate.llm.ppm import PPM
from batchgate.llm.repetition import RepetitionRule
from batchgate.llm.suffix_dedup import remove_duplicate_passages
from batchgate.llm.token_files import write_tokens
from batchgate.llm.tokenizing import Encoder
from batchgate.session import create_session
from batchgate.sources.locations import Location
from batchgate.sources.tables import literal_path

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or create_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    result_df = args.command(
        repartition_if_small(spark.read.parquet(literal_path(args.documents))), args
    )
    if result_df is not None:
        result_df.write.parquet(args.output)


def _drop_repetitive(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    rule = RepetitionRule(
        max_word_percent=args.percent,
        max_char_percent=args.percent,
        max_repeat=args.max_repeat,
    )
    return rule.apply(docs)


def _dedup_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate lines shared across documents, keeping them only in the first document."""
    return recompute_n_chars(LineDedup(min_documents=args.min_documents).apply(docs))


def _dedup_passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that duplicate earlier text in the corpus."""
    return recompute_n_chars(remove_duplicate_passages(docs, args.window))


def _dedup_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, MinHash(args.shingle_words, args.percent))


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute a fingerprint of each document for similarity estimation."""
    return docs.select(
        "doc_id",
        Fingerprinter(args.shingle_words)
        .fingerprint(F.col("text"))
        .alias("fingerprint"),
    )


def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score each document with a byte-level PPM model trained on trusted documents."""
    training_df = docs.sparkSession.read.parquet(literal_path(args.training))
    return PPM.train(repartition_if_small(training_df), args.order).score(docs)


def _scan_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the known licenses that each document matches or declares."""
    catalog_df = builtin_catalog(docs.sparkSession)
    if args.catalog:
        catalog_df = catalog_df.unionByName(
            read_catalog(docs.sparkSession, args.catalog)
        )
    return scan_licenses(docs, catalog_df)


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sample documents and excerpts to match the given source weights."""
    return recompute_n_chars(
        Mixer(args.share, seed=args.seed)
        .mix(docs, weights_by_name(dict(args.weights)))
        .documents()
    )


def _tokenize(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents as compact token files."""
    write_tokens(
        docs, Encoder(docs.sparkSession, args.tokenizer, args.end_id), args.output
    )


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Pack the documents into training sequences, padded with the end-of-document token id."""
    chunks_df = chunk_documents(
        docs, Encoder(docs.sparkSession, args.tokenizer, args.end_id), args.capacity
    )
    return assemble_sequences(
        pack_chunks(chunks_df, args.capacity), args.end_id, args.capacity
    )


def _parse_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchgate.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, **options: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("documents")
        subparser.add_argument("output")
        for option, default in options.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return subparser

    rule = RepetitionRule()
    add_command(
        "drop-repetitive",
        _drop_repetitive,
        percent=rule.max_word_percent,
        max_repeat=rule.max_repeat,
    )
    add_command("drop-lines", _dedup_lines, min_documents=LineDedup.min_documents)
    add_command("drop-passages", _dedup_passages, window=100)
    add_command(
        "drop-copies",
        _dedup_documents,
        shingle_words=MinHash.shingle_words,
        percent=MinHash.min_percent,
    )
    add_command("fingerprint", _fingerprint, shingle_words=Fingerprinter.shingle_words)
    add_command("score", _score, order=4).add_argument(
        "training", help="the documents to learn from"
    )
    add_command("licenses", _scan_licenses).add_argument(
        "--catalog", help="a folder with a text file for each further licence"
    )
    mix_parser = add_command("mix", _mix, share=Mixer.share, seed=Mixer.seed)
    mix_parser.add_argument(
        "weights", nargs="+", type=_parse_weight, metavar="SOURCE=WEIGHT"
    )
    for token_parser in (
        add_command("tokenize", _tokenize),
        add_command("pack", _pack, capacity=1024),
    ):
        token_parser.add_argument(
            "tokenizer", help="a JSON file of the tokenizers library"
        )
        token_parser.add_argument(
            "end_id", type=int, help="the id that ends each document"
        )
    return parser
