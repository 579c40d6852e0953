"""License detection by matching digests of normalized text.

Texts that differ only in case, punctuation, whitespace, list markers, copyright lines or spelling variants
normalize to the same form, much as in the SPDX matching guidelines. There is no fuzzy or substring matching:
an entire document, paragraph or line must match a license.
"""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm import known_licenses
from batchgate.llm.documents import stage_table, get_texts_by_id
from batchgate.llm.expressions import let, null_to_empty
from batchgate.operators.joins import BROADCAST_ROWS, union_all
from batchgate.sources.tables import literal_path

# Maps spelling variants to their canonical form. Both are written without spaces or punctuation.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_DECORATION = r"[^\p{L}\p{N}\n(©]*+"
_YEAR = r"[\[<{]?(?:\d{4}|year|yyyy)"
_COPYRIGHT = rf"(?:copyright[\h:]*+(?:\(c\)|©|{_YEAR})|©|\(c\)\h*+{_YEAR})"
# Matches a copyright line and the "All rights reserved" line that often follows it.
_COPYRIGHT_LINE = (
    rf"{_COPYRIGHT}[^\n]*+(?:\n{_DECORATION}all rights reserved{_DECORATION}(?![^\n]))?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?!\S)(?<!version\s\d[.)])"
_AT_LINE_START = rf"\n{_DECORATION}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
# Whether a list marker starts a line depends on line wrapping, so mid-line markers are removed too.
_WITHIN_LINE = rf" {_LIST_MARKER}"


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``digest`` of every entry in ``known_licenses``."""

    def create_df(pairs: Iterable[tuple[str, str]], column: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*pairs, strict=True)), ["license", column])
        )

    return union_all(
        license_digests(create_df(known_licenses.iter_license_texts(), "text")),
        create_df(known_licenses.DIGESTS, "digest"),
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``license`` (file name without ``.txt``) and ``digest`` of each file in a folder."""
    files = spark.read.text(literal_path(folder), wholetext=True)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return license_digests(
        files.select(F.regexp_replace(file_name, r"\.txt$", ""), "value").toDF(
            "license", "text"
        )
    )


def license_digests(texts: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each ``license`` from its ``text``, skipping null names and empty normalized texts."""
    normalized_df = texts.select(
        "license", _normalize_lines(F.col("text")).alias("wording")
    ).hint("rebalance")
    valid_df = normalized_df.filter(
        F.col("license").isNotNull() & F.col("wording").rlike("[^\n]")
    )
    return valid_df.select("license", _digest(F.col("wording")).alias("digest"))


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's normalized ``digest``, its full-text ``license`` match and all ``licenses`` it contains.

    ``license`` is null unless the whole document matches. ``licenses`` is sorted and also includes paragraph and
    line matches. If several licenses have the same text, all are listed and ``license`` is the first by name.

    ``catalog`` needs a ``license`` column and either ``digest`` or ``text``. It defaults to ``builtin_catalog``
    and is broadcast only if its row count is small enough.

    Null and empty texts never match. Rows with a null id are ignored, rows with the same id count as one
    document, and other columns are dropped. Only digests are shuffled.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    lookup_df = (
        catalog.select("license", "digest")
        if "digest" in catalog.columns
        else license_digests(catalog)
    )
    lookup_df = stage_table(lookup_df.distinct(), "licenses")
    lookup_df = lookup_df.hint(
        "broadcast" if lookup_df.count() <= BROADCAST_ROWS else "shuffle_hash"
    )

    def extract_candidates(text: Column) -> Column:
        return F.array_distinct(
            F.concat(F.array(text), F.split(text, "\n\n+"), F.split(text, "\n"))
        )

    candidates = get_texts_by_id(docs).select(
        "doc_id",
        F.posexplode(let(_normalize_lines(F.col("text")), extract_candidates)).alias(
            "unit", "wording"
        ),
    )
    is_full_doc = F.col("unit") == 0
    return (
        candidates.select("doc_id", "unit", _digest(F.col("wording")).alias("digest"))
        .join(lookup_df, "digest", "left")
        .filter(is_full_doc | F.col("license").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_full_doc, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_doc, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, remove copyright lines and list markers, and keep only letters, digits and inner newlines."""
    cleaned = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(null_to_empty(text))), _AT_LINE_START, "\n"
    )
    cleaned = F.replace(
        F.regexp_replace(cleaned, _WITHIN_LINE, ""), F.lit(" & "), F.lit("and")
    )
    return F.btrim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", ""), F.lit("\n"))


def _digest(normalized: Column) -> Column:
    replacements = {"\n": ""} | SPELLINGS
    return F.sha2(
        reduce(
            lambda text, pair: F.replace(text, *map(F.lit, pair)),
            replacements.items(),
            normalized,
        ),
        256,
    )
