"""Cross-document deduplication of lines such as menus and footers, implemented with built-in Spark functions only.

The deduplication key is the line after trimming whitespace and ASCII lowercasing. Only a 128-bit hash of
the key is shuffled. Each text is shuffled once, to join it with the positions of the lines to drop.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.documents import (
    deduplicate_by_id,
    stage_table,
    get_texts_by_id,
    unique_column_name,
    select_columns_like,
)
from batchgate.llm.expressions import let, split_lines, lower_ascii, strip_whitespace
from batchgate.operators.joins import join_dimension


@dataclass(frozen=True)
class LineDedup:
    """Removes lines whose key has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents.

    With ``keep_first``, the document with the smallest ``doc_id`` for a key keeps all its occurrences of that
    line. A null or empty text counts as one empty line. Rows with a null id are ignored, and rows with the same
    id count as one document, so a duplicate row does not inflate the document frequency of its lines.
    """

    min_chars: int = 10
    min_documents: int = 2
    keep_first: bool = True

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, original ``n_lines``, ``n_dropped`` and deduplicated ``text``."""
        texts = get_texts_by_id(docs)
        text = F.col("text")
        dropped_positions = F.col("dropped")
        return texts.join(self._dropped_positions(texts), "doc_id", "left").select(
            "doc_id",
            F.size(split_lines(text)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped_positions), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            _remove_lines(text, dropped_positions).alias("text"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines. Other columns and unaffected texts, including nulls, are unchanged."""
        docs = deduplicate_by_id(docs)
        dropped_col = unique_column_name(docs, "dropped")
        positions = self._dropped_positions(docs.select("doc_id", "text")).toDF(
            "doc_id", dropped_col
        )
        cleaned_text = _remove_lines(F.col("text"), F.col(dropped_col))
        return select_columns_like(
            docs,
            docs.join(positions, "doc_id", "left").withColumn("text", cleaned_text),
        )

    def _dropped_positions(self, texts: DataFrame) -> DataFrame:
        stripped_lines = F.transform(
            split_lines(F.col("text")), lambda line: strip_whitespace(line)
        )
        key = F.unhex(F.md5(lower_ascii(F.col("line"))))
        line_keys = stage_table(
            texts.select(
                "doc_id", F.posexplode(stripped_lines).alias("position", "line")
            )
            .filter(F.length("line") >= self.min_chars)
            .select(key.alias("key"), "doc_id", "position"),
            "line-keys",
        )
        duplicate_keys = (
            line_keys.groupBy("key")
            .agg(
                F.count_distinct("doc_id").alias("n_documents"),
                F.min("doc_id").alias("first_id"),
            )
            .filter(F.col("n_documents") >= self.min_documents)
        )
        duplicate_lines = join_dimension(line_keys, duplicate_keys, ["key"])
        if self.keep_first:
            duplicate_lines = duplicate_lines.filter("doc_id != first_id")
        return (
            duplicate_lines.groupBy("doc_id")
            .agg(F.collect_list("position").alias("dropped"))
            .hint("merge")
        )


def _remove_lines(text: Column, dropped_positions: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    return F.when(dropped_positions.isNull(), text).otherwise(
        let(split_lines(text), rebuild_text)
    )
