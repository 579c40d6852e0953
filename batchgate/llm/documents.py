"""Document loading and DataFrame helpers shared by the operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.session import session_settings
from batchgate.sources.scratch import scratch_path
from batchgate.sources.tables import Tables, read_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ONE_SPLIT_BYTES = 128 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``tables_dir``."""
    return repartition_if_small(
        read_parquet(
            spark, DOCUMENTS_SCHEMA, Tables(spark, tables_dir).path("documents")
        )
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores, since it would otherwise run as one task."""
    if len(docs.inputFiles()) != 1:
        return docs
    metadata = docs.select("_metadata.file_size").first()
    if metadata is None or metadata.file_size > _ONE_SPLIT_BYTES:
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Keep the row with the lexicographically greatest text, breaking ties by a hash of the whole row.
    The duplicate check reads only the id column, so text is shuffled only if duplicates exist.
    """
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    if (
        valid_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_df
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.xxhash64(F.to_json(F.struct("*")))
    )
    return (
        valid_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id. Null text becomes an empty string."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_columns_like(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df`` in the same order, escaping special characters in names."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return read_parquet(spark, df.schema, path)
