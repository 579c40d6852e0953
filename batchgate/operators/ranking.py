"""Distributed row ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgate.sources.scratch import materialize


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``rank``, each row's 1-based position within its group, and ``group_size``.

    A window would sort each group in one task. Range partitioning lets a large group span many
    partitions; rows are numbered within each partition, then offset by cumulative partition counts.
    The group columns must not be null, and ``order_cols`` should leave no ties.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "sorted",
    )
    partitions = indexed.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("n_rows"), F.max("_row").alias("last_row")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partitions.select(
        *group_cols,
        "_slice",
        (
            F.sum("n_rows").over(group_window.orderBy("_slice")) - F.col("last_row")
        ).alias("_shift"),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    rank = F.col("_row") + F.col("_shift")
    return indexed.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, rank.alias("rank"), "group_size"
    )
