"""Build a single report that shows submitters how their batch folders were processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.operators.joins import union_all


def build_intake_report(
    receipts: DataFrame,
    rejections: DataFrame,
    drop_report: DataFrame,
    cleaning_report: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``batch_id``, ``section`` and ``item``, with a count ``n``. No section is truncated.

    * ``outcome``: the batch outcome and the number of results stored;
    * ``offender``: each value that violates the rule that rejected the batch, and its row count;
    * ``dropped``: each file with dropped rows and their count, also broken down as ``missing_gene_id`` and ``missing_log2fc``;
    * ``cleaned`` and ``name_clash``: each file that cleaning changed or could not rename, and its replacement count.
    """

    def build_section(
        name: str, df: DataFrame, item_column: str, count: Column, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            "batch_id",
            F.lit(name).alias("section"),
            F.col(item_column).alias("item"),
            count.alias("n"),
            *extra_columns
        )

    sections = [
        build_section("outcome", receipts, "outcome", F.zeroifnull("n_results")),
        build_section("offender", rejections, "offender", F.col("n_rows")),
        build_section(
            "dropped",
            drop_report,
            "experiment",
            F.col("rows_dropped"),
            "missing_gene_id",
            "missing_log2fc",
        ),
    ]
    if cleaning_report is not None:
        changed = cleaning_report.filter("n_replaced > 0 OR new_path <> file_path")
        sections.append(
            build_section("cleaned", changed, "file_path", F.col("n_replaced"))
        )
        sections.append(
            build_section(
                "name_clash",
                cleaning_report.filter("name_clash"),
                "file_path",
                F.col("n_replaced"),
            )
        )
    return union_all(*sections)
