"""Export a store as batch folders that can be re-ingested to migrate or rebuild it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import is_missing, format_number_cell
from batchgate.functions.filenames import is_valid_file_stem
from batchgate.operators.log import get_latest_ingests
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.folders import write_batch_folders
from batchgate.sources.scratch import materialize
from batchgate.sources.store import Store
from batchgate.sources.tables import write_parquet

UNLISTED_FOLDER = "unlisted"


def export_store(store: Store, output_folder: str, report_path: str) -> DataFrame:
    """Write one batch folder per ingest log entry, named after its ``ingest_id``, inside a new ``output_folder``.

    Each experiment is assigned to the latest log entry that lists it, or to the ``unlisted`` folder if
    none does. Ids that cannot round-trip through export and ingest are skipped, written to
    ``report_path`` with a ``reason``, and returned.
    """
    snapshot = store.snapshot()
    skip_reason = F.when(is_missing("experiment_id"), "reads_as_missing").when(
        ~is_valid_file_stem(F.col("experiment_id")), "cannot_name_a_file"
    )
    experiments = snapshot["experiments"].withColumn("reason", skip_reason)

    exportable = experiments.filter(F.isnull("reason")).join(
        get_latest_ingests(snapshot["ingest_log"]), "experiment_id", "left"
    )
    text_columns = {
        "batch_id": F.coalesce(
            F.col("ingest_id").cast("string"), F.lit(UNLISTED_FOLDER)
        ),
        "date_added": F.col("date_added").cast("string"),
    }
    manifest_rows = materialize(exportable.withColumns(text_columns), "exported")
    files = manifest_rows.select(*SUBMISSION_KEY)
    results = snapshot["de_results"].join(files, "experiment_id")
    results = results.withColumns(
        {column: format_number_cell(column) for column in ("log2fc", "stat_value")}
    )

    write_batch_folders(manifest_rows, files, results, output_folder)
    return write_parquet(
        experiments.filter(F.isnotnull("reason")).select("experiment_id", "reason"),
        report_path,
    )
