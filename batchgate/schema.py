"""Column definitions and table schemas for the store and incoming batches."""

from collections.abc import Iterable

# The header of a manifest, in file order.
MANIFEST_COLUMNS = (
    "experiment_id",
    "display_label",
    "experiment_class",
    "data_type",
    "strain",
    "genetic_background",
    "treatment",
    "treatment_level",
    "growth_phase",
    "media",
    "ref_strain",
    "ref_treatment",
    "ref_treatment_level",
    "ref_growth_phase",
    "ref_media",
    "stat_method",
    "lab_group",
    "doi",
    "geo_id",
    "notes",
    "date_added",
)

# Manifest columns that must not contain missing values.
REQUIRED_COLUMNS = ("experiment_id", "display_label", "experiment_class", "data_type")

# The text columns of a stored experiment. Unlike a manifest, the store keeps notes before geo_id.
STORED_TEXT_COLUMNS = (
    *MANIFEST_COLUMNS[: MANIFEST_COLUMNS.index("geo_id")],
    "notes",
    "geo_id",
)
STORED_COLUMNS = (*STORED_TEXT_COLUMNS, "date_added")

# Columns read from a results file, regardless of their position in the header.
RESULT_COLUMNS = ("gene_id", "log2fc", "stat_value")

# Composite key of an experiment submitted in a batch. Also identifies its results file.
SUBMISSION_KEY = ("batch_id", "experiment_id")

# Composite key of a stored result.
RESULT_KEY = ("gene_id", "experiment_id")


def _string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


STORE_SCHEMAS = {
    "genes": "gene_id string, gene_name string",
    "experiments": f"{_string_columns_ddl(STORED_TEXT_COLUMNS)}, date_added date",
    "de_results": "gene_id string, experiment_id string, log2fc double, stat_value double",
    "ingest_log": (
        "ingest_id bigint, n_experiments bigint, n_results bigint, n_results_dropped bigint, "
        "experiment_ids string"
    ),
}

# Tables recording the outcome of each submitted batch, identified by source and batch id (as a string).
JOURNAL_SCHEMAS = {
    "receipts": (
        "source string, batch_id string, outcome string, ingest_id bigint, n_experiments bigint, "
        "n_results bigint, n_results_dropped bigint"
    ),
    "rejections": "source string, batch_id string, rule string, offender string, n_rows bigint",
    "drop_report": (
        "source string, batch_id string, experiment string, rows_dropped bigint, missing_gene_id bigint, "
        "missing_log2fc bigint"
    ),
}

INCOMING_SCHEMAS = {
    "batches": "batch_id bigint, sender string, received_at timestamp",
    "manifest_rows": f"batch_id bigint, {_string_columns_ddl(MANIFEST_COLUMNS)}",
    "result_files": "batch_id bigint, file_name string, header_names array<string>, modified_at timestamp",
    "result_rows": f"batch_id bigint, file_name string, {_string_columns_ddl(RESULT_COLUMNS)}, modified_at timestamp",
    "upload_files": "upload_id bigint, file_path string, content binary",
}

SCHEMAS = STORE_SCHEMAS | INCOMING_SCHEMAS
