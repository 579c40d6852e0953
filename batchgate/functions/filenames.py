"""The layout of a batch folder: ``experiments.csv`` and one ``results/<experiment id>.csv`` each."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MANIFEST_PATH = "experiments.csv"
RESULTS_FOLDER = "results/"
CSV_SUFFIX = ".csv"

_MAX_FILE_NAME_BYTES = 255


def is_results_file(file_name: Column) -> Column:
    """Return whether a path relative to ``results/`` is a direct child named STEM.csv, with a non-empty stem."""
    return (
        file_name.endswith(CSV_SUFFIX)
        & (file_name != CSV_SUFFIX)
        & ~file_name.contains("/")
    )


def file_stem(file_name: Column) -> Column:
    """Extract the experiment id from a results file name by removing the trailing '.csv'."""
    # This runs for every result row. Slicing bytes avoids two character scans, and a non-nullable
    # result keeps joins from evaluating the expression again for a null check.
    stem_bytes = F.substring(
        file_name.cast("binary"), 1, F.octet_length(file_name) - len(CSV_SUFFIX)
    )
    return F.coalesce(stem_bytes.cast("string"), F.lit(""))


def results_path(experiment_id: Column | str) -> Column:
    """Return the path of an experiment's results file, relative to its batch folder."""
    return F.concat(F.lit(RESULTS_FOLDER), experiment_id, F.lit(CSV_SUFFIX))


def is_valid_file_stem(experiment_id: Column) -> Column:
    """Return whether the id forms a results file name that file systems accept."""
    within_length_limit = F.octet_length(experiment_id) <= _MAX_FILE_NAME_BYTES - len(
        CSV_SUFFIX
    )
    return within_length_limit & ~experiment_id.rlike(r"[/\x00]")
