"""Flag experiments that are anticorrelated with their treatment signature, e.g. from swapped test and control."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import is_missing
from batchgate.functions.values import is_finite
from batchgate.operators.joins import join_dimension
from batchgate.operators.staging import get_complete_rows
from batchgate.schema import SUBMISSION_KEY
from batchgate.sources.scratch import materialize

MIN_POINTS = 10
SWAP_CORRELATION_THRESHOLD = -0.5


def compute_treatment_signatures(
    experiments: DataFrame, de_results: DataFrame
) -> DataFrame:
    """Return ``(treatment, gene_id, usual_log2fc)``, the mean finite fold change across stored experiments."""
    treatments = experiments.filter(~is_missing("treatment")).select(
        "experiment_id", "treatment"
    )
    responses = de_results.filter(is_finite("log2fc")).join(treatments, "experiment_id")
    signatures = responses.groupBy("treatment", "gene_id").agg(
        F.avg("log2fc").alias("usual_log2fc")
    )
    return materialize(signatures, "signatures")


def correlate_with_signatures(
    signatures: DataFrame, manifest_rows: DataFrame, result_rows: DataFrame
) -> DataFrame:
    """Compute each pending experiment's Pearson correlation with its treatment signature.

    Experiments with fewer than ``MIN_POINTS`` comparable rows are excluded. The correlation is null
    if either side is constant.
    """
    usable_manifest_rows = manifest_rows.filter(
        ~is_missing("experiment_id") & ~is_missing("treatment")
    )
    treatments = usable_manifest_rows.groupBy(*SUBMISSION_KEY).agg(
        F.min("treatment").alias("treatment")
    )
    rows = join_dimension(
        get_complete_rows(result_rows).filter(is_finite("log2fc")),
        treatments,
        SUBMISSION_KEY,
    )
    points = rows.join(signatures, ["treatment", "gene_id"])

    x, y = "log2fc", "usual_log2fc"
    # Use a tolerance because mathematically equal means can differ by floating-point error.
    both_vary = (F.min(x) < F.max(x)) & (F.max(y) - F.min(y) > 1e-13 * F.abs(F.max(y)))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return (
        points.groupBy(*SUBMISSION_KEY, "treatment")
        .agg(F.count("*").alias("n_points"), correlation.alias("correlation"))
        .filter(F.col("n_points") >= MIN_POINTS)
        .withColumn(
            "likely_swapped",
            F.coalesce(F.col("correlation") < SWAP_CORRELATION_THRESHOLD, F.lit(False)),
        )
    )
