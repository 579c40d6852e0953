"""Data profiling for measured values, which are ingested without range checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.values import is_finite
from batchgate.operators.ranking import with_rank
from batchgate.operators.staging import (
    get_complete_rows,
    get_loadable_rows,
    get_manifest_ids,
)
from batchgate.sources.scratch import materialize

VALUES_PER_TASK = 100_000

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500

# 2**13 HyperLogLog registers give distinct counts with a standard error of about 1.2%.
_SKETCH_BITS = 13


def profile_values(
    experiments: DataFrame,
    de_results: DataFrame,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute data quality counts and summary statistics of finite fold changes per stored experiment.

    The median is exact, using the lower middle value for an even count. Experiments with more than
    ``values_per_task`` rows use a distributed sort; the rest are sorted within the aggregation.
    """
    sizes = de_results.groupBy("experiment_id").agg(F.count("*").alias("large_size"))
    large_experiments = materialize(
        sizes.filter(F.col("large_size") > values_per_task), "large-experiments"
    )
    df = de_results.join(large_experiments, "experiment_id", "left")
    df = df.withColumn("finite", F.when(is_finite("log2fc"), F.col("log2fc")))

    count_exprs = {
        "n_results": F.count("*"),
        "n_not_finite": F.count_if(F.isnull("finite")),
        "n_without_stat": F.count_if(F.isnull("stat_value") | F.isnan("stat_value")),
        "n_negative": F.count_if(F.col("finite") < 0),
    }
    sorted_values = F.sort_array(
        F.collect_list(F.when(F.isnull("large_size"), F.col("finite")))
    )
    profiles = df.groupBy("experiment_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("finite").alias("min_log2fc"),
        F.get(sorted_values, F.shiftright(F.size(sorted_values) - 1, 1)).alias(
            "median_log2fc"
        ),
        F.max("finite").alias("max_log2fc"),
        F.stddev_samp("finite").alias("stddev_log2fc"),
    )
    if not large_experiments.isEmpty():
        profiles = profiles.join(
            _compute_medians(df.dropna(subset=["large_size", "finite"])),
            "experiment_id",
            "left",
        )
        profiles = profiles.withColumn(
            "median_log2fc", F.coalesce("median_log2fc", "finite")
        ).drop("finite")
    return (
        experiments.select("experiment_id")
        .join(profiles, "experiment_id", "left")
        .fillna(0, list(count_exprs))
    )


def _compute_medians(df: DataFrame) -> DataFrame:
    ranked = with_rank(
        df.select("experiment_id", "finite", "gene_id"),
        ["experiment_id"],
        ["finite", "gene_id"],
    )
    return ranked.filter("rank = (group_size + 1) div 2").select(
        "experiment_id", "finite"
    )


def gene_coverage(
    genes: DataFrame,
    experiments: DataFrame,
    de_results: DataFrame,
    manifest_rows: DataFrame,
    result_rows: DataFrame,
) -> DataFrame:
    """Count the stored experiments and the new, pending experiments that measure each known gene."""
    new_ids = get_manifest_ids(manifest_rows).join(
        experiments, "experiment_id", "left_anti"
    )
    pending = (
        get_loadable_rows(result_rows, new_ids)
        .select("gene_id", "experiment_id")
        .distinct()
    )
    counts = (
        genes.join(
            de_results.groupBy("gene_id").agg(F.count("*").alias("n_stored")),
            "gene_id",
            "left",
        )
        .join(
            pending.groupBy("gene_id").agg(F.count("*").alias("n_waiting")),
            "gene_id",
            "left",
        )
        .fillna(0, ["n_stored", "n_waiting"])
    )
    n_experiments = de_results.select(F.count_distinct("experiment_id")).scalar()
    return counts.withColumn(
        "stored_share", F.try_divide(F.col("n_stored"), n_experiments)
    )


def estimate_cardinalities(result_rows: DataFrame) -> DataFrame:
    """Count complete rows per batch and estimate their distinct genes and file-gene pairs.

    Only fixed-size sketches are shuffled. Far fewer pairs than rows indicates heavy duplication.
    """
    sketch_inputs = {
        "approx_genes": F.col("gene_id"),
        "approx_pairs": F.xxhash64("file_name", "gene_id"),
    }
    estimates = (
        F.least(
            F.hll_sketch_estimate(F.hll_sketch_agg(expr, _SKETCH_BITS)), F.count("*")
        ).alias(name)
        for name, expr in sketch_inputs.items()
    )
    return (
        get_complete_rows(result_rows)
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_complete"), *estimates)
    )


def estimate_quantiles(de_results: DataFrame) -> DataFrame:
    """Count the finite fold changes per gene and estimate their ``QUANTILES``."""
    quantiles = F.percentile_approx(
        "log2fc", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_gene = de_results.filter(is_finite("log2fc")).groupBy("gene_id")
    return by_gene.agg(
        F.count("*").alias("n_values"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
