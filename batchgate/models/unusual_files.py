"""Score pending files for anomalies by comparing their fold changes with those of stored experiments."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from batchgate.functions.values import is_finite
from batchgate.operators.staging import get_complete_rows

_FEATURES = ("sign", "centre", "magnitude")
_NORMAL_IQR = 1.349
_MIN_VARIANCE = 1e-6


def score_files(de_results: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for each file with finite fold changes; higher is more anomalous.

    The score is the distance of the file's mean sign, centre and magnitude from the baseline of stored
    experiments. Sign detects ratios that were not log-transformed, and magnitude detects incorrect scaling.
    """
    baseline = _fit_baseline(_compute_feature_stats(de_results, "experiment_id"))
    file_stats = _compute_feature_stats(
        get_complete_rows(result_rows),
        "batch_id",
        F.col("experiment_id").alias("experiment"),
    )
    score = F.sqrt(
        sum(_squared_deviation(feature, baseline[feature]) for feature in _FEATURES)
    )
    return file_stats.select(
        "batch_id", "experiment", "n_values", "n_negative", score.alias("score")
    )


def _compute_feature_stats(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each feature's mean and variance. All features are bounded, so no single value dominates."""
    value = F.col("log2fc")
    abs_value = F.abs(value)
    features = {
        "sign": F.signum(value),
        "centre": F.signum(value) * F.log1p(abs_value),
        "magnitude": F.log(abs_value + 0.01),
    }
    moments = (
        F.struct(
            F.avg(features[name]).alias("mean"),
            F.var_samp(features[name]).alias("variance"),
        ).alias(name)
        for name in _FEATURES
    )
    return (
        rows.filter(is_finite(value))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(value < 0).alias("n_negative"),
            *moments,
        )
    )


def _fit_baseline(stored_stats: DataFrame) -> Row:
    """Fit a baseline for each feature, using quartiles for robustness to outliers in the store."""
    return stored_stats.agg(
        *(
            F.struct(
                F.percentile_approx(f"{feature}.mean", [0.25, 0.5, 0.75]).alias(
                    "quartiles"
                ),
                F.zeroifnull(F.avg(f"{feature}.variance")).alias("variance_within"),
            ).alias(feature)
            for feature in _FEATURES
        ),
    ).first()


def _squared_deviation(feature: str, baseline: Row) -> Column:
    """Return a feature's squared robust z-score, allowing for the larger sampling error of small files."""
    lower, median, upper = baseline.quartiles or (0.0, 0.0, 0.0)
    variance_between = ((upper - lower) / _NORMAL_IQR) ** 2 + _MIN_VARIANCE
    return (F.col(f"{feature}.mean") - median) ** 2 / (
        variance_between + baseline.variance_within / F.col("n_values")
    )
