"""Predict the role of each column in a results file from its values alone, regardless of its header."""

from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.functions.cells import parse_number, as_text
from batchgate.functions.values import is_finite
from batchgate.operators.joins import union_all
from batchgate.schema import RESULT_COLUMNS
from batchgate.session import run_concurrently
from batchgate.sources.csv_files import CsvScan
from batchgate.sources.scratch import materialize

OTHER = "other"
ROLES = (OTHER, *RESULT_COLUMNS)

_NUM_FOLDS = 3
_FILE_KEY = ("batch_id", "file_path")


def predict_roles(results: CsvScan) -> DataFrame:
    """Return a ``predicted_role`` for each column of every well-formed file that has records.

    ``results`` must include all cells. A random forest is trained on files whose header contains all three
    known columns. Batches are split into folds and predictions are made out of fold, so no file is
    scored by a model trained on its own batch.
    """
    columns = materialize(_extract_column_features(results), "column-features")
    predictions = run_concurrently(
        columns.sparkSession,
        *(partial(_predict_fold, columns, fold) for fold in range(_NUM_FOLDS)),
    )
    return _assign_roles(union_all(*predictions))


def _extract_column_features(results: CsvScan) -> DataFrame:
    cells = results.records.select(
        *_FILE_KEY, F.posexplode("cells").alias("index", "cell")
    )
    cells = cells.withColumns({"text": as_text("cell"), "number": parse_number("cell")})
    text = F.col("text")
    number = F.when(is_finite("number"), F.col("number"))

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    base_features = {
        "missing": fraction_where(text.isNull() | F.isnan("number")),
        "wordy": fraction_where(text.isNotNull() & F.isnull("number")),
        "distinct": F.try_divide(F.approx_count_distinct(text, 0.15), F.count(text)),
        "length": F.avg(F.length(text)),
        "length_spread": F.stddev_pop(F.length(text)),
        "whole": fraction_where(number == F.rint(number)),
        "negative": fraction_where(number < 0),
        "within_unit": fraction_where(number.between(0, 1)),
        "magnitude": F.avg(F.log1p(F.abs(number))),
    }
    columns = cells.groupBy(*_FILE_KEY, "index").agg(
        *(feature.alias(name) for name, feature in base_features.items())
    )

    # A signed test statistic is hard to distinguish from a fold change without comparing columns in the same file.
    def subtract_peer_mean(feature: str, is_peer: Column) -> Column:
        return F.col(feature) - F.avg(F.when(is_peer, F.col(feature))).over(
            Window.partitionBy(*_FILE_KEY)
        )

    relative_features = subtract_peer_mean(
        "magnitude", F.col("negative") > 0
    ), subtract_peer_mean("missing", F.col("wordy") == 0)
    features = F.array(
        *(
            F.coalesce(feature, F.lit(-1.0))
            for feature in (*base_features, *relative_features)
        )
    )

    name = F.get("header", "index")
    known_names = F.lit(list(RESULT_COLUMNS))
    is_labelled = F.size(F.array_except(known_names, "header")) == 0
    return columns.join(results.files, list(_FILE_KEY)).select(
        *_FILE_KEY,
        (F.col("index") + 1).alias("column_position"),
        name.alias("header_name"),
        F.pmod(F.xxhash64("batch_id"), F.lit(_NUM_FOLDS)).alias("fold"),
        F.when(is_labelled, F.array_position(known_names, name))
        .cast("double")
        .alias("label"),
        array_to_vector(features).alias("features"),
    )


def _predict_fold(columns: DataFrame, fold: int) -> DataFrame:
    """Train on the other folds and return this fold's columns with ``chances``, one probability per role in ``ROLES``."""
    holdout_df = columns.filter(F.col("fold") == fold)
    train_df = columns.filter((F.col("fold") != fold) & F.isnotnull("label"))
    if train_df.isEmpty():
        return holdout_df.withColumn(
            "chances", F.lit([float(role == OTHER) for role in ROLES])
        )
    model = RandomForestClassifier(numTrees=15, maxDepth=6, seed=0).fit(train_df)
    return model.transform(holdout_df).select(
        *holdout_df.columns, vector_to_array("probability").alias("chances")
    )


def _assign_roles(columns: DataFrame) -> DataFrame:
    """Greedily assign one role per column, highest probability first. Only 'other' may repeat within a file."""
    candidates = columns.select(
        *_FILE_KEY,
        "column_position",
        "header_name",
        F.posexplode("chances").alias("role", "chance"),
    )
    role = F.get(F.lit(list(ROLES)), "role").alias("predicted_role")
    candidate = F.struct("chance", "column_position", "header_name", role)
    files = candidates.groupBy(*_FILE_KEY).agg(
        F.sort_array(F.collect_list(candidate), asc=False).alias("bids")
    )

    def assign_if_available(assignments: Column, candidate: Column) -> Column:
        column_taken = F.array_contains(
            assignments.column_position, candidate.column_position
        )
        role_taken = (candidate.predicted_role != OTHER) & F.array_contains(
            assignments.predicted_role, candidate.predicted_role
        )
        return F.when(column_taken | role_taken, assignments).otherwise(
            F.array_append(assignments, candidate)
        )

    assignments = F.aggregate("bids", F.slice("bids", 1, 0), assign_if_available)
    return files.select(*_FILE_KEY, F.inline(assignments)).drop("chance")
