"""Predict an experiment's required ``data_type`` field from the rest of its description."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.cells import as_text
from batchgate.schema import STORED_TEXT_COLUMNS
from batchgate.sources.scratch import materialize

_DESCRIPTION_COLUMNS = [
    column for column in STORED_TEXT_COLUMNS if column != "data_type"
]

# Feature hashing keeps every word. Hash collisions become more frequent once the feature count is capped.
_FEATURES_PER_WORD = 4
_MAX_FEATURES = 1 << 20

# Up to this many features, optimization is too cheap to justify an extra pass for feature selection.
_FEW_FEATURES = 1 << 15


def predict_data_types(experiments: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Train on all stored experiments and return a predicted type and its probability for each manifest row.

    A row's stated type is included in the output but never used as a feature. If there are no
    stored experiments to train on, the predictions are null.
    """
    words = _tokenize_description().alias("words")
    output_columns = {
        "experiment_id": "experiment_id",
        "stat_method": "stat_method",
        "stated_data_type": "data_type",
    }
    df = manifest_rows.select(
        "batch_id",
        *(as_text(source).alias(name) for name, source in output_columns.items()),
        words
    )
    if experiments.isEmpty():
        predicted = F.lit(None).cast("string")
        confidence = F.lit(0.0)
    else:
        model = _train(materialize(experiments.select("data_type", words), "examples"))
        indexer, *inference_stages = model.stages
        df = PipelineModel(inference_stages).transform(df)
        predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array("probability"))
    return df.select(
        "batch_id",
        *output_columns,
        predicted.alias("predicted_data_type"),
        confidence.alias("confidence")
    )


def _tokenize_description() -> Column:
    """Split the description into words prefixed with their column index. A missing value yields one empty word."""

    def tokenize_cell(cell: Column, column_index: Column) -> Column:
        words = F.array_distinct(
            F.split(F.lower(F.coalesce(cell, F.lit(""))), r"(?U)\W+")
        )
        return F.transform(words, lambda word: F.concat_ws(":", column_index, word))

    return F.flatten(
        F.transform(F.array(*map(as_text, _DESCRIPTION_COLUMNS)), tokenize_cell)
    )


def _train(train_df: DataFrame) -> PipelineModel:
    vocab_size = (
        train_df.select(F.explode("words").alias("word"))
        .agg(F.approx_count_distinct("word"))
        .first()[0]
    )
    n_features = min(1 << (_FEATURES_PER_WORD * vocab_size).bit_length(), _MAX_FEATURES)
    # Experiments in the same study share vocabulary, so many words correlate spuriously with the label.
    # An L1 (lasso) penalty, which shrinks as the training set grows, keeps only those that generalize across studies.
    n_examples = train_df.count()
    penalty = 0.1 / math.sqrt(n_examples)
    feature_stages = [
        HashingTF(
            inputCol="words", outputCol="hashed", numFeatures=n_features, binary=True
        )
    ]
    if n_features > _FEW_FEATURES:
        candidates = _select_candidate_features(
            feature_stages[0].transform(train_df), penalty * n_examples
        )
        feature_stages.append(
            VectorSlicer(inputCol="hashed", outputCol="candidates", indices=candidates)
        )
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    lasso.setFeaturesCol(feature_stages[-1].getOutputCol())
    return Pipeline(
        stages=[
            StringIndexer(inputCol="data_type", outputCol="label"),
            *feature_stages,
            lasso,
        ]
    ).fit(train_df)


def _select_candidate_features(train_df: DataFrame, total_penalty: float) -> list[int]:
    """Return the indices of ``hashed`` features that can get a nonzero lasso weight, or ``[0]`` if there are none.

    Each example contributes less than 1 to a weight's gradient, and a weight becomes nonzero only if the
    gradient's magnitude exceeds ``total_penalty``. Dropping features found in fewer examples than that
    therefore leaves the optimum unchanged. Nearly all features are that rare, since ids and papers keep
    adding new words, and the optimizer would otherwise hold dozens of copies of their zero weights in one process.
    """
    counts = (
        train_df.select(F.explode(F.unwrap_udt("hashed")["indices"]).alias("feature"))
        .groupBy("feature")
        .count()
    )
    return sorted(
        row.feature for row in counts.filter(F.col("count") >= total_penalty).collect()
    ) or [0]
