"""Build feature vectors: impute missing numeric values with medians and one-hot encode categorical features."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.forecast.features import (
    CATEGORICAL_FEATURES,
    KEYS,
    LABEL,
    NUMERIC_FEATURES,
)
from kerbside.operators.profiling import value_counts
from kerbside.operators.reshape import aggregate_to_rows, union_all

FEATURES_COLUMN = "features"


def category_index(features_df: DataFrame) -> DataFrame:
    """Index each categorical feature's values by descending frequency. Null and unseen values share the last index."""
    categorical_df = features_df.select(*CATEGORICAL_FEATURES)
    non_null_counts_df = value_counts(categorical_df).filter("value_text IS NOT NULL")
    null_counts_df = aggregate_to_rows(
        categorical_df,
        (
            {"column_name": name, "row_count": F.count_if(F.isnull(name))}
            for name in CATEGORICAL_FEATURES
        ),
    )
    # The window runs over one row per category, not over the full feature table.
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.isnull("value_text"), F.desc("row_count"), "value_text"
    )
    return union_all([non_null_counts_df, null_counts_df]).select(
        "column_name",
        F.col("value_text").alias("category"),
        (F.row_number().over(frequency_window) - 1).alias("category_index"),
        "row_count",
    )


def fit_median_imputer(
    features_df: DataFrame, fallback: float | None = None
) -> PipelineModel:
    """Fit a median imputer that adds ``<feature>_imputed`` per numeric feature. All-null features get ``fallback``."""
    non_null_counts = features_df.agg(
        *(F.count(name).alias(name) for name in NUMERIC_FEATURES)
    ).first()
    imputable_cols = [name for name in NUMERIC_FEATURES if non_null_counts[name]]
    stages = []
    if imputable_cols:
        stages.append(
            Imputer(
                strategy="median",
                inputCols=imputable_cols,
                outputCols=_add_suffix(imputable_cols, "imputed"),
            )
        )
    for name in NUMERIC_FEATURES:
        if name not in imputable_cols:
            fill_expr = name if fallback is None else f"CAST('{fallback}' AS double)"
            stages.append(
                SQLTransformer(
                    statement=f"SELECT *, {fill_expr} AS {name}_imputed FROM __THIS__"
                )
            )
    return Pipeline(stages=stages).fit(features_df)


def fit_preprocessor(features_df: DataFrame, fallback: float) -> PipelineModel:
    """Fit an imputation and encoding pipeline that adds the feature vector column to data with the same schema."""
    stages = list(fit_median_imputer(features_df, fallback).stages)
    labels = _category_labels(features_df)
    categorical_cols = [name for name in CATEGORICAL_FEATURES if name in labels]
    for name in categorical_cols:
        stages.append(
            StringIndexerModel.from_labels(
                labels[name], name, f"{name}_index", handleInvalid="keep"
            )
        )
    if categorical_cols:
        # Null and unseen values use the last index, so dropLast encodes them as all zeros.
        stages.append(
            OneHotEncoder(
                inputCols=_add_suffix(categorical_cols, "index"),
                outputCols=_add_suffix(categorical_cols, "places"),
                dropLast=True,
            )
        )
    assembler_cols = [
        *_add_suffix(NUMERIC_FEATURES, "imputed"),
        *_add_suffix(categorical_cols, "places"),
    ]
    stages.append(
        VectorAssembler(
            inputCols=assembler_cols, outputCol=FEATURES_COLUMN, handleInvalid="keep"
        )
    )
    return Pipeline(stages=stages).fit(features_df)


def impute_medians(features_df: DataFrame) -> DataFrame:
    """Return each row's median-imputed numeric features and a count of how many were null."""
    null_count = sum(F.isnull(name).cast("int") for name in NUMERIC_FEATURES)
    imputed_df = fit_median_imputer(features_df).transform(features_df)
    return imputed_df.select(
        *KEYS,
        *_add_suffix(NUMERIC_FEATURES, "imputed"),
        null_count.alias("filled_count"),
    )


def encode_vectors(features_df: DataFrame) -> DataFrame:
    """Return each row's feature vector as an array: numeric features, then a one-hot block per categorical feature."""
    encoded_df = fit_preprocessor(features_df, fallback=math.nan).transform(features_df)
    return encoded_df.select(
        *KEYS, LABEL, vector_to_array(F.col(FEATURES_COLUMN)).alias(FEATURES_COLUMN)
    )


def _category_labels(features_df: DataFrame) -> dict[str, list[str]]:
    labels = defaultdict(list)
    index_rows = category_index(features_df).filter("category IS NOT NULL").collect()
    for row in sorted(index_rows, key=lambda row: row.category_index):
        labels[row.column_name].append(row.category)
    return labels


def _add_suffix(column_names: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in column_names]
