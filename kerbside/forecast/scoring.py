"""Score data with the demand model and compute evaluation metrics."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.forecast.features import LABEL
from kerbside.forecast.forest import PREDICTION
from kerbside.operators.reshape import aggregate_to_rows

SPLITS = ("train", "test")


class ModelNotFoundError(LookupError):
    """Raised when predictions are requested but no model has been trained."""


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``prediction_count``, the prediction rounded to a non-negative trip count.

    ``model`` may be None only if ``df`` is empty.
    """
    if model is None and not df.isEmpty():
        raise ModelNotFoundError(
            "There is no demand model: none was trained, or there were no training rows"
        )
    predictions_df = (
        model.transform(repartition_across_cores(df))
        if model
        else df.withColumn(PREDICTION, F.lit(None).cast("double"))
    )
    rounded_prediction = F.greatest(F.round(PREDICTION), F.lit(0)).cast("int")
    return predictions_df.select(
        *df.columns, PREDICTION, rounded_prediction.alias("prediction_count")
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism.

    Tree traversal costs far more than reading a row, so the shuffle pays off even for small tables.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def compute_daily_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute the scored hour count, actual and predicted trips, and hourly RMSE and MAE per date and county."""
    error = F.col(PREDICTION) - F.col(LABEL)
    return predictions_df.groupBy("pu_date", "pu_county").agg(
        F.count("*").alias("hours"),
        F.sum(LABEL).alias("trips"),
        F.sum(PREDICTION).alias("predicted_trips"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute row count, RMSE, MAE and R-squared for both splits in one scoring pass. Undefined metrics are null."""
    split_metrics = []
    for split in SPLITS:
        actual = F.when(F.col("split") == split, F.col(LABEL))
        error = F.col(PREDICTION) - actual
        mse = F.avg(error * error)
        split_metrics.append(
            {
                "split": split,
                "row_count": F.count(actual),
                "rmse": F.sqrt(mse),
                "mae": F.avg(F.abs(error)),
                "r2": 1 - F.try_divide(mse, F.var_pop(actual)),
            }
        )
    return aggregate_to_rows(predictions_df, split_metrics)
