"""Maintain the feature table, train and save the demand model, and generate forecasts."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession

from kerbside.forecast.features import (
    WEATHER_FEATURES,
    build_demand_features,
    build_forecast_features,
    split_features,
)
from kerbside.forecast.forest import DEFAULT_FOREST, ForestSettings, train_forest
from kerbside.forecast.scoring import (
    compute_daily_errors,
    predict,
    evaluate_predictions,
)
from kerbside.operators.enrichment import with_weather
from kerbside.reports.trips import county_hours, hourly_totals
from kerbside.session import run_concurrently, materialize, map_concurrently
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import WIDE_TRIPS

log = logging.getLogger(__name__)

FEATURES_TABLE = "features"
MODEL_NAME = "demand_model"


def features_from_sources(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build demand features from cleaned trips, zones and weather, without requiring the wide table."""
    return build_demand_features(with_weather(county_hours(trips, zones), weather))


def features_from_wide_table(warehouse: Warehouse) -> DataFrame:
    """Build the same features as ``features_from_sources`` from the stored wide table."""
    return build_demand_features(
        hourly_totals(warehouse.read(WIDE_TRIPS), "pu_county", *WEATHER_FEATURES)
    )


def get_or_build_feature_table(
    warehouse: Warehouse,
    build_features: Callable[[], DataFrame] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Read the feature table, building it first if it does not exist or ``rebuild`` is set.

    Features come from ``build_features`` if provided, and from the wide table otherwise.
    """
    table = warehouse.table(FEATURES_TABLE)
    if rebuild or not table.exists():
        table.replace(
            build_features() if build_features else features_from_wide_table(warehouse),
            "features",
        )
    return table.read()


def train_demand_model(
    warehouse: Warehouse, features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Split the features, train and save the model, and log its error metrics.

    Return every row with its split and prediction. The previous model stays in place until the new one is fully saved.
    """
    split_df = split_features(features)
    model = train_forest(split_df, settings)
    if model is None:
        log.warning("There are no training rows, so no demand model was saved")
        return predict(model, split_df)
    predictions, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(predict(model, split_df)),
        lambda: warehouse.folder(MODEL_NAME).replace(
            partial(_save_pipeline, warehouse.spark, model)
        ),
    )
    for metrics in evaluate_predictions(predictions).collect():
        log.info("Demand model errors: %s", metrics.asDict())
    return predictions


def load_demand_model(warehouse: Warehouse) -> PipelineModel | None:
    """Load the saved model with its preprocessing stages, or return None if no model has been saved."""
    model_folder = warehouse.folder(MODEL_NAME)
    return PipelineModel.load(model_folder.path()) if model_folder.exists() else None


def forecast_demand(
    warehouse: Warehouse,
    incoming_weather: DataFrame,
    existing_weather: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """Predict hourly trips per county with the saved model.

    Only hours in ``incoming_weather`` that are not in ``existing_weather`` are scored. The incoming data must
    already be cleaned.
    """
    features = build_forecast_features(
        incoming_weather.join(existing_weather, "datetime", "left_anti"), zones
    )
    predictions = predict(load_demand_model(warehouse), features)
    return predictions.select("datetime", "pu_county", "prediction", "prediction_count")


def backtest_model(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Compute the saved model's daily errors for dates in ``features`` that are not in the training table."""
    holdout_df = features.filter("pu_date IS NOT NULL").join(
        warehouse.read(FEATURES_TABLE), "pu_date", "left_anti"
    )
    return compute_daily_errors(predict(load_demand_model(warehouse), holdout_df))


def _save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save in the same format as ``model.save``, but write stages concurrently since each runs a few small jobs."""

    def save_stage(index: int) -> None:
        stage = model.stages[index]
        stage.save(
            PipelineSharedReadWrite.getStagePath(
                stage.uid, index, len(model.stages), f"{path}/stages"
            )
        )

    map_concurrently(spark, save_stage, range(len(model.stages)))
    # Use the JVM class name so that the model can be loaded from any Spark language API.
    metadata = {"class": "org.apache.spark.ml.PipelineModel"}
    params = {"stageUids": [stage.uid for stage in model.stages]}
    DefaultParamsWriter.saveMetadata(model, path, spark, metadata, params)
