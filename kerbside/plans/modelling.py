"""Plans for the demand model: feature engineering, training, evaluation and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.forecast import preparation
from kerbside.forecast.features import KEYS, LABEL, split_features, summarize_features
from kerbside.forecast.forest import train_forest
from kerbside.forecast.scoring import predict, evaluate_predictions
from kerbside.forecast.search import run_grid_search
from kerbside.jobs import cleaning, forecasting, updates
from kerbside.operators.dedupe import clean_rows
from kerbside.plans.archive import Archive
from kerbside.session import run_concurrently
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import BASE_TABLES, TRIPS, WEATHER, ZONES

PREDICTION_COLUMNS = (*KEYS, LABEL, "split", "prediction", "prediction_count")


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: trip counts by date, hour and pickup county, with hourly weather."""
    archive = Archive(spark, data_dir)
    return _feature_table(archive, archive.new_warehouse())


def summarize_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and quartiles of each numeric feature."""
    return summarize_features(demand_features(spark, data_dir))


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather features, imputing missing values with the column median."""
    return preparation.impute_medians(demand_features(spark, data_dir))


def index_feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's values by frequency, with one extra index for unseen values."""
    return preparation.category_index(demand_features(spark, data_dir))


def encode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as a numeric feature vector for training."""
    return preparation.encode_vectors(demand_features(spark, data_dir))


def split_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, random 80/20 train/test split of the feature rows."""
    return split_features(demand_features(spark, data_dir)).select(
        *KEYS, LABEL, "split"
    )


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and return its prediction for every feature row."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    return forecasting.train_demand_model(
        warehouse, _feature_table(archive, warehouse)
    ).select(*PREDICTION_COLUMNS)


def evaluate_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return its error metrics on the training and test sets."""
    split_df = split_features(demand_features(spark, data_dir))
    return evaluate_predictions(predict(train_forest(split_df), split_df))


def demand_model_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over 10 to 80 trees and depths 5 to 25. Return training and test error, flagging the best of each."""
    return run_grid_search(split_features(demand_features(spark, data_dir)))


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates, rebuild the wide and feature tables, retrain the model and return its predictions."""
    warehouse, update_specs = Archive(spark, data_dir).warehouse_and_updates(
        *BASE_TABLES
    )
    updates.run_update_cycle(warehouse, update_specs)
    updates.rebuild_wide_table(warehouse, update_specs)
    features_df = forecasting.get_or_build_feature_table(warehouse, rebuild=True)
    return forecasting.train_demand_model(warehouse, features_df).select(
        *PREDICTION_COLUMNS
    )


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then load it to forecast trips per county for the new hours in the weather updates."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    forecasting.train_demand_model(warehouse, _feature_table(archive, warehouse))
    spec = archive.specs[WEATHER]
    weather_updates_df = clean_rows(
        archive.converted_updates(WEATHER).select(*spec.column_names), spec
    )
    return forecasting.forecast_demand(
        warehouse, weather_updates_df, archive.clean(WEATHER), archive.clean(ZONES)
    )


def backtest_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's error on the dates added by the updates, to show whether it needs retraining."""
    archive = Archive(spark, data_dir)
    warehouse, update_specs = archive.warehouse_and_updates(TRIPS, ZONES, WEATHER)

    def build_features() -> DataFrame:
        return forecasting.features_from_sources(
            *map(warehouse.read, (TRIPS, ZONES, WEATHER))
        )

    def apply_updates() -> None:
        updates.run_update_cycle(warehouse, update_specs)
        cleaning.clean_tables(warehouse, update_specs)

    training_df = forecasting.get_or_build_feature_table(warehouse, build_features)
    run_concurrently(
        spark,
        lambda: forecasting.train_demand_model(warehouse, training_df),
        apply_updates,
    )
    return forecasting.backtest_model(warehouse, build_features())


def _feature_table(archive: Archive, warehouse: Warehouse) -> DataFrame:
    return forecasting.get_or_build_feature_table(
        warehouse,
        lambda: forecasting.features_from_sources(
            archive.clean(TRIPS), archive.clean(ZONES), archive.clean(WEATHER)
        ),
    )
