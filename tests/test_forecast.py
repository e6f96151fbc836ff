"""Tests for the demand model's feature preparation, test set accuracy and persistence."""

import dataclasses
import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from kerbside.forecast import preparation
from kerbside.forecast.features import (
    CATEGORICAL_FEATURES,
    KEYS,
    NUMERIC_FEATURES,
    split_features,
    summarize_features,
)
from kerbside.forecast.forest import ForestSettings, train_forest
from kerbside.forecast.scoring import ModelNotFoundError, predict, evaluate_predictions
from kerbside.forecast.search import run_grid_search
from kerbside.jobs import forecasting
from kerbside.plans import modelling, modelling_sql
from kerbside.sources.files import from_records
from kerbside.tables import WEATHER, ZONES
from tests.compare import (
    assert_matches_sql,
    assert_summary_matches,
    row_multiset,
    is_approx_quantile,
)

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=13, max_depth=6)
COLUMNS = (
    "pu_date date, pu_weekday string, pu_hour int, pu_county string, "
    "temp float, rhum int, prcp float, cldc int, demand bigint"
)


def key(row):
    return tuple(row[name] for name in KEYS)


def get_forest_stages(model):
    return [
        stage
        for stage in model.stages
        if isinstance(stage, RandomForestRegressionModel)
    ]


def rmse(rows, guess=None):
    return math.sqrt(
        np.mean(
            [
                ((row.prediction if guess is None else guess) - row.demand) ** 2
                for row in rows
            ]
        )
    )


@pytest.fixture(scope="module")
def records():
    """Generate a month of synthetic demand that varies by county and time of day. Precipitation is always null."""
    rng = np.random.default_rng(7)
    days = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(30)]
    return [
        {
            "pu_date": day,
            "pu_weekday": day.strftime("%a"),
            "pu_hour": hour,
            "pu_county": county,
            "temp": None if hour == 3 else float(rng.integers(-5, 25)),
            "rhum": None if day.day == 9 else int(rng.integers(101)),
            "prcp": None,
            "cldc": None if day.day == 9 else day.day % 9,
            "demand": 1 + int(rng.poisson(base_demand * (3 if 8 <= hour < 12 else 1))),
        }
        for day in days
        for hour in range(24)
        for county, base_demand in [("North", 40), ("South", 10), (None, 1)]
    ]


@pytest.fixture(scope="module")
def features(spark, records):
    return from_records(spark, records, COLUMNS).checkpoint()


@pytest.fixture(scope="module")
def predicted(features):
    split_df = split_features(features)
    return predict(train_forest(split_df, SMALL_FOREST_SETTINGS), split_df).checkpoint()


def test_feature_summary_ignores_nulls(features, records):
    summaries = summarize_features(features).collect()
    assert [row.column_name for row in summaries] == [
        "pu_hour",
        "temp",
        "rhum",
        "prcp",
        "cldc",
        "demand",
    ]
    for summary in summaries:
        assert_summary_matches(
            summary, [record[summary.column_name] for record in records]
        )


def test_imputes_nulls_with_column_median(features, records):
    imputed_by_key = {
        key(row): row for row in preparation.impute_medians(features).collect()
    }
    for name in NUMERIC_FEATURES:
        pairs = [
            (record[name], imputed_by_key[key(record)][f"{name}_imputed"])
            for record in records
        ]
        non_null_values = [original for original, _ in pairs if original is not None]
        (median,) = {imputed for original, imputed in pairs if original is None}
        assert (
            is_approx_quantile(median, non_null_values, 0.5, 0.002)
            if non_null_values
            else median is None
        )
        assert all(original in (None, imputed) for original, imputed in pairs)
    assert [imputed_by_key[key(record)].filled_count for record in records] == [
        sum(record[name] is None for name in NUMERIC_FEATURES) for record in records
    ]


def test_feature_vector_has_numeric_then_one_hot_features(features, records):
    index = (
        preparation.category_index(features)
        .filter("category IS NOT NULL")
        .orderBy("category_index")
        .collect()
    )
    slots = [
        (name, entry.category)
        for name in CATEGORICAL_FEATURES
        for entry in index
        if entry.column_name == name
    ]
    vectors = {
        key(row): row.features for row in preparation.encode_vectors(features).collect()
    }
    for record in records:
        temp, rhum, prcp, *one_hot = vectors[key(record)]
        assert (
            record["temp"] in (None, temp)
            and record["rhum"] in (None, rhum)
            and math.isnan(prcp)
        )
        assert one_hot == [
            float(str(record[name]) == category) for name, category in slots
        ]


def test_split_holds_out_20_percent_per_county_regardless_of_row_order(features):
    split_df = split_features(features)
    assert row_multiset(split_df) == row_multiset(
        split_features(features.repartition(5))
    )
    county_counts_df = split_df.groupBy("pu_county").agg(
        F.count("*"), F.expr("count_if(split = 'test')")
    )
    for _, row_count, test_count in county_counts_df.collect():
        assert abs(test_count - 0.2 * row_count) <= 2 + 2 * math.sqrt(row_count)


def test_forest_outperforms_mean_baseline_on_test_set(predicted):
    train, test = (
        predicted.filter(F.col("split") == split).collect()
        for split in ("train", "test")
    )
    train_labels = [row.demand for row in train]
    assert rmse(test) < 0.5 * rmse(test, guess=np.mean(train_labels))
    assert all(
        min(train_labels) <= row.prediction <= max(train_labels) for row in train + test
    )
    assert all(
        row.prediction_count == math.floor(row.prediction + 0.5) for row in train + test
    )


def test_held_out_rows_do_not_leak_into_training(features, predicted):
    split_df = split_features(features)
    is_test = F.col("split") == "test"
    outliers = {"demand": 10**6, "temp": 900, "pu_county": "Elsewhere"}
    corrupted_df = split_df.withColumns(
        {
            name: F.when(is_test, outliers[name]).otherwise(F.col(name))
            for name in outliers
        }
    )
    assert row_multiset(
        predict(train_forest(corrupted_df, SMALL_FOREST_SETTINGS), split_df)
    ) == row_multiset(predicted)


@pytest.mark.parametrize("count", [1, 3, 24, 25])
def test_small_training_set_is_bootstrapped_and_predictions_stay_in_range(
    spark, records, count
):
    df = from_records(spark, records[:count], COLUMNS).withColumns(
        {"split": F.lit("train"), "demand": F.lit(7)}
    )
    model = train_forest(df, SMALL_FOREST_SETTINGS)
    assert all(forest.getBootstrap() for forest in get_forest_stages(model))
    assert row_multiset(predict(model, df).select("prediction")) == {(7.0,): count}


def test_encodes_high_cardinality_categories(spark, features):
    counties_df = spark.range(20_001).selectExpr("CAST(id AS string) AS pu_county")
    df = counties_df.crossJoin(features.drop("pu_county").limit(1))
    vector = preparation.fit_preprocessor(df, 0.0).transform(df).first().features
    assert len(vector) == len(NUMERIC_FEATURES) + 20_001 + 3


def test_scoring_rows_without_model_raises(odd, features, warehouse):
    test_df = features.withColumn("split", F.lit("test"))
    with pytest.raises(ModelNotFoundError):
        predict(train_forest(test_df), test_df)
    with pytest.raises(ModelNotFoundError):
        forecasting.forecast_demand(
            warehouse, odd.clean(WEATHER), odd.clean(WEATHER).limit(0), odd.clean(ZONES)
        )
    forecasting.get_or_build_feature_table(warehouse, lambda: features.limit(0))
    with pytest.raises(ModelNotFoundError):
        forecasting.backtest_model(warehouse, features)


def test_metrics_match_manual_calculation(predicted):
    for metrics in evaluate_predictions(predicted).collect():
        rows = predicted.filter(F.col("split") == metrics.split).collect()
        mae = np.mean([abs(row.prediction - row.demand) for row in rows])
        r2 = 1 - rmse(rows) ** 2 / np.var([row.demand for row in rows])
        assert metrics[1:] == pytest.approx((len(rows), rmse(rows), mae, r2))


def test_undefined_metrics_are_null(spark):
    constant_df = spark.range(2).selectExpr(
        "'train' AS split", "3L AS demand", "4D AS prediction"
    )
    assert evaluate_predictions(constant_df).collect() == [
        ("train", 2, 1.0, 1.0, None),
        ("test", 0, None, None, None),
    ]


def test_grid_search_metrics_match_standalone_model(features, predicted):
    results = run_grid_search(
        split_features(features),
        [10, SMALL_FOREST_SETTINGS.num_trees],
        [2, SMALL_FOREST_SETTINGS.max_depth],
    ).collect()
    grid = {(row.num_trees, row.max_depth): row for row in results}
    assert len(grid) == 4
    for metrics in evaluate_predictions(predicted).collect():
        rmse_col = f"{metrics.split}_rmse"
        assert grid[SMALL_FOREST_SETTINGS.num_trees, SMALL_FOREST_SETTINGS.max_depth][
            rmse_col
        ] == pytest.approx(metrics.rmse)
        (best,) = [row for row in results if row[f"best_on_{metrics.split}"]]
        assert best[rmse_col] == min(row[rmse_col] for row in results)


def test_grid_search_breaks_ties_by_smallest_forest(features):
    results_df = run_grid_search(
        split_features(features.withColumn("demand", F.lit(2))), [2, 1], [3, 2]
    )
    assert results_df.filter("best_on_test OR best_on_train").collect() == [
        (1, 2, 0.0, 0.0, True, True)
    ]


def test_saved_model_reproduces_predictions_after_failed_retraining(
    features, warehouse, stopped_after
):
    predictions_df = forecasting.train_demand_model(
        warehouse, features, SMALL_FOREST_SETTINGS
    )
    with stopped_after(commits=0):
        forecasting.train_demand_model(
            warehouse,
            features,
            dataclasses.replace(SMALL_FOREST_SETTINGS, num_trees=1, max_depth=1),
        )
    model = PipelineModel.load(warehouse.folder(forecasting.MODEL_NAME).path())
    assert (
        sum(len(forest.trees) for forest in get_forest_stages(model))
        == SMALL_FOREST_SETTINGS.num_trees
    )
    assert row_multiset(
        model.transform(features).select(*KEYS, "prediction")
    ) == row_multiset(predictions_df.select(*KEYS, "prediction"))


def test_backtest_scores_only_new_dates_without_modifying_model(features, warehouse):
    history_df = forecasting.get_or_build_feature_table(
        warehouse, lambda: features.filter("pu_date < '2024-03-29'")
    )
    forecasting.train_demand_model(warehouse, history_df, SMALL_FOREST_SETTINGS)
    model_path = warehouse.folder(forecasting.MODEL_NAME).path()
    scored_rows = PipelineModel.load(model_path).transform(features).collect()

    daily_metrics = forecasting.backtest_model(warehouse, features).collect()

    assert sorted(metrics.pu_date.day for metrics in daily_metrics) == [
        29,
        29,
        29,
        30,
        30,
        30,
    ]
    assert warehouse.folder(forecasting.MODEL_NAME).path() == model_path
    for metrics in daily_metrics:
        rows = [
            row for row in scored_rows if (row.pu_date, row.pu_county) == metrics[:2]
        ]
        y_true, y_pred = np.array([(row.demand, row.prediction) for row in rows]).T
        assert metrics[2:] == pytest.approx(
            (24, y_true.sum(), y_pred.sum(), rmse(rows), abs(y_true - y_pred).mean())
        )


def test_backtest_covers_dates_added_by_updates(spark, odd_dir):
    new_dates_sql = f"""
        SELECT pu_date, pu_county, count(*) AS hours, sum(demand)::BIGINT AS trips
        FROM ({modelling_sql.UPDATED_HOURLY_DEMAND_SQL}) ANTI JOIN ({modelling_sql.DEMAND_FEATURES_SQL}) USING (pu_date)
        WHERE pu_date IS NOT NULL GROUP BY ALL"""
    backtest_df = modelling.backtest_saved_model(spark, odd_dir)
    assert_matches_sql(
        backtest_df.select("pu_date", "pu_county", "hours", "trips"),
        odd_dir,
        new_dates_sql,
    )


def test_full_model_and_grid_search_are_accurate_on_larger_sample(
    spark, larger_sample_dir
):
    demand = (
        modelling.demand_features(spark, larger_sample_dir)
        .toArrow()["demand"]
        .to_numpy()
    )
    metrics = {
        row.split: row
        for row in modelling.evaluate_demand_model(spark, larger_sample_dir).collect()
    }
    assert sum(row.row_count for row in metrics.values()) == len(demand) >= 5_000
    assert all(
        row.r2 > 0.3 and row.mae <= row.rmse < 0.85 * demand.std()
        for row in metrics.values()
    )

    grid = {
        row[:2]: row
        for row in modelling.demand_model_grid_search(
            spark, larger_sample_dir
        ).collect()
    }
    assert set(grid) == set(itertools.product(range(10, 81, 10), range(5, 26, 5)))
    for split in metrics:
        (best,) = [row for row in grid.values() if row[f"best_on_{split}"]]
        assert best[f"{split}_rmse"] == min(
            row[f"{split}_rmse"] for row in grid.values()
        )
        assert grid[80, 25][f"{split}_rmse"] == pytest.approx(metrics[split].rmse)


def test_wide_table_features_match_sql_and_are_reused_until_rebuild(odd):
    warehouse = odd.warehouse_of_wide_trips()
    features_df = forecasting.get_or_build_feature_table(warehouse)
    assert_matches_sql(features_df, odd.folder, modelling_sql.DEMAND_FEATURES_SQL)
    assert (
        forecasting.get_or_build_feature_table(warehouse).inputFiles()
        == features_df.inputFiles()
    )
    assert (
        forecasting.get_or_build_feature_table(warehouse, rebuild=True).inputFiles()
        != features_df.inputFiles()
    )


@pytest.mark.parametrize(
    "plan",
    [
        modelling.impute_feature_medians,
        modelling.encode_feature_vectors,
        modelling.split_demand_features,
        modelling.train_demand_model,
    ],
)
def test_modelling_steps_preserve_rows_with_null_time_or_county(spark, odd_dir, plan):
    keys_sql = f"SELECT {', '.join(KEYS)} FROM ({modelling_sql.DEMAND_FEATURES_SQL})"
    assert_matches_sql(plan(spark, odd_dir).select(*KEYS), odd_dir, keys_sql)


def test_forecast_covers_every_county_and_new_hour(spark, odd):
    forecast = modelling.forecast_demand(spark, odd.folder).toArrow().to_pylist()
    counties = {row.county for row in odd.clean(ZONES).collect()}
    expected = [
        (datetime(2024, 5, 1, hour), county) for hour in (7, 9) for county in counties
    ]
    assert sorted(
        (row["datetime"].replace(tzinfo=None), row["pu_county"]) for row in forecast
    ) == sorted(expected)
    assert all(1 <= row["prediction"] <= 2 for row in forecast)


def test_retraining_uses_updated_trips(spark, odd_dir):
    predictions_df = modelling.retrain_after_updates(spark, odd_dir).filter(
        "prediction >= 1"
    )
    assert_matches_sql(
        predictions_df.select(*KEYS, "demand"),
        odd_dir,
        modelling_sql.UPDATED_HOURLY_DEMAND_SQL,
    )


@pytest.mark.parametrize(
    ("plan", "rows"),
    [
        (modelling.summarize_demand_features, 6),
        (modelling.impute_feature_medians, 0),
        (modelling.encode_feature_vectors, 0),
        (modelling.split_demand_features, 0),
        (modelling.train_demand_model, 0),
        (modelling.evaluate_demand_model, 2),
        (modelling.demand_model_grid_search, 0),
        (modelling.forecast_demand, 0),
    ],
)
def test_modelling_steps_handle_empty_input(spark, empty_dir, plan, rows):
    assert len(plan(spark, empty_dir).collect()) == rows
