"""Synthetic update batches match the distributions of their source tables and extend them."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from kerbside.operators.synthesis import generate_synthetic_rows, profile_table
from kerbside.plans import profiling
from kerbside.reports import sources
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER
from tests.compare import row_multiset

SYNTHESIZERS = (
    profiling.synthesize_trip_batch,
    profiling.synthesize_weather_batch,
    profiling.synthesize_air_quality_batch,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_sampled_from(samples, population):
    """Assert that samples are in the population's range and their mean is within six standard errors of its mean."""
    samples = samples.dropna()
    assert samples.between(population.min(), population.max()).all()
    assert (
        abs(samples.mean() - population.mean())
        <= 6 * population.std() / math.sqrt(len(samples)) + 1e-9
    )


def assert_clamped_normal(samples, source):
    quantiles = np.array([-np.inf, *NormalDist().quantiles(50_000), np.inf])
    assert_sampled_from(
        samples,
        np.clip(source.mean() + source.std() * quantiles, source.min(), source.max()),
    )


def get_hours_from_last_day(archive, table, count):
    latest = to_pandas(archive.converted(table))["datetime"].max()
    return list(
        pd.date_range(latest.tz_localize(None).normalize(), periods=count, freq="h")
    )


def test_new_trips_match_profile_and_copied_trips_match_sample(spark, sample):
    batch = profiling.synthesize_trip_batch(spark, sample.folder)
    raw_df = sample.raw(TRIPS)
    assert row_multiset(
        batch.where("origin = 'copied'").drop("origin")
    ) == row_multiset(profiling.sample_trips(spark, sample.folder))
    assert batch.drop("origin").dtypes == raw_df.dtypes

    new_trips = to_pandas(batch.where("origin = 'new'"))
    source = to_pandas(raw_df)
    pickup, dropoff = sources.TRIP_TIMES
    assert len(new_trips) == len(source) // 10
    assert new_trips[pickup].between(source[pickup].min(), source[pickup].max()).all()
    assert set(new_trips[dropoff] - new_trips[pickup]) == {
        (source[dropoff] - source[pickup]).mean().round("s")
    }
    assert set(new_trips["store_and_fwd_flag"]) == set(source["store_and_fwd_flag"])
    assert abs(new_trips["fare_amount"].corr(new_trips["total_amount"])) < 0.2
    for name, sql_type in raw_df.dtypes:
        if sql_type == "double":
            assert_clamped_normal(new_trips[name], source[name])
        elif sql_type == "bigint":
            assert new_trips[name].isin(source[name]).all()
            assert_sampled_from(new_trips[name], source[name].dropna().unique())


def test_weather_batch_extends_hourly_series_and_adds_humidity(spark, sample):
    batch = to_pandas(profiling.synthesize_weather_batch(spark, sample.folder))
    source = to_pandas(sources.weather_values(sample.raw(WEATHER)))
    time_parts = batch[list(sources.WEATHER_TIME_PARTS)].set_axis(
        ["year", "month", "day", "hour"], axis="columns"
    )
    assert sorted(pd.to_datetime(time_parts)) == get_hours_from_last_day(
        sample, WEATHER, len(source)
    )
    assert batch["humidity"].equals(batch["rhum"].clip(20, 100))
    assert set(batch["snwd"]) == {0}
    assert set(batch["wpgt"]) == set(source["wpgt"])
    for name in ("temp_c", "prcp", "wspd", "pres"):
        assert_clamped_normal(batch[name], source[name])


def test_air_quality_batch_extends_hourly_series_using_existing_monitors(spark, sample):
    batch_df = profiling.synthesize_air_quality_batch(spark, sample.folder)
    raw_df = sample.raw(AIR_QUALITY)
    assert set(row_multiset(batch_df.select(*sources.MONITOR_FIELDS))) <= set(
        row_multiset(sources.index_monitors(raw_df).drop("idx"))
    )

    batch = to_pandas(batch_df)
    source = to_pandas(sources.air_values(raw_df))
    gmt, local = (
        pd.to_datetime(batch[f"date_{tz}"].astype(str) + " " + batch[f"time_{tz}"])
        for tz in ("gmt", "local")
    )
    assert sorted(gmt) == get_hours_from_last_day(
        sample, AIR_QUALITY, len(source) // 10
    )
    assert set(gmt - local) == {pd.Timedelta(hours=6)}
    assert_sampled_from(batch["aqi"], np.arange(500))
    for name in sources.AIR_DECIMALS:
        assert_clamped_normal(batch[name], source[name])


@pytest.mark.parametrize("synthesize", SYNTHESIZERS)
def test_synthesis_is_deterministic_on_edge_case_rows(spark, odd_dir, synthesize):
    first, second = (
        synthesize(spark, odd_dir).drop("date_of_last_change").collect()
        for _ in range(2)
    )
    assert sorted(map(repr, first)) == sorted(map(repr, second)) != []


@pytest.mark.parametrize("synthesize", SYNTHESIZERS)
def test_empty_source_produces_empty_batch(spark, empty_dir, synthesize):
    assert synthesize(spark, empty_dir).collect() == []


def test_undefined_statistics_produce_nulls(spark):
    source = spark.range(2).selectExpr(
        "IF(id = 0, 1.5D, double('NaN')) AS once", "CAST(NULL AS timestamp) AS never"
    )
    assert row_multiset(
        generate_synthetic_rows(spark, profile_table(source), 3).drop("row_no")
    ) == {(None, None): 3}


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(TypeError, match="flags:array<boolean>"):
        profile_table(spark.range(1).selectExpr("array(true) AS flags"))
