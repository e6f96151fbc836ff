"""Tests that sorted reports return rows in their guaranteed order."""

import pytest

from kerbside.plans import monitoring, reporting
from kerbside.session import session_settings


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (reporting.trips_per_county, lambda row: -row.row_count),
        (reporting.mean_fare_per_county, lambda row: row.county),
        (reporting.mean_trip_seconds_per_day, lambda row: str(row.trip_date or "")),
        (reporting.weekday_hour_trips, lambda row: (row.day or "", -row.trips)),
        (reporting.month_trips, lambda row: row.month or ""),
        (
            reporting.precipitation_buckets,
            lambda row: -1 if row.prcp_interval is None else row.prcp_interval,
        ),
        (
            reporting.weather_demand_observed_hours,
            lambda row: (row.county, row.trips_per_hour),
        ),
        (reporting.trips_per_air_reading, lambda row: row.measurement),
        (
            reporting.trips_per_last_air_reading,
            lambda row: -1 if row.measurement is None else row.measurement,
        ),
        (monitoring.load_failures_per_table, lambda row: -row.failure_count),
        (monitoring.load_seconds_per_table, lambda row: -row.average_execution_time),
    ],
)
def test_report_is_sorted_across_multiple_partitions(spark, sample_dir, plan, order):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = plan(spark, sample_dir).collect()
    assert rows == sorted(rows, key=order)
