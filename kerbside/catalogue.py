"""Registry of warehouse reports and source data profiles, keyed by name. None of them modifies table data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.config import TableSpec
from kerbside.forecast.features import summarize_features
from kerbside.functions.clock import find_timestamp_column
from kerbside.functions.weather import CLASS_INPUTS
from kerbside.jobs import layouts, ledgers
from kerbside.jobs.build import read_base_tables
from kerbside.jobs.forecasting import FEATURES_TABLE
from kerbside.operators import profiling
from kerbside.operators.conversion import conversion_losses, convert
from kerbside.operators.dedupe import repeated_keys
from kerbside.operators.rules import cleaning_rules, count_violations, valid_rows
from kerbside.reports import demand, flows, monitoring, sources, storage, suite, trips
from kerbside.reports.reconciliation import reconcile
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import TRIPS, WIDE_TRIPS, ZONES

Report = Callable[[Warehouse], DataFrame]


def _wide_table_report(report_fn: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse: report_fn(warehouse.read(WIDE_TRIPS))


def _hourly_totals_report(
    report_fn: Callable[[DataFrame], DataFrame], *group_cols: str
) -> Report:
    return lambda warehouse: report_fn(
        trips.hourly_totals(warehouse.read(WIDE_TRIPS), *group_cols)
    )


def _time_coverage(raw: DataFrame, spec: TableSpec) -> DataFrame:
    typed_df = convert(raw, spec)
    timestamp_col = find_timestamp_column(typed_df)
    if timestamp_col is None:
        raise ValueError(f"{spec.name} has no timestamp column")
    return profiling.time_coverage(typed_df, timestamp_col)


REPORTS: dict[str, Report] = {
    "trips_per_county": _wide_table_report(trips.trips_per_county),
    "mean_fare_per_county": _wide_table_report(trips.mean_fare_per_county),
    "mean_trip_seconds_per_day": _wide_table_report(trips.mean_trip_seconds_per_day),
    "county_summaries": _wide_table_report(trips.county_summaries),
    "zone_month_trips": _wide_table_report(trips.zone_month_trips),
    "weekday_hour_trips": _hourly_totals_report(demand.weekday_hour_trips),
    "month_trips": _hourly_totals_report(demand.month_trips),
    "wet_dry_trips": _hourly_totals_report(demand.wet_dry_trips, "prcp"),
    "precipitation_range": _hourly_totals_report(demand.precipitation_range, "prcp"),
    "precipitation_buckets": _hourly_totals_report(
        demand.precipitation_buckets, "prcp"
    ),
    "weather_impact_demand": _hourly_totals_report(
        demand.weather_impact_demand, "pu_county", *CLASS_INPUTS
    ),
    "trips_per_air_reading": _hourly_totals_report(
        demand.trips_per_known_measurement, "pu_county", "measurement"
    ),
    "wide_table_suite": _wide_table_report(suite.answer_from_wide_table),
    "base_table_suite": lambda warehouse: suite.build_combined_query(
        read_base_tables(warehouse)
    ),
    "zone_flow_rank": lambda warehouse: flows.rank_zones(
        warehouse.read(TRIPS), warehouse.read(ZONES)
    ),
    "feature_summary": lambda warehouse: summarize_features(
        warehouse.read(FEATURES_TABLE)
    ),
    "reconciliation": lambda warehouse: reconcile(
        warehouse.read(TRIPS), warehouse.read(WIDE_TRIPS)
    ),
    "loads": ledgers.read_monitor,
    "load_failures": lambda warehouse: monitoring.load_failures_per_table(
        ledgers.read_monitor(warehouse)
    ),
    "load_seconds": lambda warehouse: monitoring.load_seconds_per_table(
        ledgers.read_monitor(warehouse)
    ),
    "schema_versions": ledgers.read_registry,
    "storage": storage.measure_warehouse,
    "retired_files": storage.retired_files,
    "layout_storage": layouts.compare_storage,
    "layout_answers": lambda warehouse: layouts.compare_reports(
        warehouse, warehouse.read(ZONES)
    ),
}

# Each profile takes the raw source DataFrame (before type conversion) and its table spec.
PROFILES: dict[str, Callable[[DataFrame, TableSpec], DataFrame]] = {
    "decimals": lambda raw, spec: sources.profile_decimals(raw, spec.name),
    "categories": lambda raw, spec: sources.profile_categories(raw, spec.name),
    "distinct_values": lambda raw, _: profiling.distinct_estimates(raw),
    "types": lambda raw, _: profiling.infer_column_types(raw),
    "time_coverage": _time_coverage,
    "unreadable_values": conversion_losses,
    "rule_violations": lambda raw, spec: count_violations(
        convert(raw, spec), cleaning_rules(spec)
    ),
    "repeated_keys": lambda raw, spec: repeated_keys(
        valid_rows(convert(raw, spec), spec), spec.primary_keys
    ),
}
