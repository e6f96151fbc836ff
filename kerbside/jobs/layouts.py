"""Storage layouts for the cleaned trips: unpartitioned, partitioned by pickup date, and partitioned by pickup county."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import calendar_date
from kerbside.operators.enrichment import with_zones
from kerbside.operators.reshape import union_with_label
from kerbside.reports import trips as trip_reports
from kerbside.reports.storage import measure_table
from kerbside.sources.warehouse import Commit, Warehouse
from kerbside.tables import TRIPS, ZONES

PLAIN = "plain"
BY_DATE = "by_date"
BY_COUNTY = "by_county"
PARTITIONED_LAYOUTS = (BY_DATE, BY_COUNTY)
LAYOUT_TABLES = {
    PLAIN: TRIPS,
    BY_DATE: "taxi_trips_partitioned_by_date",
    BY_COUNTY: "taxi_trips_partitioned_by_county",
}
COUNTY_KEY = "county_key"


def partition_by_date(warehouse: Warehouse, trips: DataFrame) -> Commit:
    """Overwrite the copy of the trips table that is partitioned by ``trip_date``."""
    trips_with_date = trips.withColumn("trip_date", calendar_date("pu_datetime"))
    return _overwrite_layout(warehouse, BY_DATE, trips_with_date, "trip_date")


def partition_by_county(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> Commit:
    """Overwrite the county-partitioned copy, excluding ``trip_distance`` and trips with no known pickup county."""
    counties = zones.filter("county IS NOT NULL").withColumn(
        COUNTY_KEY, county_key(F.col("county"))
    )
    trips_with_county = trips.join(
        counties, trips["pu_location_id"] == counties["location_id"]
    )
    return _overwrite_layout(
        warehouse,
        BY_COUNTY,
        trips_with_county.drop("trip_distance", "location_id", "zone"),
        COUNTY_KEY,
    )


def county_key(county: Column) -> Column:
    """Build a partition key from a readable slug and a hash, since not every county name is a valid directory name."""
    slug = F.regexp_replace(F.substring(county, 1, 24), "[^A-Za-z0-9]", "_")
    return F.concat_ws("-", slug, F.hex(F.xxhash64(county)))


def store_copy(warehouse: Warehouse, layout: str) -> Commit:
    """Rebuild a partitioned copy from the stored trips table."""
    _require_partitioned_layout(layout)
    if layout == BY_DATE:
        return partition_by_date(warehouse, warehouse.read(TRIPS))
    return partition_by_county(warehouse, warehouse.read(TRIPS), warehouse.read(ZONES))


def drop_copy(warehouse: Warehouse, layout: str) -> None:
    """Drop a partitioned copy if it exists."""
    _require_partitioned_layout(layout)
    warehouse.table(LAYOUT_TABLES[layout]).drop()


def read_layout(warehouse: Warehouse, layout: str) -> DataFrame:
    return warehouse.read(LAYOUT_TABLES[layout]).drop(COUNTY_KEY)


def read_county(warehouse: Warehouse, county: str) -> DataFrame:
    """Read one county's trips, using partition pruning to skip all other counties."""
    trips = warehouse.read(LAYOUT_TABLES[BY_COUNTY])
    return trips.filter(
        (F.col(COUNTY_KEY) == county_key(F.lit(county))) & (F.col("county") == county)
    ).drop(COUNTY_KEY)


def report_date_range(
    warehouse: Warehouse, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the daily county report for an inclusive date range, using partition pruning to skip all other dates."""
    trips = read_layout(warehouse, BY_DATE).filter(
        F.col("trip_date").between(start_date, end_date)
    )
    return trip_reports.daily_county_report(with_zones(trips, zones))


def build_layout_reports(
    warehouse: Warehouse, layout: str, zones: DataFrame
) -> dict[str, DataFrame]:
    """Build the county trip count, daily mean duration and county mean fare reports from the given layout."""
    trips = read_layout(warehouse, layout)
    trips_with_county = (
        trips.withColumnRenamed("county", "pu_county")
        if layout == BY_COUNTY
        else with_zones(trips, zones)
    )
    return {
        "trips_per_county": trip_reports.trips_per_county(trips_with_county),
        "mean_trip_seconds_per_day": trip_reports.mean_trip_seconds_per_day(trips),
        "mean_fare_per_county": trip_reports.mean_fare_per_county(trips_with_county),
    }


def compare_storage(warehouse: Warehouse) -> DataFrame:
    """Return the row, partition, file and byte counts of each layout."""
    return union_with_label(
        "layout",
        {
            layout: measure_table(warehouse.table(name))
            for layout, name in LAYOUT_TABLES.items()
        },
    )


def compare_reports(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Union the results of ``build_layout_reports`` across all layouts."""
    return union_with_label(
        "layout",
        {
            layout: _union_reports(build_layout_reports(warehouse, layout, zones))
            for layout in LAYOUT_TABLES
        },
    )


def _require_partitioned_layout(layout: str) -> None:
    if layout not in PARTITIONED_LAYOUTS:
        raise ValueError(
            f"The trips have the copies {PARTITIONED_LAYOUTS}, not {layout!r}"
        )


def _overwrite_layout(
    warehouse: Warehouse, layout: str, df: DataFrame, partition_column: str
) -> Commit:
    return warehouse.table(LAYOUT_TABLES[layout]).replace(
        df, "partition", partition_by=partition_column, change_schema=True
    )


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    cast_exprs = ("CAST(group_value AS string)", "CAST(result_value AS double)")
    return union_with_label(
        "report",
        {
            name: df.toDF("group_value", "result_value").selectExpr(*cast_exprs)
            for name, df in reports.items()
        },
    )
