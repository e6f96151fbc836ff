"""Storage layouts for the trips table, and benchmarks for choosing a layout and Spark settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import layouts, tuning
from kerbside.plans.archive import Archive
from kerbside.session import map_concurrently
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import BASE_TABLES, TRIPS, ZONES


def partition_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips partitioned by pickup date and read them back."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    layouts.partition_by_date(warehouse, archive.clean(TRIPS))
    return layouts.read_layout(warehouse, layouts.BY_DATE)


def partition_trips_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips from known zones partitioned by pickup county and read them back."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    layouts.partition_by_county(warehouse, archive.clean(TRIPS), archive.clean(ZONES))
    return layouts.read_layout(warehouse, layouts.BY_COUNTY)


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 4),
    end_date: date = date(2024, 3, 10),
) -> DataFrame:
    """Summarize trips, fare and duration per day and county for an inclusive date range, using partition pruning."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    layouts.partition_by_date(warehouse, archive.clean(TRIPS))
    return layouts.report_date_range(
        warehouse, archive.clean(ZONES), start_date, end_date
    )


def layout_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, partition, file and byte counts for each of the three layouts."""
    return layouts.compare_storage(_build_all_layouts(Archive(spark, data_dir)))


def reports_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three reports against each layout to compare their results."""
    warehouse = _build_all_layouts(Archive(spark, data_dir))
    return layouts.compare_reports(warehouse, warehouse.read(ZONES))


def layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each standard query on unpartitioned and date-partitioned trips (mean seconds over five runs)."""
    warehouse = Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    layouts.store_copy(warehouse, layouts.BY_DATE)
    return tuning.benchmark_layouts(warehouse)


def county_layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark partitioning by county by timing the write and three reports for each layout."""
    warehouse = Archive(spark, data_dir).new_warehouse(TRIPS, ZONES)
    return tuning.benchmark_county_layout(warehouse.read(TRIPS), warehouse.read(ZONES))


def join_and_cache_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each standard query with and without broadcast joins, and with and without caching."""
    return tuning.benchmark_joins_and_cache(
        Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    )


def adaptive_execution_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each standard query with and without adaptive query execution, using only shuffle joins."""
    return tuning.benchmark_adaptive_execution(
        Archive(spark, data_dir).new_warehouse(*BASE_TABLES)
    )


def scan_shuffle_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the zone-month report per input split size and shuffle partition count (mean seconds over five runs)."""
    return tuning.sweep_scan_and_shuffle(
        Archive(spark, data_dir).new_warehouse(TRIPS, ZONES)
    )


def _build_all_layouts(archive: Archive) -> Warehouse:
    warehouse = archive.new_warehouse(TRIPS, ZONES)
    map_concurrently(
        archive.spark,
        lambda layout: layouts.store_copy(warehouse, layout),
        layouts.PARTITIONED_LAYOUTS,
    )
    return warehouse
