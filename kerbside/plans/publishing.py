"""Plans that compute, publish and refresh the four demand data products."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import build, products, updates
from kerbside.operators.enrichment import with_weather, with_zones
from kerbside.operators.reshape import union_with_label
from kerbside.plans.archive import DROP_NO, UPDATES, Archive
from kerbside.reports import demand, flows
from kerbside.reports.trips import hourly_totals
from kerbside.tables import BASE_TABLES, TRIPS, WEATHER, ZONES


def daily_county_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day and pickup county."""
    return demand.daily_county_demand(Archive(spark, data_dir).county_hours())


def weather_impact_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per active hour by weather class and pickup county. Missing weather counts as 'moderate'."""
    archive = Archive(spark, data_dir)
    return demand.weather_impact_demand(
        with_weather(archive.county_hours(), archive.clean(WEATHER))
    )


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the week."""
    return demand.weekday_demand(hourly_totals(Archive(spark, data_dir).clean(TRIPS)))


def county_trip_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound and inbound trip counts and the net flow for each county."""
    archive = Archive(spark, data_dir)
    routes = flows.route_totals(archive.clean(TRIPS))
    return flows.county_trip_flow(
        with_zones(routes, archive.clean(ZONES), ends=("pu", "do"))
    )


def publish_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products from the stored wide table with lineage columns, and return a summary row for each."""
    return products.publish_products(Archive(spark, data_dir).warehouse_of_wide_trips())


def refresh_stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of four refreshes: initial, unchanged, after merges only and after a wide table rebuild."""
    warehouse, update_specs = Archive(spark, data_dir).warehouse_and_updates(
        *BASE_TABLES
    )
    build.build_wide_table(warehouse)
    runs = [products.refresh_products(warehouse), products.refresh_products(warehouse)]
    updates.run_update_cycle(warehouse, update_specs)
    runs.append(products.refresh_products(warehouse))
    updates.rebuild_wide_table(warehouse, update_specs)
    runs.append(products.refresh_products(warehouse))
    return union_with_label("run_no", dict(enumerate(runs, start=1)))


def daily_demand_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply trip updates, including late arrivals, to the daily demand product and return the changed counts."""
    archive = Archive(spark, data_dir)
    warehouse = archive.new_warehouse()
    products.write_product(warehouse, products.DAILY_DEMAND, archive.county_hours())
    return products.add_trips_to_daily_demand(
        warehouse,
        delivered=archive.converted_updates(TRIPS).drop(DROP_NO),
        counted=archive.valid(TRIPS),
        zones=archive.clean(ZONES),
        spec=archive.specs[TRIPS],
        delivery=UPDATES[TRIPS],
    )
