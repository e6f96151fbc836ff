"""Publish the demand data products: materialized tables that are rebuilt only when the wide table changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.functions.weather import CLASS_INPUTS
from kerbside.jobs.ledgers import current_schema_version
from kerbside.operators.dedupe import clean_rows
from kerbside.operators.merge import find_new_rows
from kerbside.operators.reshape import union_with_label, union_all
from kerbside.reports import demand
from kerbside.reports.flows import county_trip_flow, route_totals
from kerbside.reports.trips import county_hours, hourly_totals
from kerbside.session import cached, materialize, map_concurrently
from kerbside.sources.warehouse import Commit, Table, Values, Warehouse
from kerbside.tables import WIDE_TRIPS


@dataclass(frozen=True)
class DataProduct:
    """A table built from hourly trip totals, or route totals if ``per_route``. ``total_column`` holds trip counts."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    total_column: str
    schema_version: str = "1.0.0"
    partition_by: str | None = None
    per_route: bool = False


DAILY_DEMAND = DataProduct(
    "daily_county_demand",
    demand.daily_county_demand,
    "total_trips",
    "1.1.0",
    "trip_date",
)
PRODUCTS = (
    DAILY_DEMAND,
    DataProduct("weather_impact_demand", demand.weather_impact_demand, "trips"),
    DataProduct("weekday_demand", demand.weekday_demand, "trips"),
    DataProduct("county_trip_flow", county_trip_flow, "exits", per_route=True),
)


def publish_products(warehouse: Warehouse) -> DataFrame:
    """Rebuild all products from the wide table and return a summary row for each."""
    _rebuild_products(warehouse, PRODUCTS, _get_source_versions(warehouse))
    return union_with_label(
        "product",
        {
            product.name: _build_publish_summary(warehouse, product)
            for product in PRODUCTS
        },
    )


def refresh_products(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the stale products and return a summary of which were rebuilt or skipped."""
    source_versions = _get_source_versions(warehouse)
    stale = [
        product
        for product in PRODUCTS
        if is_stale(warehouse.table(product.name), source_versions)
    ]
    if stale:
        _rebuild_products(warehouse, stale, source_versions)
    return union_with_label(
        "product",
        {
            product.name: _build_refresh_summary(
                warehouse, product, rebuilt=product in stale
            )
            for product in PRODUCTS
        },
    )


def is_stale(table: Table, source_versions: Values) -> bool:
    """Return whether a product is missing, lacks valid source versions, or uses older data or a different schema."""
    properties = table.commit().properties if table.exists() else {}
    version = properties.get("source_version")
    return (
        not isinstance(version, int)
        or version < source_versions["source_version"]
        or properties.get("source_schema_version")
        != source_versions["source_schema_version"]
    )


def write_product(
    warehouse: Warehouse,
    product: DataProduct,
    totals: DataFrame,
    properties: Values | None = None,
) -> Commit:
    """Overwrite one product. ``properties`` are committed with the data, so only a complete write records them."""
    return warehouse.table(product.name).replace(
        with_lineage(product.build(totals), product),
        "publish",
        partition_by=product.partition_by,
        change_schema=True,
        properties=properties,
    )


def with_lineage(df: DataFrame, product: DataProduct) -> DataFrame:
    """Add lineage columns: source table, schema version, and created and updated timestamps."""
    return df.withColumns(
        {
            "_metadata_source_table": F.lit(WIDE_TRIPS),
            "_metadata_schema_version": F.lit(product.schema_version),
            "_metadata_created": F.current_timestamp(),
            "_metadata_updated": F.current_timestamp(),
        }
    )


def add_trips_to_daily_demand(
    warehouse: Warehouse,
    delivered: DataFrame,
    counted: DataFrame,
    zones: DataFrame,
    spec: TableSpec,
    delivery: str,
) -> DataFrame:
    """Incrementally update daily demand with a delivery, without re-aggregating existing trips.

    ``counted`` holds the trips already aggregated. ``delivered`` holds converted rows, of which only valid rows
    with a new primary key are added. Rerunning the latest delivery is a no-op. Returns the changed counts.
    """
    table = warehouse.table(DAILY_DEMAND.name)
    before = table.read()
    if table.commit().properties.get("delivery") != delivery:
        with cached(clean_rows(delivered, spec)) as trips:
            new_trips = find_new_rows(trips, counted.select(*spec.primary_keys))
            new_demand = with_lineage(
                DAILY_DEMAND.build(county_hours(new_trips, zones)), DAILY_DEMAND
            )
            # The product has one row per day and county, so a full rewrite is cheaper than reading the delivery.
            table.rewrite(
                lambda df: _sum_daily_demand(df.unionByName(new_demand)),
                "add_trips",
                {"delivery": delivery},
            )
    return _diff_daily_demand(before, table.read())


def _get_source_versions(warehouse: Warehouse) -> Values:
    return {
        "source_version": warehouse.table(WIDE_TRIPS).commit().table_version,
        "source_schema_version": current_schema_version(warehouse, WIDE_TRIPS),
    }


def _rebuild_products(
    warehouse: Warehouse, products: Sequence[DataProduct], properties: Values
) -> None:
    wide = warehouse.read(WIDE_TRIPS)
    # Materialize once: every product except the trip flow aggregates these hourly totals.
    hourly = materialize(
        hourly_totals(wide, "pu_county", *CLASS_INPUTS).drop(
            "distance_sum", "distance_count"
        )
    )

    def rebuild(product: DataProduct) -> None:
        write_product(
            warehouse,
            product,
            route_totals(wide, "county") if product.per_route else hourly,
            properties,
        )

    map_concurrently(warehouse.spark, rebuild, products)


def _summarize_product(table: Table, product: DataProduct) -> DataFrame:
    return table.read().agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(product.total_column)).alias("trip_total"),
    )


def _build_publish_summary(warehouse: Warehouse, product: DataProduct) -> DataFrame:
    table = warehouse.table(product.name)
    return _summarize_product(table, product).withColumns(
        {
            "source_table": F.lit(WIDE_TRIPS),
            "schema_version": F.lit(product.schema_version),
            "partition_column": F.lit(table.commit().partition_by).cast("string"),
        }
    )


def _build_refresh_summary(
    warehouse: Warehouse, product: DataProduct, rebuilt: bool
) -> DataFrame:
    table = warehouse.table(product.name)
    properties = table.commit().properties
    return _summarize_product(table, product).select(
        F.lit("rebuilt" if rebuilt else "skipped").alias("action"),
        *(
            F.lit(properties[name]).cast("bigint").alias(name)
            for name in ("source_version", "source_schema_version")
        ),
        "*",
    )


def _sum_daily_demand(df: DataFrame) -> DataFrame:
    return df.groupBy("trip_date", "pu_county").agg(
        F.sum("total_trips").alias("total_trips"),
        F.max("_metadata_source_table").alias("_metadata_source_table"),
        F.max_by("_metadata_schema_version", "_metadata_updated").alias(
            "_metadata_schema_version"
        ),
        F.min("_metadata_created").alias("_metadata_created"),
        F.max("_metadata_updated").alias("_metadata_updated"),
    )


def _diff_daily_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    keys = ("trip_date", "pu_county")
    combined = union_all(
        [
            before.selectExpr(
                *keys, "total_trips AS trips_before", "0L AS trips_after"
            ),
            after.selectExpr(*keys, "0L AS trips_before", "total_trips AS trips_after"),
        ]
    )
    return (
        combined.groupBy(*keys)
        .agg(
            F.sum("trips_before").alias("trips_before"),
            F.sum("trips_after").alias("trips_after"),
        )
        .filter("trips_before != trips_after")
        .withColumn("added_trips", F.expr("trips_after - trips_before"))
    )
