"""Tests that data products record their lineage and are rebuilt if and only if they are stale."""

from datetime import date

import pytest

from kerbside.jobs import products
from kerbside.jobs.products import DAILY_DEMAND, PRODUCTS
from kerbside.plans import publishing_sql
from kerbside.plans.archive import DROP_NO
from kerbside.tables import TRIPS, WIDE_TRIPS, ZONES
from tests.compare import assert_matches_sql, row_multiset

SOURCE_VERSIONS = {"source_version": 3, "source_schema_version": 1}


def get_table_files(warehouse, table_names):
    return {name: sorted(warehouse.read(name).inputFiles()) for name in table_names}


@pytest.mark.parametrize(
    ("stamps", "stale"),
    [
        (SOURCE_VERSIONS, False),
        ({**SOURCE_VERSIONS, "source_version": 2}, True),
        ({**SOURCE_VERSIONS, "source_schema_version": 2}, True),
        ({**SOURCE_VERSIONS, "source_version": "three"}, True),
        ({}, True),
    ],
)
def test_is_stale_compares_stored_source_versions(spark, warehouse, stamps, stale):
    table = warehouse.table("product")
    assert products.is_stale(table, SOURCE_VERSIONS)
    table.replace(spark.range(1), properties=stamps)
    assert products.is_stale(table, SOURCE_VERSIONS) == stale


def test_republishing_overwrites_rows_and_lineage(odd):
    warehouse = odd.warehouse_of_wide_trips()
    products.publish_products(warehouse)
    assert_matches_sql(
        products.publish_products(warehouse),
        odd.folder,
        publishing_sql.PUBLISH_PRODUCTS_SQL,
    )
    for product in PRODUCTS:
        df = warehouse.read(product.name)
        data_cols = df.columns[:-4]
        lineage_cols = df.columns[-4:]
        assert_matches_sql(
            df.select(data_cols),
            odd.folder,
            getattr(publishing_sql, f"{product.name.upper()}_SQL"),
        )
        ((source, version, created_at, updated_at),) = row_multiset(
            df.select(lineage_cols)
        )
        assert (source, version, created_at) == (
            WIDE_TRIPS,
            product.schema_version,
            updated_at,
        )


def test_refresh_after_interruption_rebuilds_only_incomplete_products(
    odd, stopped_after
):
    warehouse = odd.warehouse_of_wide_trips()
    with stopped_after(commits=4):
        products.refresh_products(warehouse)
    completed = get_table_files(
        warehouse,
        [
            product.name
            for product in PRODUCTS
            if warehouse.table(product.name).exists()
        ],
    )

    refresh_results = products.refresh_products(warehouse).collect()

    assert 0 < len(completed) < len(refresh_results)
    assert {row.product for row in refresh_results if row.action == "skipped"} == set(
        completed
    )
    assert get_table_files(warehouse, completed) == completed


def test_incremental_batch_updates_only_affected_dates_and_is_idempotent(
    odd, warehouse
):
    def apply_batch():
        batch_df = odd.converted_updates(TRIPS).drop(DROP_NO)
        return products.add_trips_to_daily_demand(
            warehouse,
            batch_df,
            odd.valid(TRIPS),
            odd.clean(ZONES),
            odd.specs[TRIPS],
            "may",
        )

    table = warehouse.table(DAILY_DEMAND.name)
    unaffected_date_filter = "trip_date = '2024-03-10'"
    products.write_product(warehouse, DAILY_DEMAND, odd.county_hours())
    rows_with_lineage = row_multiset(table.read().filter(unaffected_date_filter))

    assert {row.trip_date for row in apply_batch().collect()} == {
        None,
        date(2024, 3, 4),
        date(2024, 5, 1),
    }
    assert apply_batch().isEmpty()
    assert (
        rows_with_lineage
        == row_multiset(table.read().filter(unaffected_date_filter))
        != {}
    )
