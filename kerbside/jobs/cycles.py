"""Run one incremental load cycle per data drop: merge, clean, and refresh the wide table and data products."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.jobs import ledgers, products, updates
from kerbside.session import map_concurrently
from kerbside.sources.warehouse import Table, Values, Warehouse
from kerbside.tables import WIDE_TRIPS

CYCLE_LOG_TABLE = "delivery_cycles"
CYCLE_LOG_SCHEMA = (
    "drop_no int, table_name string, processed_records bigint, inserted_records bigint, removed_records bigint, "
    "row_count bigint, trip_total bigint"
)


def run_delivery_cycles(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Run a cycle for each data drop with unprocessed files, by ascending drop number, and return the full cycle log.

    An interrupted cycle is resumed first. If nothing is pending, nothing is changed or logged.
    """
    specs = list(specs)
    cycle_log = ledgers.get_or_create_audit_table(
        warehouse, CYCLE_LOG_TABLE, CYCLE_LOG_SCHEMA
    )
    if cycle_log.commit().properties.get("running"):
        _finish_cycle(warehouse, specs, cycle_log)
    pending_drops = map_concurrently(
        warehouse.spark, partial(updates.waiting_drops, warehouse), specs
    )
    for drop_no in sorted(set().union(*pending_drops)):
        # Cycle metrics come from the commits after these versions, so they include work done before a restart.
        tables = [
            table
            for spec in specs
            for table in (
                warehouse.table(spec.name),
                updates.get_drop_log(warehouse, spec),
            )
        ]
        start_versions = {table.name: table.commit().table_version for table in tables}
        cycle_log.note({"running": {"drop_no": drop_no, "versions": start_versions}})
        _finish_cycle(warehouse, specs, cycle_log)
    return cycle_log.read().orderBy("drop_no", "table_name")


def _finish_cycle(
    warehouse: Warehouse, specs: Sequence[TableSpec], cycle_log: Table
) -> None:
    cycle = cycle_log.commit().properties["running"]
    map_concurrently(
        warehouse.spark,
        lambda spec: updates.load_drop(warehouse, spec, cycle["drop_no"]),
        specs,
    )
    ledgers.log_loads(warehouse, [spec.name for spec in specs])
    updates.rebuild_wide_table(warehouse, specs)
    product_stats = (
        products.refresh_products(warehouse)
        .select(F.col("product").alias("table_name"), "*")
        .collect()
    )
    records = [
        *(_reconcile_row_counts(warehouse, spec, cycle["versions"]) for spec in specs),
        {
            "table_name": WIDE_TRIPS,
            "row_count": warehouse.table(WIDE_TRIPS).commit().rows_after,
        },
        *(row.asDict() for row in product_stats),
    ]
    ledgers.append_records(
        cycle_log,
        [{**record, "drop_no": cycle["drop_no"]} for record in records],
        {"running": None},
    )


def _reconcile_row_counts(
    warehouse: Warehouse, spec: TableSpec, start_versions: Values
) -> Values:
    table = warehouse.table(spec.name)
    drop_log = updates.get_drop_log(warehouse, spec)
    commits = list(table.commits_after(start_versions[table.name]))
    loads = [
        commit.properties
        for commit in drop_log.commits_after(start_versions[drop_log.name])
    ]
    return {
        "table_name": spec.name,
        "processed_records": sum(load["processed_records"] for load in loads),
        "inserted_records": sum(commit.rows_added for commit in commits),
        "removed_records": sum(commit.rows_removed for commit in commits),
        "row_count": table.commit().rows_after,
    }
