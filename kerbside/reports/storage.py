"""Storage usage of warehouse tables, measured from their data files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.reshape import cross_join_single_rows, union_with_label
from kerbside.sources.warehouse import Table, TableNotFoundError, Warehouse


def measure_table(table: Table) -> DataFrame:
    """Return one row with the actual row, partition, data file and byte counts of the table's current version."""
    partition_by = table.commit().partition_by
    # Wrap the column in a struct so that null counts as a distinct partition value.
    partition_count = (
        F.count_distinct(F.struct(partition_by))
        if partition_by
        else F.lit(0).cast("bigint")
    )
    return cross_join_single_rows(
        table.read().agg(
            F.count("*").alias("row_count"), partition_count.alias("partition_count")
        ),
        table.data_files().agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("length")).alias("size_bytes"),
        ),
    )


def measure_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run ``measure_table`` on every table, including ledgers and data products."""
    return _union_table_reports(measure_table, warehouse.tables())


def retired_files(warehouse: Warehouse) -> DataFrame:
    """List data files that no current table references. The warehouse never deletes them automatically."""
    return _union_table_reports(
        Table.retired_files, warehouse.tables(include_dropped=True)
    )


def _union_table_reports(
    report_fn: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> DataFrame:
    if not tables:
        raise TableNotFoundError("The warehouse has no tables")
    return union_with_label(
        "table_name", {table.name: report_fn(table) for table in tables}
    )
