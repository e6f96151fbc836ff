"""Streaming aggregation of air quality readings.

Late readings span all days and counties, so upserting each batch would rewrite the whole table. Instead, each
batch's partial aggregates (minimums and sums) are appended to a second table and compacted once it has as many rows
as the main table. This bounds write amplification to a few writes per input row, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.config import TableSpec
from kerbside.functions.clock import hour_start
from kerbside.operators.dedupe import min_row_struct
from kerbside.operators.reshape import union_all
from kerbside.operators.rules import valid_rows
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_converted_stream,
    start_stream,
)
from kerbside.streaming.totals import IncrementalAggregate

COUNTY_READINGS = "county_air_readings"
UNCOMPACTED_READINGS = "county_air_readings_unfolded"


def stream_county_readings(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the earliest valid reading and the reading count for each county and hour.

    The source folders in ``specs`` are unioned into one stream; their order must not change across restarts.
    """
    stream_df = union_all(
        valid_rows(read_converted_stream(warehouse.spark, spec, trigger), spec)
        for spec in specs
    ).select(
        "county",
        hour_start("datetime").alias("hour_start"),
        F.col("datetime").alias("reading_time"),
        "measurement",
        F.lit(1).cast("bigint").alias("readings"),
    )
    aggregate = _readings_aggregate(warehouse)
    if not (aggregate.table.exists() and aggregate.parts.exists()):
        # Neither table is usable without the other, so drop both and reprocess all files.
        aggregate.table.drop()
        aggregate.parts.drop()
    aggregate.parts.create_if_absent(IncrementalAggregate.numbered(stream_df, 0).schema)
    aggregate.table.create_if_absent(stream_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(
            aggregate.parts,
            aggregate.as_next_part(_aggregate_by_county_hour(batch.rows)),
        )
        if aggregate.parts.commit().rows_after >= aggregate.table.commit().rows_after:
            compact_county_readings(warehouse)

    return start_stream("readings", stream_df, aggregate.parts, process_batch, trigger)


def current_county_readings(warehouse: Warehouse) -> DataFrame:
    """Return one row per county and hour, including readings that have not been compacted yet."""
    return _readings_aggregate(warehouse).current()


def compact_county_readings(warehouse: Warehouse) -> None:
    """Merge pending partial aggregates into the main table, which always has one row per county and hour."""
    aggregate = _readings_aggregate(warehouse)
    if not aggregate.parts.is_empty():
        aggregate.fold()
        aggregate.parts.retain(lambda parts_df: parts_df.limit(0), "folded")


def _readings_aggregate(warehouse: Warehouse) -> IncrementalAggregate:
    def combine(existing_df: DataFrame, parts_df: DataFrame) -> DataFrame:
        return _aggregate_by_county_hour(existing_df.unionByName(parts_df))

    return IncrementalAggregate(
        warehouse.table(COUNTY_READINGS), warehouse.table(UNCOMPACTED_READINGS), combine
    )


def _aggregate_by_county_hour(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings using only min and sum, so the result does not depend on how they are batched."""
    return (
        readings_df.groupBy("county", "hour_start")
        .agg(
            min_row_struct(["reading_time", "measurement"]).alias("earliest"),
            F.sum("readings").alias("readings"),
        )
        .select(
            "county",
            "hour_start",
            "earliest.reading_time",
            "earliest.measurement",
            "readings",
        )
    )
