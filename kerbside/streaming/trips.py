"""Streaming jobs for trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.config import TableSpec
from kerbside.functions.clock import hour_start, month_start
from kerbside.jobs.cleaning import get_quarantine_table
from kerbside.jobs.ledgers import log_loads
from kerbside.jobs.updates import merge_batch
from kerbside.operators.dedupe import clean_rows
from kerbside.operators.enrichment import Lookups, enrich, with_zones
from kerbside.operators.merge import find_new_rows
from kerbside.operators.rules import rejected_rows, valid_rows
from kerbside.session import cached
from kerbside.sources.warehouse import Table, Warehouse
from kerbside.streaming.runner import (
    AVAILABLE_NOW,
    MONTH,
    MicroBatch,
    TriggerConfig,
    read_converted_stream,
    start_stream,
)
from kerbside.streaming.totals import IncrementalAggregate

CLEAN_TRIPS = "streamed_trips"
WIDE_TRIPS = "streamed_wide_trips"
HOURLY_DEMAND = "hourly_county_demand"
COUNTED_TRIPS = "hourly_county_demand_trips"


def stream_updates(
    warehouse: Warehouse, spec: TableSpec, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate incoming rows, insert those not already in the table, and log each load that changes it."""
    table = warehouse.table(spec.name)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            merge_batch(
                table, batch.rows, spec, properties=batch.receipt, once_each=True
            )
        log_loads(warehouse, [table.name])

    return start_stream(
        "updates",
        read_converted_stream(warehouse.spark, spec, trigger),
        table,
        process_batch,
        trigger,
    )


def stream_clean_trips(
    warehouse: Warehouse, spec: TableSpec, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the first valid trip for each primary key, and write invalid rows to the quarantine table."""
    stream_df = read_converted_stream(warehouse.spark, spec, trigger)
    trips_table = warehouse.table(CLEAN_TRIPS)
    quarantine_table = get_quarantine_table(warehouse, CLEAN_TRIPS)
    if not trips_table.exists():
        # All files will be reprocessed, which would duplicate previously quarantined rows.
        quarantine_table.drop()
    trips_table.create_if_absent(_with_month(stream_df).schema, partition_by=MONTH)
    quarantine_table.create_if_absent(rejected_rows(stream_df, spec).schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(quarantine_table, rejected_rows(batch.rows, spec))
        _append_new_keys(batch, trips_table, clean_rows(batch.rows, spec), spec)

    return start_stream("clean", stream_df, trips_table, process_batch, trigger)


def stream_enriched_trips(
    warehouse: Warehouse,
    spec: TableSpec,
    lookups: Lookups,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append all valid trips, including duplicates, enriched with zone, air quality and weather data.

    The lookups are static, so restart the stream to pick up newer weather and air quality readings.
    """
    stream_df = valid_rows(read_converted_stream(warehouse.spark, spec, trigger), spec)
    wide_table = warehouse.table(WIDE_TRIPS)
    wide_table.create_if_absent(enrich(stream_df, lookups).schema)

    def process_batch(batch: MicroBatch) -> None:
        batch.append_once(wide_table, enrich(batch.rows, lookups))

    return start_stream("enrich", stream_df, wide_table, process_batch, trigger)


def stream_hourly_demand(
    warehouse: Warehouse,
    spec: TableSpec,
    zones_df: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain trip counts per pickup hour and county, ignoring duplicates no matter how late they arrive.

    A second table stores the keys of trips already counted. The aggregate has one row per hour and county regardless
    of trip volume, so every batch is merged immediately.
    """
    stream_df = read_converted_stream(warehouse.spark, spec, trigger)
    stream_df = (
        valid_rows(stream_df, spec)
        .filter("pu_datetime IS NOT NULL")
        .select(*spec.primary_keys)
    )
    keys_table = warehouse.table(COUNTED_TRIPS)
    demand_table = warehouse.table(HOURLY_DEMAND)
    if not keys_table.exists():
        # All files will be reprocessed, so drop the existing totals to avoid double counting.
        demand_table.drop()
    keys_table.create_if_absent(
        _with_month(IncrementalAggregate.numbered(stream_df, 0)).schema,
        partition_by=MONTH,
    )
    demand_table.create_if_absent(_hourly_demand(stream_df, zones_df).schema)
    aggregate = IncrementalAggregate(
        demand_table,
        keys_table,
        lambda existing_df, new_df: _sum_demand(
            existing_df.unionByName(_hourly_demand(new_df, zones_df))
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        _append_new_keys(
            batch, keys_table, aggregate.as_next_part(batch.rows.distinct()), spec
        )
        aggregate.fold()

    aggregate.fold()
    return start_stream("demand", stream_df, keys_table, process_batch, trigger)


def _append_new_keys(
    batch: MicroBatch, table: Table, trips_df: DataFrame, spec: TableSpec
) -> None:
    """Append trips whose primary key is not yet in the table. ``trips_df`` must have one row per key."""
    trips_df = _with_month(trips_df)
    if table.is_empty():
        batch.append_once(table, trips_df)
    elif not batch.is_in(table):
        with cached(trips_df):
            months = [
                month
                for (month,) in trips_df.select(F.unix_date(MONTH)).distinct().collect()
            ]
            existing_keys_df = (
                table.read()
                .filter(F.unix_date(MONTH).isin(months) | F.isnull(MONTH))
                .select(*spec.primary_keys)
            )
            batch.append_once(table, find_new_rows(trips_df, existing_keys_df))


def _with_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn(MONTH, month_start("pu_datetime"))


def _hourly_demand(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    return (
        with_zones(trips_df, zones_df)
        .filter("pu_county IS NOT NULL")
        .groupBy(hour_start("pu_datetime").alias("hour_start"), "pu_county")
        .agg(F.count("*").alias("demand"))
    )


def _sum_demand(df: DataFrame) -> DataFrame:
    return df.groupBy("hour_start", "pu_county").agg(F.sum("demand").alias("demand"))
