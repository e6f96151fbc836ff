"""Test that query plans scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql import functions as F

from kerbside.config import table_specs
from kerbside.jobs import cleaning
from kerbside.operators.bloom import bloom_filter_rows
from kerbside.operators.broadcast import BROADCAST, broadcast_if_small, with_join_hint
from kerbside.operators.enrichment import enrich, prepare_lookups
from kerbside.operators.merge import find_new_rows
from kerbside.plans import loading_sql, reporting
from kerbside.session import session_settings
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER, ZONES
from tests.compare import assert_matches_sql, row_multiset

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so a few thousand rows behave like a few hundred megabytes would under the defaults.
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_largest_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_shuffled_rows(spark, action):
    context = spark.sparkContext._jsc.sc()
    start_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    # Long-running sessions evict skipped stages from the status store first; those wrote no shuffle records.
    stages = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_id, context.dagScheduler().nextStageId()),
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def test_trip_count_uses_partial_hash_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(reporting.month_trips(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(pu_datetime.*\n.*HashAggregate\(keys=\[pu_datetime",
        plan,
    )
    assert "SortAggregate" not in plan
    assert "tip_amount" not in plan


def test_broadcasts_only_when_measured_size_is_within_limit(spark, plan_of):
    names_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
    with session_settings(spark, NO_BROADCASTS):
        assert "BroadcastHashJoin" in plan_of(
            spark.range(10).join(broadcast_if_small(names_df, 20_000), "id")
        )
        assert "BroadcastHashJoin" not in plan_of(
            spark.range(10).join(broadcast_if_small(names_df, 5_000), "id")
        )


def test_enrichment_does_not_shuffle_trips(odd, plan_of):
    plan = plan_of(enrich(odd.valid(TRIPS), odd.lookups()))
    assert plan.count("BroadcastHashJoin") == 4
    assert "hashpartitioning" not in plan


def test_enrichment_without_broadcast_gives_same_result(spark, odd, plan_of):
    with session_settings(spark, NO_BROADCASTS):
        lookups = prepare_lookups(
            odd.clean(ZONES),
            odd.clean(WEATHER),
            odd.clean(AIR_QUALITY),
            max_broadcast_bytes=0,
        )
        enriched_df = enrich(odd.clean(TRIPS), lookups)
        assert "Broadcast" not in plan_of(enriched_df)
        assert_matches_sql(enriched_df, odd.folder, loading_sql.ENRICH_TRIPS_SQL)


def test_merge_pushes_batch_time_ranges_down_to_target_scan(odd, plan_of):
    target_df = odd.new_warehouse(TRIPS).read(TRIPS)
    plan = plan_of(
        find_new_rows(
            odd.converted_updates(TRIPS).filter("pu_datetime >= '2024-05-01'"),
            target_df,
        )
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(pu_datetime,2024-04-2", plan
    )


@pytest.mark.parametrize("stored_rows", [200_000, 2_000_000])
def test_merge_prunes_target_with_bloom_filter_before_shuffle(
    spark, plan_of, stored_rows
):
    trip_exprs = ("timestamp_seconds(id % 1000 * 10000) AS at", "id")
    target_df = spark.range(stored_rows).selectExpr(*trip_exprs)
    # Duplicate and late rows span every week in the target, and the batch has far too many hashes to broadcast.
    batch_df = spark.range(-30_000, 30_000).selectExpr(*trip_exprs)
    limit = 2 * batch_df.count()
    assert (
        30_000
        <= bloom_filter_rows(
            target_df, batch_df, target_df.columns, 60_000, limit
        ).count()
        < 30_000 + stored_rows / 100
    )
    with session_settings(spark, NO_BROADCASTS):
        inserted_df = find_new_rows(batch_df, target_df, limit)
        plan = plan_of(inserted_df)
    assert inserted_df.count() == 30_000
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*(Project|Filter).*\n)*.*Range \(0, ", plan
    )


@pytest.mark.parametrize("step", [cleaning.clean_table, cleaning.deduplicate])
def test_incremental_cleaning_avoids_full_table_shuffle(spark, warehouse, step):
    def make_trips(ids_df, fare):
        time_exprs = (
            "timestamp_seconds(id * 100) AS pu_datetime",
            "timestamp_seconds(id * 100 + 60) AS do_datetime",
        )
        location_exprs = ("1 AS pu_location_id", "2 AS do_location_id")
        return ids_df.selectExpr(
            *time_exprs,
            *location_exprs,
            f"{fare}F AS fare_amount",
            "1F AS trip_distance",
        )

    table = warehouse.table(TRIPS)
    spec = table_specs()[TRIPS]
    table.replace(make_trips(spark.range(100_000).union(spark.range(1)), 9))
    assert count_shuffled_rows(spark, lambda: step(warehouse, spec)) >= 100_000
    for fare in (8, 7):
        # The fare corrections span every week in the table.
        table.append(make_trips(spark.range(0, 100_000, 200), fare))
        assert count_shuffled_rows(spark, lambda: step(warehouse, spec)) < 10_000
        assert row_multiset(table.read().groupBy("fare_amount").count()) == {
            (9, 99_500): 1,
            (fare, 500): 1,
        }


def test_trip_files_are_clustered_by_pickup_time(spark, sample):
    with session_settings(
        spark, TINY_PARTITIONS | {"spark.sql.shuffle.partitions": "12"}
    ):
        df = sample.new_warehouse(TRIPS, for_merges=True).read(TRIPS)
    ranges_df = df.groupBy(F.input_file_name()).agg(
        F.expr("min(pu_datetime) AS a"), F.expr("max(pu_datetime) AS z")
    )
    assert ranges_df.count() == 12
    assert ranges_df.filter("a < '2024-03-05' AND z >= '2024-03-04'").count() <= 2


def test_broadcast_hint_is_ignored_for_oversized_lookup(spark, plan_of):
    lookup_df = with_join_hint(spark.range(100), BROADCAST, max_bytes=100)
    assert "SortMergeJoin" in plan_of(spark.range(10).join(lookup_df, "id"))


@pytest.mark.parametrize("limit", [2**30, 0], ids=["small batch", "large batch"])
def test_merge_spreads_skewed_duplicates_across_tasks(spark, limit):
    batch_df = spark.range(0, 200_000, 1, 10).selectExpr(
        "IF(id % 2000 = 0, id, -1) AS id"
    )
    with session_settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        inserted_df = find_new_rows(batch_df, spark.range(4_000), limit)
        assert inserted_df.count() == 199_998
        assert (
            get_largest_partition_fraction(inserted_df, F.spark_partition_id()) < 0.35
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    df = spark.range(0, 20_000, 1, 10).selectExpr(
        "id", "timestamp'2024-03-04' AS at", "id % 10 = 0 AS quiet"
    )
    with session_settings(spark, TINY_PARTITIONS):
        warehouse.table("skewed").replace(df, partition_by="quiet")
    assert (
        get_largest_partition_fraction(warehouse.read("skewed"), F.input_file_name())
        < 0.2
    )
