"""Benchmark the standard queries to compare table layouts, join strategies and Spark settings.

Each run computes the full result and discards it. Runs are sequential and each query's cases are interleaved,
so that neither JVM warm-up nor a spike in cluster load biases the comparison.
"""

import dataclasses
import itertools
import statistics
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from kerbside.jobs import layouts
from kerbside.jobs.build import read_base_tables
from kerbside.jobs.layouts import BY_COUNTY, BY_DATE, PLAIN
from kerbside.operators.broadcast import JOIN_METHODS, SHUFFLE
from kerbside.operators.enrichment import BaseTables, with_zones
from kerbside.reports.suite import QUERY_NAMES, NO_JOIN_QUERIES, build_queries
from kerbside.reports.trips import zone_month_trips
from kerbside.session import cached, scratch_folder, session_settings
from kerbside.sources.files import from_records
from kerbside.sources.warehouse import Values, Warehouse
from kerbside.tables import TRIPS, ZONES

RUNS = 5
SPLIT_MEGABYTES = (64, 128, 256, 512)
SHUFFLE_WIDTHS = (100, 200, 400, 800)
TIMING_COLUMNS = "runs int, mean_seconds double, min_seconds double, max_seconds double"


@dataclass(frozen=True)
class BenchmarkCase:
    """A query to time (``answer``), the labels for its timing record, and the session settings it runs under."""

    labels: Values
    answer: DataFrame
    settings: Mapping[str, str] = field(default_factory=dict)

    def seconds(self) -> float:
        with session_settings(self.answer.sparkSession, self.settings):
            return _time_call(evaluate, self.answer)[1]


def evaluate(answer: DataFrame) -> None:
    """Force full evaluation with a noop write. Each write is replanned, so earlier shuffle output is not reused."""
    answer.write.format("noop").mode("overwrite").save()


def run_interleaved_benchmarks(
    cases: Sequence[BenchmarkCase], runs: int
) -> list[Values]:
    """Run the cases round-robin and return one record of labels and timings per case."""
    run_timings = [[case.seconds() for case in cases] for _ in range(runs)]
    return [
        {
            **case.labels,
            "runs": runs,
            "mean_seconds": statistics.fmean(seconds),
            "min_seconds": min(seconds),
            "max_seconds": max(seconds),
        }
        for case, *seconds in zip(cases, *run_timings, strict=True)
    ]


def benchmark_layouts(warehouse: Warehouse, runs: int = RUNS) -> DataFrame:
    """Time each query on the unpartitioned and date-partitioned trips tables. Both must already exist."""
    base = read_base_tables(warehouse)
    queries = {
        PLAIN: build_queries(base),
        BY_DATE: build_queries(
            dataclasses.replace(base, trips=layouts.read_layout(warehouse, BY_DATE))
        ),
    }
    timings = []
    for name in queries[PLAIN]:
        cases = [
            BenchmarkCase({"query_name": name, "layout": layout}, queries[layout][name])
            for layout in queries
        ]
        timings += run_interleaved_benchmarks(cases, runs)
    return from_records(
        warehouse.spark, timings, f"query_name string, layout string, {TIMING_COLUMNS}"
    )


def benchmark_county_layout(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return row counts and timings for writing stored clean trips in each layout and running three reports on each.

    The layouts are written to a scratch warehouse to avoid overwriting existing tables.
    """
    spark = trips.sparkSession
    scratch_warehouse = Warehouse(spark, scratch_folder(spark, "layouts"))
    writers = {
        PLAIN: lambda: scratch_warehouse.table(TRIPS).replace(trips),
        BY_DATE: lambda: layouts.partition_by_date(scratch_warehouse, trips),
        BY_COUNTY: lambda: layouts.partition_by_county(scratch_warehouse, trips, zones),
    }
    timings = []
    for layout, write in writers.items():
        commit, seconds = _time_call(write)
        timings.append(
            {
                "layout": layout,
                "step_name": "write",
                "row_count": commit.rows_after,
                "seconds": seconds,
            }
        )
    reports = {
        layout: layouts.build_layout_reports(scratch_warehouse, layout, zones)
        for layout in writers
    }
    for name, layout in itertools.product(reports[PLAIN], writers):
        # Safe to collect: each report has only one row per county or day.
        rows, seconds = _time_call(reports[layout][name].toArrow)
        timings.append(
            {
                "layout": layout,
                "step_name": name,
                "row_count": len(rows),
                "seconds": seconds,
            }
        )
    return from_records(
        spark,
        timings,
        "layout string, step_name string, row_count bigint, seconds double",
    )


def benchmark_joins_and_cache(warehouse: Warehouse, runs: int = 3) -> DataFrame:
    """Time each query with broadcast and shuffle joins, on both cached and uncached base tables.

    ``join_method`` is null for queries without a join.
    """
    base = read_base_tables(warehouse)
    timings = _time_join_strategies(base, {"cached": False}, runs)
    with ExitStack() as stack:
        for df in (base.trips, base.zones, base.weather, base.air):
            stack.enter_context(cached(df)).count()
        timings += _time_join_strategies(base, {"cached": True}, runs)
    label_columns = "query_name string, join_method string, cached boolean"
    return from_records(warehouse.spark, timings, f"{label_columns}, {TIMING_COLUMNS}")


def benchmark_adaptive_execution(warehouse: Warehouse, runs: int = 3) -> DataFrame:
    """Time each query with adaptive query execution (AQE) off and on. Nothing is broadcast, so every join shuffles."""
    settings = {
        aqe: {"spark.sql.adaptive.enabled": str(aqe).lower()} for aqe in (False, True)
    }
    timings = []
    for name, query in build_queries(read_base_tables(warehouse), SHUFFLE).items():
        cases = [
            BenchmarkCase({"query_name": name, "adaptive": aqe}, query, settings[aqe])
            for aqe in settings
        ]
        timings += run_interleaved_benchmarks(cases, runs)
    return from_records(
        warehouse.spark,
        timings,
        f"query_name string, adaptive boolean, {TIMING_COLUMNS}",
    )


def sweep_scan_and_shuffle(
    warehouse: Warehouse,
    runs: int = RUNS,
    split_megabytes: Sequence[int] = SPLIT_MEGABYTES,
    shuffle_widths: Sequence[int] = SHUFFLE_WIDTHS,
) -> DataFrame:
    """Time the zone-month report for each input split size and shuffle partition count, then restore the settings."""
    query = zone_month_trips(with_zones(warehouse.read(TRIPS), warehouse.read(ZONES)))
    cases = [
        BenchmarkCase(
            {"split_megabytes": megabytes, "shuffle_partitions": num_partitions},
            query,
            {
                "spark.sql.files.maxPartitionBytes": f"{megabytes}m",
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        )
        for megabytes, num_partitions in itertools.product(
            split_megabytes, shuffle_widths
        )
    ]
    label_columns = "split_megabytes int, shuffle_partitions int"
    return from_records(
        warehouse.spark,
        run_interleaved_benchmarks(cases, runs),
        f"{label_columns}, {TIMING_COLUMNS}",
    )


def _time_join_strategies(base: BaseTables, labels: Values, runs: int) -> list[Values]:
    queries = {method: build_queries(base, method) for method in (None, *JOIN_METHODS)}
    timings = []
    for name in QUERY_NAMES:
        cases = [
            BenchmarkCase(
                {"query_name": name, "join_method": method, **labels},
                queries[method][name],
            )
            for method in ([None] if name in NO_JOIN_QUERIES else JOIN_METHODS)
        ]
        timings += run_interleaved_benchmarks(cases, runs)
    return timings


def _time_call(func: Callable[..., Any], *args: Any) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return func(*args), time.perf_counter() - start_time
