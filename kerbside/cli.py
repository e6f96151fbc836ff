"""Run the warehouse's jobs, streams and reports from the command line or with spark-submit."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.catalogue import PROFILES, REPORTS
from kerbside.config import SHIPPED_CONFIGS, TableSpec, table_specs, update_specs
from kerbside.forecast.features import split_features
from kerbside.forecast.forest import DEFAULT_FOREST, ForestSettings
from kerbside.forecast.scoring import ModelNotFoundError, evaluate_predictions
from kerbside.forecast.search import DEPTHS, TREE_COUNTS, run_grid_search
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.jobs import (
    batches,
    build,
    cleaning,
    cycles,
    forecasting,
    layouts,
    ledgers,
    products,
    tuning,
    updates,
)
from kerbside.operators.broadcast import JOIN_METHODS, WORD_BYTES
from kerbside.operators.conversion import read_converted
from kerbside.operators.dedupe import clean_rows
from kerbside.reports import suite
from kerbside.session import build_session, map_concurrently, tune_shuffle_partitions
from kerbside.sources.files import export_files, read_source
from kerbside.sources.storage import FileSystem
from kerbside.sources.warehouse import SchemaChangeError, TableNotFoundError, Warehouse
from kerbside.streaming import air as air_streams
from kerbside.streaming import trips as trip_streams
from kerbside.streaming.runner import AVAILABLE_NOW, TriggerConfig
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER, WIDE_TRIPS, ZONES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CliContext:
    """The warehouse, source specs and update specs shared by all CLI commands."""

    warehouse: Warehouse
    sources: dict[str, TableSpec]
    updates: dict[str, TableSpec]

    def source(self, name: str) -> TableSpec:
        return _get_table_spec(self.sources, name)

    def update(self, name: str) -> TableSpec:
        return _get_table_spec(self.updates, name)

    def named_sources(self, names: Sequence[str]) -> list[TableSpec]:
        """Return the source specs for the given tables, or for all tables if ``names`` is empty."""
        return [self.source(name) for name in names or self.sources]

    def largest_input_bytes(self) -> int:
        """Estimate the size in bytes of the largest landing directory or stored base table."""
        specs = [*self.sources.values(), *self.updates.values()]
        source_sizes = [
            FileSystem(self.warehouse.spark, spec.source).size(spec.source)
            for spec in specs
        ]
        commits = [
            table.commit()
            for table in map(self.warehouse.table, self.sources)
            if table.exists()
        ]
        table_sizes = [
            commit.rows_after * len(commit.schema) * WORD_BYTES for commit in commits
        ]
        return max(source_sizes + table_sizes, default=0)


Options = argparse.Namespace
Command = Callable[[CliContext, Options], DataFrame | None]

STREAMS: dict[str, Callable[[CliContext, TriggerConfig], StreamingQuery]] = {
    "trip_updates": lambda site, trigger: trip_streams.stream_updates(
        site.warehouse, site.update(TRIPS), trigger
    ),
    "clean_trips": lambda site, trigger: trip_streams.stream_clean_trips(
        site.warehouse, site.source(TRIPS), trigger
    ),
    "enriched_trips": lambda site, trigger: trip_streams.stream_enriched_trips(
        site.warehouse, site.source(TRIPS), build.read_lookups(site.warehouse), trigger
    ),
    "hourly_demand": lambda site, trigger: trip_streams.stream_hourly_demand(
        site.warehouse, site.source(TRIPS), site.warehouse.read(ZONES), trigger
    ),
    "county_readings": lambda site, trigger: air_streams.stream_county_readings(
        site.warehouse, [site.source(AIR_QUALITY), site.update(AIR_QUALITY)], trigger
    ),
}

BENCHMARKS = {
    "layouts": tuning.benchmark_layouts,
    "county_layout": lambda warehouse, _: tuning.benchmark_county_layout(
        warehouse.read(TRIPS), warehouse.read(ZONES)
    ),
    "joins_and_cache": tuning.benchmark_joins_and_cache,
    "adaptive_execution": tuning.benchmark_adaptive_execution,
    "scan_and_shuffle": tuning.sweep_scan_and_shuffle,
}


def run_profile(site: CliContext, options: Options) -> DataFrame:
    """Profile a source's raw data before ingestion."""
    spec = site.source(options.table)
    return PROFILES[options.name](read_source(site.warehouse.spark, spec), spec)


def run_build(site: CliContext, _: Options) -> DataFrame:
    """Load, validate, clean and store all sources, then build the wide trip table."""
    return build.build_warehouse(site.warehouse, site.sources.values())


def run_ingest(site: CliContext, options: Options) -> DataFrame:
    """Ingest sources into typed tables without cleaning them."""
    specs = site.named_sources(options.tables)
    warehouse = site.warehouse
    map_concurrently(
        warehouse.spark,
        lambda spec: build.ingest_table(warehouse, spec, options.change_schema),
        specs,
    )
    return ledgers.commit_history(warehouse, [spec.name for spec in specs])


def run_validate(site: CliContext, options: Options) -> DataFrame:
    """Validate stored tables against their configurations."""
    return cleaning.validate_tables(site.warehouse, site.named_sources(options.tables))


def run_clean(site: CliContext, options: Options) -> DataFrame:
    """Remove invalid rows from stored tables and deduplicate by key."""
    specs = site.named_sources(options.tables)
    cleaning.clean_tables(site.warehouse, specs)
    return ledgers.commit_history(site.warehouse, [spec.name for spec in specs])


def run_quarantine(site: CliContext, options: Options) -> DataFrame:
    """Write a source's valid rows to its table and quarantine invalid rows with their rejection reasons."""
    spec = site.source(options.table)
    return cleaning.write_with_quarantine(
        site.warehouse, read_converted(site.warehouse.spark, spec), spec
    )


def run_enrich(site: CliContext, _: Options) -> DataFrame:
    """Clean the base tables as needed and rebuild the wide trip table from them."""
    updates.rebuild_wide_table(site.warehouse, site.sources.values())
    return ledgers.commit_history(site.warehouse, [WIDE_TRIPS])


def run_validate_updates(site: CliContext, options: Options) -> DataFrame:
    """Validate a table's update directory against the table's rules without loading it."""
    spec = site.update(options.table)
    return updates.validate_batch(read_converted(site.warehouse.spark, spec), spec)


def run_update(site: CliContext, options: Options) -> DataFrame:
    """Merge every update directory, record schema versions and log each load."""
    specs = site.updates.values()
    if options.rehearsal:
        specs = [
            batches.get_synthetic_batch_spec(site.warehouse, spec) for spec in specs
        ]
    return updates.run_update_cycle(site.warehouse, specs, options.only_valid)


def run_load_drops(site: CliContext, options: Options) -> DataFrame:
    """Merge a table's numbered batches (drop_no=N directories) in order, skipping those already loaded."""
    return updates.load_drops(site.warehouse, site.update(options.table))


def run_cycles(site: CliContext, _: Options) -> DataFrame:
    """For each new numbered batch, merge it, clean the tables, and refresh the wide table and data products."""
    return cycles.run_delivery_cycles(site.warehouse, site.updates.values())


def run_synthesize(site: CliContext, options: Options) -> None:
    """Generate synthetic update batches modelled on the sources, for 'update --rehearsal' to load."""
    for name, update_spec in site.updates.items():
        batch_dir = batches.write_synthetic_batch(
            site.warehouse, site.source(name), update_spec, options.seed
        )
        log.info("The rehearsal batch of %s is in %s", name, batch_dir)


def run_publish(site: CliContext, options: Options) -> DataFrame:
    """Rebuild the demand data products that are stale relative to the wide table."""
    return (products.publish_products if options.all else products.refresh_products)(
        site.warehouse
    )


def run_partition(site: CliContext, options: Options) -> None:
    """Write or drop a partitioned copy of the trips table."""
    (layouts.drop_copy if options.drop else layouts.store_copy)(
        site.warehouse, options.layout
    )


def run_ask(site: CliContext, options: Options) -> DataFrame:
    """Run a standard demand query against the base tables using the selected join strategy."""
    return suite.answer(
        build.read_base_tables(site.warehouse), options.question, options.join
    )


def run_report(site: CliContext, options: Options) -> DataFrame:
    """Run a predefined report on the trips or on the warehouse itself."""
    return REPORTS[options.name](site.warehouse)


def run_days(site: CliContext, options: Options) -> DataFrame:
    """Run a per-county report for a date range using the date-partitioned copy."""
    return layouts.report_date_range(
        site.warehouse, site.warehouse.read(ZONES), options.first, options.last
    )


def run_sql(site: CliContext, options: Options) -> DataFrame:
    """Run a Spark SQL query with every stored table registered as a view of the same name."""
    site.warehouse.register_views()
    return site.warehouse.spark.sql(options.query)


def run_history(site: CliContext, options: Options) -> DataFrame:
    """List a table's commits."""
    return site.warehouse.table(options.table).history().orderBy("table_version")


def run_features(site: CliContext, options: Options) -> DataFrame:
    """Rebuild the demand model's feature table from the wide table."""
    if not options.from_sources:
        return forecasting.get_or_build_feature_table(site.warehouse, rebuild=True)
    clean_dfs = [
        _clean_source(site, site.source(name)) for name in (TRIPS, ZONES, WEATHER)
    ]
    return forecasting.get_or_build_feature_table(
        site.warehouse,
        lambda: forecasting.features_from_sources(*clean_dfs),
        rebuild=True,
    )


def run_train(site: CliContext, options: Options) -> DataFrame:
    """Train and save the demand model, and report its error metrics. Reuses an existing feature table."""
    features_df = forecasting.get_or_build_feature_table(site.warehouse)
    settings = ForestSettings(num_trees=options.trees, max_depth=options.depth)
    return evaluate_predictions(
        forecasting.train_demand_model(site.warehouse, features_df, settings)
    )


def run_search(site: CliContext, options: Options) -> DataFrame:
    """Run a grid search over the demand model's tree count and depth, and compare error metrics."""
    return run_grid_search(
        split_features(forecasting.get_or_build_feature_table(site.warehouse)),
        options.trees,
        options.depths,
    )


def run_forecast(site: CliContext, _: Options) -> DataFrame:
    """Forecast trips per county for the hours in the weather update that are not yet in the warehouse."""
    warehouse = site.warehouse
    weather_updates_df = _clean_source(site, site.update(WEATHER))
    return forecasting.forecast_demand(
        warehouse, weather_updates_df, warehouse.read(WEATHER), warehouse.read(ZONES)
    )


def run_backtest(site: CliContext, _: Options) -> DataFrame:
    """Backtest the saved model on dates that are in the wide table but not in the model's feature table."""
    return forecasting.backtest_model(
        site.warehouse, forecasting.features_from_wide_table(site.warehouse)
    )


def run_stream(site: CliContext, options: Options) -> None:
    """Process files that have arrived since the stream last ran, or keep polling for new files."""
    STREAMS[options.name](
        site, TriggerConfig(options.files_per_batch, options.every)
    ).awaitTermination()


def run_fold(site: CliContext, _: Options) -> None:
    """Compact all readings ingested by the county_readings stream into their stored table."""
    air_streams.compact_county_readings(site.warehouse)


def run_benchmark(site: CliContext, options: Options) -> DataFrame:
    """Benchmark the standard queries under different layouts, join strategies or settings."""
    return BENCHMARKS[options.name](site.warehouse, options.runs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of the stored tables"
    )
    parser.add_argument(
        "--landing",
        default="",
        help="folder or URI under which the configured sources lie",
    )
    parser.add_argument(
        "--configs",
        type=Path,
        default=SHIPPED_CONFIGS,
        help="folder of table configurations",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="of the exported files",
    )
    parser.add_argument(
        "--files", type=int, help="how many files to export; by default one per task"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        return subparser

    profile = add_command("profile", run_profile)
    profile.add_argument("table")
    profile.add_argument("name", choices=PROFILES)
    add_command("build", run_build)
    ingest = add_command("ingest", run_ingest)
    ingest.add_argument(
        "--change-schema",
        action="store_true",
        help="accept other columns than the stored ones",
    )
    for command_parser in (
        ingest,
        add_command("validate", run_validate),
        add_command("clean", run_clean),
    ):
        command_parser.add_argument("tables", nargs="*", help="all if none is named")
    add_command("quarantine", run_quarantine).add_argument("table")
    add_command("enrich", run_enrich)

    add_command("validate-updates", run_validate_updates).add_argument("table")
    update = add_command("update", run_update)
    update.add_argument(
        "--only-valid",
        action="store_true",
        help="leave out rows that break a cleaning rule",
    )
    update.add_argument(
        "--rehearsal",
        action="store_true",
        help="load the synthesized batches, not the deliveries",
    )
    add_command("load-drops", run_load_drops).add_argument("table")
    add_command("cycles", run_cycles)
    add_command("synthesize", run_synthesize).add_argument(
        "--seed", type=int, default=DEFAULT_SEED
    )

    add_command("publish", run_publish).add_argument(
        "--all", action="store_true", help="rebuild fresh products too"
    )
    partition = add_command("partition", run_partition)
    partition.add_argument("layout", choices=layouts.PARTITIONED_LAYOUTS)
    partition.add_argument("--drop", action="store_true")

    ask = add_command("ask", run_ask)
    ask.add_argument("question", choices=suite.QUERY_NAMES)
    ask.add_argument("--join", choices=JOIN_METHODS, help="by default Spark decides")
    add_command("report", run_report).add_argument("name", choices=REPORTS)
    days = add_command("days", run_days)
    days.add_argument("first", type=date.fromisoformat)
    days.add_argument("last", type=date.fromisoformat)
    add_command("sql", run_sql).add_argument("query")
    add_command("history", run_history).add_argument("table")

    add_command("features", run_features).add_argument(
        "--from-sources", action="store_true", help="read the sources instead"
    )
    train = add_command("train", run_train)
    train.add_argument("--trees", type=int, default=DEFAULT_FOREST.num_trees)
    train.add_argument("--depth", type=int, default=DEFAULT_FOREST.max_depth)
    search = add_command("search", run_search)
    search.add_argument("--trees", type=int, nargs="+", default=TREE_COUNTS)
    search.add_argument("--depths", type=int, nargs="+", default=DEPTHS)
    add_command("forecast", run_forecast)
    add_command("backtest", run_backtest)

    stream = add_command("stream", run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often: '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )
    add_command("fold", run_fold)
    benchmark = add_command("benchmark", run_benchmark)
    benchmark.add_argument("name", choices=BENCHMARKS)
    benchmark.add_argument("--runs", type=int, default=tuning.RUNS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    site = CliContext(
        Warehouse(build_session(), options.warehouse),
        table_specs(options.landing, options.configs),
        update_specs(options.landing, options.configs),
    )
    tune_shuffle_partitions(site.warehouse.spark, site.largest_input_bytes)
    start_time = time.perf_counter()
    try:
        result = options.run(site, options)
    except (
        TableNotFoundError,
        ModelNotFoundError,
        SchemaChangeError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"kerbside {options.command}: {error}") from error
    if result is not None and options.export:
        export_files(result, options.export, options.format, files=options.files)
    elif result is not None:
        result.show(options.show, truncate=False)
    log.info("%s took %.1f seconds", options.command, time.perf_counter() - start_time)


def _get_table_spec(specs: dict[str, TableSpec], name: str) -> TableSpec:
    if name not in specs:
        raise TableNotFoundError(
            f"{name} is not among the configured tables: {', '.join(specs)}"
        )
    return specs[name]


def _clean_source(site: CliContext, spec: TableSpec) -> DataFrame:
    return clean_rows(read_converted(site.warehouse.spark, spec), spec)
