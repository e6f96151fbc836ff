"""End-to-end CLI tests against source files in a landing directory."""

import itertools

import pytest

from kerbside.catalogue import PROFILES, REPORTS
from kerbside.cli import CliContext, main
from kerbside.config import table_specs, update_specs
from kerbside.plans import (
    loading_sql,
    modelling_sql,
    publishing_sql,
    reporting_sql,
    storing_sql,
    updating_sql,
)
from kerbside.plans.archive import DROP_NO, UPDATES
from kerbside.plans.streaming_sql import STREAM_COUNTY_AIR_READINGS_SQL
from kerbside.sources.files import export_files
from tests.compare import assert_matches_sql

REPORT_SQL = {
    **{name: getattr(reporting_sql, f"{name.upper()}_SQL", None) for name in REPORTS},
    "weather_impact_demand": publishing_sql.WEATHER_IMPACT_DEMAND_SQL,
    "wide_table_suite": reporting_sql.WIDE_TABLE_QUERY_SUITE_SQL,
    "base_table_suite": reporting_sql.DEMAND_QUERY_SUITE_SQL,
    "reconciliation": loading_sql.RECONCILE_WIDE_TABLE_SQL,
    "layout_answers": storing_sql.REPORTS_ACROSS_LAYOUTS_SQL,
}


@pytest.fixture(scope="module")
def new_site(spark, odd, tmp_path_factory):
    """Return a factory for CLI runners. Each runner uses a new warehouse and returns the command's exported result."""
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    for name, spec in table_specs(landing_dir).items():
        export_files(odd.raw(name), spec.source, spec.format)
    for name, spec in update_specs(landing_dir).items():
        export_files(
            odd.read(UPDATES[name]), spec.source, spec.format, partition_by=[DROP_NO]
        )

    def create_runner():
        root = tmp_path_factory.mktemp("site")
        run_ids = itertools.count()

        def run(*command):
            export_path = root / f"result-{next(run_ids)}"
            main(
                [
                    f"--warehouse={root}",
                    f"--landing={landing_dir}",
                    f"--export={export_path}",
                    "--format=parquet",
                    *command,
                ]
            )
            return (
                spark.read.parquet(str(export_path)) if export_path.exists() else None
            )

        return run

    return create_runner


@pytest.fixture(scope="module")
def built(new_site):
    run = new_site()
    for command in (
        ["build"],
        ["partition", "by_date"],
        ["partition", "by_county"],
        ["features"],
    ):
        run(*command)
    return run


def test_pipeline_from_initial_load_to_product_refresh(new_site, odd_dir):
    run = new_site()
    run("ingest")
    assert_matches_sql(run("validate"), odd_dir, loading_sql.VALIDATE_TABLES_SQL)
    assert_matches_sql(
        run("quarantine", "taxi_trips"), odd_dir, loading_sql.QUARANTINE_TRIPS_SQL
    )
    run("clean")
    run("enrich")
    assert_matches_sql(
        run("publish", "--all"), odd_dir, publishing_sql.PUBLISH_PRODUCTS_SQL
    )

    assert run("validate-updates", "weather").filter("violations > 0").count() == 2
    assert run("update").count() == run("report", "load_failures").count() == 3
    assert {row.action for row in run("publish").collect()} == {"skipped"}
    run("enrich")
    assert {row.action for row in run("publish").collect()} == {"rebuilt"}
    wide_df = run("sql", "SELECT * FROM integrated_taxi_trips")
    assert_matches_sql(wide_df, odd_dir, updating_sql.REBUILD_WIDE_AFTER_UPDATES_SQL)
    assert [row.operation for row in run("history", "weather").collect()] == [
        "ingest",
        "clean",
        "merge",
        "clean",
    ]


def test_rehearsal_flag_loads_synthetic_batches_and_evolves_schemas(new_site):
    run = new_site()
    run("ingest")
    run("synthesize")
    schema_versions = {
        load.table_name: load.schema_version
        for load in run("update", "--rehearsal").collect()
    }
    assert schema_versions == {"taxi_trips": 0, "weather": 1, "air_quality": 1}
    assert sorted(
        entry.drop_no for entry in run("load-drops", "air_quality").collect()
    ) == [1, 4]


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_and_matches_reference_sql_if_defined(built, odd_dir, name):
    report = built("report", name)
    assert report is not None
    if REPORT_SQL[name]:
        assert_matches_sql(report, odd_dir, REPORT_SQL[name])


@pytest.mark.parametrize("table", ["taxi_trips", "air_quality"])
@pytest.mark.parametrize("name", PROFILES)
def test_profile_supports_parquet_and_csv_sources(new_site, name, table):
    assert not new_site()("profile", table, name).isEmpty()


def test_date_range_report_matches_reference_sql(built, odd_dir):
    assert_matches_sql(
        built("days", "2024-03-04", "2024-03-10"),
        odd_dir,
        storing_sql.DATE_RANGE_REPORT_SQL,
    )


def test_pipeline_from_features_to_forecast(built, odd_dir):
    assert_matches_sql(
        built("features", "--from-sources"), odd_dir, modelling_sql.DEMAND_FEATURES_SQL
    )
    with pytest.raises(SystemExit, match="There is no demand model"):
        built("forecast")
    assert built("search", "--trees", "2", "--depths", "1", "2").count() == 2
    assert {
        row.split for row in built("train", "--trees", "2", "--depth", "2").collect()
    } == {"train", "test"}
    assert built("forecast").select("datetime").distinct().count() == 2
    assert built("backtest").isEmpty()


@pytest.mark.parametrize("join", ["broadcast", "shuffle"])
def test_query_result_is_independent_of_join_strategy(built, odd_dir, join):
    assert_matches_sql(
        built("ask", "wet_dry_trips", "--join", join),
        odd_dir,
        reporting_sql.WET_DRY_TRIPS_SQL,
    )


def test_stream_ingests_each_file_exactly_once(built, odd_dir):
    for _ in range(2):
        built("stream", "county_readings")
    built("fold")
    readings_df = built("sql", "SELECT * FROM county_air_readings")
    assert_matches_sql(readings_df, odd_dir, STREAM_COUNTY_AIR_READINGS_SQL)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["ingest", "ferries"], "not among the configured tables"),
        (["report", "month_trips"], "There is no table integrated_taxi_trips"),
        (["history", "ferries"], "never been a table"),
        (["report", "storage"], "has no tables"),
        (["update", "--rehearsal"], "Nothing has been saved"),
    ],
)
def test_failed_command_exits_with_error_message(warehouse, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["--warehouse", warehouse.root, *command])


def test_largest_input_bytes_is_max_of_source_and_table_sizes(
    spark, warehouse, tmp_path
):
    context = CliContext(
        warehouse, table_specs(str(tmp_path)), update_specs(str(tmp_path))
    )
    assert context.largest_input_bytes() == 0
    (tmp_path / "weather/2024").mkdir(parents=True)
    (tmp_path / "weather/2024/may.csv").write_text("x" * 500)
    assert context.largest_input_bytes() == 500
    warehouse.table("taxi_trips").replace(spark.range(100))
    assert context.largest_input_bytes() == 800


def test_prints_result_when_not_exported(warehouse, capsys):
    main(["--warehouse", warehouse.root, "sql", "SELECT 6 * 7 AS answer"])
    assert "|42    |" in capsys.readouterr().out
