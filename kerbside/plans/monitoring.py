"""Monitoring reports over the archived load logs and commit histories of multiple warehouses."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.archive import Archive
from kerbside.reports import monitoring, schemas

LOAD_RUNS = "load_runs"
TABLE_COMMITS = "table_commits"


def load_failures_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads with validation failures per table."""
    return monitoring.load_failures_per_table(Archive(spark, data_dir).read(LOAD_RUNS))


def load_seconds_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean load duration per table, in seconds."""
    return monitoring.load_seconds_per_table(Archive(spark, data_dir).read(LOAD_RUNS))


def schema_versions_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the schema registry from the commit history."""
    return monitoring.schema_versions(Archive(spark, data_dir).read(TABLE_COMMITS))


def schema_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns each commit added, removed or retyped, to distinguish additive from breaking changes."""
    return schemas.column_changes(Archive(spark, data_dir).read(TABLE_COMMITS))


def unlogged_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's commits and rows deleted by cleaning since its last logged load."""
    archive = Archive(spark, data_dir)
    return monitoring.unlogged_changes(
        archive.read(TABLE_COMMITS), archive.read(LOAD_RUNS)
    )
