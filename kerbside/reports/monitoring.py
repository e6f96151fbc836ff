"""Reports on the load logs and commit histories of one or more warehouses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.broadcast import broadcast_if_small
from kerbside.session import materialize

VERSIONS_PER_BLOCK = 16_384


def load_failures_per_table(runs: DataFrame) -> DataFrame:
    """Count loads with validation failures per table, sorted by count descending."""
    return (
        runs.filter("validation_failures > 0")
        .groupBy("table_name")
        .agg(F.count("*").alias("failure_count"))
        .orderBy(F.desc("failure_count"))
    )


def load_seconds_per_table(runs: DataFrame) -> DataFrame:
    """Compute the mean load duration per table, slowest first. Each duration is truncated to whole seconds."""
    duration_seconds = F.expr(
        "(execution_end_time - execution_start_time) DIV INTERVAL 1 SECOND"
    )
    return (
        runs.groupBy("table_name")
        .agg(F.avg(duration_seconds).alias("average_execution_time"))
        .orderBy(F.desc("average_execution_time"))
    )


def unlogged_changes(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each table's commits since its last logged load, including the rows deleted by cleaning."""
    logged = broadcast_if_small(
        runs.groupBy("table_name").agg(
            F.max("table_version").alias("last_logged_version")
        )
    )
    is_unlogged = F.expr("table_version > last_logged_version")
    deleted_rows = F.when(
        is_unlogged & F.expr("operation_name = 'DELETE'"),
        F.col("operation_metrics.deleted_rows"),
    )
    return (
        commits.join(logged, "table_name", "left")
        .fillna({"last_logged_version": -1})
        .groupBy("table_name")
        .agg(
            F.max("table_version").alias("current_version"),
            F.max("last_logged_version").alias("last_logged_version"),
            F.bool_or(is_unlogged).alias("needs_log"),
            F.count_if(is_unlogged).alias("unlogged_commits"),
            F.zeroifnull(F.sum(deleted_rows)).alias("deleted_rows"),
            F.zeroifnull(
                F.max_by("operation_metrics.inserted_rows", "table_version")
            ).alias("last_inserted_rows"),
        )
    )


def schema_versions(
    commits: DataFrame, versions_per_block: int = VERSIONS_PER_BLOCK
) -> DataFrame:
    """Rebuild a schema registry from each table's first commit and every commit that changed its schema.

    Commits may be heavily skewed towards one table, so no window spans a table's full history. Changes are detected
    and numbered within blocks of versions, then offset using a second window over one summary row per block.
    If version numbers are sparse, increase ``versions_per_block`` proportionally.
    """
    block_keys = ["table_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("table_version")
    changes = materialize(
        commits.select(
            "table_name",
            "table_version",
            F.sha2("schema_json", 256).alias("schema_hash"),
            F.col("committed_at").alias("created_at"),
            F.floor(F.col("table_version") / versions_per_block).alias("block"),
        )
        .withColumn("previous_hash", F.lag("schema_hash").over(block_window))
        .filter("schema_hash IS DISTINCT FROM previous_hash")
        .withColumn("place", F.row_number().over(block_window) - 1)
        .drop("previous_hash")
    )

    # A block's first commit is not a schema change if the previous block ended with the same schema.
    table_window = Window.partitionBy("table_name").orderBy("block")
    matches_previous_block = F.equal_null(
        "first_hash", F.lag("last_hash").over(table_window)
    )
    change_count = F.expr("changes - false_starts")
    block_summaries = (
        changes.groupBy(*block_keys)
        .agg(
            F.count("*").alias("changes"),
            F.min_by("schema_hash", "place").alias("first_hash"),
            F.max_by("schema_hash", "place").alias("last_hash"),
        )
        .withColumn("false_starts", matches_previous_block.cast("int"))
        .withColumn(
            "earlier_changes", F.sum(change_count).over(table_window) - change_count
        )
    )
    return (
        changes.join(block_summaries, block_keys)
        .filter("place >= false_starts")
        .selectExpr(
            "table_name",
            "earlier_changes + place - false_starts AS schema_version",
            "table_version",
            "schema_hash",
            "created_at",
        )
    )
