"""Write streaming micro-batches to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.config import TableSpec
from kerbside.operators.conversion import convert, with_pushdown_barrier
from kerbside.sources.files import read_source_stream
from kerbside.sources.warehouse import Table, Values

# Partition column for tables created by streaming jobs.
MONTH = "month_start"


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings. Without an ``interval`` (e.g. '1 minute'), process available data and stop."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays if the stream stops before checkpointing it.

    Committing ``receipt`` (the stream and batch IDs) along with the rows lets each table detect replays.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> Values:
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        last_batch_id = table.commit().properties.get(self.stream, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.name} is ahead of {self.stream}: the stream's progress folder was lost"
            )
        return last_batch_id == self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, "stream", properties=self.receipt)


def read_converted_stream(
    spark: SparkSession, spec: TableSpec, trigger: TriggerConfig
) -> DataFrame:
    """Read the spec's source files as a stream and apply its conversions."""
    df = convert(read_source_stream(spark, spec, trigger.files_per_batch), spec)
    return with_pushdown_barrier(df) if spec.format == "csv" else df


def start_stream(
    name: str,
    df: DataFrame,
    target: Table,
    process_batch: Callable[[MicroBatch], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start the stream, or resume it from the checkpoint stored under the location of ``target``.

    The checkpoint is tied to the target's origin version, so replacing the table reprocesses all files.
    """
    stream_id = f"{name}-since-{target.commit().origin_version}"
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(batch_df, stream_id, batch_id)
            )
        )
        .option("checkpointLocation", f"{target.location}/streams/{stream_id}")
        .trigger(**trigger_options)
        .start()
    )
