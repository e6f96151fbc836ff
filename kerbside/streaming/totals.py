"""Incrementally maintain an aggregate table from partial results (parts) that a stream appends to another table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.warehouse import Table

PART_NO = "part_no"
COMPACTED_THROUGH = "folded_through"


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate that tracks the last compacted part number, so a crash between the two writes loses no data.

    ``combine`` merges the existing aggregate with new parts.
    """

    table: Table
    parts: Table
    combine: Callable[[DataFrame, DataFrame], DataFrame]

    @staticmethod
    def numbered(df: DataFrame, part_number: int) -> DataFrame:
        return df.withColumn(PART_NO, F.lit(part_number).cast("bigint"))

    def as_next_part(self, df: DataFrame) -> DataFrame:
        return self.numbered(df, self.parts.commit().table_version + 1)

    def current(self) -> DataFrame:
        """Return the aggregate including pending parts. Parquet statistics let the scan skip compacted parts."""
        pending_df = self.parts.read().filter(F.col(PART_NO) > self._folded_through())
        return self.combine(self.table.read(), pending_df.drop(PART_NO))

    def fold(self) -> None:
        latest_commit = self.parts.commit()
        if (
            latest_commit.rows_after
            and latest_commit.table_version > self._folded_through()
        ):
            self.table.rewrite(
                lambda _: self.current(),
                "fold",
                {COMPACTED_THROUGH: latest_commit.table_version},
            )

    def _folded_through(self) -> int:
        return self.table.commit().properties.get(COMPACTED_THROUGH, -1)
