"""Track the source files that each table has ingested, so that every file is loaded exactly once.

Files are identified by path and size: a new modification time is ignored, but a file rewritten with a different size
counts as new. A load records its files in the file log, merges them, and then marks itself as finished. The merge
commit includes the load number, so an interrupted load can be either completed or rolled back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.jobs.ledgers import append_records, get_or_create_audit_table
from kerbside.sources.files import list_files
from kerbside.sources.storage import FileSystem
from kerbside.sources.warehouse import Values, Warehouse

FILE_LOG_SCHEMA = "path string, length bigint, table_origin bigint, load_no bigint"


class ProcessedFileLog:
    """Log of the files loaded into a table. A rebuild from source discards their rows, so they count as new again."""

    def __init__(self, warehouse: Warehouse, table_name: str) -> None:
        self._table = warehouse.table(table_name)
        self._origin = self._table.commit().origin_version
        self._ledger = get_or_create_audit_table(
            warehouse, f"{table_name}_files", FILE_LOG_SCHEMA
        )
        self._recover()

    def unloaded(self, source: str) -> DataFrame:
        """Return the path and length of each unprocessed file in a folder or glob."""
        spark = self._table.spark
        files_df = list_files(
            spark, [source] if FileSystem(spark, source).matches(source) else []
        )
        if not self._ledger.is_empty():
            processed_df = self._ledger.read().filter(
                F.col("table_origin") == self._origin
            )
            files_df = files_df.join(processed_df, ["path", "length"], "left_anti")
        return files_df.select("path", "length")

    def begin(self, source: str, metadata: Values) -> list[str]:
        """Start a load of the unprocessed files and return their paths. Nothing is recorded if there are none."""
        files = sorted(self.unloaded(source).collect())
        if files:
            load_key = {
                "table_origin": self._origin,
                "load_no": self._ledger.commit().table_version + 1,
            }
            active_load = {
                **metadata,
                **load_key,
                "after_version": self._table.commit().table_version,
            }
            append_records(
                self._ledger,
                [{**file.asDict(), **load_key} for file in files],
                {"running": active_load},
            )
        return [file.path for file in files]

    @property
    def receipt(self) -> Values:
        """The commit properties that link a merge to the active load."""
        return {"load_no": self._state("running")["load_no"]}

    def finish(
        self, processed_records: int, inserted_records: int, rows_after: int
    ) -> None:
        counts = {
            "processed_records": processed_records,
            "inserted_records": inserted_records,
        }
        self._ledger.note(
            {
                "running": None,
                "finished": {
                    **self._state("running"),
                    **counts,
                    "rows_after": rows_after,
                },
            }
        )

    @property
    def last_load(self) -> Values:
        """The metadata, load number and row counts of the last completed load; empty if there is none."""
        return self._state("finished")

    def _state(self, name: str) -> Values:
        return self._ledger.commit().properties.get(name) or {}

    def _recover(self) -> None:
        if not (active_load := self._state("running")):
            return
        commits = self._table.commits_after(active_load["after_version"])
        if merge := next(
            (
                commit
                for commit in commits
                if commit.properties.get("load_no") == active_load["load_no"]
            ),
            None,
        ):
            self.finish(merge.metrics["batch_rows"], merge.rows_added, merge.rows_after)
        else:
            is_earlier_load = F.col("load_no") != active_load["load_no"]
            self._ledger.rewrite(
                lambda df: df.filter(is_earlier_load), "take_back", {"running": None}
            )
