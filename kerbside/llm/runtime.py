"""Helpers for corpus operators to run vectorised code on executors and materialise intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import kerbside
from kerbside.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    pack_integers,
    runs,
    unpack_integers,
)
from kerbside.operators.broadcast import broadcast_if_small
from kerbside.session import scratch_folder, session_settings
from kerbside.sources.storage import FileSystem

# Vectorised code needs about 20x the input text size in memory, so batches are processed in slices.
SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
COUNTERS_PER_ROW = 2**13
BROADCAST_KEY_BYTES = 16 * 2**20
PACKAGE_ARCHIVE = "kerbside-code.zip"

STORE_SETTINGS = {
    # Free disk space: shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, where they survive executor loss, and read them back.

    Besides truncating the lineage, this lets adaptive query execution split skewed keys in a join with an
    aggregate, which it cannot do while both share one shuffle.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    write_table(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def write_table(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet to ``folder``, failing if it already exists."""
    with session_settings(rows.sparkSession, STORE_SETTINGS):
        rows.write.parquet(folder, compression="zstd")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key(docs: DataFrame) -> Column:
    """Return a hash key that distinguishes documents even with null or duplicate ids.

    Rows with the same id and text share a key.
    """
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys`` on ``row_key``, broadcasting small key sets to avoid shuffling text."""
    keys = broadcast_if_small(keys.select("key"), BROADCAST_KEY_BYTES)
    return docs.join(keys, row_key(docs) == keys["key"], how)


def make_text_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` to size-bounded slices of a text column and any extra columns.

    ``compute`` is broadcast along with its model, so each worker loads it once and reuses it across tasks.
    """
    prepare_workers(spark)
    broadcast_compute = spark.sparkContext.broadcast(compute)

    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _raise_mmap_threshold()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(columns[0]):
                yield broadcast_compute.value(
                    *(column[row_slice] for column in columns)
                )

    return F.arrow_udf(process_slices, result_type)


def map_arrow_slices(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing each batch to bound the size of its ``text`` column."""
    prepare_workers(docs.sparkSession)

    def process_slices(batches):
        _raise_mmap_threshold()
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        )

    return docs.mapInArrow(process_slices, schema)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return row slices holding roughly ``SLICE_BYTES`` of text or id lists each. Rows are never split."""
    sizes = (
        8 * list_lengths(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts).fill_null(0).to_numpy()
    )
    offsets = lengths_to_offsets(sizes)[:-1]
    starts, _ = runs(offsets // SLICE_BYTES)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def aggregate_counters(
    docs: DataFrame, count: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Aggregate all texts into an array of ``size`` counters, which ``count`` updates in place.

    Each task computes partial counts and Spark sums them row by row, so the driver collects a single table
    regardless of the number of tasks.
    """
    shape = (-(-size // COUNTERS_PER_ROW), COUNTERS_PER_ROW)

    def count_partition(batches):
        table = np.zeros(shape, np.int64)
        for batch in batches:
            count(table.ravel()[:size], batch["text"])
        yield from (
            _encode_counter_row(row, counters)
            for row, counters in enumerate(table)
            if counters.any()
        )

    schema = "row long, counters binary"
    totals = (
        map_arrow_slices(docs.select("text"), count_partition, schema)
        .groupBy("row")
        .applyInArrow(_sum_counters, schema)
    )
    table = np.zeros(shape, np.int64)
    for row, counters in totals.collect():
        table[row] = _decode_counters(counters)
    return table.ravel()[:size]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of each batch, so the 64 MB default uses more memory for no benefit.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors once, unless it was imported from an archive."""
    sc = spark.sparkContext
    package_dir = Path(kerbside.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = scratch_folder(spark, PACKAGE_ARCHIVE)
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)


def _encode_counter_row(row: int, counters: np.ndarray) -> pa.RecordBatch:
    """Pack a row of counters with zigzag encoding, so that small values of either sign take few bytes."""
    return pa.record_batch(
        {
            "row": [row],
            "counters": pack_integers(
                counters << 1 ^ counters >> 63, [COUNTERS_PER_ROW]
            ),
        }
    )


def _decode_counters(packed: bytes) -> np.ndarray:
    zigzag = unpack_integers(pa.array([bytes(packed)]), [COUNTERS_PER_ROW]).view(
        np.int64
    )
    return zigzag >> 1 ^ -(zigzag & 1)


def _sum_counters(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        packed for batch in batches for packed in batch["counters"].to_pylist()
    )
    yield _encode_counter_row(
        key[0].as_py(), sum(map(_decode_counters, partial_counts))
    )


def _raise_mmap_threshold() -> None:
    """Raise glibc's dynamic mmap threshold by allocating and freeing a large block.

    Smaller allocations then reuse heap memory instead of mapping new pages. This halves the runtime of vectorised
    code with many temporaries and has no effect on other allocators.
    """
    np.empty(30 * 2**20, np.uint8)
