"""Deterministic sampling and train/test splits. Both avoid a shuffle and are stable across task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import DEFAULT_SEED, uniform


def sample_file_rows(
    scan_df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``.

    Sampling is keyed on the source file and row index, so duplicate rows are sampled independently and the
    result does not depend on the split size or the number of executors.
    """
    row_id_cols = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return scan_df.filter(uniform(seed, "sample", *row_id_cols) < fraction)


def split_train_test(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'). A key's assignment is stable as other rows are added or removed."""
    return df.withColumn(
        "split",
        F.when(uniform(seed, "split", *keys) < test_fraction, "test").otherwise(
            "train"
        ),
    )
