"""Test session helpers: shared scratch storage, shuffle tuning, config restoration and concurrency."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbside.session import (
    CHECKPOINT_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    materialize,
    map_concurrently,
    scratch_folder,
    session_settings,
    shared_folder,
    tune_shuffle_partitions,
)


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING)
    first_dir = scratch_folder(spark, "work")
    second_dir = scratch_folder(spark, "work")
    assert first_dir != second_dir
    assert Path(first_dir).is_relative_to(shared_dir)
    materialized_df = materialize(spark.range(5))
    assert list(Path(shared_dir).glob("*/rdd-*/part-*"))
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(fake_spark)


@pytest.mark.parametrize(
    ("input_bytes", "width"), [(0, 3), (2**40, 8_192), (100 * 2**40, 200_000)]
)
def test_shuffle_partitions_scale_with_input_unless_already_set(
    spark, input_bytes, width
):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    tune_shuffle_partitions(session, lambda: input_bytes)
    tune_shuffle_partitions(session, lambda: 2**35)
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == str(width)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
