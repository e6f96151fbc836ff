"""Shared fixtures for the Spark session, archives and warehouses."""

import itertools
import os
from contextlib import contextmanager

import pytest

from kerbside.plans.archive import Archive
from kerbside.session import CHECKPOINT_SETTING, build_session, session_settings
from kerbside.sources.storage import VersionLog
from kerbside.sources.warehouse import Warehouse
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            # The tests run thousands of jobs too short to benefit from the optimizing JIT or per-session class loaders.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    return odd_rows.write_archive(
        tmp_path_factory.mktemp("odd"), sample_dir, odd_rows.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return odd_rows.write_archive(
        tmp_path_factory.mktemp("empty"), sample_dir, dict.fromkeys(odd_rows.TABLES, ())
    )


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Archive(spark, sample_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Archive(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stopped_after(monkeypatch):
    """``with stopped_after(commits=n)`` injects a failure after n commits and asserts that the job raises it."""
    original_add = VersionLog.add

    @contextmanager
    def fail_after(commits):
        attempts = itertools.count(1)

        def failing_add(log, version, record):
            attempt = next(attempts)
            if attempt <= commits:
                original_add(log, version, record)
            if attempt >= commits:
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(VersionLog, "add", failing_add)
            yield

    return fail_after
