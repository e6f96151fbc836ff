"""Check that every plan with reference SQL returns the same result on sample, edge-case and empty datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside import plans
from tests.compare import assert_same_table, run_sql

MAX_CONCURRENT_PLANS = 5


def find_plans_with_sql():
    """Yield ``(plan, sql)`` for each plan ``name`` whose sibling ``_sql`` module defines ``NAME_SQL``."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            for name, plan in vars(
                importlib.import_module(module_info.name.removesuffix("_sql"))
            ).items():
                if f"{name.upper()}_SQL" in statements:
                    yield plan, statements[f"{name.upper()}_SQL"]


SQL_BY_PLAN = dict(find_plans_with_sql())


@pytest.fixture(scope="module")
def archives(spark, sample_dir, odd_dir, empty_dir):
    """Map each archive name to its Spark session and data directory.

    The edge-case data is read in a time zone with DST and a half-hour offset, which must not affect results.
    """
    st_johns_spark = spark.newSession()
    st_johns_spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return {
        "sample": (spark, sample_dir),
        "odd": (st_johns_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, archives):
    """Yield futures for the selected test cases, run concurrently because one small plan barely uses a core."""

    def run_plan(plan, archive):
        return plan(*archives[archive]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (case["plan"], case["archive"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_its_sql(results, archives, plan, archive):
    _, data_dir = archives[archive]
    assert_same_table(
        results[plan, archive].result(), run_sql(data_dir, SQL_BY_PLAN[plan])
    )
