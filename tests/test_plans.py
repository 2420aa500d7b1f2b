"""Compare each plan that has reference SQL against it on realistic, edge-case and empty tables."""

import importlib
import importlib.util
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from martflow.plans import all_plans
from martflow.session import create_workspace
from martflow.sinks.warehouse import Warehouse
from tests.compare import assert_tables_equal, run_sql

# Each dataset uses a different partition grain.
GRAINS = {"city_tables": "year", "awkward_tables": "day", "empty_tables": "month"}

# JSON string columns, where differences in whitespace and escaping are ignored.
JSON_COLUMNS = {
    "paged_extract": ["payload"],
    "page_files_ingest": ["raw"],
    "final_failure_alerts": ["alert_json"],
}

# These plans publish the same table names to the shared session catalog, so they run serially.
PUBLISHING_PLANS = {
    "configured_ingest",
    "configured_staging",
    "service_source_list",
    "signal_driven_refresh",
    "warehouse_build",
}


def get_reference_sql(plan):
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), plan.__name__.upper(), None
        )
    return None


PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module", params=GRAINS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently; on small tables one leaves most cores idle."""
    tables = request.getfixturevalue(request.param)
    catalog_lock = Lock()

    def compare_with_sql(name):
        expected = run_sql(get_reference_sql(PLANS_WITH_SQL[name]), tables)
        options = {}
        if "warehouse" in inspect.signature(PLANS_WITH_SQL[name]).parameters:
            options["warehouse"] = Warehouse(
                create_workspace(spark), GRAINS[request.param]
            )
        with catalog_lock if name in PUBLISHING_PLANS else nullcontext():
            result = PLANS_WITH_SQL[name](spark, tables, **options)
        assert_tables_equal(result, expected, JSON_COLUMNS.get(name, ()))

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    plan_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_plans_with_dedicated_tests_lack_reference_sql():
    assert all_plans().keys() - PLANS_WITH_SQL.keys() == {
        "approx_complaints_daily",
        "approx_feed_key_counts",
        "reconciliation_sample",
        "overdue_risk_model",
        "resolution_time_model",
    }
