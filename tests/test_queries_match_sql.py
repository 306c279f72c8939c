"""Tests that compare each query with its DuckDB reference SQL on sample, edge-case and empty tables.

The edge cases run in a session with a large UTC offset and very low size thresholds, so the comparison exercises
the large-input strategies. The physical plan of every DataFrame a query materializes or returns is also checked.
"""

import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from shelfwatch import settings
from shelfwatch.queries.catalog import all_queries
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()
QUERY_NAME = "spark.shelfwatch.test.queryName"

# Queries with no SQL equivalent, mapped to their unique key columns. Their values are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_products": ["category", "month_start"],
    "approx_weekly_median": ["category", "week_start"],
    "approx_yearly_quantiles": ["category", "year"],
    "cluster_price_trajectories": ["category"],
    "fixed_effects_price_index": ["category", "month_start"],
    "forecast_category_prices": ["category", "week_start"],
    "impute_missing_prices": ["product_id", "merchant", "price_date"],
    "pack_sizes": ["product_name"],
    "predict_product_category": ["product_id"],
    "price_level_shifts": ["category", "first_week"],
    "relaunched_products": ["product_id"],
    "shrinking_packs": ["product_id", "change_date"],
    "unit_price_medians": ["category", "week_start", "base_unit"],
}

# Only these queries run Python on the executors, to solve a linear system or a dynamic program per category.
SOLVED_WITH_NUMPY = ("fixed_effects_price_index", "price_level_shifts")

LARGE_INPUT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    settings.BROADCAST_BYTES.name: "0",
    settings.SMALL_INPUT_BYTES_PER_CORE.name: "0",
    settings.MEDIAN_UNCHECKED_BYTES.name: "0",
    settings.MEDIAN_GROUP_VALUES.name: "12",
    settings.WINDOW_GROUP_ROWS.name: "10",
    settings.SLICE_PRODUCTS.name: "2",
    settings.TABLE_BUCKETS.name: "3",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def plans(spark):
    """Capture the physical plan of every written, checkpointed or collected DataFrame, keyed by query name."""
    captured_plans = defaultdict(list)

    def with_plan_capture(method, df_arg_index):
        def wrapper(*args):
            df = args[df_arg_index]
            plan = df._jdf.queryExecution().executedPlan().toString()
            captured_plans[df.sparkSession.conf.get(QUERY_NAME, None)].append(plan)
            return method(*args)

        return wrapper

    df_class = type(spark.range(1))
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name, df_arg_index in (
            (df_class, "checkpoint", 0),
            (df_class, "toArrow", 0),
            (DataFrameWriter, "__init__", 1),
        ):
            patch.setattr(
                cls,
                method_name,
                with_plan_capture(getattr(cls, method_name), df_arg_index),
            )
        yield captured_plans


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(request, spark, data_root, tmp_path_factory, plans):
    """Submit the selected queries to a shared thread pool and yield the data directory and futures by query name."""
    if request.param == "sample":
        data_dir = data_root / "sf0.001"
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), **tables)

    def run_query(name: str):
        session = spark.newSession()
        session.conf.set(QUERY_NAME, name)
        for setting, value in (
            LARGE_INPUT_SETTINGS.items() if request.param == "awkward" else ()
        ):
            session.conf.set(setting, value)
        return QUERIES[name](session, str(data_dir)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        case["name"]: pool.submit(run_query, case["name"])
        for case in cases
        if case["run"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(run, plans, name):
    data_dir, futures = run
    actual = futures[name].result()
    for plan in plans.pop(name):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert name in SOLVED_WITH_NUMPY or not re.search(
            "Python|InArrow|InPandas", plan
        )
        # The columns of a table that was never written are null literals, which need no partitioning.
        assert not re.search(r"Sort \[(?!null ).*\n.*Exchange SinglePartition", plan)
    if name not in QUERIES_WITHOUT_SQL:
        assert_same_table(actual, run_sql(get_reference_sql(name), data_dir))
        return
    assert (
        actual.group_by(QUERIES_WITHOUT_SQL[name]).aggregate([]).num_rows
        == actual.num_rows
    )
    assert all(
        math.isfinite(value)
        for row in actual.to_pylist()
        for value in row.values()
        if isinstance(value, float)
    )
    if not data_dir.name.startswith("awkward"):
        assert (actual.num_rows == 0) == data_dir.name.startswith("empty")


def test_only_known_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL.keys()
