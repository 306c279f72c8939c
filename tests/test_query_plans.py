"""Tests for the physical plan properties that determine whether a query scales to very large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from shelfwatch.queries.catalog import all_queries

QUERIES = all_queries()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a function that builds a query and concatenates the physical plans of its checkpoints and result.

    Checkpointing is patched to only capture the plan, so the result's plan contains the query's full lineage.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    captured_plans = []

    def capture_plan(df):
        captured_plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", capture_plan)

    def get_query_plans(name: str) -> str:
        result_df = QUERIES[name](session, str(data_root / "sf0.001"))
        return "\n".join([*captured_plans, get_physical_plan(result_df)])

    return get_query_plans


@pytest.mark.parametrize(
    "name",
    [
        "product_growth",
        "unit_price_medians",
        "permanent_reduction_check",
        "shrinking_packs",
    ],
)
def test_observations_are_aggregated_without_checkpoints_or_joins(plans_of, name):
    plans = plans_of(name)
    assert (
        plans.count("AdaptiveSparkPlan"),
        plans.count("Exchange "),
        plans.count("Join"),
    ) == (1, 2, 0)


def test_weekly_median_prunes_columns_and_partially_aggregates_before_shuffle(plans_of):
    plan = plans_of("weekly_median")
    assert (
        "ReadSchema: struct<price_date:date,category_name:string,price:double>" in plan
    )
    assert plan.count("Exchange ") == 2
    assert re.search(
        r"Exchange hashpartitioning\(category_name.*price.*\n.*partial_count", plan
    )


@pytest.mark.parametrize(
    "name", ["top_wow", "merchant_category_inflation", "representative_product"]
)
def test_date_filters_are_pushed_down(plans_of, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThanOrEqual\(price_date", plans_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("offer_zscore", 2), ("price_spells", 2), ("product_price_spread", 2)],
)
def test_offer_statistics_reuse_partitioning(plans_of, name, shuffles):
    assert plans_of(name).count("Exchange ") == shuffles


def test_yearly_price_analysis_scans_history_once(spark, data_root):
    analysis_df = QUERIES["yearly_price_analysis"](spark, str(data_root / "sf0.001"))
    analysis_df.collect()
    final_plan = get_physical_plan(analysis_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1
