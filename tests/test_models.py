"""Tests for the ML models: holdout accuracy, data leakage, and reproducibility."""

import math
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import dayofmonth

from shelfwatch.models.categoriser import Categoriser, categorise_products
from shelfwatch.models.clustering import cluster_trajectories
from shelfwatch.models.forecast import forecast_prices
from shelfwatch.models.imputation import impute_prices
from shelfwatch.operators.series import WeeklySeries
from shelfwatch.queries import models
from shelfwatch.queries.sql_fragments import (
    SERIES_CTES,
    growth_ctes,
    pct_change,
    score_ctes,
)
from shelfwatch.session import temporary_settings
from tests.builders import (
    history,
    nth_monday,
    make_observation,
    collect_sorted_rows,
    make_weekly_observations,
)
from tests.comparison import assert_same_rows, run_sql

ALTERNATE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_weekly_series(spark, prices) -> WeeklySeries:
    return WeeklySeries.from_observations(
        history(spark, make_weekly_observations(prices))
    )


@pytest.fixture
def repeatable_result(spark, data_root):
    """Return a function that collects a query on the sample tables and asserts that two partitionings agree."""

    def run_query(query):
        rows = query(spark, str(data_root / "sf0.01")).collect()
        with temporary_settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
            assert_same_rows(query(spark, str(data_root / "sf0.01")).collect(), rows)
        return rows

    return run_query


def test_forecast_error_is_within_tolerance_of_naive_baseline(
    repeatable_result, data_root
):
    rows = repeatable_result(models.forecast_category_prices)
    sql = f"""WITH {SERIES_CTES},
        split AS (SELECT *, week_index >= (SELECT count(*) - 8 FROM calendar) AS held_out FROM dense)
        SELECT category, week_start, median_price, naive FROM split JOIN (
            SELECT category, last(median_price ORDER BY week_start) AS naive FROM split
            WHERE NOT held_out AND median_price > 0 GROUP BY ALL HAVING count(*) >= 8) USING (category)
        WHERE held_out"""
    expected = [row.values() for row in run_sql(sql, data_root / "sf0.01").to_pylist()]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 < row.forecast_median < math.inf for row in rows)

    rows_with_actuals = [row for row in rows if (row.actual_median or 0) > 0]
    model_mape, naive_mape = (
        statistics.mean(
            abs(row[column] / row.actual_median - 1) for row in rows_with_actuals
        )
        for column in ("forecast_median", "naive_median")
    )
    assert len(rows_with_actuals) >= 200
    assert model_mape <= 1.2 * naive_mape


def test_forecast_extrapolates_trend_without_holdout_leakage(spark):
    rising_prices = [1.01**week for week in range(40)]
    for holdout_prices in (rising_prices[32:], [500.0] * 8):
        insufficient_history = {"brief": [None] * 25 + [1.0] * 15, "free": [0.0] * 40}
        series = make_weekly_series(
            spark,
            {"rising": rising_prices[:32] + holdout_prices, **insufficient_history},
        )
        forecasts = collect_sorted_rows(
            forecast_prices(series, held_out_weeks=8),
            "week_start",
            "category",
            "forecast_median",
        )
        assert_same_rows(
            forecasts,
            [
                (nth_monday(week), "rising", rising_prices[week])
                for week in range(32, 40)
            ],
        )


def test_forecast_uses_oldest_price_and_does_not_clamp_steep_trend(spark):
    def get_last_forecast(prices):
        return collect_sorted_rows(
            forecast_prices(make_weekly_series(spark, {"a": prices})),
            "week_start",
            "forecast_median",
        )[-1][1]

    steep_trend = [1.2**week for week in range(100)]
    assert get_last_forecast(steep_trend) == pytest.approx(1.2**107)
    assert get_last_forecast([50.0, *steep_trend[1:]]) < 0.99 * 1.2**107
    assert get_last_forecast(
        [10.0 ** (30 * week) for week in range(11)]
    ) == pytest.approx(1e300)


def test_forecast_without_holdout_predicts_future_weeks(spark):
    forecasts_df = forecast_prices(
        make_weekly_series(spark, {"flat": [2.0] * 10}), horizon=2
    )
    assert_same_rows(
        forecasts_df.collect(),
        [("flat", nth_monday(week), None, 2.0, 2.0) for week in (10, 11)],
    )


def test_imputed_prices_are_accurate_on_holdout_days(repeatable_result, data_root):
    rows = repeatable_result(models.impute_missing_prices)
    sql = """SELECT product_id, merchant, price_date, median(price) FILTER (isfinite(price) AND price > 0) AS actual
        FROM price_history WHERE product_id IS NOT NULL AND merchant IS NOT NULL AND price_date IS NOT NULL
        GROUP BY ALL HAVING actual IS NULL OR day(price_date) = 15"""
    expected = [row.values() for row in run_sql(sql, data_root / "sf0.01").to_pylist()]
    assert_same_rows([(*row[:3], row.actual_price) for row in rows], expected)
    assert all(0 < row.estimated_price < math.inf for row in rows)
    errors = [
        abs(row.estimated_price / row.actual_price - 1)
        for row in rows
        if row.split == "test"
    ]
    assert len(errors) >= 100
    assert statistics.median(errors) <= 0.05


def test_imputation_ignores_holdout_prices_and_covers_unseen_offers(spark):
    holdout_date = date(2025, 1, 15)
    rows = [
        make_observation(holdout_date + timedelta(days=n), 2.0, product_id="a")
        for n in (-2, -1, 1)
    ]
    rows += [
        make_observation(holdout_date, 500.0, product_id="a"),
        make_observation(
            holdout_date - timedelta(days=1), 8.0, product_id="a", merchant="Dear"
        ),
        make_observation(
            holdout_date - timedelta(days=1), 4.0, product_id="b", merchant="Other"
        ),
        make_observation(holdout_date, None, product_id="b", merchant="Dear"),
        make_observation(holdout_date, 0.0, product_id="unseen", merchant="Unseen"),
    ]
    estimates_df = impute_prices(history(spark, rows), dayofmonth("price_date") == 15)
    assert collect_sorted_rows(
        estimates_df, "product_id", "split", "estimated_price"
    ) == [
        ("a", "test", 2.0),
        ("b", "missing", pytest.approx(8.0)),
        ("unseen", "missing", pytest.approx(4.0)),
    ]
    assert collect_sorted_rows(
        impute_prices(history(spark, rows[-1:])), "estimated_price"
    ) == [(None,)]


def test_categoriser_classifies_most_new_products_correctly(repeatable_result):
    rows = repeatable_result(models.predict_product_category)
    train_counts = Counter(row.label for row in rows if row.split == "train")
    assert {row.predicted_category for row in rows} <= set(train_counts)
    is_correct = [
        row.predicted_category == row.label
        for row in rows
        if row.split == "test" and train_counts[row.label] >= 3
    ]
    assert len(is_correct) >= 20
    assert statistics.mean(is_correct) >= 0.5


def test_categoriser_fits_on_train_split_and_ignores_case(spark):
    train_date = date(2025, 1, 1)
    test_date = date(2025, 8, 1)
    listings = [
        ("1", "Φρέσκος χυμός 1L", "juice", train_date),
        ("2", "Family soap 500g", "soap", train_date),
        ("3", "Mini soap", "soap", train_date),
        ("4", "ΦΡΕΣΚΟΣ ΧΥΜΟΣ 500G", "Drinks, Not found", train_date),
        ("5", "Fam. bar", "never trained on", test_date),
        ("6", "", None, test_date),
    ]
    rows = [
        make_observation(day, 1.0, category, product_id=product_id, product_name=name)
        for product_id, name, category, day in listings
    ]
    predictions_df = categorise_products(history(spark, rows), test_from=test_date)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "product_id", "split", "predicted_category"
        )
    ] == [
        ("train", "juice"),
        ("train", "soap"),
        ("train", "soap"),
        ("unlabelled", "juice"),
        ("test", "soap"),
        ("unlabelled", "soap"),
    ]


def test_token_shared_by_many_labels_keeps_its_weight(spark):
    labelled_names = [(f"Fresh {'x' * i}", f"label {i}") for i in range(4, 34)]
    labelled_names += [("Fresh", "salad"), ("Soap", "soap"), ("Soap bar", "soap")]
    train_df = history(
        spark,
        (
            make_observation(None, 1.0, label, product_name=name)
            for name, label in labelled_names
        ),
    )
    model = Categoriser.fit(train_df.withColumnRenamed("category_name", "label"))
    assert len(model.weights.filter("feature = 'fresh'").first().vector) == 31
    assert collect_sorted_rows(
        model.predict(train_df.filter("product_name = 'Fresh'")), "predicted_category"
    ) == [("salad",)]


def test_clusters_explain_sufficient_variance(repeatable_result, data_root):
    rows = repeatable_result(models.cluster_price_trajectories)
    sql = f"""WITH {SERIES_CTES}, {growth_ctes()}, {score_ctes()}
        SELECT category, list({pct_change("filled", "baseline")} ORDER BY week_start) AS path
        FROM changes JOIN growth USING (category) WHERE baseline > 0 AND week_index >= 8 GROUP BY ALL"""
    trajectories = {
        row["category"]: row["path"]
        for row in run_sql(sql, data_root / "sf0.01").to_pylist()
    }
    assert {row.category for row in rows} == set(trajectories)

    points = np.array([trajectories[row.category] for row in rows])
    labels = np.array([row.cluster for row in rows])
    distances = [
        np.linalg.norm(point - points[labels == label].mean(axis=0))
        for point, label in zip(points, labels)
    ]
    assert set(labels) <= set(range(5))
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-6)
    assert (
        np.square(distances).sum()
        <= 0.6 * np.square(points - points.mean(axis=0)).sum()
    )


def test_equal_trajectories_share_a_cluster(spark):
    prices = {"a": [1] * 8 + [2, None], "b": [3] * 8 + [6, 6], "c": [1] * 10}
    prices |= {"free": [0] * 10, "late": [None] * 8 + [1, 1]}
    clusters = dict(
        collect_sorted_rows(
            cluster_trajectories(make_weekly_series(spark, prices)),
            "category",
            "cluster",
        )
    )
    assert set(clusters) == {"a", "b", "c"}
    assert clusters["a"] == clusters["b"] != clusters["c"]
    assert collect_sorted_rows(
        cluster_trajectories(make_weekly_series(spark, {"a": [1] * 8}))
    ) == [("a", 1.0, 0, 0.0)]


def test_fewer_trajectories_than_clusters(spark):
    series = make_weekly_series(spark, {"a": [1] * 8 + [2] * 50})
    assert collect_sorted_rows(cluster_trajectories(series)) == [("a", 1.0, 0, 0.0)]
