"""Tests for measures with no SQL equivalent, checked against brute-force results or error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from shelfwatch.operators import distortions, indexes, packs, sketches
from shelfwatch.operators.series import weekly_medians
from shelfwatch.queries import measures
from shelfwatch.queries.sql_fragments import CATEGORISED_HISTORY_CTE
from shelfwatch.session import temporary_settings
from tests.builders import (
    history,
    nth_monday,
    make_observation,
    collect_sorted_rows,
    make_weekly_observations,
)
from tests.comparison import assert_same_rows, run_sql


def least_squares_index(
    prices: dict[tuple[str, date], float],
) -> dict[date, float | None]:
    """Compute the price index by regression with one dummy variable per product and per month."""
    products, months = (sorted({key[axis] for key in prices}) for axis in (0, 1))
    dummies = [
        [p == product for p in products] + [m == month for m in months]
        for product, month in prices
    ]
    design_matrix = np.array(dummies, float)
    month_effects = np.linalg.lstsq(design_matrix, np.log(list(prices.values())))[0][
        len(products) :
    ]
    connected_months = {months[0]}
    for _ in months:
        connected_products = {
            product for product, month in prices if month in connected_months
        }
        connected_months = {
            month for product, month in prices if product in connected_products
        }
    return {
        m: 100 * math.exp(effect - month_effects[0]) if m in connected_months else None
        for m, effect in zip(months, month_effects)
    }


def expected_indexes(prices_by_category: dict[str, dict]) -> list[tuple]:
    return [
        (category, month, sum(month == m for _, m in prices), index)
        for category, prices in prices_by_category.items()
        for month, index in least_squares_index(prices).items()
    ]


def test_fixed_effects_index_matches_least_squares(spark):
    rng = random.Random(3)
    months = [date(2025, month, 1) for month in range(1, 13)]
    prices_by_category = {
        "patchy": {
            (f"p{rng.randrange(30)}", rng.choice(months)): rng.uniform(1, 9)
            for _ in range(120)
        },
        "chain": {
            (f"p{n}", months[n + step]): rng.uniform(1, 9)
            for n in range(11)
            for step in (0, 1)
        },
        "split": {
            ("a", months[0]): 1.0,
            ("a", months[2]): 2.0,
            ("b", months[1]): 1.0,
            ("b", months[3]): 3.0,
        },
        "single": {("a", months[5]): 1.0},
    }
    rows = [
        make_observation(m, price, category, product_id=p)
        for category in prices_by_category
        for (p, m), price in prices_by_category[category].items()
    ]
    rows += [
        make_observation(months[6], 0.0, "single"),
        make_observation(months[6], 1.0, "single", product_id=None),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            indexes.fixed_effects_index(history(spark, rows)).collect(),
            expected_indexes(prices_by_category),
        )


def test_fixed_effects_index_matches_least_squares_on_sample_tables(spark, data_root):
    sql = f"""WITH {CATEGORISED_HISTORY_CTE} SELECT category, product_id, month_start, median(price) AS price FROM kept
              WHERE price > 0 AND product_id IS NOT NULL GROUP BY ALL"""
    prices_by_category = defaultdict(dict)
    for row in run_sql(sql, data_root / "sf0.01").to_pylist():
        prices_by_category[row["category"]][row["product_id"], row["month_start"]] = (
            row["price"]
        )
    index_df = measures.fixed_effects_price_index(spark, str(data_root / "sf0.01"))
    assert_same_rows(index_df.collect(), expected_indexes(prices_by_category))


def test_higher_priced_new_product_does_not_change_matched_index(spark):
    rows = [
        make_observation(nth_monday(week), 1.0, product_id="old") for week in (0, 1, 5)
    ]
    rows += [
        make_observation(nth_monday(week), 9.0, product_id="new") for week in (1, 5, 6)
    ]
    index_df = indexes.matched_price_index(history(spark, rows))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            index_df, "week_start", "matched_count", "price_index"
        )
    ] == [
        (0, 100.0),
        (1, 100.0),
        (2, 100.0),
        (1, 100.0),
    ]


def test_higher_priced_new_product_is_reported_as_mix_effect(spark):
    rows = [
        make_observation(nth_monday(week), 1.0, product_id="old") for week in (0, 1)
    ]
    rows += [make_observation(nth_monday(1), 9.0, product_id="new")]
    assert collect_sorted_rows(distortions.mix_effect(history(spark, rows))) == [
        ("milk", 400.0, 0.0, 1, 1, 0)
    ]


def test_median_polish_recovers_common_trend_despite_outlier(spark):
    prices = {
        "a": [1, 1.1, 1.5],
        "b": [4, 4.4, 6],
        "c": [None, 22, 30],
        "d": [2, 200, 3],
    }
    index_df = indexes.median_polish_index(
        weekly_medians(history(spark, make_weekly_observations(prices)))
    )
    values = [
        value for _, value in collect_sorted_rows(index_df, "week_start", "price_index")
    ]
    assert values == pytest.approx([100, 110, 150], rel=1e-3)


def test_smaller_pack_size_increases_unit_price(spark):
    listings = [
        (0, "Rice 500g", 2.0),
        (0, "Rice 1kg", 3.0),
        (0, "Rice bags x4", 2.0),
        (1, "Rice 400g", 2.0),
    ]
    listings += [(1, name, 9.0) for name in ("Rice, loose", "Rice 0g", None)]
    listings += [(1, "Rice 400g", price) for price in (0.0, math.nan)]
    history_df = history(
        spark,
        (
            make_observation(nth_monday(week), price, product_name=name)
            for week, name, price in listings
        ),
    )
    assert collect_sorted_rows(packs.unit_price_medians(history_df)) == [
        ("milk", nth_monday(0), "kg", 2, 3.5, 0.75),
        ("milk", nth_monday(0), "pc", 1, 0.5, 4.0),
        ("milk", nth_monday(1), None, 3, None, None),
        ("milk", nth_monday(1), "kg", 1, 5.0, 0.4),
    ]


def test_parsed_pack_unit_matches_listed_unit_for_most_sample_products(
    spark, data_root
):
    history_df = spark.read.parquet(
        str(data_root / "sf0.01" / "price_history.parquet")
    ).where("unit IN ('kg', 'l', 'pc')")
    products_df = history_df.select("product_name", "unit").dropna().distinct()
    matched_df = products_df.join(packs.pack_sizes(history_df), "product_name").where(
        "unit = base_unit"
    )
    assert matched_df.count() >= 0.85 * products_df.count()


@pytest.fixture(scope="module")
def large_groups(spark):
    """Return two categories with skewed prices, large enough to force the sketches to discard values."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id % 10 = 0, 'small', 'large') AS category_name",
        "date_add(DATE '2025-01-28', int(id % 6)) AS price_date",
        "exp(pmod(hash(id), 100000) / 2e4) AS price",
        "string(id % 70001) AS product_id",
        "IF(id % 7 = 0, NULL, string(id % 3)) AS merchant",
    )


def assert_rank_within(
    estimate: float, sorted_prices: list[float], quantile: float, rank_error: float
) -> None:
    assert bisect_left(sorted_prices, estimate) <= (quantile + rank_error) * len(
        sorted_prices
    )
    assert bisect_right(sorted_prices, estimate) >= (quantile - rank_error) * len(
        sorted_prices
    )


def test_approximate_quantiles_are_within_rank_error(large_groups):
    prices_pdf = large_groups.select("category_name", "price").toArrow().to_pandas()
    prices = {
        name: sorted(group["price"])
        for name, group in prices_pdf.groupby("category_name")
    }
    weekly = sketches.approx_weekly_medians(large_groups).collect()
    yearly = sketches.yearly_quantiles(
        sketches.monthly_price_sketches(large_groups)
    ).collect()
    assert len(weekly) == len(yearly) == 2
    for row in weekly + yearly:
        assert row.observation_count == len(prices[row.category])
    for row in weekly:
        assert_rank_within(row.median_price, prices[row.category], 0.5, 0.01)
    for row in yearly:
        for name, quantile in sketches.PRICE_BANDS.items():
            assert_rank_within(row[name], prices[row.category], quantile, 0.02)


def test_stored_sketch_quantiles_are_within_rank_error_on_sample_tables(
    spark, data_root
):
    sql = f"""WITH {CATEGORISED_HISTORY_CTE} SELECT category, year, list(price ORDER BY price) AS prices FROM kept
              WHERE price IS NOT NULL GROUP BY ALL"""
    prices = {
        (row["category"], row["year"]): row["prices"]
        for row in run_sql(sql, data_root / "sf0.01").to_pylist()
    }
    estimates = measures.approx_yearly_quantiles(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert {(row.category, row.year) for row in estimates} == set(prices)
    for row in estimates:
        for name, quantile in sketches.PRICE_BANDS.items():
            assert_rank_within(
                row[name], prices[row.category, row.year], quantile, 0.02
            )


def test_distinct_estimates_are_accurate_and_unaffected_by_duplicates(large_groups):
    estimates = collect_sorted_rows(
        sketches.approx_coverage(large_groups).drop("row_count")
    )
    history_pdf = (
        large_groups.select("category_name", "price_date", "product_id", "merchant")
        .toArrow()
        .to_pandas()
    )
    for category, month, product_count, offer_count in estimates:
        in_month = history_pdf.price_date.map(lambda day: day.replace(day=1)) == month
        group = history_pdf[(history_pdf.category_name == category) & in_month]
        assert product_count == pytest.approx(group.product_id.nunique(), rel=0.05)
        assert offer_count == pytest.approx(
            len(group[["product_id", "merchant"]].dropna().drop_duplicates()), rel=0.05
        )
    for variant_df in (
        large_groups.union(large_groups).repartition(5),
        large_groups.coalesce(1),
    ):
        assert (
            collect_sorted_rows(sketches.approx_coverage(variant_df).drop("row_count"))
            == estimates
        )
