"""Tests for series statistics and the report, using twelve weeks of prices with hand-calculated expected values."""

import csv
import json
from datetime import date

import pytest

from shelfwatch.operators import growth, highlights, representatives, yearly
from shelfwatch.operators.series import WeeklySeries, monthly_median_of_weeks
from shelfwatch.plans.exports import export_weekly_matrix
from shelfwatch.plans.rebuild import rebuild_report
from shelfwatch.sources.report_document import read_report, extract_report_series
from tests.builders import (
    history,
    nth_monday,
    make_observation,
    collect_sorted_rows,
    make_weekly_observations,
)
from tests.comparison import assert_same_rows

_ = None
WEEKLY_PRICES = {
    "milk": [1, 1, 1, 1, 1, 1, 1, 1, 1.1, 1.1, _, 1.21],
    "oil": [10, 10, 11, 11, 12, 12, 13, 13, 12, 12, _, 9],
    "rice": [2, 2, _, 2.2, 2.2, 2.2, 2.2, 2.2, 2.4, 2.4, _, _],
    "salt": [0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, _, 0.5],
    "tea": [_, _, _, _, _, _, _, _, 2, 2.2, _, 2.75],
}


def make_weekly_series(spark, prices, **options) -> WeeklySeries:
    return WeeklySeries.from_observations(
        history(spark, make_weekly_observations(prices)), **options
    )


@pytest.fixture(scope="module")
def series(spark):
    return make_weekly_series(spark, WEEKLY_PRICES)


def test_baseline_growth(series):
    assert collect_sorted_rows(growth.baseline_growth(series)) == [
        ("milk", 1.0, 1.21, 21.0, 10.0, "Αύξηση", 1099.96),
        ("oil", 11.5, 9.0, -21.7, 4.3, "Μείωση", -95.9),
        ("rice", 2.2, None, None, 9.1, "Αμετάβλητη", None),
        ("salt", 0.5, 0.5, 0.0, 0.0, "Αμετάβλητη", 0.0),
        ("tea", None, 2.75, None, None, "Αμετάβλητη", None),
    ]


@pytest.mark.parametrize(("baseline_weeks", "cagr"), [(12, 0.0), (13, None)])
def test_growth_requires_weeks_after_baseline(spark, baseline_weeks, cagr):
    short_series = make_weekly_series(
        spark, WEEKLY_PRICES, baseline_weeks=baseline_weeks
    )
    assert set(
        collect_sorted_rows(growth.baseline_growth(short_series), "cagr", "pct_typical")
    ) == {(cagr, None)}


def test_linear_trend_of_weekly_medians(series):
    assert collect_sorted_rows(
        growth.linear_trend(monthly_median_of_weeks(series))
    ) == [
        ("milk", 4, 0.063, 0.6),
        ("oil", 4, -0.2, 0.04),
        ("rice", 3, 0.1, 0.75),
        ("salt", 4, 0.0, None),
        ("tea", 2, None, None),
    ]


def test_change_scores_compare_last_two_weeks_with_prices(series):
    scores_df = highlights.change_scores(series).select(
        "category", "wow_pct", "centre", "scale", "zscore"
    )
    expected = [
        ("milk", 10.0, 0.0, 0.5, 20.0),
        ("oil", -25.0, 0.0, 0.5, -50.0),
        ("rice", None, 0.0, 0.5, None),
        ("salt", 0.0, 0.0, 0.5, 0.0),
        ("tea", 25.0, 10.0, 14.826, 15 / 14.826),
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_change_scores_can_exclude_gaps_from_historical_changes(series):
    tea_row = (
        highlights.change_scores(series, fill_gaps=False)
        .filter("category = 'tea'")
        .first()
    )
    assert tea_row.zscore == pytest.approx(30.0)


def test_tied_changes_rank_by_name_despite_floating_point_error(spark):
    changes_df = highlights.latest_changes(
        make_weekly_series(spark, {"a": [3, 3.3], "b": [1, 1.1], "c": [0, 5]})
    )
    assert collect_sorted_rows(highlights.top_wow(changes_df), "rank", "category") == [
        (1, "a"),
        (2, "b"),
    ]


def test_weekly_matrix_has_one_column_per_observed_week(series, tmp_path):
    export_weekly_matrix(series, str(tmp_path / "matrix"))
    (part_file,) = (tmp_path / "matrix").glob("*.csv")
    header, *rows = csv.reader(part_file.read_text().splitlines())
    assert header == [
        "category",
        *(f"2024-W{week}" for week in range(44, 53)),
        "2025-W01",
        "2025-W03",
    ]
    assert [row[0] for row in rows] == list(WEEKLY_PRICES)
    assert rows[-1][1:] == [""] * 8 + ["2.0", "2.2", "2.75"]


def test_rebuild_report_writes_expected_json(spark, tmp_path):
    rows = [
        *make_weekly_observations(WEEKLY_PRICES),
        make_observation(date(2025, 3, 1), 1.0, category=None),
    ]
    path = tmp_path / "report.json"
    summary = rebuild_report(history(spark, rows), str(path), date(2025, 3, 2))
    assert summary.missing_weeks == ["2025-W02"]

    text = path.read_text(encoding="utf-8")
    assert "Αύξηση" in text
    report = json.loads(text)
    categories = report.pop("categories")
    weekly_highlights = report.pop("weekly_highlights")
    week_labels = [f"{nth_monday(index):%G-W%V}" for index in range(12)]
    week_starts = [str(nth_monday(index)) for index in range(12)]
    assert report == {
        "weeks": week_labels[8:],
        "week_start_dates": week_starts[8:],
        "all_weeks": week_labels,
        "all_week_start_dates": week_starts,
        "last_updated": "2025-03-02",
        "last_data_date": "2025-03-01",
        "last_week": "2025-W03",
        "prev_week": "2025-W01",
        "last_year_week": None,
        "baseline_period": "2024-10-28 — 2024-12-16",
        "baseline_weeks_count": 8,
    }
    assert [entry["name"] for entry in weekly_highlights["top5_wow"]] == [
        "tea",
        "milk",
        "salt",
        "oil",
    ]
    assert [entry["name"] for entry in weekly_highlights["top5_zscore"]] == [
        "milk",
        "tea",
        "salt",
        "oil",
    ]
    assert weekly_highlights["top5_wow"][0] == {
        "name": "tea",
        "pct_change": 25.0,
        "current_median": 2.75,
        "prev_median": 2.2,
    }
    assert weekly_highlights["top5_yoy"] == []
    assert weekly_highlights["wow_summary"] == {
        "increase": 2,
        "decrease": 1,
        "unchanged": 1,
    }
    assert [entry["name"] for entry in categories] == list(WEEKLY_PRICES)
    assert categories[0]["pct_from_baseline"] == [10.0, 10.0, None, 21.0]
    null_stats = dict.fromkeys(
        ["cagr", "slope_per_month", "r_squared", "pct_from_baseline", "pct_typical"]
    )
    assert categories[-1] == {
        "name": "tea",
        "weekly_median": WEEKLY_PRICES["tea"],
        "pct_from_baseline": [None] * 4,
        "stats": {
            **null_stats,
            "direction": "Αμετάβλητη",
            "zscore": 1.01,
            "wow_latest": 25.0,
        },
    }

    restored = collect_sorted_rows(
        extract_report_series(read_report(spark, str(path))),
        "category",
        "week_start",
        "median_price",
    )
    assert restored == [
        (name, nth_monday(index), price)
        for name in WEEKLY_PRICES
        for index, price in enumerate(WEEKLY_PRICES[name])
    ]


@pytest.mark.parametrize("first_year", [2024, 2019])
def test_yearly_study_compounds_annual_growth(spark, first_year):
    rows = [
        make_observation(date(first_year + n, 6, 1), price)
        for n, price in enumerate([10.0, 11.0, 12.1])
    ]
    study_df = yearly.yearly_study(
        history(spark, rows), years=yearly.StudyYears(first_year, first_year + 2)
    )
    assert collect_sorted_rows(study_df) == [
        ("milk", 10.0, 11.0, 12.1, 10.0, 21.0, "Αύξηση", "Αύξηση", 10.0, 0.0875, 0.999)
    ]
    assert study_df.columns[1] == f"median_{first_year}"


def test_representative_products_break_ties_by_earliest_date(spark):
    rows = [
        make_observation(nth_monday(0), None, product_id="unpriced"),
        make_observation(nth_monday(2), 1.1, product_id="later"),
        make_observation(nth_monday(1), 3.3, product_id=None),
        make_observation(nth_monday(1), 3.3, product_id="earlier"),
        make_observation(nth_monday(2), 1.1, product_id="later"),
        make_observation(nth_monday(20), 2.2, product_id="after the cutoff"),
    ]
    representatives_df = representatives.representative_products(history(spark, rows))
    assert collect_sorted_rows(representatives_df, "product_id", "price") == [
        ("earlier", 3.3)
    ]


@pytest.mark.parametrize(
    "last_day", [nth_monday(11), date(2025, 1, 19), nth_monday(14)]
)
def test_last_data_date_includes_rows_with_null_category_and_price(
    spark, tmp_path, last_day
):
    rows = [
        *make_weekly_observations(WEEKLY_PRICES),
        make_observation(last_day, None, None),
        make_observation(None, 1.0),
    ]
    assert (
        rebuild_report(
            history(spark, rows), str(tmp_path / "report.json"), nth_monday(15)
        ).last_data_date
        == last_day
    )
