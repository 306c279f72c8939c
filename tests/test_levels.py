"""Tests for price level segmentation against a brute-force search over all segmentations."""

import math
import random
from statistics import fmean

from shelfwatch.operators.levels import segment_price_levels
from shelfwatch.operators.series import weekly_medians
from tests.builders import history, nth_monday, make_weekly_observations
from tests.comparison import assert_same_rows


def enumerate_segmentations(weeks, min_weeks):
    yield [weeks]
    for boundary in range(min_weeks, len(weeks) - min_weeks + 1):
        yield from (
            [*prefix, weeks[boundary:]]
            for prefix in enumerate_segmentations(weeks[:boundary], min_weeks)
        )


def reference_levels(category, prices, min_weeks, penalty):
    log_prices = {
        week: math.log(price)
        for week, price in enumerate(prices)
        if price and price > 0
    }

    def compute_cost(segmentation):
        return sum(
            penalty
            + sum(
                (log_prices[week] - fmean(map(log_prices.get, segment))) ** 2
                for week in segment
            )
            for segment in segmentation
        )

    if not log_prices:
        return []
    segmentations = list(enumerate_segmentations(list(log_prices), min_weeks))
    min_cost = min(map(compute_cost, segmentations))
    best_segmentation = next(
        segmentation
        for segmentation in segmentations
        if compute_cost(segmentation) <= min_cost + 1e-9
    )
    levels = [
        math.exp(fmean(map(log_prices.get, segment))) for segment in best_segmentation
    ]
    shifts = [
        None,
        *(
            (level / prev_level - 1) * 100
            for prev_level, level in zip(levels, levels[1:])
        ),
    ]
    return [
        (
            category,
            nth_monday(segment[0]),
            nth_monday(segment[-1]),
            len(segment),
            *metrics,
        )
        for segment, *metrics in zip(best_segmentation, levels, shifts)
    ]


def test_segmentation_is_optimal_and_breaks_ties_by_earliest_start(spark):
    rng = random.Random(1)
    price_choices = [1.0, 1.0, 1.0, 2.0, 2.0, 4.0, None, 0.0, -1.0]
    prices = {
        f"walk {n}": rng.choices(price_choices, k=rng.randint(1, 24))
        for n in range(150)
    }
    prices |= {
        "tie": [1.0] * 3 + [2.0] + [4.0] * 3,
        "constant": [1.1] * 15,
        "free": [0.0] * 5,
    }
    rows = segment_price_levels(
        weekly_medians(history(spark, make_weekly_observations(prices))),
        min_weeks=3,
        penalty=0.1,
    ).collect()
    assert_same_rows(
        rows,
        [
            row
            for category in prices
            for row in reference_levels(category, prices[category], 3, 0.1)
        ],
    )
    assert [
        row.week_count
        for row in sorted(row for row in rows if row.category in ("constant", "tie"))
    ] == [15, 3, 4]
