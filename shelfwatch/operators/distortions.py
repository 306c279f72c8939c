"""Analysis of category price distortions: outliers, promotions and changes in product mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from shelfwatch.functions.columns import alias_columns
from shelfwatch.functions.numbers import pct_change, robust_scale, round_half_even
from shelfwatch.functions.text import is_flag_set
from shelfwatch.operators.calendar import observed_calendar
from shelfwatch.operators.frames import join_lookup
from shelfwatch.operators.highlights import latest_changes
from shelfwatch.operators.medians import median_from_counts
from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    OFFER_KEYS,
    categorised_observations,
    days_of_weeks,
    filter_by_dates,
    filter_positive_prices,
    count_prices,
)
from shelfwatch.operators.offers import weekly_offer_prices
from shelfwatch.operators.series import WeeklySeries, weekly_medians
from shelfwatch.session import materialize

OUTLIER_SCORE = 5.0

# Lower bound, in euros, on the robust scale estimate of a category's prices.
MIN_PRICE_SCALE = 0.01


def price_outliers(
    observations: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return observations whose absolute robust z-score within their category and month exceeds `threshold`.

    The median and median absolute deviation share one table of price counts; the observations are only filtered.
    """
    keys = ("category", "month_start")
    price_counts = materialize(count_prices(observations, CATEGORY_KEYS, "month_start"))
    medians = median_from_counts(price_counts, keys).selectExpr(
        *keys, "median_price AS month_median"
    )
    deviations = join_lookup(price_counts, medians, keys).withColumn(
        "deviation", expr("abs(price - month_median)")
    )
    monthly_stats = median_from_counts(
        deviations, [*keys, "month_median"], "deviation"
    ).select(
        *keys,
        "month_median",
        robust_scale("median_deviation", MIN_PRICE_SCALE).alias("scale")
    )
    score = expr("(price - month_median) / scale")
    # Decimal rounding is slow, so first filter out the many rows that are clearly below the threshold.
    candidates = join_lookup(
        categorised_observations(observations), monthly_stats, keys
    ).filter(F.abs(score) > threshold - 0.01)
    return candidates.withColumn("score", round_half_even(score, 2)).filter(
        F.abs("score") > threshold
    )


def promo_effect(observations: DataFrame) -> DataFrame:
    """Compute overall, regular and promo medians per category and week, and the promo effect on the overall median."""
    keys = ("category", "week_start")
    price_counts = count_prices(
        observations.withColumn("promoted", is_flag_set("promo")),
        CATEGORY_KEYS,
        "week_start",
        "promoted",
    )
    scope = expr("explode(array('all', IF(promoted, 'promo', 'regular')))")
    counts_by_scope = price_counts.filter("weight > 0").withColumn("scope", scope)
    return (
        median_from_counts(counts_by_scope, [*keys, "scope"])
        .groupBy(*keys)
        .agg(
            expr("max(observation_count) AS observation_count"),
            expr("max(IF(scope = 'promo', observation_count, 0)) AS promo_count"),
            expr("max(IF(scope = 'all', median_price, NULL)) AS median_price"),
            expr("max(IF(scope = 'regular', median_price, NULL)) AS regular_median"),
            expr("max(IF(scope = 'promo', median_price, NULL)) AS promo_median"),
        )
        .withColumn(
            "promo_effect_pct",
            round_half_even(pct_change("median_price", "regular_median"), 1),
        )
    )


def mix_effect(observations: DataFrame) -> DataFrame:
    """Compare each category's latest week-over-week and like-for-like changes, and count added and dropped offers.

    Adding or dropping offers also shifts the median. `like_for_like_pct` is the geometric mean change of offers priced
    in both weeks, so a large `wow_pct` with a small like-for-like change indicates a mix shift, not a price increase.
    """
    calendar = observed_calendar(observations)
    recent_rows = filter_by_dates(
        observations, days_of_weeks(filter(None, (calendar.current, calendar.previous)))
    )
    offer_keys = (*OFFER_KEYS, "category")
    offer_prices = weekly_offer_prices(
        categorised_observations(filter_positive_prices(recent_rows, OFFER_KEYS)),
        offer_keys,
    )
    like_for_like = expr("100 * (exp(avg(ln(current_median / prev_median))) - 1)")
    count_aggs = {
        "matched_count": count("wow_pct"),
        "added_count": count_if(isnull("prev_median")),
        "dropped_count": count_if(isnull("current_median")),
    }
    offer_stats = (
        latest_changes(WeeklySeries(offer_prices, offer_keys, calendar))
        .groupBy("category")
        .agg(
            round_half_even(like_for_like, 1).alias("like_for_like_pct"),
            *alias_columns(count_aggs)
        )
    )
    changes = latest_changes(
        WeeklySeries(weekly_medians(recent_rows), CATEGORY_KEYS, calendar)
    ).filter("wow_pct IS NOT NULL")
    rounded_changes = changes.select(
        "category", round_half_even("wow_pct", 1).alias("wow_pct")
    )
    return rounded_changes.join(offer_stats, "category", "left").fillna(
        0, list(count_aggs)
    )
