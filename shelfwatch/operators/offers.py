"""Offer-level statistics. An offer is one product at one merchant.

Only valid shelf prices, as defined by `priced_offers`, are used. Each function first aggregates an offer to one row per
day or week, so window partition sizes are bounded by the calendar even when the data is heavily skewed to one offer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
)

from shelfwatch.functions.dates import date_literal
from shelfwatch.functions.numbers import pct_change, round_half_even
from shelfwatch.functions.text import UNKNOWN_NAME, is_flag_set
from shelfwatch.operators.calendar import observed_calendar
from shelfwatch.operators.highlights import change_scores
from shelfwatch.operators.medians import exact_median, count_values, median_from_counts
from shelfwatch.operators.observations import (
    OFFER_KEYS,
    dated_observations,
    priced_offers,
)
from shelfwatch.operators.series import WeeklySeries

REDUCTION_LOOKBACK_DAYS = 56

# Maximum lag, in days, for a price rise to count as following another merchant's rise.
FOLLOW_DAYS = 14


def weekly_offer_prices(offers: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Compute `median_price` by offer, week and `cluster_by`, partitioned and sorted by `cluster_by` for the next step."""
    keys = list(dict.fromkeys([*cluster_by, *OFFER_KEYS, "week_start"]))
    return exact_median(offers, keys, cluster_by=cluster_by).drop("observation_count")


def offer_scores(observations: DataFrame) -> DataFrame:
    """Compute the latest week-over-week change and its robust z-score for offers priced in both of the last two weeks."""
    offers = priced_offers(observations)
    calendar = observed_calendar(offers, keys=())
    is_comparison_week = col("week_start").isin(
        date_literal(calendar.current), date_literal(calendar.previous)
    )
    weekly_prices = (
        weekly_offer_prices(offers, OFFER_KEYS)
        .withColumn(
            "compared_weeks",
            count_if(is_comparison_week).over(Window.partitionBy(*OFFER_KEYS)),
        )
        .filter("compared_weeks = 2")
        .drop("compared_weeks")
    )
    scores = change_scores(WeeklySeries(weekly_prices, OFFER_KEYS, calendar))
    return scores.select(
        *OFFER_KEYS,
        round_half_even("wow_pct", 1).alias("wow_latest"),
        round_half_even("zscore", 2).alias("zscore"),
    )


def daily_offer_prices(observations: DataFrame) -> DataFrame:
    """Return the minimum price per offer and date."""
    return (
        priced_offers(observations)
        .groupBy(*OFFER_KEYS, "price_date")
        .agg(F.min("price").alias("price"))
    )


def price_spells(observations: DataFrame) -> DataFrame:
    """Return one row per price spell, an interval in which an offer's minimum daily price is constant.

    Only the first row of each spell is kept. It carries its offset in the offer's history and the previous observed
    date, which is enough to derive the end and length of the preceding spell with `lead`.
    """
    offer_window = Window.partitionBy(*OFFER_KEYS).orderBy("price_date")
    unbounded_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spell_starts = (
        daily_offer_prices(observations)
        .withColumns(
            {
                "prev_price": lag("price").over(offer_window),
                "day_before": lag("price_date").over(offer_window),
                "days_before": row_number().over(offer_window) - 1,
                "all_days": count("*").over(unbounded_window),
                "final_day": F.max("price_date").over(unbounded_window),
            }
        )
        .filter("price IS DISTINCT FROM prev_price")
    )
    return spell_starts.select(
        *OFFER_KEYS,
        col("price_date").alias("start_date"),
        coalesce(lead("day_before").over(offer_window), "final_day").alias("last_date"),
        lead("price_date").over(offer_window).alias("end_date"),
        (
            coalesce(lead("days_before").over(offer_window), "all_days")
            - col("days_before")
        ).alias("date_count"),
        "price",
        "prev_price",
    )


def repricing_activity(observations: DataFrame) -> DataFrame:
    """Compute the frequency, direction and size of price changes on repeat-observed offers, per merchant and month."""
    prev_price = lag("price").over(
        Window.partitionBy(*OFFER_KEYS).orderBy("price_date")
    )
    price_changes = (
        dated_observations(daily_offer_prices(observations))
        .withColumn("change", pct_change("price", prev_price))
        .filter("change IS NOT NULL")
        .withColumn("size", expr("nullif(abs(change), 0)"))
    )
    count_exprs = {
        "revisit_count": lit(1),
        "rise_count": expr("int(change > 0)"),
        "cut_count": expr("int(change < 0)"),
    }
    return exact_median(
        price_changes, ["merchant", "month_start"], "size", count_exprs
    ).select(
        "merchant",
        "month_start",
        *count_exprs,
        round_half_even(expr("100 * observation_count / revisit_count"), 1).alias(
            "repriced_pct"
        ),
        round_half_even("median_size", 1).alias("median_change_pct"),
    )


def check_promotions(observations: DataFrame) -> DataFrame:
    """Compute the median discount and count promotions no cheaper than the regular price, per merchant and month.

    Each day's promotional price is compared with the offer's latest regular price before that day, if it has one.
    """
    is_promo = is_flag_set("promo")
    price = col("price")
    daily_prices = (
        priced_offers(observations)
        .groupBy(*OFFER_KEYS, "price_date")
        .agg(
            F.min(when(is_promo, price)).alias("price"),
            F.min(when(~is_promo, price)).alias("regular"),
        )
    )
    preceding_window = (
        Window.partitionBy(*OFFER_KEYS)
        .orderBy("price_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    discount = -pct_change(
        "price", last("regular", ignorenulls=True).over(preceding_window)
    )
    promotions = (
        dated_observations(daily_prices)
        .withColumn("discount", discount)
        .filter("discount IS NOT NULL")
    )
    count_exprs = {"not_cheaper_count": expr("int(discount <= 0)")}
    return exact_median(
        promotions, ["merchant", "month_start"], "discount", count_exprs
    ).select(
        "merchant",
        "month_start",
        col("observation_count").alias("promotion_count"),
        *count_exprs,
        round_half_even("median_discount", 1).alias("median_discount_pct"),
    )


def check_permanent_reductions(
    observations: DataFrame, lookback_days: int = REDUCTION_LOOKBACK_DAYS
) -> DataFrame:
    """Compare each offer's median price while flagged as permanently reduced with that of the prior `lookback_days`."""
    offers = priced_offers(observations).withColumn(
        "flagged", is_flag_set("monimi_meiosi")
    )
    flagged_date = expr("IF(flagged, price_date, NULL)")
    offer_window = Window.partitionBy(*OFFER_KEYS)
    price_counts = (
        count_values(offers, [*OFFER_KEYS, "price_date", "flagged"])
        .withColumns(
            {
                "flagged_from": F.min(flagged_date).over(offer_window),
                "flagged_to": F.max(flagged_date).over(offer_window),
            }
        )
        .filter(
            f"flagged OR datediff(flagged_from, price_date) BETWEEN 1 AND {lookback_days}"
        )
    )
    reduction_keys = [*OFFER_KEYS, "flagged_from", "flagged_to"]
    return (
        median_from_counts(
            price_counts, [*reduction_keys, "flagged"], cluster_by=OFFER_KEYS
        )
        .groupBy(*reduction_keys)
        .agg(
            expr("max(IF(flagged, NULL, median_price)) AS before_median"),
            expr("max(IF(flagged, median_price, NULL)) AS flagged_median"),
        )
        .withColumn(
            "pct_change",
            round_half_even(pct_change("flagged_median", "before_median"), 1),
        )
        .withColumn("is_reduced", expr("pct_change < 0"))
    )


def rise_followers(
    observations: DataFrame, max_lag_days: int = FOLLOW_DAYS
) -> DataFrame:
    """Measure how often and how quickly regular price rises are followed, per (leader, follower) merchant pair.

    A rise is only compared against merchants whose first-to-last date range for the product includes it. Each offer is
    first aggregated to one row with its rise dates, so join fan-out is bounded by merchants per product, not raw rows.
    """
    regular_prices = observations.filter(
        ~is_flag_set("promo") & (col("merchant") != UNKNOWN_NAME)
    )
    prev_price = lag("price").over(
        Window.partitionBy(*OFFER_KEYS).orderBy("price_date")
    )
    offers = (
        daily_offer_prices(regular_prices)
        .repartition("product_id")
        .withColumn("rise", when(col("price") > prev_price, col("price_date")))
        .groupBy(*OFFER_KEYS)
        .agg(F.min("price_date"), F.max("price_date"), collect_list("rise"))
        .toDF("product_id", "follower", "first_date", "last_date", "rises")
    )
    leader_rises = offers.selectExpr(
        "product_id", "follower AS leader", "explode(rises) AS day"
    )
    follower_lags = (
        leader_rises.join(offers, "product_id")
        .filter("leader <> follower AND day BETWEEN first_date AND last_date")
        .withColumn(
            "lag", expr("datediff(array_min(filter(rises, own -> own >= day)), day)")
        )
        .withColumn(
            "lag_days", expr(f"IF(lag BETWEEN 1 AND {max_lag_days}, double(lag), NULL)")
        )
    )
    count_exprs = {"rise_count": lit(1), "same_day_count": expr("int(lag <=> 0)")}
    return exact_median(
        follower_lags, ["leader", "follower"], "lag_days", count_exprs
    ).selectExpr(
        "leader",
        "follower",
        *count_exprs,
        "observation_count AS followed_count",
        "median_lag_days",
    )
