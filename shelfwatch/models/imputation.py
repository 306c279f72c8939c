"""Imputation of missing or zero prices in the feed.

Shelf prices change infrequently, so the best predictor is the same offer's price on neighbouring days. Offers with no
known price fall back to a multiplicative model: the product's average level times the merchant's average markup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    isnull,
    lit,
    log,
    row_number,
    when,
)

from shelfwatch.operators.frames import broadcast_if_small
from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.observations import OFFER_KEYS, dated_observations
from shelfwatch.session import materialize


def impute_prices(
    history: DataFrame, holdout_condition: Column | None = None
) -> DataFrame:
    """Compute `estimated_price` for each offer and date without a positive price (`split` is `missing`).

    Priced days matching `holdout_condition` are excluded from training and also estimated (`split` is `test`),
    so that accuracy can be evaluated against their `actual_price`.
    """
    daily = _with_nearby_price(
        _daily_prices(
            history, lit(False) if holdout_condition is None else holdout_condition
        )
    )
    model_input = materialize(daily.filter("split <> 'train' OR is_first_day"))

    offer_levels = model_input.filter(
        "is_first_day AND offer_level IS NOT NULL"
    ).select(*OFFER_KEYS, "offer_level")
    products = offer_levels.groupBy("product_id").agg(
        _deterministic_mean("offer_level").alias("product_level")
    )
    markups = offer_levels.join(products, "product_id").selectExpr(
        "merchant", "offer_level - product_level AS markup"
    )
    merchants = markups.groupBy("merchant").agg(
        _deterministic_mean("markup").alias("markup")
    )
    market_level = offer_levels.select(_deterministic_mean("offer_level")).scalar()

    fallback_price = exp(
        coalesce("product_level", market_level) + coalesce("markup", lit(0.0))
    )
    rows_to_impute = (
        model_input.filter("split <> 'train'")
        .join(broadcast_if_small(products), "product_id", "left")
        .join(broadcast_if_small(merchants), "merchant", "left")
    )
    return rows_to_impute.select(
        *OFFER_KEYS,
        "price_date",
        "split",
        "actual_price",
        coalesce("nearby_price", fallback_price).alias("estimated_price"),
    )


def _daily_prices(history: DataFrame, holdout_condition: Column) -> DataFrame:
    """Return one row per offer and date, with its `actual_price` and a `known` price set only for training rows."""
    rows = dated_observations(history.dropna(subset=list(OFFER_KEYS))).withColumn(
        "price", expr("IF(price > 0, price, NULL)")
    )
    medians = exact_median(rows, [*OFFER_KEYS, "price_date"], cluster_by=OFFER_KEYS)
    daily = medians.withColumnRenamed("median_price", "actual_price")
    split = (
        when(isnull("actual_price"), "missing")
        .when(holdout_condition, "test")
        .otherwise("train")
    )
    return daily.withColumn("split", split).withColumn(
        "known", expr("IF(split = 'train', actual_price, NULL)")
    )


def _with_nearby_price(daily: DataFrame) -> DataFrame:
    """Add `nearby_price`, `is_first_day` and the offer's mean log price as `offer_level`.

    `nearby_price` is a weighted median of the two known prices on each side, with double weight on the nearer ones, so
    a single promotion or misplaced decimal point next to the gap does not propagate to the estimate.
    """
    offer_window = Window.partitionBy(*OFFER_KEYS).orderBy("price_date")
    full_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbour_cols = {
        f"{func}_{offset}": expr(f"{func}(known, {offset}) IGNORE NULLS").over(
            offer_window
        )
        for func in ("lag", "lead")
        for offset in (1, 2)
    }
    offer_cols = {
        "offer_level": avg(log("known")).over(full_window),
        "is_first_day": row_number().over(offer_window) == 1,
    }
    return (
        daily.withColumns({**neighbour_cols, **offer_cols})
        .withColumn(
            "votes",
            expr(
                "sort_array(array_compact(array(lag_2, lag_1, lag_1, lead_1, lead_1, lead_2)))"
            ),
        )
        .withColumn(
            "nearby_price",
            expr(
                "get(votes, int((array_size(votes) - 1) / 2)) / 2 + get(votes, int(array_size(votes) / 2)) / 2"
            ),
        )
        .drop("votes", *neighbour_cols)
    )


def _deterministic_mean(col_name: str) -> Column:
    """Compute the mean using decimal arithmetic so the result does not depend on row order."""
    return avg(col(col_name).cast("decimal(18, 9)")).cast("double")
