"""Price indexes that, unlike a plain median, control for changes in the product or category mix."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lag,
    log,
    median,
    min_by,
    struct,
    unix_date,
)

from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.observations import (
    OFFER_KEYS,
    categorised_observations,
    filter_positive_prices,
)
from shelfwatch.operators.offers import weekly_offer_prices
from shelfwatch.session import materialize

POLISH_SWEEPS = 10


def matched_price_index(observations: DataFrame) -> DataFrame:
    """Compute a chained weekly Jevons index per category, starting at 100.

    Each `link` is the geometric mean of the price ratios of offers observed in both this week and the category's
    previous week. Ratios are first aggregated by the week each offer was last seen. The category's previous week is
    then selected from that small result, which avoids an offer-level join.
    """
    offer_window = Window.partitionBy(*OFFER_KEYS, "category").orderBy("week_start")
    prices = weekly_offer_prices(
        categorised_observations(filter_positive_prices(observations, OFFER_KEYS)),
        [*OFFER_KEYS, "category"],
    )
    ratios = (
        prices.withColumns(
            {
                "last_seen": lag("week_start").over(offer_window),
                "log_ratio": log(
                    col("median_price") / lag("median_price").over(offer_window)
                ),
            }
        )
        .groupBy("category", "week_start", "last_seen")
        .agg(count("*").alias("offers"), avg("log_ratio").alias("log_link"))
    )
    latest_link = F.max(struct("last_seen", "offers", "log_link")).alias("step")
    candidate_links = ratios.groupBy("category", "week_start").agg(latest_link)

    category_window = Window.partitionBy("category").orderBy("week_start")
    links = candidate_links.withColumn(
        "previous_week", lag("week_start").over(category_window)
    ).selectExpr(
        "category",
        "week_start",
        "IF(step.last_seen = previous_week, step.offers, 0) AS matched_count",
        "IF(step.last_seen = previous_week, step.log_link, 0) AS log_link",
    )
    price_index = 100 * exp(F.sum("log_link").over(category_window))
    return links.withColumns(
        {"link": exp("log_link"), "price_index": price_index}
    ).drop("log_link")


def median_polish_index(
    weekly_df: DataFrame, num_iterations: int = POLISH_SWEEPS
) -> DataFrame:
    """One weekly index over all categories, starting at 100, by Tukey's median polish of the log weekly medians.

    Every sweep sets the category effects and then the week effects to the median of what the others leave unexplained.
    It works on the weekly cells alone: one row per category and week, however many observations lie behind them.
    """
    category_effect = median(expr("level - week_effect")).over(
        Window.partitionBy("category")
    )
    week_effect = median(expr("level - category_effect")).over(
        Window.partitionBy("week_start")
    )
    effects = weekly_df.where("median_price > 0").selectExpr(
        "category", "week_start", "ln(median_price) AS level", "0D AS week_effect"
    )
    for _ in range(num_iterations):
        effects = effects.withColumn("category_effect", category_effect).withColumn(
            "week_effect", week_effect
        )

    effects_by_week = materialize(
        effects.groupBy("week_start").agg(
            count("*").alias("category_count"), F.max("week_effect").alias("effect")
        )
    )
    base_effect = effects_by_week.select(min_by("effect", "week_start")).scalar()
    return effects_by_week.withColumn(
        "price_index", 100 * exp(col("effect") - base_effect)
    ).drop("effect")


def fixed_effects_index(observations: DataFrame) -> DataFrame:
    """Compute a monthly time-product-dummy index per category.

    Fits log price = product effect + month effect by least squares. The earliest month is 100, and months not
    connected to it through shared products have a null index. Demeaning each product's log prices removes the product
    effects and leaves one normal equation per month. Each task pre-aggregates the equations of its own products, so
    the solver only receives a month-by-month matrix per category.
    """
    product_keys = ("category", "product_id")
    priced_df = categorised_observations(
        filter_positive_prices(observations, ["product_id"])
    )
    with_month = priced_df.withColumn("month", unix_date("month_start"))
    price_histories = (
        exact_median(with_month, [*product_keys, "month"], cluster_by=product_keys)
        .groupBy(*product_keys)
        .agg(expr("collect_list(struct(month, ln(median_price) AS level)) AS history"))
        .selectExpr("category", "history.month AS months", "history.level AS levels")
    )
    equations = (
        _partial_equations(price_histories)
        .groupBy("category", "month", "other_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("products", "coefficient", "target"))
        )
    )
    return _solve_equations(equations).selectExpr(
        "category",
        "date_from_unix_date(month) AS month_start",
        "product_count",
        "100 * exp(effect) AS price_index",
    )


def _partial_equations(price_histories: DataFrame) -> DataFrame:
    """Build sparse normal equations per batch of products. Diagonal entries hold the right-hand side in `target`."""

    def build_equations(batches):
        for batch in batches:
            category_pdfs = []
            for category, products in batch.groupby("category", sort=False):
                months, month_idx = np.unique(
                    np.concatenate(products["months"].to_numpy()), return_inverse=True
                )
                month_counts = products["months"].map(len).to_numpy()
                product_idx = np.repeat(np.arange(len(products)), month_counts)
                log_prices = np.concatenate(products["levels"].to_numpy())
                demeaned = (
                    log_prices
                    - (np.bincount(product_idx, log_prices) / month_counts)[product_idx]
                )

                incidence = np.zeros((len(products), len(months)))
                incidence[product_idx, month_idx] = 1
                cooccurrence = incidence.T @ incidence
                coefficients = (
                    np.diag(cooccurrence.diagonal())
                    - (incidence.T / month_counts) @ incidence
                )
                rows, cols = np.nonzero(cooccurrence)
                entries = {
                    "category": category,
                    "month": months[rows],
                    "other_month": months[cols],
                    "products": cooccurrence[rows, cols].astype("int64"),
                    "coefficient": coefficients[rows, cols],
                    "target": np.where(
                        rows == cols, np.bincount(month_idx, demeaned)[rows], 0.0
                    ),
                }
                category_pdfs.append(pd.DataFrame(entries))
            if category_pdfs:
                yield pd.concat(category_pdfs)

    schema = "category string, month int, other_month int, products bigint, coefficient double, target double"
    return price_histories.sortWithinPartitions("category").mapInPandas(
        build_equations, schema
    )


def _solve_equations(equations: DataFrame) -> DataFrame:
    """Solve for each month's `effect` relative to the category's earliest month, or null if they are not connected."""

    def solve_category(entries: pd.DataFrame) -> pd.DataFrame:
        months, rows = np.unique(entries["month"], return_inverse=True)
        cols = np.searchsorted(months, entries["other_month"])
        cooccurrence, coefficients = np.zeros((2, len(months), len(months)))
        cooccurrence[rows, cols] = entries["products"]
        coefficients[rows, cols] = entries["coefficient"]

        connected = cooccurrence[0] > 0
        while (
            reachable := cooccurrence[connected].any(axis=0)
        ).sum() > connected.sum():
            connected = reachable
        free = np.flatnonzero(connected)[1:]

        effects = np.where(connected, 0.0, np.nan)
        effects[free] = np.linalg.solve(
            coefficients[np.ix_(free, free)], np.bincount(rows, entries["target"])[free]
        )
        product_counts = cooccurrence.diagonal().astype("int64")
        category = entries["category"].iloc[0]
        return pd.DataFrame(
            {
                "category": category,
                "month": months,
                "product_count": product_counts,
                "effect": effects,
            }
        )

    schema = "category string, month int, product_count bigint, effect double"
    return equations.groupBy("category").applyInPandas(solve_category, schema)
