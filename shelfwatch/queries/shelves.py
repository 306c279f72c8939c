"""Price analyses by offer, merchant, supplier and fresh-produce retailer."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import baskets, merchants, offers
from shelfwatch.sources import tables


def offer_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score per product and merchant, to trace an unusual price increase to a specific offer."""
    return offers.offer_scores(tables.price_history(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each offer's history into spells (periods of constant price) to show when and how often prices change."""
    return offers.price_spells(tables.price_history(spark, data_dir))


def repricing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, direction and magnitude of price changes per merchant and month."""
    return offers.repricing_activity(tables.price_history(spark, data_dir))


def price_rise_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and with what lag, one merchant follows another's price increase on the same product."""
    return offers.rise_followers(tables.price_history(spark, data_dir))


def promo_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's promotional discount against the regular price, and count promotions with no discount."""
    return offers.check_promotions(tables.price_history(spark, data_dir))


def permanent_reduction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether offers advertised as permanently reduced are cheaper than in the preceding eight weeks."""
    return offers.check_permanent_reductions(tables.price_history(spark, data_dir))


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest and most expensive merchant per product and week, with the price spread between them."""
    return merchants.product_price_spread(tables.price_history(spark, data_dir))


def merchant_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's weekly price level relative to the market median for the same products."""
    return merchants.merchant_price_levels(tables.price_history(spark, data_dir))


def merchant_category_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants within each category by price growth since the baseline period."""
    return merchants.merchant_inflation(tables.price_history(spark, data_dir))


def supplier_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise product price changes from 2025 to 2026 per supplier."""
    return merchants.supplier_changes(tables.price_history(spark, data_dir))


def basket_retailer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's fresh-produce basket cost with the market price of the same items."""
    return baskets.retailer_costs(tables.basket_history(spark, data_dir))


def basket_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fresh-produce item's median price across retailers per dashboard week, and its percent change."""
    return baskets.weekly_item_prices(tables.basket_history(spark, data_dir))
