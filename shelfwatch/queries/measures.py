"""Price metrics beyond the median: indexes, category rollups, distortions and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import categories, distortions, indexes, sketches
from shelfwatch.operators.series import weekly_medians
from shelfwatch.plans.exports import sketch_table, store_monthly_sketches
from shelfwatch.session import new_scratch_path
from shelfwatch.sources import tables


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly price index per category from like-for-like offers."""
    return indexes.matched_price_index(tables.price_history(spark, data_dir))


def median_polish_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an overall weekly price index using median polish, robust to categories entering and leaving."""
    return indexes.median_polish_index(
        weekly_medians(tables.price_history(spark, data_dir))
    )


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category that controls for product turnover and avoids chain drift."""
    return indexes.fixed_effects_index(tables.price_history(spark, data_dir))


def category_tree_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly medians for every node of the category tree, for drill-down from top-level to leaf categories."""
    return categories.tree_medians(tables.price_history(spark, data_dir))


def category_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link category names across renames and ID changes so that their series can be merged."""
    return categories.category_lineages(tables.price_history(spark, data_dir))


def lineage_weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly medians per category lineage so that renamed categories keep their baseline."""
    return categories.lineage_medians(tables.price_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category and month, such as those caused by misplaced decimal points."""
    outliers_df = distortions.price_outliers(tables.price_history(spark, data_dir))
    return outliers_df.select(
        "category",
        "product_id",
        "merchant",
        "price_date",
        "price",
        "month_median",
        "score",
    )


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion count and the median price with and without promotions, per category and week."""
    return distortions.promo_effect(tables.price_history(spark, data_dir))


def mix_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's latest weekly change with its like-for-like change to isolate offer mix effects."""
    return distortions.mix_effect(tables.price_history(spark, data_dir))


def approx_weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly category medians with bounded memory and a single shuffle."""
    return sketches.approx_weekly_medians(tables.price_history(spark, data_dir))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and merge them into yearly price quantiles per category without rereading observations."""
    sketch_path = new_scratch_path(spark, "price-sketches")
    store_monthly_sketches(tables.price_history(spark, data_dir), sketch_path)
    return sketches.yearly_quantiles(sketch_table(spark, sketch_path).read())


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and offer counts per category and month, to detect sparse or changing coverage."""
    return sketches.approx_coverage(tables.price_history(spark, data_dir))
