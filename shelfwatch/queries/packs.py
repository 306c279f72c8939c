"""Pack size, unit price and shrinkflation queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import packs
from shelfwatch.sources import tables


def pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack sizes in kilograms, litres or pieces from product names, retaining names without a size."""
    return packs.pack_sizes(tables.pack_history(spark, data_dir))


def unit_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly category medians per kilogram, litre or piece, so shrinkflation shows as a price increase."""
    return packs.unit_price_medians(tables.price_history(spark, data_dir))


def shrinking_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose pack size decreased while their price per kilogram, litre or piece increased."""
    return packs.shrinking_packs(tables.pack_history(spark, data_dir))


def relaunched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products relaunched under a new barcode, to keep series continuous and detect pack size reductions."""
    return packs.relaunched_products(tables.pack_history(spark, data_dir))
