"""Retail price monitoring on Apache Spark: from raw price feeds to inflation statistics and a dashboard report."""

__version__ = "0.1.0"
