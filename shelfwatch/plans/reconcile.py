"""Reconciliation of a published report before a full rebuild replaces it.

The light refresh drops late-arriving rows and same-date corrections, so its weekly medians drift from a full rebuild's.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwatch.functions.numbers import pct_change, round_half_even
from shelfwatch.operators.series import weekly_medians
from shelfwatch.plans.history import CELL_KEYS
from shelfwatch.sources.report_document import read_report, extract_report_series


def audit_report(report_path: str, observations: DataFrame) -> DataFrame:
    """Compare weekly medians recomputed from `observations` with the published ones, both rounded to the cent.

    `status` is `added` if the report has no matching median, otherwise `same` or `revised`. The report is not modified.
    """
    report = read_report(observations.sparkSession, report_path)
    published = extract_report_series(report).selectExpr(
        *CELL_KEYS, "median_price AS published_median"
    )
    rebuilt = weekly_medians(observations).filter("median_price IS NOT NULL")
    joined = rebuilt.withColumn(
        "rebuilt_median", round_half_even("median_price", 2)
    ).join(published, list(CELL_KEYS), "left")
    status = """CASE WHEN published_median IS NULL THEN 'added'
                     WHEN published_median = rebuilt_median THEN 'same' ELSE 'revised' END"""
    return joined.select(
        *CELL_KEYS,
        "observation_count",
        "published_median",
        "rebuilt_median",
        round_half_even(pct_change("rebuilt_median", "published_median"), 1).alias(
            "revision_pct"
        ),
        expr(status).alias("status"),
    )
