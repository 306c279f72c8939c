"""DuckDB reference SQL for `shelfwatch.queries.reports`."""

from shelfwatch.queries.archive_sql import MERGE_PRICE_ARCHIVE
from shelfwatch.queries.feeds_sql import INGEST_PRICE_FEED
from shelfwatch.queries.sql_fragments import (
    DAILY_CTES,
    IDENTITY_COLUMNS_SQL,
    SERIES_CTES,
    TRENDS_CTES,
    YEAR_WEEK,
    categorised_rows_sql,
    growth_ctes,
    round_half_even_sql,
    score_ctes,
    weekly_series_ctes,
)
from shelfwatch.queries.yearly_sql import YEARLY_PRICE_ANALYSIS
from shelfwatch.sources.tables import OBSERVATION_TYPES


def _statistics_sql(observations: str, trend_basis: str) -> str:
    return f"""
WITH kept AS ({categorised_rows_sql(observations)}), {weekly_series_ctes()}, {growth_ctes()}, {score_ctes()}, {TRENDS_CTES}
SELECT category, weeks_priced, cagr, slope_per_month, r_squared, direction, pct_from_baseline, pct_typical,
       {round_half_even_sql("z", 2)} AS zscore, {round_half_even_sql("wow", 1)} AS wow_latest
FROM (SELECT category, count(median_price) AS weeks_priced FROM weekly GROUP BY ALL)
JOIN growth USING (category) JOIN scores USING (category) JOIN trends USING (category)
WHERE basis = '{trend_basis}'"""


REPORT_HEADER = f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT (SELECT max(price_date) FROM price_history) AS last_data_date,
       (SELECT count(*) FROM calendar) AS week_count,
       (SELECT count(DISTINCT category) FROM kept) AS category_count,
       (SELECT {YEAR_WEEK} FROM current_week) AS last_week,
       (SELECT {YEAR_WEEK} FROM previous_week) AS prev_week,
       (SELECT {YEAR_WEEK} FROM year_ago_week) AS last_year_week,
       (SELECT min(week_start) || ' — ' || max(week_start) FROM calendar WHERE week_index < 8) AS baseline_period,
       8 AS baseline_weeks_count"""

REBUILD_REPORT = _statistics_sql("price_history", "median")

RESTORE_REPORT_SERIES = f"""
WITH {SERIES_CTES}
SELECT category, week_start, {YEAR_WEEK} AS year_week, {round_half_even_sql("median_price", 2)} AS median_price FROM dense"""

ARCHIVE_TO_REPORT = _statistics_sql(f"({MERGE_PRICE_ARCHIVE})", "median")

BOOTSTRAP_REPORT = _statistics_sql(
    f"(WITH {DAILY_CTES} SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM valid)",
    "median_of_weeks",
)

INGEST_TO_REPORT = _statistics_sql(
    f"(SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM ({INGEST_PRICE_FEED}))",
    "median_of_weeks",
)

_INGESTED_COLUMNS = ", ".join(
    f"nullif({name}, '')" if dtype == "string" else name
    for name, dtype in OBSERVATION_TYPES.items()
)

INGEST_MERGE_REBUILD = f"""
WITH price_history AS MATERIALIZED (({MERGE_PRICE_ARCHIVE}) UNION SELECT {_INGESTED_COLUMNS} FROM ({INGEST_PRICE_FEED}))
SELECT * FROM (SELECT category, count(*) AS row_count FROM ({categorised_rows_sql("price_history")}) GROUP BY ALL)
JOIN ({REBUILD_REPORT}) USING (category)
LEFT JOIN (SELECT category, pct_change_25_26, pct_change_24_26 FROM ({YEARLY_PRICE_ANALYSIS})) USING (category)"""
