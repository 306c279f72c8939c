"""DuckDB reference SQL for the final tables of `shelfwatch.queries.streams`, computed as a single batch."""

from shelfwatch.queries.feeds_sql import PRICE_DOCUMENTS
from shelfwatch.queries.sql_fragments import (
    DAILY_CTES,
    IDENTITY_COLUMNS_SQL,
    SERIES_CTES,
    YEAR_WEEK,
    categorised_rows_sql,
    growth_ctes,
    pct_change,
    round_half_even_sql,
)

_VALID_OFFERS_CTES = f"{DAILY_CTES}, used AS (SELECT * FROM valid WHERE product_id IS NOT NULL AND merchant IS NOT NULL AND price > 0)"

STREAM_INGEST_PRICE_FEED = f"""
WITH {PRICE_DOCUMENTS}
SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM observations WHERE price_date IS NOT NULL"""

STREAM_WEEKLY_MEDIAN = f"""
WITH {DAILY_CTES}, counted AS (SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM valid WHERE landed_at::DATE - (week_start + 6) <= 7)
SELECT category, week_start, {YEAR_WEEK} AS year_week, count(price) AS observation_count, median(price) AS median_price
FROM ({categorised_rows_sql("counted")}) GROUP BY category, week_start"""

STREAM_BASELINE_CHANGE = f"""
WITH {SERIES_CTES}, {growth_ctes()}, {DAILY_CTES},
days AS (
    SELECT category, price_date, median(price) AS median_price
    FROM ({categorised_rows_sql(f"(SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM valid WHERE price IS NOT NULL)")}) GROUP BY ALL)
SELECT days.*, baseline, {round_half_even_sql(pct_change("median_price", "baseline"), 1)} AS pct_from_baseline
FROM days LEFT JOIN growth USING (category)"""

STREAM_CURRENT_PRICES = f"""
WITH {_VALID_OFFERS_CTES}
SELECT product_id, merchant, price_date, price, promo, category_name, row_id FROM used
QUALIFY row_number() OVER (
    PARTITION BY product_id, merchant ORDER BY price_date DESC, landed_at DESC, row_id DESC) = 1"""

STREAM_PRICE_CHANGES = f"""
WITH {_VALID_OFFERS_CTES},
accepted AS (
    SELECT * FROM used
    QUALIFY price_date = max(price_date) OVER (PARTITION BY product_id, merchant ORDER BY landed_at, row_id))
SELECT *, {round_half_even_sql(pct_change("new_price", "old_price"), 1)} AS pct_change
FROM (SELECT row_id, product_id, merchant, price_date,
             lag(price) OVER (PARTITION BY product_id, merchant ORDER BY landed_at, row_id) AS old_price,
             price AS new_price
      FROM accepted)
WHERE new_price <> old_price"""

STREAM_LOAD_MONITOR = f"""
WITH {DAILY_CTES}
SELECT landed_at::DATE - days_in::INT AS window_start, coalesce(merchant, 'not found') AS merchant,
       count(*) AS row_count,
       count(*) FILTER (price_date IS NULL) AS bad_date_count, count(*) FILTER (price IS NULL) AS no_price_count,
       count(*) FILTER (landed_at::DATE - price_date > 7) AS stale_count
FROM (SELECT *, unnest(range(7)) AS days_in FROM parsed) GROUP BY 1, 2"""
