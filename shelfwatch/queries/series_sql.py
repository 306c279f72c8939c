"""DuckDB reference SQL for `shelfwatch.queries.series`."""

from shelfwatch.queries.sql_fragments import (
    FINITE_PRICE,
    SERIES_CTES,
    TRENDS_CTES,
    WEEK_START,
    YEAR_WEEK,
    growth_ctes,
    month_number_sql,
    round_half_even_sql,
    weekly_series_ctes,
)

WEEKLY_MEDIAN = f"""
WITH {SERIES_CTES}
SELECT category, week_start, {YEAR_WEEK} AS year_week, observation_count, median_price FROM weekly"""

WEEK_CALENDAR = f"""
WITH {SERIES_CTES}
SELECT week_start, {YEAR_WEEK} AS year_week, week_index, week_index < 8 AS in_baseline, count(category) AS row_count,
       count(DISTINCT category) AS category_count, max(price_date) AS last_date, count(category) = 0 AS is_missing
FROM calendar LEFT JOIN kept USING (week_start) GROUP BY week_start, week_index"""

FILL_WEEK_GAPS = f"""
WITH {SERIES_CTES}
SELECT category, week_start, {YEAR_WEEK} AS year_week, week_index, median_price FROM dense"""

WEEKLY_MATRIX = f"""
WITH {SERIES_CTES}
SELECT category, list({YEAR_WEEK} ORDER BY week_start) AS weeks, list(median_price ORDER BY week_start) AS medians
FROM dense WHERE week_start IN (SELECT week_start FROM weekly) GROUP BY category"""

MONTHLY_PRICES = f"""
WITH {SERIES_CTES}, {TRENDS_CTES}
SELECT category, month_start, {month_number_sql("month_start")} AS month_num,
       max(price) FILTER (basis = 'median') AS median_price, max(price) FILTER (basis = 'mean') AS mean_price,
       max(price) FILTER (basis = 'median_of_weeks') AS median_of_weeks
FROM monthly WHERE price IS NOT NULL GROUP BY category, month_start"""

BASELINE_HEATMAP = f"""
WITH {SERIES_CTES}, {growth_ctes()}
SELECT category, week_start, {YEAR_WEEK} AS year_week, baseline, {round_half_even_sql("change", 1)} AS pct_from_baseline
FROM from_baseline WHERE week_index >= 8"""

BASELINE_GROWTH = f"WITH {SERIES_CTES}, {growth_ctes()} SELECT * FROM growth"

PRODUCT_GROWTH = f"""
WITH kept AS (
    SELECT product_id, {WEEK_START} AS week_start, {FINITE_PRICE} AS price
    FROM price_history WHERE product_id IS NOT NULL AND price_date IS NOT NULL),
{weekly_series_ctes("product_id")}, {growth_ctes("product_id")}
SELECT * EXCLUDE (direction) FROM growth"""

LINEAR_TREND = f"WITH {SERIES_CTES}, {TRENDS_CTES} SELECT * FROM trends"
