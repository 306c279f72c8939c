"""DuckDB SQL equivalents of the queries in `shelfwatch.queries.yearly`."""

from shelfwatch.queries.sql_fragments import (
    CATEGORISED_HISTORY_CTE,
    SERIES_CTES,
    TRENDS_CTES,
    WEEK_START,
    direction,
    pct_change,
    round_half_even_sql,
)

_YEARLY_CTE = """
yearly AS (
    SELECT category, year, count(price) AS observation_count, median(price) AS median_price, favg(price) AS mean_price
    FROM kept GROUP BY ALL)"""

_YEARLY_ANALYSIS_CTES = f"""
{SERIES_CTES}, {TRENDS_CTES}, {_YEARLY_CTE},
wide AS (
    SELECT category, max(median_price) FILTER (year = 2024) AS median_2024,
           max(median_price) FILTER (year = 2025) AS median_2025, max(median_price) FILTER (year = 2026) AS median_2026,
           median_2026 / nullif(median_2024, 0) AS ratio
    FROM yearly GROUP BY category),
changed AS (
    SELECT *, {round_half_even_sql(pct_change("median_2026", "median_2025"), 1)} AS pct_change_25_26,
           {round_half_even_sql(pct_change("median_2026", "median_2024"), 1)} AS pct_change_24_26
    FROM wide),
study AS (
    SELECT changed.* EXCLUDE (ratio), {direction("pct_change_25_26")} AS direction_25_26,
           {direction("pct_change_24_26")} AS direction_24_26,
           {round_half_even_sql("CASE WHEN ratio >= 0 THEN (sqrt(ratio) - 1) * 100 END", 2)} AS cagr, slope_per_month, r_squared
    FROM changed JOIN trends USING (category) WHERE basis = 'mean')"""

_REPRESENTATIVES_CTES = f"""
{CATEGORISED_HISTORY_CTE},
distances AS (
    SELECT *, round(abs(price - category_median), 9) AS dist
    FROM (SELECT *, median(price) OVER (PARTITION BY category) AS category_median
          FROM kept WHERE price_date <= DATE '2024-12-22')),
representatives AS (
    SELECT category, product_id, product_name, price, category_median FROM distances WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY category ORDER BY dist, price_date, product_id, merchant, price, product_name) = 1)"""

YEARLY_MEDIAN = f"""
WITH {CATEGORISED_HISTORY_CTE}, {_YEARLY_CTE}
SELECT n.* EXCLUDE (mean_price), {round_half_even_sql(pct_change("n.median_price", "o.median_price"), 1)} AS pct_change
FROM yearly n LEFT JOIN yearly o ON o.category = n.category AND o.year = n.year - 1"""

MEAN_MEDIAN_GAP = f"""
WITH {CATEGORISED_HISTORY_CTE}, {_YEARLY_CTE}
SELECT *, (row_number() OVER (ORDER BY diff_pct DESC NULLS LAST, year, category))::INT AS rank
FROM (SELECT year, category, mean_price, median_price,
             {round_half_even_sql(pct_change("mean_price", "median_price"), 1)} AS diff_pct
      FROM yearly)"""

DIRECTION_COUNTS = f"""
WITH {_YEARLY_ANALYSIS_CTES}
SELECT from_year, 2026 AS to_year, direction, count(*) AS category_count
FROM (SELECT 2025 AS from_year, direction_25_26 AS direction FROM study
      UNION ALL SELECT 2024, direction_24_26 FROM study)
WHERE direction IS NOT NULL GROUP BY from_year, direction"""

TOP_YEARLY_CHANGE = f"""
WITH {_YEARLY_ANALYSIS_CTES}
SELECT (row_number() OVER (ORDER BY pct_change_24_26 DESC NULLS LAST, category))::INT AS rank,
       category, median_2024, median_2025, median_2026, pct_change_25_26, pct_change_24_26
FROM study QUALIFY rank <= 15"""

YEARLY_PRICE_ANALYSIS = f"WITH {_YEARLY_ANALYSIS_CTES} SELECT * FROM study"

STEADY_RISERS = f"""
WITH {_YEARLY_ANALYSIS_CTES}
SELECT (row_number() OVER (ORDER BY slope_per_month DESC, category))::INT AS rank, category, slope_per_month, r_squared
FROM study WHERE slope_per_month > 0.1 AND r_squared > 0.5"""

RELIABLE_GROWERS = f"""
WITH {_YEARLY_ANALYSIS_CTES}
SELECT (row_number() OVER (ORDER BY cagr DESC, category))::INT AS rank, category, cagr, slope_per_month, r_squared
FROM study WHERE cagr > 5 AND r_squared > 0.7"""

RANK_CATEGORIES = f"""
WITH {_YEARLY_ANALYSIS_CTES}
SELECT *, (row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, category))::INT AS rank
FROM (SELECT 'cagr' AS metric, category, cagr AS value FROM study
      UNION ALL SELECT 'slope_per_month', category, slope_per_month FROM study)"""

DISTANCE_TO_MEDIAN = f"""
WITH {_REPRESENTATIVES_CTES}
SELECT category, product_id, merchant, price_date, price, category_median, dist FROM distances"""

REPRESENTATIVE_PRODUCT = f"WITH {_REPRESENTATIVES_CTES} SELECT * FROM representatives"

REPRESENTATIVE_BASKET_COST = f"""
WITH {_REPRESENTATIVES_CTES},
basket AS (SELECT DISTINCT product_id FROM representatives WHERE product_id IS NOT NULL),
prices AS (
    SELECT product_id, {WEEK_START} AS seen, median(price) AS price FROM price_history
    WHERE isfinite(price) AND price_date IS NOT NULL GROUP BY ALL),
mondays AS (
    SELECT unnest(generate_series(DATE '2024-12-16', max(price_date), INTERVAL 7 DAY))::DATE AS week_start
    FROM price_history),
costs AS (
    SELECT week_start, count(*) AS product_count, count(*) FILTER (seen = week_start) AS observed_count,
           sum(price) AS basket_cost
    FROM (SELECT * FROM basket JOIN mondays ON true) wanted
    ASOF LEFT JOIN prices ON prices.product_id = wanted.product_id AND week_start >= seen
    GROUP BY week_start)
SELECT *, 100 * basket_cost / nullif(first_value(basket_cost) OVER (ORDER BY week_start), 0) AS cost_index FROM costs"""
