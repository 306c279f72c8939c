"""DuckDB SQL equivalents of the queries in `shelfwatch.queries.daily`."""

from shelfwatch.queries.sql_fragments import (
    CATEGORY,
    DAILY_CTES,
    DOMINANT_WEEK_CTE,
    FILE_DATE,
    FINITE_PRICE,
    IDENTITY_COLUMNS_SQL,
    CATEGORISED_HISTORY_CTE,
    OBSERVATION_COLUMNS_SQL,
    YEAR_WEEK,
    categorised_rows_sql,
    month_number_sql,
)

_NEWEST_FILE = "(SELECT file_name FROM parsed ORDER BY file_date DESC NULLS LAST, file_name LIMIT 1)"
_DEDUP_ROW_NUMBER = f"row_number() OVER (PARTITION BY {IDENTITY_COLUMNS_SQL} ORDER BY landed_at, row_id)"

NORMALIZE_DAILY_PRICES = f"""
WITH {DAILY_CTES}
SELECT row_id, price_date, {YEAR_WEEK} AS year_week, week_start, {month_number_sql("price_date")} AS month_num,
       {CATEGORY} AS category, price,
       CASE WHEN price_date IS NULL THEN 'bad_date' WHEN category IS NULL THEN 'no_category'
            WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'price_not_positive' END AS problem
FROM parsed"""

NEWEST_SNAPSHOT = f"""
WITH {DAILY_CTES}
SELECT row_id, file_name, {FILE_DATE} AS file_date, product_id, merchant, category_name, price_date,
       {FINITE_PRICE} AS price
FROM daily_prices WHERE file_name = {_NEWEST_FILE}"""

FRESHNESS_CHECK = f"""
WITH {DAILY_CTES}
SELECT *, coalesce(latest_date <= last_data_date, false) AS up_to_date, file_name = {_NEWEST_FILE} AS is_newest
FROM (SELECT file_name, file_date, max(price_date) AS latest_date,
             (SELECT max(price_date) FROM price_history) AS last_data_date
      FROM parsed GROUP BY file_name, file_date)"""

DOMINANT_WEEK = f"""
WITH {DAILY_CTES}, {DOMINANT_WEEK_CTE}
SELECT * FROM (SELECT file_name, file_date, max(price_date) AS latest_date FROM parsed GROUP BY ALL)
LEFT JOIN (SELECT file_name, week_start, max(price_date) AS week_latest_date FROM dominant GROUP BY ALL)
USING (file_name)"""

DOMINANT_WEEK_ROWS = f"""
WITH {DAILY_CTES}, {DOMINANT_WEEK_CTE}
SELECT row_id, file_name, price_date, {YEAR_WEEK} AS year_week, week_start, file_latest_date
FROM dominant JOIN (SELECT file_name, max(price_date) AS file_latest_date FROM valid GROUP BY ALL) USING (file_name)"""

DEDUP_OBSERVATIONS = f"""
WITH {DAILY_CTES}
SELECT row_id, file_name, {OBSERVATION_COLUMNS_SQL}, count(*) OVER (PARTITION BY {IDENTITY_COLUMNS_SQL}) AS copy_count
FROM valid QUALIFY {_DEDUP_ROW_NUMBER} = 1"""

LOAD_AUDIT = f"""
WITH {DAILY_CTES}
SELECT file_name, count(*) AS row_count, count(*) FILTER (NOT dated) AS bad_date_count,
       count(*) FILTER (dated AND copy_number > 1) AS duplicate_count,
       count(*) FILTER (dated AND copy_number = 1) AS new_count,
       count(DISTINCT {CATEGORY}) FILTER (dated) AS category_count, count(DISTINCT week_start) AS week_count
FROM (SELECT *, price_date IS NOT NULL AS dated, {_DEDUP_ROW_NUMBER} AS copy_number FROM parsed) GROUP BY file_name"""

NEW_CATEGORIES = f"""
WITH {DAILY_CTES}, {CATEGORISED_HISTORY_CTE}
SELECT category, min(price_date) AS first_date, count(*) AS row_count, count(DISTINCT product_id) AS product_count
FROM ({categorised_rows_sql("valid")}) WHERE category NOT IN (SELECT category FROM kept) GROUP BY category"""

PRICE_CORRECTIONS = f"""
WITH {DAILY_CTES}
SELECT product_id, merchant, price_date, count(DISTINCT price) AS price_count,
       first(price ORDER BY landed_at, row_id) AS first_price, last(price ORDER BY landed_at, row_id) AS last_price,
       first(file_name ORDER BY landed_at, row_id) AS first_file,
       last(file_name ORDER BY landed_at, row_id) AS last_file
FROM valid WHERE product_id IS NOT NULL AND merchant IS NOT NULL AND price IS NOT NULL
GROUP BY ALL HAVING price_count >= 2"""

SNAPSHOT_CHANGES = f"""
WITH {DAILY_CTES},
files AS (
    SELECT file_name, row_number() OVER (ORDER BY file_date, file_name) AS place
    FROM (SELECT DISTINCT file_name, file_date FROM parsed WHERE file_date IS NOT NULL)),
listings AS (
    SELECT place, product_id, merchant, last(price ORDER BY row_id) AS price FROM parsed JOIN files USING (file_name)
    WHERE product_id IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL),
later AS (SELECT place, product_id, merchant, price AS new_price, true AS is_listed FROM listings),
earlier AS (SELECT place + 1 AS place, product_id, merchant, price AS old_price, true AS was_listed FROM listings)
SELECT file_name, product_id, merchant,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
            WHEN old_price IS DISTINCT FROM new_price THEN 'repriced' END AS change, old_price, new_price
FROM (SELECT * FROM later FULL JOIN earlier USING (place, product_id, merchant)) JOIN files USING (place)
WHERE place > 1 AND change IS NOT NULL"""
