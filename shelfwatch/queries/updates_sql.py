"""DuckDB reference SQL for `shelfwatch.queries.updates`."""

from shelfwatch.queries.sql_fragments import (
    DAILY_CTES,
    DOMINANT_WEEK_CTE,
    FINITE_PRICE,
    IDENTITY_COLUMNS_SQL,
    CATEGORISED_HISTORY_CTE,
    OBSERVATION_COLUMNS_SQL,
    categorised_rows_sql,
    dense_series_ctes,
    round_half_even_sql,
    weekly_series_ctes,
)

_FILES_CTES = f"""
{DAILY_CTES}, {DOMINANT_WEEK_CTE},
files AS (
    SELECT *, row_number() OVER (ORDER BY file_date, file_name) AS place
    FROM (SELECT file_name, file_date, week_start AS week, max(price_date) AS week_latest FROM dominant
          WHERE file_date IS NOT NULL GROUP BY ALL)
    JOIN (SELECT file_name, max(price_date) AS latest FROM valid GROUP BY ALL) USING (file_name))"""

# Computes the medians after each file in `applied`; `since` is the position of the file that started its active rows.
_ACTIVE_MEDIANS_CTES = f"""
active AS (
    SELECT DISTINCT step.place, step.file_name, {IDENTITY_COLUMNS_SQL}
    FROM applied step JOIN applied source ON source.place BETWEEN step.since AND step.place
    JOIN dominant ON dominant.file_name = source.file_name),
active_medians AS (
    SELECT place, file_name, category, week_start, count(price) AS observation_count, median(price) AS median_price
    FROM ({categorised_rows_sql("active")}) GROUP BY ALL)"""

_HISTORY_CTE = (
    f"history AS (SELECT * REPLACE ({FINITE_PRICE} AS price) FROM price_history)"
)

ACCUMULATE_WEEK = f"""
WITH {_FILES_CTES},
applied AS (
    SELECT *, 1 + (SELECT coalesce(max(place), 0) FROM files other
                   WHERE other.place < files.place AND other.week <> files.week) AS since
    FROM files),
{_ACTIVE_MEDIANS_CTES}
SELECT * EXCLUDE (place) FROM active_medians"""

UPSERT_WEEKLY = f"""
WITH {CATEGORISED_HISTORY_CTE}, {DAILY_CTES},
stored AS (SELECT category, week_start, median(price) AS old, true AS was_stored FROM kept GROUP BY ALL),
incoming AS (
    SELECT category, week_start, median(price) AS new, true AS came_in
    FROM ({categorised_rows_sql(f"(SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM valid)")}) GROUP BY ALL),
weekly AS (SELECT * FROM stored FULL JOIN incoming USING (category, week_start)), {dense_series_ctes()}
SELECT category, week_start, IF(came_in, new, old) AS median_price,
       CASE WHEN came_in AND was_stored THEN 'updated' WHEN came_in THEN 'inserted' WHEN was_stored THEN 'kept'
            ELSE 'gap' END AS action
FROM dense"""

MERGE_DAILY_INTO_HISTORY = f"""
WITH {DAILY_CTES}, {_HISTORY_CTE}
SELECT {OBSERVATION_COLUMNS_SQL} FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM valid)
QUALIFY row_id IS NULL OR row_number() OVER (PARTITION BY {IDENTITY_COLUMNS_SQL} ORDER BY landed_at NULLS FIRST, row_id) = 1"""

REFRESH_REPORT = f"""
WITH RECURSIVE {CATEGORISED_HISTORY_CTE}, {_FILES_CTES},
walk(place, file_name, is_applied, mark, week, since) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, false, max(price_date), NULL::DATE, NULL::BIGINT FROM price_history
    UNION ALL
    SELECT f.place, f.file_name, coalesce(f.latest > w.mark, true) AS fresh,
           CASE WHEN NOT fresh THEN w.mark WHEN f.week = w.week THEN greatest(w.mark, f.week_latest)
                ELSE f.week_latest END,
           IF(fresh, f.week, w.week), IF(fresh AND f.week IS DISTINCT FROM w.week, f.place, w.since)
    FROM walk w JOIN files f ON f.place = w.place + 1),
applied AS (SELECT * FROM walk WHERE is_applied), {_ACTIVE_MEDIANS_CTES},
weekly AS (
    SELECT category, week_start, last(median_price ORDER BY place) AS median_price
    FROM (SELECT 0 AS place, category, week_start, median(price) AS median_price FROM kept GROUP BY category, week_start
          UNION ALL BY NAME SELECT * FROM active_medians)
    GROUP BY ALL), {dense_series_ctes()}
SELECT category, week_start, {round_half_even_sql("median_price", 2)} AS median_price FROM dense"""

REFRESH_REPORT_LOSSLESS = f"""
WITH {DAILY_CTES}, {_HISTORY_CTE},
kept AS ({categorised_rows_sql(f"(SELECT {IDENTITY_COLUMNS_SQL} FROM history UNION SELECT {IDENTITY_COLUMNS_SQL} FROM valid)")}), {weekly_series_ctes()}
SELECT category, week_start, coalesce(observation_count, 0) AS observation_count, median_price FROM dense"""

RECONCILE_REPORT = f"""
WITH published AS (SELECT category, week_start, median_price AS published_median FROM ({REFRESH_REPORT})),
merged AS ({MERGE_DAILY_INTO_HISTORY}),
medians AS (
    SELECT category, week_start, count(price) AS observation_count, median(price) AS median_price
    FROM ({categorised_rows_sql("merged")}) GROUP BY ALL),
rebuilt AS (SELECT *, {round_half_even_sql("median_price", 2)} AS rebuilt_median FROM medians WHERE median_price IS NOT NULL)
SELECT category, week_start, observation_count, published_median, rebuilt_median,
       {round_half_even_sql("(rebuilt_median - published_median) / nullif(published_median, 0) * 100", 1)} AS revision_pct,
       CASE WHEN published_median IS NULL THEN 'added' WHEN published_median = rebuilt_median THEN 'same'
            ELSE 'revised' END AS status
FROM rebuilt LEFT JOIN published USING (category, week_start)"""
