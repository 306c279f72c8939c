"""DuckDB SQL equivalents of the queries in `shelfwatch.queries.highlights`."""

from shelfwatch.queries.sql_fragments import (
    SERIES_CTES,
    pct_change,
    round_half_even_sql,
    score_ctes,
)


def _round_to_cents(*columns: str) -> str:
    return ", ".join(f"{round_half_even_sql(name, 2)} AS {name}" for name in columns)


def _top_five_query(metric: str, select_list: str) -> str:
    return f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT (row_number() OVER (ORDER BY round({metric}, 9) DESC, category))::INT AS rank, category, {select_list}
FROM scores WHERE {metric} IS NOT NULL QUALIFY rank <= 5"""


WOW_SERIES = f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT category, week_start, filled AS filled_median, IF(abs(change) < 1e-9, 0, change) AS wow_pct FROM changes"""

YOY_SERIES = f"""
WITH {SERIES_CTES}
SELECT n.category, n.week_start, strftime(n.week_start, '%G-W%V') AS year_week, n.median_price,
       o.median_price AS last_year_median, {round_half_even_sql(pct_change("n.median_price", "o.median_price"), 1)} AS yoy_pct
FROM weekly n LEFT JOIN weekly o ON o.category = n.category
    AND isoyear(o.week_start) = isoyear(n.week_start) - 1 AND week(o.week_start) = week(n.week_start)
WHERE n.median_price IS NOT NULL"""

LATEST_CHANGES = f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT category, {_round_to_cents("current_median", "prev_median", "last_year_median")},
       {round_half_even_sql("wow", 1)} AS wow_pct, {round_half_even_sql("yoy", 1)} AS yoy_pct
FROM latest"""

WOW_SUMMARY = f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT count(*) FILTER (wow >= 1e-9) AS increase, count(*) FILTER (wow <= -1e-9) AS decrease,
       count(*) FILTER (abs(wow) < 1e-9) AS unchanged
FROM latest"""

TOP_WOW = _top_five_query(
    "wow",
    f"{round_half_even_sql('wow', 1)} AS pct_change, {_round_to_cents('current_median', 'prev_median')}",
)

TOP_YOY = _top_five_query(
    "yoy",
    f"{round_half_even_sql('yoy', 1)} AS pct_change, {_round_to_cents('current_median', 'last_year_median')}",
)

ROBUST_ZSCORE = f"""
WITH {SERIES_CTES}, {score_ctes()}
SELECT category, IF(abs(centre) < 1e-9, 0, centre) AS centre, scale,
       {round_half_even_sql("wow", 1)} AS wow_latest, {round_half_even_sql("z", 2)} AS zscore
FROM scores"""

TOP_ZSCORE = _top_five_query(
    "z",
    f"{round_half_even_sql('z', 2)} AS zscore, {round_half_even_sql('wow', 1)} AS wow_pct, {_round_to_cents('current_median', 'prev_median')}",
)

WEEKLY_MOVERS_BACKFILL = f"""
WITH {SERIES_CTES}, {score_ctes()},
steps AS (SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS prev_week_start FROM priced_weeks),
moves AS (
    SELECT steps.*, n.category, {pct_change("n.median_price", "o.median_price")} AS change
    FROM steps JOIN weekly n USING (week_start)
    JOIN weekly o ON o.category = n.category AND o.week_start = prev_week_start)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY round(change, 9) DESC, category))::INT AS rank,
       category, prev_week_start, {round_half_even_sql("change", 1)} AS pct_change
FROM moves WHERE change IS NOT NULL QUALIFY rank <= 5"""
