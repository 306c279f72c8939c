"""DuckDB SQL equivalents of the exact (non-approximate) queries in `shelfwatch.queries.measures`."""

from shelfwatch.queries.sql_fragments import (
    CATEGORISED_HISTORY_CTE,
    SERIES_CTES,
    WEEK_START,
    pct_change,
    round_half_even_sql,
    score_ctes,
)

_CATEGORY_IDS = r"""CASE WHEN regexp_full_match(category_codes, '\s*\[\s*[+-]?\d+\s*(,\s*[+-]?\d+\s*)*\]\s*')
    THEN try_cast(regexp_extract_all(category_codes, '-?\d+') AS BIGINT[]) END"""

MATCHED_PRICE_INDEX = f"""
WITH {CATEGORISED_HISTORY_CTE},
prices AS (
    SELECT category, product_id, merchant, week_start, median(price) AS price,
           dense_rank() OVER (PARTITION BY category ORDER BY week_start) AS step
    FROM kept WHERE product_id IS NOT NULL AND merchant IS NOT NULL AND price > 0
    GROUP BY category, product_id, merchant, week_start),
links AS (
    SELECT n.category, n.week_start, count(o.price) AS matched_count,
           coalesce(exp(avg(ln(n.price / o.price))), 1) AS link
    FROM prices n LEFT JOIN prices o
    ON o.category = n.category AND o.product_id = n.product_id AND o.merchant = n.merchant AND o.step = n.step - 1
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY week_start) AS price_index FROM links"""

_POLISH_SWEEPS = ",".join(
    f"""
categories_{sweep} AS MATERIALIZED (
    SELECT category, median(y - effect) AS effect FROM cells JOIN weeks_{sweep - 1} USING (week_start) GROUP BY ALL),
weeks_{sweep} AS MATERIALIZED (
    SELECT week_start, count(*) AS category_count, median(y - effect) AS effect
    FROM cells JOIN categories_{sweep} USING (category) GROUP BY ALL)"""
    for sweep in range(1, 11)
)

MEDIAN_POLISH_INDEX = f"""
WITH {SERIES_CTES},
cells AS MATERIALIZED (SELECT category, week_start, ln(median_price) AS y FROM weekly WHERE median_price > 0),
weeks_0 AS (SELECT DISTINCT week_start, 0 AS effect FROM cells), {_POLISH_SWEEPS}
SELECT week_start, category_count, 100 * exp(effect - first_value(effect) OVER (ORDER BY week_start)) AS price_index
FROM weeks_10"""

CATEGORY_TREE_MEDIANS = f"""
SELECT category_code, week_start, count(*) AS observation_count, count(DISTINCT product_id) AS product_count,
       median(price) AS median_price
FROM (SELECT unnest(list_distinct({_CATEGORY_IDS})) AS category_code, {WEEK_START} AS week_start, product_id, price
      FROM price_history WHERE price_date IS NOT NULL AND isfinite(price))
GROUP BY ALL"""

CATEGORY_LINEAGE = f"""
WITH RECURSIVE {CATEGORISED_HISTORY_CTE},
named AS (SELECT category, price_date, ({_CATEGORY_IDS})[-1] AS leaf_id FROM kept WHERE category <> 'Not found'),
spans AS (SELECT category, min(price_date) AS first_date, max(price_date) AS last_date FROM named GROUP BY ALL),
uses AS (SELECT DISTINCT category, leaf_id FROM named),
links AS (SELECT DISTINCT a.category AS here, b.category AS there FROM uses a JOIN uses b USING (leaf_id)),
reach(category, other) AS (
    SELECT category, category FROM spans UNION SELECT category, there FROM reach JOIN links ON here = other)
SELECT own.*, first(kin.category ORDER BY kin.last_date DESC, kin.category) AS current_name, count(*) AS lineage_size
FROM spans own JOIN reach USING (category) JOIN spans kin ON kin.category = reach.other GROUP BY ALL"""

LINEAGE_WEEKLY_MEDIAN = f"""
WITH {CATEGORISED_HISTORY_CTE}
SELECT current_name, week_start, count(price) AS observation_count, median(price) AS median_price
FROM kept JOIN ({CATEGORY_LINEAGE}) USING (category) GROUP BY ALL"""

PRICE_OUTLIERS = f"""
WITH {CATEGORISED_HISTORY_CTE},
usual AS (
    SELECT category, month_start, median(price) AS month_median, greatest(1.4826 * mad(price), 0.01) AS scale
    FROM kept GROUP BY ALL)
SELECT * FROM (
    SELECT category, product_id, merchant, price_date, price, month_median,
           {round_half_even_sql("(price - month_median) / scale", 2)} AS score
    FROM kept JOIN usual USING (category, month_start))
WHERE abs(score) > 5"""

PROMO_EFFECT = f"""
WITH {CATEGORISED_HISTORY_CTE},
flagged AS (SELECT *, coalesce(promo IN ('True', '1'), false) AS promoted FROM kept WHERE price IS NOT NULL)
SELECT *, {round_half_even_sql(pct_change("median_price", "regular_median"), 1)} AS promo_effect_pct
FROM (SELECT category, week_start, count(*) AS observation_count, count(*) FILTER (promoted) AS promo_count,
             median(price) AS median_price, median(price) FILTER (NOT promoted) AS regular_median,
             median(price) FILTER (promoted) AS promo_median
      FROM flagged GROUP BY ALL)"""

MIX_EFFECT = f"""
WITH {SERIES_CTES}, {score_ctes()},
offers AS (
    SELECT category, median(price) FILTER (week_start IN (FROM current_week)) AS later,
           median(price) FILTER (week_start IN (FROM previous_week)) AS earlier
    FROM kept WHERE product_id IS NOT NULL AND merchant IS NOT NULL AND price > 0
    GROUP BY category, product_id, merchant)
SELECT category, {round_half_even_sql("wow", 1)} AS wow_pct,
       {round_half_even_sql("100 * (geomean(later / earlier) - 1)", 1)} AS like_for_like_pct,
       count(later / earlier) AS matched_count, count(later) FILTER (earlier IS NULL) AS added_count,
       count(earlier) FILTER (later IS NULL) AS dropped_count
FROM latest LEFT JOIN offers USING (category) WHERE wow IS NOT NULL GROUP BY category, wow"""
