"""DuckDB reference SQL for `shelfwatch.queries.shelves`."""

from shelfwatch.queries.sql_fragments import (
    CATEGORISED_HISTORY_CTE,
    OFFERS_CTE,
    growth_ctes,
    pct_change,
    round_half_even_sql,
    score_ctes,
    weekly_series_ctes,
)

_MERCHANT_PRICES_CTES = f"""
{OFFERS_CTE},
prices AS (
    SELECT product_id, week_start, merchant, median(price) AS price FROM offers WHERE merchant <> 'not found'
    GROUP BY product_id, week_start, merchant QUALIFY count(*) OVER (PARTITION BY product_id, week_start) >= 2)"""

_BASKETS_CTE = "baskets AS (SELECT * FROM basket_history WHERE item IS NOT NULL AND isfinite(price) AND price > 0)"

OFFER_ZSCORE = f"""
WITH {OFFERS_CTE}, {weekly_series_ctes("product_id, merchant", "offers")}, {score_ctes("product_id, merchant")}
SELECT product_id, merchant, {round_half_even_sql("wow", 1)} AS wow_latest, {round_half_even_sql("z", 2)} AS zscore
FROM scores WHERE wow IS NOT NULL"""

PRICE_SPELLS = f"""
WITH {OFFERS_CTE},
days AS (SELECT product_id, merchant, price_date, min(price) AS price FROM offers GROUP BY ALL),
steps AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id, merchant ORDER BY price_date) AS opens
    FROM days),
spells AS (
    SELECT product_id, merchant, price, min(price_date) AS start_date, max(price_date) AS last_date,
           count(*) AS date_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY product_id, merchant ORDER BY price_date) AS spell FROM steps)
    GROUP BY product_id, merchant, spell, price)
SELECT product_id, merchant, start_date, last_date, lead(start_date) OVER offer AS end_date, date_count, price,
       lag(price) OVER offer AS prev_price
FROM spells WINDOW offer AS (PARTITION BY product_id, merchant ORDER BY start_date)"""

REPRICING_ACTIVITY = f"""
WITH {OFFERS_CTE},
days AS (SELECT product_id, merchant, price_date, min(price) AS price FROM offers GROUP BY ALL),
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id, merchant ORDER BY price_date) AS earlier FROM days)
SELECT merchant, date_trunc('month', price_date)::DATE AS month_start, count(*) AS revisit_count,
       count(*) FILTER (price > earlier) AS rise_count, count(*) FILTER (price < earlier) AS cut_count,
       {round_half_even_sql("100 * avg((price <> earlier)::INT)", 1)} AS repriced_pct,
       {round_half_even_sql("median(abs(price - earlier) / earlier * 100) FILTER (price <> earlier)", 1)} AS median_change_pct
FROM steps WHERE earlier IS NOT NULL GROUP BY 1, 2"""

PROMO_DISCOUNT_CHECK = f"""
WITH {OFFERS_CTE},
days AS (
    SELECT product_id, merchant, price_date, coalesce(promo IN ('1', 'True'), false) AS promoted, min(price) AS price
    FROM offers GROUP BY ALL)
SELECT p.merchant, date_trunc('month', p.price_date)::DATE AS month_start, count(*) AS promotion_count,
       count(*) FILTER (p.price >= r.price) AS not_cheaper_count,
       {round_half_even_sql("median((r.price - p.price) / r.price * 100)", 1)} AS median_discount_pct
FROM (SELECT * FROM days WHERE promoted) p ASOF JOIN (SELECT * FROM days WHERE NOT promoted) r
ON r.product_id = p.product_id AND r.merchant = p.merchant AND p.price_date > r.price_date
GROUP BY 1, 2"""

PERMANENT_REDUCTION_CHECK = f"""
WITH {OFFERS_CTE},
claims AS (
    SELECT product_id, merchant, min(price_date) AS flagged_from, max(price_date) AS flagged_to,
           median(price) AS flagged_median
    FROM offers WHERE monimi_meiosi IN ('1', 'True') GROUP BY ALL),
compared AS (
    SELECT product_id, merchant, flagged_from, flagged_to,
           median(price) FILTER (flagged_from - price_date BETWEEN 1 AND 56) AS before_median, flagged_median
    FROM claims JOIN offers USING (product_id, merchant) GROUP BY ALL)
SELECT *, pct_change < 0 AS is_reduced
FROM (SELECT *, {round_half_even_sql(pct_change("flagged_median", "before_median"), 1)} AS pct_change FROM compared)"""

PRODUCT_PRICE_SPREAD = f"""
WITH {_MERCHANT_PRICES_CTES}
SELECT *, {round_half_even_sql(pct_change("max_price", "min_price"), 1)} AS spread_pct
FROM (SELECT product_id, week_start, count(*) AS merchant_count, min(price) AS min_price, max(price) AS max_price,
             first(merchant ORDER BY round(price, 9), merchant) AS cheapest_merchant,
             first(merchant ORDER BY round(price, 9) DESC, merchant) AS dearest_merchant
      FROM prices GROUP BY ALL)"""

MERCHANT_PRICE_LEVEL = f"""
WITH {_MERCHANT_PRICES_CTES},
market AS (SELECT product_id, week_start, median(price) AS usual, min(price) AS lowest FROM prices GROUP BY ALL)
SELECT merchant, week_start, count(*) AS product_count, 100 * median(price / usual) AS price_level,
       count(*) FILTER (round(price, 9) = round(lowest, 9)) AS cheapest_count
FROM prices JOIN market USING (product_id, week_start) GROUP BY ALL"""

MERCHANT_CATEGORY_INFLATION = f"""
WITH {CATEGORISED_HISTORY_CTE}, named AS (SELECT * FROM kept WHERE merchant IS NOT NULL),
{weekly_series_ctes("category, merchant", "named")}, {growth_ctes("category, merchant")}
SELECT category, merchant, baseline, last_median, pct_from_baseline,
       (rank() OVER (PARTITION BY category ORDER BY pct_from_baseline DESC))::INT AS rank
FROM growth WHERE baseline <> 0 AND last_median IS NOT NULL"""

SUPPLIER_YEARLY_CHANGE = f"""
WITH products AS (
    SELECT supplier_code, product_id, median(price) FILTER (year(price_date) = 2025) AS earlier,
           median(price) FILTER (year(price_date) = 2026) AS later, {pct_change("later", "earlier")} AS change
    FROM price_history WHERE supplier_code IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY supplier_code, product_id)
SELECT supplier_code, count(*) AS product_count, count(*) FILTER (shown > 0) AS increase,
       count(*) FILTER (shown < 0) AS decrease, count(*) FILTER (shown = 0) AS unchanged,
       {round_half_even_sql("median(change)", 1)} AS median_pct_change
FROM (SELECT *, {round_half_even_sql("change", 1)} AS shown FROM products WHERE change IS NOT NULL) GROUP BY supplier_code"""

BASKET_RETAILER_COST = f"""
WITH {_BASKETS_CTE},
prices AS (SELECT retailer, valid_from, valid_to, item, min(price) AS price FROM baskets GROUP BY ALL)
SELECT retailer, valid_from, valid_to, count(*) AS item_count, sum(price) AS basket_cost, sum(market) AS market_cost,
       100 * sum(price) / sum(market) AS cost_index
FROM (SELECT *, median(price) OVER (PARTITION BY item, valid_from, valid_to) AS market FROM prices) GROUP BY ALL"""

BASKET_WEEKLY_PRICES = f"""
WITH {_BASKETS_CTE},
days AS (SELECT *, unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS day FROM baskets),
prices AS (
    SELECT item, date_trunc('week', day)::DATE AS week_start, retailer, min(price) AS price FROM days GROUP BY ALL),
weeks AS (SELECT item, week_start, count(*) AS retailer_count, median(price) AS median_price FROM prices GROUP BY ALL)
SELECT * EXCLUDE (previous), {round_half_even_sql(pct_change("median_price", "previous"), 1)} AS pct_change
FROM (SELECT *, lag(median_price) OVER (PARTITION BY item ORDER BY week_start) AS previous FROM weeks)"""

PRICE_RISE_FOLLOWERS = f"""
WITH {OFFERS_CTE},
days AS (
    SELECT product_id, merchant, price_date, min(price) AS price FROM offers
    WHERE merchant <> 'not found' AND coalesce(promo NOT IN ('1', 'True'), true) GROUP BY ALL),
rises AS (FROM days QUALIFY price > lag(price) OVER (PARTITION BY product_id, merchant ORDER BY price_date)),
spans AS (SELECT product_id, merchant, min(price_date) AS since, max(price_date) AS until FROM days GROUP BY ALL),
lags AS (
    SELECT rises.merchant AS leader, spans.merchant AS follower, (
        SELECT min(own.price_date) FROM rises AS own
        WHERE own.product_id = spans.product_id AND own.merchant = spans.merchant AND own.price_date >= rises.price_date
    ) - rises.price_date AS days
    FROM rises JOIN spans USING (product_id)
    WHERE rises.merchant <> spans.merchant AND rises.price_date BETWEEN since AND until)
SELECT leader, follower, count(*) AS rise_count, count(*) FILTER (days = 0) AS same_day_count,
       count(*) FILTER (days BETWEEN 1 AND 14) AS followed_count,
       median(days::DOUBLE) FILTER (days BETWEEN 1 AND 14) AS median_lag_days
FROM lags GROUP BY ALL"""
