"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules provide a reference implementation of each query, written for clarity rather than scale. The tests run
the reference SQL on the same tables and compare its result with Spark's.
"""

CATEGORY = r"""nullif(regexp_replace(
    string_split(category_name, ',')[-1], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')"""
FINITE_PRICE = "CASE WHEN isfinite(price) THEN price END"
WEEK_START = "date_trunc('week', price_date)::DATE"
YEAR_WEEK = "strftime(week_start, '%G-W%V')"
IDENTITY_COLUMNS_SQL = "product_id, merchant, price_date, category_name, price"
OBSERVATION_COLUMNS_SQL = """product_id, product_name, price_date, unit, category_name, category_codes, monimi_meiosi, promo,
    supplier_name, supplier_code, merchant, price"""


def round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds to nine decimals, then half-even to `decimals` using integer arithmetic."""
    step = 10 ** (9 - decimals)
    billionths = "(abs(x) * 1e9)::HUGEINT"
    steps = f"({billionths} + {step // 2} - 1 + {billionths} // {step} % 2) // {step}"
    rounded = f"CASE WHEN abs(x) > 1e15 THEN x ELSE sign(x) * ({steps})::DOUBLE / {10**decimals} + 0 END"
    return f"list_transform([({value})::DOUBLE], lambda x: {rounded})[1]"


def pct_change(new: str, old: str) -> str:
    """Return SQL for the percent change from `old` to `new`, which is null when `old` is zero."""
    return f"(({new}) - ({old})) / nullif({old}, 0) * 100"


def direction(change: str) -> str:
    """Return SQL that maps the sign of a change to its dashboard label."""
    return f"CASE sign({change}) WHEN 1 THEN 'Αύξηση' WHEN -1 THEN 'Μείωση' WHEN 0 THEN 'Αμετάβλητη' END"


def parse_day_first_date_sql(text: str) -> str:
    """Return SQL that parses a `d-m-yyyy` string as a date, yielding null for invalid input."""
    pattern = r"\d{1,2}-\d{1,2}-\d{4}"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT ends_with({text}, '0000')
        THEN try_strptime({text}, '%d-%m-%Y')::DATE END"""


def month_number_sql(date_expr: str) -> str:
    """Return SQL for the number of months since January 1970."""
    return f"date_diff('month', DATE '1970-01-01', {date_expr})::INT"


def categorised_rows_sql(source: str) -> str:
    """Return SQL that selects the rows of `source` with a non-null date and category."""
    return f"""
    SELECT * REPLACE ({FINITE_PRICE} AS price), {CATEGORY} AS category, {WEEK_START} AS week_start,
           date_trunc('month', price_date)::DATE AS month_start, year(price_date)::INT AS year
    FROM {source} WHERE price_date IS NOT NULL AND category IS NOT NULL"""


def weekly_series_ctes(keys: str = "category", source: str = "kept") -> str:
    """Build the CTEs `weekly` (medians), `calendar` (gapless weeks) and `dense` (one row per key and calendar week)."""
    return f"""
weekly AS (
    SELECT {keys}, week_start, count(price) AS observation_count, median(price) AS median_price
    FROM {source} GROUP BY ALL),
{dense_series_ctes(keys)}"""


def dense_series_ctes(keys: str = "category") -> str:
    """Build the CTEs `calendar` and `dense` from `weekly`."""
    return f"""
calendar AS (
    SELECT week_start, (row_number() OVER (ORDER BY week_start) - 1)::INT AS week_index
    FROM (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
          FROM weekly)),
dense AS (
    SELECT * FROM (SELECT DISTINCT {keys} FROM weekly) JOIN calendar ON true
    LEFT JOIN weekly USING ({keys}, week_start))"""


def growth_ctes(keys: str = "category") -> str:
    """Build the CTEs `from_baseline` (per key and week) and `growth` (per key) from `dense`."""
    week_count = "(SELECT count(*) FROM calendar)"
    return f"""
from_baseline AS (
    SELECT *, {pct_change("median_price", "baseline")} AS change
    FROM dense JOIN (SELECT {keys}, median(median_price) FILTER (week_index < 8) AS baseline FROM dense GROUP BY ALL)
    USING ({keys})),
growth_inputs AS (
    SELECT {keys}, baseline, last(median_price ORDER BY week_start) AS last_median,
           last(change ORDER BY week_start) AS last_change, median(change) FILTER (week_index >= 8) AS typical
    FROM from_baseline GROUP BY ALL),
growth AS (
    SELECT {keys}, baseline, last_median, {round_half_even_sql("last_change", 1)} AS pct_from_baseline,
           {round_half_even_sql("typical", 1)} AS pct_typical, {direction("coalesce(round(last_change, 9), 0)")} AS direction,
           CASE WHEN {week_count} = 8 THEN 0 WHEN isfinite(yearly) THEN {round_half_even_sql("yearly", 2)} END AS cagr
    FROM (SELECT *, last_median / nullif(baseline, 0) AS ratio,
                 IF(ratio >= 0 AND {week_count} > 8, (pow(ratio, 365 / (7 * ({week_count} - 8))) - 1) * 100, NULL) AS yearly
          FROM growth_inputs))"""


def score_ctes(keys: str = "category") -> str:
    """Build the comparison-week CTEs, `latest` and `scores` (per key) and `changes` (per key and week) from `dense`."""
    return f"""
priced_weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS age
    FROM (SELECT DISTINCT week_start FROM weekly WHERE median_price IS NOT NULL)),
current_week AS (SELECT week_start FROM priced_weeks WHERE age = 1),
previous_week AS (SELECT week_start FROM priced_weeks WHERE age = 2),
year_ago_week AS (
    SELECT c.week_start FROM calendar c JOIN current_week n
    ON isoyear(c.week_start) = isoyear(n.week_start) - 1 AND week(c.week_start) = week(n.week_start)),
latest AS (
    SELECT *, {pct_change("current_median", "prev_median")} AS wow,
           {pct_change("current_median", "last_year_median")} AS yoy
    FROM (SELECT {keys}, max(median_price) FILTER (week_start IN (FROM current_week)) AS current_median,
                 max(median_price) FILTER (week_start IN (FROM previous_week)) AS prev_median,
                 max(median_price) FILTER (week_start IN (FROM year_ago_week)) AS last_year_median
          FROM weekly GROUP BY {keys})),
changes AS (
    SELECT *, (filled / nullif(lag(filled) OVER (PARTITION BY {keys} ORDER BY week_start), 0) - 1) * 100 AS change
    FROM (SELECT *, last_value(median_price IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY week_start) AS filled
          FROM dense)),
scores AS (
    SELECT *, CASE WHEN spread IS NOT NULL THEN greatest(1.4826 * spread, 0.5) END AS scale, (wow - centre) / scale AS z
    FROM (SELECT {keys}, median(change) AS centre, mad(change) AS spread FROM changes GROUP BY ALL)
    JOIN latest USING ({keys}))"""


# Defines `monthly`, with one price per category, month and basis, and its `trends`, from `kept` and `weekly`.
TRENDS_CTES = f"""
monthly AS (
    SELECT category, month_start, 'median' AS basis, median(price) AS price FROM kept GROUP BY ALL
    UNION ALL SELECT category, month_start, 'mean', favg(price) FROM kept GROUP BY ALL
    UNION ALL SELECT category, date_trunc('month', week_start)::DATE, 'median_of_weeks', median(median_price)
              FROM weekly GROUP BY ALL),
trends AS (
    SELECT category, basis, month_count,
           CASE WHEN NOT enough THEN NULL WHEN flat THEN 0 ELSE {round_half_even_sql("slope", 4)} END AS slope_per_month,
           CASE WHEN enough AND NOT flat THEN {round_half_even_sql("r * r", 3)} END AS r_squared
    FROM (SELECT category, basis, count(price) AS month_count, month_count >= IF(basis = 'mean', 2, 3) AS enough,
                 max(price) - min(price) <= 1e-9 AS flat, regr_slope(price, {month_number_sql("month_start")}) AS slope,
                 corr(price, {month_number_sql("month_start")}) AS r
          FROM monthly GROUP BY category, basis))"""

CATEGORISED_HISTORY_CTE = f"kept AS ({categorised_rows_sql('price_history')})"
SERIES_CTES = f"{CATEGORISED_HISTORY_CTE}, {weekly_series_ctes()}"

OFFERS_CTE = f"""
offers AS (
    SELECT *, {WEEK_START} AS week_start FROM price_history
    WHERE price_date IS NOT NULL AND product_id IS NOT NULL AND merchant IS NOT NULL
      AND isfinite(price) AND price > 0)"""

FILE_DATE = parse_day_first_date_sql(
    r"replace(regexp_extract(file_name, 'data_(\d+_\d+_\d+)\.csv$', 1), '_', '-')"
)

# Defines `parsed`, all daily rows after date parsing, and `valid`, the rows with a valid price date.
DAILY_CTES = f"""
parsed AS (
    SELECT *, {WEEK_START} AS week_start
    FROM (SELECT * REPLACE ({parse_day_first_date_sql("price_date")} AS price_date, {FINITE_PRICE} AS price), {FILE_DATE} AS file_date
          FROM daily_prices)),
valid AS (SELECT * FROM parsed WHERE price_date IS NOT NULL)"""

# Defines `dominant`, the valid rows of each file's most frequent week.
DOMINANT_WEEK_CTE = """
dominant AS (
    SELECT * FROM valid SEMI JOIN (
        SELECT file_name, week_start FROM valid GROUP BY file_name, week_start
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, week_start DESC) = 1)
    USING (file_name, week_start))"""
