"""DuckDB SQL equivalents of the queries in `shelfwatch.queries.feeds`."""

from shelfwatch.queries.sql_fragments import parse_day_first_date_sql


def _unnest_json_array(json_expr: str, alias: str) -> str:
    """Build SELECT expressions that unnest a JSON array as `alias`, with its zero-based index as `<alias>_at`."""
    array_expr = f"json_extract({json_expr}, '$[*]')"
    return f"unnest({array_expr}) AS {alias}, unnest(range(len({array_expr})))::INT AS {alias}_at"


def _parse_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?\d+\s*') THEN try_cast({expr} AS BIGINT) END"


def _parse_double(expr: str) -> str:
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def _extract_flag(name: str) -> str:
    return f"""CASE (product -> '{name}')::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
        ELSE product ->> '{name}' END"""


_FAILURE_CASES = r"""WHEN body IS NULL OR regexp_full_match(body, '[\t-\r\p{Z}]*') THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed' """
_RESULT = "CASE WHEN json_valid(body) THEN json_extract(body, '$.context.MAPP_PRODUCTS.result') END"

# CTEs for the price `documents`, their nested entities, and `observations` (one row per price entry of a valid fetch).
PRICE_DOCUMENTS = f"""
documents AS (
    SELECT fetch_id, source_id, fetched_at, fetched_at::DATE AS run_date, result,
           CASE {_FAILURE_CASES}
                WHEN json_type(result, 'products') = 'ARRAY' AND json_type(result, 'merchants') = 'ARRAY'
                 AND json_type(result, 'suppliers') = 'ARRAY' AND json_type(result, 'categories') = 'ARRAY' THEN 'ok'
                ELSE 'incomplete' END AS status
    FROM (SELECT *, {_RESULT} AS result FROM price_feeds)),
readable AS (SELECT * FROM documents WHERE status = 'ok'),
current_fetches AS (
    SELECT fetch_id, source_id, run_date FROM readable
    QUALIFY row_number() OVER (PARTITION BY source_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
tops AS (SELECT fetch_id, {_unnest_json_array("result -> 'categories'", "top")} FROM readable),
subs AS (SELECT *, {_unnest_json_array("top -> 'sub_categories'", "sub")} FROM tops),
leaves AS (SELECT *, {_unnest_json_array("sub -> 'sub_sub_categories'", "leaf")} FROM subs),
nodes AS (
    SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY route) - 1)::INT AS position,
           len(route)::INT AS level, {_parse_integer("node ->> 'uuid'")} AS uuid, node ->> 'name' AS name,
           {_parse_integer("parent ->> 'uuid'")} AS parent_uuid
    FROM (SELECT fetch_id, [top_at] AS route, top AS node, NULL::JSON AS parent FROM tops
          UNION ALL SELECT fetch_id, [top_at, sub_at], sub, top FROM subs
          UNION ALL SELECT fetch_id, [top_at, sub_at, leaf_at], leaf, sub FROM leaves)),
parties AS (
    SELECT fetch_id, kind, {_parse_integer("party ->> id_field")} AS id, first(party ->> 'name' ORDER BY party_at) AS name
    FROM (SELECT fetch_id, 'merchant' AS kind, 'merchant_uuid' AS id_field,
                 {_unnest_json_array("result -> 'merchants'", "party")}
          FROM readable
          UNION ALL SELECT fetch_id, 'supplier', 'id', {_unnest_json_array("result -> 'suppliers'", "party")} FROM readable)
    GROUP BY ALL),
products AS (
    SELECT fetch_id, product_at, product, product ->> 'barcode' AS product_id, product ->> 'name' AS product_name,
           {parse_day_first_date_sql("extra ->> 'date'")} AS price_date, extra ->> 'unit' AS unit,
           {_parse_integer("product ->> 'supplier'")} AS supplier_code
    FROM (SELECT *, CASE WHEN json_valid(product ->> 'extra_fields') THEN product ->> 'extra_fields' END AS extra
          FROM (SELECT fetch_id, {_unnest_json_array("result -> 'products'", "product")} FROM readable))),
entries AS (
    SELECT fetch_id, product_at, {_parse_integer("entry ->> 'merchant_uuid'")} AS merchant_id,
           {_parse_double("entry ->> 'price'")} AS price
    FROM (SELECT fetch_id, product_at, {_unnest_json_array("product -> 'prices'", "entry")} FROM products)),
steps AS (
    SELECT fetch_id, product_at, step_at, {_parse_integer("step ->> '$'")} AS uuid
    FROM (SELECT fetch_id, product_at, {_unnest_json_array("product -> 'category'", "step")} FROM products)),
paths AS (
    SELECT fetch_id, product_at, string_agg(coalesce(name, 'Not found'), ', ' ORDER BY step_at) AS category_name,
           string_agg(coalesce(uuid::VARCHAR, 'None'), ', ' ORDER BY step_at) AS codes
    FROM steps LEFT JOIN (SELECT fetch_id, uuid, last(name ORDER BY position) AS name FROM nodes
                          WHERE name IS NOT NULL GROUP BY ALL) USING (fetch_id, uuid)
    GROUP BY ALL),
observations AS (
    SELECT p.fetch_id, product_id, product_name, price_date, unit, category_name,
           CASE WHEN json_type(product, 'category') = 'ARRAY' THEN concat('[', codes, ']')
                ELSE ({_parse_integer("product ->> 'category'")})::VARCHAR END AS category_codes,
           {_extract_flag("monimi_meiosi")} AS monimi_meiosi, {_extract_flag("promo")} AS promo,
           IF(s.id IS NULL, 'not found', s.name) AS supplier_name, supplier_code,
           IF(m.id IS NULL, 'not found', m.name) AS merchant, price
    FROM products p JOIN entries USING (fetch_id, product_at) LEFT JOIN paths USING (fetch_id, product_at)
    LEFT JOIN parties s ON s.fetch_id = p.fetch_id AND s.kind = 'supplier' AND s.id = supplier_code
    LEFT JOIN parties m ON m.fetch_id = p.fetch_id AND m.kind = 'merchant' AND m.id = merchant_id)"""

BASKET_DOCUMENTS = f"""
basket_documents AS (
    SELECT *, {parse_day_first_date_sql("content ->> 'from'")} AS valid_from, {parse_day_first_date_sql("content ->> 'to'")} AS valid_to,
           CASE {_FAILURE_CASES}
                WHEN valid_from IS NOT NULL AND valid_to IS NOT NULL AND json_type(content, 'retailers') = 'OBJECT'
                THEN 'ok' ELSE 'incomplete' END AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS content FROM basket_feeds)),
baskets AS (
    SELECT * EXCLUDE (body), row_number() OVER (
        PARTITION BY source_id, valid_from, valid_to ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current
    FROM basket_documents WHERE status = 'ok'),
basket_entries AS (
    SELECT *, map_entries(json_transform(entry, '"MAP(VARCHAR, VARCHAR)"')) AS fields
    FROM (SELECT fetch_id, source_id, valid_from, valid_to, is_current, shop.key AS retailer,
                 {_unnest_json_array("shop.value -> 'basket'", "entry")}
          FROM (SELECT * EXCLUDE (content),
                       unnest(map_entries(json_transform(content -> 'retailers', '"MAP(VARCHAR, JSON)"'))) AS shop
                FROM baskets)))"""

INGEST_PRICE_FEED = f"""
WITH {PRICE_DOCUMENTS}
SELECT * EXCLUDE (fetch_id) FROM current_fetches JOIN observations USING (fetch_id)"""

INGEST_BASKET_FEED = f"""
WITH {BASKET_DOCUMENTS}
SELECT source_id, valid_from, valid_to, retailer, entry_at AS position,
       coalesce(array_to_string([
           field.key || '=' || field.value FOR field IN list_sort(fields)
           IF field.value IS NOT NULL AND field.key NOT IN ('retailer', 'from', 'to')], '|'), '') AS attributes
FROM basket_entries WHERE is_current"""

DAILY_INGEST_RUN = f"""
SELECT feed, first_day, last_day, file_name, count(DISTINCT source_id) AS source_count, count(*) AS row_count
FROM (SELECT 'prices' AS feed, run_date AS first_day, run_date AS last_day, source_id,
             strftime(run_date, 'data_%-d_%-m_%Y.csv') AS file_name
      FROM ({INGEST_PRICE_FEED})
      UNION ALL
      SELECT 'basket', valid_from, valid_to, source_id,
             strftime(valid_from, 'fresh_basket_%-d_%-m') || strftime(valid_to, '_to_%-d_%-m_%Y.csv')
      FROM ({INGEST_BASKET_FEED}))
GROUP BY ALL"""

VALIDATE_PRICE_FEEDS = f"""
WITH {PRICE_DOCUMENTS},
sizes AS (
    SELECT fetch_id, json_array_length(result, 'products')::BIGINT AS product_count,
           json_array_length(result, 'merchants')::BIGINT AS merchant_count,
           json_array_length(result, 'suppliers')::BIGINT AS supplier_count,
           json_array_length(result, 'categories')::BIGINT AS top_category_count,
           (SELECT count(*) FROM entries WHERE entries.fetch_id = readable.fetch_id) AS price_count
    FROM readable)
SELECT fetch_id, source_id, run_date, status, sizes.* EXCLUDE (fetch_id),
       fetch_id IN (SELECT fetch_id FROM current_fetches) AS is_current
FROM documents LEFT JOIN sizes USING (fetch_id)"""

VALIDATE_BASKET_FEEDS = f"""
WITH {BASKET_DOCUMENTS},
sizes AS (
    SELECT fetch_id, is_current, len(json_keys(content, 'retailers')) AS retailer_count,
           (SELECT count(*) FROM basket_entries WHERE basket_entries.fetch_id = baskets.fetch_id) AS entry_count
    FROM baskets)
SELECT fetch_id, source_id, valid_from, valid_to, status, retailer_count, entry_count,
       coalesce(is_current, false) AS is_current
FROM basket_documents LEFT JOIN sizes USING (fetch_id)"""

FEED_PRODUCTS = f"""
WITH {PRICE_DOCUMENTS}
SELECT fetch_id, product_at AS position, product_id, product_name, price_date, unit,
       count(entries.fetch_id) AS offer_count, min(price) AS min_price, max(price) AS max_price
FROM products LEFT JOIN entries USING (fetch_id, product_at) GROUP BY ALL"""

CATEGORY_NODES = f"WITH {PRICE_DOCUMENTS} SELECT * FROM nodes"

CATEGORY_PATHS = f"""
WITH {PRICE_DOCUMENTS}
SELECT fetch_id, top ->> 'name' AS name, {_parse_integer("top ->> 'uuid'")} AS uuid,
       sub ->> 'name' AS sub_name, {_parse_integer("sub ->> 'uuid'")} AS sub_uuid,
       leaf ->> 'name' AS sub_sub_name, {_parse_integer("leaf ->> 'uuid'")} AS sub_sub_uuid
FROM leaves"""

UNRESOLVED_FEED_IDS = f"""
WITH {PRICE_DOCUMENTS},
used AS (
    SELECT fetch_id, 'supplier' AS kind, supplier_code AS id FROM products
    UNION ALL SELECT fetch_id, 'category', uuid FROM steps
    UNION ALL SELECT fetch_id, 'merchant', merchant_id FROM entries),
defined AS (SELECT fetch_id, kind, id FROM parties UNION ALL SELECT fetch_id, 'category', uuid FROM nodes)
SELECT kind, id, count(*) AS reference_count, count(DISTINCT fetch_id) AS fetch_count,
       min(run_date) AS first_seen, max(run_date) AS last_seen
FROM (SELECT * FROM used ANTI JOIN defined USING (fetch_id, kind, id)) JOIN readable USING (fetch_id)
WHERE id IS NOT NULL GROUP BY kind, id"""

FEED_NAME_HISTORY = f"""
WITH {PRICE_DOCUMENTS},
versions AS (
    SELECT * FROM parties JOIN current_fetches USING (fetch_id) WHERE id IS NOT NULL
    QUALIFY [name] IS DISTINCT FROM lag([name]) OVER (PARTITION BY source_id, kind, id ORDER BY run_date))
SELECT source_id, kind, id, (row_number() OVER days)::INT AS version, name, run_date AS valid_from,
       lead(run_date) OVER days AS valid_to
FROM versions WINDOW days AS (PARTITION BY source_id, kind, id ORDER BY run_date)"""

BASKET_FIELD_PROFILE = f"""
WITH {BASKET_DOCUMENTS}
SELECT pair.key AS field, count(*) AS entry_count, count(*) FILTER (pair.value IS NULL) AS null_count,
       count(DISTINCT pair.value) AS distinct_values, count(DISTINCT retailer) AS retailer_count,
       min(valid_from) AS first_from, max(valid_from) AS last_from
FROM (SELECT retailer, valid_from, unnest(fields) AS pair FROM basket_entries) GROUP BY ALL"""
