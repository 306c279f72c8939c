"""DuckDB SQL equivalents of the queries in `shelfwatch.queries.archive`.

CSV text is parsed by quote parity: a comma or line break is a delimiter only after an even number of quotes. This
assumes that quote characters are used only for CSV quoting.
"""

from shelfwatch.queries.feeds_sql import BASKET_DOCUMENTS
from shelfwatch.queries.sql_fragments import FINITE_PRICE, parse_day_first_date_sql

# Replace unquoted commas with the ASCII unit separator and unquoted line breaks with the record separator.
_MARKED_BODY = r"""array_to_string(list_transform(string_split(regexp_replace(body, '^\x{FEFF}', ''), '"'), lambda piece, n:
    IF(n % 2 = 0, piece, regexp_replace(replace(piece, ',', chr(31)), '[\r\n]', chr(30), 'g'))), '"')"""
_UNQUOTED_FIELD = (
    """nullif(IF(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')"""
)
_TYPED_FIELDS = ("item", "price", "unit", "origin")


def _field(header_name: str) -> str:
    return f"fields[list_position(header, '{header_name}')]"


def _is_bad_date(header_name: str) -> str:
    return f"({_field(header_name)} IS NOT NULL AND {parse_day_first_date_sql(_field(header_name))} IS NULL)"


_ARCHIVE_CTES = rf"""
split AS (
    SELECT file_id, file_name, len(string_split(body, '"')) % 2 = 0 AS unclosed,
           CASE WHEN file_name GLOB 'data_*.csv' THEN 'prices' WHEN file_name GLOB 'fresh_basket_*.csv' THEN 'basket'
                ELSE 'other' END AS kind,
           [[{_UNQUOTED_FIELD} FOR raw IN string_split(line, chr(31))]
            FOR line IN string_split({_MARKED_BODY}, chr(30)) IF regexp_matches(line, '[^ \t]')] AS lines
    FROM archive_files),
files AS (
    SELECT *, CASE WHEN kind = 'other' THEN 'ignored' WHEN coalesce(len(lines), 0) = 0 THEN 'empty'
                   WHEN unclosed OR list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'malformed'
                   ELSE 'ok' END AS status
    FROM split),
records AS (
    SELECT *, IF(kind = 'prices', {_is_bad_date("date")}, {_is_bad_date("from")} OR {_is_bad_date("to")}) AS bad_date
    FROM (SELECT file_id, kind, lines[1] AS header, unnest(lines[2:]) AS fields FROM files WHERE status = 'ok'))"""

VALIDATE_ARCHIVE_FILES = f"""
WITH {_ARCHIVE_CTES},
sizes AS (
    SELECT file_id, len(lines[1])::INT AS column_count, len(lines) - 1 AS row_count,
           (SELECT count(*) FROM records WHERE records.file_id = files.file_id AND bad_date) AS bad_date_count
    FROM files WHERE status = 'ok')
SELECT file_id, file_name, kind, status, column_count, row_count, bad_date_count
FROM files LEFT JOIN sizes USING (file_id)"""

MERGE_PRICE_ARCHIVE = rf"""
WITH {_ARCHIVE_CTES}
SELECT DISTINCT {_field("product_id")} AS product_id, {_field("name")} AS product_name,
       {parse_day_first_date_sql(_field("date"))} AS price_date, {_field("unit")} AS unit, {_field("category_name")} AS category_name,
       {_field("category_codes")} AS category_codes, {_field("monimi_meiosi")} AS monimi_meiosi,
       {_field("promo")} AS promo, {_field("supplier_name")} AS supplier_name,
       try_cast(regexp_extract({_field("supplier_code")}, '^\s*[+-]?\d+\s*$') AS BIGINT) AS supplier_code,
       {_field("merchant")} AS merchant, CASE WHEN isfinite(amount) THEN amount END AS price
FROM (SELECT *, try_cast({_field("price")} AS DOUBLE) AS amount FROM records) WHERE kind = 'prices' AND NOT bad_date"""

MERGE_BASKET_ARCHIVE = f"""
WITH {_ARCHIVE_CTES}
SELECT DISTINCT {_field("retailer")} AS retailer, {parse_day_first_date_sql(_field("from"))} AS valid_from,
       {parse_day_first_date_sql(_field("to"))} AS valid_to,
       coalesce(array_to_string([
           pair[1] || '=' || pair[2] FOR pair IN list_sort(list_zip(header, fields))
           IF pair[2] IS NOT NULL AND pair[1] NOT IN ('retailer', 'from', 'to')], '|'), '') AS attributes
FROM records WHERE kind = 'basket' AND NOT bad_date"""

INGEST_MERGE_BASKETS = f"""
WITH {_ARCHIVE_CTES}, {BASKET_DOCUMENTS},
entries AS (
    SELECT {_field("retailer")} AS retailer, {parse_day_first_date_sql(_field("from"))} AS valid_from,
           {parse_day_first_date_sql(_field("to"))} AS valid_to, [[pair[1], pair[2]] FOR pair IN list_zip(header, fields)] AS pairs
    FROM records WHERE kind = 'basket' AND NOT bad_date
    UNION ALL
    SELECT nullif(retailer, ''), valid_from, valid_to, [[field.key, nullif(field.value, '')] FOR field IN fields]
    FROM basket_entries WHERE is_current),
typed AS (
    SELECT *, {", ".join(f"[p[2] FOR p IN pairs IF p[1] = '{name}'][1] AS {name}" for name in _TYPED_FIELDS)}
    FROM entries)
SELECT DISTINCT retailer, valid_from, valid_to, item,
       CASE WHEN isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price, unit, origin,
       coalesce(array_to_string([
           pair[1] || '=' || pair[2] FOR pair IN list_sort(pairs)
           IF pair[2] IS NOT NULL AND pair[1] NOT IN {("retailer", "from", "to", *_TYPED_FIELDS)}], '|'), '')
           AS other_fields
FROM typed"""

EXPORT_PRICE_HISTORY = f"SELECT * REPLACE ({FINITE_PRICE} AS price) FROM price_history"
