"""DuckDB SQL reference implementations that give the exact results of `shelfwatch.llm.queries`.

These compare words and lines directly, without hashing, prefiltering or indexing, and are intended for small tables.
"""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Ids may be null or duplicated, so use the row number as a surrogate key.
NUMBERED_DOCS_CTE = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM documents)"
)

BENCHMARK_CONTAMINATION = f"""
WITH {NUMBERED_DOCS_CTE},
texts AS (
    SELECT doc, doc_id, regexp_extract_all({LOWERCASE_TEXT_EXPR}, '{ALPHANUMERIC_WORD_PATTERN}') AS words,
           regexp_split_to_array({LOWERCASE_TEXT_EXPR}, '{ALPHANUMERIC_WORD_PATTERN}') AS gaps
    FROM numbered),
tokens AS (
    SELECT *, sum(length(gap) + length(word)) OVER (PARTITION BY doc ORDER BY place)::BIGINT AS word_end,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, unnest(gaps) AS gap, generate_subscripts(words, 1) AS place FROM texts)
    WHERE word IS NOT NULL),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({LOWERCASE_TEXT_EXPR}, '{ALPHANUMERIC_WORD_PATTERN}') AS words,
           least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, words[place + 1:place + width] AS words
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items WHERE width > 0)),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS tried FROM tokens)
    JOIN windows ON width = tried AND words = ahead[:tried]),
runs AS (
    SELECT doc, count(*) AS n_hit, {{'start': min(word_end - length(word)), 'end': max(word_end)}} AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc ORDER BY place) AS run
          FROM tokens SEMI JOIN hits USING (doc, place))
    GROUP BY doc, run),
spans AS (SELECT doc, sum(n_hit)::BIGINT AS n_hit, list(span ORDER BY span) AS spans FROM runs GROUP BY doc),
quoted AS (
    SELECT doc, count(DISTINCT item_id) AS n_items, string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, spans.doc IS NOT NULL AS contaminated,
       coalesce(spans.spans, []) AS spans
FROM texts LEFT JOIN spans USING (doc) LEFT JOIN quoted USING (doc)"""

BOILERPLATE_LINES = f"""
WITH pages AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages,
           string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)),
suspected AS (
    SELECT *, trimmed <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.01 AS is_frequent,
           strlen(trimmed) AS size
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, trimmed) AS line_pages FROM lines)),
voters AS (
    SELECT page, IF(sum(size) FILTER (is_frequent) >= 0.75 * sum(size),
                    'article ' || first(trimmed ORDER BY size DESC, place) FILTER (is_frequent), page::VARCHAR) AS voter
    FROM suspected GROUP BY page),
judged AS (
    SELECT *, is_frequent AND votes >= 3 AND votes / site_pages > 0.01 AS dropped
    FROM (SELECT *, count(DISTINCT voter) OVER (PARTITION BY source, trimmed) AS votes
          FROM suspected JOIN voters USING (page))),
cleaned AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (dropped) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS clean_text
    FROM judged GROUP BY page)
SELECT doc_id, documents.source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       clean_text
FROM documents
LEFT JOIN pages ON pages.source IS NOT DISTINCT FROM documents.source AND pages.text = documents.text
LEFT JOIN cleaned USING (page)"""

QUALITY_VERDICTS = rf"""
WITH {NUMBERED_DOCS_CTE},
texts AS MATERIALIZED (
    SELECT doc, doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           string_split(body, chr(10)) AS lines, [line FOR line IN lines IF regexp_matches(line, '{WORD_PATTERN}')] AS filled
    FROM numbered),
windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS 4 PRECEDING) AS phrase
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts) QUALIFY place >= 5),
repeated AS (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
covered AS (SELECT doc, count(DISTINCT place - back) AS n_covered FROM repeated, range(5) AS steps(back) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND word_chars / n_words BETWEEN 2 AND 15
           AND n_symbols / length(body) <= 0.04
           AND n_dup_lines <= greatest(0.3 * len(lines), 2)
           AND len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) <= 0.3 * n_words
           AND len(regexp_extract_all(body, '\p{{Lu}}')) / length(body) <= 0.4
           AND len(regexp_extract_all(body, '[!?]')) / length(body) <= 0.08
           AND len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) / length(body) <= 0.45 AS kept
FROM texts LEFT JOIN covered USING (doc)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {NUMBERED_DOCS_CTE},
texts AS (SELECT doc, regexp_extract_all({LOWERCASE_TEXT_EXPR}, '{WORD_PATTERN}') AS words FROM numbered),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc,
           string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place >= least(n_words, 5)),
sets AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS size FROM numbered LEFT JOIN shingles USING (doc) GROUP BY doc, doc_id),
shared AS (
    SELECT ours.doc AS a, theirs.doc AS b, count(*) AS common
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle) GROUP BY a, b),
links AS MATERIALIZED (
    SELECT a, b, theirs.doc_id AS other_id, common = greatest(ours.size, theirs.size) AS same
    FROM shared JOIN sets AS ours ON ours.doc = a JOIN sets AS theirs ON theirs.doc = b
    WHERE 100 * common >= 75 * (ours.size + theirs.size - common)),
reached(doc, member) AS (SELECT doc, doc FROM sets UNION SELECT doc, b FROM reached JOIN links ON a = member),
components AS (
    SELECT reached.doc, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN sets ON sets.doc = member GROUP BY reached.doc),
copies AS (SELECT a AS doc, min(other_id) AS copy_of FROM links WHERE same GROUP BY a)
SELECT doc_id, size AS n_shingles, component_id, component_size, coalesce(copy_of, doc_id) AS copy_of
FROM sets JOIN components USING (doc) LEFT JOIN copies USING (doc)"""

# A space serves as the start and end token because no word can contain one. Unigrams are modelled as n-grams with
# an empty context. DuckDB has no CRC-32 function, so the fold checksum is computed bit by bit.
LANGUAGE_MODEL_SCORES = f"""
WITH {NUMBERED_DOCS_CTE},
texts AS MATERIALIZED (
    SELECT doc, doc_id, list_append(regexp_extract_all({LOWERCASE_TEXT_EXPR}, '{WORD_PATTERN}'), ' ') AS words,
           flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits,
           list_reduce(bits, lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295) AS remainder,
           coalesce(xor(remainder, 4294967295) % 5 = 1, false) AS held_out
    FROM numbered),
tokens AS MATERIALIZED (
    SELECT *, lag(word, 1, ' ') OVER (PARTITION BY doc ORDER BY place) AS context
    FROM (SELECT doc, doc_id, held_out, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
grams AS (
    SELECT 1 AS length, '' AS context, word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word
    UNION ALL SELECT 2, context, word, count(*) FROM tokens WHERE NOT held_out GROUP BY context, word),
spectra AS (SELECT length, histogram(seen) AS grams_with FROM grams GROUP BY length),
discounts AS (
    SELECT length, seen, 6 * coalesce(grams_with[6], 0) / grams_with[1] AS reliable,
           ((seen + 1) * coalesce(grams_with[seen + 1], 0) / (seen * grams_with[seen]) - reliable) / (1 - reliable)
               AS factor
    FROM (SELECT *, unnest(range(1, 6)) AS seen FROM spectra)),
discounted AS (
    SELECT grams.*, seen * if(factor > 0 AND factor < 1, factor, 1) AS kept
    FROM grams LEFT JOIN discounts USING (length, seen)),
contexts AS MATERIALIZED (
    SELECT context, sum(seen - kept) AS freed, sum(seen) + (freed = 0)::INT AS total,
           (freed + (freed = 0)::INT) / total AS spare
    FROM discounted GROUP BY context),
model AS (SELECT context, word, seen, kept / total AS chance FROM discounted JOIN contexts USING (context)),
singles AS (SELECT word, seen AS word_count, chance AS word_chance FROM model WHERE context = ''),
backoffs AS (
    SELECT context, spare / (1 - sum(word_chance)) AS backoff
    FROM model JOIN contexts USING (context) JOIN singles USING (word) WHERE context <> '' GROUP BY context, spare),
scored AS (
    SELECT doc, doc_id, held_out, word_count, chance, coalesce(backoff, 1) AS backoff,
           (coalesce(word_count, 0) + 0.5) / (SELECT coalesce(sum(word_count), 0) + 0.5 * (count(*) + 1) FROM singles)
               AS base_chance,
           coalesce(word_chance, (SELECT spare FROM contexts WHERE context = ''), 1) AS word_chance
    FROM tokens LEFT JOIN model USING (context, word) LEFT JOIN singles USING (word) LEFT JOIN backoffs USING (context))
SELECT doc_id, held_out, count(*) AS n_tokens, count(word_count) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10(base_chance)) AS base_score, sum(log10(coalesce(chance, backoff * word_chance))) AS score
FROM scored GROUP BY doc, doc_id, held_out"""
