"""Line deduplication by per-host frequency: lines shared by many pages of a host are treated as boilerplate.

Lines are counted by hash and pre-aggregated before each shuffle, so large hosts and very common lines do not cause
skew. The texts are shuffled only once, to join them with the line numbers to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from shelfwatch.llm.frames import (
    ScratchSpace,
    join_findings,
    temp_column_name,
    row_digest,
)
from shelfwatch.operators.frames import join_lookup, derive_once, allow_skew_join

BOILERPLATE_RATIO = 0.01

# On a small host every line exceeds the ratio, so also require a minimum page count. At 200+ pages the ratio implies it.
MIN_PAGES = 3

# A page is treated as a version of another page if frequent lines make up at least this fraction of its bytes.
VERSION_SHARE = 0.75

LINE_KEY = ("site", "line")


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text_column: str = "text",
) -> DataFrame:
    """Add `clean_text`, omitting lines that appear on more than `ratio` of a host's pages and on at least `min_pages`.

    Also adds `n_lines` and `removed_lines`, the zero-based numbers of the removed lines. Lines are split on line feeds
    and trimmed before comparison. Blank lines are always kept. For web pages, use `url_host` to derive `host`.

    Each line is counted once per page. To keep copies of an article from being flagged as boilerplate, pages with the
    same host and text, such as duplicate rows, count as one page. Pages that would lose at least `VERSION_SHARE` of
    their bytes and share the same longest removed line also count only once toward their lines' frequencies.

    Rows with a null host are grouped as one host. A null text is not counted as a page, has no lines and stays null.
    A page containing only boilerplate becomes empty. No rows are dropped.
    """
    host = (col(host) if isinstance(host, str) else host).cast("string")
    text = col(text_column).cast("string")
    site = xxhash64(host.isNull(), host)
    row_key = row_digest(site, text)

    scratch = ScratchSpace(docs.sparkSession, "boilerplate")
    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r"))
    ).alias("lines")
    page_lines = docs.filter(text.isNotNull()).select(
        row_key.alias("row_key"), site.alias("site"), trimmed_lines
    )
    line_columns = {
        "sizes": transform("lines", octet_length),
        "lines": transform("lines", _line_hash),
    }
    pages = scratch.save(page_lines.withColumns(line_columns).distinct())
    boilerplate_lines = _find_boilerplate_lines(pages, ratio, min_pages, scratch)
    removals_by_page = boilerplate_lines.groupBy("row_key").agg(
        sort_array(collect_list("number")).alias("numbers")
    )

    joined, removals_column = join_findings(
        docs, row_key, allow_skew_join(removals_by_page, "row_key")
    )
    lines_column = temp_column_name()
    removed_indices = col(removals_column)["numbers"]
    retained_indices = array_except(
        sequence(lit(0), array_size(lines_column) - 1), removed_indices
    )
    clean_text = array_join(
        transform(retained_indices, lambda index: get(lines_column, index)), "\n"
    )
    result_columns = {
        "n_lines": coalesce(array_size(lines_column), lit(0)).cast("long"),
        "removed_lines": coalesce(removed_indices, array().cast("array<int>")),
        "clean_text": when(removed_indices.isNull(), text).otherwise(clean_text),
    }
    return (
        derive_once(joined, lines_column, split(text, "\n"))
        .withColumns(result_columns)
        .drop(removals_column, lines_column)
    )


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.`. Return null if it has no host or cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line, returning null if it is blank."""
    return nullif(xxhash64(line), xxhash64(lit("")))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the `row_key` and `number` of lines that are frequent both before and after deduplicating page versions."""
    site_totals = allow_skew_join(
        pages.groupBy("site").agg(count("*").alias("site_pages")), "site"
    )

    def find_frequent_lines(counts: DataFrame) -> DataFrame:
        repeated_lines = (
            counts.groupBy(*LINE_KEY)
            .agg(F.sum("votes").alias("votes"))
            .filter(col("votes") >= min_pages)
        )
        return (
            repeated_lines.join(site_totals, "site")
            .filter(col("votes") / col("site_pages") > ratio)
            .select(*LINE_KEY)
        )

    page_counts = pages.selectExpr(
        "site", "explode(array_compact(array_distinct(lines))) AS line", "1 AS votes"
    )
    sized_pages = pages.withColumn(
        "page_size", expr("aggregate(sizes, 0L, (total, size) -> total + size)")
    )
    lines = sized_pages.selectExpr(
        "row_key",
        "site",
        "page_size",
        "posexplode(arrays_zip(lines, sizes)) AS (number, own)",
    )
    candidates = join_lookup(
        lines.selectExpr("*", "own.lines AS line", "own.sizes AS size"),
        find_frequent_lines(page_counts),
        LINE_KEY,
    )

    lines_by_size = sort_array(
        collect_list(struct((-col("size")).alias("brevity"), "number", "line"))
    )
    is_version = (F.sum("size") >= VERSION_SHARE * F.max("page_size")).alias(
        "is_version"
    )
    affected_pages = scratch.save(
        candidates.groupBy("row_key", "site").agg(
            lines_by_size.alias("own"), is_version
        )
    )
    article_expr = "IF(is_version, own[0].line, NULL) AS article"
    article_lines = affected_pages.selectExpr(
        "site", article_expr, "explode(array_distinct(own.line)) AS line"
    )
    article_counts = article_lines.groupBy(*LINE_KEY, "article").agg(
        expr("IF(article IS NULL, count(*), 1) AS votes")
    )
    return join_lookup(
        affected_pages.selectExpr("row_key", "site", "inline(own)"),
        find_frequent_lines(article_counts),
        LINE_KEY,
    )
