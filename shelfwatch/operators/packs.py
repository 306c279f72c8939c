"""Pack size analysis: unit prices, shrinkflation, and products relaunched under a new barcode.

Observations are aggregated by product name before sizes are parsed, which avoids joining raw rows on the name.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lag,
    lit,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfwatch.functions.numbers import (
    round_for_comparison,
    pct_change,
    round_half_even,
)
from shelfwatch.functions.packs import parse_pack_size, strip_pack_size
from shelfwatch.functions.text import fold_case_and_accents
from shelfwatch.operators.frames import join_lookup, derive_once
from shelfwatch.operators.gathering import SALT_COLUMN, gather
from shelfwatch.operators.medians import count_values, median_from_counts
from shelfwatch.operators.observations import (
    dated_observations,
    filter_positive_prices,
    with_category,
)
from shelfwatch.session import materialize

# Successor matching thresholds: the minimum Jaccard similarity of the words in the two names, and the maximum number
# of days between the predecessor's last date and the successor's first date.
MIN_NAME_SIMILARITY = Fraction(7, 10)
RELAUNCH_DAYS = 56


def with_packs(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Add `base_unit` and `pack_size` parsed from `product_name`. Both are null if no size is found."""
    parsed = derive_once(
        df, "pack", parse_pack_size(fold_case_and_accents("product_name"), lenient)
    )
    return parsed.select("*", "pack.*").drop("pack")


def pack_sizes(observations: DataFrame) -> DataFrame:
    """Return the row count and parsed pack size for each distinct product name."""
    grouped_by_name = observations.filter("product_name IS NOT NULL").groupBy(
        "product_name"
    )
    return with_packs(grouped_by_name.agg(count("*").alias("row_count")))


def count_pack_prices(
    observations: DataFrame, key_col: str, period_col: str, lenient: bool = False
) -> DataFrame:
    """Count each positive price by `key_col`, `period_col` and product name, adding `base_unit` and `pack_size`.

    This aggregation barely reduces the row count, so rows are co-located by name before counting. The pack size is
    then parsed once per name and salt, and propagated to the other rows in that window partition.
    """
    keys = ["product_name", key_col, period_col]
    prices = dated_observations(filter_positive_prices(observations, [key_col])).select(
        *keys, "price"
    )
    name_window = Window.partitionBy("product_name", SALT_COLUMN)
    return (
        count_values(gather(prices, prices.columns), [*keys, SALT_COLUMN])
        .withColumn("place", row_number().over(name_window.orderBy(period_col)))
        .withColumn(
            "pack",
            when(
                col("place") == 1,
                parse_pack_size(fold_case_and_accents("product_name"), lenient),
            ),
        )
        .withColumn("pack", first("pack", ignorenulls=True).over(name_window))
        .select(*keys, "price", "weight", "pack.*")
    )


def unit_price_medians(observations: DataFrame) -> DataFrame:
    """Compute the median price per kilogram, litre or piece and the mean pack size, by category, week and base unit.

    Prices of products with no parseable size are counted under a null unit and have a null median.
    """
    price_counts = count_pack_prices(
        observations, "category_name", "week_start", lenient=True
    )
    category_prices = with_category(price_counts).filter("category IS NOT NULL")
    derived_exprs = {
        "unit_price": "price / pack_size",
        "size_total": "pack_size * weight",
        "row_count": "weight",
    }
    keys = ["category", "week_start", "base_unit"]
    unit_prices = category_prices.withColumns(
        {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )
    return median_from_counts(
        unit_prices, keys, "unit_price", ["size_total", "row_count"]
    ).selectExpr(
        *keys,
        "row_count AS observation_count",
        "median_unit_price",
        "size_total / row_count AS mean_pack_quantity",
    )


def shrinking_packs(observations: DataFrame) -> DataFrame:
    """Detect shrinkflation: dates when a product's pack size fell and its unit price rose since it was last observed.

    Uses the most frequent pack per product and date. Ties are broken by larger size, then by unit in ascending order.
    """
    price_counts = count_pack_prices(observations, "product_id", "price_date")
    counts_with_size = price_counts.filter("pack_size IS NOT NULL").withColumn(
        "size", round_for_comparison("pack_size")
    )
    pack_medians = median_from_counts(
        counts_with_size,
        ["product_id", "price_date", "base_unit", "size"],
        cluster_by=["product_id"],
    )
    sort_order = desc("observation_count"), desc("size"), "base_unit"
    frequency_window = Window.partitionBy("product_id", "price_date").orderBy(
        *sort_order
    )
    prev_pack = lag(struct("price_date", "base_unit", "size", "median_price"))
    return (
        pack_medians.withColumn("place", row_number().over(frequency_window))
        .filter("place = 1")
        .withColumn(
            "old",
            prev_pack.over(Window.partitionBy("product_id").orderBy("price_date")),
        )
        .filter("base_unit = old.base_unit AND size < old.size")
        .selectExpr(
            "product_id",
            "price_date AS change_date",
            "old.price_date AS prev_date",
            "base_unit",
            "old.size AS old_size",
            "size AS new_size",
            "old.median_price AS old_price",
            "median_price AS new_price",
        )
        .withColumn("size_pct", round_half_even(pct_change("new_size", "old_size"), 1))
        .withColumn(
            "unit_price_pct",
            round_half_even(
                pct_change(
                    try_divide("new_price", "new_size"),
                    try_divide("old_price", "old_size"),
                ),
                1,
            ),
        )
        .filter("unit_price_pct > 0")
    )


def product_lifetimes(observations: DataFrame) -> DataFrame:
    """Return each product's first and last date, most frequent supplier, and sorted `words` of its most frequent name."""
    variant_date_aggs = F.min("price_date").alias("first_date"), F.max(
        "price_date"
    ).alias("last_date")
    variants = (
        observations.dropna(
            subset=["product_id", "product_name", "supplier_code", "price_date"]
        )
        .groupBy("product_id", "product_name", "supplier_code")
        .agg(count("*").alias("uses"), *variant_date_aggs)
        .repartition("product_id")
    )
    attribute_cols = ("product_name", "supplier_code")
    frequency_cols = {
        f"{name}_uses": F.sum("uses").over(Window.partitionBy("product_id", name))
        for name in attribute_cols
    }
    mode_aggs = (
        F.expr(f"min(struct(-{name}_uses, {name})).{name} AS {name}")
        for name in attribute_cols
    )
    product_date_aggs = F.min("first_date").alias("first_date"), F.max(
        "last_date"
    ).alias("last_date")
    products = (
        variants.withColumns(frequency_cols)
        .groupBy("product_id")
        .agg(*mode_aggs, *product_date_aggs)
    )
    words = regexp_extract_all(strip_pack_size("product_name"), lit(r"\p{L}+"), 0)
    normalised = derive_once(
        products, "product_name", fold_case_and_accents("product_name")
    )
    return normalised.withColumn("words", sort_array(array_distinct(words))).drop(
        "product_name"
    )


def relaunched_products(
    observations: DataFrame,
    min_similarity: Fraction = MIN_NAME_SIMILARITY,
    max_gap_days: int = RELAUNCH_DAYS,
) -> DataFrame:
    """Find each product's likeliest successor, if any: same supplier, similar name, and first seen near its last date.

    Ties are broken by earliest first date, then smallest id. Products that differ only by id are deduplicated before
    matching. Candidates must share a date bucket and two of their rarest words, so large suppliers don't skew the join.
    """
    if min_similarity <= 0.5:
        raise ValueError("min_similarity must be above one half")
    profile_cols = ["supplier_code", "words", "first_date", "last_date"]
    products = materialize(product_lifetimes(observations))
    profiles = products.groupBy(*profile_cols).agg(
        F.min("product_id").alias("product_id")
    )
    signatures = _with_signatures(profiles, min_similarity)

    def date_bucket_sql(date_col: str, offset_days: int = 0) -> str:
        return f"floor((unix_date(profile.{date_col}) + {offset_days}) / {max_gap_days + 1})"

    end_buckets_sql = f"sequence({date_bucket_sql('last_date', -max_gap_days)}, {date_bucket_sql('last_date', max_gap_days)})"
    predecessors = signatures.withColumn("period", explode(F.expr(end_buckets_sql)))
    successors = signatures.withColumn(
        "period", F.expr(date_bucket_sql("first_date"))
    ).withColumnRenamed("profile", "new")
    best_matches = (
        predecessors.join(successors, ["supplier_code", "signature", "period"])
        .filter(
            "new.first_date > profile.first_date AND new.last_date > profile.last_date"
        )
        .filter(f"abs(datediff(new.first_date, profile.last_date)) <= {max_gap_days}")
        .withColumn("shared", size(array_intersect("profile.words", "new.words")))
        .withColumn("either", size("profile.words") + size("new.words") - col("shared"))
        .filter(
            f"shared * {min_similarity.denominator} >= either * {min_similarity.numerator}"
        )
        .groupBy("profile")
        .agg(
            F.expr(
                "min(struct(-shared / either AS rank, new.first_date, new.product_id)) AS successor"
            )
        )
    )
    return products.join(
        best_matches.select("profile.*", "successor").drop("product_id"), profile_cols
    ).selectExpr(
        "product_id",
        "successor.product_id AS successor_id",
        "last_date",
        "successor.first_date AS successor_first_date",
        "-successor.rank AS similarity",
    )


def _with_signatures(profiles: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Emit one blocking key per `profile` and pair of its rarest words. Similar names always share at least one key."""
    words = profiles.select(
        struct("*").alias("profile"), explode("words").alias("word")
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word")))[
        "word"
    ].alias("ranked")
    ranked_words = (
        join_lookup(words, words.groupBy("word").count(), ["word"])
        .groupBy("profile")
        .agg(words_by_frequency)
    )
    min_overlap_sql = f"ceil(size(ranked) * {min_similarity.numerator} / {min_similarity.denominator})"
    word_pairs_sql = "flatten(transform(rarest, (word, at) -> transform(slice(rarest, 1, at), rarer -> array(rarer, word))))"
    rarest_words = materialize(
        ranked_words.selectExpr(
            "profile",
            f"slice(ranked, 1, int(size(ranked) - {min_overlap_sql} + 2)) AS rarest",
        )
    )
    signature_sql = (
        f"explode(IF(size(rarest) = 1, array(rarest), {word_pairs_sql})) AS signature"
    )
    return rarest_words.selectExpr("profile", "profile.supplier_code", signature_sql)
