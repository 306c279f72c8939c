"""Category hierarchy rollups, new category detection, and lineage tracking across renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    try_element_at,
)

from shelfwatch.functions.text import UNKNOWN_CATEGORY, parse_category_ids
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.frames import broadcast_if_small, join_lookup, derive_once
from shelfwatch.operators.medians import median_from_counts
from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    dated_observations,
    pre_aggregate,
    count_prices,
    with_finite_prices,
)
from shelfwatch.session import materialize


def tree_medians(observations: DataFrame) -> DataFrame:
    """Compute weekly medians and product counts for every node of the category tree, by id.

    An observation contributes to each id in its path. Rows are pre-aggregated per path before fanning out to its ids,
    and each distinct path is parsed only once.
    """
    category_ids = explode(
        array_compact(array_distinct(parse_category_ids("category_codes")))
    )
    path_lookup = broadcast_if_small(
        observations.select("category_codes")
        .distinct()
        .withColumn("category_code", category_ids)
    )
    priced_rows = with_finite_prices(observations).filter("price IS NOT NULL")

    group_keys = ["category_code", "week_start"]
    price_counts = count_prices(priced_rows, ["category_codes"], "week_start").join(
        path_lookup, "category_codes"
    )
    product_counts = (
        dated_observations(priced_rows)
        .select("category_codes", "week_start", "product_id")
        .distinct()
        .join(path_lookup, "category_codes")
        .groupBy(*group_keys)
        .agg(count_distinct("product_id").alias("product_count"))
    )
    node_stats = median_from_counts(price_counts, group_keys).join(
        product_counts, group_keys
    )
    return node_stats.select(
        *group_keys, "observation_count", "product_count", "median_price"
    )


def new_categories(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return categories in `incoming` but not in `existing`, with their first date, row count and product count."""
    products = pre_aggregate(
        incoming,
        CATEGORY_KEYS,
        "product_id",
        first_date=F.min("price_date"),
        row_count=count("*"),
    )
    existing_categories = pre_aggregate(
        existing, CATEGORY_KEYS, row_count=count("*")
    ).select("category")
    unmatched = products.join(existing_categories, "category", "left_anti")
    return unmatched.groupBy("category").agg(
        F.min("first_date").alias("first_date"),
        F.sum("row_count").alias("row_count"),
        count_distinct("product_id").alias("product_count"),
    )


def category_lineages(observations: DataFrame) -> DataFrame:
    """Return each category with the `current_name` and size of its lineage.

    Two names are linked if they ever shared a leaf id. A lineage is a connected component of these links, spanning
    any number of renames and id changes. Its current name is the most recently observed one.
    """
    date_aggs = {"first_date": F.min("price_date"), "last_date": F.max("price_date")}
    paths = pre_aggregate(
        observations, CATEGORY_KEYS, "category_codes", **date_aggs
    ).filter(col("category") != UNKNOWN_CATEGORY)
    leaves = materialize(
        derive_once(
            paths,
            "leaf_id",
            try_element_at(parse_category_ids("category_codes"), lit(-1)),
        )
    )

    # Linking each name to one representative per leaf id gives the same components as linking all pairs.
    representatives = leaves.groupBy("leaf_id").agg(F.min("category").alias("anchor"))
    components = connected_components(
        leaves.join(representatives, "leaf_id").select("category", "anchor")
    )

    categories = (
        leaves.groupBy("category")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(components.toDF("category", "lineage"), "category", "left")
        .withColumn("lineage", coalesce("lineage", "category"))
    )
    lineages = categories.groupBy("lineage").agg(
        expr("min(struct(-unix_date(last_date), category)).category AS current_name"),
        count("*").alias("lineage_size"),
    )
    return categories.join(lineages, "lineage").drop("lineage")


def lineage_medians(observations: DataFrame) -> DataFrame:
    """Compute weekly medians per lineage, keyed by current name so series stay continuous across renames."""
    current_names = category_lineages(observations).select("category", "current_name")
    price_counts = join_lookup(
        count_prices(observations, CATEGORY_KEYS, "week_start"),
        current_names,
        CATEGORY_KEYS,
    )
    return median_from_counts(price_counts, ["current_name", "week_start"])
