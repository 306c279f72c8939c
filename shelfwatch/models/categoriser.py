"""Predicts product categories from product names with a nearest-centroid classifier on TF-IDF features.

The model is a table with one sparse weight vector per feature, and prediction is a join, so the vocabulary does not
have to fit in one machine's memory.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    sort_array,
    when,
)

from shelfwatch.functions.dates import date_literal
from shelfwatch.functions.text import UNKNOWN_CATEGORY
from shelfwatch.operators.frames import join_lookup, allow_skew_join
from shelfwatch.operators.observations import with_category
from shelfwatch.session import materialize

# Accented Greek vowels and final sigma, with their normalised forms. Upper-case names usually omit the accents.
ACCENTED = "άέήίϊόύϋώς"
PLAIN = "αεηιιουυωσ"

# Each word's prefix of this length is also a feature, so `Fam.` matches `Family` and a plural matches its singular.
STEM_LENGTH = 3

# Sum the weights per label in one pass over `entries` (sorted by label) and pick the top label, the first on a tie.
_RUNNING_SCORE_SQL = "entry.weight + IF(entry.label = so_far.label, so_far.score, 0)"
BEST_LABEL_SQL = f"""aggregate(
    entries,
    struct(string(NULL) AS label, 0L AS score, string(NULL) AS best, -1L AS best_score),
    (so_far, entry) -> struct(
        entry.label AS label, {_RUNNING_SCORE_SQL} AS score,
        IF({_RUNNING_SCORE_SQL} > so_far.best_score, entry.label, so_far.best) AS best,
        greatest({_RUNNING_SCORE_SQL}, so_far.best_score) AS best_score),
    so_far -> so_far.best)"""


def name_features(column_name: str) -> Column:
    """Extract a column's distinct case-folded words and stems. Tokens with digits, such as pack sizes, are dropped."""
    normalised = f"translate(lower(upper({column_name})), '{ACCENTED}', '{PLAIN}')"
    words = rf"filter(regexp_extract_all({normalised}, r'[\p{{L}}\p{{M}}\d]+', 0), word -> word NOT RLIKE r'\d')"
    return expr(
        f"array_distinct(flatten(transform({words}, word -> array(word, left(word, {STEM_LENGTH}) || '.'))))"
    )


@dataclass(frozen=True)
class Categoriser:
    """A classifier with a `vector` of label weights per feature and a default label for names with no known feature."""

    weights: DataFrame
    default_label: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Categoriser":
        """Fit the classifier on rows of `product_name` and `label`."""
        class_sizes = train_df.groupBy("label").agg(count("*").alias("size"))
        label_count, default_label = class_sizes.selectExpr(
            "count(*)", "min(struct(-size, label)).label"
        ).first()
        term_counts = materialize(
            train_df.select(
                "label", explode(name_features("product_name")).alias("feature")
            )
            .groupBy("feature", "label")
            .count()
        )
        idf = (
            term_counts.groupBy("feature")
            .agg(count("*").alias("labels"))
            .selectExpr("feature", f"ln(({label_count} + 1) / labels) AS rarity")
        )
        centroids = term_counts.join(idf, "feature").withColumn(
            "coordinate", expr("count * rarity")
        )
        squares = centroids.selectExpr(
            "label", "CAST(coordinate * coordinate AS decimal(38, 12)) AS square"
        )
        norms = squares.groupBy("label").agg(expr("sqrt(sum(square)) AS length"))
        # Integer weights make scores independent of summation order, so ties are exact.
        weight = "bigint(1e9 * try_divide(rarity * coordinate, length)) AS weight"
        entries = centroids.join(norms, "label").selectExpr(
            "feature", f"struct(label, {weight}) AS entry"
        )
        return cls(
            entries.groupBy("feature").agg(collect_list("entry").alias("vector")),
            default_label,
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_category` to rows with a `product_name`. Names with the same features are scored once."""
        with_features = products.withColumn(
            "features", sort_array(name_features("product_name"))
        )
        features = (
            with_features.select("features")
            .distinct()
            .withColumn("feature", explode("features"))
        )
        best_labels = (
            join_lookup(features, self.weights, ["feature"])
            .groupBy("features")
            .agg(sort_array(flatten(collect_list("vector"))).alias("entries"))
            .selectExpr("features", f"{BEST_LABEL_SQL} AS predicted_category")
        )
        predicted = coalesce("predicted_category", lit(self.default_label)).alias(
            "predicted_category"
        )
        return with_features.join(
            allow_skew_join(best_labels, "features"), "features", "left"
        ).select(*products.columns, predicted)


def product_profiles(history: DataFrame) -> DataFrame:
    """Return each product's most frequent name, most frequent known category (as `label`) and `first_date`."""
    variants = materialize(
        history.dropna(subset=["product_id", "product_name", "price_date"])
        .groupBy("product_id", "product_name", "category_name")
        .agg(count("*").alias("uses"), F.min("price_date").alias("first_date"))
    )

    def select_most_frequent(df: DataFrame, column_name: str) -> DataFrame:
        first_date = F.min("first_date").alias("first_date")
        totals = df.groupBy("product_id", column_name).agg(
            F.sum("uses").alias("uses"), first_date
        )
        mode = expr(f"min(struct(-uses, {column_name})).{column_name} AS {column_name}")
        return totals.groupBy("product_id").agg(mode, first_date)

    labelled = with_category(variants).filter(col("category") != UNKNOWN_CATEGORY)
    labels = select_most_frequent(labelled, "category").selectExpr(
        "product_id", "category AS label"
    )
    return select_most_frequent(variants, "product_name").join(
        labels, "product_id", "left"
    )


def categorise_products(history: DataFrame, test_from: date | None = None) -> DataFrame:
    """Return every product with its `label`, `split` and `predicted_category`.

    Labelled products first seen on or after `test_from` are held out as `test`; the model is fitted on `train`.
    """
    is_test = col("first_date") >= date_literal(test_from)
    split = when(isnull("label"), "unlabelled").when(is_test, "test").otherwise("train")
    products = materialize(
        product_profiles(history).withColumn("split", split).drop("first_date")
    )
    return Categoriser.fit(products.filter("split = 'train'")).predict(products)
