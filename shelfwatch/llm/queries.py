"""Queries that run each corpus operator with its production parameters on the Parquet tables in a folder.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text) and `labels`
(doc_id, toxic). To keep results compact, queries return counts, spans and checksums in place of texts and token ids.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    xxhash64,
)

from shelfwatch.llm import quality
from shelfwatch.llm.boilerplate import strip_boilerplate
from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.jaccard import JaccardJoin
from shelfwatch.llm.katz import fit_katz_model, score_texts
from shelfwatch.llm.language import fit_language_model, identify_languages
from shelfwatch.llm.mixing import mix_sources, word_count
from shelfwatch.llm.packing import SEQUENCE_TOKENS, pack_pieces
from shelfwatch.llm.passages import remove_repeated_passages
from shelfwatch.llm.sharding import assign_shards
from shelfwatch.llm.tokens import tokenize_into_pieces
from shelfwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfwatch.operators.ranking import rank_all

SHARDS = 24
END_OF_DOCUMENT_ID = 1

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether a document is in the given fold. Uses the CRC-32 of its id so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark: matched word count, matched items and spans."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed_words",
        "shares_passage",
        "source_ids",
        "spans",
        "clean_text",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, keeping identical texts adjacent."""
    return assign_shards(
        read_table(spark, folder, "documents"), SHARDS, key=xxhash64("text")
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return packing_layout(read_table(spark, folder, "documents")).drop("ids")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack a corpus, returning each piece's position, token `ids` and a checksum of the packed ids."""
    packed = pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    stripped = strip_boilerplate(read_table(spark, folder, "documents"), host="source")
    removed_count = size("removed_lines").cast("long").alias("n_removed_lines")
    return stripped.select("doc_id", "source", "n_lines", removed_count, "clean_text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(3, 1))
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_sentences"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality filter cascade.

    The metrics are reported for every document, so rules read them as columns and profiling excludes their cost.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    metric_columns = {name: col(name) for name in quality.text_metrics("text")}
    base_rules = quality.base_rules(metric_columns)
    rules = [*base_rules, *quality.prose_rules("text", metric_columns)]
    profiles = quality.profile_rules(docs, rules, prepare=quality.with_text_measures)
    evaluated = quality.apply_cascade(
        quality.with_text_measures(docs), quality.cascade_order(profiles)
    )
    base_failed = reduce(or_, (rule.rejects for rule in base_rules)).alias(
        "base_failed"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, base_failed, "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return (
        JaccardJoin.of(read_table(spark, folder, "documents")).groups().drop("row_key")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a Katz backoff model trained with a fifth of them held out."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 1)
    model = fit_katz_model(docs.filter(~held_out))
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return score_texts(docs, model).select(*columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mix sized at 150% of the corpus, with at most two copies each."""
    docs = read_table(spark, folder, "documents")
    sources = rank_all(docs.select("source").distinct(), [asc_nulls_last("source")])
    weights = sources.withColumn(
        "weight", get(lit(SOURCE_WEIGHTS), (col("rank") - 1) % len(SOURCE_WEIGHTS))
    )
    mixed = mix_sources(
        docs.select("doc_id", "source", word_count().alias("size")),
        weights,
        size="size",
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
