"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from shelfwatch.llm.boilerplate import strip_boilerplate
from shelfwatch.llm.decontamination import decontaminate
from shelfwatch.llm.jaccard import drop_near_duplicates
from shelfwatch.llm.language import fit_language_model, filter_identified
from shelfwatch.llm.queries import packing_layout, read_table
from shelfwatch.llm.stages import file_fingerprint, run_stages
from shelfwatch.session import new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents it cannot confidently classify.

    Null texts and texts with no letters are dropped. Documents with no `lang` are classified by their text like any
    other. If no document is labeled, no language can be identified and the result is empty.
    """
    return filter_identified(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute `n_chars` for modified texts.

    Documents that contain only boilerplate are dropped. Null and blank texts pass through unchanged.
    """
    stripped_df = strip_boilerplate(
        docs.select(struct("*").alias("row"), "source", "text"), host="source"
    )
    row = col("row")
    text = col("clean_text")
    is_unchanged = size("removed_lines") == 0
    updated_row = row.withField("text", text).withField(
        "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
    )
    filtered_df = stripped_df.filter(is_unchanged | text.rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in `sf_dir`. Null and empty texts never match."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, one row per document chunk with its `ids`. A null text yields only an end token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet under `output_dir`.

    `output_dir` defaults to a new directory in the shared scratch space. A rerun with the same `output_dir` resumes
    after the last completed stage, unless the `documents` or `benchmark` files have changed.

    Extra columns in `documents` pass through every stage except the last. Empty input produces empty output. Rows with
    a null id are processed like any other. Duplicate rows are kept or dropped together, and `near_dedup` collapses them.
    """
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = file_fingerprint(docs, read_table(spark, sf_dir, "benchmark"))
    return run_stages(
        STAGES,
        docs,
        sf_dir,
        output_dir or new_scratch_path(spark, "corpus-pipeline"),
        fingerprint,
    )
