"""Tests for the pipeline from documents to packed sequences, with inputs that exercise each stage."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql.functions import length, lit

from shelfwatch.llm.packing import SEQUENCE_TOKENS, assemble_sequences
from shelfwatch.llm.queries import END_OF_DOCUMENT_ID
from shelfwatch.llm.stages import read_stage_results
from shelfwatch.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.llm.corpora import (
    make_corpus,
    preserves_clashing_columns,
    with_clashing_columns,
)


def generate_text(seed, alphabet="aeioustnr", words=60):
    """Generate text in a synthetic language of five-letter words drawn from `alphabet`."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(words))


def write_tables(spark, folder, rows):
    texts, languages, sources = ([row[column] for row in rows] for column in range(3))
    docs = make_corpus(spark, texts, lang=languages, source=sources).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(docs, "score", "clean_text", "n_hit").write.parquet(
        str(folder / "documents.parquet")
    )
    make_corpus(spark, [generate_text(99, words=12)]).toDF(
        "item_id", "text"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(50, words=40)
    rows = [(f"{generate_text(seed)}\n{footer}", "aa", "shop") for seed in range(6)]
    rows += [
        (generate_text(6, "bcdfghjkl", 30_000), "bb", None),
        (generate_text(7), None, "blog"),
        (None, "aa", "blog"),
        ("1234 5678", "aa", "blog"),
        (footer, "aa", "shop"),
        (f"{generate_text(1)} again", "aa", "blog"),
        (f"{generate_text(12)} {generate_text(99, words=12)}", "aa", "blog"),
    ]
    docs = write_tables(spark, tmp_path, rows)
    rows_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = sorted(docs.collect())

    assert {
        name: sorted({row.doc_id for row in stage_rows})
        for name, stage_rows in rows_by_stage.items()
    } == {
        "language_id": [*range(8), 10, 11, 12],
        "line_dedup": [*range(8), 11, 12],
        "near_dedup": [*range(8), 12],
        "decontamination": [*range(8)],
        "packing": [*range(8)],
    }
    cleaned = rows_by_stage["decontamination"]
    assert (cleaned[0].text, cleaned[0].n_chars) == (
        generate_text(0),
        len(generate_text(0)),
    ) and preserves_clashing_columns(cleaned)


def test_run_keeps_one_intact_article_version_and_handles_edge_case_rows(
    spark, tmp_path
):
    article = "\n".join(generate_text(seed) for seed in range(1000, 1004))
    footer = generate_text(50, words=8)
    rows = [
        (f"Posted on day {day}\n{article}\n{footer}", "aa", "news") for day in range(6)
    ]
    rows += [
        (f"{generate_text(seed)}\n{footer}", "aa", "news") for seed in range(100, 300)
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*rows, (generate_text(6, "bcdfghjkl", 3000), "bb", None), (None, None, None)],
    )
    null_id_docs = docs.filter("doc_id = 7").withColumns(
        {"doc_id": lit(None).cast("long"), "text": lit(generate_text(7))}
    )
    docs.filter("doc_id = 6").union(null_id_docs).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    assert Counter(
        row.doc_id for row in pieces.filter("start = 0").collect()
    ) == Counter([None, 0, *range(6, 207)])
    text_by_id = dict(
        read_stage_results(spark, str(tmp_path / "output"))["decontamination"]
        .select("doc_id", "text")
        .collect()
    )
    assert (text_by_id[0], text_by_id[6], text_by_id[None]) == (
        f"Posted on day 0\n{article}",
        generate_text(100),
        generate_text(7),
    )


def test_line_dedup_preserves_null_texts_blank_texts_and_duplicate_rows(
    spark, tmp_path
):
    docs = write_tables(
        spark, tmp_path, [(None, None, None), ("", "aa", "a"), (" \n", "aa", "a")]
    )
    result_df = corpus_pipeline.line_dedup(spark, docs.union(docs), str(tmp_path))
    assert Counter(result_df.collect()) == Counter(docs.collect() * 2)


def test_assembles_training_sequences_from_packing_output(spark, tmp_path):
    docs = make_corpus(spark, [generate_text(1), generate_text(2, words=3000), None])
    corpus_pipeline.packing(spark, docs, str(tmp_path)).write.parquet(
        str(tmp_path / "packed")
    )
    sequences = assemble_sequences(
        spark.read.parquet(str(tmp_path / "packed")), pad_id=0
    ).collect()
    token_ids_by_piece = {
        (piece.doc_id, piece.start): row.ids[piece.offset * ID_TYPE.itemsize :][
            : piece.length * ID_TYPE.itemsize
        ]
        for row in sequences
        for piece in row.pieces
    }
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID).collect()
    assert token_ids_by_piece == {
        (piece.doc_id, piece.start): piece.ids for piece in pieces
    }


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output")).inputFiles()
        == pieces.inputFiles()
    )
