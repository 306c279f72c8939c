"""Compare corpus queries that have exact results with DuckDB on sample, edge-case and empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    random_words,
)

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.boilerplate_lines: queries_sql.BOILERPLATE_LINES,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.language_model_scores: queries_sql.LANGUAGE_MODEL_SCORES,
}

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    article_words = random_words(120, 1, 400)
    question = random_text(14, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"¿{question.upper()}? {question}",
        "menu",
        "a b c d e a b c d e a",
    ]
    texts += [
        " ".join(apply_random_edits(article_words, n_edits, n_edits))
        for n_edits in range(12)
    ]
    texts += [
        f"{' ' * (seed % 2)}menu\r\n\n{random_text(40, seed, 400)}\n"
        for seed in range(3, 40)
    ]
    doc_ids = [None if i % 7 == 0 else i % 50 - 3 for i in range(len(texts))]
    docs = [
        (doc_id, text, (None, "", "site")[i % 3])
        for i, (doc_id, text) in enumerate(zip(doc_ids, texts))
    ]
    benchmark_items = [
        (10, question),
        (9, question),
        (9, "Two, three"),
        (None, "one"),
        (3, None),
        (4, "?!"),
        (5, "12 34"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        documents=[*docs, *docs[::9]],
        benchmark=benchmark_items,
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["samples", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_table(
        query(spark, tables_dir).toArrow(), run_sql(SQL_BY_QUERY[query], tables_dir)
    )
