"""Tests for histogram-sort sharding: ordering, balance, slot numbering and output files."""

import zlib
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, expr

from shelfwatch.llm import queries
from shelfwatch.llm.sharding import assign_shards, find_splitters, write_shards
from shelfwatch.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    with_clashing_columns,
)


def collect_shards(sharded_df):
    """Collect the rows of each non-empty shard, asserting that its slots are contiguous from zero."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


def max_size_deviation(shards):
    sizes = [sum(row.size for row in shard) for shard in shards]
    return max(abs(size - sum(sizes) / len(sizes)) for size in sizes)


@pytest.mark.parametrize(
    "key", ["doc_id - 1500", "IF(doc_id % 3 = 0, 7, xxhash64(doc_id))", "0"]
)
def test_shards_are_sorted_and_balanced_despite_key_skew(spark, key):
    docs_df = make_corpus(spark, ["é" * (i % 40) for i in range(3000)]).withColumn(
        "order", expr(key)
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "15"}):
        shards = collect_shards(assign_shards(docs_df, 7, col("order"), tolerance=0.01))
    sort_keys = [(row.order, row.doc_id) for shard in shards for row in shard]
    assert (len(shards), len(sort_keys), sort_keys) == (7, 3000, sorted(sort_keys))
    assert max_size_deviation(shards) <= 0.01 * 3000 * 47 / 7


def test_splitters_are_keys_nearest_to_size_weighted_quantiles(spark):
    sizes_df = spark.range(500).selectExpr(
        "lpad(hex(xxhash64(id)), 16, '0') AS key", "1 + id * id % 97 AS size"
    )
    rows = sorted(sizes_df.collect())
    cumulative_sizes = list(accumulate((row.size for row in rows), initial=0))
    split_indices = [
        min(
            range(500),
            key=lambda i: abs(
                cumulative_sizes[i] - cumulative_sizes[-1] * shard_id // 7
            ),
        )
        for shard_id in range(7)
    ]
    splitters = find_splitters(sizes_df, 7, tolerance=0)
    assert [(splitter.key, splitter.rows_below) for splitter in splitters] == [
        (rows[i].key, i) for i in split_indices
    ]


def test_query_keeps_duplicate_texts_adjacent(spark, tmp_path):
    make_corpus(spark, [f"text {i % 100}" for i in range(300)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checksums = [
        row.text_crc32
        for shard in collect_shards(queries.balanced_shards(spark, str(tmp_path)))
        for row in shard
    ]
    assert [len(list(duplicates)) for _, duplicates in groupby(checksums)] == [3] * 100


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "y" * 2_000_000]
    docs_df = with_clashing_columns(
        make_corpus(spark, texts, [None, None, *range(6), 9, 9, 10]),
        "Size",
        "shard",
        "slot",
    )
    rows = [
        row for shard in collect_shards(assign_shards(docs_df, 24)) for row in shard
    ]
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 8 for text in texts
    )
    assert all(0 <= row.shard < 24 for row in rows) and preserves_clashing_columns(rows)
    assert assign_shards(make_corpus(spark, []), 3).collect() == []


def test_shuffles_once_and_writes_all_rows(spark, samples, tmp_path):
    docs_df = queries.read_table(spark, samples, "documents")
    sharded_df = assign_shards(docs_df, 4)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(collect_shards(stored_df)) == 4
    assert sorted(stored_df.select(*docs_df.columns).collect()) == sorted(
        docs_df.collect()
    )


def test_query_returns_balanced_shards_with_checksums(spark, samples):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in queries.read_table(spark, samples, "documents").collect()
    }
    shards = collect_shards(queries.balanced_shards(spark, samples))
    metadata_by_id = {
        row.doc_id: (row.size, row.text_crc32) for shard in shards for row in shard
    }
    assert metadata_by_id == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert (
        len(shards) == 24
        and max_size_deviation(shards) <= max(metadata_by_id.values())[0]
    )


def test_query_computes_checksums_after_shuffle(spark, samples):
    plan = (
        queries.balanced_shards(spark, samples)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_shuffle, pre_shuffle = plan.split("Exchange", 1)
    assert "crc32(" in post_shuffle and "crc32(" not in pre_shuffle


def test_balances_documents_with_null_or_duplicate_ids(spark):
    doc_ids = [*[None] * 200, *[7] * 200, *range(100, 300)]
    sharded_df = assign_shards(
        make_corpus(spark, [f"text {i:03d}" for i in range(600)], doc_ids), 6
    )
    counts = [count for _, count in sharded_df.groupBy("shard").count().collect()]
    assert len(counts) == 6 and all(99 <= count <= 101 for count in counts)


def test_balances_shards_when_half_of_rows_are_identical(spark):
    docs_df = make_corpus(
        spark,
        [*["same row"] * 300, *(f"text {i:03d}" for i in range(300))],
        [*[None] * 300, *range(300)],
    )
    sharded_df = assign_shards(docs_df, 6)
    assert sharded_df.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert [len(shard) for shard in collect_shards(sharded_df)] == [100] * 6
