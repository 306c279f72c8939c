"""Tests for interrupting, resuming and rerunning a multi-stage pipeline."""

import pytest

from shelfwatch.llm.stages import file_fingerprint, run_stages, read_stage_results
from tests.conftest import Stopped


def make_filter_stages(calls):
    """Build stages that filter out multiples of two, then three, and record each invocation in `calls`."""

    def make_stage(divisor):
        def drop_multiples(spark, docs_df, tables_dir):
            calls.append(divisor)
            return docs_df.filter(f"id % {divisor} <> 0")

        return f"no_{divisor}", drop_multiples

    return [make_stage(2), make_stage(3)]


def collect_ids_by_stage(spark, output_dir):
    return {
        name: sorted(row.id for row in df.collect())
        for name, df in read_stage_results(spark, output_dir).items()
    }


def test_resume_reruns_only_incomplete_stage(spark, tmp_path, stop_before_write):
    calls, output_dir = [], str(tmp_path)
    stop_before_write("receipts/2")
    with pytest.raises(Stopped):
        run_stages(make_filter_stages(calls), spark.range(8), "", output_dir, "first")
    assert collect_ids_by_stage(spark, output_dir) == {"no_2": [1, 3, 5, 7]}

    for _ in range(2):
        assert (
            run_stages(
                make_filter_stages(calls), spark.range(8), "", output_dir, "first"
            ).count()
            == 3
        )
    assert calls == [2, 3, 3]
    assert collect_ids_by_stage(spark, output_dir) == {
        "no_2": [1, 3, 5, 7],
        "no_3": [1, 5, 7],
    }


def test_new_input_invalidates_previous_results(spark, tmp_path, stop_before_write):
    output_dir = str(tmp_path)
    run_stages(make_filter_stages([]), spark.range(8), "", output_dir, "first")
    stop_before_write("receipts/2")
    with pytest.raises(Stopped):
        run_stages(make_filter_stages([]), spark.range(8, 12), "", output_dir, "second")
    assert collect_ids_by_stage(spark, output_dir) == {"no_2": [9, 11]}
    assert run_stages(
        make_filter_stages([]), spark.range(8, 12), "", output_dir, "second"
    ).collect() == [(11,)]


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    original_fingerprint = file_fingerprint(spark.read.parquet(path))
    assert file_fingerprint(spark.read.parquet(path)) == original_fingerprint
    spark.range(1).write.mode("append").parquet(path)
    assert file_fingerprint(spark.read.parquet(path)) != original_fingerprint
