"""Tests for word tokenization, interval merging, array packing and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.arrays import merge_intervals
from shelfwatch.llm.blocks import pack, unpack
from shelfwatch.llm.frames import ScratchSpace
from shelfwatch.llm.words import Words, chunks
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("aB \n\té😀\x00", max_size=40), max_size=8)


@settings(max_examples=200)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [
        word.decode() for word in words.spellings(np.arange(len(all_words))).to_pylist()
    ] == all_words
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(max_examples=100)
@given(TEXTS, st.integers(1, 60))
def test_chunks_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for chunk in chunks(pa.array(texts, pa.string()), size)
        for text in texts[chunk]
    ] == texts


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_intervals(groups, starts, starts + lengths)))
    points = {
        (group, start + offset)
        for group, start, length in intervals
        for offset in range(length)
    }
    assert [
        (group, point) for group, start, end in merged for point in range(start, end)
    ] == sorted(points)
    assert not any((group, end) in points for group, _, end in merged)


def test_pack_unpack_round_trip():
    arrays = {
        "none": np.zeros(0, np.uint32),
        "one": np.array([-1]),
        "many": np.linspace(0, 1, 1001)[::2],
    }
    for transpose in (False, True):
        unpacked = unpack(pa.scalar(pack(arrays, transpose)))
        assert [
            (name, array.dtype, array.tolist()) for name, array in unpacked.items()
        ] == [(name, array.dtype, array.tolist()) for name, array in arrays.items()]


def test_scratch_discards_only_its_own_tables(spark):
    scratch = ScratchSpace(spark, "test")
    first_df = scratch.save(spark.range(3))
    second_df = scratch.save(spark.range(4))
    other_scratch_df = ScratchSpace(spark, "test").save(spark.range(5))
    first_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    scratch.discard(first_df, other_scratch_df)
    assert (first_dir.exists(), second_df.count(), other_scratch_df.count()) == (
        False,
        4,
        5,
    )
