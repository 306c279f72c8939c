"""Tests for spelling groups against a brute-force pairwise word comparison."""

import random
import re
from collections import Counter

import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.frames import ScratchSpace
from shelfwatch.llm.spelling import count_words, group_spellings, extract_words
from shelfwatch.llm.tries import build_trie_paths
from shelfwatch.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, with_clashing_columns


def vocabulary(spark, counts):
    return create_local_df(
        spark, ({"word": word, "n": n} for word, n in counts), "word string, n long"
    )


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_groups(counts, ratio=10):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def generate_word_counts(seed, count=700, alphabet="ab<>é😀￿"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, [9, 9, 1, 1, 2, 1, 1], k=rng.randint(0, 7)))
        for _ in range(count)
    )
    return {
        word: rng.choice([1, 1, 2, 10, 20, 100, 10**3, 10**4, 10**5]) for word in words
    }


@pytest.mark.parametrize(
    ("stem", "range_letters"), [("", 1 << 20), ("", 150), ("commonprefix", 500)]
)
def test_groups_match_brute_force_reference(spark, stem, range_letters):
    counts = {stem + word: n for word, n in generate_word_counts(range_letters).items()}
    rows = group_spellings(
        vocabulary(spark, counts.items()), range_letters=range_letters
    ).collect()
    assert sorted(map(tuple, rows)) == reference_groups(counts)


def test_trie_node_ids_uniquely_identify_prefixes_across_ranges(spark):
    words = sorted(filter(None, generate_word_counts(1)))
    words_df = create_local_df(
        spark,
        ({"id": i, "word": word} for i, word in enumerate(words)),
        "id long, word string",
    )
    paths = build_trie_paths(words_df, 40, ScratchSpace(spark, "test")).collect()
    prefix_node_counts = Counter(
        (words[path.id][:depth], node)
        for path in paths
        for depth, node in enumerate(path.nodes, 1)
    )
    assert (
        len(prefix_node_counts)
        == len({prefix for prefix, _ in prefix_node_counts})
        == len({node for _, node in prefix_node_counts})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(1, len(word) + 1)
    )
    assert {prefix: n for (prefix, _), n in prefix_node_counts.items() if n > 1} == {
        p: n for p, n in prefix_counts.items() if n > 1
    }


def test_handles_long_chains_ties_and_ratio_boundary(spark):
    counts = {"a" * length: 10**length for length in range(1, 12)} | {
        "xb": 2,
        "yb": 20,
        "zb": 20,
        "qq": 2,
        "qr": 19,
    }
    rows_by_word = {
        row.word: row
        for row in group_spellings(vocabulary(spark, counts.items())).collect()
    }
    assert rows_by_word["a"][1:] == ("aa", "a" * 11, 10, 1, 100)
    assert (rows_by_word["xb"].form, rows_by_word["qq"].form) == ("yb", None)
    assert sorted(map(tuple, rows_by_word.values())) == reference_groups(counts)


def test_handles_edge_case_inputs(spark):
    long_word = "x" * 200_000
    counts = [
        (None, 5),
        ("none", None),
        ("zero", 0),
        ("twice", 4),
        ("twice", 6),
        ("twine", 1),
        (long_word, 1),
    ]
    rows = group_spellings(
        with_clashing_columns(
            vocabulary(spark, [*counts, (long_word + "x", 10)]), "form"
        )
    ).collect()
    assert sorted(map(tuple, rows)) == [
        ("twice", None, "twice", 10, 1, None),
        ("twine", "twice", "twice", 1, 1, 10),
        (long_word, long_word + "x", long_word + "x", 1, 1, 10),
        (long_word + "x", None, long_word + "x", 10, 1, None),
    ]
    assert (
        group_spellings(count_words(extract_words(make_corpus(spark, [])))).collect()
        == []
    )
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(vocabulary(spark, counts), ratio=1)


def test_word_counts_match_regex_reference(spark, samples):
    texts = [
        row.text for row in queries.read_table(spark, samples, "documents").collect()
    ]
    texts += [*EDGE_CASE_TEXTS, "ÉLÉPHANT-Éléphant éléphant7éléphant Ωelephant"] * 2
    token_counts = Counter(
        token.encode().lower().decode()
        for text in texts
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    docs_df = with_clashing_columns(
        make_corpus(spark, texts, [None] * len(texts)), "Word", "n"
    )
    actual_counts = dict(count_words(extract_words(docs_df)).collect())
    assert actual_counts == {
        word: n for word, n in token_counts.items() if len(word) >= 7 and n >= 2
    }
    assert actual_counts["ÉlÉphant"] == 2
