"""Tests for text metrics against a Python reference, and for rule cascade ordering and results."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, repeat, sha2

from shelfwatch.llm import queries
from shelfwatch.llm.quality import (
    QualityRule,
    RuleProfile,
    apply_cascade,
    base_rules,
    cascade_order,
    evaluate_quality,
    profile_rules,
    prose_rules,
    text_metrics,
    with_text_measures,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    word_ngrams,
    with_clashing_columns,
)

PROSE = "The market opens early, and traders set out their fruit before the first buyers walk in from town."


def counted(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (4, 5, 6, 50_000)),
        *(random_text(200, seed, 3) for seed in range(10)),
        random_text(400_000, 0),
        "a\n\n \n\na\na \nA\r\n<b>#1 & $2|",
        "a b c d e x A b c d e y a b c d e",
    ]
    rows = sorted(with_text_measures(make_corpus(spark, texts)).collect())
    assert [row[2:7] for row in rows] == [counted(text) for text in texts]
    assert (
        sorted(make_corpus(spark, texts).withColumns(text_metrics("text")).collect())
        == rows
    )


def find_violated_rules(text):
    """Return the names of all rules the text violates, evaluating each rule independently."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counted(text)
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    categories = [unicodedata.category(character) for character in "".join(words)]
    violations = {
        "too_short": n_words < 10,
        "repeated_phrases": 5 * n_repeat_words > n_words,
        "odd_word_length": not 2 * n_words <= word_chars <= 15 * n_words,
        "symbols": 100 * n_symbols > 4 * len(text),
        "duplicate_lines": n_dup_lines > 2
        and 10 * n_dup_lines > 3 * len(text.split("\n")),
        "stutter": 10 * sum(first == second for first, second in word_ngrams(words, 2))
        > 3 * n_words,
        "capitals": 10 * categories.count("Lu") > 4 * len(text),
        "exclamations": 100 * (text.count("!") + text.count("?")) > 8 * len(text),
        "few_letters": 100 * sum(category[0] not in "LM" for category in categories)
        > 45 * len(text),
    }
    return {name for name, is_violated in violations.items() if is_violated}


def test_cascade_matches_independent_rule_evaluation(spark):
    # Corrupt an increasing fraction of the words in the sample prose.
    corruptions = [
        "{0}#",
        "{0}!?",
        "{0} {0}",
        "{0}ÉÉÉÉÉÉÉÉ",
        "{0}123456789",
        "{0}" * 7,
        "{0}\nmenu\n",
        "{0} as we do it so",
    ]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        " ".join(
            template.format(word) if rng.random() < level / 20 else word
            for word in PROSE.split()
        )
        for template in corruptions
        for level in range(21)
    ]
    rows = sorted(evaluate_quality(make_corpus(spark, texts)).collect())
    violations = [find_violated_rules(text) for text in texts]
    assert [row.kept for row in rows] == [not names for names in violations]
    assert all(
        row.kept or row.rejected_by in names for row, names in zip(rows, violations)
    )
    assert len(set().union(*violations)) == 9


def test_rules_are_ordered_by_rejections_per_second():
    stats_by_rule = {
        "dear": (0.5, 1.0),
        "idle": (0.0, 0.2),
        "cheap": (0.1, 0.01),
        "idle_but_cheap": (0.0, 0.1),
    }
    profiles = [
        RuleProfile(QualityRule(name, None), *stats)
        for name, stats in stats_by_rule.items()
    ]
    assert [rule.name for rule in cascade_order(profiles)] == [
        "cheap",
        "dear",
        "idle_but_cheap",
        "idle",
    ]


def test_profiling_measures_selectivity_and_cost(spark):
    slow_predicate = sha2(repeat(col("id").cast("string"), 400_000), 512) == ""
    rules = [
        QualityRule("slow", slow_predicate | (col("id") % 2 == 0)),
        QualityRule("fast", col("id") % 2 == 1),
    ]
    profiles = profile_rules(spark.range(400, numPartitions=1), rules)
    assert [profile.rejection_rate for profile in profiles] == [0.5, 0.5]
    assert [rule.name for rule in cascade_order(profiles)] == ["fast", "slow"]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        QualityRule("zero", expr("id = 0")),
        QualityRule("unknown", expr("id = NULL")),
        QualityRule("big", expr("10 / id < 6")),
    ]
    verdicts = sorted(apply_cascade(spark.range(3), rules).collect())
    assert verdicts == [(0, "zero", False), (1, None, True), (2, "big", False)]


def test_keeps_prose_and_rejects_corrupted_and_edge_case_texts(spark):
    # Deliberately corrupted versions of a synthetic sentence.
    doubled_words = re.sub(r"\S+", r"\g<0> \g<0>", PROSE)
    corrupted_texts = [
        PROSE.upper(),
        PROSE.replace(" ", " | "),
        PROSE.replace(" ", "!! "),
        doubled_words,
        PROSE * 3,
    ]
    texts = [
        PROSE,
        PROSE,
        " ".join(PROSE.split()[:10]),
        " ".join(PROSE.split()[:9]),
        *corrupted_texts,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        evaluate_quality(
            with_clashing_columns(make_corpus(spark, texts), "Kept", "n_words")
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * 3 + [False] * (len(texts) - 3)
    assert preserves_clashing_columns(rows)
    assert evaluate_quality(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "on_the_limit", "beyond"),
    [
        ("too_short", "a " * 10, "a " * 9),
        (
            "repeated_phrases",
            f"{'a b c d e ' * 2}{random_text(40, 1)}",
            f"{'a b c d e ' * 2}{random_text(39, 1)}",
        ),
        ("odd_word_length", "ab cd", "ab c"),
        ("odd_word_length", "x" * 15, "x" * 16),
        ("symbols", "#" + "x" * 24, "#" + "x" * 23),
        ("duplicate_lines", "\n".join("aaaabcdefg"), "\n".join("aaaabcdef")),
        ("stutter", " ".join("aaaabcdefg"), " ".join("aaaabcdef")),
        ("capitals", "ABcde", "ABcd"),
        ("exclamations", "!?" + "x" * 23, "!?" + "x" * 22),
        ("few_letters", "1" * 9 + "x" * 11, "1" * 9 + "x" * 10),
    ],
    ids=lambda value: value[:16],
)
def test_value_exactly_at_threshold_passes(spark, name, on_the_limit, beyond):
    metrics = {metric: col(metric) for metric in text_metrics("text")}
    rules = [
        rule
        for rule in (*base_rules(metrics), *prose_rules("text", metrics))
        if rule.name == name
    ]
    rows = sorted(
        apply_cascade(
            with_text_measures(make_corpus(spark, [on_the_limit, beyond])), rules
        ).collect()
    )
    assert [row.rejected_by for row in rows] == [None, name]


def test_untyped_nulls_and_maps_pass_through(spark):
    assert evaluate_quality(spark.sql("SELECT NULL AS text, map(1, 2)")).collect() == [
        (None, {1: 2}, "too_short", False)
    ]


def test_query_matches_reference_metrics_and_labels(spark, samples):
    texts = dict(
        queries.read_table(spark, samples, "documents")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        queries.read_table(spark, samples, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    verdicts_df = queries.quality_verdicts(spark, samples)
    assert not re.search(
        "Python|Arrow|Exchange",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = verdicts_df.collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: counted(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
