"""Tests for per-host boilerplate line removal."""

from collections import Counter

from shelfwatch.llm import queries
from shelfwatch.llm.boilerplate import strip_boilerplate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)


def clean_pages(spark, pages, **thresholds):
    docs = make_corpus(
        spark, [text for _, text in pages], source=[host for host, _ in pages]
    )
    return [
        row.clean_text
        for row in sorted(strip_boilerplate(docs, **thresholds).collect())
    ]


def test_removes_lines_by_per_host_document_frequency(spark):
    pages = [
        ("a", "Menu\nfirst\n\nhalf\nMenu"),
        ("a", " Menu\r\nsecond\n\nhalf"),
        ("a", "Menu"),
        ("a", "thrice\nthrice\n\nthrice"),
        ("a", None),
        ("b", "Menu\nelsewhere"),
        (None, "Nameless\none"),
        (None, "two\nNameless"),
    ]
    assert clean_pages(spark, pages, ratio=0.5, min_pages=2) == [
        *(
            "first\n\nhalf",
            "second\n\nhalf",
            "",
            "thrice\nthrice\n\nthrice",
            None,
            "Menu\nelsewhere",
            "one",
            "two",
        )
    ]


def test_duplicate_pages_are_not_boilerplate(spark):
    pages = [("a", "Footer\nA popular article")] * 40 + [
        ("a", f"Footer\nStory {index}") for index in range(4)
    ]
    assert clean_pages(spark, pages) == ["A popular article"] * 40 + [
        f"Story {index}" for index in range(4)
    ]


def test_keeps_article_versions_and_applies_ratio_threshold_on_200_page_host(spark):
    article = "\n".join(random_text(60, seed) for seed in range(4))
    texts = [f"Posted on day {day}\n{article}" for day in range(6)] + [
        random_text(9, 9 + seed) for seed in range(194)
    ]
    texts[10:12] = [f"{text}\nOn one in a hundred" for text in texts[10:12]]
    pages = [
        ("a", f"{text}\nFooter" + "\nOn three pages" * (index in (0, 20, 21)))
        for index, text in enumerate(texts)
    ]
    assert clean_pages(spark, pages) == clean_pages(spark, pages, min_pages=1) == texts


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "Menu\nbody\n" * 100_000, "Menu\nother"]
    docs = make_corpus(spark, texts, [None] * len(texts), source=["a"] * len(texts))
    rows = strip_boilerplate(
        with_clashing_columns(docs, "n_lines", "Clean_Text"), min_pages=2
    ).collect()
    assert Counter(row.clean_text for row in rows) == Counter(
        [*EDGE_CASE_TEXTS, "body\n" * 100_000, "other"]
    )
    assert preserves_clashing_columns(rows)
    assert strip_boilerplate(make_corpus(spark, [], source=[])).collect() == []


def test_query_matches_reference_line_counts(spark, samples):
    docs = sorted(queries.read_table(spark, samples, "documents").collect())
    pages = {(doc.source, doc.text) for doc in docs}
    pages_per_host = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(str.strip, text.split("\n"))) - {""}
    )
    frequent_lines = {
        key
        for key, count in line_counts.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.01
    }
    expected = [
        [
            line
            for line in doc.text.split("\n")
            if (doc.source, line.strip()) not in frequent_lines
        ]
        for doc in docs
    ]
    rows = sorted(queries.boilerplate_lines(spark, samples).collect())
    assert frequent_lines and [row.clean_text for row in rows] == [
        "\n".join(lines) for lines in expected
    ]
    assert [row.n_lines - row.n_removed_lines for row in rows] == [
        len(lines) for lines in expected
    ]
