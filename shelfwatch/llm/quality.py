"""Quality filtering with a short-circuit rule cascade, using only built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rule order therefore affects
cost but not which documents are kept. Rules run in order of rejections per second, as measured on a sample.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfwatch.functions.columns import let
from shelfwatch.llm.frames import temp_column_name
from shelfwatch.operators.frames import derive_once
from shelfwatch.session import materialize

OTHER_WHITE_SPACE = "\t\n\v\f\r"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5

SAMPLE_ROWS = 1000

# Lower bound on a rule's runtime, so that rules too fast to measure are ordered by rejection rate.
MIN_SECONDS = 0.005

# Evaluates a value once and passes it to a function that may use it many times, as `let` does.
Binder = Callable[[Column, Callable[[Column], Column]], Column]


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A named rejection predicate. A row passes if the predicate evaluates to null."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    seconds: float


def text_metrics(text: Column | str, bind: Binder = let) -> dict[str, Column]:
    """Return column expressions for the metrics used by the quality rules. All are 0 for null or blank text.

    `n_words` counts the tokens split on ASCII whitespace, and `word_chars` their code points. `n_symbols` counts markup
    characters, `n_dup_lines` non-blank lines that duplicate an earlier line, `n_repeat_words` words covered by
    repeated 5-grams, and `n_doubled_words` words that equal the next word.
    """
    text = coalesce(text, lit(""))
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), OTHER_WHITE_SPACE, text
    )
    words = array_remove(split(normalized, " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": bind(words, size),
        "word_chars": length(replace(normalized, lit(" "))),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": bind(words, lambda arr: _repeated_words(arr, bind)),
        "n_doubled_words": bind(
            words,
            lambda arr: size(F.filter(arr, lambda word, i: word == get(arr, i + 1))),
        ),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def with_text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add all `text_metrics` as columns.

    Intermediate arrays are stored in temporary columns shared by the metrics. Spark generates code for these columns,
    whereas expressions inside a lambda are only interpreted.
    """
    temp_columns: dict[int, tuple[str, Column]] = {}

    def bind_as_column(value: Column, body: Callable[[Column], Column]) -> Column:
        name, _ = temp_columns.setdefault(id(value), (temp_column_name(), value))
        return body(col(name))

    metrics = text_metrics(text_column, bind_as_column)
    for name, value in temp_columns.values():
        docs = docs.withColumn(name, value)
    return docs.withColumns(metrics).drop(*dict(temp_columns.values()))


def base_rules(metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Return rules that reject texts with fewer than 10 words or over 20% of their words in repeated n-grams."""
    return [
        QualityRule("too_short", metrics["n_words"] < 10),
        QualityRule(
            "repeated_phrases",
            100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
        ),
    ]


def prose_rules(text: Column | str, metrics: Mapping[str, Column]) -> list[QualityRule]:
    """Return rules that reject non-prose text in any language with space-delimited words.

    `metrics` holds the expressions from `text_metrics`, or the equivalent precomputed columns.
    """
    text = coalesce(text, lit(""))

    def char_ratio(pattern: str) -> Column:
        return try_divide(regexp_count(text, lit(pattern)), length(text))

    return [
        QualityRule(
            "odd_word_length",
            ~try_divide(metrics["word_chars"], metrics["n_words"]).between(2, 15),
        ),
        QualityRule("symbols", try_divide(metrics["n_symbols"], length(text)) > 0.04),
        QualityRule(
            "duplicate_lines",
            metrics["n_dup_lines"] > greatest(0.3 * size(split(text, "\n")), lit(2)),
        ),
        QualityRule("stutter", metrics["n_doubled_words"] > 0.3 * metrics["n_words"]),
        QualityRule("capitals", char_ratio(r"\p{Lu}") > 0.4),
        QualityRule("exclamations", char_ratio(r"[!?]") > 0.08),
        QualityRule("few_letters", char_ratio(r"[^\p{L}\p{M}\s]") > 0.45),
    ]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_rows: int = SAMPLE_ROWS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` rows sampled at random from the whole table.

    Timings exclude reading the sample and computing any columns added by `prepare`.
    """
    raw_sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).hint(
        "rebalance"
    )
    sample = materialize(prepare(raw_sample) if prepare else raw_sample)

    def measure(condition: Column) -> tuple[float, float]:
        start_time = time.perf_counter()
        n_rejected, n_rows = sample.agg(count_if(condition), count("*")).first()
        return n_rejected / max(n_rows, 1), time.perf_counter() - start_time

    overhead = min(measure(lit(False))[1] for _ in range(2))
    measurements = [(rule, *measure(rule.rejects)) for rule in rules]
    return [
        RuleProfile(rule, rate, max(seconds - overhead, MIN_SECONDS))
        for rule, rate, seconds in measurements
    ]


def cascade_order(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Sort rules by rejections per second, descending. Ties are broken by lower runtime, then by input order."""
    ranked = sorted(
        profiles,
        key=lambda profile: (
            -profile.rejection_rate / profile.seconds,
            profile.seconds,
        ),
    )
    return [profile.rule for profile in ranked]


def apply_cascade(docs: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add `rejected_by` (the first rule that rejects the row, or null) and `kept`, without a shuffle."""
    first_failed_rule = coalesce(
        *(when(rule.rejects, rule.name) for rule in rules), lit(None).cast("string")
    )
    reason_column = temp_column_name()
    results = {"rejected_by": col(reason_column), "kept": col(reason_column).isNull()}
    return (
        derive_once(docs, reason_column, first_failed_rule)
        .withColumns(results)
        .drop(reason_column)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Profile the rules (the base and prose rules by default) and apply them in the cheapest order.

    `kept` is independent of rule order, but `rejected_by` may vary for rows that fail several rules. By default, null
    and blank texts are rejected as too short, and values exactly at a threshold pass. Duplicate rows get the same result.
    """
    if rules is None:
        metrics = text_metrics(text_column)
        rules = [*base_rules(metrics), *prose_rules(text_column, metrics)]
    return apply_cascade(docs, cascade_order(profile_rules(docs, rules, sample_rows)))


def _repeated_words(words: Column, bind: Binder) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is first packed into a single long for sorting: its hash followed by its start index. Only n-grams with
    a duplicate hash are converted to strings and compared exactly.
    """
    width = REPEAT_WINDOW_WORDS

    def encode_ngram(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            word, *(get(words, start + offset) for offset in range(1, width))
        )
        return shiftleft(ngram_hash.cast("long"), 32) + start

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, width), " ").alias("window"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(width))
        )

    first_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    candidates = _filter_duplicate_entries(
        transform(first_words, encode_ngram),
        lambda packed: shiftright(packed, 32),
        bind,
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, decode_ngram), lambda entry: entry["window"], bind
    )
    return bind(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column], bind: Binder
) -> Column:
    """Return the entries whose `key` occurs more than once. `key` must be the entries' leading sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind(sort_array(entries), keep_duplicates)
