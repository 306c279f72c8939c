"""Small synthetic test corpora built from random words and random edits."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two\tthree",
    "ÉTÉ été Σ 😀 a\x00b",
    "x" * 5000,
    "!?. 12 34",
]

# The operators' internal column names, in varying case, plus one name that requires quoting.
CLASHING_NAMES = (
    "id",
    "row",
    "row_key",
    "Key",
    "site",
    "label",
    "block",
    "rank",
    "count",
    "piece",
    "hash",
    "a.b c",
)


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame from `texts` and extra string columns. IDs start at zero unless `ids` is given."""
    arrays = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **arrays})).repartition(2)


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_NAMES, *output_columns))
    )


def preserves_clashing_columns(rows: Sequence) -> bool:
    """Return whether the input columns that collide with internal column names are unchanged."""
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def random_words(count: int, seed: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words of roughly 1 to 20 bytes."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return [
        f"{'é' * (word_id % 3)}{'w' * (word_id % 13)}{word_id}" for word_id in word_ids
    ]


def random_text(count: int, seed: int, vocab_size: int = 50_000) -> str:
    """Return `random_words` joined with spaces."""
    return " ".join(random_words(count, seed, vocab_size))


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for edit in range(n_edits):
        position = rng.randrange(len(result))
        result[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.randint(0, 1)
    return result


def words_of(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length `n`."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
