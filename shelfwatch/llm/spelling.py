"""Maps rare spelling variants to frequent words at edit distance 1, using pairs of trie nodes as keys.

Each prefix of a word is a node in the forward trie, and each suffix is a node in the reversed trie. A word is indexed
by the (prefix, suffix) node pair around each code point (a skip) and at each code point boundary (a split). Two words
differ by one substitution iff they share a skip, and by one insertion iff a skip of the longer word is a split of the
shorter. The keys are integers that uniquely identify strings, so matches need no verification.

Each key has at most (alphabet size + 1) words. Matches are counted per key without generating word pairs.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    struct,
    translate,
    when,
)

from shelfwatch.functions.columns import ColumnOrName, as_column
from shelfwatch.llm.frames import ScratchSpace
from shelfwatch.llm.tries import build_trie_paths

LETTERS = r"A-Za-zÀ-ÿ"

# Shorter words are one edit apart by chance, and a word that occurs only once is not an established spelling.
MIN_LENGTH, MIN_COUNT = 7, 2

# Minimum frequency ratio of a canonical form to its variant.
FORM_RATIO = 10

# Approximate number of code points that a task assigns trie node ids to at a time.
RANGE_LETTERS = 1 << 20

# Leading markers that combine both tries into one. Their nodes represent the empty prefix and the empty suffix.
FORWARD, REVERSED = ">", "<"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, text_column: str = "text"
) -> DataFrame:
    """Explode texts into one `word` row per maximal run of at least `min_length` `LETTERS`, lowercasing only A-Z.

    Null texts produce no rows. Other columns are copied to each output row.
    """
    matches = regexp_extract_all(text_column, lit(f"[{LETTERS}]{{{min_length},}}+"), 0)
    return docs.withColumn("word", explode(matches)).withColumn(
        "word", _lower_ascii("word")
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    counts = words.groupBy("word").agg(
        count_if(length("word") >= min_length).alias("n")
    )
    return counts.filter(col("n") >= max(min_count, 1))


def group_spellings(
    vocabulary: DataFrame, ratio: float = FORM_RATIO, range_letters: int = RANGE_LETTERS
) -> DataFrame:
    """Group the spelling variants in a (`word`, `n`) vocabulary, adding `form`, `root`, `n_near` and `form_n`.

    Two words are neighbours if they differ by exactly one code point insertion, deletion or substitution; `n_near` is
    the neighbour count. A word's canonical `form` is its most frequent neighbour (ties broken by code point order) if
    that occurs at least `ratio` times as often, and null otherwise. The `root` is found by following forms
    transitively; a word without a form is its own root.

    Counts of duplicate words are summed. Null words and rows without a positive count are dropped, and other columns
    are ignored. The empty string is a valid word. The cost per word is linear in its length, even for very long words.
    """
    if not ratio > 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form"
        )
    spark = vocabulary.sparkSession
    scratch = ScratchSpace(vocabulary.sparkSession, "spelling")
    normalized = vocabulary.select(
        make_valid_utf8("word").alias("word"), col("n").cast("long").alias("n")
    )
    counts = normalized.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = counts.orderBy(desc("n"), "word").withColumn(
        "rank", monotonically_increasing_id()
    )
    words = scratch.save(ranked).filter("word IS NOT NULL")

    (total_code_points,) = words.agg(F.sum(2 * length("word") + 2)).first()
    num_ranges = max(
        (total_code_points or 0) // range_letters, spark.sparkContext.defaultParallelism
    )
    paths = build_trie_paths(_with_reversed_words(words), num_ranges, scratch)

    form_lookup = words.selectExpr("rank AS best", "word AS form", "n AS form_n")
    meets_ratio = col("form_n") >= ratio * col("n")
    word_forms = scratch.save(
        words.join(
            _aggregate_neighbours(_build_deletion_index(words, paths)), "rank", "left"
        )
        .withColumn("best", coalesce("best", "rank"))
        .join(form_lookup, "best")
        .withColumns(
            {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
        )
        .select(
            "word", "form", "n", coalesce("n_near", lit(0)).alias("n_near"), "form_n"
        )
    )
    scratch.discard(paths)
    with_roots = word_forms.join(_roots(word_forms, scratch), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _lower_ascii(word: ColumnOrName) -> Column:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(as_column(word), uppercase, uppercase.lower())
    )


def _with_reversed_words(words: DataFrame) -> DataFrame:
    """Emit each word twice: forward, keyed by its rank, and reversed, keyed by the bitwise complement of its rank."""
    forward = struct(
        col("rank").alias("id"), concat(lit(FORWARD), "word").alias("word")
    )
    backward = struct(
        bitwise_not("rank").alias("id"),
        concat(lit(REVERSED), reverse("word")).alias("word"),
    )
    return words.select(inline(array(forward, backward)))


def _build_deletion_index(words: DataFrame, paths: DataFrame) -> DataFrame:
    """Build the index entries (`prefix`, `suffix`, `rank`) whose trie nodes are both shared with other words.

    Deleting any letter in a run of identical letters gives the same word, so only the run's first skip sets `shortens`.
    """
    suffix_paths = paths.filter("id < 0").select(
        bitwise_not("id").alias("rank"), col("nodes").alias("suffixes")
    )
    positions = (
        words.select("rank", length("word").alias("length"))
        .join(paths.filter("id >= 0").withColumnRenamed("id", "rank"), "rank")
        .join(suffix_paths, "rank")
        .select("*", posexplode("nodes").alias("place", "prefix"))
        .withColumn("skipped", explode(lit([0, 1])))
    )
    entries = positions.selectExpr(
        "prefix",
        "get(suffixes, length - place - skipped) AS suffix",
        "rank",
        "skipped = 1 AS is_skip",
        "skipped = 1 AND (place = 0 OR NOT doubled[place]) AS shortens",
    )
    return entries.filter("suffix IS NOT NULL")


def _aggregate_neighbours(entries: DataFrame) -> DataFrame:
    """For each `rank` with neighbours, return their count and the lowest (`best`) rank, including its own."""
    window = Window.partitionBy("prefix", "suffix")
    n_skips, n_longer, n_shorter = (
        count_if(flag).over(window) for flag in ("is_skip", "shortens", ~col("is_skip"))
    )
    n_near = (
        when(col("shortens"), n_skips - 1 + n_shorter)
        .when(col("is_skip"), n_skips - 1)
        .otherwise(n_longer)
    )
    matched = entries.select(
        "rank", n_near.alias("near"), F.min("rank").over(window).alias("best")
    ).filter("near > 0")
    return matched.groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def _roots(word_forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping, doubling the hops in each iteration."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        observation, previous_roots = Observation(), roots
        joined = roots.join(
            roots.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        observed = joined.observe(observation, count("further").alias("moved"))
        roots = scratch.save(
            observed.selectExpr("word", "coalesce(further, root) AS root")
        )
        scratch.discard(previous_roots)
        if not observation.get["moved"]:
            return roots
