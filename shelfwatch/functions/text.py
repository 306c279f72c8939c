"""Parse and normalize string values: category paths, id lists, numbers, flags and free-form attributes."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    isnull,
    lit,
    lower,
    map_entries,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    transform,
    translate,
    when,
)

from shelfwatch.functions.columns import ColumnOrName, as_column
from shelfwatch.functions.numbers import finite_or_null

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fallback names for ids that a feed references but does not define: one for merchants and suppliers, one for categories.
UNKNOWN_NAME = "not found"
UNKNOWN_CATEGORY = "Not found"

# Flag values that are treated as true.
TRUE_FLAG_VALUES = ("1", "True")

DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
ID_LIST_PATTERN = (
    r"(?U)\A\s*+\[\s*+[+-]?+[0-9]++\s*+(?:,\s*+[+-]?+[0-9]++\s*+)*+\]\s*+\z"
)

# Maps accented lowercase letters in alphabetic scripts to their base letters, and final sigma to regular sigma.
UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x2000))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"ς": "σ"}


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, handling both precomposed characters and combining marks."""
    without_marks = regexp_replace(lower(text), r"\p{M}", "")
    return translate(
        without_marks, "".join(UNACCENTED_LETTERS), "".join(UNACCENTED_LETTERS.values())
    )


def leaf_category(category_path: ColumnOrName) -> Column:
    """Return the last element of a comma-separated path with whitespace trimmed, or null if it is empty."""
    return nullif(
        btrim(substring_index(category_path, ",", -1), lit(WHITE_SPACE)), lit("")
    )


def parse_category_ids(list_text: ColumnOrName) -> Column:
    """Parse a string such as `[4, 113, 1133]` into an id array. A bare id, empty list or malformed input yields null."""
    id_strings = regexp_extract_all(list_text, lit("-?[0-9]+"), 0)
    return when(
        as_column(list_text).rlike(ID_LIST_PATTERN),
        id_strings.try_cast("array<bigint>"),
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return isnull(text) | ~as_column(text).rlike(r"(?U)\S")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, or return null if the input is invalid."""
    return as_column(text).try_cast("bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept Java literals such as `2d`."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def is_flag_set(flag: ColumnOrName) -> Column:
    """Return true if a promotion or discount flag is set, and false for any other value, including null."""
    return coalesce(as_column(flag).isin(*TRUE_FLAG_VALUES), lit(False))


def format_attributes(attributes: ColumnOrName) -> Column:
    """Format an attribute map as `name=value` pairs, sorted by name and joined with `|`."""
    pairs = transform(
        sort_array(map_entries(attributes)),
        lambda pair: concat_ws("=", pair.key, pair.value),
    )
    return array_join(pairs, "|")
