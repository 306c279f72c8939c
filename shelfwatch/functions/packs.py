"""Parse pack sizes from product names, such as `500g`, `1.000 γρ.`, `0,75lt`, `6 x 330ml`, `12 τεμ.` or `x6`.

All functions expect names normalized with `fold_case_and_accents`, so matching ignores case and accents.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
    try_element_at,
    when,
    zip_with,
)

from shelfwatch.functions.columns import ColumnOrName, let
from shelfwatch.functions.numbers import finite_or_null

# Unit alias -> (base unit, number of units per base unit).
UNITS = {
    "kg": ("kg", 1),
    "κιλο": ("kg", 1),
    "κιλα": ("kg", 1),
    "g": ("kg", 1000),
    "gr": ("kg", 1000),
    "γρ": ("kg", 1000),
    "l": ("l", 1),
    "lt": ("l", 1),
    "litre": ("l", 1),
    "litres": ("l", 1),
    "λιτρο": ("l", 1),
    "λιτρα": ("l", 1),
    "ml": ("l", 1000),
    "pcs": ("pc", 1),
    "τεμ": ("pc", 1),
}

# Additional unit aliases accepted in lenient mode.
RARE_UNITS = {"cl": ("l", 100), "pc": ("pc", 1)}

_SPACE = r"\p{IsWhite_Space}*+"
_TIMES = f"{_SPACE}[xχ×*]{_SPACE}"


def parse_pack_size(product_name: ColumnOrName, lenient: bool = False) -> Column:
    """Parse the last size in a product name into a struct of `base_unit` (`kg`, `l` or `pc`) and `pack_size`.

    Returns null if the size is missing or zero. Multipacks are totaled, so `6x330ml` is 1.98 litres. For grams and
    millilitres, a period or comma followed by exactly three digits is a thousands separator; otherwise it is a decimal
    separator. `lenient` also accepts `RARE_UNITS` and a multiplier after the unit, as in `330 ml x 6`.
    """
    conversions = (UNITS | RARE_UNITS).items()
    entries = ", ".join(
        f"'{unit}', struct('{base}' AS base, {divisor} AS parts)"
        for unit, (base, divisor) in conversions
    )

    def to_base_units(groups: Column) -> Column:
        prefix_count, quantity, unit_alias, suffix_count, piece_count = (
            get(groups, index) for index in range(5)
        )
        unit = try_element_at(
            expr(f"map({entries})"),
            when(piece_count != "", "pcs").otherwise(unit_alias),
        )
        has_thousands = (unit["parts"] == 1000) & quantity.rlike(r"[.,]\d{3}\z")
        digits = when(has_thousands, translate(quantity, ".,", "")).otherwise(
            translate(quantity, ",", ".")
        )
        factors = (
            coalesce(text.try_cast("double"), lit(1.0))
            for text in (prefix_count, digits, suffix_count, piece_count)
        )
        return struct(
            unit["base"].alias("base_unit"),
            (math.prod(factors) / unit["parts"]).alias("pack_size"),
        )

    pattern = _size_pattern(lenient)
    last_match = try_element_at(
        regexp_extract_all(product_name, lit(pattern), 0), lit(-1)
    )
    pack = let(
        split(regexp_replace(last_match, pattern, "$1;$2;$3;$4;$5"), ";"), to_base_units
    )
    return let(
        pack, lambda parsed: when(finite_or_null(parsed["pack_size"]) > 0, parsed)
    )


def strip_pack_size(product_name: ColumnOrName) -> Column:
    """Replace the size extracted by `parse_pack_size`, if any, with a space."""
    pattern = _size_pattern(lenient=False)
    sizes = regexp_extract_all(product_name, lit(pattern), 0)
    text_parts = split(product_name, pattern)
    remaining_sizes = F.slice(
        sizes, 1, F.size(sizes) - parse_pack_size(product_name).isNotNull().cast("int")
    )
    return array_join(
        zip_with(
            text_parts, remaining_sizes, lambda text, size: concat_ws("", text, size)
        ),
        " ",
    )


def _size_pattern(lenient: bool) -> str:
    """Build a regex for a pack size that is not adjacent to a letter or digit.

    Capture groups: leading multiplier, quantity, unit, trailing multiplier, standalone piece count.
    """
    units, suffix_pattern = (
        (UNITS | RARE_UNITS, rf"(?:{_TIMES}(\d++))?") if lenient else (UNITS, "()")
    )
    quantity_pattern = rf"(?:(\d++){_TIMES})?(\d++(?:[.,]\d++)?){_SPACE}({'|'.join(units)}){suffix_pattern}"
    return rf"(?<![\p{{L}}\p{{Nd}}])(?:{quantity_pattern}|x(\d++))(?![\p{{L}}\p{{Nd}}])"
