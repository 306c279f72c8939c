"""Tests for pack sizes, shrinkflation and relaunches against brute-force results on the sample tables."""

import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, permutations
from math import inf

import pytest

from shelfwatch.functions.packs import UNITS
from shelfwatch.queries import packs
from shelfwatch.sources.tables import pack_history
from tests.comparison import assert_same_rows

PACK_SIZE_PATTERN = re.compile(
    rf"(?:([0-9]+)\s*[xχ×*]\s*)?([0-9]+)(?:[.,]([0-9]+))?\s*({'|'.join(UNITS)})|x([0-9]+)"
)


@cache
def read(name):
    """Parse a name into its pack size (or None) and remaining tokens, trying every span between word boundaries."""
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFD", name.casefold())
        if not unicodedata.combining(c)
    )
    padded = f" {normalized} "
    boundaries = [
        i
        for i in range(len(normalized) + 1)
        if padded[i].isalnum() != padded[i + 1].isalnum()
    ]
    matches = [
        match
        for start, end in combinations(boundaries, 2)
        if (match := PACK_SIZE_PATTERN.fullmatch(normalized, start, end))
    ]
    pack = None
    if matches:
        match = max(matches, key=lambda m: (m.end(), -m.start()))
        multiplier, integer_part, fractional_part, unit_alias, piece_count = (
            match.groups("")
        )
        unit, divisor = UNITS[unit_alias or "pcs"]
        quantity = float(
            piece_count
            or (
                integer_part + fractional_part
                if divisor == 1000 and len(fractional_part) == 3
                else f"{integer_part}.{fractional_part}"
            )
        )
        if amount := int(multiplier or 1) * quantity / divisor:
            pack, normalized = (
                unit,
                round(amount, 9),
            ), f"{normalized[: match.start()]} {normalized[match.end() :]}"
    return pack, frozenset(re.findall(r"[^\W\d_]+", normalized))


def most_frequent(values):
    return min(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))[0]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return pack_history(spark, folder).filter("product_name IS NOT NULL").collect()


def test_pack_sizes_match_brute_force(spark, folder, rows):
    name_counts = Counter(row.product_name for row in rows)
    expected = [
        (name, count, *(read(name)[0] or (None, None)))
        for name, count in name_counts.items()
    ]
    assert_same_rows(packs.pack_sizes(spark, folder).collect(), expected)


def test_shrinking_packs_match_brute_force(spark, folder, rows):
    daily_prices = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if (
            row.product_id is not None
            and row.price_date
            and 0 < (row.price or 0) < inf
            and read(row.product_name)[0]
        ):
            daily_prices[row.product_id, row.price_date][
                read(row.product_name)[0]
            ].append(row.price)
    modal_packs = []
    for key, prices_by_pack in sorted(daily_prices.items()):
        pack = min(
            prices_by_pack,
            key=lambda pack: (-len(prices_by_pack[pack]), -pack[1], pack[0]),
        )
        modal_packs.append((*key, *pack, statistics.median(prices_by_pack[pack])))
    expected = [
        (product, day, old_day, unit, old_size, size, old_price, price)
        for (old_product, old_day, old_unit, old_size, old_price), (
            product,
            day,
            unit,
            size,
            price,
        ) in pairwise(modal_packs)
        if (product, unit) == (old_product, old_unit) and size < old_size
        if price / size > 1.0005 * old_price / old_size
    ]
    assert expected
    assert_same_rows(
        [row[:8] for row in packs.shrinking_packs(spark, folder).collect()], expected
    )


def test_relaunched_products_match_brute_force(spark, folder, rows):
    listings_by_product = defaultdict(list)
    products_by_supplier = defaultdict(list)
    candidates = defaultdict(list)
    for row in rows:
        if None not in (row.product_id, row.supplier_code, row.price_date):
            listings_by_product[row.product_id].append(
                (row.product_name, row.supplier_code, row.price_date)
            )
    for product, (names, supplier_codes, dates) in (
        (product, zip(*listings)) for product, listings in listings_by_product.items()
    ):
        products_by_supplier[most_frequent(supplier_codes)].append(
            (product, read(most_frequent(names))[1], min(dates), max(dates))
        )
    for products in products_by_supplier.values():
        for (old_id, old_tokens, old_start, old_end), (
            new_id,
            new_tokens,
            new_start,
            new_end,
        ) in permutations(products, 2):
            similarity = len(old_tokens & new_tokens) / max(
                len(old_tokens | new_tokens), 1
            )
            if (
                similarity >= 0.7
                and new_start > old_start
                and new_end > old_end
                and abs((new_start - old_end).days) <= 56
            ):
                candidates[old_id].append(
                    (
                        -similarity,
                        new_start,
                        new_id,
                        (old_id, new_id, old_end, new_start, similarity),
                    )
                )
    assert candidates
    assert_same_rows(
        packs.relaunched_products(spark, folder).collect(),
        [min(matches)[-1] for matches in candidates.values()],
    )
