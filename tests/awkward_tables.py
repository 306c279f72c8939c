"""Small synthetic input tables in which almost every row is an edge case, including malformed text."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    FIRST_MONDAY,
    make_archive_rows,
    make_basket_document,
    make_fetch,
    make_price_document,
    product,
)

CATEGORIES = [
    ("Food, Dairy, Milk", "[1, 10, 100]"),
    ("Drinks,Milk\t", " [ 2 ,100 ] "),
    ("Food, Dairy, milk", "[1, 10, 101]"),
    ("Food, Dairy, Γάλα", "[1, 10, 101]"),
    ("Food, Dairy, Γάλα\xa0", "[1, 1, 102]"),
    ("Food, Dairy, Γα\N{COMBINING ACUTE ACCENT}λα", "[102]"),
    ("Home, Soap 🧼", "7"),
    ("Home, Soap \N{FULLWIDTH LATIN SMALL LETTER A}", "[-3]"),
    ("Home, Not found", "[3, 100]"),
    ("it's `odd`", "[]"),
    ("Home, \N{IDEOGRAPHIC SPACE}", "[3, x]"),
    ("", None),
    (None, "[1, 10]"),
]
PRODUCTS = ["001", "01", "1", "", "2", "3", None]
MERCHANTS = ["North", "north", "North ", "not found", "", None]
NAMES = [
    'Milk "fresh", 1L',
    "Soap\r\n500g",
    "back\\slash x6",
    " padded ",
    "",
    "Γάλα 1,5L",
    None,
]
FLAGS = ["0", "1", "True", "False", "true", None]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.5, 125.0, 2.675, 1.005]
IMPOSSIBLE_DATES = ["31-2-2027", "1-1-0000"]
BAD_DATES = [
    None,
    "",
    "2027-01-05",
    " 5-1-2027",
    "5-1-2027\n",
    "5-1-27",
    "5/1/2027",
    "٥-١-٢٠٢٧",
    *IMPOSSIBLE_DATES,
]


def _random_price(rng: random.Random, day: date) -> float | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PRICES)
    return round(
        rng.choice([1.0, 1.1, 1.25, 1.3]) + (day - FIRST_MONDAY).days // 30 * 0.15, 2
    )


def _random_observation(rng: random.Random, day: date) -> dict:
    category_name, category_codes = rng.choice(CATEGORIES)
    return {
        "product_id": rng.choice(PRODUCTS),
        "product_name": rng.choice(NAMES),
        "price_date": day,
        "unit": rng.choice(["kg", "l", None]),
        "category_name": category_name,
        "category_codes": category_codes,
        "monimi_meiosi": rng.choice(FLAGS) if day.year > 2025 else "0",
        "promo": rng.choice(FLAGS),
        "supplier_name": rng.choice(["Hill Farm", "not found", None]),
        "supplier_code": rng.choice([7, -7, 2**62, None]),
        "merchant": rng.choice(MERCHANTS),
        "price": _random_price(rng, day),
    }


def _random_date_text(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BAD_DATES)
    return rng.choice([f"{day.day}-{day.month}-{day.year}", f"{day:%d-%m-%Y}"])


def _generate_history(rng: random.Random) -> list[dict]:
    weeks = [week for week in range(115) if week not in (2, 40, 113)] + [
        0,
        1,
        62,
        112,
        114,
    ] * 5
    days = [
        FIRST_MONDAY + timedelta(weeks=rng.choice(weeks), days=rng.randrange(4))
        for _ in range(2500)
    ]
    rows = [_random_observation(rng, day) for day in days]
    sample = rng.sample(rows, 200)
    rows += sample
    rows += [{**row, "price_date": None} for row in sample[:20]]
    rows += [{**row, "category_name": "free", "price": 0.0} for row in sample]
    rows += [{**row, "category_name": "flat", "price": 0.1} for row in sample]
    rows += [{**row, "category_name": "unpriced", "price": None} for row in sample[:30]]
    rows += [
        {**row, "category_name": "late"}
        for row in sample
        if row["price_date"].year > 2025
    ]
    rows += [
        {**row, "category_name": "turning", "price": row["price_date"].year - 2025.5}
        for row in sample
    ]
    return rows


def _generate_daily_rows(rng: random.Random) -> list[dict]:
    """Generate daily price rows from file specs of (file name, landing day, base day for price dates)."""
    file_specs = [
        ("data_4_1_2027.csv", 4, 4),
        ("data_9_1_2027.csv", 9, 9),
        ("data_09_01_2027.csv", 9, 9),
        ("data_12_1_2027.csv", 14, 12),
        ("data_13_1_2027.csv", 13, 13),
        ("data_14_1_2027.csv", 14, -8),
        ("east_data_15_1_2027.csv", 15, 15),
        ("data_backup.csv", 17, 10),
        ("data_31_2_2027.csv", 18, 10),
        ("DATA_19_1_2027.CSV", 19, 19),
        ("data_2_2_2027.csv", 33, 33),
        ("data_3_2_2027.csv", 34, 34),
    ]
    year_end = datetime(2026, 12, 31)
    rows = []
    for file_name, landing_day, base_day in file_specs:
        days = [base_day + rng.choice([0, 0, 0, 0, -1, -9, 1]) for _ in range(60)]
        new_rows = [
            _random_observation(rng, year_end.date() + timedelta(days=day))
            for day in days
        ]
        new_rows = [
            {**row, "price_date": _random_date_text(rng, row["price_date"])}
            for row in new_rows
        ]
        refetched = rng.sample(rows[-70:], min(len(rows), 15))
        corrected = [{**row, "price": 9.99} for row in refetched[:4]]
        for row in new_rows + new_rows[:5] + refetched + corrected:
            landed_at = year_end + timedelta(
                days=landing_day, minutes=rng.choice([0, 720, 1439])
            )
            rows.append({**row, "file_name": file_name, "landed_at": landed_at})
    rows.append(
        {
            **rows[0],
            "price_date": "1-6-2027",
            "category_name": "ahead of its time",
            "price": 1.0,
        }
    )
    rows.append({**rows[-2], "file_name": "data_4_2_2027.csv", "price_date": None})
    row_ids = rng.sample(range(-5000, 5000), len(rows))
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, row_ids)]


def _generate_price_feeds(rng: random.Random) -> list[dict]:
    ids = [1, "1", 2, 3, 2**62, -4, None, "x"]

    def random_category(children_key: str | None = None, **fields) -> dict:
        entry = {
            "uuid": rng.choice(ids),
            "name": rng.choice(["Food", "Γάλα", "a, b", "", None]),
            **fields,
        }
        if children_key:
            nested_key = (
                "sub_sub_categories" if children_key == "sub_categories" else None
            )
            entry[children_key] = rng.choice(
                [
                    [random_category(nested_key), random_category(nested_key)],
                    [random_category(nested_key), None],
                    [],
                    None,
                    5,
                ]
            )
        return entry

    def random_product() -> dict:
        amounts = [1.5, "1.60", 2, "", None, "n/a", "2d", "NaN", "1e2", -1.0]
        prices = [
            {"merchant_uuid": rng.choice(ids), "price": rng.choice(amounts)}
            for _ in range(rng.randrange(4))
        ]
        entry = product(
            rng.choice(PRODUCTS),
            rng.choice([prices, prices, prices * 2, None]),
            _random_date_text(rng, date(2027, 1, rng.randint(1, 5))),
            name=rng.choice(NAMES),
            category=rng.choice([[1, 2, 3], ["2", 99, 2], [2**62], [], 3, "3", None]),
            supplier=rng.choice(ids),
            promo=rng.choice([True, False, None, 1]),
        )
        if rng.random() < 0.2:
            truncated_json = '{"date": "1-1-2027", "unit": "k'
            trailing_data_json = '{"date": "1-1-2027"} x'
            entry["extra_fields"] = rng.choice(
                [None, "", "{}", "[]", "7", truncated_json, trailing_data_json]
            )
        return rng.choice([entry] * 30 + [None, 5, {**entry, "prices": "none"}])

    def random_document() -> str:
        return make_price_document(
            [random_product() for _ in range(rng.randrange(8))],
            merchants=[
                {"merchant_uuid": rng.choice(ids), "name": rng.choice(MERCHANTS)}
                for _ in range(rng.randrange(5))
            ],
            suppliers=[
                {"id": rng.choice(ids), "name": rng.choice(NAMES)}
                for _ in range(rng.randrange(5))
            ],
            categories=[
                random_category("sub_categories") for _ in range(rng.randrange(4))
            ],
        )

    malformed = [
        None,
        "",
        " \n",
        "<html>",
        "null",
        "[]",
        "{}",
        random_document()[:-1],
        random_document() + "}",
        random_document() * 2,
    ]
    malformed += [
        make_price_document([], merchants=None),
        make_price_document({}),
        make_price_document([], suppliers="none"),
    ]
    bodies = (
        [random_document() for _ in range(40)]
        + [json.dumps(json.loads(random_document()), indent=2)]
        + malformed
    )
    return _generate_fetches(rng, bodies)


def _generate_basket_feeds(rng: random.Random) -> list[dict]:
    def random_entry() -> dict:
        names = [
            "item",
            "Item",
            "item 2",
            "price",
            "from",
            "retailer",
            "a.b",
            "ποιότητα",
            "",
        ]
        values = ["leeks", "a=b|c", "", 1.5, "1.5", 2, True, None, [1, "x"], {"k": 1}]
        return {
            name: rng.choice(values) for name in rng.sample(names, rng.randrange(5))
        }

    def random_document() -> str:
        retailer_names = rng.sample(["north", "North", "a.b", ""], rng.randrange(4))
        baskets = {
            retailer: rng.choice(
                [[random_entry() for _ in range(3)], [random_entry()] * 2, [], None]
            )
            for retailer in retailer_names
        }
        valid_from = rng.choice(["28-12-2026", "4-1-2027"])
        valid_to = rng.choice(["10-1-2027", "10-01-2027", "3-1-2027"])
        return make_basket_document(baskets, valid_from, valid_to)

    malformed = [
        None,
        "",
        "{",
        "[]",
        make_basket_document({}, last="31-2-2027"),
        '{"from": "4-1-2027", "to": "5-1-2027"}',
    ]
    retailers = {"a": 5, "b": {}, "c": {"basket": [{"item": "x"}]}}
    invalid_schema_body = json.dumps(
        {"from": "1-2-2027", "to": "7-2-2027", "retailers": retailers}
    )
    return _generate_fetches(
        rng, [random_document() for _ in range(30)] + malformed + [invalid_schema_body]
    )


def _generate_fetches(rng: random.Random, bodies: list[str | None]) -> list[dict]:
    timestamps = [
        f"2027-01-0{day}T{time}"
        for day in range(1, 6)
        for time in ("00:00", "23:59:59")
    ]
    fetch_ids = rng.sample(range(-500, 500), len(bodies))
    return [
        make_fetch(fetch_id, body, rng.choice(timestamps), rng.randrange(3))
        for fetch_id, body in zip(fetch_ids, bodies)
    ]


def _generate_csv(rng: random.Random, rows: list[dict]) -> str:
    columns = rng.sample(list(rows[0]), len(rows[0]) - rng.choice([0, 0, 0, 1]))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator="\r\n",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(columns)
    for row in rows:
        writer.writerow([row[name] for name in columns][: rng.choice([None] * 9 + [3])])
        buffer.write(rng.choice([""] * 9 + ["\n"]))
    return rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"]) + buffer.getvalue()


def _generate_archive(rng: random.Random) -> list[dict]:
    prices, baskets = [], []
    for _ in range(300):
        row = _random_observation(
            rng, FIRST_MONDAY + timedelta(days=rng.randrange(100))
        )
        day = row.pop("price_date")
        price = rng.choice([row["price"]] * 5 + ["2.5", "2.50", "n/a"])
        name = row.pop("product_name")
        prices.append(
            {
                **row,
                "name": name,
                "date": _random_date_text(rng, day),
                "price": price,
                "extra": 1,
            }
        )
        period = {
            "from": _random_date_text(rng, FIRST_MONDAY),
            "to": _random_date_text(rng, FIRST_MONDAY + timedelta(days=6)),
        }
        fields = {
            name: rng.choice(["1", 'a "b", c', None])
            for name in ("grade", "Grade", "grade 2", "a.`b`")
        }
        baskets.append({"retailer": rng.choice(MERCHANTS), **period, **fields})

    files = {
        f"data_{index}.csv": _generate_csv(rng, rng.sample(prices, 60))
        for index in range(12)
    }
    files |= {
        f"fresh_basket_{index}.csv": _generate_csv(rng, rng.sample(baskets, 40))
        for index in range(6)
    }
    valid_csv = files["data_0.csv"]
    files |= {
        "data.csv": valid_csv,
        "DATA_1.CSV": valid_csv,
        "data_1.csv.tmp": valid_csv,
        "data_.csv": valid_csv,
        "notes.txt": '"',
    }
    files |= {
        "data_a.csv": None,
        "data_b.csv": "",
        "data_c.csv": "\r\n\n",
        "data_d.csv": "date,price",
    }
    files |= {
        "data_e.csv": valid_csv + '"open',
        "data_f.csv": "date,price\n1-1-2025,1,\n",
    }
    files |= {"fresh_basket_a.csv": 'a,"b\n1,2'}
    return make_archive_rows(files)


def _generate_basket_history(rng: random.Random) -> list[dict]:
    start_dates = [date(2026, 12, 21), date(2026, 12, 27), date(2027, 1, 25)]
    return [
        {
            "retailer": rng.choice(["north", "North", "south", ""]),
            "valid_from": (start := rng.choice(start_dates)),
            "valid_to": start + timedelta(days=rng.choice([6, 6, 13, 0, -1])),
            "item": rng.choice(["leeks", "Leeks", "leeks ", "", None]),
            "price": _random_price(rng, start),
        }
        for _ in range(300)
    ]


def _generate_pack_history(rng: random.Random) -> list[dict]:
    names = [*NAMES, "Soap 400g", "SOAP 0g", "soap 1.000 γρ."]
    days = [FIRST_MONDAY + timedelta(days=rng.randrange(30)) for _ in range(200)]
    return [
        _random_observation(rng, day) | {"product_name": rng.choice(names)}
        for day in days
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "price_history": _generate_history(rng),
        "daily_prices": _generate_daily_rows(rng),
        "price_feeds": _generate_price_feeds(rng),
        "basket_feeds": _generate_basket_feeds(rng),
        "archive_files": _generate_archive(rng),
        "basket_history": _generate_basket_history(rng),
        "pack_history": _generate_pack_history(rng),
    }
