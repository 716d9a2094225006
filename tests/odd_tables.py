"""Generators for small edge-case input tables. All data is synthetic and deliberately corrupted.

Values are drawn from small pools, so nulls, defaults, ties, duplicate keys and conflicting attributes often co-occur.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse import tables
from tallyhouse.tables import Table

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
NAMES = [
    None,
    "",
    " ",
    "Unknown",
    "None",
    "Lamp",
    "lamp ",
    'A "B", C\\',
    "Décor",
    "two\nlines",
    "～",
    "\U0001f600",
]
IDS = [None, 0, 1, 2, 3, 5, 10, -7, 2**40, 2**63 - 1]
CHANNELS = [
    None,
    "Online",
    "Online",
    "Offline",
    "Offline",
    "None",
    "Unknown",
    "online",
    "Offline ",
]
LOCATIONS = [None, "", "None", "Paris", "Lyon"]
QUANTITIES = [None, 0, -1, 1, 1, 2, 3, 7, 300]
PRICES = [
    None,
    "0",
    "-2.5",
    "0.0001",
    "0.999",
    "9.99",
    "9.99",
    "10",
    "99.9",
    "1234567.8901",
    "99999999999999.9999",
]
DAYS = [
    "1970-01-01",
    "1969-12-31",
    "1500-03-01",
    "2021-12-31",
    "2022-01-01",
    "2022-02-28",
    "2023-02-24",
    "2023-04-10",
]

INTEGER_TEXTS = [
    None,
    "",
    "7",
    "007",
    "+4",
    "-128",
    "-129",
    "127",
    "128",
    "2.5",
    "2e1",
    " 2",
    "2\n",
    "٣",
    str(2**63),
]
PRICE_TEXTS = [
    None,
    "",
    "9.99",
    ".75",
    "14.",
    "1.25e2",
    "-2.00005",
    "NaN",
    "inf",
    "12,50",
    "1e30",
    ".",
    "1d",
    " 8",
]
DATE_TEXTS = [
    None,
    "",
    "2024-02-30",
    "2024-1-9",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "2024-01-09T08",
    "20240109",
]


def _make_sale(rng: Random, saleid: int, start_date: date, num_days: int) -> dict:
    price = rng.choice(PRICES)
    in_range_date = start_date + timedelta(rng.randrange(num_days))
    return {
        "saleid": saleid,
        "productid": rng.choice(IDS + list(range(20, 30))),
        "productname": rng.choice(NAMES),
        "brand": rng.choice(NAMES),
        "category": rng.choice(NAMES[:7]),
        "retailerid": rng.choice(IDS),
        "retailername": rng.choice(NAMES[:6]),
        "channel": rng.choice(CHANNELS),
        "location": rng.choice(LOCATIONS),
        "quantity": rng.choice(QUANTITIES),
        "price": price and Decimal(price),
        "date": (
            date.fromisoformat(rng.choice(DAYS))
            if rng.random() < 0.4
            else in_range_date
        ),
    }


def _make_arrivals(rng: Random, raw_sales: list[dict]) -> list[dict]:
    rows = []
    for arrival_id in rng.sample(range(-50, 10_000), 300):
        new_sale = _make_sale(rng, rng.randrange(800, 1000), date(2023, 12, 5), 70)
        sale = rng.choice(raw_sales + rows) if rng.random() < 0.2 else new_sale
        if rng.random() < 0.1:
            sale = sale | {
                "productid": 77,
                "retailerid": 78,
                "brand": rng.choice(["New", "new", "Éa"]),
            }
        loaded_at = datetime(2024, 1, 31, 15) + timedelta(
            minutes=30 * rng.randrange(40)
        )
        batch_no = min(3, max(1, (sale["date"] - date(2023, 12, 1)).days // 20))
        load_metadata = {
            "arrival_id": arrival_id,
            "batch_no": batch_no,
            "loaded_at": loaded_at,
        }
        rows.append(
            sale
            | load_metadata
            | {
                "loaded_at": loaded_at
                + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
            }
        )
    return rows + rng.choices(rows, k=40)


def _make_deliveries(rng: Random) -> dict[Table, list[dict]]:
    filters = [(None, None)] * 6 + [
        ("date", "2024-02-25"),
        ("BRAND", "Unknown"),
        ("Quantity", "+7"),
        ("Price", "x"),
    ]
    filters += [
        ("Colour", "red"),
        ("Date", ""),
        (None, "7"),
        ("Location", "Paris"),
        ("Price", "0.750"),
    ]
    deliveries, feed = [], []
    for delivery_id in range(1, 61):
        column, value = rng.choice(filters)
        deliveries.append(
            {
                "delivery_id": delivery_id,
                "file_name": f"{delivery_id}.csv",
                "received_at": datetime(2024, 3, 1)
                + timedelta(hours=rng.randrange(20)),
                "replace_table": rng.random() < 0.1,
                "filter_column": column,
                "filter_value": value,
            }
        )
        records = [_record(rng) for _ in range(rng.randrange(6))]
        records += records[:1] * (rng.random() < 0.15)
        feed += [
            {"delivery_id": delivery_id + 1, "line_no": line_no, **fields}
            for line_no, fields in enumerate(records, 2)
        ]
    same_day_records = [
        _record(rng) | {"saleid": str(saleid), "date": "2024-02-24"}
        for saleid in range(5000, 5005)
    ]
    feed += [
        {"delivery_id": 1, "line_no": line_no, **fields}
        for line_no, fields in enumerate(same_day_records + same_day_records[:2], 2)
    ]
    return {tables.DELIVERIES: deliveries, tables.FEED: feed}


def _record(rng: Random) -> dict:
    return {
        "saleid": (
            rng.choice(INTEGER_TEXTS)
            if rng.random() < 0.08
            else str(rng.randrange(895, 930))
        ),
        **{
            field: rng.choice(INTEGER_TEXTS)
            for field in ("productid", "retailerid", "quantity")
        },
        **{
            field: rng.choice(NAMES)
            for field in ("productname", "brand", "category", "retailername")
        },
        "channel": rng.choice(CHANNELS),
        "location": rng.choice(LOCATIONS),
        "price": rng.choice(PRICE_TEXTS),
        "date": rng.choice(DATE_TEXTS + ["2024-02-25"] * 5),
    }


def _make_stored_dimensions(rng: Random) -> dict[Table, list[dict]]:
    def make_scd2_fields() -> dict:
        end_date = rng.choice([None, None, date(2023, 1, 1)])
        return {
            "start_date": date(2022, 1, 1),
            "end_date": end_date,
            "is_current": end_date is None,
        }

    def make_dimension_rows(dimension: str) -> list[dict]:
        members = zip(rng.sample(range(1, 50), 6), [None, *rng.sample(NAMES[1:], 5)])
        return [
            {f"{dimension}_id": key, f"{dimension}_name": name, **make_scd2_fields()}
            for key, name in members
        ]

    products = [
        {
            "product_id": rng.choice(IDS),
            "product_name": rng.choice(NAMES),
            **make_scd2_fields(),
        }
        for _ in range(14)
    ]
    retailers = {
        tuple(
            map(rng.choice, (IDS[1:], NAMES[:6], CHANNELS, LOCATIONS))
        ): make_scd2_fields()
        for _ in range(14)
    }
    return {
        tables.STORED_BRANDS: make_dimension_rows("brand"),
        tables.STORED_CATEGORIES: make_dimension_rows("category"),
        tables.STORED_PRODUCTS: products + products[:2],
        tables.STORED_RETAILERS: [
            dict(zip(tables.RETAILERS.columns, attributes)) | scd2_fields
            for attributes, scd2_fields in retailers.items()
        ],
    }
