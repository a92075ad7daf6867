"""Synthetic input tables with deliberately dirty data that covers every edge case of the rules."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from salesift.schemas import TEXT_COLUMNS
from tests.support import PRODUCTS, make_clean_line, make_message, raw_row

FREE_TEXT_VALUES = [
    None,
    "",
    "  ",
    " x ",
    "\tx",
    "x\xa0",
    'a,"b"',
    "\\N",
    "NULL",
    "a\nb\r",
    "🌻 Пула",
]
VALUE_VARIANTS = {
    "order_id": [None, "", " ", "ORD-A", "ord-a ", "ORD-B", "ORD-C"],
    "order_date": [
        *(None, "", "2025-03-04", "2025-03-04 10:20:30 ", "2025-03-04 10:20:30\n"),
        *(
            "04.03.2025 10:20",
            "31.03.2024 02:30",
            "2024-03-31 02:30:00",
            "29.02.2024 00:00",
        ),
        *(
            "2025-02-30 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 23:59:60",
            "01.13.2025 00:00",
        ),
        *(
            "0000-01-01 00:00:00",
            "01.01.0000 00:00",
            "0001-01-01 00:00:00",
            "10.10.1582 12:00",
        ),
        *(
            "2026-10-01 00:00:00",
            "2026-10-01 00:00:01",
            "01.01.2027 00:00",
            "9999-12-31 23:59:59",
        ),
        *("２０２５-03-04 10:20:30", "4.3.2025 10:20", "2026-05-05 05:05:05"),
    ],
    "status": [
        None,
        "",
        " ",
        "CANCELED ",
        "cancelled",
        " Paid",
        "new",
        "lost",
        "paid\t",
    ],
    "customer_email": [
        None,
        "",
        "  ",
        "ADA@example.com ",
        "Żak@example.com",
        "bo@example.com\t",
    ],
    "customer_name": [*FREE_TEXT_VALUES, "é" * 10_000],
    "country": [None, "", "pl", " DE ", "SPAIN ", "France", "Poland\xa0"],
    "city": FREE_TEXT_VALUES,
    "sku": [
        None,
        "",
        " ",
        "sku-1",
        "SKU-1 ",
        "SKU-2",
        "SKU-4",
        "SKU-9",
        "SK-é1",
        "🌻",
        "x" * 500,
    ],
    "product_name": [None, "", "kettle", "Kettle (old)", "Spade"],
    "category": [None, "", " ", "Garden"],
    "quantity": [
        *(None, "", "0", "-1", "02", " 2", "2.0", "2\n", "２", "1"),
        *("2147483647", "2147483648", "2000000000", "9" * 50),
    ],
    "unit_price": [
        *(
            None,
            "",
            "$12.50",
            "12,50",
            "12.5",
            " 12$ ",
            "1,234",
            "1,234.50",
            "$ 5",
            "-1.00",
            "1e2",
        ),
        *(
            "€5",
            "0.00",
            ".50",
            "5.",
            "7\n",
            "0.005",
            "1.00",
            "100.00",
            "007.10",
            "9" * 50,
        ),
        *("99999999.99", "99999999.995", "100000000", "1.123456785"),
    ],
}


def make_single_defect_rows():
    """Return one row per value in ``VALUE_VARIANTS``, with all other columns valid."""
    row_ids = count(1)
    return [
        raw_row(next(row_ids), **{column: value})
        for column, values in VALUE_VARIANTS.items()
        for value in values
    ]


def make_random_dirty_values(rng):
    """Generate up to three defects. Low-cardinality keys make duplicates and conflicts common."""
    values = {
        "order_id": rng.choice([None, "", *(f"ORD-T{n}" for n in range(40))]),
        "customer_email": rng.choice(
            [None, "", *["ada@example.com"] * 4, "bo@example.com"]
        ),
    }
    for column in rng.sample(TEXT_COLUMNS, rng.choice([0, 0, 0, 1, 1, 3])):
        values[column] = rng.choice(VALUE_VARIANTS[column])
    return values


def sales_export(rng):
    all_null = dict.fromkeys(TEXT_COLUMNS)
    linked_order_rows = [
        raw_row(
            3000 + 2 * n + offset,
            order_id=f"ORD-L{n}",
            customer_email=f"{(n + offset) * 7 % 13}@x",
        )
        for n in range(11)
        for offset in (0, 1)
    ]
    return [
        *make_single_defect_rows(),
        *(raw_row(1000 + n, **make_random_dirty_values(rng)) for n in range(250)),
        *(raw_row(src_row, **all_null) for src_row in (-5, 0, 2**62)),
        # Same values in different columns: not duplicates, but they collide if a hash skips nulls.
        raw_row(2001, order_id="ORD-H", product_name="x", category=None),
        raw_row(2002, order_id="ORD-H", product_name=None, category="x"),
        raw_row(2003, order_date="2026-12-24 18:00:00", quantity="0"),
        raw_row(
            2004, order_id="ORD-F", order_date="2026-12-24 18:00:00", customer_email=""
        ),
        raw_row(2005, order_id="ORD-F", quantity="0"),
        *linked_order_rows,
    ]


def export_feed(rng):
    row_ids = [*range(1000, 1250, 2), *range(5000, 5060)]
    messages = [
        make_message(
            n,
            rng.choice(row_ids),
            minute=rng.randrange(5) * 700,
            **make_random_dirty_values(rng),
        )
        for n in range(1, 260)
    ]
    return messages + rng.sample(messages, 30)


def export_csv_lines():
    header = ",".join(TEXT_COLUMNS)
    record = ",".join("abcdefghijkl")
    long_field = '"' + 'x"",' * 20_000 + '"'
    files = {
        "b.csv": [
            f"\ufeff{header}\r",
            record + "\r",
            "",
            "\r",
            header,
            record,
            record + "\r\r",
        ],
        "B.csv": [
            "," * 11,
            '"",' * 11 + '""',
            '"a,b","""",\\,' + " ," * 8,
            long_field + "," * 11,
        ],
        "é.csv": [
            "\ufeff\ufeff" + record,
            "\ufeff",
            header.upper(),
            record + " ",
            "#" + record,
        ],
        "🌻.csv": [record],
        "\uffee.csv": [record],
        "bad.csv": [
            record + ",",
            record[2:],
            'a"' + record,
            '"' + record,
            '"a" ' + "," * 11,
            " ",
        ],
        "header only.csv": [header],
    }
    return [
        (file_name, index * 10**9, line)
        for file_name, lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def product_updates():
    early = datetime(2026, 8, 1)
    late = datetime(2026, 9, 1)
    return [
        (1, late, "SKU-1", "Kettle II", "Kitchen", Decimal("10.00")),
        (2, early, "SKU-1", "Too early", "Kitchen", Decimal("1.00")),
        (3, late, "SKU-1", None, "Kitchen", Decimal("2.00")),
        (4, late, "SKU-9", "Loses the tie", "Toys", Decimal("3.00")),
        (5, late, "SKU-9", "Kite", "Toys", Decimal("3.00")),
        (6, late, "SKU-2", "Spade", "Garden", Decimal("25.00")),
        (7, late, "SKU-4", "Leaflet", "Free", Decimal("0.00")),
        (8, late, None, "Nameless", "Toys", Decimal("1.00")),
        (9, late, "sku-1", "Other case", "", Decimal("1.00")),
    ]


def make_archive_tables(rng):
    lines = [make_clean_line(row["src_row"]) for row in make_single_defect_rows()[5:]]
    lines += [
        make_clean_line(
            src_row,
            order_id=f"ORD-R{rng.randrange(40)}",
            ordered_at=datetime(2022, 1, 31)
            + timedelta(days=rng.choice([0, 1, 95, 540, 660])),
            status=rng.choice(["paid", "paid", "new", "cancelled", "Cancelled"]),
            customer_email=rng.choice(
                ["", "Ada@example.com", *(f"{n}@x" for n in range(25))]
            ),
            customer_name=rng.choice(FREE_TEXT_VALUES),
            country=rng.choice(["Poland", "Spain", "PL", ""]),
            sku=rng.choice(["SKU-1", "SKU-2", "SKU-9"]),
            category=rng.choice(["Kitchen", "Garden", "kitchen"]),
            unit_price=rng.choice(["10.00", "10.00", "0.01", "-3.35"]),
        )
        for src_row in range(1000, 1100)
    ]
    lines += [
        make_clean_line(
            2001, ordered_at=datetime(2021, 5, 1), unit_price="0.00", category="Free"
        ),
        make_clean_line(2002, ordered_at=datetime(2021, 6, 1), unit_price="0.01"),
        make_clean_line(
            2003,
            ordered_at=datetime(2021, 7, 1),
            unit_price="99999999.99",
            quantity=100,
        ),
        make_clean_line(2004, ordered_at=datetime(2026, 10, 1, 0, 0, 0, 1)),
        make_clean_line(2005, ordered_at=datetime(2030, 3, 31, 2, 30), quantity=0),
        *(
            make_clean_line(src_row, order_id="ORD-TWICE", city=str(src_row))
            for src_row in (2006, 2007, 2008)
        ),
    ]
    changed_cols = [
        "status",
        "city",
        "unit_price",
        "order_date",
        "Status",
        "customer_name",
    ]
    values = [None, "", "paid", "Lodz", "10.00"]
    changes = [
        (
            rng.randrange(1, 150),
            rng.choice(changed_cols),
            rng.choice(values),
            rng.choice(values),
            "x",
        )
        for _ in range(300)
    ]
    return {
        "archive_export": make_single_defect_rows(),
        "archive_lines": lines,
        "archive_rejects": [
            (src_row, "typed by hand") for src_row in (1, 2, 3, 10, 9999)
        ],
        "archive_changes": [*changes, *changes[:20], (8888, "city", None, None, "x")],
    }


def make_shop_tables(rng):
    customer_ids = [*range(-3, 60), 2**63 - 1, -(2**63)]
    customers = [
        (
            customer_id,
            rng.choice(FREE_TEXT_VALUES),
            rng.choice(
                [None, "shared@example.com", *[f"É{customer_id}@example.com"] * 5]
            ),
            rng.choice([None, "Austria", "pl", *["Poland", "Spain"] * 3]),
            rng.choice(FREE_TEXT_VALUES),
        )
        for customer_id in customer_ids
    ]
    order_numbers = [*range(-2, 700), 4999, 4999 * 19, 12_345_678_901]
    timestamps = [
        None,
        datetime(2024, 2, 29, 8, 5, 59, 999_999),
        *[datetime(2024, 3, 31, 2, 30)] * 3,
    ]
    statuses = [None, "on hold", *["paid", "cancelled"] * 4]
    orders = [
        (
            order_no,
            rng.choice(timestamps),
            rng.choice([None, 777, *customer_ids]),
            rng.choice(statuses),
        )
        for order_no in order_numbers[:-3]
    ]
    orders += [(order_no, timestamps[1], 1, "paid") for order_no in order_numbers[-3:]]
    lines = [
        (
            line_id,
            (
                rng.choice([888_888, *order_numbers])
                if line_id > 3
                else order_numbers[-line_id]
            ),
            rng.choice([None, "SKU-9", *[product["sku"] for product in PRODUCTS] * 4]),
            rng.choice([None, 0, -1, *[1, 2, 3] * 4]),
            rng.choice(
                [None, *map(Decimal, ["-0.50", "0.50", "0.90", "1.00", "1.00"])]
            ),
        )
        for line_id in range(1, 4000)
    ]
    return {
        "shop_customers": customers,
        "shop_orders": orders,
        "shop_order_lines": lines,
    }


def make_edge_case_tables():
    rng = random.Random(1)
    return {
        "sales_export": sales_export(rng),
        "export_feed": export_feed(rng),
        "export_csv_lines": export_csv_lines(),
        "product_master": PRODUCTS,
        "product_updates": product_updates(),
        **make_archive_tables(rng),
        **make_shop_tables(rng),
    }


def make_skewed_tables():
    """Return the edge-case tables with hot keys frequent enough to trigger skew handling."""
    tables = make_edge_case_tables()
    indices = range(3000)
    emails = ["", "till@example.com", None]
    tables["sales_export"] += [
        *(raw_row(10_000 + n**3, order_id="ORD-COPIED", city=None) for n in indices),
        *(
            raw_row(
                -10 - n,
                order_id="ORD-TILL",
                customer_email=emails[n % 3],
                city=str(n // 6),
            )
            for n in indices
        ),
        *(
            raw_row(-10_000 - n, order_id="ORD-ALL", customer_email=f"{n}@all")
            for n in indices
        ),
        raw_row(-20_000, order_id="ORD-ALL", customer_email=""),
    ]
    tables["export_feed"] += [
        *(
            make_message(1000 + n, -30_000 - n, order_id="ORD-COPIED", city=None)
            for n in indices
        ),
        *(
            make_message(5000 + n, 7000, order_id="ORD-TILL", customer_email=f"{n}@x")
            for n in indices
        ),
    ]
    tables["archive_lines"] += [
        make_clean_line(10_000 + n, order_id="ORD-BIG", status=str(n % 2))
        for n in indices
    ]
    tables["archive_changes"] += [(20, "city", str(n), None, "x") for n in indices]
    tables["shop_orders"] += [
        (10_000 + n, datetime(2025, 1, 1), 7, "paid") for n in indices
    ]
    tables["shop_order_lines"] += [
        (10_000 + n, 10_000 + n, "SKU-1", 1, Decimal(1)) for n in indices
    ]
    return tables
