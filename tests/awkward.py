"""A small input dataset in which nearly every value is an edge case.

All names, addresses, numbers and corrupted text are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tablewash.sources.schemas import ORDERS

BLANKS = [None, "", " ", "   ", "\t", "\N{NO-BREAK SPACE}"]
CSV_EDGE_CASES = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "\\N",
    "NULL",
    "two\nlines",
    "cr\r\nlf",
    "#note",
    '""',
    "😀",
]
NAMES = [
    *BLANKS,
    *[
        " Ola",
        "OLA ",
        "Olaf",
        "Ol4",
        "Łucja",
        "Z\N{COMBINING DOT ABOVE}aneta",
        "O'Neil-Żak",
        "A×B",
    ],
    *["Ola", "Ala"] * 6,
]
EMAILS = [
    *BLANKS,
    *(
        f"{user}{'_dup' * depth}@x.example"
        for user in "abcdefghijkl"
        for depth in range(5)
    ),
    *[
        " A@X.example ",
        "b@x.example\n",
        "C_DUP@x.example",
        "cxdup@x.example",
        "Ż@x.example",
        "ż@x.example",
    ],
    *["m_dup@n_dup@x.example", "m@n@x.example", "no-at.example", "a@x.e", "_dup@", "@"],
]
PHONES = [
    *BLANKS,
    *[
        "unknown",
        "Unknown",
        "12345678",
        "+48000000001",
        "+48000000001\n",
        " +48000000002",
        "000-000-002",
    ],
    *["+49 000 000 003", "tel. 000000004 w. 12", "0" * 15, "0" * 16, "٠٠٠٠٠٠٠٠٥"],
]
CITIES = [
    *BLANKS,
    *[
        "Łąkowo",
        "ŁĄKOWO",
        "łąkow",
        " Łąkowo",
        "Lakowo",
        "Mąkowo",
        "Bąkowo",
        "Nic",
        "Ys",
        "x",
        "Å\x81Ä…kowo",
    ],
]
POSTAL_CODES = [
    None,
    "",
    " 00-001",
    "00-001\n",
    "00001",
    "00–001",
    "００-００１",
    "do weryf",
    *["00-001", "99-999"] * 6,
]
DATE_TEXTS = [
    *[
        None,
        "",
        "2024-09-08",
        "08.09.2024",
        "08/09/2024",
        "2024-02-29",
        "29.02.2023",
        "31/04/2025",
        "2024-13-45",
    ],
    *[
        "0000-01-01",
        "01.01.0000",
        "0001-01-01",
        "31.12.9999",
        "1582-10-10",
        "2024-09-08\n",
        " 2024-09-08",
        "2024",
    ],
    *[
        "2024-9-8",
        "2024/09/08",
        "08.09/2024",
        "2024-09-08 10:00:00",
        "２０２４-09-08",
        "2025-01-31",
        "1899-12-31",
    ],
]
DATES = [
    *[
        None,
        date(1, 1, 1),
        date(1899, 12, 31),
        date(1900, 1, 1),
        date(1989, 12, 31),
        date(1990, 1, 1),
    ],
    *[
        date(2004, 2, 29),
        date(2008, 8, 19),
        date(2008, 8, 20),
        date(2026, 8, 19),
        date(2026, 8, 20),
    ],
    *[date(2027, 8, 18), date(2027, 8, 19), date(9999, 12, 31)],
]
TIMESTAMPS = [
    None,
    datetime(2026, 3, 29, 2, 30),
    datetime(2026, 8, 1),
    datetime(2026, 8, 1, 0, 59, 59, 999_999),
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0.00", "-8.50", "0.01", "100.00", "9999999999.99", "-9999999999.99"]
    ),
    *(Decimal(cents) / 100 for cents in range(101, 125)),
]
QUANTITIES = [None, 0, 1, 1, 1, 2, -1, -3, 2**31 - 1, -(2**31) + 1]
CATEGORIES = [
    *BLANKS[:3],
    *[
        "Sport",
        " SPORT ",
        "sport\t",
        "Beauty",
        "MODA MĘSKA",
        "Moda me\N{COMBINING OGONEK}ska",
        "Nieznana",
        "Toys ",
    ],
]
FLAGS = [None, True, False]
CSV_FIELDS = {
    "bigint": [
        "",
        '""',
        "-1",
        " 1",
        "x",
        "9" * 19,
        "٣",
        *["7", '"8"', "007", "9" * 18] * 8,
    ],
    "string": [
        '"a"b"',
        'a"',
        '"open',
        "a,b",
        *["", '""', " x ", '"a,b"', '"a""b"', '""""', "a\nb", "\\"] * 8,
    ],
    "decimal(12,2)": [
        '""',
        "1.",
        ".5",
        "1.234",
        "1e3",
        "+1",
        '"1,50"',
        "9" * 11,
        *["", "0", "-1.5", '"2.25"'] * 8,
    ],
}


def make_edge_case_tables(seed=1):
    choice = random.Random(seed).choice

    def make_table(id_column, ids, *, n_duplicates, **column_values):
        rows = [
            {id_column: row_id}
            | {name: choice(values) for name, values in column_values.items()}
            for row_id in ids
        ]
        return rows + [choice(rows) for _ in range(n_duplicates)]

    def make_ids(count):
        return [-(2**63), 0, *range(2, count), 2**40, 2**63 - 1]

    customer_ids = make_ids(150)
    order_ids = make_ids(500)
    product_ids = make_ids(150)
    orphan_keys = [None, -1, 987_654]
    customer_values = {
        "first_name": NAMES,
        "last_name": NAMES,
        "email": EMAILS,
        "phone": PHONES,
        "city": CITIES,
        "postal_code": POSTAL_CODES,
        "registration_date": DATE_TEXTS,
        "marketing_channel": [None, "", "Social", "social"],
        "loyalty_member": FLAGS,
        "birth_date": DATES,
    }
    signup_values = customer_values | {
        "email": EMAILS + [f"new{i}@x.example" for i in range(20)] * 3,
        "origin": [None, "web"],
        "signed_up_at": TIMESTAMPS,
    }
    lines = [
        ",".join(choice(CSV_FIELDS[field.dataType.simpleString()]) for field in ORDERS)
        for _ in range(60)
    ]
    lines += [
        None,
        "",
        " ",
        ",".join(ORDERS.names),
        "1;2;3;4;5;6;7;8",
        "1" + "," * 7 + '"' + 'a""' * 20_000 + '"',
    ]
    return {
        "raw_customers": make_table(
            "customer_id", customer_ids, n_duplicates=20, **customer_values
        ),
        "customer_signups": make_table(
            "customer_id", range(130, 260), n_duplicates=40, **signup_values
        ),
        "raw_orders": make_table(
            "order_id",
            order_ids,
            n_duplicates=40,
            customer_id=customer_ids[:90] + customer_ids[:2] * 30 + orphan_keys * 5,
            order_date=DATE_TEXTS,
            order_status=[None, "Cancelled", "cancelled", "Cancelled ", "Processing"],
            payment_method=[*BLANKS, "Card", " Card"],
            shipping_cost=AMOUNTS,
            total_amount=AMOUNTS,
            marketing_channel=BLANKS + CSV_EDGE_CASES,
        ),
        "raw_order_items": make_table(
            "order_item_id",
            make_ids(500),
            n_duplicates=60,
            order_id=order_ids[:200] + orphan_keys * 5,
            product_id=product_ids[:100] + orphan_keys * 5,
            quantity=QUANTITIES,
            unit_price_at_order=AMOUNTS,
            discount_pct=[None, -5, 0, 99, 100, 150],
        )
        + make_table(
            "order_item_id",
            range(1000, 1400),
            n_duplicates=40,
            order_id=order_ids[200:],
            product_id=[None, 2],
        ),
        "raw_products": make_table(
            "product_id",
            product_ids,
            n_duplicates=0,
            product_name=[
                *BLANKS,
                *CSV_EDGE_CASES,
                "Red ball",
                "red  ball",
                " RED BALL",
                "red \tball",
            ],
            category=CATEGORIES,
            brand=[None, "", "Acme", "ACME", " Acme"],
            unit_price=AMOUNTS,
            unit_cost=AMOUNTS,
            launch_date=DATES,
            is_active=FLAGS,
        ),
        "raw_inventory": make_table(
            "product_id",
            product_ids[:40] * 2 + orphan_keys * 6,
            n_duplicates=10,
            stock_quantity=[*QUANTITIES, -(2**31)],
            warehouse_location=[*BLANKS, "A-1", " A 1  ", "\tA-1 "],
        ),
        "city_mapping": [
            {"variant": "łąkowo", "canonical": "Łąkowo"},
            {"variant": "łąkow", "canonical": "Łąkowo"},
            {"variant": "mąkow", "canonical": "Mąkowo"},
            {"variant": "makowo", "canonical": "MĄKOWO"},
            {"variant": "ys", "canonical": "Ys"},
            {"variant": "nic", "canonical": None},
        ],
        "new_city_pairs": make_table(
            "entry_no",
            make_ids(60),
            n_duplicates=0,
            variant=[*CITIES, "nic", "😀" * 50, "x" * 51],
            canonical=[None, "", "Bąkowo", "Łąkowo", "ż" * 50, "x" * 51],
        ),
        "earlier_returns": make_table(
            "return_id",
            range(3, 200, 3),
            n_duplicates=0,
            order_item_id=[None, *range(60)],
            quantity_returned=QUANTITIES,
            return_date=DATES,
        ),
        "order_csv_lines": [
            {"line_id": line_id, "file_name": "day.csv", "line_text": line}
            for line_id, line in enumerate(lines * 2)
        ],
    }
