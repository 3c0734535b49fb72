"""Small source tables for tests. All data is synthetic, including names, addresses and corrupt lines."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MAX_ID = 2**63 - 1
NAMES = [
    None,
    "",
    " ",
    "  ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    "Zoë",
    "李",
    "x" * 3000,
]
ORDER_STATUSES = [
    None,
    "",
    "completed",
    "completed",
    "Completed",
    "completed ",
    "placed",
    "returned",
    "cancelled",
]
PAYMENT_METHODS = [
    None,
    "",
    "credit_card",
    "coupon",
    "bank_transfer",
    "gift_card",
    "Coupon",
    "cash",
]
PAYMENT_STATUSES = [
    None,
    "success",
    "success",
    "success",
    "SUCCESS",
    "success ",
    "fail",
]
EVENT_NAMES = [
    None,
    "",
    "page_view",
    "Page View",
    "page-view",
    "purchase",
    "checkout",
    "test",
    "İ.x`",
    "😀",
    "￮",
]
TEXTS = [
    None,
    "",
    " - ",
    "2nd floor, flat B",
    "ÉCOLE\nIİ",
    "\N{KELVIN SIGN}9",
    "é1",
    "a _-b",
    "North",
    "north",
]
URLS = [
    None,
    "",
    "shop.example",
    "shop.example?utm_source=a",
    "shop.example?next=/a/b?c",
    "HTTPS://shop.example/a",
    "https://shop.example:8080/a/b#top",
    "http://https://shop.example//?utm_source=&utm_medium=x#y",
    "android-app://app.example/?old_utm_source=autm_source=b&utm_campaign=ü",
    "https://shop.example/line\nbreak?utm_medium=mail&utm_medium=web",
]
COORDINATES = [
    None,
    0.0,
    48.1,
    48.11,
    48.15,
    11.5,
    11.52,
    90.0,
    -90.5,
    179.9,
    -179.9,
    400.0,
    float("nan"),
    float("inf"),
]
CSV_FIELDS = [
    [
        "1",
        "-7",
        "007",
        '"12"',
        "",
        "+1",
        " 1",
        "1.0",
        str(MAX_ID),
        str(MAX_ID + 1),
        "٣",
    ],
    [
        "Ada",
        '"Ada, Jr."',
        '"say ""hi"""',
        '""',
        '""""',
        "NULL",
        "back\\",
        'in"side',
        '"open',
        '"a"b',
    ],
    ["Byron", " ", ""],
    ["ada@mail.example", ""],
    ["192.0.2.1", "", "192.0.2.1,extra"],
    [
        "2024-02-29 23:59:59",
        "",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 00:00:00",
        "2025-01-01",
    ],
    ["true", "FALSE", '"True"', "", "yes", "true "],
]
CSV_HEADER = "id,first_name,last_name,email,ip_address,created_at,is_active"


def write_source(
    source_dir: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write a source table as a single Parquet file or, if `part` is given, as a part file in the table's directory."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path = (
        source_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else source_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_sources(source_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table; omitted tables are written empty."""
    for name in SCHEMAS:
        write_source(source_dir, name, tables.get(name, []))
    return str(source_dir)


def generate_edge_case_tables(seed: int = 0, size: int = 300) -> dict[str, list[tuple]]:
    """Generate source tables with many nulls, duplicates, hot keys, near-identical strings and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + rng.choices(rows, k=len(rows) // 5)
            + [choice(rows)] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    def random_foreign_key(upper_bound: int) -> int | None:
        return choice(
            [
                None,
                1,
                1,
                1,
                -5,
                MAX_ID,
                *(rng.randint(0, upper_bound) for _ in range(6)),
            ]
        )

    def random_date() -> date | None:
        boundary_dates = [
            date(1899, 12, 31),
            date(1900, 1, 1),
            date(2025, 4, 1),
            date(2026, 3, 21),
            date(2026, 3, 22),
        ]
        boundary_dates += [
            date(2026, 3, 30),
            date(2026, 3, 31),
            date(2026, 1, 1),
            date(1500, 3, 1),
        ]
        return choice(
            [
                None,
                *boundary_dates,
                *(date(2026, 4, 29) - timedelta(days=offset) for offset in range(6)),
            ]
        )

    def random_timestamp() -> datetime:
        # The second timestamp falls in the hour skipped by the European DST transition.
        base_times = [
            datetime(2025, 11, 1),
            datetime(2026, 3, 29, 2),
            datetime(2026, 2, 1),
            datetime(2026, 1, 1),
        ]
        base_times += [datetime(2026, 4, day) for day in (16, 17, 20, 21, 26, 27, 30)]
        return choice(base_times) + choice(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(hours=12),
                timedelta(minutes=30),
            ]
        )

    def random_dirty_timestamp() -> datetime | None:
        return choice(
            [
                None,
                datetime(1900, 1, 1),
                datetime(1970, 1, 1),
                *(random_timestamp() for _ in range(9)),
            ]
        )

    def random_cents() -> int | None:
        return choice(
            [
                None,
                0,
                -1235,
                1235,
                499,
                500,
                9999,
                10000,
                10**15 + 1,
                rng.randint(-300, 3000),
            ]
        )

    def make_order(key: int) -> tuple:
        return key, random_foreign_key(45), random_date(), choice(ORDER_STATUSES)

    def make_payment(key: int) -> tuple:
        return (
            key,
            random_foreign_key(size),
            choice(PAYMENT_METHODS),
            choice(PAYMENT_STATUSES),
            random_cents(),
            random_dirty_timestamp(),
        )

    def make_next_extract(previous_rows: list[tuple], make_row) -> list[tuple]:
        retained_rows = [
            row if rng.random() < 0.7 else make_row(row[0])
            for row in previous_rows
            if rng.random() < 0.9
        ]
        return retained_rows + [make_row(key) for key in range(size + 10, size + 40)]

    def make_csv_line() -> str:
        fields = [
            choice(options) if rng.random() < 0.4 else options[0]
            for options in CSV_FIELDS
        ]
        return choice(["", "", "", "", "\N{BYTE ORDER MARK}"]) + ",".join(
            fields[: choice([7, 7, 7, 7, 6, 0])]
        )

    def make_subscription() -> tuple:
        start_date = date(2025, 3, 25) + timedelta(
            days=7 * choice([0, 1, 2, 3, 5, 57, 58])
        )
        end_dates = [
            None,
            date(2099, 12, 31),
            *(
                start_date + timedelta(days=duration)
                for duration in (7, 7, 7, 0, -3, 30)
            ),
        ]
        plan = choice(["weekly_box", "weekly_box", "Weekly_Box", None])
        return (
            choice([1, rng.randint(2, 40)]),
            random_foreign_key(45),
            plan,
            choice([None, *[start_date] * 9]),
            choice(end_dates),
        )

    def make_delivery(key: int) -> tuple:
        store = choice([*TEXTS, f"store {key % 60}", f"store {key % 60}"])
        trip = (
            key,
            random_foreign_key(size),
            random_foreign_key(20),
            store,
            *(choice(COORDINATES) for _ in range(4)),
        )
        details = (
            choice([None, 0, -1, 3]),
            choice([None, True, False]),
            choice(TEXTS),
            random_dirty_timestamp(),
            random_dirty_timestamp(),
        )
        return *trip, *(random_cents() for _ in range(4)), *details

    def make_web_event(key: int, version: int) -> tuple:
        text_fields = (
            choice(EVENT_NAMES),
            choice(URLS),
            choice(URLS),
            choice([None, "", "10", "9b"]),
        )
        return (
            key,
            version,
            random_foreign_key(200),
            *text_fields,
            random_dirty_timestamp(),
            random_timestamp(),
        )

    def make_app_event(key: int) -> tuple:
        details = (
            choice(EVENT_NAMES),
            choice(TEXTS),
            choice([None, True, False]),
            choice([None, -1, 412]),
        )
        return (
            key,
            random_foreign_key(45),
            *details,
            random_dirty_timestamp(),
            random_timestamp(),
        )

    def make_order_change(key: int) -> tuple:
        order_id, *values = make_order(choice([1, rng.randint(size - 40, size + 60)]))
        return (
            key,
            order_id,
            choice(["insert", "update", "delete", "DELETE"]),
            *values,
            random_timestamp(),
        )

    ids = [-MAX_ID - 1, *range(size), MAX_ID]
    orders = [make_order(key) for key in ids]
    payments = [make_payment(key) for key in ids]
    new_orders = [
        (size + 50 + days, 2, date(2026, 4, 30) + timedelta(days), "placed")
        for days in (0, 1, 400)
    ]
    # The latest extract has no orders for one day in the reload window.
    latest_orders = [
        row
        for row in make_next_extract(orders, make_order)
        if row[2] != date(2026, 4, 28)
    ] + new_orders
    extract_times = [
        datetime(2025, 4, 1),
        datetime(2026, 3, 22, 0, 0, 1),
        datetime(2026, 4, 26),
        datetime(2026, 4, 29),
    ]
    snapshot_keys = [
        (key, extracted_at)
        for key in range(40)
        for extracted_at in extract_times
        if rng.random() < 0.8
    ]
    versions = [
        (key, version)
        for key in range(size)
        for version in rng.sample([-1, 1, 2, 7], choice([1, 1, 3]))
    ]
    lines = [
        CSV_HEADER,
        "\N{BYTE ORDER MARK}" + CSV_HEADER,
        CSV_HEADER + " ",
        *(make_csv_line() for _ in range(size)),
    ]
    tables = {
        "raw_customers": add_duplicates(
            [(key, choice(NAMES), choice(NAMES)) for key in range(40)]
        ),
        "prior_orders": add_duplicates(orders),
        "raw_orders": add_duplicates(latest_orders),
        "prior_payments": add_duplicates(
            [
                row
                for row in payments
                if (row[5] or datetime.min) <= datetime(2026, 4, 27)
            ]
        ),
        "raw_payments": add_duplicates(make_next_extract(payments, make_payment)),
        "customer_extracts": add_duplicates(
            [
                (key, choice(NAMES[-6:]), choice(NAMES[:2]), extracted_at)
                for key, extracted_at in snapshot_keys
            ]
        ),
        "order_changes": add_duplicates(
            [make_order_change(key) for key in range(size)]
        ),
        "web_events": add_duplicates(
            [make_web_event(*version) for version in versions]
        ),
        "app_events": [make_app_event(key) for key in range(size)],
        "subscriptions": add_duplicates([make_subscription() for _ in range(size)]),
        "deliveries": [make_delivery(key) for key in range(size)],
        "people_lines": [
            (number, f"people_{number % 2}.csv", line)
            for number, line in enumerate(lines)
        ],
    }
    # The later extract has orders in early May, with a gap on the 4th, and one dated decades in the future.
    may_orders = [
        (size + 500 + days, 3, date(2026, 5, 1) + timedelta(days), "placed")
        for days in (0, 1, 2, 4, 5, 6, 9000)
    ]
    for name, make_row, extra_rows in (
        ("orders", make_order, may_orders),
        ("payments", make_payment, []),
    ):
        next_rows = (
            make_next_extract(list(dict.fromkeys(tables[f"raw_{name}"])), make_row)
            + extra_rows
        )
        tables[f"later_{name}"] = add_duplicates(
            list({row[0]: row for row in next_rows}.values())
        )
    return tables
