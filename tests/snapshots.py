"""Test snapshot builders. All rows are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.sources.snapshot import TABLE_SCHEMAS

OPEN_END_DATE = date(9999, 12, 31)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

STORES = ["S01", "S01", "S01", "s01", "007", "a b=%41", "स्टोर"]
PRODUCT_CODES = [f"P{number}" for number in range(1, 25)]
EDGE_CASE_PRODUCT_CODES = [
    None,
    "",
    "p1",
    "P1 ",
    "unknown",
    "\U0001f600",
    "\N{HALFWIDTH WHITE CIRCLE}",
]
LINE_TYPES = ["SALE"] * 9 + [
    "sale",
    "RETURN",
    "Return",
    "DISCOUNT",
    "discount",
    "VOID",
    "SALE ",
    "",
    None,
]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "0.005",
    "0.333",
    "0",
    "-1",
    "-2.5",
    "12345.678",
    None,
]
PRICES = [
    "10",
    "10",
    "12",
    "8",
    "12.0001",
    "0.0001",
    "1.005",
    "0",
    "-3.3333",
    "9876543.2109",
    None,
]
# Include month boundaries and daylight saving transitions in the test time zone.
DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 4, 1),
]
DAYS += [date(2024, 9, 1) + timedelta(weeks=week) for week in range(14)]
DAYS += [
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 10, 31),
    date(2024, 11, 1),
    date(2024, 11, 30),
]
TIMES_OF_DAY = [
    time(1, 45),
    time(2, 15),
    time(2, 45),
    time(3, 15, 0, 1),
    time(12),
    time(23, 50),
    time(0, 10),
]

CANONICAL_HEADER = [
    "bill_no",
    "line_no",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "ts",
]
ALIASED_HEADER = [
    "bill_no",
    "line_no",
    "item_code",
    "quantity",
    "rate",
    "type",
    "txn_time",
]
BAD_NUMBERS = ["1e3", "abc", " ", "1 2", "--1", "99999999999", " NA", "٣", "."]
BAD_TIMES = [
    "2024-02-30 10:00:00",
    "31-04-2024 1:2:3",
    "2024-03-01",
    "1.5",
    "99999999999999999999",
]


def write_snapshot(output_dir, **tables: list[tuple]) -> str:
    """Write each snapshot table as Parquet. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with a high density of edge cases.

    Covers nulls, duplicates, ties, boundary values, unusual strings and one very long bill.
    """
    rng = random.Random(seed)
    lake_lines = _generate_lake_lines(rng)
    products = _generate_products(rng)
    revisions = _generate_revisions(rng, products)
    price_changes = [
        (
            change_id,
            rng.choice([None, 999, *range(1, 8)]),
            _choose_decimal(rng, PRICES),
            rng.choice([None, *DAYS[:9]]),
        )
        for change_id in range(120)
    ]
    months = [
        "2024-03",
        "2024-03",
        "2024-10",
        "2024-11",
        "2025-01",
        " 2024-04",
        'a,"b"\nc',
        "",
        None,
    ]
    return {
        "lake_lines": lake_lines,
        "incoming_lines": _generate_incoming_lines(rng, lake_lines),
        "stores": [
            ("S01", "North "),
            ("007", None),
            ("स्टोर", "Café \U0001f600"),
            ("idle", "North "),
        ],
        "product_categories": [
            (1, "Snacks"),
            (2, "Snacks"),
            (3, "snacks "),
            (4, None),
            (5, "Décor"),
        ],
        "products": products,
        "price_revisions": revisions,
        "price_changes": price_changes + rng.sample(price_changes, 20),
        "finance_monthly": [(month, _choose_decimal(rng, PRICES)) for month in months]
        + [(None, None)] * 2,
        **_generate_landing_tables(rng),
    }


def _choose_decimal(rng: random.Random, choices: list) -> Decimal | None:
    text = rng.choice(choices)
    return None if text is None else Decimal(text)


def _generate_line(rng: random.Random, key: tuple, day: date) -> tuple:
    store, bill_no, line_no = key
    ts = datetime.combine(day, rng.choice(TIMES_OF_DAY))
    ts += timedelta(days=rng.choice([0] * 8 + [1, -2, 30]))
    code = rng.choice(
        EDGE_CASE_PRODUCT_CODES
        if rng.random() < 0.1
        else PRODUCT_CODES[: rng.choice([3, 8, 22])]
    )
    values = (
        code,
        _choose_decimal(rng, QUANTITIES),
        _choose_decimal(rng, PRICES),
        rng.choice(LINE_TYPES),
    )
    return (
        store,
        day,
        ts if rng.random() < 0.95 else None,
        bill_no,
        line_no,
        *values,
        f"SALES_{store}_{day:%Y%m%d}.csv",
    )


def _generate_lake_lines(rng: random.Random) -> list[tuple]:
    day_by_key = {
        ("S01", "long", line_no): DAYS[10]
        for line_no in range(1, 700)
        if line_no != 125
    }
    day_by_key |= {
        ("007", "block", line_no): DAYS[3] for line_no in [*range(1, 63), 200]
    }
    day_by_key[("007", "late start", 100)] = DAYS[3]
    for _ in range(450):
        bill_key = (
            rng.choice(STORES),
            rng.choice([None, "", "7", "007"] + [f"B{rng.randrange(500)}"] * 60),
        )
        day = rng.choice(DAYS)
        line_numbers = [
            *range(1, rng.randint(2, 7)),
            rng.choice([1] * 12 + [None, 0, -5, 9, 2**31 - 1]),
        ]
        day_by_key |= {(*bill_key, line_no): day for line_no in line_numbers}
    lines = [_generate_line(rng, key, day) for key, day in day_by_key.items()]
    rng.shuffle(lines)
    return lines


def _generate_incoming_lines(
    rng: random.Random, lake_lines: list[tuple]
) -> list[tuple]:
    new_keys = [
        (
            rng.choice(STORES),
            rng.choice([None, "N1", "N2", "N3"]),
            rng.choice([None, *range(40)]),
        )
        for _ in range(200)
    ]
    new_lines = [
        _generate_line(rng, key, rng.choice([*DAYS, date(2025, 1, 5)]))
        for key in new_keys
    ]
    base_lines = rng.sample(lake_lines, 200) + new_lines + [new_lines[0]] * 200
    rows = []
    for source_row in range(900):
        line = rng.choice(base_lines)
        if rng.random() < 0.4:
            line = _generate_line(
                rng,
                (line[0], line[3], line[4]),
                rng.choice([line[1], rng.choice(DAYS)]),
            )
        file_name = line[-1].replace(
            ".csv", rng.choice([".csv", ".CSV", ".parquet", "_r1.csv", "_R2.csv"])
        )
        rows.append(
            (
                *line[:-1],
                file_name,
                source_row,
                datetime(2025, 1, rng.randint(1, 6), 2, 30),
            )
        )
    return rows + rng.sample(rows, 100)


def _generate_validity_interval(rng: random.Random) -> tuple:
    return rng.choice([None, *DAYS]), rng.choice(
        [None, OPEN_END_DATE, OPEN_END_DATE, *DAYS]
    )


def _generate_products(rng: random.Random) -> list[tuple]:
    versions = []
    for code in [*PRODUCT_CODES, ""]:
        change_date = rng.choice(DAYS)
        intervals = [(date(2020, 1, 1), change_date), (change_date, OPEN_END_DATE)]
        intervals = rng.choice(
            [
                intervals,
                intervals,
                intervals[1:],
                [*intervals, _generate_validity_interval(rng)],
                [_generate_validity_interval(rng)],
            ]
        )
        versions += [
            (code, rng.choice([1, 2, 3, 4, 5, 1, 2, 77, None]), *interval)
            for interval in intervals
        ]
    surrogate_keys = [*range(1, len(versions) - 1)]
    surrogate_keys[8:8] = [2**63 - 1, -(2**63)]
    return [(key, *version) for key, version in zip(surrogate_keys, versions)]


def _generate_revisions(rng: random.Random, products: list[tuple]) -> list[tuple]:
    rows = []
    for key in [999, *(product[0] for product in products[:-3])]:
        bounds = [date(2020, 1, 1), *sorted(rng.sample(DAYS, 4)), OPEN_END_DATE]
        intervals = [*rng.sample(list(zip(bounds, bounds[1:])), rng.choice([4, 5, 5]))]
        intervals += [_generate_validity_interval(rng)] * rng.choice([0, 0, 1, 2])
        rows += [
            (key, _choose_decimal(rng, PRICES), *interval) for interval in intervals
        ]
    return rows + rng.sample(rows, 10)


def _generate_landing_tables(rng: random.Random) -> dict[str, list[tuple]]:
    stems = [
        f"SALES_{store}_{day}"
        for store in sorted(set(STORES))
        for day in (20240310, 20241001, 20241103)
    ]
    stems += [
        f"{stem}_{resend_suffix}" for stem in stems for resend_suffix in ("r1", "R2")
    ]
    stems += [
        "_S01_20241002",
        ".SALES_S01_20241003",
        "SALES_S01_20241004_[1]{a,b}*",
        "SALES_S01_20241005_1:2+3",
    ]
    stems += [
        "SALES_S01",
        "SALES__20241001",
        "SALES_S01_20240230",
        "SALES_S01_2024101",
        "SALES-S01-20241001",
    ]
    files = {
        f"{stem}.{rng.choice(['csv', 'csv', 'CSV'])}": _generate_csv_lines(rng)
        for stem in stems
    }
    files |= {
        "notes.txt": ["a;b"],
        "SALES_S01_20241006.csv.tmp": _generate_csv_lines(rng),
    }
    files |= {
        "SALES_S01_20241007.csv": [None],
        "SALES_S01_20241008.csv": [BYTE_ORDER_MARK, "\r", ""],
    }

    plain_rows, aliased_rows = [], []
    for stem in rng.sample(stems, 16) + ["_S01_20241009"]:
        rows, file_name = (
            rng.choice([plain_rows, aliased_rows]),
            f"{stem}.{rng.choice(['parquet', 'Parquet'])}",
        )
        for position in rng.sample(range(-5, 50), 12):
            epoch_seconds = 1_710_037_800 + position
            naive_ts = datetime(1970, 1, 1) + timedelta(
                seconds=epoch_seconds, microseconds=7
            )
            ts = epoch_seconds if rows is aliased_rows else naive_ts
            amounts = [
                rng.choice([1.0, 2.0005, -0.00005, 1e7, float("nan"), None])
                for _ in range(2)
            ]
            row = [
                file_name,
                position,
                f"B{rng.randrange(9)}",
                rng.choice([1, 2, 3, None]),
                rng.choice(PRODUCT_CODES),
                *amounts,
            ]
            if rng.random() < 0.02:
                index, invalid_value = rng.choice(
                    [(3, 2**31), (5, float("inf")), (6, 1e10)]
                )
                row[index] = invalid_value
            rows.append((*row, rng.choice(LINE_TYPES), rng.choice([ts, ts, None])))
    csv_rows = [
        (file_name, 3 * index - 4, line)
        for file_name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(csv_rows)
    return {
        "landing_csv": csv_rows,
        "landing_parquet_plain": plain_rows,
        "landing_parquet_alias": aliased_rows,
    }


def _generate_csv_lines(rng: random.Random) -> list[str | None]:
    separator, column_names, timestamps = rng.choice(
        [
            (",", CANONICAL_HEADER, ["2024-03-10 02:30:00", " 2024-11-03T01:30:00 "]),
            (
                ";",
                rng.choice([ALIASED_HEADER, CANONICAL_HEADER]),
                ["10-03-2024 02:30:00", "3-1-2024 1:5:9"],
            ),
            (",", None, ["1710037800", " -1 ", "+0"]),
        ]
    )
    column_order = (
        rng.sample(range(9), 9)
        if column_names
        else [6, 0, *rng.sample([1, 2, 3, 4, 5, 7, 8], 7)]
    )
    if column_names and column_order[:2] == [6, 0]:
        column_order.reverse()
    column_order = column_order[: rng.choice([9] * 9 + [8])]
    header = [
        *(column_names or CANONICAL_HEADER),
        "remarks",
        rng.choice(["line_type", "QTY", '"a,b"', ""]),
    ]
    error_rate = rng.choice([0, 0, 0, 0.2])
    lines = [separator.join(header[index] for index in column_order)]
    for _ in range(rng.choice([0, 2, 12, 12, 25])):
        fields = [
            rng.choice(
                [f"B{rng.randrange(9)}"] * 6 + ['"B1"', " B1", "007", "NA", '""']
            ),
            rng.choice(["1", "2", "3", " 2", "+3", "001", '"1"', "-1", "NULL"]),
            rng.choice(
                PRODUCT_CODES
                + ['"P,1;"', '"say ""hi"""', '5" nail', '"a"b"', "a\\", "x\ry", "none"]
            ),
            rng.choice(["1", "2.0005", "-.5", "3.", " +1 ", "0.00049", '"N/A"', "nan"]),
            rng.choice(
                [
                    "10",
                    "12.00005",
                    "-3.33335",
                    "9999999999.9999",
                    "0" * 45 + "1",
                    "None",
                ]
            ),
            rng.choice(
                [line_type or "null" for line_type in LINE_TYPES] + ["बिक्री", '"SALE"']
            ),
            rng.choice([*timestamps, ""]),
            rng.choice(["", "fine", f'"x{separator}y"', '""""', "थैला " * 30]),
            "second",
        ]
        if rng.random() < error_rate:
            index = rng.choice([1, 3, 4, 6])
            fields[index] = rng.choice(BAD_TIMES if index == 6 else BAD_NUMBERS)
        line = separator.join(
            fields[index] for index in column_order[: rng.choice([9] * 9 + [1, 4])]
        )
        if rng.random() < error_rate / 3:
            line = rng.choice(
                [
                    line + separator * 9,
                    f'B1{separator}"open{separator}1',
                    '"""',
                    lines[0],
                ]
            )
        lines += [line, *rng.choice([[]] * 9 + [[""], [None]])]
    line_ending = rng.choice(["", "\r"])
    lines = [
        line if line is None else line + line_ending
        for line in rng.choice([[], [], [""]]) + lines
    ]
    lines[0] = rng.choice(["", BYTE_ORDER_MARK]) + lines[0]
    return lines
