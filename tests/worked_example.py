"""Synthetic data for a four-store retail chain, small enough to verify every result by hand."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import table

HEADER = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"

CSV_FILES = {
    # A discount with a positive amount, a lowercase line type, and a sale after midnight.
    "SALES_S01_20240331.csv": [
        HEADER,
        "B1,1,P1,2,10.00,SALE,2024-03-31T10:00:00",
        "B1,2,P2,1,5.00,DISCOUNT,2024-03-31T10:00:00",
        "B3,1,P1,1,10.00,sale,2024-04-01T00:20:00",
    ],
    # A resend with one conflicting line and one new line.
    "SALES_S01_20240331_R1.csv": [
        HEADER,
        "B1,1,P1,9,10.00,SALE,2024-03-31T10:00:00",
        "B2,1,P1,-1,10.00,RETURN,2024-03-31T18:00:00",
    ],
    # Reuses another store's bill number on a product version's start date; P9 is an unknown product.
    "SALES_S06_20241001.csv": [
        "bill_no;line_no;item_code;quantity;rate;type;txn_time",
        "B1;1;P1;3;20.00;SALE;01-10-2024 09:05:00",
        "B1;2;P2;1;-4.00;DISCOUNT;01-10-2024 09:05:00",
        "B1;3;P9;1;7.00;SALE;01-10-2024 09:05:00",
    ],
    "SALES_S10_20241031.csv": [
        "\N{ZERO WIDTH NO-BREAK SPACE}ts,bill_no,line_no,product_code,qty,unit_price,line_type",
        "1730368800,B7,1,P2,4,5.00,SALE",
        "1730368800,B7,2,P2,1,3.00,OTHER",
    ],
}
PARQUET_ROW = {
    "bill_no": "B8",
    "line_no": 1,
    "item_code": "P1",
    "quantity": 2.0,
    "rate": 22.0,
    "type": "SALE",
    "txn_time": 1730455200,
}

MASTERS = {
    "stores": [("S01", "North"), ("S06", "East"), ("S10", "South"), ("S12", "West")],
    "product_categories": [(1, "Grocery"), (2, "Snacks")],
    "products": [
        (1, "P1", 1, "2020-01-01", "2024-10-01"),
        (2, "P1", 2, "2024-10-01", "9999-12-31"),
        (3, "P2", 1, "2020-01-01", "9999-12-31"),
    ],
    "price_revisions": [
        (1, "9.00", "2020-01-01", "2024-03-31"),
        (1, "10.50", "2024-03-31", "9999-12-31"),
        (2, "20.00", "2024-10-01", "2024-11-01"),
        (2, "21.00", "2024-11-01", "9999-12-31"),
        (3, "5.00", "2020-01-01", "9999-12-31"),
    ],
}
FINANCE_SHEET = "month,revenue_inr\n2024-03,15.00\n2024-10,83.01\n2024-12,50.00\n"


CORRUPT_PARTS = ("first", "footer", "last")


def write_csv(folder: Path, name: str, *lines: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_corrupt_parquet(folder: Path, part: str) -> str:
    """Write a Parquet file with a corrupt footer or first/last row group and return its name."""
    path = folder / f"SALES_{part}_20241001.parquet"
    rows = [PARQUET_ROW | {"line_no": line_no} for line_no in range(30)]
    pq.write_table(pa.Table.from_pylist(rows), path, row_group_size=10)
    footer = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    first_offset, last_offset = (
        footer.row_group(i).column(1).data_page_offset for i in (0, 2)
    )
    footer_offset = len(content) - 8 - footer.serialized_size
    offset = {"first": first_offset, "last": last_offset, "footer": footer_offset}[part]
    content[offset : offset + 30] = b"\xff" * 30
    path.write_bytes(content)
    return path.name


def write_landing(folder: Path) -> Path:
    for name, lines in CSV_FILES.items():
        write_csv(folder, name, *lines)
    pq.write_table(
        pa.Table.from_pylist([PARQUET_ROW]), folder / "SALES_S12_20241101.parquet"
    )
    return folder


def write_masters(spark, folder: Path) -> Path:
    for name, rows in MASTERS.items():
        pq.write_table(table(spark, name, *rows).toArrow(), folder / f"{name}.parquet")
    return folder
