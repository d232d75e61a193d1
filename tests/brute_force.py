"""Plain Python reference implementations of the core definitions, for checks SQL cannot express."""

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal


def kind(line: dict) -> str:
    return (line["line_type"] or "").upper()


def is_sale(line: dict) -> bool:
    return (
        kind(line) == "SALE"
        and line["product_code"] is not None
        and (line["qty"] or 0) > 0
    )


def billed(line: dict) -> Decimal:
    return Decimal(line["qty"] or 0) * Decimal(line["unit_price"] or 0)


def net(line: dict) -> Decimal:
    if kind(line) == "DISCOUNT":
        return -abs(billed(line))
    return billed(line) if kind(line) in ("SALE", "RETURN") else Decimal(0)


def round_amount(amount) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def line_key(line) -> tuple:
    return line["store_id"], line["bill_no"], line["line_no"]


def month(line: dict) -> str:
    return f"{line['business_date']:%Y-%m}"


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def bills(lines: list[dict]) -> dict[tuple, list[dict]]:
    lines_with_bill_no = (line for line in lines if line["bill_no"] is not None)
    return group_rows(
        lines_with_bill_no, lambda line: (line["store_id"], line["bill_no"])
    )


def get_category_as_of(versions: list[dict], as_of_date) -> int | None:
    valid_versions = [
        version
        for version in versions
        if (version["valid_from"] or date.max)
        <= as_of_date
        < (version["valid_to"] or date.min)
    ]
    return valid_versions[0]["category_id"] if len(valid_versions) == 1 else None
