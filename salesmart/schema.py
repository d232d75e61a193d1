"""Schemas for the canonical sales line and related tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TILL_TIME = TimestampNTZType()
QUANTITY = DecimalType(12, 3)
PRICE = DecimalType(14, 4)
AMOUNT = DecimalType(27, 7)
# A sum of amounts, with enough spare precision to add a few totals without losing scale.
TOTAL = DecimalType(34, 7)
MONEY = DecimalType(38, 2)
UNITS = DecimalType(38, 3)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE_SCHEMA = build_schema(
    store_id=TEXT,
    business_date=DATE,
    ts=TILL_TIME,
    bill_no=TEXT,
    line_no=INT,
    product_code=TEXT,
    qty=QUANTITY,
    unit_price=PRICE,
    line_type=TEXT,
    source_file=TEXT,
)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)

# Before deduplication, a line also carries its source row number and its file's arrival time.
NUMBERED_LINE_SCHEMA = build_schema(LINE_SCHEMA, source_row=LONG)
RECEIVED_LINE_SCHEMA = build_schema(NUMBERED_LINE_SCHEMA, received_at=TILL_TIME)

BILL_KEY = ("store_id", "bill_no")
# The line key excludes the date and is compared with null-safe equality.
LINE_KEY = (*BILL_KEY, "line_no")
# Columns that can be updated when a line is resent.
LINE_VALUE_COLUMNS = (
    "business_date",
    "ts",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
)
# Sort order for lines in stored files and exports.
LINE_ORDER = ("store_id", "business_date", "bill_no", "line_no")

MASTER_SCHEMAS = {
    "stores": build_schema(store_id=TEXT, store_name=TEXT),
    "product_categories": build_schema(category_id=LONG, category_name=TEXT),
    "products": build_schema(
        product_sk=LONG,
        product_code=TEXT,
        category_id=LONG,
        valid_from=DATE,
        valid_to=DATE,
    ),
    "price_revisions": build_schema(
        product_sk=LONG, selling_price=PRICE, effective_from=DATE, effective_to=DATE
    ),
}
PRICE_CHANGE_SCHEMA = build_schema(
    change_id=LONG, product_sk=LONG, selling_price=PRICE, effective_from=DATE
)
FINANCE_SCHEMA = build_schema(month=TEXT, revenue_inr=DecimalType(20, 4))
POSTING_SCHEMA = build_schema(FINANCE_SCHEMA, store_id=TEXT, posting_id=LONG)
AUDIT_SCHEMA = build_schema(audit_id=LONG, store_id=TEXT, bill_no=TEXT, finding=TEXT)


def select_line_schema(*column_names: str) -> StructType:
    """Return a schema with the given columns of ``RECEIVED_LINE_SCHEMA``."""
    return StructType([RECEIVED_LINE_SCHEMA[name] for name in column_names])
