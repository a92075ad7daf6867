"""Explicit schemas for every input table. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
QUANTITY = IntegerType()
PRICE = DecimalType(10, 2)
LINE_TOTAL = DecimalType(12, 2)
MONEY = DecimalType(22, 2)
CONTROL_TOTAL = DecimalType(30, 8)

TEXT_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "customer_email",
    "customer_name",
    "country",
    "city",
    "sku",
    "product_name",
    "category",
    "quantity",
    "unit_price",
)
_TEXT_FIELDS = dict.fromkeys(TEXT_COLUMNS, TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EXPORT = _build_schema(src_row=ID, **_TEXT_FIELDS)
FEED = _build_schema(message_id=ID, exported_at=TIME, src_row=ID, **_TEXT_FIELDS)
FILE_LINES = _build_schema(file_name=TEXT, byte_offset=ID, line_text=TEXT)

MASTER = _build_schema(sku=TEXT, product_name=TEXT, category=TEXT, list_price=PRICE)
MASTER_UPDATES = StructType([*_build_schema(update_id=ID, changed_at=TIME), *MASTER])

LINES = _build_schema(
    src_row=ID,
    order_id=TEXT,
    ordered_at=TIME,
    status=TEXT,
    customer_email=TEXT,
    customer_name=TEXT,
    country=TEXT,
    city=TEXT,
    sku=TEXT,
    product_name=TEXT,
    category=TEXT,
    quantity=QUANTITY,
    unit_price=PRICE,
    line_total=LINE_TOTAL,
)
REJECTS = _build_schema(src_row=ID, reason=TEXT)
CHANGES = _build_schema(
    src_row=ID, column_name=TEXT, old_value=TEXT, new_value=TEXT, rule=TEXT
)

SHOP_CUSTOMERS = _build_schema(
    customer_id=ID, customer_name=TEXT, email=TEXT, country=TEXT, city=TEXT
)
SHOP_ORDERS = _build_schema(order_no=ID, ordered_at=TIME, customer_id=ID, status=TEXT)
SHOP_LINES = _build_schema(
    line_id=ID, order_no=ID, sku=TEXT, quantity=QUANTITY, price_factor=DecimalType(3, 2)
)
