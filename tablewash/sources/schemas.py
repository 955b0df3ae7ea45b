"""Schemas of all source and output tables. A table's first column is its id."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewash.errors import SchemaError

ID = LongType()
INTEGER = IntegerType()
MONEY = DecimalType(12, 2)
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()


def _table(base: StructType | None = None, /, **columns: DataType) -> StructType:
    types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMERS = _table(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    postal_code=TEXT,
    registration_date=TEXT,
    marketing_channel=TEXT,
    loyalty_member=FLAG,
    birth_date=DATE,
)
ORDERS = _table(
    order_id=ID,
    customer_id=ID,
    order_date=TEXT,
    order_status=TEXT,
    payment_method=TEXT,
    shipping_cost=MONEY,
    total_amount=MONEY,
    marketing_channel=TEXT,
)
ORDER_ITEMS = _table(
    order_item_id=ID,
    order_id=ID,
    product_id=ID,
    quantity=INTEGER,
    unit_price_at_order=MONEY,
    discount_pct=INTEGER,
)
PRODUCTS = _table(
    product_id=ID,
    product_name=TEXT,
    category=TEXT,
    brand=TEXT,
    unit_price=MONEY,
    unit_cost=MONEY,
    launch_date=DATE,
    is_active=FLAG,
)
INVENTORY = _table(product_id=ID, stock_quantity=INTEGER, warehouse_location=TEXT)
RETURNS = _table(
    return_id=ID, order_item_id=ID, quantity_returned=INTEGER, return_date=DATE
)
CITY_MAPPING = _table(variant=TEXT, canonical=TEXT)
SIGNUPS = _table(CUSTOMERS, origin=TEXT, signed_up_at=TimestampNTZType())

RAW_TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_products": PRODUCTS,
    "raw_inventory": INVENTORY,
}
# Inventory has no primary key of its own: its first column references the product.
KEYED_TABLES = ("raw_customers", "raw_orders", "raw_order_items", "raw_products")
DELIVERED_TABLES = RAW_TABLES | {
    "city_mapping": CITY_MAPPING,
    "new_city_pairs": _table(entry_no=ID, variant=TEXT, canonical=TEXT),
    "earlier_returns": RETURNS,
    "customer_signups": SIGNUPS,
    "order_csv_lines": _table(line_id=ID, file_name=TEXT, line_text=TEXT),
}
# Auxiliary tables that do not exist before a shop's first run.
OPTIONAL_TABLES = ("city_mapping", "new_city_pairs", "earlier_returns")
CLEAN_TABLES = {
    "customers": CUSTOMERS,
    "orders": _table(ORDERS, order_date=DATE),
    "order_items": ORDER_ITEMS,
    "returns": RETURNS,
    "products": _table(PRODUCTS, needs_review=FLAG),
    "inventory": INVENTORY,
}


def resolve_read_schema(
    file_schema: StructType, declared: StructType, source: str
) -> StructType:
    """Return the file schema with the declared types applied. Raise ``SchemaError`` if a declared column is missing.

    With only the declared schema, Spark would drop extra columns and fill missing ones with nulls, and an
    audit would then report on data that was never delivered.
    """
    if missing := [name for name in declared.names if name not in file_schema.names]:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
    return StructType(
        [
            declared[field.name] if field.name in declared.names else field
            for field in file_schema
        ]
    )
