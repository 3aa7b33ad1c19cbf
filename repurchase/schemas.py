"""Explicit schemas for all tables and messages. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema`, overriding the types of existing fields and appending new ones."""
    return make_schema(**{field.name: field.dataType for field in schema} | fields)


# JSON payload of a single invoice line.
PAYLOAD = make_schema(
    invoice_no=_TEXT,
    stock_code=_TEXT,
    description=_TEXT,
    quantity=_INT,
    invoice_date=_TEXT,
    unit_price=_DOUBLE,
    customer_id=_TEXT,
    country=_TEXT,
)

TRANSACTION = extend(PAYLOAD, invoice_date=_TIME, invoice_ts=_TIME)
CLEAN_LINE = extend(TRANSACTION, customer_id=_LONG, total_amount=_DOUBLE)
MESSAGE = make_schema(
    topic_partition=_LONG, topic_offset=_LONG, received_at=_TIME, payload=BinaryType()
)
EXPORT_LINE = make_schema(file_name=_TEXT, line_text=_TEXT)
REQUEST = make_schema(request_id=_LONG, requested_at=_TIME, customer_id=_TEXT)
GRADE = make_schema(grade_id=_LONG, customer_id=_TEXT, is_vip=_INT, graded_at=_TIME)

# Partition column for invoice line tables that are partitioned by month.
MONTH_PARTITION_COLUMN = "invoice_month"

MART = make_schema(
    customer_id=_LONG,
    recency=_INT,
    frequency=_LONG,
    monetary=_DOUBLE,
    avg_order_value=_DOUBLE,
    avg_purchase_interval=_DOUBLE,
    std_purchase_interval=_DOUBLE,
    last_purchase_interval=_INT,
    avg_shopping_hour=_DOUBLE,
    weekend_purchase_ratio=_DOUBLE,
    distinct_item_count=_LONG,
)

# The part of a mart row that changes only when that customer makes a purchase.
PROFILE = make_schema(
    **{field.name: field.dataType for field in MART if field.name != "recency"},
    last_day=DateType()
)

TREE_NODE = make_schema(
    feature=_TEXT,
    threshold=_DOUBLE,
    left_child=_INT,
    right_child=_INT,
    node_value=_DOUBLE,
)
TREE = make_schema(tree_id=_LONG, nodes=ArrayType(TREE_NODE))

# Mart columns used as purchase behaviour features, cycle model features and the cycle model target.
BEHAVIOUR_FEATURES = (
    "recency",
    "frequency",
    "avg_order_value",
    "avg_shopping_hour",
    "weekend_purchase_ratio",
    "distinct_item_count",
)
CYCLE_FEATURES = (
    *BEHAVIOUR_FEATURES,
    "std_purchase_interval",
    "last_purchase_interval",
)
CYCLE_TARGET = "avg_purchase_interval"
