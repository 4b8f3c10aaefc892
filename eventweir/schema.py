"""Input and storage schemas for shop events."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VIEW = "view"
PURCHASE = "purchase"

MONEY_TYPE = DecimalType(10, 2)
MONEY_TOTAL_TYPE = DecimalType(20, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``base_schemas`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


EVENT_SCHEMA = build_schema(
    event_id=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    event_type=StringType(),
    price=MONEY_TYPE,
    event_timestamp=TimestampType(),
)
# Producers that use typed file formats send the price as a double.
DELIVERED_EVENT_SCHEMA = StructType(
    [
        StructField("price", DoubleType()) if field.name == "price" else field
        for field in EVENT_SCHEMA
    ]
)
STORED_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, ingestion_timestamp=TimestampType())

EVENT_KEY = ("event_id",)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
PAYLOAD_FIELDS = tuple(name for name in EVENT_FIELDS if name not in EVENT_KEY)
STORED_FIELDS = tuple(STORED_EVENT_SCHEMA.names)
