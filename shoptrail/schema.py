"""The event model: field names, allowed values and the event table schema."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
SEARCH = "search"

# Event and device types that the shop's clients may send.
PRODUCT_EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)
EVENT_TYPES = (*PRODUCT_EVENT_TYPES, SEARCH, "login", "logout")
DEVICE_TYPES = ("desktop", "mobile", "tablet")

# Event type of the synthetic probe events that operators send through the pipeline.
MARKER_EVENT_TYPE = "test"

# Fields persisted for each event, in table column order.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("page_url", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("product_price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("device_type", StringType()),
        StructField("browser", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in EVENT_SCHEMA if field.dataType == StringType()
)
NUMBER_COLUMNS = ("product_price", "quantity")

# Fields of a raw line. PII fields are declared but never parsed into columns.
PERSONAL_FIELDS = ("ip_address", "email")
DECLARED_FIELDS = (*TEXT_COLUMNS, *NUMBER_COLUMNS, "timestamp", *PERSONAL_FIELDS)
SEARCH_COLUMNS = ("search_query", "search_results_count")

PARTITION_COLUMNS = ("year", "month", "day")
TABLE_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("hour", StringType()),
        StructField("day_of_week", StringType()),
        StructField("date", DateType()),
        StructField("revenue", DoubleType()),
        *(StructField(name, StringType()) for name in PARTITION_COLUMNS),
    ]
)
TABLE_COLUMNS = tuple(TABLE_SCHEMA.names)
