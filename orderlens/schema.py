"""Column names and schemas of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one order line, as exported.
ORDER_FIELDS = [
    "order_id",
    "order_date",
    "region",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "profit",
    "quantity",
]
TEXT_FIELDS = ["region", "category", "sub_category", "product_name"]
NUMBER_FIELDS = ["sales", "profit", "quantity"]

# Header line of an order CSV export, as the export tool writes it.
CSV_HEADER = "Order ID,Order Date,Region,Category,Sub-Category,Product Name,Sales,Profit,Quantity"

ORDER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_FIELDS])

ORDER_FEED_SCHEMA = T.StructType(
    ORDER_TEXT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Typed order rows after parsing, before the fills.
PARSED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_FIELDS],
        *[T.StructField(c, T.DoubleType()) for c in NUMBER_FIELDS],
    ]
)

CLEAN_ORDER_SCHEMA = T.StructType(
    PARSED_ORDER_SCHEMA.fields
    + [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
    ]
)

# The order table kept in the database for the SQL reports.
STORED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_FIELDS],
        T.StructField("sales", T.DecimalType(10, 2)),
        T.StructField("profit", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("profit", T.StringType()),
    ]
)

# Model inputs in the order the feature vector uses them, and their display names.
MODEL_FEATURES = ["region", "category", "quantity", "profit", "order_month"]
MODEL_FEATURE_NAMES = ["Region", "Category", "Quantity", "Profit", "Order_Month"]
LABEL = "sales"
