"""Schemas, keys and text widths of the warehouse tables.

Types follow the extract files: ids are 64-bit, money, counts, weeks, stars and
status codes are 32-bit integers, coordinates are decimal(14,8) and the
restaurant rating is decimal(2,1).  Every non-key column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
COORD = T.DecimalType(14, 8)
RATING = T.DecimalType(2, 1)

# The 22 extract columns, in the order they appear in each CSV line.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("week_number", INT),
    ("customer_id", ID),
    ("customer_name", TEXT),
    ("country_cd", TEXT),
    ("email_address", TEXT),
    ("order_id", ID),
    ("order_cost", INT),
    ("order_items", INT),
    ("discount", INT),
    ("delivery_emp_id", ID),
    ("delivery_id", ID),
    ("star_rating", INT),
    ("delivery_status", INT),
    ("restaurant_id", ID),
    ("restaurant_name", TEXT),
    ("city_name", TEXT),
    ("address", TEXT),
    ("locality", TEXT),
    ("longitude", COORD),
    ("latitude", COORD),
    ("cuisines", TEXT),
    ("restaurant_rating", RATING),
]
EXTRACT_NAMES = [name for name, _ in EXTRACT_COLUMNS]

# Declared maximum widths, in characters, of the extract's text columns.
TEXT_WIDTHS = {
    "customer_name": 20,
    "country_cd": 25,
    "email_address": 50,
    "restaurant_name": 50,
    "city_name": 60,
    "address": 100,
    "locality": 60,
    "cuisines": 100,
}

# The staging key: a file may not repeat it, and master rows are told apart by it.
STAGING_KEY = ["order_id", "restaurant_id", "delivery_id", "customer_id"]
# Columns that are never null in a well-formed extract row.
REQUIRED_IDS = ["customer_id", "order_id", "delivery_id", "restaurant_id"]

FEED_PROVENANCE = [("source_file", TEXT), ("file_row", T.LongType())]

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email_address", "country_cd"]
RESTAURANT_COLUMNS = [
    "restaurant_id",
    "restaurant_name",
    "city_name",
    "country_cd",
    "address",
    "locality",
    "latitude",
    "longitude",
    "cuisines",
    "restaurant_rating",
]
ORDER_FACT_COLUMNS = [
    "order_id",
    "delivery_emp_id",
    "customer_id",
    "restaurant_id",
    "order_cost",
    "order_items",
    "discount",
    "week_number",
]
DELIVERY_FACT_COLUMNS = [
    "delivery_id",
    "delivery_emp_id",
    "order_id",
    "delivery_status",
    "restaurant_id",
    "star_rating",
    "week_number",
]

_TYPES = dict(EXTRACT_COLUMNS)


def struct_of(columns: list[str]) -> T.StructType:
    """A nullable StructType of extract columns, in the given order."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


EXTRACT_SCHEMA = struct_of(EXTRACT_NAMES)
FEED_SCHEMA = T.StructType(
    EXTRACT_SCHEMA.fields + [T.StructField(n, t, True) for n, t in FEED_PROVENANCE]
)
CUSTOMER_SCHEMA = struct_of(CUSTOMER_COLUMNS)
RESTAURANT_SCHEMA = struct_of(RESTAURANT_COLUMNS)
ORDER_FACT_SCHEMA = struct_of(ORDER_FACT_COLUMNS)
DELIVERY_FACT_SCHEMA = struct_of(DELIVERY_FACT_COLUMNS)
EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", TEXT, True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", TEXT, True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# Stored table name -> (schema, primary key).
TABLES = {
    "order_feed": (FEED_SCHEMA, None),
    "extract_lines": (EXTRACT_LINES_SCHEMA, None),
    "customer_dim": (CUSTOMER_SCHEMA, ["customer_id"]),
    "restaurant_dim": (RESTAURANT_SCHEMA, ["restaurant_id"]),
    "order_fact": (ORDER_FACT_SCHEMA, ["order_id"]),
    "delivery_fact": (DELIVERY_FACT_SCHEMA, ["delivery_id"]),
    "master": (EXTRACT_SCHEMA, STAGING_KEY),
}
