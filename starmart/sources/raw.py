"""Raw retail tables as they land from their sources, read with fixed schemas.

Each landed table is Parquet named ``<table>.parquet`` under a source folder.
Reading with an explicit schema skips inference and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Order lines of sales, from the sales database.
ORDER_LINES = _schema(
    ("index", _L), ("level_0", _L), ("date_uuid", _S), ("first_name", _S), ("last_name", _S),
    ("user_uuid", _S), ("card_number", _S), ("store_code", _S), ("product_code", _S),
    ("col_1", T.DoubleType()), ("product_quantity", _L),
)
# Sale events, from a JSON object; all text.
SALE_TIMES = _schema(
    ("date_uuid", _S), ("timestamp", _S), ("month", _S), ("year", _S), ("day", _S),
    ("time_period", _S),
)
# Registered buyers, from the sales database.
USER_RECORDS = _schema(
    ("index", _L), ("first_name", _S), ("last_name", _S), ("date_of_birth", _S), ("company", _S),
    ("email_address", _S), ("address", _S), ("country", _S), ("country_code", _S),
    ("phone_number", _S), ("join_date", _S), ("user_uuid", _S),
)
# Payment cards, as extracted from PDF pages; all text.
CARD_RECORDS = _schema(
    ("card_number", _S), ("expiry_date", _S), ("card_provider", _S),
    ("date_payment_confirmed", _S), ("card_number_expiry_date", _S),
)
# Stores, as returned by the store API.
STORE_DETAILS = _schema(
    ("index", _L), ("address", _S), ("longitude", _S), ("lat", _S), ("locality", _S),
    ("store_code", _S), ("staff_numbers", _S), ("opening_date", _S), ("store_type", _S),
    ("latitude", _S), ("country_code", _S), ("continent", _S),
)
# The product catalogue, from a CSV object.
PRODUCT_RECORDS = _schema(
    ("unnamed_0", _L), ("product_name", _S), ("product_price", _S), ("weight", _S),
    ("category", _S), ("ean", _S), ("date_added", _S), ("uuid", _S), ("removed", _S),
    ("product_code", _S),
)
# Saved store-finder web pages.
STORE_PAGES = _schema(
    ("page_id", _L), ("url", _S), ("html", _S), ("fetched_at", T.TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "sale_times": SALE_TIMES,
    "user_records": USER_RECORDS,
    "card_records": CARD_RECORDS,
    "store_details": STORE_DETAILS,
    "product_records": PRODUCT_RECORDS,
    "store_pages": STORE_PAGES,
}


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one landed raw table with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))
