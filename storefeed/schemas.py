"""Table layouts of the listing feed.

The feed is CSV text with a fixed 13-field header; the typed app table and the
window table are the two targets every load writes into.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 header names of a listing CSV file, in file order.
HEADER_NAMES = [
    "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price",
    "Content Rating", "Genres", "Last Updated", "Current Ver", "Android Ver",
]
HEADER_LINE = ",".join(HEADER_NAMES)

# Column names of the typed app table: the header names in lower case,
# blanks replaced by underscores.
APP_COLUMNS = [name.lower().replace(" ", "_") for name in HEADER_NAMES]

# Declared column types of the typed app table, in table order.
APP_TYPES = {
    "app": T.StringType(),
    "category": T.StringType(),
    "rating": T.DoubleType(),
    "reviews": T.LongType(),
    "size": T.DoubleType(),
    "installs": T.LongType(),
    "type": T.StringType(),
    "price": T.DoubleType(),
    "content_rating": T.StringType(),
    "genres": T.StringType(),
    "last_updated": T.DateType(),
    "current_ver": T.StringType(),
    "android_ver": T.StringType(),
}

APP_SCHEMA = T.StructType(
    [T.StructField(name, APP_TYPES[name], name != "app") for name in APP_COLUMNS]
)

# The window table: emission time, category and mean rating, all required.
WINDOW_COLUMNS = ["timestamp", "category", "rating"]
WINDOW_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("rating", T.DoubleType(), False),
])

# Layout of a message topic stored as Parquet files: one row per delivery.
TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Layout of upload-store notifications.
FILE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
])

# Declared field types of a table definition, mapped to Spark SQL types.
DECLARED_TYPES = {
    "STRING": "STRING",
    "FLOAT": "DOUBLE",
    "INTEGER": "BIGINT",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
}

# Missing-value tokens of the step profile's CSV reader: a field equal to one
# of these, quoted or not, is read as null.
NA_TOKENS = [
    "", "NaN", "nan", "-NaN", "-nan", "NA", "N/A", "n/a", "NULL", "null", "#NA",
    "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
