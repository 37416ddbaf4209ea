"""Column names, headers and Spark schemas at every boundary."""

from __future__ import annotations

from pyspark.sql import types as T

# Header row of a work-log export, in the order the CRM writes it, mapped to
# the decoded column that carries the cell and to the ledger column it feeds.
WORK_LOG_HEADERS = {
    "Date and time": ("date_and_time", "worked_at"),
    "Technician": ("technician", "engineer"),
    "Ticket #": ("ticket_no", "order_id"),
    "Service/Labor": ("service_labor", "work"),
    "Quantity": ("quantity", "quantity"),
    "Amount, ₴": ("amount_uah", "amount"),
}

# Header row of a catalog export mapped to the decoded column.
CATALOG_HEADERS = {
    "Category": "category",
    "Name": "name",
    "Duration (minutes)": "duration_minutes",
}

# The catalog category whose services the shop reports on ("Drones").
DEFAULT_CATEGORY = "Дрони"

KIND_WORK_LOG = "work_log"
KIND_CATALOG = "catalog"

LEDGER_COLUMNS = ["worked_at", "engineer", "order_id", "work", "quantity", "amount"]
IDENTITY_KEY = ["worked_at", "engineer", "order_id", "work"]
MATCH_KEY = IDENTITY_KEY + ["quantity"]
REQUIRED = ["worked_at", "engineer", "work", "quantity"]
STAGED_COLUMNS = ["src_file", "src_row", "seq"] + LEDGER_COLUMNS

LEDGER = T.StructType([
    T.StructField("worked_at", T.TimestampNTZType()),
    T.StructField("engineer", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("work", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])

STORED_LEDGER = T.StructType(LEDGER.fields + [T.StructField("month", T.StringType())])

CATALOG = T.StructType([
    T.StructField("work", T.StringType()),
    T.StructField("minutes", T.DoubleType()),
])

REPORT = T.StructType([
    T.StructField("engineer", T.StringType()),
    T.StructField("total_minutes", T.DoubleType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

WORK_LOG_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("date_and_time", T.StringType()),
    T.StructField("technician", T.StringType()),
    T.StructField("ticket_no", T.StringType()),
    T.StructField("service_labor", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("amount_uah", T.StringType()),
])

CATALOG_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_minutes", T.StringType()),
])
