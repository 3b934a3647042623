"""Declared schemas and rule metadata of the retail tables.

Nothing is inferred: every read passes one of these schemas.  Keys, required
columns, references and text widths are the rules the integrity checks
compile into queries.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product": _struct(("id", L), ("name", S), ("price", MONEY), ("weight", MONEY), ("size", S)),
    "stock": _struct(("id", L), ("location", S)),
    "store": _struct(("id", L), ("location", S)),
    "cash_register": _struct(("id", L), ("store_id", L)),
    "person": _struct(
        ("id", L), ("name", S), ("contact", S), ("type", S), ("email", S),
        ("password", S), ("role", S), ("salary", S),
    ),
    "invoice": _struct(
        ("id", L), ("time", S), ("date", S), ("type", S), ("person_id", L),
        ("status", S), ("address", S), ("cash_register_id", L),
    ),
    "stock_contains": _struct(("stock_id", L), ("product_id", L), ("quantity", L)),
    "store_contains": _struct(("store_id", L), ("product_id", L), ("quantity", L)),
    "invoice_contains": _struct(("invoice_id", L), ("product_id", L), ("quantity", L)),
    "operates": _struct(("person_id", L), ("cash_register_id", L), ("start_time", S), ("finish_time", S)),
    "operation_log": _struct(
        ("log_id", L), ("person_id", L), ("cash_register_id", L), ("action", S),
        ("log_time", T.TimestampNTZType()),
    ),
    "sale_request": _struct(
        ("seq", L), ("cash_register_id", L), ("employee_id", L),
        ("product_ids", T.ArrayType(L, True)), ("ts", T.TimestampNTZType()),
    ),
    "stock_adjustment": _struct(
        ("seq", L), ("product_name", S), ("store_id", L), ("stock_id", L), ("quantity", L),
    ),
}

# The ten tables the integrity rules cover (the operation log is written by
# the jobs, and the two request feeds are inputs, not reference tables).
REFERENCE_TABLES = [
    "product", "stock", "store", "cash_register", "person", "invoice",
    "invoice_contains", "stock_contains", "store_contains", "operates",
]

# Raw tables as delivered, in ingest order.
RAW_TABLES = REFERENCE_TABLES + ["sale_request", "stock_adjustment"]

PRIMARY_KEYS: dict[str, list[str]] = {
    "product": ["id"],
    "stock": ["id"],
    "store": ["id"],
    "cash_register": ["id"],
    "person": ["id"],
    "invoice": ["id"],
    "stock_contains": ["stock_id", "product_id"],
    "store_contains": ["store_id", "product_id"],
    "invoice_contains": ["invoice_id", "product_id"],
    "operates": ["person_id", "cash_register_id", "start_time"],
}

# Required (NOT NULL) columns; '' counts as missing.
REQUIRED: list[tuple[str, str]] = [
    ("product", "name"),
    ("stock", "location"),
    ("store", "location"),
    ("cash_register", "store_id"),
    ("person", "name"),
    ("person", "type"),
    ("invoice", "time"),
    ("invoice", "date"),
    ("invoice", "type"),
    ("stock_contains", "quantity"),
    ("store_contains", "quantity"),
    ("invoice_contains", "quantity"),
]

# (referring table, referring column, referenced table); the referenced
# column is always ``id``.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("cash_register", "store_id", "store"),
    ("invoice", "person_id", "person"),
    ("invoice", "cash_register_id", "cash_register"),
    ("stock_contains", "stock_id", "stock"),
    ("stock_contains", "product_id", "product"),
    ("store_contains", "store_id", "store"),
    ("store_contains", "product_id", "product"),
    ("invoice_contains", "invoice_id", "invoice"),
    ("invoice_contains", "product_id", "product"),
    ("operates", "person_id", "person"),
    ("operates", "cash_register_id", "cash_register"),
]

# Declared text widths in characters: product.size is 50 wide, every other
# text column of these tables 100.
WIDTH_TABLES = ["product", "stock", "store", "person", "invoice", "operates"]
NARROW_WIDTHS = {("product", "size"): 50}
DEFAULT_WIDTH = 100

# Full-value patterns of the format rules.  Each must match the whole value;
# ``\z`` anchors at the true end so a trailing newline fails.  The email dot
# is a wildcard, as declared.
FORMAT_PATTERNS: list[tuple[str, str, str]] = [
    ("product", "size", r"^[0-9]{1,10}x[0-9]{1,10}x[0-9]{1,10}(mm|cm|dm|m)\z"),
    ("person", "contact", r"^\+[0-9]{12}\z"),
    ("person", "email", r"^[A-Za-z0-9._%+-]+@gmail(?s:.)com\z"),
    ("person", "salary", r"^[0-9]+\.[0-9]{2}€\z"),
    ("operates", "start_time", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
    ("operates", "finish_time", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
]

# Allowed values of the type columns.
ENUMS: list[tuple[str, str, list[str]]] = [
    ("person", "type", ["customer", "employee"]),
    ("invoice", "type", ["order", "sale"]),
]

# Columns never copied into any output.
SECRET_COLUMNS = {("person", "password")}
