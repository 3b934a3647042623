"""Copies of the personal tables for analysts: joinable, but without identities.

Ids are replaced by an HMAC (SHA-256) under a secret key, computed by Spark's own hash
functions.  Ids are few enough to try them all, so a hash without a key would hide nothing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import join_path
from shopfloor.sources.tables import Tables

PERSONAL_COLUMNS = {"person": ["name", "contact", "email", "password", "salary"], "invoice": ["address"], "operates": []}
ID_COLUMNS = {"person": "id", "invoice": "person_id", "operates": "person_id"}
_BLOCK = 64


def keyed_token(value: Column, secret: str) -> Column:
    """The HMAC-SHA256 of the value's text as lowercase hex; null stays null."""
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"the secret must have at most {_BLOCK} bytes")
    inner, outer = (F.lit(bytes(k ^ pad for k in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def share_masked_tables(t: Tables, out: str, secret: str | None = None) -> DataFrame:
    """Write masked copies of person, invoice and operates below ``out`` and return each
    person's token with type, role and numbers of orders and shifts.

    The same ``secret`` gives the same tokens in every run.  Without one, each run makes
    a random secret and forgets it, so nobody can trace its tokens.  People are written in
    the order of their tokens, since the order of the rows would give their ids away.
    Query plans and event logs contain the key: keep them from those who get the copies."""
    if secret is None:
        secret = secrets.token_hex(_BLOCK // 2)
    if not secret:
        raise ValueError("the secret is empty")
    masked = {}
    for table, key in ID_COLUMNS.items():
        path = join_path(out, f"{table}.parquet")
        rows = t[table].drop(*PERSONAL_COLUMNS[table]).withColumn(key, keyed_token(F.col(key), secret))
        if table == "person":
            rows = rows.repartitionByRange("id").sortWithinPartitions("id")
        rows.write.mode("overwrite").parquet(path)
        masked[table] = t.spark.read.schema(rows.schema).parquet(path)
    orders = masked["invoice"].where("type = 'order'").groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    shifts = masked["operates"].distinct().groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("shifts"))
    counted = masked["person"].join(orders, "id", "left").join(shifts, "id", "left")
    return counted.select(F.col("id").alias("person_token"), "type", "role", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "shifts")])
