"""Stored inventory snapshots.

A snapshot folder holds immutable versions (``v<ms>-<id>/``) and a commit
log (``commits/``, one row per published version).  Publishing writes a new
version and only then appends its commit row, so readers, who always read the
newest committed version, see the old rows or the new ones and never a mix;
no folder that may be read is ever overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.tables import Tables

SNAPSHOT_SCHEMA = "store_id long, location string, product_id long, name string, quantity long"


def inventory_rows(t: Tables, store_contains: DataFrame | None = None) -> DataFrame:
    """Stores joined to their inventory rows and products, copies once."""
    held = (t["store_contains"] if store_contains is None else store_contains).distinct()
    stores = t["store"].distinct().select(F.col("id").alias("store_id"), "location")
    named = t["product"].select(F.col("id").alias("product_id"), "name").dropDuplicates(["product_id"])
    return held.join(stores, "store_id").join(named, "product_id").select(
        "store_id", "location", "product_id", "name", "quantity"
    )


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> str:
        return f"{self.root}/commits"

    def publish(self, rows: DataFrame) -> str:
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{version}"
        rows.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(self._commits())
        return path

    def current_version(self) -> str:
        row = self.spark.read.schema("version string").parquet(self._commits()).agg(F.max("version")).first()
        if row is None or row[0] is None:
            raise FileNotFoundError(f"no snapshot published under {self.root}")
        return row[0]

    def read(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.root}/{self.current_version()}")


def inventory_snapshot(t: Tables, root: str) -> DataFrame:
    """Store the snapshot once and return the stored rows."""
    store = SnapshotStore(t.spark, root)
    store.publish(inventory_rows(t))
    return store.read()


def refresh_snapshot(t: Tables, root: str) -> DataFrame:
    """Recompute in full from the current tables and publish a new version."""
    return inventory_snapshot(t, root)


def well_stocked_inventory(snapshot: DataFrame, above: int = 50) -> DataFrame:
    return snapshot.filter(F.col("quantity") > above)
