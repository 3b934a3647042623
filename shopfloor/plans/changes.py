"""Change capture between two versions of a keyed table, and the
incremental snapshot refreshes it drives: one from changed quantities, one from
changed product names and store locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.reports import opening_stock
from shopfloor.operators.stock_guard import deduct_sold_stock
from shopfloor.plans.snapshots import SnapshotStore, inventory_rows
from shopfloor.session import join_path
from shopfloor.sources.tables import Tables

CHANGE_SCHEMA = "store_id long, product_id long, op string, old_quantity long, new_quantity long"

CATALOG_CHANGE_SCHEMA = "table_name string, id long, column_name string, old_value string, new_value string"
#: Columns of the stored snapshot that come from tables of their own.
CATALOG_COLUMNS = (("product", "name"), ("store", "location"))


def capture_changes(before: DataFrame, after: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, op, old_<value>, new_<value>) for keys whose value differs,
    NULL-safe; 'insert' when only after, 'delete' when only before."""
    b = before.select(*keys, F.col(value).alias("_old"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_in_a"))
    joined = b.join(a, keys, "full_outer")
    op = (
        F.when(F.col("_in_b").isNull(), F.lit("insert"))
        .when(F.col("_in_a").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return joined.filter(~F.col("_old").eqNullSafe(F.col("_new")) | F.col("_in_a").isNull() | F.col("_in_b").isNull()).select(
        *keys, op.alias("op"), F.col("_old").alias(f"old_{value}"), F.col("_new").alias(f"new_{value}")
    )


def inventory_versions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(before, after) store inventory, one value per pair: before is the
    opening stock, after the stock once accepted sale lines are deducted."""
    before = opening_stock(t["store_contains"]).withColumnRenamed("opening", "quantity")
    after = deduct_sold_stock(t)
    return before, after


def capture_inventory_changes(t: Tables, log_path: str) -> DataFrame:
    """Append the inventory changes caused by the sale lines to a change log, as
    a run of their own, and return them."""
    before, after = inventory_versions(t)
    changes = capture_changes(before, after, ["store_id", "product_id"], "quantity").select(
        "store_id", "product_id", "op", F.col("old_quantity").cast("long"), F.col("new_quantity").cast("long")
    )
    return _logged(changes, log_path, CHANGE_SCHEMA)


def _logged(changes: DataFrame, log_path: str, schema: str) -> DataFrame:
    """``changes`` appended to a change log, as a run of their own."""
    run = join_path(log_path, f"run={uuid.uuid4().hex}")
    changes.write.parquet(run)
    return changes.sparkSession.read.schema(schema).parquet(run)


def incremental_snapshot_refresh(t: Tables, root: str, changes: DataFrame) -> DataFrame:
    """Bring the stored snapshot up to date from recorded changes.

    A changed pair takes its new quantity from the record; any other keeps the
    sum of its stored rows, so a pair stored as several rows becomes one and an
    unknown quantity 0.  Only inserted pairs need their store and product looked
    up.  The result is published as a new version as a whole."""
    keys = ["store_id", "product_id"]
    store = SnapshotStore(t.spark, root)
    stored = store.read().groupBy("store_id", "location", "product_id", "name").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    recorded = changes.select(*keys, "op", "new_quantity")
    updated = stored.join(recorded, keys, "left").where("op IS NULL OR op != 'delete'")
    quantity = F.when(F.col("op").isNull(), F.col("quantity")).otherwise(F.col("new_quantity")).alias("quantity")
    inserted = recorded.where("op = 'insert'").select(*keys, F.col("new_quantity").alias("quantity"))
    store.publish(updated.select("store_id", "location", "product_id", "name", quantity).unionByName(inventory_rows(t, inserted)))
    return store.read()


def capture_catalog_changes(before: Tables, after: Tables, log_path: str) -> DataFrame:
    """Append the product names and store locations that differ between two
    versions of the tables to a change log, and return them.  Ids that only one
    version has are no change of a value."""
    found = []
    for table, column in CATALOG_COLUMNS:
        old = before[table].select("id", F.col(column).alias("old_value")).dropDuplicates(["id"])
        new = after[table].select("id", F.col(column).alias("new_value")).dropDuplicates(["id"])
        changed = old.join(new, "id").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        found.append(changed.select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), "old_value", "new_value"))
    return _logged(found[0].unionByName(found[1]), log_path, CATALOG_CHANGE_SCHEMA)


def refresh_catalog_columns(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Bring the names and locations of the stored snapshot up to date from
    recorded changes alone, and publish the result as a new version."""
    store = SnapshotStore(spark, root)
    rows = store.read()
    columns = rows.columns
    for table, column in CATALOG_COLUMNS:
        own = changes.where((F.col("table_name") == table) & (F.col("column_name") == column))
        own = own.select(F.col("id").alias(f"{table}_id"), "new_value", F.lit(True).alias("changed"))
        value = F.when(F.col("changed"), F.col("new_value")).otherwise(F.col(column))
        rows = rows.join(own, f"{table}_id", "left").withColumn(column, value).select(columns)
    store.publish(rows)
    return store.read()
