"""Restocking plan: which warehouse ships what to which store.

Per product, the stores' needs and the warehouses' supplies are laid end to end, each
in its order.  A store is served by the warehouses whose stretch overlaps its own, and
the overlap is the number of units.  So no store waits for another's result, and a
product that every store needs is spread over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ids import running_sum
from shopfloor.operators.stock_guard import INSUFFICIENT, guard_sale_lines
from shopfloor.sources.tables import Tables

PLAN_SCHEMA = "product_id long, stock_id long, store_id long, units long"


def match_needs(needs: DataFrame, supplies: DataFrame) -> DataFrame:
    """(product_id, stock_id, store_id, units) for needs (product_id, store_id, units)
    and supplies (product_id, stock_id, units), all above 0 and one per pair.

    The largest need is served first, from the largest supply; equal ones go by id."""
    asked = running_sum(needs.withColumn("_order", -F.col("units")), ["product_id"], ["_order", "store_id"], "units", "_need_end")
    asked = asked.select("product_id", "store_id", "_need_end", (F.col("_need_end") - F.col("units")).alias("_need_start"))
    # A product has at most one supply in each warehouse.
    largest = Window.partitionBy("product_id").orderBy(F.desc("units"), "stock_id").rowsBetween(Window.unboundedPreceding, 0)
    held = supplies.withColumn("_end", F.sum("units").over(largest)).select("product_id", "stock_id", "_end", (F.col("_end") - F.col("units")).alias("_start"))
    units = F.least("_need_end", "_end") - F.greatest("_need_start", "_start")
    return asked.join(held, "product_id").select("product_id", "stock_id", "store_id", units.cast("long").alias("units")).where("units > 0")


def plan_store_restocking(t: Tables, out: str) -> DataFrame:
    """Write the shipping plan that covers the sale lines refused for lack of stock,
    as far as the warehouses' supply goes, and return it."""
    refused = guard_sale_lines(t).where(F.col("status") == INSUFFICIENT)
    needs = refused.groupBy("product_id", "store_id").agg(F.sum("quantity").alias("units")).where("units > 0")
    known = t["stock"].select(F.col("id").alias("stock_id")).distinct()
    held = t["stock_contains"].distinct().join(known, "stock_id", "left_semi")
    supplies = held.groupBy("product_id", "stock_id").agg(F.sum("quantity").alias("units")).where("units > 0")
    match_needs(needs, supplies).write.mode("overwrite").parquet(out)
    return t.spark.read.schema(PLAN_SCHEMA).parquet(out)
