"""Shipping of pending orders from the warehouses, each order whole or not at all.

Orders are served by ascending id, so an order's fate can depend on all earlier ones.
No task walks through them.  Only products that are ordered more often than the
warehouses hold them can hold an order up, and their lines are judged by bounds: the
units that earlier orders took for sure, and the units that they may have taken.  Every
decided order tightens the bounds of the later ones until none is left open; the first
open order always gets decided, because all orders before it are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ids import running_sum
from shopfloor.session import checkpointed, join_path
from shopfloor.sources.tables import Tables

SHIPPED, SHORT, NOTHING = "shipped", "insufficient_stock", "nothing_to_ship"
SHIPMENT_SCHEMA = "invoice_id long, product_id long, stock_id long, units long"

_LINE = ["invoice_id", "product_id", "units", "held"]


def _with_bounds(lines: DataFrame) -> DataFrame:
    """Add to lines, whose ``ships`` is null while open, how many units earlier orders
    ``took`` for sure and how many they ``may`` have taken."""
    # Both sums in one number, so one running sum gives both.
    high = F.lit(10**18).cast("decimal(19,0)")
    own = F.when(F.col("ships"), high + 1).when(F.col("ships").isNull(), 1).otherwise(0) * F.col("units").cast("decimal(18,0)")
    summed = running_sum(lines.withColumn("_own", own.cast("decimal(38,0)")), ["product_id"], ["invoice_id"], "_own", "_sum")
    before = (F.col("_sum") - F.col("_own")).cast("decimal(38,0)")
    return summed.select(*_LINE, "ships", F.floor(before / high).cast("long").alias("took"), (before % high).cast("long").alias("may"))


def decide_orders(needs: DataFrame) -> DataFrame:
    """(invoice_id, missing_product) of the orders that can't ship, for ``needs``: one row
    for each order and product with the ``units`` ordered and the units ``held``."""
    scarce = needs.groupBy("product_id").agg(F.sum(F.col("units").cast("decimal(38,0)")).alias("_all"), F.max("held").alias("_held")).where("_all > _held")
    lines = needs.join(scarce.select("product_id"), "product_id", "left_semi")
    # An order for more than there ever was fails, and takes nothing from the others.
    never = lines.groupBy("invoice_id").agg(F.some(F.col("units") > F.col("held")).alias("_never"))
    lines = lines.join(never, "invoice_id").select(*_LINE, F.when(F.col("_never"), False).alias("ships")).transform(checkpointed)
    while lines.where("ships IS NULL").limit(1).count():
        seen = _with_bounds(lines)
        met, refused = F.col("held") - F.col("may") >= F.col("units"), F.col("held") - F.col("took") < F.col("units")
        orders = seen.where("ships IS NULL").groupBy("invoice_id").agg(F.every(met).alias("_met"), F.some(refused).alias("_refused"))
        verdict = F.when(F.col("_refused"), False).when(F.col("_met"), True)
        lines = seen.join(orders, "invoice_id", "left").select(*_LINE, F.coalesce("ships", verdict).alias("ships")).transform(checkpointed)
    short = _with_bounds(lines).where(~F.col("ships") & (F.col("held") - F.col("took") < F.col("units")))
    return short.groupBy("invoice_id").agg(F.min("product_id").alias("missing_product"))


def assign_warehouses(needs: DataFrame, supplies: DataFrame) -> DataFrame:
    """Which warehouse ships what: the units of each product are laid end to end, the
    orders' by order id and the warehouses' by warehouse id, and overlaps are shipped."""
    asked = running_sum(needs, ["product_id"], ["invoice_id"], "units", "_to").withColumn("_from", F.col("_to") - F.col("units"))
    # A product has at most one supply in each warehouse.
    by_id = Window.partitionBy("product_id").orderBy("stock_id").rowsBetween(Window.unboundedPreceding, 0)
    held = supplies.withColumn("_end", F.sum("units").over(by_id)).select("product_id", "stock_id", "_end", (F.col("_end") - F.col("units")).alias("_start"))
    units = F.least("_to", "_end") - F.greatest("_from", "_start")
    return asked.join(held, "product_id").select("invoice_id", "product_id", "stock_id", units.cast("long").alias("units")).where("units > 0")


def ship_pending_orders(t: Tables, out: str) -> DataFrame:
    """Ship what can be shipped and return one row for each pending order: its status,
    the lowest product that was short at its turn, the units shipped and from how many
    warehouses.

    Writes below ``out``: ``shipments`` (units by order, product and warehouse),
    ``stock_contains`` (one row for each warehouse and product, less the shipped units)
    and ``invoice`` (the shipped orders' status set to 'Shipped')."""
    spark = t.spark
    pending = t["invoice"].where("type = 'order' AND status = 'Pending'").select(F.col("id").alias("invoice_id")).distinct()
    lines = t["invoice_contains"].where("quantity > 0").distinct().join(pending, "invoice_id", "left_semi")
    ordered = lines.groupBy("invoice_id", "product_id").agg(F.sum("quantity").alias("units"))
    stock = t["stock_contains"].distinct().groupBy("stock_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    known = t["stock"].select(F.col("id").alias("stock_id")).distinct()
    supplies = stock.where("quantity > 0").join(known, "stock_id", "left_semi").withColumnRenamed("quantity", "units")
    held = supplies.groupBy("product_id").agg(F.sum("units").alias("held"))
    needs = ordered.join(held, "product_id", "left").select("invoice_id", "product_id", "units", F.coalesce("held", F.lit(0)).cast("long").alias("held")).transform(checkpointed)

    failed = decide_orders(needs).transform(checkpointed)
    assign_warehouses(needs.join(failed, "invoice_id", "left_anti"), supplies).write.mode("overwrite").parquet(join_path(out, "shipments"))
    shipments = spark.read.schema(SHIPMENT_SCHEMA).parquet(join_path(out, "shipments"))

    shipped = shipments.groupBy("invoice_id").agg(F.sum("units").alias("units"), F.count_distinct("stock_id").alias("warehouses"))
    gone = shipments.groupBy("stock_id", "product_id").agg(F.sum("units").alias("_gone"))
    left = (F.col("quantity") - F.coalesce("_gone", F.lit(0))).alias("quantity")
    stock.join(gone, ["stock_id", "product_id"], "left").select("stock_id", "product_id", left).write.mode("overwrite").parquet(join_path(out, "stock_contains"))
    invoice = t["invoice"]
    sent = shipped.select(F.col("invoice_id").alias("id"), F.lit(True).alias("_sent"))
    status = F.when(F.col("_sent"), "Shipped").otherwise(F.col("status")).alias("status")
    invoice.join(sent, "id", "left").select(*[status if c == "status" else c for c in invoice.columns]).write.mode("overwrite").parquet(join_path(out, "invoice"))

    verdict = F.when(F.col("units").isNotNull(), SHIPPED).when(F.col("missing_product").isNotNull(), SHORT).otherwise(NOTHING)
    result = pending.join(failed, "invoice_id", "left").join(shipped, "invoice_id", "left")
    return result.select("invoice_id", verdict.alias("status"), "missing_product", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units", "warehouses")])
