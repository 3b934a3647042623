"""Products bought together: counts over all pairs of products on a common invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.partitions import dealt_by
from shopfloor.session import saved
from shopfloor.sources.tables import Tables


def products_bought_together(t: Tables, part: int = 1000) -> DataFrame:
    """One row per pair of products that share an invoice: on how many both are, on
    how many each is, and the lift (how much more often than by chance).

    Each invoice's products are gathered once and written; pairs are counted before they
    are shuffled.  An invoice with more than ``part`` lines is cut into parts, and each
    pair of parts is joined by itself, so one very large invoice is spread over many tasks."""
    invoices = t["invoice"].where("type IN ('sale', 'order')").select(F.col("id").alias("invoice_id")).distinct()
    known = t["product"].select(F.col("id").alias("product_id")).distinct().hint("shuffle_hash")
    lines = t["invoice_contains"].where("quantity > 0").select("invoice_id", "product_id").join(known, "product_id", "left_semi")
    lines = dealt_by(lines, "invoice_id", beside=t["invoice_contains"]).join(invoices, "invoice_id", "left_semi")

    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("invoice_id")) / part).cast("int")
    cut = lines.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    held = saved(cut.groupBy("invoice_id", "parts", "own").agg(F.collect_set("product_id").alias("products")), "invoice_products")

    large, every = held.where("parts > 1"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = large.select("invoice_id", F.col("products").alias("from_a"), F.col("own").alias("part_a"), every.alias("part_b"))
    two = large.select("invoice_id", F.col("products").alias("from_b"), every.alias("part_a"), F.col("own").alias("part_b"))
    whole = held.where("parts = 1").select(F.col("products").alias("from_a"), F.col("products").alias("from_b"))
    meetings = whole.unionByName(one.join(two, ["invoice_id", "part_a", "part_b"]).select("from_a", "from_b"))
    pairs = meetings.select(F.explode("from_a").alias("product_a"), "from_b")
    pairs = pairs.select("product_a", F.explode(F.filter("from_b", lambda b: b > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices_together"))

    counts = held.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("invoices"))
    cut_ones = F.count_distinct(F.when(F.col("parts") > 1, F.col("invoice_id")))
    total = held.select(F.count(F.when(F.col("parts") == 1, 1)) + cut_ones).scalar()
    for side in ("a", "b"):
        together = together.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("invoices").alias(f"invoices_{side}")), f"product_{side}")
    lift = F.col("invoices_together").cast("double") * total / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return together.select("product_a", "product_b", "invoices_together", "invoices_a", "invoices_b", lift.alias("lift"))
