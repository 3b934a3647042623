"""Deletes with the declared cascades and set-null rules.

Each requested id is judged alone: it is refused when blanking the invoice
references that point to it (directly, or through the registers of a deleted
store) would make an invoice break its subtype rule.  All other ids are
deleted together.  Everything is semi and anti joins against the id set, so
the work is proportional to the tables, never to a per-id loop.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.exprs import fails
from shopfloor.operators.integrity import invoice_checks
from shopfloor.session import checkpointed
from shopfloor.sources.schemas import REFERENCE_TABLES
from shopfloor.sources.tables import Tables

TARGETS = ("product", "stock", "store", "cash_register", "person", "invoice")

# Child rows removed when a parent row goes: parent -> [(child, column)].
CASCADES = {
    "store": [("cash_register", "store_id"), ("store_contains", "store_id")],
    "cash_register": [("operates", "cash_register_id")],
    "product": [("stock_contains", "product_id"), ("store_contains", "product_id"), ("invoice_contains", "product_id")],
    "stock": [("stock_contains", "stock_id")],
    "invoice": [("invoice_contains", "invoice_id")],
    "person": [("operates", "person_id")],
}


def _affected_invoices(t: Tables, target: str, ids: DataFrame) -> DataFrame | None:
    """(requested id, invoice row with its reference blanked) for the
    invoices whose reference would become NULL."""
    invoices = t["invoice"].distinct()
    if target == "person":
        hit = invoices.join(ids.withColumnRenamed("id", "person_id"), "person_id", "left_semi")
        return hit.select(F.col("person_id").alias("_req"), "type", "status", "address",
                          F.lit(None).cast("long").alias("person_id"), "cash_register_id")
    if target in ("cash_register", "store"):
        if target == "cash_register":
            regs = ids.select(F.col("id").alias("cash_register_id"), F.col("id").alias("_req"))
        else:
            regs = t["cash_register"].distinct().join(ids.withColumnRenamed("id", "store_id"), "store_id", "left_semi").select(
                F.col("id").alias("cash_register_id"), F.col("store_id").alias("_req")
            )
        hit = invoices.join(regs, "cash_register_id")
        return hit.select("_req", "type", "status", "address", "person_id",
                          F.lit(None).cast("long").alias("cash_register_id"))
    return None


def delete_blocked(t: Tables, target: str, ids: DataFrame) -> DataFrame:
    """(table_name, id, breaking_invoices) for each refused id."""
    if target not in TARGETS:
        raise ValueError(f"cannot delete from {target!r}")
    known = ids.select("id").distinct().join(t[target].select("id"), "id", "left_semi")
    affected = _affected_invoices(t, target, known)
    if affected is None:
        return t.spark.createDataFrame([], "table_name string, id long, breaking_invoices long")
    checks = invoice_checks(person_id=F.col("person_id"), register=F.col("cash_register_id"))
    breaks = fails(checks["invoice_order_check"]) | fails(checks["invoice_sale_check"])
    return (
        affected.filter(breaks)
        .groupBy(F.col("_req").alias("id"))
        .agg(F.count(F.lit(1)).alias("breaking_invoices"))
        .select(F.lit(target).alias("table_name"), "id", "breaking_invoices")
    )


def delete_cascade(t: Tables, target: str, ids: DataFrame, out: str) -> DataFrame:
    """Delete the unblocked ids with their cascades, write the ten tables
    under ``out`` and return (table_name, rows_removed, rows_nulled)."""
    spark = t.spark
    known = ids.select("id").distinct().join(t[target].select("id"), "id", "left_semi")
    blocked = delete_blocked(t, target, known).select("id")
    doomed = known.join(blocked, "id", "left_anti").transform(checkpointed)

    tables = {name: t[name].distinct() for name in REFERENCE_TABLES}
    removed: dict[str, DataFrame] = {target: doomed}
    # Registers removed through a store delete cascade to their shifts and
    # blank their invoices, so resolve them first.
    if target == "store":
        removed["cash_register"] = tables["cash_register"].join(
            doomed.withColumnRenamed("id", "store_id"), "store_id", "left_semi"
        ).select("id")
    after = dict(tables)
    for parent in ("store", "cash_register", "product", "stock", "invoice", "person"):
        gone = removed.get(parent)
        if gone is None:
            continue
        if parent in after and parent in (target, "cash_register"):
            after[parent] = after[parent].join(gone, "id", "left_anti")
        for child, col in CASCADES[parent]:
            after[child] = after[child].join(gone.withColumnRenamed("id", col), col, "left_anti")

    nulled_counts = {}
    invoices = after["invoice"]
    if "person" in removed:
        gone = removed["person"].select(F.col("id").alias("_p"), F.lit(True).alias("_hit_p"))
        invoices = invoices.join(gone, invoices["person_id"] == gone["_p"], "left")
        invoices = invoices.withColumn("person_id", F.when(F.col("_hit_p"), F.lit(None).cast("long")).otherwise(F.col("person_id")))
        nulled_counts["person"] = True
    if "cash_register" in removed:
        gone = removed["cash_register"].select(F.col("id").alias("_r"), F.lit(True).alias("_hit_r"))
        invoices = invoices.join(gone, invoices["cash_register_id"] == gone["_r"], "left")
        invoices = invoices.withColumn(
            "cash_register_id", F.when(F.col("_hit_r"), F.lit(None).cast("long")).otherwise(F.col("cash_register_id"))
        )
    flags = [c for c in ("_hit_p", "_hit_r") if c in invoices.columns]
    nulled = F.lit(False)
    for c in flags:
        nulled = nulled | F.coalesce(F.col(c), F.lit(False))
    invoices = invoices.withColumn("_nulled", nulled)
    invoices.drop(*[c for c in invoices.columns if c.startswith("_") and c != "_nulled"]).write.mode("overwrite").parquet(f"{out}/_invoice_flagged")
    flagged = spark.read.parquet(f"{out}/_invoice_flagged")
    after["invoice"] = flagged.drop("_nulled")

    # The ten new tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(REFERENCE_TABLES)) as pool:
        list(pool.map(lambda name: after[name].write.mode("overwrite").parquet(f"{out}/{name}"), REFERENCE_TABLES))
    summaries = []
    for name in REFERENCE_TABLES:
        before_n = tables[name].select(F.count(F.lit(1))).scalar()
        after_n = spark.read.parquet(f"{out}/{name}").select(F.count(F.lit(1))).scalar()
        nulled_n = (
            flagged.filter(F.col("_nulled")).select(F.count(F.lit(1))).scalar() if name == "invoice" else F.lit(0).cast("long")
        )
        summaries.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                (before_n - after_n).cast("long").alias("rows_removed"),
                nulled_n.cast("long").alias("rows_nulled"),
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
