"""A working day: the retail jobs one after another, each on what the last one wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.exprs import performance_class, sum_non_null_or_zero
from shopfloor.operators.adjustments import apply_stock_adjustments
from shopfloor.operators.reports import opening_stock, store_sales
from shopfloor.operators.sales import process_sale_requests
from shopfloor.operators.shifts import audit_shift_changes
from shopfloor.plans.snapshots import refresh_snapshot
from shopfloor.sources.ingest import ingest_retail_tables
from shopfloor.sources.schemas import SCHEMAS, TOTAL
from shopfloor.sources.tables import Tables


def run_retail_day(t: Tables, out: str, now: dt.datetime, low=500, high=1000) -> DataFrame:
    """Load the raw tables, sell, adjust stock, refresh the snapshot, and report units
    and sales per store.  Under ``out`` are written:

    * ``tables``: the typed tables that the day starts from;
    * ``sales``: what the sales change (new invoices and lines, inventory, shifts);
    * ``adjusted``: both inventories at the end of the day;
    * ``operation_log``: the inserted shifts, then those that sales updated;
    * ``snapshot``: the stored inventory snapshot, of the final inventory;
    * ``report``: the returned rows.

    The new invoices stay apart from the loaded ones, since a loaded line may name an
    invoice that never existed, by an id that a new invoice now has."""
    ingest_retail_tables(t, f"{out}/tables")
    opened = Tables(t.spark, f"{out}/tables")
    audit_shift_changes(opened["operates"], f"{out}/operation_log", now)
    process_sale_requests(opened, f"{out}/sales", now=now, log=f"{out}/operation_log")

    def written(step: str, *names: str) -> dict[str, DataFrame]:
        return {name: t.spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{step}/{name}") for name in names}

    sold = opened.with_tables(**written("sales", "store_contains", "operates"))
    apply_stock_adjustments(sold, f"{out}/adjusted")
    closed = sold.with_tables(**written("adjusted", "store_contains", "stock_contains"))
    refresh_snapshot(closed, f"{out}/snapshot")

    units = None
    for name, tables in (("opening", opened), ("sold", sold), ("closing", closed)):
        held = opening_stock(tables["store_contains"]).groupBy("store_id").agg(sum_non_null_or_zero(F.col("opening")).alias(name))
        units = held if units is None else units.join(held, "store_id", "full")
    new = opened.with_tables(**written("sales", "invoice", "invoice_contains"))
    sales = store_sales(opened).unionByName(store_sales(new)).groupBy("store_id").agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"))
    stores = opened["store"].select(F.col("id").alias("store_id"), "location").distinct()
    report = stores.join(units, "store_id", "left").join(sales, "store_id", "left").fillna(0, ["opening", "sold", "closing"])
    report.select(
        "store_id", "location",
        F.col("opening").alias("opening_units"),
        (F.col("opening") - F.col("sold")).alias("sold_units"),
        (F.col("sold") - F.col("closing")).alias("adjusted_units"),
        F.col("closing").alias("closing_units"),
        "total_sales",
        performance_class(F.col("total_sales"), low, high).alias("performance_category"),
    ).write.mode("overwrite").parquet(f"{out}/report")
    return t.spark.read.parquet(f"{out}/report")
