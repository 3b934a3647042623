"""Runnable jobs: each takes a SparkSession and the folder holding the raw
retail tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that must persist something (snapshots, rewritten inventories, logs)
write under a fresh folder below the session's checkpoint directory unless
an ``out`` folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt

from pyspark.sql import functions as F

from shopfloor.operators import (
    adjustments, attribution, baskets, deletes, demand, integrity, masking, order_shipping, repairs, reports, restocking, sales, sessions, shifts,
    stock_guard,
)
from shopfloor.plans import changes, retail_day, snapshots
from shopfloor.session import join_path, run_folder
from shopfloor.sources import ingest, layouts
from shopfloor.sources.tables import Tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- reports


def warehouse_products(spark: SparkSession, tables_dir: str, stock_id: int = 1) -> DataFrame:
    """Products and quantities held in one warehouse."""
    return reports.warehouse_products(_t(spark, tables_dir), stock_id)


def employee_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with the registers they operate, one row per shift."""
    return reports.employee_registers(_t(spark, tables_dir))


def sale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale with its register and store location."""
    return reports.sale_locations(_t(spark, tables_dir))


def location_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units held in stores per location."""
    return reports.location_inventory(_t(spark, tables_dir))


def invoice_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per invoice."""
    return reports.invoice_item_counts(_t(spark, tables_dir))


def customers_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least one order."""
    return reports.customers_with_orders(_t(spark, tables_dir))


def sellable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed in a store that has a register."""
    return reports.sellable_products(_t(spark, tables_dir))


def inventory_by_name_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Laptop") -> DataFrame:
    """Units and distinct products per location for a name prefix."""
    return reports.inventory_by_name_prefix(_t(spark, tables_dir), prefix)


def approx_inventory_by_name_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Laptop") -> DataFrame:
    """As inventory_by_name_prefix with an estimated distinct count."""
    return reports.approx_inventory_by_name_prefix(_t(spark, tables_dir), prefix)


def store_performance(spark: SparkSession, tables_dir: str, low=500, high=1000) -> DataFrame:
    """Sale revenue per store, classed and ordered highest first."""
    return reports.store_performance(_t(spark, tables_dir), low, high)


def stock_report_lines(spark: SparkSession, tables_dir: str, stock_id: int = 1) -> DataFrame:
    """Quantity and value of each product in a warehouse."""
    return reports.stock_report_lines(_t(spark, tables_dir), stock_id)


def stock_report_total(spark: SparkSession, tables_dir: str, stock_id: int = 1) -> DataFrame:
    """Total value of a warehouse."""
    return reports.stock_report_total(_t(spark, tables_dir), stock_id)


def stock_value_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report total of every warehouse at once."""
    return reports.stock_value_by_warehouse(_t(spark, tables_dir))


def store_product_quantity(spark: SparkSession, tables_dir: str, store_id: int = 1, name: str = "Laptop") -> DataFrame:
    """On-hand quantity of a named product in a store."""
    return reports.store_product_quantity(_t(spark, tables_dir), store_id, name)


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per recorded status."""
    return reports.order_status_counts(_t(spark, tables_dir))


def product_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores, warehouses and units per product."""
    return reports.product_availability(_t(spark, tables_dir))


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and order lines per customer."""
    return reports.customer_order_counts(_t(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of each invoice with lines; an unknown term poisons the total."""
    return reports.invoice_totals(_t(spark, tables_dir))


def register_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, lines and revenue per register."""
    return reports.register_sales_summary(_t(spark, tables_dir))


def employee_shift_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts, registers and open shifts per employee."""
    return reports.employee_shift_counts(_t(spark, tables_dir))


def units_sold_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and revenue per product over sale invoices."""
    return reports.units_sold_by_product(_t(spark, tables_dir))


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale revenue per store and invoice date."""
    return reports.daily_store_sales(_t(spark, tables_dir))


def location_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale revenue per store location."""
    return reports.location_sales(_t(spark, tables_dir))


def stores_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the performance report leaves out."""
    return reports.stores_without_sales(_t(spark, tables_dir))


def store_inventory_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on hand and their value per store."""
    return reports.store_inventory_value(_t(spark, tables_dir))


def out_of_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and product pairs with nothing sellable on hand."""
    return reports.out_of_stock_products(_t(spark, tables_dir))


def duplicate_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names held by several products."""
    return reports.duplicate_product_names(_t(spark, tables_dir))


# ---------------------------------------------------------------- integrity


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with a NULL part or on several rows."""
    return integrity.check_primary_keys(_t(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns that are NULL or empty."""
    return integrity.check_not_null(_t(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that resolve to no row."""
    return integrity.check_foreign_keys(_t(spark, tables_dir))


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative prices and weights."""
    return integrity.check_non_negative(_t(spark, tables_dir))


def check_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that do not match their required pattern."""
    return integrity.check_formats(_t(spark, tables_dir))


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and invoice types outside their allowed values."""
    return integrity.check_enums(_t(spark, tables_dir))


def check_person_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose fields do not fit their type."""
    return integrity.check_person_subtype(_t(spark, tables_dir))


def check_invoice_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose fields do not fit their type."""
    return integrity.check_invoice_subtype(_t(spark, tables_dir))


def check_column_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text longer than its declared width."""
    return integrity.check_column_domains(_t(spark, tables_dir))


def validate_retail_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every rule at once, written as one violation table."""
    return integrity.validate_retail_tables(_t(spark, tables_dir), out or run_folder(spark, "violations"))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Admitted and quarantined rows per table, with counts."""
    return integrity.quarantine_invalid_rows(_t(spark, tables_dir), out or run_folder(spark, "quarantine"))


# ---------------------------------------------------------------- stock and sales


def guard_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every invoice line against the store stock left at its turn."""
    return stock_guard.guard_sale_lines(_t(spark, tables_dir))


def deduct_sold_stock(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store inventory after the accepted sale lines; written, then read back."""
    out = out or run_folder(spark, "store_contains_after_sales")
    stock_guard.deduct_sold_stock(_t(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema("store_id long, product_id long, quantity long").parquet(out)


def assign_invoice_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice id of every sale request, consecutive after the last issued."""
    return sales.assign_invoice_ids(_t(spark, tables_dir))


def process_sale_requests(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Turn each sale basket into an invoice, all or nothing."""
    return sales.process_sale_requests(_t(spark, tables_dir), out or run_folder(spark, "sales"), now=_now())


def basket_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and product, the sale baskets that product's line caused to
    fail (out of stock, or not carried by the store), with the error text."""
    return sales.basket_failure_reasons(_t(spark, tables_dir))


def close_shifts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Shifts closed at the time of their pair's latest accepted sale."""
    return sales.close_shifts(_t(spark, tables_dir), out or run_folder(spark, "closed_shifts"))


def resolve_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each adjustment's product name to exactly one id."""
    return adjustments.resolve_product_names(_t(spark, tables_dir))


def apply_stock_adjustments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Subtract named products from a store and a warehouse together."""
    return adjustments.apply_stock_adjustments(_t(spark, tables_dir), out or run_folder(spark, "adjustments"))


def insert_stock_by_name(spark: SparkSession, tables_dir: str, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Insert warehouse inventory rows that name their product, in seq order."""
    return adjustments.insert_stock_by_name(_t(spark, tables_dir), rows, out or run_folder(spark, "stock_inserts"))


def plan_store_restocking(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Which warehouse ships what to the stores that refused sales for lack of stock."""
    return restocking.plan_store_restocking(_t(spark, tables_dir), out or run_folder(spark, "restocking"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on common invoices, with counts and lift."""
    return baskets.products_bought_together(_t(spark, tables_dir))


def run_retail_day(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load, sell, adjust stock, refresh the snapshot and report per store."""
    return retail_day.run_retail_day(_t(spark, tables_dir), out or run_folder(spark, "retail_day"), _now())


def insert_validated(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the sale invoices and lines made by the sale procedure to the
    invoice tables, admitting only rows that pass every rule against the
    current tables; one summary row per table (offered, admitted, rejected)."""
    t = _t(spark, tables_dir)
    base = out or run_folder(spark, "validated_inserts")
    sales.process_sale_requests(t, join_path(base, "sales"), now=_now())
    new_invoices = spark.read.parquet(join_path(base, "sales", "invoice"))
    new_lines = spark.read.parquet(join_path(base, "sales", "invoice_contains"))
    tables = join_path(base, "tables")
    _, bad_invoices = integrity.insert_validated(t, "invoice", new_invoices, tables)
    admitted = new_invoices.join(bad_invoices.select("id"), "id", "left_anti")
    _, bad_lines = integrity.insert_validated(t, "invoice_contains", new_lines, tables, also={"invoice": admitted})
    rows = []
    for name, offered, rejected in (("invoice", new_invoices, bad_invoices), ("invoice_contains", new_lines, bad_lines)):
        n, r = offered.count(), rejected.count()
        rows.append((name, n, n - r, r))
    return spark.createDataFrame(rows, "table_name string, rows_offered long, admitted long, rejected long")


def concurrent_sale_sessions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Sale baskets and stock adjustments applied together in one commit
    order (seq, then the till session before the back office on a tie), so
    neither session's changes to a store balance are lost."""
    return sessions.run_sessions(_t(spark, tables_dir), out or run_folder(spark, "sessions"))


# ---------------------------------------------------------------- shifts


def audit_shift_changes(spark: SparkSession, tables_dir: str, out: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Log every inserted shift, numbered consecutively."""
    log = out or run_folder(spark, "operation_log")
    return shifts.audit_shift_changes(_t(spark, tables_dir)["operates"], log, now or _now())


def build_operation_log(spark: SparkSession, tables_dir: str, log: str | None = None, out: str | None = None) -> DataFrame:
    """One lasting log of shifts: every inserted one, then every one that a sale
    updated.  A later run with the same ``log`` goes on after its highest id."""
    t, log, now = _t(spark, tables_dir), log or run_folder(spark, "operation_log"), _now()
    rows = shifts.audit_shift_changes(t["operates"], log, now)
    sales.process_sale_requests(t, out or run_folder(spark, "sales"), now=now, log=log)
    return spark.read.schema(rows.schema).parquet(log)


def attribute_sales_to_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was operating the register when each sale was made."""
    return attribution.attribute_sales_to_shifts(_t(spark, tables_dir))


def dedupe_shifts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge re-sent and corrected shift rows; written, then read back."""
    out = out or run_folder(spark, "operates_merged")
    shifts.dedupe_shifts(_t(spark, tables_dir)["operates"]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- deletes


def _all_ids(t: Tables, target: str) -> DataFrame:
    return t[target].select("id").filter(F.col("id").isNotNull())


def delete_cascade(spark: SparkSession, tables_dir: str, target: str = "store", ids: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Delete ids with cascades, refusing ids that would break an invoice.
    By default every store is requested: the stores that can go are purged."""
    t = _t(spark, tables_dir)
    return deletes.delete_cascade(t, target, _all_ids(t, target) if ids is None else ids, out or run_folder(spark, "delete"))


def delete_blocked(spark: SparkSession, tables_dir: str, target: str = "store", ids: DataFrame | None = None) -> DataFrame:
    """Requested delete ids refused because an invoice would break.
    By default every store is requested."""
    t = _t(spark, tables_dir)
    return deletes.delete_blocked(t, target, _all_ids(t, target) if ids is None else ids)


# ---------------------------------------------------------------- snapshots and layouts


def inventory_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the join of stores, inventory and products once."""
    return snapshots.inventory_snapshot(_t(spark, tables_dir), root or run_folder(spark, "inventory_snapshot"))


def refresh_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute the stored snapshot in full and publish it as a whole."""
    t = _t(spark, tables_dir)
    root = root or run_folder(spark, "inventory_snapshot")
    return snapshots.refresh_snapshot(t, root)


def well_stocked_inventory(spark: SparkSession, tables_dir: str, above: int = 50, root: str | None = None) -> DataFrame:
    """Stored snapshot rows above a quantity (builds the snapshot when the
    folder holds none yet)."""
    t = _t(spark, tables_dir)
    store = snapshots.SnapshotStore(spark, root or run_folder(spark, "inventory_snapshot"))
    if root is None:
        store.publish(snapshots.inventory_rows(t))
    return snapshots.well_stocked_inventory(store.read(), above)


def capture_inventory_changes(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Inventory changes caused by the sale lines, appended to a change log."""
    return changes.capture_inventory_changes(_t(spark, tables_dir), log or run_folder(spark, "inventory_changes"))


def capture_catalog_changes(spark: SparkSession, old_dir: str, new_dir: str, root: str, log: str) -> DataFrame:
    """Product names and store locations that differ between two folders of tables,
    appended to the change ``log`` and applied to the snapshot stored at ``root``."""
    found = changes.capture_catalog_changes(_t(spark, old_dir), _t(spark, new_dir), log)
    changes.refresh_catalog_columns(spark, root, found)
    return found


def incremental_snapshot_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot, then bring it up to date from recorded changes only."""
    t = _t(spark, tables_dir)
    base = root or run_folder(spark, "incremental_snapshot")
    snapshots.inventory_snapshot(t, join_path(base, "snapshot"))
    recorded = changes.capture_inventory_changes(t, join_path(base, "changes"))
    return changes.incremental_snapshot_refresh(t, join_path(base, "snapshot"), recorded)


def layout_by_name(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The catalog rewritten range-ordered by name."""
    return layouts.layout_by_name(_t(spark, tables_dir), out or run_folder(spark, "product_by_name"))


def layout_by_product_store(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store inventory saved bucketed by product, sorted by product and store."""
    return layouts.layout_by_product_store(_t(spark, tables_dir), location or run_folder(spark, "store_contains_by_product"))


def ingest_retail_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed copies of the twelve raw tables with '' turned into NULL."""
    return ingest.ingest_retail_tables(_t(spark, tables_dir), out or run_folder(spark, "typed_tables"))


def ship_pending_orders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pending orders shipped whole from the warehouses, or what holds them up."""
    return order_shipping.ship_pending_orders(_t(spark, tables_dir), out or run_folder(spark, "order_shipping"))


def repair_text_values(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Values that break a format or type rule, with their mended spelling."""
    return repairs.repair_text_values(_t(spark, tables_dir), out or run_folder(spark, "repaired_tables"))


def forecast_product_demand(spark: SparkSession, tables_dir: str, month: str = "2025-12") -> DataFrame:
    """Units sold per product in a month, and forecasts for it and the next one."""
    return demand.forecast_product_demand(_t(spark, tables_dir), month)


def share_masked_tables(spark: SparkSession, tables_dir: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Joinable copies of people, invoices and shifts that don't show who anyone is."""
    return masking.share_masked_tables(_t(spark, tables_dir), out or run_folder(spark, "masked_tables"), secret)


# ---------------------------------------------------------------- streams


def _stream_out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_folder(spark, name)


def stream_sale_lines(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Sale lines judged as they arrive, balances kept as streaming state."""
    from shopfloor.streaming.sale_lines import stream_sale_lines as run

    return run(spark, _t(spark, tables_dir), source or tables_dir, _stream_out(spark, "stream_sale_lines", out))


def stream_sale_requests(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Sale baskets processed as they arrive."""
    from shopfloor.streaming.sale_requests import stream_sale_requests as run

    return run(spark, _t(spark, tables_dir), source or tables_dir, _stream_out(spark, "stream_sale_requests", out))


def stream_stock_adjustments(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Stock adjustments applied as they arrive."""
    from shopfloor.streaming.adjustments import stream_stock_adjustments as run

    return run(spark, _t(spark, tables_dir), source or tables_dir, _stream_out(spark, "stream_stock_adjustments", out))


def stream_shift_audit(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Shift audit rows logged as operates rows arrive."""
    from shopfloor.streaming.shift_audit import stream_shift_audit as run

    return run(spark, source or tables_dir, _stream_out(spark, "stream_shift_audit", out))


def stream_store_revenue(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Store revenue and class kept current as lines arrive."""
    from shopfloor.streaming.revenue import stream_store_revenue as run

    return run(spark, _t(spark, tables_dir), source or tables_dir, _stream_out(spark, "stream_store_revenue", out))


def stream_quarantine_invoices(spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None) -> DataFrame:
    """Invoices validated as they arrive and routed by outcome."""
    from shopfloor.streaming.quarantine import stream_quarantine_invoices as run

    return run(spark, _t(spark, tables_dir), source or tables_dir, _stream_out(spark, "stream_quarantine_invoices", out))
